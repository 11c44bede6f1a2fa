"""Sinks that write a job's micro-batches to a table.

Spark can replay a micro-batch after a restart, so every sink is idempotent. The `batch_id`
column records which batch wrote each row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, unix_seconds

from wiretally.functions.epochs import period_number
from wiretally.operators.combining import null_safe_join, union_all
from wiretally.operators.versions import keep_latest_version
from wiretally.sinks import Store
from wiretally.sinks.store import with_batch_id
from wiretally.sinks.upsert import upsert
from wiretally.streaming.settings import StreamSettings


@dataclass(frozen=True)
class SinkTarget:
    """A job's output table, working directory and settings."""

    store: Store
    table: str
    folder: str
    settings: StreamSettings


class AppendSink:
    """Appends each row exactly once and never updates it."""

    mode = "append"
    partition_by = ("batch_id",)

    def write(self, target: SinkTarget, batch_df: DataFrame, batch_id: int) -> None:
        target.store.replace_batch(target.table, batch_df, batch_id)

    def result(self, table_df: DataFrame) -> DataFrame:
        """Return the job's result from its output table."""
        return table_df.drop("batch_id")


@dataclass(frozen=True)
class ChangelogSink(AppendSink):
    """Appends every row update, preserving the change history of each metric."""

    keys: Sequence[str]
    mode = "update"

    def result(self, table_df: DataFrame) -> DataFrame:
        return keep_latest_version(table_df, self.keys, ["batch_id"]).drop("batch_id")


class IncrementalUpsertSink(ChangelogSink):
    """Maintains one current row per key in a large table; batch cost scales with changed rows."""

    partition_by = ("slot",)

    def write(self, target: SinkTarget, batch_df: DataFrame, batch_id: int) -> None:
        target.store.update_rows(target.table, batch_df, self.keys, batch_id)

    def result(self, table_df: DataFrame) -> DataFrame:
        return super().result(table_df.drop("slot"))


@dataclass(frozen=True)
class UpsertSink:
    """Upserts into a table with one row per key.

    The table is partitioned by `slot`: the time period of the window `start` if that is a key,
    otherwise a hash bucket of the keys.
    """

    keys: Sequence[str]
    mode = "update"
    partition_by = ("slot",)

    def write(self, target: SinkTarget, batch_df: DataFrame, batch_id: int) -> None:
        slot = self._slot(target.settings)
        changes = with_batch_id(self._changes(batch_df), batch_id).withColumn(
            "slot", slot
        )

        def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return self._merge(existing, updates, batch_id).withColumn("slot", slot)

        staging_dir = f"{target.folder}/staging"
        upsert(
            target.store, target.table, changes, self.partition_by, merge, staging_dir
        )

    def result(self, table_df: DataFrame) -> DataFrame:
        """Return the job's result from its output table."""
        return table_df.drop("batch_id", "slot")

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a micro-batch."""
        return batch_df

    def _merge(
        self, existing: DataFrame, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the merged contents of the partitions affected by `changes`."""
        return null_safe_join(existing, changes, self.keys, "left_anti").unionByName(
            changes
        )

    def _slot(self, settings: StreamSettings) -> Column:
        if "start" in self.keys:
            return period_number(unix_seconds("start"), settings.partition_seconds)
        # Use the same hash as state partitioning so that each task writes to few table partitions.
        return pmod(F.hash(*self.keys), lit(settings.buckets))


@dataclass(frozen=True)
class DistinctCountSink(UpsertSink):
    """Accumulates `flag_new_values` output into a distinct count per key, in the column `name`."""

    name: str

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*self.keys).agg(count_if("is_new").alias(self.name))

    def _merge(
        self, existing: DataFrame, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        already_applied = existing.filter(col("batch_id") >= batch_id)
        increments = null_safe_join(changes, already_applied, self.keys, "left_anti")
        return (
            existing.unionByName(increments)
            .groupBy(*self.keys)
            .agg(F.sum(self.name).alias(self.name), F.max("batch_id").alias("batch_id"))
        )


@dataclass(frozen=True)
class TopNSink(UpsertSink):
    """Maintains the top N rows by applying `rank` to the existing top rows and the changed rows."""

    rank: Callable[[DataFrame], DataFrame]

    def _merge(
        self, existing: DataFrame, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        return with_batch_id(self.rank(union_all([existing, changes])), batch_id)


class AlertSink(UpsertSink):
    """Maintains one row for each key that has ever been flagged `alarming`.

    If late data retracts an alert, its row remains in the table with the flag cleared and is
    excluded from the result.
    """

    def result(self, table_df: DataFrame) -> DataFrame:
        return super().result(table_df.filter("alarming")).drop("alarming")

    def _merge(
        self, existing: DataFrame, changes: DataFrame, batch_id: int
    ) -> DataFrame:
        is_alert = col("alarming")
        retractions = null_safe_join(
            changes.filter(~is_alert), existing, self.keys, "left_semi"
        )
        return super()._merge(
            existing, changes.filter(is_alert).unionByName(retractions), batch_id
        )


Sink = AppendSink | UpsertSink
