"""The table storage interface used by jobs, and helpers shared by its implementations."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, count, ifnull, lit

from wiretally.operators.combining import union_all
from wiretally.operators.versions import keep_latest_version
from wiretally.session import temporary_conf

_MERGE_BATCH_SIZE = 8
_PARTITIONED_WRITE_CONF = {
    # A task that writes to at most this many partitions skips sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
    # Use all cores even for small tables, where opening files dominates the write time.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


class Store(ABC):
    """Stores named tables, written in full or by partition. All writes are idempotent.

    Partition values must be integers or simple strings, such as date parts or a batch ID.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def is_partitioned(self, table: str, partition_by: Sequence[str]) -> bool:
        """Return whether the table exists and supports partition overwrites on these columns."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the entire table with `rows`."""

    def read_partitions(self, table: str, partitions: Sequence[Row]) -> DataFrame:
        """Read the given partitions, each specified as a Row of partition values."""
        return self.read(table).filter(partition_filter(partitions))

    def replace_batch(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Overwrite one batch's partition in a table partitioned only by `batch_id`."""
        self.replace_partitions(table, with_batch_id(rows, batch_id), ["batch_id"])

    def replace_partitions(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving all others unchanged."""
        if self.exists_partitioned(table, partition_by):
            self._overwrite_partitions(table, rows, partition_by)
        else:
            self.replace(table, rows, partition_by)

    def update_rows(
        self, table: str, rows: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Upsert rows by their non-null keys; batch IDs must be consecutive and start at 0.

        Files are immutable, so each batch is written to its own `slot` partition, and a key's
        current row is the one with the highest `batch_id`. Compaction is tiered: every eighth
        batch is merged with the previous seven, every eighth merged result likewise, and so on,
        freeing their slots for reuse. Write amplification is therefore logarithmic, and no write
        reads the partition it overwrites.
        """
        level, position = 0, batch_id + 1
        while position % _MERGE_BATCH_SIZE == 0:
            level = level + 1
            position = position // _MERGE_BATCH_SIZE
        changes = with_batch_id(rows, batch_id)
        first_slot = level * _MERGE_BATCH_SIZE
        if level:
            lower_levels = (
                self.read(table).filter(col("slot") < first_slot).drop("slot")
            )
            to_compact = lower_levels.filter(
                col("batch_id") > batch_id - _MERGE_BATCH_SIZE**level
            )
            changes = keep_latest_version(
                changes.unionByName(to_compact), keys, ["batch_id"]
            )
        slot = lit(first_slot + position % _MERGE_BATCH_SIZE)
        self.replace_partitions(table, changes.withColumn("slot", slot), ["slot"])

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return `result_table` and `row_count` for each table."""
        return row_counts({table: self.read(table) for table in tables})

    def exists_partitioned(self, table: str, partition_by: Sequence[str]) -> bool:
        """Return whether the table exists; raise ValueError if it is partitioned differently."""
        if self.is_partitioned(table, partition_by):
            return True
        if self.exists(table):
            raise ValueError(
                f"Table {table} is not partitioned by {', '.join(partition_by)}"
            )
        return False

    @abstractmethod
    def _overwrite_partitions(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Implement `replace_partitions` for an existing table with matching partition columns."""


def validate_table_name(table: str) -> str:
    """Return the table name if it is safe to use in paths and SQL; otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z]\w*", table, re.ASCII):
        raise ValueError(f"A table name must be a plain word, not {table!r}")
    return table


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("bigint"))


def partitioned_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for writing tables with many partitions."""
    return temporary_conf(spark, _PARTITIONED_WRITE_CONF)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so small partitions produce few files and large ones are split across tasks."""
    return rows.hint("rebalance", *partition_by)


def list_partitions(rows: DataFrame, partition_by: Sequence[str]) -> list[Row]:
    """Collect the distinct partition values in `rows`."""
    return rows.select(*partition_by).distinct().collect()


def partition_filter(partitions: Sequence[Row]) -> Column:
    """Build a filter for these partitions that supports partition pruning and JDBC pushdown."""
    if not partitions:
        return lit(False)
    names = list(partitions[0].asDict())
    path = concat_ws(
        "/", *(ifnull(col(name).cast("string"), lit("")) for name in names)
    )
    paths = [
        "/".join("" if value is None else str(value) for value in row)
        for row in partitions
    ]
    condition = path.isin(paths)
    for name in names:
        values = {row[name] for row in partitions}
        if None not in values:
            condition &= col(name).between(min(values), max(values))
    return condition


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `result_table` and `row_count` for each named DataFrame."""
    return union_all(
        df.agg(lit(name).alias("result_table"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
