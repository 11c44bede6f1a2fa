"""Upserts into partitioned tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wiretally.files import Location
from wiretally.sinks.folder import FolderStore
from wiretally.sinks.store import Store, rebalance_for_write, list_partitions
from wiretally.workspace import cached


def upsert(
    store: Store,
    table: str,
    changes: DataFrame,
    partition_by: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    staging_dir: str,
) -> None:
    """Merge `changes` into the table, reading and rewriting only the affected partitions.

    `merge` takes the existing rows of those partitions and the changes, and returns the rows to
    keep. It must be idempotent: reapplying the same changes must have no effect.

    Partition overwrites are not atomic, so the merged rows are first written to `staging_dir`.
    If an overwrite is interrupted, the next call with the same `staging_dir` completes it.
    """
    staging = FolderStore(store.spark, staging_dir)
    status_file = Location(store.spark, f"{staging.path(table)}.status")

    def publish_staged() -> None:
        store.replace_partitions(table, staging.read(table), partition_by)
        status_file.write_text("published")

    if status_file.read_text() == "staged":
        publish_staged()
    if not store.exists_partitioned(table, partition_by):
        store.replace(
            table,
            rebalance_for_write(merge(changes.limit(0), changes), partition_by),
            partition_by,
        )
        return

    with cached(changes):
        existing_df = store.read_partitions(
            table, list_partitions(changes, partition_by)
        )
        staging.replace(
            table, rebalance_for_write(merge(existing_df, changes), partition_by)
        )
    status_file.write_text("staged")
    publish_staged()
