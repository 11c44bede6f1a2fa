"""Fault injection helpers for testing crash recovery and task retries."""

import shutil
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from wiretally.sinks import FolderStore


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class CrashAfterWriteStore(FolderStore):
    """Store that shares the tables of `store` but raises `SimulatedCrash` after writing `table`."""

    def __init__(self, store: FolderStore, table: str):
        super().__init__(store.spark, store.root)
        self._table = table

    def replace(self, table, rows, partition_by=()):
        super().replace(table, rows, partition_by)
        self._after_write(table)

    def replace_batch(self, table, rows, batch_id):
        super().replace_batch(table, rows, batch_id)
        self._after_write(table)

    def _overwrite_partitions(self, table, rows, partition_by):
        super()._overwrite_partitions(table, rows, partition_by)
        self._after_write(table)

    def _after_write(self, table: str) -> None:
        if table == self._table:
            raise SimulatedCrash(table)


class PartialWriteStore(FolderStore):
    """Store that crashes after deleting the old partitions but before writing the new ones."""

    def _overwrite_partitions(self, table, rows, partition_by):
        for partition in rows.select(*partition_by).distinct().dropna().collect():
            partition_dir = Path(
                self.path(table),
                *(f"{name}={partition[name]}" for name in partition_by),
            )
            shutil.rmtree(partition_dir, ignore_errors=True)
        raise SimulatedCrash(table)


def list_data_files(store: FolderStore, table: str) -> set[Path]:
    """Return a table's Parquet files. Rewriting a partition changes its file names."""
    return set(Path(store.path(table)).rglob("*.parquet"))


def fail_first_task_attempt(rows: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is meant to fail")

    return rows.repartition(3).mapInArrow(yield_then_fail, rows.schema)
