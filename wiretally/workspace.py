"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Whatever a job reads more than once is written there, so losing an executor costs a few tasks
and never the job.
"""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType

from wiretally.files import Location
from wiretally.session import get_conf_bytes

_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return a root directory accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return "file:" + os.path.abspath(tempfile.gettempdir())
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if Location(spark, warehouse_dir).is_mounted():
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    path = f"{get_shared_root(spark)}/wiretally-{label}-{uuid.uuid4().hex}"
    Location(spark, path).make_temporary_folder()
    return path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_dir(spark, "checkpoints"))
    return rows.checkpoint()


def create_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet files and read it back.

    Compared with `checkpoint`, this is smaller, allows column pruning and provides size statistics.
    """
    path = create_scratch_dir(rows.sparkSession, "table")
    rows.write.mode("append").parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _SCRATCH_TABLES[materialized_df] = Location(rows.sparkSession, path)
    return materialized_df


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files behind `create_scratch_table` results, ignoring other DataFrames.

    Call this only once the tables are no longer being read.
    """
    for table in tables:
        if location := _SCRATCH_TABLES.pop(table, None):
            location.remove_temporary_folder()


@dataclass(frozen=True)
class MaterializedData:
    """A materialized DataFrame with its row count, in-memory size and any requested aggregates."""

    rows: DataFrame
    count: int
    size: int
    totals: dict[str, Any] = field(default_factory=dict)

    def fits_broadcast(self) -> bool:
        """Return whether the estimated size is within the session's broadcast join threshold."""
        threshold = get_conf_bytes(
            self.rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.size <= threshold


def materialize_with_stats(
    rows: DataFrame, *, as_table: bool = False, **totals: Column
) -> MaterializedData:
    """Materialize a DataFrame and collect statistics in one pass; `totals` are named aggregates."""
    observation = Observation()
    observed_df = rows.observe(
        observation,
        F.count("*").alias("_count"),
        F.sum(estimate_row_size(rows)).alias("_size"),
        *(aggregate.alias(name) for name, aggregate in totals.items()),
    )
    materialized_df = (
        create_scratch_table(observed_df) if as_table else checkpoint(observed_df)
    )
    metrics = dict(observation.get)
    return MaterializedData(
        materialized_df, metrics.pop("_count"), metrics.pop("_size") or 0, metrics
    )


def estimate_row_size(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes.

    Counts 8 bytes for the null bitmap, 8 bytes per column, and any variable-length data.
    """
    size_bytes = lit(8 * (1 + len(rows.schema)))
    for column in rows.schema:
        if isinstance(column.dataType, (StringType, BinaryType)):
            size_bytes += zeroifnull(octet_length(column.name))
        elif not isinstance(column.dataType, AtomicType):
            # A nested value takes at most 8 bytes per two characters of its JSON representation.
            size_bytes += 4 * zeroifnull(octet_length(to_json(column.name)))
    return size_bytes
