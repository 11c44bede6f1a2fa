"""Checkpointing to shared storage and skew-aware joins for the steps of a long-running job."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame

from wiretally.operators.lookup import SkewAwareJoiner
from wiretally.session import temporary_conf
from wiretally.workspace import (
    MaterializedData,
    create_scratch_table,
    materialize_with_stats,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_step(rows: DataFrame) -> DataFrame:
    """Materialize `rows` so they survive executor loss, and clean up upstream shuffle files."""
    with temporary_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return create_scratch_table(rows)


def checkpoint_with_metrics(rows: DataFrame, **totals: Column) -> MaterializedData:
    """Like `checkpoint_step`, but also compute data size and named aggregates in the same pass."""
    with temporary_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_with_stats(rows, as_table=True, **totals)


def skew_aware_join(
    rows: DataFrame,
    lookup: MaterializedData,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on `join_keys` to a lookup table whose leading columns form its unique key.

    The table is broadcast if its measured size allows it. Otherwise hot keys are salted.
    """
    renamed_df = lookup.rows.toDF(*join_keys, *lookup.rows.columns[len(join_keys) :])
    return SkewAwareJoiner(rows, join_keys).lookup(
        replace(lookup, rows=renamed_df), how
    )
