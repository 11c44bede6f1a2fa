"""Global ordering operators that avoid shuffling all rows into a single partition."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from wiretally.functions.numbers import floor_div
from wiretally.workspace import checkpoint, materialize_with_stats

_MAX_COPIES_PER_TASK = 4_000_000


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their rank in `place`; each task emits at most `n` rows."""
    top_df = df.orderBy(*order_by).limit(n).withColumn("_task", spark_partition_id())
    row_number = F.row_number().over(Window.partitionBy("_task").orderBy(*order_by))
    return top_df.withColumn("place", row_number).drop("_task")


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer `amount`, including the current row."""
    return _prefix_sum(df, order_by, amount, output_col)[0]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1."""
    return with_running_total(df, order_by, lit(1), output_col)


def repeat_in_order(
    df: DataFrame, order_by: Sequence[Column], count_col: str
) -> DataFrame:
    """Sort the rows and repeat each one the number of times given in `count_col`.

    Rows are sorted before they are expanded. Copies are generated in equally sized partitions,
    so the copies of one row may span several partitions.
    """
    offsets_df, total = _prefix_sum(
        df.filter(col(count_col) > 0), order_by, col(count_col), "_end"
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_task = min(total // parallelism + 1, _MAX_COPIES_PER_TASK)
    end = col("_end")
    start = end - col(count_col)
    task_ids = sequence(
        floor_div(start, rows_per_task), floor_div(end - 1, rows_per_task)
    )
    task_start = col("_task") * rows_per_task
    num_copies = least(end, task_start + rows_per_task) - greatest(start, task_start)
    return (
        offsets_df.withColumn("_task", explode(task_ids))
        .repartitionById(
            max(1, math.ceil(total / rows_per_task)), col("_task").cast("int")
        )
        .sortWithinPartitions("_end")
        .withColumn("_copy", explode(array_repeat(lit(True), num_copies.cast("int"))))
        .select(*df.columns)
    )


def _prefix_sum(
    df: DataFrame, order_by: Sequence[Column], amount: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add a prefix sum using range partitions and their offsets; also return the grand total."""
    materialized = materialize_with_stats(df, total=zeroifnull(F.sum(amount)))
    partition_id = spark_partition_id()
    if materialized.fits_broadcast():
        partitioned_df = materialized.rows.coalesce(1).withColumn(
            "_range", partition_id
        )
        offsets = [0]
    else:
        partitioned_df = checkpoint(
            materialized.rows.repartitionByRange(*order_by).withColumn(
                "_range", partition_id
            )
        )
        partition_sums = dict(
            partitioned_df.groupBy("_range").agg(F.sum(amount)).collect()
        )
        ordered_sums = (
            partition_sums.get(i) or 0 for i in range(max(partition_sums, default=0))
        )
        offsets = list(accumulate(ordered_sums, initial=0))

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = get(lit(offsets), "_range") + F.sum(amount).over(window)
    return (
        partitioned_df.withColumn(output_col, running_total).drop("_range"),
        materialized.totals["total"],
    )
