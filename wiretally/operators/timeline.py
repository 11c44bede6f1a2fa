"""Operators along a time axis or another integer sequence.

A window function over a key's whole history would sort that history in one task. These
operators partition the axis into blocks, process each block and then combine the block results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    min_by,
    negative,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
    zeroifnull,
)

from wiretally.functions.numbers import floor_div, widen_integer


def merge_intervals(
    df: DataFrame, keys: Sequence[str], max_gap: int, sums: Mapping[str, Column]
) -> DataFrame:
    """Merge each key's [`start`, `end`] intervals that are at most `max_gap` apart.

    Returns the keys, the merged `start` and `end`, and a total for each entry in `sums`.
    """
    bounds = (F.min("start").alias("start"), F.max("end").alias("end"))
    # Intervals that start within `max_gap` of each other always merge. Pre-aggregating them
    # leaves at most one row per key and time bucket, regardless of the input size.
    buckets = df.groupBy(
        *keys, floor_div(col("start"), max_gap + 1).alias("_stretch")
    ).agg(*bounds, *(F.sum(value).alias(name) for name, value in sums.items()))
    key_window = Window.partitionBy(*keys).orderBy("start")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_opens", col("start") > try_add(previous_max_end, lit(max_gap))
        )
        .withColumn("_run", count_if("_opens").over(key_window))
        .groupBy(*keys, "_run")
        .agg(*bounds, *(F.sum(name).alias(name) for name in sums))
        .drop("_run")
    )


def peak_overlap(
    df: DataFrame, keys: Sequence[str], block_size: int = 86_400
) -> DataFrame:
    """Find the peak number of overlapping intervals per key, with `start` and `end` inclusive.

    Returns the keys, the number of `intervals`, the `peak` and its earliest time, `peak_at`.
    """
    events = array(
        struct(
            col("start").alias("time"), lit(1).alias("opened"), lit(0).alias("closed")
        ),
        struct(
            col("end").alias("time"), lit(0).alias("opened"), lit(1).alias("closed")
        ),
    )
    deltas = (
        df.select(*keys, inline(events))
        .groupBy(*keys, "time")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("block", floor_div(col("time"), block_size))
        .withColumn("net", col("opened") - col("closed"))
    )
    first_peak_time = min_by("time", struct(negative("level"), "time"))
    block_window = Window.partitionBy(*keys, "block").orderBy("time")
    blocks = (
        deltas.withColumn("level", F.sum("net").over(block_window) + col("closed"))
        .groupBy(*keys, "block")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("net").alias("net"),
            F.max("level").alias("level"),
            first_peak_time.alias("time"),
        )
    )
    block_offset = F.sum("net").over(Window.partitionBy(*keys).orderBy("block")) - col(
        "net"
    )
    return (
        blocks.withColumn("level", col("level") + block_offset)
        .groupBy(*keys)
        .agg(
            F.sum("opened").alias("intervals"),
            F.max("level").alias("peak"),
            first_peak_time.alias("peak_at"),
        )
    )


def count_overlaps(df: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """Return the keys, `time` and the number of intervals active at that time as `level`.

    Bounds are inclusive. Counts are emitted whenever an interval starts or enters a block. Each
    interval is exploded into one row per block it spans, so this is best suited to intervals
    that are not much longer than `block_size`.
    """
    block_start = col("block") * block_size
    blocks = sequence(
        floor_div(col("start"), block_size), floor_div(col("end"), block_size)
    )
    events = array(
        struct(greatest("start", block_start).alias("time"), lit(1).alias("change")),
        struct((col("end") + 1).alias("time"), lit(-1).alias("change")),
    )
    active_count = F.sum("change").over(
        Window.partitionBy(*keys, "block").orderBy("time")
    )
    return (
        df.withColumn("block", explode(blocks))
        .select(*keys, "block", inline(events))
        .withColumn("level", active_count)
        .filter(col("change") > 0)
        .select(*keys, "time", "level")
    )


def prorate_over_slots(df: DataFrame, width: int) -> DataFrame:
    """Prorate each `amount` evenly from `start` to `end` inclusive; return `slot` and `amount`.

    Rows that cover the same slots are aggregated before the explode, so the exploded size
    depends on the time span rather than the input row count.
    """
    start, end, first, last, slot = map(col, ("start", "end", "first", "last", "slot"))

    def prorate(length: Column | int) -> Column:
        return F.sum(col("amount") * (length / (end - start + 1)))

    spans = df.groupBy(
        floor_div(start, width).alias("first"), floor_div(end, width).alias("last")
    ).agg(
        prorate(least(end - start + 1, width - pmod(start, lit(width)))).alias(
            "in_first"
        ),
        prorate(pmod(end, lit(width)) + 1).alias("in_last"),
        prorate(width).alias("in_between"),
    )
    amount = (
        when(slot == first, col("in_first"))
        .when(slot == last, col("in_last"))
        .otherwise(col("in_between"))
    )
    return (
        spans.withColumn("slot", explode(sequence(first, last)))
        .groupBy("slot")
        .agg(F.sum(amount).alias("amount"))
    )


def gap_moments(
    df: DataFrame, keys: Sequence[str], block_size: int = 86_400
) -> DataFrame:
    """Compute statistics on the gaps between consecutive distinct `time` values per key.

    Returns the keys, the number of distinct `times`, the `first` and `last` time, and the exact
    sum of squares, `squared_gaps`. Each block collects at most `block_size` distinct times.
    """
    times = col("sorted_times")
    block_squared_gaps = aggregate(
        transform(times, lambda time, index: time - get(times, index - 1)),
        lit(0).cast("bigint"),
        lambda acc, gap: acc + coalesce(gap * gap, lit(0)),
    )
    blocks = (
        df.groupBy(*keys, floor_div(col("time"), block_size).alias("block"))
        .agg(sort_array(collect_set("time")).alias("sorted_times"))
        .select(
            *keys,
            size(times).alias("times"),
            array_min(times).alias("first"),
            array_max(times).alias("last"),
            block_squared_gaps.alias("inner_squares"),
        )
    )
    previous_last = lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    boundary_gap = col("lead_in")
    return (
        blocks.withColumn(
            "lead_in", zeroifnull(widen_integer(col("first")) - previous_last)
        )
        .groupBy(*keys)
        .agg(
            F.sum("times").alias("times"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum(col("inner_squares") + boundary_gap * boundary_gap).alias(
                "squared_gaps"
            ),
        )
    )


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, tuple[str, int, int]],
    block_size: int = 3_600,
) -> DataFrame:
    """Add sliding-window sums over `time`. Rows must be unique by keys and time.

    `sums` maps each output column to its input column and the window's lower and upper time
    offsets. Rows near a block boundary are replicated into the neighbouring block.
    """
    radius = max(abs(offset) for _, *offsets in sums.values() for offset in offsets)
    block_id = floor_div(col("time"), block_size)
    pos = pmod("time", lit(block_size))
    shifts = sequence(
        floor_div(pos - radius, block_size), floor_div(pos + radius, block_size)
    )
    shift = col("_shift")
    block_window = Window.partitionBy(*keys, "_block").orderBy("_position")
    return (
        df.withColumn("_shift", explode(shifts))
        .withColumns(
            {"_block": block_id + shift, "_position": pos - shift * block_size}
        )
        .withColumns(
            {
                name: F.sum(column).over(block_window.rangeBetween(lower, upper))
                for name, (column, lower, upper) in sums.items()
            }
        )
        .filter(shift == 0)
        .drop("_shift", "_block", "_position")
    )
