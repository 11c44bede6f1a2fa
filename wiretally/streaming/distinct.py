"""Exact distinct counts per window, which Spark does not support on streams.

Collecting a window's values would put them all in a single state row, and `dropDuplicates`
would shuffle every message with a hot key to one task. Instead, each value has its own small
state row, with partial aggregation before the shuffle, and each micro-batch increments the
stored count by the number of values seen for the first time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull

from wiretally.streaming.windows import aggregate_by_window


def flag_new_values(
    packets: DataFrame, seconds: int, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per window, keys and value, flagged `is_new` if no earlier batch had it.

    Intended for update mode. Spark uses the same current timestamp for all rows of a micro-batch,
    including on retries, so the timestamp identifies the batch.
    """
    df = packets.withColumn("batch_time", current_timestamp())
    is_new = isnotnull(value_col) & (F.min("batch_time") == F.max("batch_time"))
    return aggregate_by_window(
        df, seconds, [*keys, value_col], is_new.alias("is_new")
    ).drop(value_col)
