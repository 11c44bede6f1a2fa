"""Mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**13 registers: at most 8 KB per sketch and a standard error of about 1.2%.
_REGISTER_BITS = 13


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would skip empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)
