"""Pack two non-negative integers below 2^31 into a 64-bit column that sorts by (high, low)."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftright


def high(packed: Column) -> Column:
    return shiftright(packed, 32)


def low(packed: Column) -> Column:
    return packed.bitwiseAND(0xFFFFFFFF)


def combine_halves(high_half: Column, low_half: Column) -> Column:
    return shiftleft(high_half, 32).bitwiseOR(low_half)
