"""Strict parsing of numbers from strings.

Spark's casts also accept `NaN`, `1d`, `0x1p3` and control characters. These are invalid in
traffic data, so a string is cast only if it is a plain number, optionally padded with spaces.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nanvl, substring_index, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_FIXED_POINT_PATTERN = r"\A *[+-]?[0-9]++(?:\.[0-9]*+)? *\z"


def is_decimal(text: Column) -> Column:
    """Return whether `text` is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(number) < float("inf")


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse `text` as `int` or `bigint`; null if it is not an integer or overflows."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(kind))


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a double; null unless it is a finite decimal number."""
    # Modulo infinity preserves finite values and maps overflows to NaN, so one cast is enough.
    number = text.try_cast("double") % float("inf")
    return when(is_decimal(text), nanvl(number, lit(None)))


def parse_epoch(text: Column) -> Column:
    """Parse `text` as whole epoch seconds.

    The fraction is truncated before casting, as a double would round `.9999999` up a second.
    """
    whole_seconds = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_FIXED_POINT_PATTERN), whole_seconds).otherwise(
        parse_decimal(text).try_cast("bigint")
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide by a positive integer. The result is exact for all 64-bit values."""
    quotient = call_function("div", dividend, lit(divisor))
    return quotient - (dividend % divisor < 0).cast("int")


def widen_integer(value: Column) -> Column:
    """Cast an integer to decimal so that products stay exact beyond 64 bits."""
    return value.cast("decimal(38, 0)")
