"""Conversion of epoch seconds to UTC dates and times, independent of the session time zone.

Epochs outside the years 1 to 9999 are out of range and convert to null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    month,
    pmod,
    timestamp_add,
    timestamp_seconds,
    when,
    year,
)

from wiretally.schemas import DAY_PARTITION_COLUMNS

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(epoch: Column) -> Column:
    return epoch.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def period_number(epoch: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `epoch`, counted from 1970."""
    return when(is_valid_epoch(epoch), floor(epoch / period_seconds))


def period_start(epoch: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the fixed-length period containing `epoch`."""
    return timestamp_seconds(period_number(epoch, period_seconds) * period_seconds)


def utc_date(epoch: Column) -> Column:
    return date_from_unix_date(period_number(epoch, DAY).cast("int"))


def hour_of_day(epoch: Column) -> Column:
    return pmod(period_number(epoch, HOUR), lit(24)).cast("int")


def format_epoch(epoch: Column) -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss`."""
    origin = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", when(is_valid_epoch(epoch), epoch), origin).cast(
        "string"
    )


def day_parts(date: Column) -> dict[str, Column]:
    """Return the string partition columns: four-digit year, two-digit month and unpadded day."""
    partition_values = (
        lpad(year(date).cast("string"), 4, "0"),
        lpad(month(date).cast("string"), 2, "0"),
        dayofmonth(date).cast("string"),
    )
    return dict(zip(DAY_PARTITION_COLUMNS, partition_values, strict=True))
