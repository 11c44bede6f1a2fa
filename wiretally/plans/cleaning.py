"""Clean flow records for downstream reports."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretally.functions.epochs import day_parts, hour_of_day, format_epoch, utc_date
from wiretally.schemas import DETAIL_COLUMNS


def clean_flows(
    flows: DataFrame, drop_columns: Collection[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Drop per-direction statistics, if present, and add UTC timestamps and date parts as strings.

    Rows are not filtered or repaired, and all other columns pass through unchanged.
    """
    start = col("flowStart")
    return flows.drop(*drop_columns).withColumns(
        {
            "start_timestamp_column": format_epoch(start),
            "end_timestamp_column": format_epoch(col("flowEnd")),
            **day_parts(utc_date(start)),
            "start_hour_of_day": hour_of_day(start).cast("string"),
        }
    )
