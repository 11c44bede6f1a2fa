"""Forecast a week of hourly flow counts from the preceding weeks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    isnotnull,
    lit,
    pmod,
    timestamp_seconds,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from wiretally.functions.epochs import HOUR, period_number
from wiretally.workspace import materialize_with_stats

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 7 * _HOURS_PER_DAY


def forecast_hourly_flows(flows: DataFrame, history_weeks: int = 4) -> DataFrame:
    """Return predicted and actual hourly flow counts for the last seven days of the history.

    Each prediction averages the same hour on earlier days of the same type (weekday or weekend).
    Days without flows are treated as missing data and skipped. The hour's highest and lowest
    counts are trimmed, so that a one-off scan or outage does not distort the forecast.
    """
    hourly = materialize_with_stats(
        flows.groupBy(period_number(col("flowStart"), HOUR).alias("hour"))
        .count()
        .filter(isnotnull("hour")),
        last_hour=F.max("hour"),
    )
    end_hour = (
        (hourly.totals["last_hour"] or 0) // _HOURS_PER_DAY + 1
    ) * _HOURS_PER_DAY
    start_hour = (
        end_hour - (history_weeks + 1) * _HOURS_PER_WEEK if hourly.count else end_hour
    )
    hour = col("hour")
    actual = col("actual_flows")
    day = date_from_unix_date(floor(hour / _HOURS_PER_DAY).cast("int"))
    calendar = (
        flows.sparkSession.range(start_hour, end_hour, numPartitions=1)
        .toDF("hour")
        .join(hourly.rows, "hour", "left")
        .withColumn("actual_flows", zeroifnull("count"))
    )

    is_forecast = hour >= end_hour - _HOURS_PER_WEEK
    day_has_data = F.sum(actual).over(Window.partitionBy(day)) > 0
    hour_of_day = pmod(hour, lit(_HOURS_PER_DAY))
    predicted = coalesce(
        _trimmed_mean("known", Window.partitionBy(hour_of_day, weekday(day) >= 5)),
        _trimmed_mean("known", Window.partitionBy(hour_of_day)),
        lit(0.0),
    )
    return (
        calendar.withColumn("known", when(day_has_data & ~is_forecast, actual))
        .withColumn("predicted_flows", predicted)
        .filter(is_forecast)
        .select(
            timestamp_seconds(hour * HOUR).alias("hour_start"),
            actual,
            "predicted_flows",
        )
    )


def _trimmed_mean(column: str, window: WindowSpec) -> Column:
    """Return the mean, excluding the minimum and maximum if there are more than four values."""
    count = F.count(column).over(window)
    total = F.sum(column).over(window)
    extremes = F.min(column).over(window) + F.max(column).over(window)
    return when(count > 4, (total - extremes) / (count - 2)).otherwise(
        try_divide(total, count)
    )
