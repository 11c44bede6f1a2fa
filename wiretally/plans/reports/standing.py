"""Standard report definitions. Each accepts raw or cleaned flows; days and hours are in UTC."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    try_divide,
)

from wiretally.functions.addresses import fourth_octet
from wiretally.functions.epochs import day_parts, hour_of_day, utc_date
from wiretally.operators.ordering import top_n, with_row_number, repeat_in_order
from wiretally.operators.ranking import (
    dominant_category,
    top_n_per_group,
    top_n_per_group_with_ties,
)
from wiretally.schemas import DAY_PARTITION_COLUMNS, TCP, UDP

APRIL = 4
_NUM_HOUR_BUCKETS = 25


def http_packet_size_by_source(
    flows: DataFrame, application: str = "HTTP"
) -> DataFrame:
    """Average the maximum and minimum packet sizes per source for one application protocol."""
    return (
        flows.filter(col("application_protocol") == application)
        .groupBy("src_ip")
        .agg(
            avg("max_ps").alias("avg_max_packet_size"),
            avg("min_ps").alias("avg_min_packet_size"),
        )
    )


def interarrival_by_destination(
    flows: DataFrame, duration_threshold: float = 1.0
) -> DataFrame:
    """Average the maximum and minimum packet interarrival times per destination.

    Only flows longer than `duration_threshold` seconds are included.
    """
    return (
        flows.filter(col("flowDuration") > duration_threshold)
        .groupBy("dst_ip")
        .agg(
            avg("max_piat").alias("avg_max_interarrival_time"),
            avg("min_piat").alias("avg_min_interarrival_time"),
        )
    )


def slowest_flow_per_protocol(flows: DataFrame) -> DataFrame:
    """Return the flows with the most seconds per packet for each IP protocol, including ties."""
    with_pace = flows.withColumn("pace", _seconds_per_packet())
    return top_n_per_group_with_ties(with_pace, ["proto"], "pace").select(
        "proto", "src_ip", "dst_ip", "flowDuration", "pktTotalCount"
    )


def dominant_end_reason_per_day(flows: DataFrame) -> DataFrame:
    """Return the most frequent end reason per day, counting only flows with a non-null key."""
    dominant = dominant_category(
        _with_day(flows), ["day"], "flowEndReason", count("flow_key")
    )
    return dominant.withColumns(day_parts(col("day"))).select(
        *DAY_PARTITION_COLUMNS, "flowEndReason"
    )


def quiet_hours_by_hour(flows: DataFrame, size_threshold: float = 30.0) -> DataFrame:
    """Rank the hours of day in which every flow's average packet size exceeds `size_threshold`.

    Hours are sorted by average minimum packet interarrival time, ascending.
    """
    hours = _aggregate_quiet_hours(flows, size_threshold)
    return top_n(hours, _quiet_hours_order(), _NUM_HOUR_BUCKETS).drop("hour")


def quiet_hours_rows(flows: DataFrame, size_threshold: float = 30.0) -> DataFrame:
    """Return the hours from `quiet_hours_by_hour` in the same order, repeated once per flow."""
    repeated = repeat_in_order(
        _aggregate_quiet_hours(flows, size_threshold), _quiet_hours_order(), "flows"
    )
    return repeated.select("start_hour_of_day", "avg_min_piat")


def flow_time_by_endpoint(flows: DataFrame, month: int = APRIL) -> DataFrame:
    """Sum flow duration per hour of day, source address and port, for `month` across all years."""
    return (
        _filter_month(flows, month)
        .filter(isnotnull("flowDuration"))
        .groupBy(
            hour_of_day(col("flowStart")).alias("start_hour_of_day"),
            "src_ip",
            "src_port",
        )
        .agg(F.sum("flowDuration").alias("sum_flow"))
        .withColumn("start_hour_of_day", col("start_hour_of_day").cast("string"))
    )


def dominant_protocol_per_source_day(flows: DataFrame) -> DataFrame:
    """Return the IP protocol with the highest sum of maximum packet sizes per source and day."""
    dominant = dominant_category(
        _with_day(flows), ["src_ip", "day"], "proto", F.sum("max_ps")
    )
    return dominant.withColumns(day_parts(col("day"))).select(
        "proto", "src_ip", *DAY_PARTITION_COLUMNS
    )


def slowest_flow_per_pair(flows: DataFrame, end_reason: int = 2) -> DataFrame:
    """Return each address pair's flow with the most seconds per packet, for one end reason."""
    tiebreakers = map(asc_nulls_last, ("flow_key", "flowDuration", "pktTotalCount"))
    slowest = top_n_per_group(
        flows.filter(col("flowEndReason") == end_reason),
        ["src_ip", "dst_ip"],
        [desc_nulls_last(_seconds_per_packet()), *tiebreakers],
    )
    return slowest.select(
        "flowDuration", "pktTotalCount", "src_ip", "dst_ip", "flowEndReason"
    )


def web_services_by_bytes(
    flows: DataFrame, month: int = APRIL, size_threshold: float = 45.0
) -> DataFrame:
    """Rank web services by total TCP bytes, ascending, for `month` across all years.

    Only flows above `size_threshold` bytes per packet count, which excludes handshake-only flows.
    """
    ranked = with_row_number(
        _aggregate_service_bytes(flows, month, size_threshold),
        _service_bytes_order(),
        "place",
    )
    return ranked.withColumn("place", col("place").cast("int"))


def web_services_by_bytes_rows(
    flows: DataFrame, month: int = APRIL, size_threshold: float = 45.0
) -> DataFrame:
    """Return the services from `web_services_by_bytes` in rank order, repeated once per flow."""
    services = _aggregate_service_bytes(flows, month, size_threshold)
    return repeat_in_order(services, _service_bytes_order(), "flows").select(
        "web_service"
    )


def udp_sources_high_octet(flows: DataFrame, threshold: int = 17) -> DataFrame:
    """Return the distinct UDP source addresses whose fourth octet exceeds `threshold`."""
    return (
        flows.filter(col("proto") == UDP)
        .select("proto", "src_ip", fourth_octet(col("src_ip")).alias("last_octet"))
        .filter(col("last_octet") > threshold)
        .distinct()
    )


# Reports keyed by the name of the result table that dashboards read.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "query1": http_packet_size_by_source,
    "query2": interarrival_by_destination,
    "query3": slowest_flow_per_protocol,
    "query4": dominant_end_reason_per_day,
    "query5": quiet_hours_rows,
    "query6": flow_time_by_endpoint,
    "query7": dominant_protocol_per_source_day,
    "query8": slowest_flow_per_pair,
    "query9": web_services_by_bytes_rows,
    "query10": udp_sources_high_octet,
}
ORDERED_REPORTS = ("query5", "query9")


def _seconds_per_packet() -> Column:
    return try_divide("flowDuration", "pktTotalCount")


def _with_day(flows: DataFrame) -> DataFrame:
    return flows.withColumn("day", utc_date(col("flowStart")))


def _filter_month(flows: DataFrame, month: int) -> DataFrame:
    """Filter to one month, using the partition column if present to enable partition pruning."""
    if "start_month" in flows.columns:
        return flows.filter(col("start_month") == f"{month:02d}")
    return flows.filter(F.month(utc_date(col("flowStart"))) == month)


def _aggregate_quiet_hours(flows: DataFrame, size_threshold: float) -> DataFrame:
    return (
        flows.withColumn("hour", hour_of_day(col("flowStart")))
        .groupBy("hour")
        .agg(
            col("hour").cast("string").alias("start_hour_of_day"),
            count("*").alias("flows"),
            F.min("avg_ps").alias("min_avg_ps"),
            avg("min_piat").alias("avg_min_piat"),
        )
        .filter(col("min_avg_ps") > size_threshold)
    )


def _quiet_hours_order() -> list[Column]:
    return [asc_nulls_first("avg_min_piat"), asc_nulls_last("hour")]


def _aggregate_service_bytes(
    flows: DataFrame, month: int, size_threshold: float
) -> DataFrame:
    return (
        _filter_month(flows, month)
        .filter(col("proto") == TCP)
        .filter(try_divide("octetTotalCount", "pktTotalCount") > size_threshold)
        .groupBy("web_service")
        .agg(count("*").alias("flows"), F.sum("octetTotalCount").alias("sum_bytes"))
    )


def _service_bytes_order() -> list[Column]:
    return [asc("sum_bytes"), asc_nulls_last("web_service")]
