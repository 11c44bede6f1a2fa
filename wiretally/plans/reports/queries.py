"""Standard reports on the flow history of a dataset.

Each of the ten reports also overwrites its result table in `store` (a scratch store by default).
"""

from pyspark.sql import DataFrame, SparkSession

from wiretally.plans.reports import standing
from wiretally.sinks import Store, scratch_store
from wiretally.sources.dataset import flow_records


def http_packet_size_by_source(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 1: average maximum and minimum packet size of HTTP flows per source."""
    return _publish_report("query1", spark, data_dir, store)


def interarrival_by_destination(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 2: average packet interarrival times per destination, for flows over one second."""
    return _publish_report("query2", spark, data_dir, store)


def slowest_flow_per_protocol(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 3: the flows with the most seconds per packet for each IP protocol."""
    return _publish_report("query3", spark, data_dir, store)


def dominant_end_reason_per_day(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 4: the most frequent flow end reason per day."""
    return _publish_report("query4", spark, data_dir, store)


def quiet_hours_rows(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 5: average minimum interarrival time for each hour with no small-packet flows.

    Each hour's row is repeated once per flow.
    """
    return _publish_report("query5", spark, data_dir, store, ordered=True)


def april_flow_time_by_endpoint(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 6: total flow duration in April per hour of day, source address and source port."""
    return _publish_report("query6", spark, data_dir, store)


def dominant_protocol_per_source_day(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 7: the dominant IP protocol per source and day."""
    return _publish_report("query7", spark, data_dir, store)


def slowest_flow_per_pair(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 8: the slowest flow with end reason 2 for each source-destination pair."""
    return _publish_report("query8", spark, data_dir, store)


def web_services_by_bytes_rows(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 9: the service of each April TCP flow that carries data, least used first."""
    return _publish_report("query9", spark, data_dir, store, ordered=True)


def udp_sources_high_octet(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Report 10: the UDP sources whose fourth octet is above 17."""
    return _publish_report("query10", spark, data_dir, store)


def quiet_hours_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 5 as a ranking, with one row per hour."""
    return standing.quiet_hours_by_hour(flow_records(spark, data_dir))


def web_services_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 9 as a ranking, with one row per service."""
    return standing.web_services_by_bytes(flow_records(spark, data_dir))


def _publish_report(
    table: str,
    spark: SparkSession,
    data_dir: str,
    store: Store | None,
    ordered: bool = False,
) -> DataFrame:
    """Write a report to its table and return the stored result.

    If `ordered`, return the computed DataFrame instead, since reading it back loses row order.
    """
    store = store or scratch_store(spark)
    report = standing.REPORTS[table](flow_records(spark, data_dir))
    store.replace(table, report)
    return report if ordered else store.read(table)
