"""Traffic analyses of the flow history of a dataset."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.plans.traffic import capacity, packets, rankings, volumes
from wiretally.sinks import Store, scratch_store
from wiretally.sources.dataset import flow_records, read_recorded_packets


def hourly_traffic(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Overwrite the dashboard table of traffic per hour and protocol."""
    store = store or scratch_store(spark)
    store.replace(
        "hourly_traffic", volumes.hourly_traffic(flow_records(spark, data_dir))
    )
    return store.read("hourly_traffic")


def host_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all hosts with their traffic totals, peer count and first and last seen times."""
    return volumes.host_traffic_profile(flow_records(spark, data_dir))


def subnet_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic between /24 subnets."""
    return volumes.subnet_traffic_matrix(flow_records(spark, data_dir))


def monthly_service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each web service's share of monthly bytes and its month-over-month growth."""
    return volumes.monthly_service_share(flow_records(spark, data_dir))


def flow_share_of_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flow with its source's aggregates."""
    return volumes.flow_share_of_source(flow_records(spark, data_dir))


def largest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 flows with the most bytes."""
    return rankings.largest_flows(flow_records(spark, data_dir))


def top_flows_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flows with the three largest byte counts per source, including ties."""
    return rankings.top_flows_per_source(flow_records(spark, data_dir))


def top_talkers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten sources with the most bytes on each day."""
    return rankings.top_talkers_per_day(flow_records(spark, data_dir))


def dominant_service_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's top web service by bytes."""
    return rankings.dominant_service_per_source(flow_records(spark, data_dir))


def stitch_long_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge flow records split by the exporter back into connections."""
    return capacity.stitch_long_flows(flow_records(spark, data_dir))


def peak_concurrent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak concurrent flow count per IP protocol, for firewall sizing."""
    return capacity.peak_concurrent_flows(flow_records(spark, data_dir))


def daily_p95_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak and 95th-percentile bandwidth, as used for link billing."""
    return capacity.daily_p95_bandwidth(flow_records(spark, data_dir))


def account_packet_messages(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Reconcile both topics, returning each message's verdict and its matching message, if any."""
    store = store or scratch_store(spark)
    reconciled = packets.write_reconciliation(
        read_recorded_packets(spark, data_dir), store
    )
    return reconciled.drop("sent_at", "protocol", "length", "ip", "port")


def reassemble_packets(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Reassemble packets from matched messages and write every message's verdict to `store`."""
    store = store or scratch_store(spark)
    reconciled = packets.write_reconciliation(
        read_recorded_packets(spark, data_dir), store
    )
    return packets.reassemble_packets(reconciled)
