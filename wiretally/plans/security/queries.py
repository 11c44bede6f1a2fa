"""Security analyses of the flow history of a dataset."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.plans.security import behaviour, relays
from wiretally.sources.dataset import flow_records


def fan_out_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scanners: sources with 20 or more destinations in a clock hour."""
    return behaviour.fan_out_sources(flow_records(spark, data_dir))


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that contact the same destination at nearly constant intervals."""
    return behaviour.beaconing_pairs(flow_records(spark, data_dir))


def upload_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a source sent over ten times what it received."""
    return behaviour.upload_heavy_sources(flow_records(spark, data_dir))


def source_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a source's byte volume exceeded three times its baseline."""
    return behaviour.source_volume_spikes(flow_records(spark, data_dir))


def new_pairs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and known address pairs per day."""
    return behaviour.new_pairs_per_day(flow_records(spark, data_dir))


def flow_relay_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that open a flow to a third host within ten seconds of receiving one."""
    return relays.flow_relay_hosts(flow_records(spark, data_dir))
