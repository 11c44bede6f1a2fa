"""Jobs that process a dataset's raw packet capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wiretally.operators.combining import union_all
from wiretally.plans.capture import connections
from wiretally.sinks import Store, scratch_store
from wiretally.sources.dataset import captured_packets
from wiretally.sources.packets import decode_packets
from wiretally.sources.topics import FileSource, LiveSource
from wiretally.workspace import create_scratch_dir, create_scratch_table

PUBLISH_COUNTS_TABLE = "published_packet_counts"
CAPTURED_FLOWS_TABLE = "captured_flows"


def publish_captured_packets(
    spark: SparkSession,
    data_dir: str,
    source: LiveSource | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Publish two messages per IPv4 packet and return the messages read back from the topics.

    `source` defaults to a scratch directory. Publishing to a directory is idempotent per dataset,
    even if the call is interrupted or retried. The skipped packet count is written to `store`.
    """
    source = source or FileSource(spark, create_scratch_dir(spark, "topics"))
    counts = source.publish_packets(captured_packets(spark, data_dir), name=data_dir)
    (store or scratch_store(spark)).replace(PUBLISH_COUNTS_TABLE, counts)
    return union_all(
        decode_packets(source.stored(side), side).select(
            lit(topic).alias("topic"),
            "sent_at",
            col("value").cast("string"),
            *("ip", "port", "protocol", "length"),
        )
        for side, topic in source.topics.items()
    )


def build_flows_from_packets(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Aggregate captured packets into bidirectional flow records and overwrite their table."""
    store = store or scratch_store(spark)
    store.replace(
        CAPTURED_FLOWS_TABLE,
        connections.flow_records(captured_packets(spark, data_dir)),
    )
    return store.read(CAPTURED_FLOWS_TABLE)


def find_port_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that probe 20+ ports on one target in a minute, and the ports that responded."""
    attempts = connections.build_connections(captured_packets(spark, data_dir))
    return connections.detect_port_scans(
        create_scratch_table(attempts.drop("src_port", "protocol"))
    )
