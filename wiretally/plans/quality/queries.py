"""Data quality checks for the tables in a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiretally.operators.combining import union_all
from wiretally.plans.quality import csv_files, records, topics
from wiretally.schemas import FLOW_DEDUP_KEYS, FLOW_VERSION_COLUMNS, SIDES
from wiretally.sinks import Store, scratch_store
from wiretally.sources.archive import with_archived_names
from wiretally.sources.dataset import (
    flow_exports,
    flow_records,
    prepare_landing_folder,
    read_recorded_messages,
    read_recorded_packets,
)
from wiretally.sources.exports import read_export_lines


def flow_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flow records that violate each validation rule, per day."""
    return records.flow_quality_by_day(flow_records(spark, data_dir))


def deduplicate_flows(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the deduplicated flow records and return each flow's keys, version and copy count."""
    store = store or scratch_store(spark)
    store.replace(
        "unique_flows", records.deduplicate_flows(flow_records(spark, data_dir))
    )
    return store.read("unique_flows").select(
        *FLOW_DEDUP_KEYS, *FLOW_VERSION_COLUMNS, "copies"
    )


def infer_flow_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the CSV exports from all their values."""
    return csv_files.infer_column_types(
        read_export_lines(spark, prepare_landing_folder(spark, data_dir))
    )


def flow_csv_rejects(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Quarantine malformed lines from the CSV exports."""
    store = store or scratch_store(spark)
    rejected = csv_files.find_rejected_lines(
        read_export_lines(spark, prepare_landing_folder(spark, data_dir))
    )
    csv_files.write_quarantine(
        with_archived_names(rejected, flow_exports(spark, data_dir)), store
    )
    return store.read(csv_files.QUARANTINE_TABLE)


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays and out-of-order messages per topic partition, for tuning watermarks."""
    messages = union_all(
        read_recorded_messages(spark, data_dir, side).withColumn("side", lit(side))
        for side in SIDES
    )
    return topics.message_delay_report(messages)


def reconcile_packet_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the packets missing from one of the two topics, per minute."""
    return topics.reconcile_packet_topics(read_recorded_packets(spark, data_dir))
