"""Readers for a dataset: a directory of five Parquet tables of recorded network traffic.

`flow_records` is the typed flow history and `flow_exports` an archive of raw CSV files, one
per row. `src_packets` and `dst_packets` are recordings of the two packet topics, and
`captured_packets` is a raw capture. Each table is a file or directory named `<table>.parquet`.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from wiretally.operators.combining import union_all
from wiretally.schemas import (
    CAPTURE_SCHEMA,
    EXPORT_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_FLOW_SCHEMA,
    SIDES,
)
from wiretally.sources.archive import restore_exports
from wiretally.sources.exports import split_archive_lines
from wiretally.sources.packets import decode_packets
from wiretally.sources.recording import RecordedFeed
from wiretally.workspace import create_scratch_dir


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RAW_FLOW_SCHEMA).parquet(
        f"{data_dir}/flow_records.parquet"
    )


def flow_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{data_dir}/flow_exports.parquet")


def captured_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CAPTURE_SCHEMA).parquet(
        f"{data_dir}/captured_packets.parquet"
    )


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_and_repartition_lines(flow_exports(spark, data_dir))


def split_and_repartition_lines(exports: DataFrame) -> DataFrame:
    """Split archived exports into lines and repartition to spread large files across tasks."""
    return split_archive_lines(exports).repartition(
        "file_name", floor(col("line_no") / 1_000)
    )


def prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a scratch directory and return its path."""
    landing_dir = create_scratch_dir(spark, "landing")
    restore_exports(flow_exports(spark, data_dir), landing_dir)
    return landing_dir


def read_recorded_messages(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path(data_dir, side))


def read_recorded_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded messages of both topics as a single batch DataFrame."""
    return union_all(
        decode_packets(read_recorded_messages(spark, data_dir, side), side)
        for side in SIDES
    )


def build_recorded_feed(
    spark: SparkSession,
    data_dir: str,
    sides: Iterable[str] = SIDES,
    min_slices: int = 1,
    folder: str | None = None,
) -> RecordedFeed:
    """Build a feed that replays the recorded topics for `sides` to streaming jobs."""
    paths = {side: topic_path(data_dir, side) for side in sides}
    return RecordedFeed(spark, paths, min_slices, folder)


def topic_path(data_dir: str, side: str) -> str:
    return f"{data_dir}/{side}_packets.parquet"
