"""Archive and validate messages from both topics. Input DataFrames contain decoded packets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, current_timestamp, isnull, when

from wiretally.functions.addresses import is_ipv4, is_port

_MESSAGE_METADATA_COLUMNS = (
    "side",
    "msg_partition",
    "msg_offset",
    "sent_at",
    "received_at",
)


def select_archive_columns(packets_df: DataFrame) -> DataFrame:
    """Select message metadata and the packet's string fields, and add an ingestion timestamp."""
    ingested_at = current_timestamp().alias("ingested_at")
    return packets_df.select(
        *_MESSAGE_METADATA_COLUMNS, "ip", "port", "protocol", "length", ingested_at
    )


def select_raw_messages(packets_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select raw payloads and metadata, including partition and offset, for debugging or replay."""
    return packets_df.select(*_MESSAGE_METADATA_COLUMNS, "value", *extra_columns)


def verdict() -> Column:
    """Return a message's validation status: the first failed check, or `ok`."""
    has_missing_field = (
        isnull("ip") | isnull("port") | isnull("protocol") | isnull("length")
    )
    return (
        when(~col("is_json"), "not_json")
        .when(has_missing_field, "missing_field")
        .when(~is_ipv4(col("ip")), "bad_ip")
        .when(~is_port(col("port")), "bad_port")
        .when(isnull("octets"), "bad_length")
        .otherwise("ok")
        .alias("verdict")
    )


def rejected_messages(packets_df: DataFrame) -> DataFrame:
    """Return the raw messages that failed validation, with the reason in `verdict`."""
    return select_raw_messages(packets_df, verdict()).filter(col("verdict") != "ok")


def count_by_validation_status(packets_df: DataFrame) -> DataFrame:
    """Count messages by side and validation status."""
    return packets_df.groupBy("side", verdict()).agg(count("*").alias("messages"))
