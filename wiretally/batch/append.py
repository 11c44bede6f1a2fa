"""Incrementally load CSV deliveries into the cleaned table and refresh the daily reports.

The table is partitioned by day, then by delivery. Appending a delivery never rewrites existing
data, and retries are idempotent: a rerun overwrites the interrupted attempt's partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from wiretally.batch import CLEANED_TABLE
from wiretally.plans.cleaning import clean_flows
from wiretally.plans.reports.standing import REPORTS
from wiretally.schemas import DAY_PARTITION_COLUMNS
from wiretally.session import run_concurrently
from wiretally.sinks import Store
from wiretally.sinks.store import (
    rebalance_for_write,
    list_partitions,
    partitioned_write_conf,
)
from wiretally.sources.exports import list_exports, read_listed_lines
from wiretally.sources.flow_csv import parse_flows

DAILY_REPORTS = ("query4", "query7")

# Audit tables that track what the directory watcher and refresh jobs have loaded.
LOADED_FILES_TABLE = "loaded_files"
REFRESHED_DAYS_TABLE = "refreshed_days"
REFRESHED_FILES_TABLE = "refreshed_files"

_PARTITION_COLUMNS = (*DAY_PARTITION_COLUMNS, "delivery")


def init_incremental_table(flows_df: DataFrame, store: Store) -> None:
    """Initialize the cleaned table from historical raw flows."""
    if store.exists(REFRESHED_DAYS_TABLE) or store.exists(LOADED_FILES_TABLE):
        raise ValueError(
            "The store already has deliveries, which a new start would lose"
        )
    history_df = flows_df.withColumn("file_name", lit(None).cast("string"))
    with partitioned_write_conf(flows_df.sparkSession):
        store.replace(
            CLEANED_TABLE, _prepare_delivery(history_df, "history"), _PARTITION_COLUMNS
        )


def append_delivery(lines_df: DataFrame, delivery_id: str, store: Store) -> list[Row]:
    """Append flows parsed from CSV lines and return the affected day partitions.

    `delivery_id` must be unique to this delivery.
    """
    observation = Observation()
    flows_df = _prepare_delivery(parse_flows(lines_df, "file_name"), delivery_id)
    observed_df = flows_df.observe(
        observation, collect_set(struct(*DAY_PARTITION_COLUMNS)).alias("days")
    )
    with partitioned_write_conf(lines_df.sparkSession):
        store.replace_partitions(CLEANED_TABLE, observed_df, _PARTITION_COLUMNS)
    return observation.get["days"]


def read_delivery(delivery_id: str, days: Sequence[Row], store: Store) -> DataFrame:
    """Read one delivery's partitions without scanning the rest of the table."""
    partitions = [Row(**day.asDict(), delivery=delivery_id) for day in days]
    return store.read_partitions(CLEANED_TABLE, partitions)


def rebuild_daily_reports(store: Store, result_store: Store) -> None:
    """Fully rebuild both daily reports, partitioned by day to allow incremental overwrites."""
    flows_df = store.read(CLEANED_TABLE)

    def rebuild_report(table: str) -> None:
        result_store.replace(
            table,
            rebalance_for_write(REPORTS[table](flows_df), DAY_PARTITION_COLUMNS),
            DAY_PARTITION_COLUMNS,
        )

    with partitioned_write_conf(store.spark):
        run_concurrently(store.spark, rebuild_report, DAILY_REPORTS)


def filter_unloaded_files(files_df: DataFrame, store: Store) -> DataFrame:
    """Return rows whose `file_name` has not contributed flows to a committed refresh."""
    last_batch_id = _get_last_batch_id(store)
    if not last_batch_id:
        return files_df
    loaded_df = store.read(REFRESHED_FILES_TABLE).filter(
        col("batch_id") <= last_batch_id
    )
    return files_df.join(loaded_df, "file_name", "left_anti")


def refresh_from_folder(input_dir: str, store: Store, result_store: Store) -> int:
    """Run `refresh_daily_reports` on a directory, selecting new files by name before reading any."""
    new_files_df = filter_unloaded_files(list_exports(store.spark, input_dir), store)
    return refresh_daily_reports(read_listed_lines(new_files_df), store, result_store)


def refresh_daily_reports(
    lines_df: DataFrame, store: Store, result_store: Store
) -> int:
    """Load new CSV files and recompute the daily reports for the affected days.

    Returns the number of affected days. A refresh is committed once it is recorded in
    `REFRESHED_DAYS_TABLE`; until then the next call retries it, including any newly arrived files.
    """
    batch_id = _get_last_batch_id(store) + 1
    delivery_id = f"refresh-{batch_id}"
    affected_days = append_delivery(
        filter_unloaded_files(lines_df, store), delivery_id, store
    )
    if not affected_days:
        return 0

    if all(
        result_store.is_partitioned(table, DAY_PARTITION_COLUMNS)
        for table in DAILY_REPORTS
    ):
        _overwrite_report_partitions(
            store.read_partitions(CLEANED_TABLE, affected_days), result_store
        )
    else:
        rebuild_daily_reports(store, result_store)
    appended_df = read_delivery(delivery_id, affected_days, store)
    store.replace_batch(
        REFRESHED_FILES_TABLE, appended_df.select("file_name").distinct(), batch_id
    )
    store.replace_batch(
        REFRESHED_DAYS_TABLE,
        appended_df.select(*DAY_PARTITION_COLUMNS).distinct(),
        batch_id,
    )
    return len(affected_days)


def refreshed_days(store: Store) -> list[Row]:
    """List the day partitions updated by any committed refresh."""
    if not store.exists(REFRESHED_DAYS_TABLE):
        return []
    return list_partitions(store.read(REFRESHED_DAYS_TABLE), DAY_PARTITION_COLUMNS)


def _prepare_delivery(flows_df: DataFrame, delivery_id: str) -> DataFrame:
    return rebalance_for_write(clean_flows(flows_df), DAY_PARTITION_COLUMNS).withColumn(
        "delivery", lit(delivery_id)
    )


def _overwrite_report_partitions(flows_df: DataFrame, result_store: Store) -> None:
    def overwrite_partitions(table: str) -> None:
        result_store.replace_partitions(
            table,
            rebalance_for_write(REPORTS[table](flows_df), DAY_PARTITION_COLUMNS),
            DAY_PARTITION_COLUMNS,
        )

    with partitioned_write_conf(flows_df.sparkSession):
        run_concurrently(flows_df.sparkSession, overwrite_partitions, DAILY_REPORTS)


def _get_last_batch_id(store: Store) -> int:
    if not store.exists(REFRESHED_DAYS_TABLE):
        return 0
    return store.read(REFRESHED_DAYS_TABLE).agg(F.max("batch_id")).first()[0] or 0
