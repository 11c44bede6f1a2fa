"""Batch jobs that run on a dataset.

Result tables are written to `store`, which defaults to a scratch store. Functions that take a
`catalog` overwrite its `cleaned_data` table, by default in the session's current database.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wiretally.batch import CLEANED_TABLE, append, merge, other_columns, reload
from wiretally.schemas import (
    DAY_PARTITION_COLUMNS,
    FLOW_DEDUP_KEYS,
    FLOW_VERSION_COLUMNS,
)
from wiretally.sinks import CatalogStore, Store, scratch_store
from wiretally.sinks.store import partition_filter
from wiretally.sources.dataset import (
    read_archived_lines,
    flow_exports,
    flow_records,
    prepare_landing_folder,
    split_and_repartition_lines,
)
from wiretally.workspace import create_scratch_dir


def prepare_flows(
    spark: SparkSession,
    data_dir: str,
    catalog: CatalogStore | None = None,
    show: bool = False,
) -> DataFrame:
    """Load the CSV exports into the cleaned table that the reports read."""
    catalog = catalog or CatalogStore(spark)
    return reload.prepare(spark, prepare_landing_folder(spark, data_dir), catalog, show)


def load_flows_with_other_columns(
    spark: SparkSession,
    data_dir: str,
    catalog: CatalogStore | None = None,
    dropped: Collection[str] = (),
) -> DataFrame:
    """Load the CSV exports with their extra columns and return statistics for those columns."""
    catalog = catalog or CatalogStore(spark)
    landing_dir = prepare_landing_folder(spark, data_dir)
    cleaned_df = other_columns.prepare_with_other_columns(landing_dir, catalog, dropped)
    return other_columns.describe_other_columns(cleaned_df)


def build_cleaned_flow_table(
    spark: SparkSession, data_dir: str, catalog: CatalogStore | None = None
) -> DataFrame:
    """Store the typed flow history as the cleaned table, partitioned by month."""
    catalog = catalog or CatalogStore(spark)
    return reload.store_cleaned_flows(flow_records(spark, data_dir), catalog)


def publish_flow_reports(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    catalog: CatalogStore | None = None,
    show: bool = False,
) -> DataFrame:
    """Store the flow history, overwrite all ten result tables and return their row counts."""
    catalog = catalog or CatalogStore(spark)
    reload.store_cleaned_flows(flow_records(spark, data_dir), catalog)
    return reload.publish(catalog, store or scratch_store(spark), show)


def run_batch_jobs(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    catalog: CatalogStore | None = None,
) -> DataFrame:
    """Load the CSV exports, build all ten result tables and return every table's row count."""
    catalog = catalog or CatalogStore(spark)
    store = store or scratch_store(spark)
    return reload.prepare_and_publish(
        spark, prepare_landing_folder(spark, data_dir), catalog, store
    )


def merge_flow_exports(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Store the flow history, upsert the CSV exports and return each flow's merge outcome."""
    store = store or scratch_store(spark)
    merge.init_merged_table(flow_records(spark, data_dir), store)
    merge.merge_exports(
        read_archived_lines(spark, data_dir), store, create_scratch_dir(spark, "merge")
    )
    return store.read(CLEANED_TABLE).select(
        *FLOW_DEDUP_KEYS, *FLOW_VERSION_COLUMNS, "outcome", "file_name"
    )


def refresh_daily_reports(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Store the history and its daily reports, append new CSV exports and refresh affected days.

    Returns the top protocol per source and day, with a `refreshed` flag for the affected days.
    """
    store = store or scratch_store(spark)
    if not store.exists(append.REFRESHED_DAYS_TABLE):
        append.init_incremental_table(flow_records(spark, data_dir), store)
        append.rebuild_daily_reports(store, store)
    new_exports = append.filter_unloaded_files(flow_exports(spark, data_dir), store)
    if not new_exports.isEmpty():
        append.refresh_daily_reports(
            split_and_repartition_lines(new_exports), store, store
        )
    is_refreshed = partition_filter(append.refreshed_days(store)).eqNullSafe(True)
    return store.read("query7").select(
        "proto", "src_ip", *DAY_PARTITION_COLUMNS, is_refreshed.alias("refreshed")
    )
