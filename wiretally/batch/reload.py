"""Full batch reload: rebuild the cleaned table and all ten result tables from raw flows.

Every step overwrites whole tables, so an interrupted run is safe to restart.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wiretally.batch import CLEANED_TABLE
from wiretally.plans.cleaning import clean_flows
from wiretally.plans.reports.standing import ORDERED_REPORTS, REPORTS
from wiretally.schemas import DETAIL_COLUMNS, MONTH_PARTITION_COLUMNS
from wiretally.session import run_concurrently
from wiretally.sinks import CatalogStore, Store
from wiretally.sinks.store import row_counts, partitioned_write_conf
from wiretally.sources.flow_csv import read_flows_csv

# Temp view that exposes the cleaned flows to ad hoc SQL.
SQL_VIEW = "ndf"


def store_cleaned_flows(
    flows: DataFrame,
    catalog: CatalogStore,
    show: bool = False,
    dropped: Collection[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Clean the raw flows, overwrite the cleaned table and return it as stored.

    The table is partitioned by month. Each task writes only a few months, so no shuffle is needed.
    """
    cleaned_df = clean_flows(flows, dropped)
    with partitioned_write_conf(flows.sparkSession):
        catalog.replace(CLEANED_TABLE, cleaned_df, MONTH_PARTITION_COLUMNS)
    stored_df = catalog.read(CLEANED_TABLE).select(*cleaned_df.columns)
    if show:
        stored_df.printSchema()
        stored_df.show(5, truncate=False)
    return stored_df


def prepare(
    spark: SparkSession, csv_path: str, catalog: CatalogStore, show: bool = False
) -> DataFrame:
    """Overwrite the cleaned table with flows from a CSV file or directory."""
    return store_cleaned_flows(read_flows_csv(spark, csv_path), catalog, show)


def open_cleaned_flows(catalog: CatalogStore) -> DataFrame:
    """Return the cleaned table and register it as the temp view `SQL_VIEW`."""
    flows = catalog.read(CLEANED_TABLE)
    flows.createOrReplaceTempView(SQL_VIEW)
    return flows


def publish(
    catalog: CatalogStore, results_store: Store, show: bool = False
) -> DataFrame:
    """Rebuild the ten result tables from the cleaned table and return their row counts."""
    flows = open_cleaned_flows(catalog)
    run_concurrently(
        catalog.spark,
        lambda name: results_store.replace(name, REPORTS[name](flows)),
        REPORTS,
    )
    if show:
        for table, build_report in REPORTS.items():
            print(table)
            # Stored tables are unordered, so recompute ranked reports to show their top rows.
            report_df = (
                build_report(flows)
                if table in ORDERED_REPORTS
                else results_store.read(table)
            )
            report_df.show(10, truncate=False)
    return results_store.row_counts(REPORTS)


def prepare_and_publish(
    spark: SparkSession,
    csv_path: str,
    catalog: CatalogStore,
    results_store: Store,
    show: bool = False,
) -> DataFrame:
    """Run `prepare` and `publish`, and return the row counts of the cleaned and result tables."""
    cleaned_df = prepare(spark, csv_path, catalog, show)
    return row_counts({CLEANED_TABLE: cleaned_df}).unionByName(
        publish(catalog, results_store, show)
    )
