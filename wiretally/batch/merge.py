"""Upsert new CSV files into a cleaned table with one row per flow.

Every row carries lineage columns. The record retained for a flow therefore does not depend on
the order in which files are merged, and merging a file is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnull, lit, unix_seconds, when

from wiretally.batch import CLEANED_TABLE
from wiretally.functions.epochs import utc_date
from wiretally.functions.nulls import all_not_null
from wiretally.operators.versions import keep_latest_version, split_duplicate_candidates
from wiretally.plans.cleaning import clean_flows
from wiretally.schemas import (
    DAY_PARTITION_COLUMNS,
    FLOW_DEDUP_KEYS,
    FLOW_VERSION_COLUMNS,
    FLOW_TYPES,
)
from wiretally.session import run_concurrently
from wiretally.sinks import Store
from wiretally.sinks.store import rebalance_for_write, partitioned_write_conf
from wiretally.sinks.upsert import upsert
from wiretally.sources.flow_csv import parse_flows
from wiretally.workspace import release_scratch_tables, create_scratch_table

UNIDENTIFIED_TABLE = "unidentified_flows"

# Lineage columns in order of precedence; all null for rows from the initial load.
_LINEAGE_COLUMN_TYPES = {
    "delivered_at": "timestamp",
    "file_name": "string",
    "line_no": "bigint",
}
_DELIVERY_PARTITION_COLUMNS = ("delivery_day",)


def init_merged_table(flows: DataFrame, store: Store) -> None:
    """Overwrite the cleaned table with the latest version of each raw flow.

    Records with a null key or start time cannot be merged and overwrite `UNIDENTIFIED_TABLE`.
    """
    null_lineage = (
        lit(None).cast(data_type).alias(name)
        for name, data_type in _LINEAGE_COLUMN_TYPES.items()
    )
    df = flows.select(*FLOW_TYPES, *null_lineage)
    unique_df, remaining_df = split_duplicate_candidates(
        df, FLOW_DEDUP_KEYS, keyless_in_rest=True
    )
    deduplicated_df = clean_flows(
        _get_latest_records(
            _filter_keyed_rows(unique_df, "kept"),
            _filter_keyed_rows(remaining_df, "kept"),
        )
    )
    write_specs = (
        (
            CLEANED_TABLE,
            rebalance_for_write(deduplicated_df, DAY_PARTITION_COLUMNS),
            DAY_PARTITION_COLUMNS,
        ),
        (
            UNIDENTIFIED_TABLE,
            _filter_unkeyed_rows(clean_flows(remaining_df)),
            _DELIVERY_PARTITION_COLUMNS,
        ),
    )
    with partitioned_write_conf(store.spark):
        run_concurrently(store.spark, lambda spec: store.replace(*spec), write_specs)
    release_scratch_tables(remaining_df)


def merge_exports(lines: DataFrame, store: Store, staging_dir: str) -> None:
    """Upsert flows from CSV export lines, rewriting only the affected day partitions.

    CSV records take precedence over the initial load, and later deliveries over earlier ones.
    `outcome` records whether a flow was `kept` from the initial load, `updated` or `inserted`.
    To resume an interrupted run, call this again with the same `staging_dir`.
    """
    updates_df = create_scratch_table(
        clean_flows(parse_flows(lines, *_LINEAGE_COLUMN_TYPES))
    )
    merge_specs = (
        (
            CLEANED_TABLE,
            _filter_keyed_rows(updates_df, "inserted"),
            DAY_PARTITION_COLUMNS,
            _merge_flows,
        ),
        (
            UNIDENTIFIED_TABLE,
            _filter_unkeyed_rows(updates_df),
            _DELIVERY_PARTITION_COLUMNS,
            _merge_lines,
        ),
    )
    with partitioned_write_conf(store.spark):
        run_concurrently(
            store.spark, lambda spec: upsert(store, *spec, staging_dir), merge_specs
        )


def _filter_keyed_rows(df: DataFrame, outcome: str) -> DataFrame:
    return df.filter(all_not_null(*FLOW_DEDUP_KEYS)).withColumn("outcome", lit(outcome))


def _filter_unkeyed_rows(df: DataFrame) -> DataFrame:
    delivery_day = utc_date(unix_seconds("delivered_at")).cast("string")
    return df.filter(~all_not_null(*FLOW_DEDUP_KEYS)).withColumn(
        "delivery_day", delivery_day
    )


def _get_latest_records(unique_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    in_first_load = bool_or(col("outcome") != "inserted").alias("in_first_load")
    latest_df = keep_latest_version(
        candidates_df,
        FLOW_DEDUP_KEYS,
        [*_LINEAGE_COLUMN_TYPES, *FLOW_VERSION_COLUMNS],
        in_first_load,
    )
    outcome = (
        when(isnull("file_name"), "kept")
        .when(col("in_first_load"), "updated")
        .otherwise("inserted")
    )
    return unique_df.unionByName(
        latest_df.withColumn("outcome", outcome).drop("in_first_load")
    )


def _merge_flows(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    return _get_latest_records(
        *split_duplicate_candidates(existing.unionByName(delivered), FLOW_DEDUP_KEYS)
    )


def _merge_lines(existing: DataFrame, delivered: DataFrame) -> DataFrame:
    return existing.unionByName(delivered).dropDuplicates(list(_LINEAGE_COLUMN_TYPES))
