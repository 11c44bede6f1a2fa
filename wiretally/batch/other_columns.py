"""Build a cleaned table that also keeps extra CSV columns outside the flow schema."""

import re
from collections.abc import Collection, Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    get,
    inline,
    lit,
    nullif,
    struct,
)
from pyspark.sql.types import StringType, StructField

from wiretally.batch.reload import store_cleaned_flows
from wiretally.plans.cleaning import clean_flows
from wiretally.plans.quality.csv_files import infer_column_types
from wiretally.schemas import DETAIL_COLUMNS, FLOW_TYPES
from wiretally.sinks import CatalogStore
from wiretally.sources.exports import read_export_lines
from wiretally.sources.flow_csv import parse_flows

_COLUMN_STATS_SCHEMA = """column_name string, stored_type string, value_count bigint, null_count bigint,
    min_value double, max_value double, sum_value double"""
_MAX_COLUMN_NAME_LENGTH = 100


def prepare_with_other_columns(
    csv_path: str,
    catalog: CatalogStore,
    dropped: Collection[str] = DETAIL_COLUMNS,
    show: bool = False,
) -> DataFrame:
    """Overwrite the cleaned table, keeping every extra CSV column that is not in `dropped`.

    A first pass infers each column's narrowest type across all files. Empty fields and missing
    columns become null. Names that are invalid or ambiguous in a catalog are sanitized; the
    column comment always holds the original header name.
    """
    lines = read_export_lines(catalog.spark, csv_path)
    extra_columns_df = infer_column_types(lines).filter(
        ~col("column_name").isin(*FLOW_TYPES, *dropped)
    )
    column_types = dict(
        sorted(extra_columns_df.select("column_name", "inferred_type").collect())
    )
    sanitized_names = _sanitize_column_names(
        column_types, taken=clean_flows(parse_flows(lines)).columns
    )

    def parse_column(name: str) -> Column:
        raw_value = get("fields", array_position("header", name).cast("int") - 1)
        value = nullif(raw_value, lit("")).try_cast(column_types[name])
        return value.alias(sanitized_names[name], metadata={"comment": name})

    return store_cleaned_flows(
        parse_flows(lines, *map(parse_column, column_types)), catalog, show, dropped=()
    )


def describe_other_columns(cleaned_df: DataFrame) -> DataFrame:
    """Return the type, non-null and null counts, min, max and sum of each extra column."""

    def build_column_stats(field: StructField) -> Column:
        value = col(field.name)
        numeric_value = (lit(None) if field.dataType == StringType() else value).cast(
            "double"
        )
        return struct(
            lit(field.metadata["comment"]),
            lit(field.dataType.simpleString()),
            *(F.count(value), count_if(value.isNull())),
            *(F.min(numeric_value), F.max(numeric_value), F.sum(numeric_value)),
        ).cast(f"struct<{_COLUMN_STATS_SCHEMA}>")

    column_stats = (
        build_column_stats(field)
        for field in cleaned_df.schema
        if "comment" in field.metadata
    )
    stats_array = array(*column_stats).cast(f"array<struct<{_COLUMN_STATS_SCHEMA}>>")
    return cleaned_df.agg(stats_array.alias("figures")).select(inline("figures"))


def _sanitize_column_names(
    names: Iterable[str], taken: Iterable[str]
) -> dict[str, str]:
    """Map names to catalog-safe ones: unique ignoring case, with only letters, digits and `_`."""
    used_names = {name.lower() for name in taken}
    sanitized_names = {}
    for name in names:
        base_name = (
            re.sub(r"\W", "_", name[:_MAX_COLUMN_NAME_LENGTH], flags=re.ASCII)
            or "unnamed"
        )
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        sanitized_names[name] = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(sanitized_names[name].lower())
    return sanitized_names
