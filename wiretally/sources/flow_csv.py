"""Parse CSV export lines into typed flow records."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, nullif

from wiretally.functions.csv_fields import is_blank, split_fields
from wiretally.functions.numbers import parse_decimal, parse_epoch, parse_integer
from wiretally.schemas import FIELD_KINDS, FLOW_TYPES
from wiretally.sources.exports import read_export_lines


def read_flows_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as typed flow records."""
    return parse_flows(read_export_lines(spark, path))


def parse_flows(lines: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Parse each data line into a flow record, mapping fields to columns by its file's header.

    Missing columns, missing or empty fields and invalid numbers become null; extra fields and
    unknown columns are ignored. `extra_columns`, such as `file_name`, are passed through.
    """
    return split_record_fields(lines).select(*_flow_columns(), *extra_columns)


def split_record_fields(lines: DataFrame) -> DataFrame:
    """Filter out headers and blank lines, and split each remaining line into `fields`."""
    line = col("line")
    records = lines.filter((col("line_no") > 1) & ~is_blank(line))
    return records.withColumn("fields", split_fields(line))


def parse_field(text: Column, kind: str) -> Column:
    """Parse a field as one of the `FIELD_KINDS`, returning null if it is empty or invalid."""
    if kind == "string":
        return nullif(text, lit(""))
    if kind == "double":
        return parse_decimal(text)
    if kind == "epoch":
        return parse_epoch(text)
    return parse_integer(text, kind)


@cache
def _flow_columns() -> list[Column]:
    return [
        parse_field(get("fields", get("positions", index)), FIELD_KINDS[name]).alias(
            name
        )
        for index, name in enumerate(FLOW_TYPES)
    ]
