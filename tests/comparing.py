"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import io
import math
import re
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from wiretally.statements import get_all_statements

TABLES = (
    "flow_records",
    "flow_exports",
    "src_packets",
    "dst_packets",
    "captured_packets",
)
STATEMENTS = get_all_statements()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_row_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with timestamps normalized to naive UTC."""
    return list(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in _to_arrow_table(table).columns
            )
        )
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual_rows = to_row_tuples(actual)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected)


def assert_matches_statement(
    actual: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the DuckDB result of the SQL statement `name`."""
    actual_table = _to_arrow_table(actual)
    expected_table = run_sql(data_dir, STATEMENTS[name])
    assert _normalize_schema(actual_table) == _normalize_schema(expected_table)
    assert_rows_equal(actual_table, to_row_tuples(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _to_arrow_table(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs, ignoring time units and zones, nested names and nullability."""
    ignored_pattern = r"\[.*|\w+: | not null"
    return [
        (column.name, re.sub(ignored_pattern, "", str(column.type)))
        for column in table.schema
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_equal(own, other) -> bool:
    if isinstance(own, float) and isinstance(other, float):
        both_nan = math.isnan(own) and math.isnan(other)
        return both_nan or math.isclose(own, other, rel_tol=1e-9, abs_tol=1e-12)
    return own == other


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value:.6e}" for value in row if isinstance(value, float)]
    return exact_values, [value is None for value in row], rounded_floats
