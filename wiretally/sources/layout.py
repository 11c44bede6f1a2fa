"""Derive the column layout of a CSV export from its header, once per file."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    expr,
    lit,
    regexp_replace,
    transform,
    when,
)

from wiretally.functions.csv_fields import is_blank, split_fields
from wiretally.schemas import FIELD_KINDS, FLOW_TYPES

LAYOUT_COLUMNS = ("header", "positions", "sound_line")

# Conservative patterns: any match, including an empty field, is valid. Non-matches may be too.
_VALID_TEXT_PATTERN = '[^,"]*+'
_VALID_DECIMAL_PATTERN = r"(?:[0-9]{1,18}+(?:\.[0-9]++)?+)?+"
_VALID_NUMBER_PATTERNS = {
    "int": "[0-9]{0,9}+",
    "bigint": "[0-9]{0,18}+",
    "double": _VALID_DECIMAL_PATTERN,
    "epoch": _VALID_DECIMAL_PATTERN,
}


def with_layout(files: DataFrame, first_line: Column) -> DataFrame:
    """Add the `LAYOUT_COLUMNS` to a DataFrame with one row per file.

    `header` lists the file's column names. `positions` holds the header index of each
    `FLOW_TYPES` column, or -1 if it is missing. `sound_line` is a regex that matches most valid
    records and never matches a malformed one.
    """
    header_line = regexp_replace(first_line, r"\A\x{FEFF}|\r\z", "")
    header = when(is_blank(header_line), array()).otherwise(split_fields(header_line))
    return files.withColumn("header", header).withColumns(_layout_from_header())


def has_kind(name: Column, kind: str) -> Column:
    """Return whether a header name maps to `kind` in `FIELD_KINDS`."""
    return name.isin(
        [column for column, field_kind in FIELD_KINDS.items() if field_kind == kind]
    )


@cache
def _layout_from_header() -> dict[str, Column]:
    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in FLOW_TYPES
    )
    record_pattern = array_join(transform("header", _valid_field_pattern), ",")
    return {
        "positions": expr(f"array({positions})"),
        "sound_line": concat(lit(r"\A"), record_pattern, lit(r"\z")),
    }


def _valid_field_pattern(name: Column) -> Column:
    numeric_cases = (
        when(has_kind(name, kind), pattern)
        for kind, pattern in _VALID_NUMBER_PATTERNS.items()
    )
    return coalesce(*numeric_cases, lit(_VALID_TEXT_PATTERN))
