"""Parsing of CSV lines with an unknown number of fields.

Spark's CSV parser applies one schema to all files by position and does not expose a line's field
count. Flow exports have a separate header per file, and lines with too few fields are malformed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'
_OUTER_QUOTES_PATTERN = rf'\A"({_QUOTED_TEXT_PATTERN})"?'


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line into strings. An unterminated quoted field runs to the end of the line."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, _OUTER_QUOTES_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
