"""Strict parsing of flat JSON objects."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_PLAIN_STRING_PATTERN = r'"[ !#-\[\]-~]*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def parse_string_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings; null unless `text` is one JSON object.

    Numbers keep their original formatting. Missing fields are null and extra fields are ignored.
    """
    # Quote numbers because Spark would normalize `1.50` to `1.5`.
    numeric_field_pattern = (
        rf'("(?:{"|".join(map(re.escape, field_names))})"\s*:\s*)({_NUMBER_PATTERN})'
    )
    quoted_json = regexp_replace(
        try_validate_utf8(text), numeric_field_pattern, '$1"$2"'
    )
    # Spark ignores content after the first value, so wrap the input in an array with a sentinel
    # that only a complete parse reaches. The sentinel is the input's hash, which it cannot contain.
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), quoted_json, lit(f',{{"{field_names[0]}":"'), sentinel, lit('"}]')
    )
    fields_ddl = ", ".join(f"`{name}`: string" for name in field_names)

    def extract_valid_object(pair: Column) -> Column:
        return when(
            (array_size(pair) == 2) & (get(pair, 1)[field_names[0]] == sentinel),
            pair[0],
        )

    parsed_once = array(
        from_json(wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS)
    )
    return get(transform(parsed_once, extract_valid_object), 0)


def is_plain_object(text: Column, field_names: Sequence[str]) -> Column:
    """Return whether `text` has exactly these fields, in order, as ASCII strings without escapes.

    Such an object needs no JSON parser: after splitting on quotes, every fourth token is a value.
    """
    fields_pattern = ", ?".join(
        f'"{re.escape(name)}": ?{_PLAIN_STRING_PATTERN}' for name in field_names
    )
    return text.isNotNull() & text.rlike(rf"\A\{{{fields_pattern}\}}\z")
