"""What raw CSV exports really contain, before loading turns damage into nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_instr,
    size,
    when,
    zip_with,
)

from wiretally.functions.csv_fields import is_blank, split_fields
from wiretally.functions.numbers import is_decimal
from wiretally.schemas import FIELD_KINDS
from wiretally.sinks import Store
from wiretally.sources.flow_csv import parse_field, split_record_fields
from wiretally.sources.layout import has_kind

QUARANTINE_TABLE = "flow_csv_rejects"
REJECT_COUNTS_TABLE = "flow_csv_reject_counts"

# Each type can hold the values of those before it.
_TYPES_BY_WIDTH = ("int", "bigint", "double", "string")
_INT, _BIGINT, _DOUBLE, _STRING = range(len(_TYPES_BY_WIDTH))


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the record lines with too few or too many fields, or with an unreadable number.

    `bad_column` names the leftmost unreadable number of a line that has the right width. Most
    lines are cleared by the pattern made from their header, and never split into fields.
    """
    doubtful = lines.filter(regexp_instr("line", "sound_line") == 0)
    unreadable = zip_with(
        "header", "fields", lambda name, text: when(_is_unparseable(name, text), name)
    )
    surplus = size("fields") - size("header")
    judged = split_record_fields(doubtful).withColumn(
        "bad_column", when(surplus == 0, get(array_compact(unreadable), 0))
    )
    reason = (
        when(surplus < 0, "too_few_fields")
        .when(surplus > 0, "too_many_fields")
        .when(isnotnull("bad_column"), "bad_number")
    )
    # A filter on the reason would be merged with the first one, and split every line after all.
    if_faulty = explode(array_compact(array(reason)))
    return judged.select(
        "file_name", "line_no", if_faulty.alias("reason"), "bad_column", "line"
    )


def write_quarantine(rejected: DataFrame, store: Store) -> DataFrame:
    """Replace the tables of the `rejected_lines` and of their number per reason; return that."""
    store.replace(QUARANTINE_TABLE, rejected)
    per_reason = (
        store.read(QUARANTINE_TABLE).groupBy("reason").agg(count("*").alias("lines"))
    )
    store.replace(REJECT_COUNTS_TABLE, per_reason)
    return store.read(REJECT_COUNTS_TABLE)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Give each column the narrowest type that holds all its values in all files.

    `non_numeric_count` shows how few junk values it takes to turn a column into text.
    """
    is_header = col("line_no") == 1
    # A header line stands for its file: it has every column once, with an empty value.
    names = when(is_header, array_distinct("header")).otherwise(col("header"))
    cells = (
        lines.filter(~is_blank(col("line")))
        .select(
            is_header.alias("is_header"),
            split_fields(col("line")).alias("fields"),
            names,
        )
        .toDF("is_header", "fields", "names")
        .select(
            "is_header", "fields", posexplode("names").alias("position", "column_name")
        )
        .withColumn("text", when(~col("is_header"), get("fields", "position")))
        .withColumn("width", _narrowest_type(col("text")))
    )
    widest = coalesce(F.max("width"), lit(_STRING))
    return cells.groupBy("column_name").agg(
        count_if("is_header").alias("file_count"),
        count("width").alias("value_count"),
        count_if(col("width") == _STRING).alias("non_numeric_count"),
        get(lit(list(_TYPES_BY_WIDTH)), widest).alias("inferred_type"),
    )


def _is_unparseable(name: Column, text: Column) -> Column:
    verdict = when(text == "", False)
    for kind in sorted(set(FIELD_KINDS.values()) - {"string"}):
        verdict = verdict.when(has_kind(name, kind), parse_field(text, kind).isNull())
    return verdict


def _narrowest_type(text: Column) -> Column:
    """Return the index in `_TYPES_BY_WIDTH` of the first type that holds a non-empty text."""
    integer = text.try_cast("bigint")
    width = (
        when(~is_decimal(text), _STRING)
        .when(text.contains("."), _DOUBLE)
        .when(integer.between(-(2**31), 2**31 - 1), _INT)
        .when(integer.isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    return when(text != "", width)
