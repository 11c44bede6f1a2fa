"""Read raw flow CSV files as lines, each annotated with its file's header.

All readers return the same columns: `file_name`, `delivered_at`, the file's `LAYOUT_COLUMNS`,
`line_no` (1-based, with the header as line 1) and `line` (without the line terminator).
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    left,
    length,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    replace,
    split,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from wiretally.files import escape_glob
from wiretally.operators.lookup import lookup
from wiretally.session import rebind_to_session, clone_session
from wiretally.sources.layout import LAYOUT_COLUMNS, with_layout
from wiretally.workspace import checkpoint

MAX_WHOLE_FILE_BYTES = 16 * 2**20

_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
_LINE_COLUMNS = ("file_name", "delivered_at", *LAYOUT_COLUMNS, "line_no", "line")


def read_export_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read CSV files or directories, using each file's modification time as its delivery time.

    Small files are read whole, which avoids a shuffle and a second pass. Large or compressed
    files are read line by line, so a single huge export can still use the whole cluster.
    """
    scan_conf = {
        # Parsing costs far more than opening a file. The default packs only 32 tiny files per task.
        "spark.sql.files.openCostInBytes": "4k",
        # Both passes must use the same file splits, even if executors are added or removed.
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
    }
    scan_session = clone_session(spark, scan_conf)
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    is_small = (col("_metadata.file_size") <= max_whole_file_bytes) & ~is_compressed

    files = scan_session.read.format("binaryFile").load(paths)
    lines = split_archive_lines(
        files.filter(is_small).select(
            file_name_from_uri(col("_metadata.file_path")).alias("file_name"),
            col("modificationTime").alias("delivered_at"),
            col("content").cast("string"),
        )
    )
    if not files.filter(~is_small).isEmpty():
        large_file_lines = scan_session.read.text(paths, lineSep="\n").filter(~is_small)
        lines = lines.unionByName(_with_headers_and_line_numbers(large_file_lines))
    return rebind_to_session(spark, lines)


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_name` and `path` of each non-empty file, without opening it."""
    uri = col("_metadata.file_path")
    files = spark.read.format("binaryFile").load(path)
    return files.select(file_name_from_uri(uri).alias("file_name"), uri.alias("path"))


def read_listed_lines(files: DataFrame) -> DataFrame:
    """Read the lines of the files listed in the `path` column."""
    paths = [escape_glob(unquote(row.path)) for row in files.select("path").collect()]
    return read_export_lines(files.sparkSession, paths)


def split_archive_lines(exports: DataFrame) -> DataFrame:
    """Explode rows of `file_name`, `delivered_at` and `content`, one per file, into lines."""
    first_line = substring_index("content", "\n", 1)
    return (
        with_layout(exports, first_line)
        .select("*", posexplode(split("content", "\n")).alias("index", "text"))
        .withColumns(
            {
                "line_no": col("index").cast("bigint") + 1,
                "line": _strip_trailing_cr(col("text")),
            }
        )
        .select(*_LINE_COLUMNS)
    )


def file_name_from_uri(uri: Column) -> Column:
    """Return the percent-decoded last path segment of a URI."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def _with_headers_and_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add the header and line number to each line of split files by joining per-block metadata."""
    lines = text_df.select(
        col("_metadata.file_path").alias("path"),
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        col("_metadata.file_modification_time").alias("modified_at"),
        monotonically_increasing_id().alias("row_id"),
        "value",
    )
    blocks = lines.groupBy("file_id", "block").agg(
        F.min("row_id").alias("first_row_id"),
        min_by("value", "row_id").alias("first_line"),
        count("*").alias("lines"),
        # Including `mode` makes Spark use hash-based aggregation instead of sorting the lines.
        mode("modified_at").alias("delivered_at"),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_line_count = F.sum("lines").over(file_window) - col("lines")
    blocks = checkpoint(
        blocks.withColumns(
            {
                "header_line": first("first_line").over(file_window),
                "shift": preceding_line_count + 1 - col("first_row_id"),
            }
        )
    )

    layout_id = xxhash64("header_line").alias("layout_id")
    block_offsets = blocks.select(
        "file_id", "block", "delivered_at", "shift", layout_id
    )
    headers = blocks.select("header_line").distinct()
    layouts = with_layout(headers, col("header_line")).select(
        layout_id, *LAYOUT_COLUMNS
    )
    joined_df = lookup(
        lookup(lines, block_offsets, ["file_id", "block"]), layouts, ["layout_id"]
    )
    return joined_df.withColumns(
        {
            "file_name": file_name_from_uri(col("path")),
            "line_no": col("row_id") + col("shift"),
            "line": _strip_trailing_cr(col("value")),
        }
    ).select(*_LINE_COLUMNS)


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
