"""Restore archived CSV exports to a landing directory for reingestion."""

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    when,
)

from wiretally.files import Location
from wiretally.operators.lookup import lookup

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,200}\.csv\z"


def restore_exports(exports: DataFrame, landing_dir: str) -> int:
    """Write each row of `file_name`, `delivered_at` and `content` as a file; return the count.

    Files are written atomically and existing files are never overwritten, so tasks can be
    retried safely while the directory is being watched.

    Long or unsafe file names are replaced by their hash; `with_archived_names` maps them back.
    The delivery time becomes the modification time, except on object stores, which set their own.
    """
    target = Location(exports.sparkSession, landing_dir)
    target.make_folder()
    files = exports.select(
        _restored_name(), col("delivered_at").cast("double"), "content"
    )
    if target.is_mounted():
        return _write_directly(files, Path(urlsplit(target.uri()).path))
    return _write_through_hadoop(files, target.uri())


def with_archived_names(df: DataFrame, exports: DataFrame) -> DataFrame:
    """Map the `file_name` of restored files back to the original name in the archive."""
    name_mapping = exports.select(
        _restored_name(), col("file_name").alias("archived_name")
    )
    renamed_files = name_mapping.filter(col("file_name") != col("archived_name"))
    joined_df = lookup(df, renamed_files, ["file_name"], "left")
    original_name = coalesce("archived_name", "file_name")
    return joined_df.withColumn("file_name", original_name).select(df.columns)


def _restored_name() -> Column:
    name = col("file_name")
    hashed_name = concat(lit("-"), sha2(name, 256), lit(".csv"))
    return (
        when(name.rlike(_SAFE_NAME_PATTERN), name)
        .otherwise(hashed_name)
        .alias("file_name")
    )


def _write_directly(files: DataFrame, landing_dir: Path) -> int:
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, mtime, content in zip(*batch.columns, strict=True):
                path = landing_dir / name.as_py()
                if path.exists():
                    continue
                temp_path = landing_dir / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(content.as_buffer())
                os.utime(temp_path, (mtime.as_py(), mtime.as_py()))
                temp_path.rename(path)
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    if (
        files.rdd.getNumPartitions()
        < files.sparkSession.sparkContext.defaultParallelism
    ):
        files = files.hint("rebalance")
    return (
        files.mapInArrow(write_files, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )


def _write_through_hadoop(files: DataFrame, landing_dir: str) -> int:
    """Stage files with Spark's text writer, which has the session's credentials, then move them.

    The writer generates its own file names, so each file is staged in a hidden partition directory
    whose name encodes the file's metadata. A trailing newline is added if missing.
    """
    spark = files.sparkSession
    staging_dir = f"{landing_dir}/.{uuid.uuid4().hex}"

    def publish_file(partition_dir: str) -> None:
        mtime, size, name = partition_dir.removeprefix("file=").split("_", 2)
        target = Location(spark, f"{landing_dir}/{name}")
        if target.exists():
            return
        (part_name,) = Location(spark, f"{staging_dir}/{partition_dir}").file_names()
        staged_file = Location(spark, f"{staging_dir}/{partition_dir}/{part_name}")
        if size == "0":
            staged_file.write_text("")
        staged_file.set_time(int(mtime))
        staged_file.move_to(target)

    file_key = concat_ws(
        "_", floor("delivered_at"), octet_length("content"), "file_name"
    )
    text_df = files.dropDuplicates(["file_name"]).select(
        file_key.alias("file"), regexp_replace("content", r"\n\z", "").alias("text")
    )
    staging = Location(spark, staging_dir)
    staging.make_temporary_folder()
    text_df.write.mode("append").partitionBy("file").text(
        staging_dir, compression="none", lineSep="\n"
    )
    with ThreadPoolExecutor() as pool:
        file_count = len(list(pool.map(publish_file, staging.file_names())))
    staging.remove_temporary_folder()
    return file_count
