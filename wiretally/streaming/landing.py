"""Incremental ingestion of CSV exports from a landing folder into the cleaned table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from wiretally.batch.append import LOADED_FILES_TABLE, append_delivery, read_delivery
from wiretally.files import Location, list_input_paths
from wiretally.session import clone_session
from wiretally.sinks import Store
from wiretally.sources.exports import file_name_from_uri, read_listed_lines
from wiretally.sources.topics import MAX_FILE_AGE_OPTIONS

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_LOG_SCHEMA = "file_name string, rows_loaded bigint, octets bigint, first_start bigint, last_start bigint"


def watch_landing_folder(
    spark: SparkSession,
    folder: str,
    store: Store,
    checkpoint_root: str,
    *,
    files_per_batch: int = 10_000,
    until_idle: bool = False,
) -> StreamingQuery:
    """Load each file in the folder into the cleaned table once, and log it in `loaded_files`.

    Files must appear atomically, for example by being renamed into the folder. The stream contains
    only file paths, and each micro-batch is appended as one delivery. With `until_idle`, the
    query stops after loading the files that were available at startup.
    """
    checkpoint = f"{checkpoint_root}/{LOADED_FILES_TABLE}/checkpoint"
    if store.exists(LOADED_FILES_TABLE) and not Location(spark, checkpoint).exists():
        raise ValueError(
            f"Files have been loaded, but {checkpoint_root} has no progress for them"
        )
    # Cap file listing parallelism, or Spark starts one task for every path in a micro-batch.
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session = clone_session(
        spark, {parallelism_key: str(spark.sparkContext.defaultParallelism)}
    )
    reader = session.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    writer = (
        reader.options(maxFilesPerTrigger=files_per_batch, **MAX_FILE_AGE_OPTIONS)
        .load(folder)
        .select(col("_metadata.file_path").alias("path"))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(partial(_load_batch, store, folder))
    )
    return (writer.trigger(availableNow=True) if until_idle else writer).start()


def loaded_files(store: Store) -> DataFrame:
    """Return the ingestion log: row count, total bytes and flow start range per loaded file."""
    if not store.exists(LOADED_FILES_TABLE):
        return store.spark.createDataFrame([], _LOG_SCHEMA)
    return store.read(LOADED_FILES_TABLE).drop("batch_id")


def _load_batch(store: Store, folder: str, files: DataFrame, batch_id: int) -> None:
    delivery_id = f"stream-{batch_id}"
    days = append_delivery(read_listed_lines(files), delivery_id, store)

    empty_files = _find_empty_files(files.sparkSession, folder)
    if store.exists(LOADED_FILES_TABLE):
        logged = store.read(LOADED_FILES_TABLE).filter(
            f"batch_id < {batch_id:d} AND rows_loaded = 0"
        )
        empty_files = empty_files.join(logged, "file_name", "left_anti")
    file_names = files.select(file_name_from_uri(col("path")).alias("file_name")).union(
        empty_files
    )
    file_stats = (
        read_delivery(delivery_id, days, store)
        .unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count("delivery").alias("rows_loaded"),
            F.sum("octetTotalCount").alias("octets"),
            F.min("flowStart").alias("first_start"),
            F.max("flowStart").alias("last_start"),
        )
    )
    store.replace_batch(LOADED_FILES_TABLE, file_stats, batch_id)


def _find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of each zero-byte file. These never appear in a micro-batch."""
    files = spark.read.format("binaryFile").load(folder)
    all_names = list_input_paths(files).select(
        file_name_from_uri(col("path")).alias("file_name")
    )
    return all_names.subtract(
        files.select(file_name_from_uri(col("_metadata.file_path")))
    )
