"""Helpers for running NumPy and Arrow kernels on bounded-size chunks in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Kernels use tens of bytes of memory per byte of text; this keeps a worker near 100 MB.
CHUNK_BYTES = 3 << 20

Columns = Mapping[str, Any]
Record = dict[str, Any]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size exceeds `limit` by at most one item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `chunk_size` bytes of `text`."""
    for batch in batches:
        for chunk in chunk_slices(_lengths(batch["text"]), chunk_size):
            yield batch[chunk]


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to chunks of rows, sized by their `text`, and return its output columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, chunk_size):
            yield pa.RecordBatch.from_pydict(kernel(chunk), arrow_schema)

    return docs.mapInArrow(process_partition, schema)


def map_column(
    column: Column,
    kernel: Callable[[pa.Array], Any],
    result_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to a column in chunks; it must return one value per row.

    The column must contain strings, arrays, or structs whose first field is one of these.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        results = (
            kernel(batch[chunk]) for chunk in chunk_slices(_lengths(batch), chunk_size)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF nondeterministic, or a filter on the result makes Spark evaluate it twice.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(column)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
    order: Sequence[str] = (),
    rows_per_batch: int = 1_000,
) -> DataFrame:
    """Stream each group's rows through `kernel`, sorted by `order`.

    Unlike `applyInArrow`, this avoids materializing large groups and the per-call overhead of
    small ones.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), rows_per_batch)
            for record in batch.slice(start, rows_per_batch).to_pylist()
        )
        groups = groupby(records, itemgetter(*keys))
        results = (result for _, group in groups for result in kernel(group))
        while output_rows := list(islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def _lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return _lengths(values.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()
