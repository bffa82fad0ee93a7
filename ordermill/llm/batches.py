"""Helpers for running operators on DataFrames as Arrow record batches."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.storage.shipping import ship_package

SLICE_BYTES = 2 << 20
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_VARIABLE_WIDTH = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())


def text_or_empty(col_name: str = "text") -> Column:
    """Convert to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def text_key() -> Column:
    """Build a ``(doc_id, text_hash)`` key to distinguish rows with null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash"))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return documents_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice; it must return columns in ``schema`` order.

    Slicing makes task memory depend on the largest row rather than the partition size.
    """
    return map_batches(df, lambda batches: map(func, slice_batches(batches)), schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield columns in ``schema`` order."""
    _configure_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_free_memory()
        return (build_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def make_text_udf(spark: SparkSession, func: Callable[..., pa.Array], return_type: str):
    """Create an Arrow UDF applying ``func`` to slices of a text column and any extra columns."""
    _configure_arrow_batch_size(spark)

    def process_batch(*columns):
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in slice_batches([batch])]
        )

    return arrow_udf(process_batch, return_type)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size, if unset, to limit per-task buffering."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, 2 * SLICE_BYTES)


def _release_free_memory() -> None:
    """Release unused allocator memory so reused workers do not retain earlier tasks' peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``SLICE_BYTES`` of string and binary data each."""
    for batch in batches:
        row_sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(row_sizes)[:-1] // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. Input must be sorted by ``key``."""
    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch[key].to_numpy()))
    )
    for _, group in groupby(runs, lambda run: run[key][0].as_py()):
        yield pa.concat_batches(list(group))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``values`` as a binary array split at ``offsets``; zero-copy for contiguous input."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def unpack(
    array: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string array without nulls.

    This is the inverse of ``to_binary_array``.
    """
    _, offsets_buffer, data_buffer = (binary := array.cast(pa.large_binary())).buffers()
    if not len(binary) or data_buffer is None:
        return np.zeros(0, dtype), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
