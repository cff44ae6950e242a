"""Helpers for running NumPy and Arrow code over a text column in chunks of a few megabytes to bound task memory."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**21

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# A columnar batch of results. Each column is a list, a NumPy array or an Arrow array.
Columns = Sequence[Any]


def text_or_empty(column: Column | str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(column, F.lit(""))


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a join key from the id and a content hash, so results can be joined back despite null or duplicate ids."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("content")
    )


def chunk_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group rows into slices of about ``target_size``. Rows are never split, so a slice may exceed the target."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def map_texts(
    kernel: Callable[[pa.Array], Any],
    return_type: str,
    text_col: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to arrays of non-null texts, producing one value of ``return_type`` per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_slices(
                pc.binary_length(texts).to_numpy(), chunk_bytes
            ):
                yield _as_arrow(kernel(texts[row_slice]), arrow_type)

    # Mark the UDF nondeterministic, or Spark would evaluate it twice when its result is both filtered and selected.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_or_empty(text_col))


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's record batches. It yields columnar batches with any number of rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            arrays = [
                _as_arrow(values, dtype)
                for values, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        _release_freed_memory()

    return df.mapInArrow(apply, schema)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column, which must be non-null."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[row_slice]


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each chunk of ``df`` to any number of rows with ``kernel``. Requires a non-null ``text`` column."""
    return map_partitions(
        df, lambda batches: map(kernel, iter_text_chunks(batches)), schema
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about one chunk, unless the session already configures a byte limit.

    Both the JVM and Python copy each batch off-heap, and Spark's default batch of texts is tens of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def _release_freed_memory() -> None:
    """Return freed memory to the OS, so reused Python workers do not hold their peak memory during later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _as_arrow(values: Any, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
