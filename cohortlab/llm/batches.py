"""Helpers for running NumPy and Arrow code over a column in size-bounded slices."""

import threading
from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice, pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
ROW_BYTES = 2 << 10
STALL_SECONDS = 2


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def slices_by_size(column: pa.Array) -> list[slice]:
    """Split a string or list column into slices of about ``SLICE_BYTES``, keeping oversized rows intact."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES)
        // SLICE_BYTES
    )
    return [
        slice(start, end)
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(column)]
        )
    ]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_python_strings(column: pa.Array) -> list:
    """Convert a string or binary column to a list of Python objects. Much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of ``to_byte_buffer``, though row boundaries may differ."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def map_batches(func: Callable, batches: Iterator) -> Iterator:
    """Apply ``func`` to each of a task's batches, prefetching input whenever writing a result stalls.

    A Python worker doesn't read while it writes. If its socket buffers fill up in both directions, TCP can lose
    the ACKs that would reopen the window, and the task hangs. Reading another batch breaks the deadlock.
    """
    prefetched = deque()
    result_sent = threading.Event()

    def prefetch_while_stalled() -> None:
        while not result_sent.wait(STALL_SECONDS):
            prefetched.extend(islice(batches, 1))

    with ThreadPoolExecutor(1) as pool:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            result = func(batch)
            result_sent.clear()
            prefetch_future = pool.submit(prefetch_while_stalled)
            try:
                yield result
            finally:
                result_sent.set()
            prefetch_future.result()


def add_arrow_columns(
    rows: DataFrame, kernel: Callable[..., Sequence], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing existing columns of the same name.

    ``kernel`` receives one Arrow array per input, sliced by the size of the first, and returns one array or
    list per output column. All other columns stay in the JVM.
    """
    limit_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def to_array(values, field: pa.Field) -> pa.Array:
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    def process_batch(batch: pa.Array | tuple[pa.Array, ...]) -> pa.Array:
        arrays = batch if isinstance(batch, tuple) else (batch,)
        results = (
            kernel(*(array[row_slice] for array in arrays))
            for row_slice in slices_by_size(arrays[0])
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(map(to_array, x, fields), fields=fields)
                for x in results
            ]
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_batches(process_batch, batches)

    result = arrow_udf(process_batches, output_schema)(*inputs)
    return rows.withColumns({name: result[name] for name in output_schema.names})
