"""Helpers for running NumPy code over Arrow batches in slices of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Bytes of text processed per slice. An operator's intermediate arrays are a few dozen times this size.
SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`; an oversized element gets its own slice."""
    end_offsets, start = np.cumsum(sizes), 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split texts into slices of about `max_bytes` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` slice by slice. `func` must return one value per input text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [
                func(texts[chunk]).cast(arrow_type)
                for chunk in slice_texts(texts, slice_bytes)
            ]
        )
        release_memory()
        return values

    return arrow_udf(apply_in_slices, return_type)


def release_memory() -> None:
    """Return freed memory to the OS, so idle Python workers do not hold their peak usage on top of the JVM heap."""
    pa.default_memory_pool().release_unused()
    # Memory freed by NumPy stays in the C heap, and only glibc provides `malloc_trim` to release it.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate integer ranges; return each value's range index, and the values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - counts_to_offsets(counts)[:-1])[range_ids],
    )


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Zip named arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Parsing needs the session, so call this on the driver, not in tasks."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iterate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of record batches as dictionaries, converting one slice at a time."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // (batch.nbytes + 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch[start : start + rows_per_slice].to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Buffer dictionaries into batches of bounded size; `size_fn` returns the byte size of a row's large values."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += size_fn(row) + 256
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
