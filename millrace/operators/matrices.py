"""Conversions between Arrow columns and NumPy matrices, and small matrix helpers, for executor-side code."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Intermediate matrices are limited to about this many elements so that they fit in the CPU cache.
MAX_CHUNK_ELEMENTS = 2**18


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Flatten each entry along the first axis into one Arrow list."""
    list_size = int(np.prod(matrix.shape[1:]))
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * list_size, matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each row to bytes ending in a dtype code. Spark copies binary in bulk, but arrays element by element."""
    packed = np.pad(
        np.ascontiguousarray(matrix).view(np.uint8),
        [(0, 0), (0, 1)],
        constant_values=ord(matrix.dtype.char),
    )
    fixed_width = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(packed.shape[1]), len(packed), [None, pa.py_buffer(packed)]
    )
    return fixed_width.cast(pa.binary())


def unpack_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialise a non-empty column produced by `pack_rows` back into a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    fixed_width = rows.cast(pa.binary(width := rows[0].as_buffer().size))
    packed = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(rows) * width,
        fixed_width.offset * width,
    ).reshape(-1, width)
    return np.ascontiguousarray(packed[:, :-1]).view(chr(packed[0, -1]))


def pieces(num_rows: int, elements_per_row: int) -> Iterator[slice]:
    """Return slices that split `num_rows` rows into chunks with bounded memory use."""
    chunk_size = MAX_CHUNK_ELEMENTS // max(elements_per_row, 1) + 1
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def top_k_per_row(
    row_indices: np.ndarray, sort_keys: Sequence[np.ndarray], count: int
) -> np.ndarray:
    """Return the positions of each row's first `count` entries, ordered by `sort_keys`. `row_indices` must be ascending."""
    rank_in_row = np.arange(len(row_indices)) - np.searchsorted(
        row_indices, row_indices
    )
    return np.lexsort([*reversed(sort_keys), row_indices])[rank_in_row < count]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows with one matrix product, subject to rounding error."""
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    sq_distances += np.einsum("ij,ij->i", right, right)
    return sq_distances
