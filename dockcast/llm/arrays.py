"""NumPy and Arrow helpers for the work inside a task.

A ragged array is one flat array with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

MIB = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of every value of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first position and wherever a column differs from the position before."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """True for every value that is in the array more than once."""
    order = np.argsort(values)
    opens = run_start_mask(values[order])
    repeated = np.zeros(len(values), bool)
    repeated[order[~(opens & np.roll(opens, -1))]] = True
    return repeated


def splitmix64(values: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: a one-to-one mixing of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def binary_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column, with null as empty."""
    whole = column.cast(pa.large_binary()).fill_null(b"")
    whole = whole.combine_chunks() if isinstance(whole, pa.ChunkedArray) else whole
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(whole) + 1, 8 * whole.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over the bytes of a ragged array."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(np.ravel(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    return binary_column(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def column_to_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The inverse of :func:`matrix_column`, for a column with at least one value."""
    return binary_buffers(column)[0].view(dtype).reshape(len(column), -1)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_buffers(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list column, with null as empty."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches, each of which stays under ``limit`` without its last item."""
    cuts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks with about ``limit`` bytes of a column, which bounds a task's working arrays."""
    for batch in batches:
        # Every row costs some memory, also one without any text.
        sizes = np.maximum(np.diff(binary_buffers(batch[column])[1]), 256)
        yield from (batch[stretch] for stretch in slice_by_size(sizes, limit))
