"""NumPy and Arrow helpers for ragged data inside tasks."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by the end of the last."""
    result = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=result[1:])
    return result


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`range(start, start + length)` for every pair, one after the other."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        edges[1:-1] |= column[1:] != column[:-1]
    bounds = edges.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def true_spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to about `budget`. An item is never cut."""
    for start, length in zip(*find_runs(offsets(sizes)[:-1] // budget)):
        yield slice(int(start), int(start + length))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of every `width` consecutive unsigned values. Its high bits are the best mixed."""
    powers, inverses = _hash_powers(1 << len(values).bit_length())
    sums = np.cumulative_sum(values * powers[1 : len(values) + 1], include_initial=True)
    return (sums[width:] - sums[:-width]) * inverses[: max(len(sums) - width, 0)]


@cache
def _hash_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.full(count, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """`values` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text, with null read as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists without nulls as the rows of a matrix of at least `width` columns, filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
