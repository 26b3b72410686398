"""NumPy helpers for ragged arrays: variable-length segments stored in one flat array.

`offsets` always has one more entry than there are segments. The start and end of segment i are
`offsets[i:i + 2]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 output function, which is a bijection."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or zero for an empty segment."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    totals = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element, and each change of value in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements that are equal in all columns."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `max_size`.

    An element larger than `max_size` gets its own slice.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. `starts` must be sorted in ascending order."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(
        max_ends[gaps], max_ends[-1:]
    )


def find_indices(values: pa.Array, queries: pa.Array) -> np.ndarray:
    """Return the index of each query in `values`, or -1. Neither array may contain duplicates.

    Only `queries` is hashed, which is faster when it is much shorter than `values`.
    """
    indices = np.full(len(queries) + 1, -1)
    indices[pc.index_in(values, queries).fill_null(-1).to_numpy()] = np.arange(
        len(values)
    )
    return indices[:-1]


def struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def lists(values: pa.Array, list_ids: np.ndarray, num_lists: int) -> pa.ListArray:
    """Group `values` into `num_lists` lists by `list_ids`, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_ids, np.arange(num_lists + 1)), values
    )
