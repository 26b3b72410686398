"""Suffix array construction and queries over the part of a corpus held by a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm import arrays

# Terminates a suffix and never matches. Every array of word ids must also end with it.
SENTINEL = 0
ROW_BATCH_SIZE = 1 << 11


def build_word_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return all word positions, sorted by the suffix from that position to the next `SENTINEL`.

    Uses prefix doubling: each round sorts only the suffixes that are still tied and have not ended.
    """
    suffix_array = np.flatnonzero(words != SENTINEL)
    rank = words.astype(np.int64)
    sentinel_positions = np.flatnonzero(words == SENTINEL)
    suffix_lengths = np.repeat(
        sentinel_positions, np.diff(sentinel_positions, prepend=-1)
    ) - np.arange(len(words))
    tied, depth = np.arange(len(suffix_array)), 1
    while len(tied):
        positions = suffix_array[tied]
        keys = rank[positions] << 32 | rank[positions + depth]
        sort_order = np.argsort(keys)
        positions = positions[sort_order]
        is_group_start = arrays.changes(keys[sort_order])
        suffix_array[tied] = positions
        rank[positions] = np.maximum.accumulate(tied * is_group_start) + 1
        depth *= 2
        is_unique = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_unique & (suffix_lengths[positions] >= depth)]
    return suffix_array


def find_longest_matches(
    words: np.ndarray,
    suffix_array: np.ndarray,
    query_words: np.ndarray,
    min_lengths: np.ndarray,
) -> np.ndarray:
    """Binary-search the suffix array for every suffix of `query_words`, one more word per round.

    Each result row `(position, length, low, high)` means that the suffixes `suffix_array[low:high]`
    match the query suffix at `position` for exactly `length >= min_lengths[position]` words.
    A position is pruned once all its matches are just suffixes of the previous position's matches.
    """
    positions = np.flatnonzero(query_words != SENTINEL)
    low = np.zeros_like(positions)
    high = np.full_like(positions, len(suffix_array))
    length, matches = 0, [np.zeros((0, 4), np.int64)]
    while len(positions):
        targets = query_words[positions + length]
        next_low = _lower_bound(words[length:], suffix_array, low, high, targets)
        next_high = _lower_bound(
            words[length:], suffix_array, next_low, high, targets + np.sign(targets)
        )
        has_new_matches = np.ones(len(positions), bool)
        if length:
            has_new_matches[1:] = (np.diff(positions) > 1) | (
                (next_high - next_low)[:-1] < (high - low)[1:]
            )
        for start, end in (low, next_low), (next_high, high):
            ended = np.flatnonzero(
                has_new_matches & (start < end) & (length >= min_lengths[positions])
            )
            if len(ended):
                lengths = np.full(len(ended), length)
                matches.append(
                    np.column_stack(
                        [positions[ended], lengths, start[ended], end[ended]]
                    )
                )
        is_active = has_new_matches & (next_low < next_high)
        positions = positions[is_active]
        low = next_low[is_active]
        high = next_high[is_active]
        length += 1
    return np.concatenate(matches)


def _lower_bound(
    words: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """For each suffix array range, find the first suffix whose word is not less than the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_less = words[suffix_array[middle]] < targets[active]
        low[active] = np.where(is_less, middle + 1, low[active])
        high[active] = np.where(is_less, high[active], middle)
        active = active[low[active] < high[active]]
    return low


def build_byte_suffix_array(
    data: np.ndarray, starts: np.ndarray, prefix_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `prefix_length` bytes; none may be shorter.

    Returns the sorted indices into `starts` and the longest common prefix (LCP) array: the number
    of leading bytes each suffix shares with its predecessor.
    """
    prefixes = sliding_window_view(data, prefix_length)[starts]
    prefix_array = pa.Array.from_buffers(
        pa.binary(prefix_length), len(starts), [None, pa.py_buffer(prefixes)]
    )
    suffix_array = pc.sort_indices(prefix_array).to_numpy().astype(np.int64)
    return suffix_array, np.concatenate(
        [[0], *_iter_lcp_lengths(prefixes, suffix_array)]
    )


def _iter_lcp_lengths(
    prefixes: np.ndarray, suffix_array: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(suffix_array) - 1, ROW_BATCH_SIZE):
        rows = prefixes.take(suffix_array[start : start + ROW_BATCH_SIZE + 1], axis=0)
        mismatches = rows[1:] != rows[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        yield np.where(
            (first_mismatch > 0) | mismatches[:, 0], first_mismatch, prefixes.shape[1]
        )


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of the longest earlier match for each position.

    The best earlier match is the previous or the next smaller position in suffix order
    (Crochemore and Ilie, 2008). Matches shorter than `min_length` give length 0 and source -1.
    """
    lengths = np.zeros_like(suffix_array)
    sources = np.full_like(suffix_array, -1)
    reversed_arrays = suffix_array[::-1], np.append(0, lcp[:0:-1])
    for positions, adjacent_lcp in (suffix_array, lcp), reversed_arrays:
        nearest, match_lengths = _find_previous_smaller(
            positions, adjacent_lcp, min_length
        )
        is_longer = (match_lengths >= min_length) & (match_lengths > lengths[positions])
        improved = positions[is_longer]
        lengths[improved], sources[improved] = (
            match_lengths[is_longer],
            positions[nearest[is_longer]],
        )
    return lengths, sources


def _find_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller position by pointer jumping, tracking the minimum LCP."""
    nearest = np.arange(len(suffix_array)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[suffix_array[nearest[active]] > suffix_array[active]]):
        skipped = nearest[active]
        min_lcp[active], nearest[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            nearest[skipped],
        )
        active = active[min_lcp[active] >= min_length]
    return nearest, min_lcp
