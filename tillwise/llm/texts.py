"""Blocks of texts stored as a single UTF-8 byte array for vectorized processing with NumPy."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm import arrays

# Sized to keep the working arrays in the CPU cache.
BLOCK_BYTES, RANGES_AT_ONCE = 1 << 18, 1 << 14


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching regex, or 0."""

    def classify(byte: bytes) -> int:
        return next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, byte)
            ),
            0,
        )

    return bytes(classify(bytes([value])) for value in range(256))


NON_WHITESPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
# All non-ASCII characters are treated as letters.
LETTERS_AND_DIGITS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


class Spans(NamedTuple):
    """Sorted byte ranges within a block. `offsets` delimits the spans of each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """The concatenated bytes of a block of texts, with the offset of each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> Self:
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self, class_table: bytes) -> Spans:
        """Return the maximal runs of same-class bytes within each text, excluding class 0."""
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(class_table) + b"\0", np.uint8
        )
        is_boundary = arrays.changes(byte_classes)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        run_indices = np.flatnonzero(byte_classes[boundaries] != 0)
        starts = boundaries[run_indices]
        return Spans(
            starts, boundaries[run_indices + 1], np.searchsorted(starts, self.offsets)
        )

    def strings(self, spans: Spans) -> pa.LargeBinaryArray:
        """Return the bytes of each span."""
        boundaries = np.zeros(2 * len(spans.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = spans.starts, spans.ends
        return (
            Texts(self.data, boundaries)
            .to_arrow()
            .take(np.arange(1, len(boundaries), 2))
        )

    def lanes(self) -> np.ndarray:
        """Return the eight bytes starting at each byte position as a little-endian uint64."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        lanes = self.lanes()
        batch_starts = range(0, len(starts) + 1, RANGES_AT_ONCE)
        batches = (slice(start, start + RANGES_AT_ONCE) for start in batch_starts)
        return np.concatenate(
            [_hash_spans(lanes, starts[batch], ends[batch]) for batch in batches]
        )


def _hash_spans(lanes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lane_counts = (ends - starts + 7) >> 3
    positions = np.repeat(starts, lane_counts) + (
        arrays.expand_ranges(0, lane_counts) << 3
    )
    remaining_bytes = (np.repeat(ends, lane_counts) - positions).view(np.uint64)
    truncated_lanes = lanes[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.cumsum(
        arrays.splitmix64(truncated_lanes + remaining_bytes * arrays.GOLDEN_GAMMA)
    )
    return np.diff(
        np.append(np.uint64(0), prefix_sums)[arrays.lengths_to_offsets(lane_counts)]
    )


def iter_blocks(values: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """Split an array of texts into blocks of at most `max_bytes`. A longer text gets its own block."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    for row_slice in arrays.slices_by_size(sizes, max_bytes):
        yield Texts.of(values[row_slice])
