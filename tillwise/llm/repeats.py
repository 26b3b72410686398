"""Remove long duplicate substrings from a corpus using longest previous factors.

A suffix array over the whole corpus does not fit on one machine, so suffixes are partitioned
across tasks:

1. The first `length` bytes of a suffix are its *window*. Each window has a content-defined *anchor*
   (a minimizer), so equal windows have equal anchors. Adjacent windows usually share an anchor and
   together form a *chunk* of the text, stored in the `pieces` column.
2. An anchor that occurs once in the corpus rules out a duplicate, so its chunk is not shuffled.
3. The remaining chunks are repartitioned by anchor and their suffixes sorted. The previous and next
   smaller positions in that order give each suffix's longest match with earlier text.

Hashes are only used for partitioning. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm import arrays, suffix_arrays
from tillwise.llm.execution import (
    Batches,
    make_arrow_udf,
    document_key,
    map_batches,
    text_bytes,
)
from tillwise.llm.texts import Texts, iter_blocks
from tillwise.operators.joins import join_dimensions
from tillwise.scratch import materialize

CHUNK_BYTES = 1 << 16
# Periodic text repeats the same anchor, so its chunks are merged, up to about this many windows.
MAX_MERGED_WINDOWS = 1 << 9
WINDOW_BATCH_SIZE = 1 << 12
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_DOC_KEY_SCHEMA = "doc struct<doc_id: long, text_hash: long>"
_PIECES_SCHEMA = (
    f"{_DOC_KEY_SCHEMA}, start int, anchor long, reach int, bytes binary, copies long"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for detecting and removing duplicate substrings."""

    # Minimum length of a duplicate substring, in bytes.
    length: int = 200
    # Whether to keep the first occurrence, ordered by id and then by position.
    keep_first: bool = True
    # Whether to keep characters that a duplicate only partly covers, so text stays valid UTF-8.
    whole_characters: bool = True
    # Approximate maximum number of windows a task sorts at once. Does not affect results.
    group_windows: int = 1 << 18

    @property
    def reach(self) -> int:
        """Number of possible anchor start positions. An anchor is a quarter of a window long."""
        return self.length - max(1, self.length // 4) + 1


class _Pieces(NamedTuple):
    """Per-chunk arrays: source row, start byte, window count, anchor, and whether it repeats."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    is_periodic: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, rule: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed byte `spans` and the `kept` bytes for each input row.

    A byte is removed if it is part of a `rule.length`-byte substring that also occurs at an earlier
    position (or any other position, if `keep_first` is false) in the same or another document.
    Substrings never cross documents and are matched against the original input. Cast `kept` to a
    string to get the remaining text.

    Nothing is removed from null, empty or short texts. Null ids sort first, and texts that share an
    id are ordered by hash. Rows with the same id and text get the same result: with `keep_first`
    each counts as the first occurrence, and otherwise they are duplicates of each other. Long texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("bytes"))
    docs_with_chunks = texts.join(_find_candidate_pieces(texts, rule), "doc", "left")
    regular_chunks = _extract_chunk_bytes(
        docs_with_chunks, F.filter("pieces", lambda p: p["reach"].isNull()), rule
    )
    hot_chunks = _extract_chunk_bytes(
        docs_with_chunks, F.filter("pieces", lambda p: p["reach"].isNotNull()), rule
    )
    subchunks = map_batches(
        _deduplicate_chunks(hot_chunks),
        partial(_split_hot_anchors, length=rule.length),
        _PIECES_SCHEMA,
    )
    partitioned_chunks = (
        regular_chunks.unionByName(_deduplicate_chunks(subchunks))
        .drop("reach")
        .repartition("anchor")
    )
    sorted_chunks = partitioned_chunks.sortWithinPartitions("anchor")
    first_occurrences = map_batches(
        sorted_chunks,
        partial(_find_first_occurrences, rule=rule),
        f"{_DOC_KEY_SCHEMA}, edge int",
    )
    retained_edges = first_occurrences.groupBy("doc").agg(
        F.collect_list("edge").alias("cleared")
    )
    edges = F.flatten(F.array_compact(F.array("pieces.start", "pieces.end", "cleared")))
    remove_spans_udf = make_arrow_udf(
        partial(_remove_repeated_spans, rule=rule),
        "spans array<struct<start: long, end: long>>, kept binary",
    )
    return (
        docs_with_chunks.join(retained_edges, "doc", "left")
        .withColumn("result", remove_spans_udf("bytes", edges))
        .select(
            "doc.doc_id", F.length("bytes").cast("long").alias("n_bytes"), "result.*"
        )
    )


def _find_candidate_pieces(texts: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    """Collect each document's chunks whose anchor occurs more than once into `pieces`.

    Hot anchors, which are too frequent for one task, get a smaller `reach` that would make them fit.
    """
    schema = f"{_DOC_KEY_SCHEMA}, start int, end int, anchor long, salt int, count long, is_periodic boolean"
    anchor_count = F.sum("count").over(Window.partitionBy("anchor", "salt"))
    chunks = map_batches(texts, partial(_emit_chunks, rule=rule), schema).withColumn(
        "count", anchor_count
    )
    candidates = materialize(
        chunks.filter("count != 1 OR is_periodic").drop("salt", "is_periodic")
    )
    reduced_reach = F.pow(2, F.floor(F.log2(rule.group_windows / F.col("count"))))
    hot_anchors = candidates.filter(
        F.col("count") > rule.group_windows // rule.reach
    ).select("anchor", F.greatest(reduced_reach, F.lit(1)).cast("int").alias("reach"))
    return (
        join_dimensions(
            candidates, {"anchor": materialize(hot_anchors.distinct())}, "left"
        )
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "end", "anchor", "reach")).alias("pieces"))
    )


def _emit_chunks(batches: Batches, rule: SubstringDedupConfig) -> Iterator[list]:
    """Emit one row per chunk, with each anchor's per-batch count on its first chunk.

    The anchor's other chunks are already known to be candidates, so they are salted to avoid skew.
    """
    for batch in batches:
        row, start, windows, anchor, is_periodic = _split_into_chunks(
            batch["bytes"], rule.length, rule.reach
        )
        _, first_idx, counts = np.unique(anchor, return_index=True, return_counts=True)
        salt = np.arange(1, len(anchor) + 1)
        count = np.zeros_like(anchor)
        salt[first_idx], count[first_idx] = 0, counts
        yield [
            batch["doc"].take(row),
            start,
            start + windows,
            anchor,
            salt,
            count,
            is_periodic,
        ]


def _split_into_chunks(values: pa.Array, length: int, reach: int) -> _Pieces:
    block_chunks, row_offset = [], 0
    for texts in iter_blocks(values, CHUNK_BYTES):
        chunks = _chunk_block(texts, length, reach)
        block_chunks.append(chunks._replace(row=chunks.row + row_offset))
        row_offset += len(texts)
    return _Pieces(*map(np.concatenate, zip(*block_chunks)))


def _chunk_block(texts: Texts, length: int, reach: int) -> _Pieces:
    """Chunk a block, anchoring each window at the minimum hash of its first `reach` positions."""
    anchor_bytes = length - reach + 1
    min_hashes = (texts.lanes() << 8 * max(0, 8 - anchor_bytes)) * arrays.GOLDEN_GAMMA
    min_hashes &= ~_POSITION_MASK
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, reach - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    window_ends = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    edges = np.union1d(
        arrays.run_offsets(min_hashes), np.append(texts.offsets, window_ends)
    )
    row = texts.rows_at(edges[:-1])
    valid_idx = np.flatnonzero(edges[:-1] < window_ends[row])
    row = row[valid_idx]
    starts = edges[valid_idx]
    windows = np.diff(edges)[valid_idx]
    anchor_starts = (min_hashes[starts] & _POSITION_MASK).view(np.int64)
    anchors = texts.hashes(anchor_starts, anchor_starts + anchor_bytes).view(np.int64)
    starts -= texts.offsets[row]
    merged_offsets = arrays.run_offsets(row, anchors, starts // MAX_MERGED_WINDOWS)
    first_idx = merged_offsets[:-1]
    windows = arrays.segment_sums(windows, merged_offsets)
    return _Pieces(
        row[first_idx],
        starts[first_idx],
        windows,
        anchors[first_idx],
        np.diff(merged_offsets) > 1,
    )


def _extract_chunk_bytes(
    docs_with_chunks: DataFrame, selected_chunks: Column, rule: SubstringDedupConfig
) -> DataFrame:
    def extract(batches: Batches) -> Iterator[list]:
        for batch in batches:
            texts = Texts.of(batch["bytes"])
            chunks = batch["pieces"].flatten()
            rows = batch["pieces"].value_parent_indices().to_numpy()
            for offset in range(0, len(rows), WINDOW_BATCH_SIZE):
                part = slice(offset, offset + WINDOW_BATCH_SIZE)
                start, end, anchor, reach = chunks[part].flatten()
                base, data = texts.offsets[rows[part]], texts.data.data
                bounds = zip(
                    (base + start).tolist(), (base + end + rule.length - 1).tolist()
                )
                chunk_bytes = [bytes(data[a:b]) for a, b in bounds]
                yield [
                    batch["doc"].take(rows[part]),
                    start,
                    anchor,
                    reach,
                    chunk_bytes,
                    np.ones_like(base),
                ]

    rows = docs_with_chunks.withColumn("pieces", selected_chunks).filter(
        F.size("pieces") > 0
    )
    return map_batches(rows, extract, _PIECES_SCHEMA)


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Collapse identical chunks into the earliest, as only it can contain a first occurrence."""
    first = F.min(F.struct("doc", "start")).alias("first")
    merged = chunks.groupBy("anchor", "reach", "bytes").agg(
        first, F.sum("copies").alias("copies")
    )
    return merged.select("first.*", "anchor", "reach", "bytes", "copies")


def _split_hot_anchors(batches: Batches, length: int) -> Iterator[list]:
    """Split the chunks of hot anchors using longer anchors, up to the full window length."""
    for batch in batches:
        for reach in batch["reach"].unique().to_pylist():
            group = batch.filter(batch["reach"].to_numpy() == reach)
            subchunks, parent_bytes = (
                _split_into_chunks(group["bytes"], length, reach),
                group["bytes"].to_pylist(),
            )
            for offset in range(0, len(subchunks.row), WINDOW_BATCH_SIZE):
                row, start, windows, anchor, _ = (
                    f[offset : offset + WINDOW_BATCH_SIZE] for f in subchunks
                )
                bounds = zip(
                    row.tolist(),
                    start.tolist(),
                    (start + windows + length - 1).tolist(),
                )
                parents = group.drop_columns("bytes").take(row)
                yield [
                    parents["doc"],
                    start + parents["start"],
                    anchor
                    ^ arrays.splitmix64(parents["anchor"].to_numpy()).view(np.int64),
                    parents["reach"],
                    [parent_bytes[idx][a:b] for idx, a, b in bounds],
                    parents["copies"],
                ]


def _find_first_occurrences(
    batches: Batches, rule: SubstringDedupConfig
) -> Iterator[list]:
    """Emit the edges of runs of non-duplicate windows. Identical chunks are suffix-sorted once."""
    sort_keys = [
        (name, "ascending") for name in (".doc.doc_id", ".doc.text_hash", "start")
    ]
    for chunks in _rebatch_by_anchor(batches, rule.length):
        chunks = chunks.sort_by(sort_keys, null_placement="at_start")
        content_ids = chunks["bytes"].dictionary_encode().indices.to_numpy()
        copies = np.bincount(content_ids, chunks["copies"].to_numpy())
        chunks = chunks.take(np.unique(content_ids, return_index=True)[1])
        texts = Texts.of(chunks["bytes"])
        window_counts = np.diff(texts.offsets) - rule.length + 1
        starts = arrays.expand_ranges(texts.offsets[:-1], window_counts)
        suffix_array, lcp = suffix_arrays.build_byte_suffix_array(
            texts.data, starts, rule.length
        )
        factors, sources = suffix_arrays.longest_previous_factors(
            suffix_array, lcp, rule.length
        )
        is_retained = factors < rule.length
        if not rule.keep_first:
            is_retained[sources[sources >= 0]] = False
            is_retained &= np.repeat(copies == 1, window_counts)
        retained_starts = starts[is_retained]
        row = np.repeat(np.arange(len(texts)), window_counts)[is_retained]
        runs = arrays.run_offsets(
            row, retained_starts - np.arange(len(retained_starts))
        )
        row = np.tile(row[runs[:-1]], 2)
        edges = np.append(retained_starts[runs[:-1]], retained_starts[runs[1:] - 1] + 1)
        shifts = chunks["start"].to_numpy() - texts.offsets[:-1]
        yield [chunks["doc"].take(row), edges + shifts[row]]


def _rebatch_by_anchor(batches: Batches, length: int) -> Batches:
    """Rebatch chunks sorted by anchor into small batches that never split an anchor group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = arrays.run_offsets(batch["anchor"].to_numpy())[:-1]
        window_counts = np.diff(
            Texts.of(batch["bytes"]).offsets[group_starts] - group_starts * (length - 1)
        )
        for part in arrays.slices_by_size(window_counts, WINDOW_BATCH_SIZE):
            yield batch[group_starts[part.start] : group_starts[part.stop]]
        pending = [batch[group_starts[-1] :]]
    yield from pending


def _remove_repeated_spans(
    values: pa.Array, edge_lists: pa.ListArray, rule: SubstringDedupConfig
) -> pa.Array:
    """Return the removed spans and remaining bytes of each text.

    Each edge list holds the boundaries of candidate chunks and of their non-duplicate runs. Once
    sorted, each successive pair delimits a range of duplicate windows.
    """
    spans, kept = [], []
    for value, edge_list in zip(values, edge_lists):
        text, edges = value.as_py(), np.sort(edge_list.values.to_numpy()).astype(
            np.int64
        )
        is_nonempty = edges[::2] < edges[1::2]
        merged = arrays.merge_ranges(
            edges[::2][is_nonempty], edges[1::2][is_nonempty] + rule.length - 1
        )
        removed = list(zip(*(bounds.tolist() for bounds in merged)))
        if rule.whole_characters:
            removed = list(_align_to_char_boundaries(text, removed))
        cuts = [0, *(bound for span in removed for bound in span), len(text)]
        spans.append(removed)
        kept.append(
            b"".join(text[start:end] for start, end in zip(cuts[::2], cuts[1::2]))
        )
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    return arrays.struct_array(spans=pa.array(spans, span_type), kept=kept)


def _align_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    def is_continuation_byte(position: int) -> bool:
        return position < len(text) and text[position] & 0xC0 == 0x80

    for start, end in spans:
        while start < end and is_continuation_byte(start):
            start += 1
        while start < end and is_continuation_byte(end):
            end -= 1
        if start < end:
            yield start, end
