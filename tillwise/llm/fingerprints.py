"""Document fingerprints by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text is split into phrases of a few bytes and each phrase is hashed. The hash sequence is then
split and hashed recursively until a single root hash remains. Deterministic coin tossing chooses
each boundary from only a few neighbouring symbols, so equal substrings have the same interior
phrases at any position, and an edit changes only a few hashes per level.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays
from tillwise.llm.execution import (
    Batches,
    make_arrow_udf,
    map_batches,
    map_text_blocks,
    text_bytes,
)
from tillwise.llm.texts import Texts, iter_blocks

# Each round shrinks the label alphabet logarithmically. Four reduce 64-bit hashes to six labels.
COIN_TOSS_ROUNDS = 4
ROOT_DIGITS = 16
PARSE_BYTES, COMPARE_BYTES = 1 << 17, 1 << 22
_BYTE_HASHES = arrays.splitmix64(np.arange(256))


class PhraseLevel(NamedTuple):
    """One parse level of a block of texts.

    `names` holds the phrase hashes, `bounds` their byte offsets, and `offsets` the range of
    phrases that belongs to each text.
    """

    names: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def fingerprint(column: str = "text", size: int = 128, min_bytes: int = 8) -> Column:
    """Compute a hex fingerprint of each text: its root hash followed by a bottom-k sketch.

    The sketch holds the `size` smallest 32-bit hashes among phrases of at least `min_bytes`,
    across all levels. The fingerprint depends only on the text. Null and empty texts both produce
    sixteen zeros.
    """
    kernel = partial(_compute_fingerprints, size=size, min_bytes=min_bytes)
    return map_text_blocks(kernel, "string", column, PARSE_BYTES)


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = 128
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from fingerprints of the given `size`.

    Returns 1 for equal texts, 0 for different texts without phrases, and null if either
    fingerprint is null.
    """

    def compare_batch(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            [_estimate_similarity(a, b, size) if a and b else None for a, b in pairs]
        )

    return make_arrow_udf(compare_batch, "double")(left, right)


def compare_texts(*columns: str, size: int = 128, min_bytes: int = 8) -> Column:
    """Fingerprint several text columns and estimate the similarity of each to the first.

    Returns a struct of two arrays, `fingerprints` and `likeness` (the similarities). A text that
    is duplicated in nearby rows, as with page revisions, is parsed only once.
    """

    def compare_batch(*versions: pa.Array) -> pa.Array:
        row_fingerprints = []
        row_bytes = sum(
            pc.binary_length(version).to_numpy().astype(np.int64)
            for version in versions
        )
        for rows in arrays.slices_by_size(row_bytes, COMPARE_BYTES):
            texts = pa.concat_arrays(
                [version[rows] for version in versions]
            ).dictionary_encode()
            blocks = iter_blocks(texts.dictionary, PARSE_BYTES)
            fingerprints = pa.concat_arrays(
                [_compute_fingerprints(block, size, min_bytes) for block in blocks]
            )
            row_fingerprints += zip(
                *np.split(fingerprints.to_numpy(False)[texts.indices], len(versions))
            )
        similarities = [
            [_estimate_similarity(row[0], other, size) for other in row]
            for row in row_fingerprints
        ]
        return arrays.struct_array(fingerprints=row_fingerprints, likeness=similarities)

    return_type = "fingerprints array<string>, likeness array<double>"
    return make_arrow_udf(compare_batch, return_type)(*map(text_bytes, columns))


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from the full text, replacing any existing one.

    Ids are ignored, so duplicate rows get equal fingerprints. Empty input produces no rows.
    """
    return docs.withColumn("fingerprint", fingerprint())


def phrase_signatures(docs: DataFrame, min_bytes: int = 64) -> DataFrame:
    """Return every phrase of at least `min_bytes` as `(doc_id, start, end, signature)`.

    Grouping by `signature` shows which documents share a passage, and at which byte offsets.
    """

    def extract_phrases(batches: Batches) -> Iterator[list]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_blocks(batch["text"], PARSE_BYTES):
                phrases = []
                for hashes, bounds, _ in parse_levels(texts):
                    eligible = np.flatnonzero(np.diff(bounds) >= min_bytes)
                    phrases.append(
                        [
                            bounds[eligible],
                            bounds[eligible + 1],
                            hashes[eligible].view(np.int64),
                        ]
                    )
                starts, ends, signatures = np.unique(np.hstack(phrases), axis=1)
                rows = texts.rows_at(starts)
                text_starts = texts.offsets[rows]
                yield [
                    doc_ids.take(rows),
                    starts - text_starts,
                    ends - text_starts,
                    signatures,
                ]
                doc_ids = doc_ids[len(texts) :]

    df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return map_batches(
        df, extract_phrases, "doc_id long, start long, end long, signature long"
    )


def parse_levels(texts: Texts) -> Iterator[PhraseLevel]:
    """Yield at least one parse level, stopping once no text has more than one phrase."""
    level = PhraseLevel(
        _BYTE_HASHES.take(texts.data), np.arange(len(texts.data) + 1), texts.offsets
    )
    while True:
        # Coin tossing requires adjacent symbols to differ, so merge runs of equal hashes first.
        level = _merge_into_phrases(level, arrays.changes(level.names))
        level = _merge_into_phrases(level, _find_phrase_starts(level))
        yield level
        if np.diff(level.offsets).max() <= 1:
            return


def _find_phrase_starts(level: PhraseLevel) -> np.ndarray:
    """Return a mask of phrase starts: the local maxima of the deterministic coin tossing labels.

    Each round relabels a symbol with the index and value of the lowest bit that differs from the
    previous symbol (Cole and Vishkin, 1986). Adjacent labels remain distinct.
    """
    non_empty = np.diff(level.offsets) > 0
    first_indices = level.offsets[:-1][non_empty]
    last_indices = level.offsets[1:][non_empty] - 1
    labels = level.names
    for _ in range(COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[first_indices] = 1
        diff_bits &= -diff_bits
        labels = 2 * np.bitwise_count(diff_bits - 1) + (labels & diff_bits != 0)
    is_peak = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    is_peak[last_indices] = False
    return is_peak


def _merge_into_phrases(level: PhraseLevel, is_start: np.ndarray) -> PhraseLevel:
    """Merge symbols into phrases with order-sensitive hashes. A single symbol keeps its hash."""
    is_start = np.append(is_start, True)
    is_start[level.offsets] = True
    starts = np.flatnonzero(is_start)
    non_starts = np.flatnonzero(~is_start)
    # Subtracting the preceding non-starts from a position gives the number of phrases begun so far.
    phrase_ids = non_starts - np.arange(1, len(non_starts) + 1)
    terms = arrays.splitmix64(
        level.names.take(non_starts)
        + (non_starts - starts.take(phrase_ids)).view(np.uint64)
    )
    hashes = level.names.take(starts[:-1])
    np.add.at(hashes, phrase_ids, terms)
    hashes[phrase_ids] = arrays.splitmix64(hashes.take(phrase_ids))
    return PhraseLevel(
        hashes, level.bounds.take(starts), np.searchsorted(starts, level.offsets)
    )


def _compute_fingerprints(texts: Texts, size: int, min_bytes: int) -> pa.Array:
    keys = []
    for level in parse_levels(texts):
        eligible = np.flatnonzero(np.diff(level.bounds) >= min_bytes)
        rows = arrays.segment_ids(np.searchsorted(eligible, level.offsets))
        keys.append(rows << 32 | (level.names.take(eligible) >> 32).view(np.int64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.changes(keys)]
    sorted_hashes = keys.astype(">u4")
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    roots = arrays.segment_sums(level.names, level.offsets).tolist()
    return pa.array(
        [
            f"{root:0{ROOT_DIGITS}x}{sorted_hashes[start:end][:size].tobytes().hex()}"
            for root, start, end in zip(roots, offsets, offsets[1:])
        ]
    )


def _estimate_similarity(left: str, right: str, size: int) -> float:
    """Estimate Jaccard similarity from two bottom-k sketches.

    The `size` smallest hashes of their union are a uniform sample of the phrases of both texts.
    """
    if left == right:
        return 1.0
    hashes = np.sort(
        np.frombuffer(bytes.fromhex(left[ROOT_DIGITS:] + right[ROOT_DIGITS:]), ">u4")
    )
    hash_counts = np.diff(arrays.run_offsets(hashes))[:size]
    return np.count_nonzero(hash_counts == 2) / max(len(hash_counts), 1)
