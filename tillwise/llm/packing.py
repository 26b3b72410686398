"""Pack documents, in order, into fixed-length training sequences.

Sequence boundaries are chosen by dynamic programming to minimize the total cost of padding and
penalties for splitting a document.
"""

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays, shards
from tillwise.llm.execution import Batches, map_batches, text_bytes
from tillwise.llm.texts import Texts
from tillwise.llm.tokenizing import Encoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Matches tokens that contain a newline or end in terminal punctuation, optionally followed by
# closing quotes or brackets.
SENTENCE_END_PATTERN = re.compile(r"""\n|[.!?…。！？]["'”’)\]]*$""")
# Token interval between candidate cuts inside sentences longer than twice this value.
INNER_CUT_STEP = 16
SEQUENCES_PER_SHARD = 1 << 32
_PIECES_SCHEMA = """doc_id long, start long, length long, ids binary, doc_tokens long,
    sequence_id long, offset long"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Cut penalties are measured in padding tokens."""

    length: int = 2048
    # End-of-document token id, appended to each document.
    end_id: int = 1
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 64
    # Approximate text size of a run of consecutive documents packed together. Each run ends in
    # one partially filled sequence, and a task needs about 40 times this much memory.
    run_bytes: int = 1 << 22

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a sequence must hold a token")


def pack_documents(
    docs: DataFrame,
    rule: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece of a document in a sequence.

    A piece is a slice of `length` tokens from position `start` of document `doc_id`, which has
    `doc_tokens` tokens in total. It is placed at `offset` in `sequence_id`, and `ids` stores its
    token ids as little-endian 32-bit integers. Sorting pieces by `sequence_id` and `offset` yields
    the documents in id order. Sequence ids are not contiguous.

    Null or empty text produces only the end-of-document token. Null ids sort last, and duplicate
    rows are not deduplicated; rows that share an id are ordered by text within a shard. Other
    columns are ignored, and empty input returns no rows.

    `tokenizer_file` defaults to a byte-level BPE tokenizer in the TOKENIZER_DIR directory.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(path).read_text(encoding="utf-8")
    )
    sorted_docs = (
        shards.assign_shards(
            docs, shards.compute_shard_boundaries(docs, rule.run_bytes)
        )
        .withColumn("text", F.make_valid_utf8("text"))
        .withColumn("text", text_bytes())
        .repartition("shard")
        .sortWithinPartitions("shard", "place", "text")
    )
    return map_batches(
        sorted_docs,
        partial(_pack_partition, definition=definition, rule=rule),
        _PIECES_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training-ready `(sequence_id, n_tokens, ids)` rows.

    `ids` is padded to `length`, unless the number of tokens is a power of two.
    """
    sorted_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_tokens = F.sum("length")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(length).cast("int")
    )
    padded = F.rpad(
        concatenated, padded_length * 4, F.lit(pad_id.to_bytes(4, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), padded.alias("ids")
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Select the cuts from ascending `positions` that minimize padding plus penalties.

    Cuts are at most `length` apart and include the first and last position. Ties are broken in
    favor of filling earlier sequences.

    Every path to a position covers the same tokens, so a sequence can be charged its full length
    instead of its padding. The best previous cut is then a sliding-window minimum, which a
    monotonic queue provides in amortized constant time.
    """
    # Each entry is (minimum cost of cutting at the position, position, previous entry).
    queue = deque([(0, positions[0], None)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while (best := queue[0])[1] < position - length:
            queue.popleft()
        cost = best[0] + length + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, best))
    cuts, entry = [], queue[-1]
    while entry:
        _, position, entry = entry
        cuts.append(position)
    return cuts[::-1]


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Encoder, np.ndarray]:
    """Return the encoder and a mask of sentence-ending token ids, cached per worker."""
    encoder = Encoder(definition)
    return encoder, np.array(
        [bool(SENTENCE_END_PATTERN.search(token)) for token in encoder.spellings]
    )


def _pack_partition(
    batches: Batches, definition: Broadcast, rule: PackingConfig
) -> Iterator[list]:
    for shard, runs in groupby(
        _rebatch_by_run(batches, rule.run_bytes), lambda run: run["shard"][0].as_py()
    ):
        first_sequence_id = shard * SEQUENCES_PER_SHARD
        encoder, is_sentence_end = _load_tokenizer(definition.value)
        for run in runs:
            ids, offsets = encoder.encode(Texts.of(run["text"]))
            ids = np.insert(ids, offsets[1:], rule.end_id)
            offsets = offsets + np.arange(len(offsets))
            sentence_ends = np.flatnonzero(is_sentence_end.take(ids, mode="clip")) + 1
            cuts = np.array(
                find_optimal_cuts(
                    *_find_candidate_cuts(offsets, sentence_ends, rule), rule.length
                )
            )
            piece_offsets = np.union1d(cuts, offsets)
            starts = piece_offsets[:-1]
            doc_idx, sequence_idx = (
                np.searchsorted(bounds, starts, "right") - 1
                for bounds in (offsets, cuts)
            )
            yield [
                run["doc_id"].take(doc_idx),
                starts - offsets[doc_idx],
                np.diff(piece_offsets),
                Texts(
                    ids.astype("<u4", copy=False).view(np.uint8), piece_offsets * 4
                ).to_arrow(),
                np.diff(offsets)[doc_idx],
                first_sequence_id + sequence_idx,
                starts - cuts[sequence_idx],
            ]
            first_sequence_id += len(cuts) - 1


def _rebatch_by_run(batches: Batches, run_bytes: int) -> Batches:
    """Rebatch sorted documents into one batch per run, regardless of input batch boundaries."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        shard, bytes_seen = None, 0
        for batch in batches:
            shard_bounds = arrays.run_offsets(batch["shard"].to_numpy())
            for rows in (
                batch[start:end] for start, end in zip(shard_bounds, shard_bounds[1:])
            ):
                if shard != rows["shard"][0].as_py():
                    shard, bytes_seen = rows["shard"][0].as_py(), 0
                sizes = (
                    pc.binary_length(rows["text"]).to_numpy()
                    + shards.ROW_OVERHEAD_BYTES
                )
                run_ids = (
                    bytes_seen + arrays.lengths_to_offsets(sizes)[:-1]
                ) // run_bytes
                bytes_seen += int(sizes.sum())
                run_bounds = arrays.run_offsets(run_ids)
                yield from (
                    ((shard, run_ids[a]), rows[a:b])
                    for a, b in zip(run_bounds, run_bounds[1:])
                )

    for _, group in groupby(iter_keyed_slices(), lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in group])


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, rule: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return candidate cut positions, at most `rule.length` apart, and their penalties."""
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = rule.sentence_penalty
    # Keep the end-of-document token with the document's last sentence.
    penalties[doc_offsets[1:] - 1] = -1
    penalties[doc_offsets] = 0
    positions = np.flatnonzero(penalties >= 0)
    step = min(INNER_CUT_STEP, rule.length)
    gaps = np.diff(positions)
    counts = np.where(gaps > min(2 * step, rule.length), (gaps - 1) // step, 0)
    mid_sentence_cuts = np.repeat(positions[:-1], counts) + step * arrays.expand_ranges(
        1, counts
    )
    penalties[mid_sentence_cuts] = rule.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()
