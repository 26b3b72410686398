import os
import random
import zlib
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    FRAGMENTED_EXECUTION_CONF,
    documents,
    read_rows,
    sorted_rows,
)
from tests.support import settings
from tillwise.llm import packing, queries, shards, tokenizing
from tillwise.llm.packing import PackingConfig
from tillwise.llm.texts import Texts


def read_tokenizer_definition(name=packing.DEFAULT_TOKENIZER):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def sequence_lengths(pieces):
    """Yield the length of each sequence, asserting that its pieces are contiguous."""
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


def test_packs_sample_corpus_losslessly_in_order_with_little_padding(
    spark, sample_dir, ids_of
):
    pieces = collect_sorted_pieces(queries.packing_layout(spark, sample_dir))
    remaining = iter(pieces)
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        ids, start = np.array(ids_of(text), "<u4"), 0
        while start < len(ids):
            piece = next(remaining)
            checksum = zlib.crc32(ids[start : start + piece.length])
            assert piece[:5] == (doc_id, start, piece.length, checksum, len(ids))
            start += piece.length
    lengths = list(sequence_lengths(pieces))
    assert not list(remaining) and max(lengths) <= 2048 < np.mean(lengths) * 1.01


def test_edge_case_rows_round_trip_through_packing(spark, ids_of):
    rows = EDGE_CASE_ROWS + [(30, "the same row.")] * 40
    config = PackingConfig(50, run_bytes=600)
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        pieces = collect_sorted_pieces(
            packing.pack_documents(documents(spark, rows), config)
        )
    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, []))
        reconstructed[-1][1].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert sorted_rows(reconstructed) == sorted_rows(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )
    non_null_ids = [doc_id for doc_id, _ in reconstructed if doc_id is not None]
    assert non_null_ids == sorted(non_null_ids) and max(sequence_lengths(pieces)) <= 50


def test_packing_is_independent_of_partitioning_and_cuts_at_sentence_boundaries(spark):
    rows = [
        (n, "".join(f"Line {i} of text {n} ends. " for i in range(n)))
        for n in range(40)
    ]
    config = PackingConfig(64, run_bytes=4000)
    pieces = collect_sorted_pieces(
        packing.pack_documents(documents(spark, rows, parts=1), config)
    )
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        assert (
            collect_sorted_pieces(
                packing.pack_documents(documents(spark, rows[::-1]), config)
            )
            == pieces
        )
    period_id = Tokenizer.from_str(read_tokenizer_definition()).token_to_id(".")
    assert {np.frombuffer(piece.ids, "<u4")[-1] for piece in pieces} == {
        period_id,
        config.end_id,
    }


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [8, 9])]
    pieces_df = spark.createDataFrame(
        [
            (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
            for sequence_id, offset, ids in rows
        ],
        "sequence_id long, offset long, length long, ids binary",
    )
    sequences = sorted(
        packing.build_padded_sequences(pieces_df, 5, pad_id=300).collect()
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert ids == [[5, 6, 7, 300, 300], [8, 9]]


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_minimize_cost(seed):
    rng = random.Random(seed)
    positions = [0, *accumulate(rng.randint(1, 10) for _ in range(10))]
    penalties = {position: rng.choice([0, 3, 12]) for position in positions}

    def cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else 999
            for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *c, positions[-1]]
        for n in range(10)
        for c in combinations(positions[1:-1], n)
    )
    optimal_cuts = packing.find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (optimal_cuts[0], optimal_cuts[-1], cost(optimal_cuts)) == (
        0,
        positions[-1],
        min(map(cost, candidates)),
    )


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    fragments = [*"    \n\n\t\r\0.'<1é😀\u00a0\u0085\u2003\u3000\u1680\x1c"]
    fragments += ["'s", "the", "<|endoftext|>"]
    encoder = tokenizing.Encoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    rng = random.Random(0)
    for fragment_limit in (1, 3, 40, 40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))
            for _ in range(500)
        ]
        ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
        for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
            assert (
                ids[start:end].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )


def test_skewed_doc_id_is_spread_across_shards(spark):
    docs = documents(spark, [(n if n < 50 else None, "text") for n in range(1000)])
    sharded_df = shards.assign_shards(docs, shards.compute_shard_boundaries(docs, 6800))
    assert (
        max(count for _, count in sharded_df.groupBy("shard").count().collect()) < 160
    )


def test_shard_assignment_is_independent_of_row_order_on_task_retry(spark):
    rows = [(None, f"text {n % 300}") for n in range(1000)]

    def collect_shard_assignments(input_rows):
        docs = spark.createDataFrame(input_rows, "doc_id long, text string").coalesce(1)
        sharded_df = shards.assign_shards(
            docs, shards.compute_shard_boundaries(docs, 6800)
        )
        return sorted_rows(sharded_df.repartition("shard").collect())

    assert collect_shard_assignments(rows) == collect_shard_assignments(rows[::-1])
