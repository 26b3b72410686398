import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    FRAGMENTED_EXECUTION_CONF,
    documents,
    generate_text,
)
from tests.support import settings
from tillwise.llm import fingerprints
from tillwise.llm.texts import Texts


def parse_phrases(text, *preceding_texts):
    """Return `(start, end, hash)` for each phrase of `text`, batched after `preceding_texts`."""
    texts = Texts.of(pa.array([*preceding_texts, text]))
    text_offset = texts.offsets[-2]
    return {
        (start - text_offset, end - text_offset, phrase_hash)
        for hashes, bounds, _ in fingerprints.parse_levels(texts)
        for start, end, phrase_hash in zip(bounds, bounds[1:], hashes)
        if start >= text_offset
    }


@pytest.mark.parametrize("alphabet", ["ab", "abcdefghij "])
def test_inner_phrases_of_substring_are_shift_invariant(alphabet):
    rng = random.Random(0)
    substring = "".join(rng.choices(alphabet, k=30_000))
    inner_phrases = []
    for offset in (0, 1, 2, 777):
        text = (
            "".join(rng.choices(alphabet, k=offset))
            + substring
            + generate_text(offset, offset)
        )
        shifted = (
            (start - offset, end - offset, phrase_hash)
            for start, end, phrase_hash in parse_phrases(text)
        )
        inner_phrases.append(
            {(a, b, h) for a, b, h in shifted if 10_000 < a < b < min(20_000, a + 200)}
        )
    assert all(phrases == inner_phrases[0] for phrases in inner_phrases)
    assert max(end - start for start, end, _ in inner_phrases[0]) > 100


def test_phrase_hashes_identify_content_and_texts_parse_independently():
    text = generate_text(0, 400) + "aaaa" * 9 + "ab" * 40
    content_by_hash = {}
    for start, end, phrase_hash in parse_phrases(text):
        assert (
            content_by_hash.setdefault(phrase_hash, text[start:end]) == text[start:end]
        )
    assert parse_phrases(text) == parse_phrases(text, "k", "", generate_text(1, 3000))
    assert max(content_by_hash.values(), key=len) == text


def test_deterministic_coin_tossing_bounds_phrase_length():
    text = bytes(
        np.cumsum(np.random.default_rng(0).integers(1, 255, 50_000)).astype(np.uint8)
    )
    first_level = next(fingerprints.parse_levels(Texts.of(pa.array([text]))))
    lengths = np.diff(first_level.bounds)
    assert lengths.min() >= 2 and lengths.max() <= 11


def test_fingerprints_are_unique_per_text_and_independent_of_partitioning(spark):
    rows = fingerprints.with_fingerprint(
        documents(spark, EDGE_CASE_ROWS, parts=1)
    ).collect()
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        rows += fingerprints.with_fingerprint(
            documents(spark, EDGE_CASE_ROWS[::-1])
        ).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(rows) == 2 * len(EDGE_CASE_ROWS) and ("", "0" * 16) in pairs
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    half = len(text) // 2
    variants = [
        text,
        "x" + text,
        text[half:] + text[:half],
        text[:half] + other_text[:half],
        other_text,
        "",
    ]
    docs = documents(spark, list(enumerate(variants))).withColumn(
        "original", F.lit(text)
    )
    similarity = fingerprints.fingerprint_similarity(
        *map(fingerprints.fingerprint, ("text", "original"))
    )
    identical, shifted, swapped, half_shared, unrelated, empty = (
        value for _, value in sorted(docs.select("doc_id", similarity).collect())
    )
    assert (identical, empty) == (1, 0) and min(shifted, swapped) > 0.93
    assert unrelated < 0.12 < 0.25 < half_shared < 0.5


def test_compare_texts_matches_fingerprint_similarity(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "tail", F.substring("text", 100, 9999)
    )
    fingerprint_cols = [fingerprints.fingerprint(column) for column in ("text", "tail")]
    comparison_col = fingerprints.compare_texts("text", "tail")
    rows = docs.select(
        comparison_col,
        *fingerprint_cols,
        fingerprints.fingerprint_similarity(*fingerprint_cols),
    ).collect()
    for comparison, *expected_fingerprints, similarity in rows:
        assert comparison == (expected_fingerprints, [1, similarity])


def test_shared_signatures_locate_a_shared_passage(spark):
    passage = generate_text(1, 400)
    texts = [
        passage + generate_text(2, 50),
        generate_text(3, 77) + passage,
        generate_text(4, 400),
        None,
    ]
    signatures_df = fingerprints.phrase_signatures(
        documents(spark, list(enumerate(texts)), parts=1)
    )
    spans_df = signatures_df.groupBy("signature").agg(
        F.collect_list(F.struct("doc_id", "start", "end"))
    )
    shared_spans = [sorted(spans) for _, spans in spans_df.collect() if len(spans) > 1]
    assert len(shared_spans) > 10
    for first, second in shared_spans:
        assert texts[0][first.start : first.end] == texts[1][second.start : second.end]
    assert fingerprints.phrase_signatures(documents(spark, [])).isEmpty()
    assert fingerprints.with_fingerprint(documents(spark, [])).collect() == []
