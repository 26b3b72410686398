import hashlib
import os
import random

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    FRAGMENTED_EXECUTION_CONF,
    documents,
    generate_text,
    read_rows,
    sorted_rows,
)
from tests.support import settings
from tillwise.llm import queries
from tillwise.llm.repeats import SubstringDedupConfig, remove_duplicate_substrings


def assert_matches_brute_force(spark, rows, rule):
    expected = brute_force.remove_repeated_spans(
        [text for _, text in rows], rule.length, rule.keep_first
    )
    actual = remove_duplicate_substrings(documents(spark, rows), rule).collect()
    assert sorted_rows(
        (row.doc_id, list(map(tuple, row.spans)), row.kept) for row in actual
    ) == (sorted_rows((doc_id, *result) for (doc_id, _), result in zip(rows, expected)))


def test_sample_corpus_deduplication_matches_brute_force(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ids, texts = zip(*read_rows(data_dir, "documents", "doc_id", "text"))
    sizes = [len(text.encode()) for text in texts]
    expected = brute_force.remove_repeated_spans(texts, 200, keep_first=False)
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, (spans, deduplicated) in zip(ids, sizes, expected)
    )


def test_handles_edge_case_rows_and_duplicates_at_length_threshold(spark):
    passage = generate_text(30, 200)
    edge_cases = [
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        passage[300:499],
        passage[300:499],
    ]
    halves = [passage[600:700], passage[700:800], passage[600:800]]
    rows = EDGE_CASE_ROWS + list(enumerate(edge_cases + halves, 20))
    assert_matches_brute_force(
        spark, rows, SubstringDedupConfig(keep_first=False, whole_characters=False)
    )


@pytest.mark.parametrize(
    "length, keep_first, group_windows",
    [(3, True, 99), (12, False, 40), (40, True, 200)],
)
def test_splitting_skewed_anchors_does_not_change_result(
    spark, length, keep_first, group_windows
):
    rng = random.Random(length)
    shared_text = generate_text(31, 14)

    def generate_noise():
        return "".join(rng.choices("abé", k=rng.randrange(90)))

    texts = [
        generate_noise() + shared_text[rng.randrange(3) :] * (n % 3) + generate_noise()
        for n in range(60)
    ]
    rows = list(enumerate([*texts, "ab" * 700, *[texts[4]] * 20]))
    with settings(
        spark,
        {
            **FRAGMENTED_EXECUTION_CONF,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
        },
    ):
        assert_matches_brute_force(
            spark, rows, SubstringDedupConfig(length, keep_first, False, group_windows)
        )


def test_keeps_first_occurrence_and_respects_utf8_boundaries(spark):
    passage = generate_text(32, 60)
    rows = [(2, f"Ω{passage}é"), (1, f"é{passage}è"), (1, f"é{passage}è")]
    deduplicated_df = remove_duplicate_substrings(documents(spark, rows)).selectExpr(
        "doc_id", "CAST(kept AS string)"
    )
    assert sorted(deduplicated_df.collect()) == [*rows[1:], (2, "Ωé")]
