import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    FRAGMENTED_EXECUTION_CONF,
    documents,
    generate_text,
    read_rows,
    sorted_rows,
)
from tests.support import settings
from tillwise.llm import network, quality, queries, word_vectors
from tillwise.llm.texts import Texts

# Every third document is deliberately corrupted to simulate low-quality text.
ROWS = [
    (n, generate_text(n, 60).replace(" ", " " if n % 3 else "$$$ "))
    for n in range(100, 220)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(100, 190)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int").coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_quality_model(
        documents(spark, ROWS + EDGE_CASE_ROWS), labels(spark, LABELS)
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    true_labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, sample_dir).collect()
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        <= 0.02
    )


def test_scores_edge_case_rows_and_drops_low_quality_rows(spark, model):
    docs = documents(spark, ROWS[90:] + EDGE_CASE_ROWS)
    scored = quality.with_quality(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in scored
        if row.doc_id in dict(ROWS)
    )
    filtered_rows = (
        quality.drop_low_quality(docs, model).select("doc_id", "score").collect()
    )
    assert sorted_rows(filtered_rows) == sorted_rows(
        (row.doc_id, "score") for row in scored if row.predicted
    )


def test_model_is_independent_of_partitioning_and_ignores_unusable_labels(spark, model):
    unusable_labels = [
        (None, 0),
        (200, None),
        (201, 7),
        (202, 0),
        (202, 1),
        (999, 0),
        *LABELS[:9],
    ]
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        docs = documents(spark, (ROWS + EDGE_CASE_ROWS)[::-1], parts=2)
        retrained_model = quality.fit_quality_model(
            docs, labels(spark, unusable_labels + LABELS)
        )
    np.testing.assert_array_equal(retrained_model.vectors, model.vectors)
    np.testing.assert_array_equal(
        retrained_model.network.weights[0], model.network.weights[0]
    )


def test_single_class_labels_give_constant_score_and_respect_max_training_rows(spark):
    docs = documents(spark, ROWS)
    positive_labels = labels(spark, [(n, 1) for n, _ in ROWS])
    model = quality.fit_quality_model(docs, positive_labels, max_training_rows=8)
    assert {row.score for row in quality.with_quality(docs, model).collect()} == {0.9}


def test_words_with_same_context_get_similar_vectors(spark):
    lines = [
        "red cat sleeps",
        "red dog sleeps",
        "five bolts fit",
        "five nuts fit",
        generate_text(0, 300),
    ]
    vectors = word_vectors.fit_word_vectors(
        documents(spark, list(enumerate(lines))), 4096, 256
    )
    cat, dog, nuts = word_vectors.pool_word_vectors(
        Texts.of(pa.array(["cat", "dog", "nuts"])), vectors
    )[:, :256]
    assert cat @ dog > 0.4 > 0.2 > cat @ nuts


def test_pooling_long_text_is_independent_of_batch_size(model, monkeypatch):
    texts = Texts.of(pa.array([generate_text(0, 500), "", "word"]))
    expected = word_vectors.pool_word_vectors(texts, model.vectors)
    monkeypatch.setattr(word_vectors, "WORDS_AT_ONCE", 7)
    np.testing.assert_allclose(
        word_vectors.pool_word_vectors(texts, model.vectors), expected, atol=1e-5
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    targets = (features[:, 0] * features[:, 1] > 0).astype(int)
    classifier = network.fit_network(features[:2000], targets[:2000])
    assert (
        (classifier.probabilities(features[2000:]) > 0.5) == targets[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert network.fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.08)
