import random
from dataclasses import replace

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    FRAGMENTED_EXECUTION_CONF,
    documents,
    read_rows,
)
from tests.support import settings
from tillwise.llm import maxent, queries
from tillwise.llm.language_model import fit_language_model, score_texts

SMALL_MODEL_PARAMS = {
    "classes": 16,
    "rows_per_feature": 512,
    "rounds": 2,
    "common_words": 40,
}


def random_model(width=4):
    rng = np.random.default_rng(0)
    model = maxent.MaxEnt.untrained(
        rng.integers(1, 9, (width, width)).astype(float), 16
    )
    return replace(
        model, weights=rng.normal(0, 0.5, model.weights.shape).astype(np.float32)
    )


def test_base_scores_match_reference_and_model_beats_unigram_baseline(
    spark, sample_dir
):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    scores_pdf = queries.language_model_scores(spark, sample_dir).toPandas()
    training_texts = scores_pdf.doc_id[~scores_pdf.held_out].map(texts)
    expected = list(
        brute_force.unigram_scores(training_texts, scores_pdf.doc_id.map(texts))
    )
    actual = scores_pdf[["n_tokens", "n_known", "train_tokens", "base_score"]]
    np.testing.assert_allclose(actual, expected, rtol=1e-10)
    held_out_totals = scores_pdf[scores_pdf.held_out].sum()
    assert (
        len(scores_pdf) == len(texts)
        and (held_out_totals.score - held_out_totals.base_score)
        / held_out_totals.n_tokens
        > 0.15
    )


def test_edge_case_scores_are_independent_of_partitioning(spark):
    def fit_and_score(num_partitions):
        model = fit_language_model(
            documents(spark, EDGE_CASE_ROWS[::2], num_partitions), **SMALL_MODEL_PARAMS
        )
        return sorted(
            score_texts(
                documents(spark, EDGE_CASE_ROWS, num_partitions), model
            ).collect(),
            key=sort_key,
        )

    def sort_key(row):
        return str(row[0]), row[3]

    ids, texts = zip(*EDGE_CASE_ROWS)
    reference_scores = zip(ids, brute_force.unigram_scores(texts[::2], texts))
    expected = sorted(
        (
            (doc_id, n_tokens, n_known, base_score)
            for doc_id, (n_tokens, n_known, _, base_score) in reference_scores
        ),
        key=sort_key,
    )
    actual = fit_and_score(1)
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(-np.inf < row.score < 0 for row in actual)
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        assert [row.score for row in fit_and_score(3)] == pytest.approx(
            [row.score for row in actual]
        )


def test_skip_gram_features_learn_dependency_three_words_back(spark):
    rng = random.Random(0)

    def make_line(is_regular):
        first, last = rng.sample(["cat", "dog", "hen", "fox"], 2)
        return f"{first} {rng.randrange(5)} {rng.randrange(5)} {first if is_regular else last}s"

    rows = [(n, " ".join(make_line(True) for _ in range(20))) for n in range(100)]
    model = fit_language_model(documents(spark, rows), **SMALL_MODEL_PARAMS)
    held_out_rows = [
        (int(is_regular), " ".join(make_line(is_regular) for _ in range(50)))
        for is_regular in (0, 1)
    ]
    irregular, regular = sorted(
        score_texts(documents(spark, held_out_rows), model).collect()
    )
    assert (
        abs(regular.base_score - irregular.base_score)
        < 2
        < 20
        < regular.score - irregular.score
    )


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(spark):
    frequent_text = " ".join(f"w{n}ing" for n in range(200))
    phrases = ["bells ringing", "birds singing", "rowing boats", "mowing lawns"]
    rows = [
        (n, text + " " * n)
        for n in range(100)
        for text in (frequent_text, frequent_text, *phrases)
    ]
    model = fit_language_model(documents(spark, rows), **SMALL_MODEL_PARAMS)
    texts = ["bells ringing", "bells singing", "rowing boats", "mowing boats"]
    scored_rows = sorted(
        score_texts(documents(spark, list(enumerate(texts))), model).collect()
    )
    for original, swapped in (scored_rows[:2], scored_rows[2:]):
        assert original.base_score == pytest.approx(swapped.base_score)
        assert original.score > swapped.score + 0.3


def test_vocabulary_symbols_are_unique_and_probabilities_sum_to_one(spark):
    rows = [
        (n, " ".join(f"w{word}" for word in range(n, 6000, n))) for n in range(1, 9)
    ]
    model = fit_language_model(documents(spark, rows), **SMALL_MODEL_PARAMS)
    symbols = np.append(model.vocabulary.symbols, model.vocabulary.unknown)
    assert len(set(symbols)) == model.distinct + SMALL_MODEL_PARAMS["classes"] == 6016
    sequences = np.array([[*symbols[:3], last] for last in symbols])
    log_probs = model.maxent.log_probabilities(
        sequences.ravel(), np.arange(len(sequences) + 1) * 4
    )
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_conditional_probabilities_sum_to_one():
    sequences = np.array([[5, 0, 11, last] for last in range(16)])
    log_probs = (
        random_model()
        .log_probabilities(sequences.ravel(), np.arange(17) * 4)
        .reshape(16, 4)
    )
    assert np.exp(log_probs[:, 3]).sum() == pytest.approx(1, abs=1e-5)
    assert (log_probs[:, :3] == log_probs[0, :3]).all()


def test_log_likelihood_gradient_matches_finite_differences():
    model = random_model()
    symbols = np.random.default_rng(1).integers(6, size=100_000)
    offsets = np.array([0, len(symbols)])
    counts = np.zeros((2, *model.weights.shape), np.int64)
    model.add_gradient(symbols, offsets, counts)
    gradient = (counts[0] - counts[1]).ravel()
    before = model.log_probabilities(symbols, offsets).sum()
    for index in np.argsort(-np.abs(gradient))[:20:4]:
        weights = model.weights.copy()
        weights.flat[index] += 0.01
        after = (
            replace(model, weights=weights).log_probabilities(symbols, offsets).sum()
        )
        assert gradient[index] == pytest.approx((after - before) / 0.01, rel=0.05)
