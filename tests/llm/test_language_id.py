import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    read_rows,
)
from tillwise.llm import kneser_ney, queries
from tillwise.llm.language_id import fit_language_identifier, with_language
from tillwise.llm.texts import Texts

TRAINING_ROWS = [
    (n, generate_text(n, 40, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 150, 100)
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (1, None, "xx"),
        (2, "123", "xx"),
        (None, generate_text(0, 50), None),
    ]
    return fit_language_identifier(documents(spark, TRAINING_ROWS + invalid_rows))


def estimate_model(spark, lines, max_ngrams):
    docs = documents(spark, [(0, line, "aa") for line in lines]).withColumn(
        "fold", F.lit(0)
    )
    return kneser_ney.estimate_models(kneser_ney.count_ngrams(docs), max_ngrams)["aa"]


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out_rows = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) >= 0.99
    )
    assert np.mean([row.rejected for row in held_out_rows]) <= 0.03


def test_code_lengths_match_reference_kneser_ney(spark):
    training_texts = [generate_text(1, 60), "Ka, KA!", "a"]
    texts = [generate_text(2, 12), "", "kari Ärger", "k"]
    model = estimate_model(spark, training_texts, 9999)
    bits, lengths = kneser_ney.code_lengths(Texts.of(pa.array(texts)), [model])
    expected = [brute_force.kneser_ney_bits(training_texts, text) for text in texts]
    assert list(lengths) == list(map(len, expected))
    assert list(bits[:, 0]) == pytest.approx(list(map(sum, expected)))


def test_pruned_probability_mass_backs_off_to_lower_order(spark):
    model = estimate_model(spark, [generate_text(1, 300)], 150)
    assert sum(len(level.grams) for level in model) == 150
    for level in model:
        total = level.probabilities.sum() + level.backoffs.sum()
        assert (
            total == pytest.approx(len(level.contexts)) and (level.backoffs > 0).all()
        )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs = documents(spark, [*EDGE_CASE_ROWS, (20, "\u0301 ² Ⅷ")])
    rows = with_language(docs, identifier).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and list(identifier.models) == list(
        SYLLABLES
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.cross_entropy) == ("und", 0, None)
            assert row.rejected


def test_rejects_unknown_languages_and_accepts_known_ones(spark, identifier):
    known_rows = [
        (0, generate_text(n, 40, lang).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    unknown_rows = [
        (1, "the quick brown fox jumps over the lazy dog"),
        (1, "καλημέρα κόσμε"),
    ]
    rows = with_language(
        documents(spark, known_rows + unknown_rows), identifier
    ).collect()
    assert all(row.lang_pred == row.lang if row.lang else row.rejected for row in rows)
    assert sum(row.rejected for row in rows) <= len(unknown_rows) + 2
