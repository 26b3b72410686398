import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_corpus
from tillwise.llm import packing, queries
from tillwise.scratch import materialize

GOOD_DOCS = [(n, generate_text(n, 80)) for n in range(100, 160)]
# Deliberately corrupted to simulate low-quality text.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).replace(" ", "### ")) for n in range(200, 230)
]
LABELS = [
    *((n, 1) for n, _ in GOOD_DOCS[:50]),
    *((n, 0) for n, _ in LOW_QUALITY_DOCS[:20]),
]
QUESTION = generate_text(0, 30)
# The token below is a fake credential.
INJECTED_DOCS = [
    (300, GOOD_DOCS[0][1]),
    (301, GOOD_DOCS[1][1].replace(" ", "  ")),
    (302, f"{generate_text(302, 50)} {QUESTION}"),
    (303, f"{generate_text(303, 80)} token: 0a1b2c3d4e5f6a7b8c9d"),
]


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, GOOD_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS, LABELS, [(1, QUESTION)]
    )
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{packing.DEFAULT_TOKENIZER}"
    )
    ids_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded == {
        **dict(GOOD_DOCS),
        303: f"{generate_text(303, 80)} token: <REDACTED>",
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, EDGE_CASE_ROWS + INJECTED_DOCS, [(None, None)], [(None, None)]
    )
    docs = queries.read_table(spark, data_dir)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        assert result.filter("NOT n_chars <=> length(text)").isEmpty()
        docs = result
        counts.append(docs.count())
    assert counts == [22, 16, 16, 16]
    assert (
        corpus_pipeline.pack_sequences(spark, docs, data_dir)
        .filter("start = 0")
        .count()
        == 16
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.quality_scores,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.document_languages,
        queries.packing_layout,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path, []))
    assert result.collect() == [] and result.dtypes[0] == ("doc_id", "bigint")
