import duckdb
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    FRAGMENTED_EXECUTION_CONF,
    documents,
    generate_text,
    sorted_rows,
)
from tests.support import assert_tables_equal, settings
from tillwise.llm import decontamination, queries
from tillwise.llm.decontamination import ContaminationConfig

QUESTION_WORDS = generate_text(50, 40).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[:15]).upper()),
    (9, "Short item, whole"),
    (3, "la " * 20),
    (4, "中文。"),
    (None, "nameless question"),
    (5, None),
    (6, "?!"),
    (7, " ".join(generate_text(6, 50_000).split()[-300:])),
]
ROWS = [
    (20, " ".join(QUESTION_WORDS[:12])),
    (21, " ".join(QUESTION_WORDS[12:24])),
    (22, "-".join(QUESTION_WORDS[1:14])),
    (
        23,
        f"{generate_text(51, 9)} {' '.join(QUESTION_WORDS[5:30])} gap {' '.join(QUESTION_WORDS[20:])}",
    ),
    (24, "short ITEM\nwhole " + "filler " * 57),
    (25, "short item whole " + "filler " * 58),
    (26, "short item"),
    (27, "a nameless question"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(2)


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert_tables_equal(queries.benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "rule",
    [ContaminationConfig(), ContaminationConfig(shard_bytes=300, block_bytes=400)],
    ids=["one block", "many blocks"],
)
def test_contamination_matches_brute_force_on_edge_cases(spark, rule):
    rows = EDGE_CASE_ROWS + ROWS
    overlaps = brute_force.quotations([text for _, text in rows], BENCHMARK_ITEMS)
    expected = [
        (doc_id, n_words, n_hit, item_ids, n_hit > 0 and 20 * n_hit >= n_words)
        for (doc_id, _), (n_words, n_hit, item_ids) in zip(rows, overlaps)
    ]
    with settings(spark, FRAGMENTED_EXECUTION_CONF):
        report_df = decontamination.with_contamination(
            documents(spark, rows), benchmark(spark), rule
        )
        actual = report_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_reports_longest_matches_with_offsets(spark):
    items = [BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[2]]
    report_df = decontamination.with_contamination(
        documents(spark, ROWS), benchmark(spark, items)
    )
    matches = [
        (row.text, match) for row in report_df.collect() for match in row.matches
    ]
    assert len(matches) == 4
    for text, (item_id, *span) in matches:
        word_lists = map(brute_force.letter_words, (text, dict(items)[int(item_id)]))
        assert tuple(span) == brute_force.longest_common_substring(*word_lists)
    leaked_items = decontamination.summarize_leaked_items(report_df).collect()
    assert sorted(leaked_items) == [("10", 2, 25, 23, 9, 5), ("9", 2, 3, 24, 0, 0)]


def test_drops_contaminated_rows_and_leaves_others_unchanged(spark):
    docs = documents(spark, ROWS)
    clean_df = decontamination.drop_contaminated(docs, benchmark(spark))
    assert sorted(clean_df.collect()) == sorted(
        docs.filter("doc_id IN (20, 21, 25, 26)").collect()
    )
    assert decontamination.drop_contaminated(docs, benchmark(spark, [])).count() == len(
        ROWS
    )
