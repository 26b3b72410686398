import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    SimulatedJobFailure,
    assert_tables_equal,
    settings,
    to_sorted_tuples,
)
from tillwise import files
from tillwise.schemas import TEXT, build_nullable_schema
from tillwise.sources import csv_files, documents, tables
from tillwise.sources.dataset import read_table

THREE_TEXT_SCHEMA = build_nullable_schema(a=TEXT, b=TEXT, c=TEXT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int").coalesce(
        1
    )


@pytest.fixture
def table(warehouse, pairs):
    return warehouse.table("pairs", schema=pairs().schema, key=["key"])


def test_table_starts_empty_and_labelled_writes_are_idempotent(table, pairs):
    assert table.read().isEmpty()
    table.append(pairs(("a", 1)), "first")
    assert to_sorted_tuples(table.append(pairs(("a", 2)), "first")) == [("a", 1)]
    table.append(pairs(("a", 1)))
    table.replace(pairs(("b", 3)), "second")
    assert to_sorted_tuples(table.read()) == [("b", 3)]
    assert to_sorted_tuples(table.read(before="second")) == [("a", 1), ("a", 1)]
    assert [write.number for write in table.superseded()] == [1, 2]


def test_uncommitted_write_is_ignored(table, pairs):
    table.replace(pairs(("a", 1)))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    pairs(("half", 0)).write.options(**no_success_marker).parquet(
        f"{table.path}/00000002_replaced_retry"
    )
    assert to_sorted_tuples(table.read()) == [("a", 1)]
    assert to_sorted_tuples(table.replace(pairs(("b", 2)), "retry")) == [("b", 2)]


def test_upserts_keep_latest_value_per_key_across_compactions(
    table, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table.append(pairs(("a", 0), ("a", 0), (None, 1), (None, 1)))
    rng, expected = random.Random(1), {"a": 0}
    for i in range(6):
        updates = {key: rng.choice([i, None]) for key in rng.sample("bcde", 2)}
        table.upsert(pairs(*updates.items()))
        expected |= updates
        assert to_sorted_tuples(table.read()) == [
            *sorted(expected.items()),
            (None, 1),
            (None, 1),
        ]
    assert [write.kind[0] for write in table.history()] == list("acuucuu")
    table.append(pairs(("z", 9)))
    assert table.read().count() == len(expected) + 3


def test_small_upserts_are_merged_without_rewriting_large_table(
    spark, table, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table.upsert(spark.range(5000).selectExpr("md5(string(id)) AS key", "-1 AS value"))
    for i, key in enumerate("abacbd"):
        table.upsert(pairs((key, i)))
    assert [write.kind[0] for write in table.history()] == list("cuugugu")
    assert [write.number for write in table.superseded()] == [2, 3, 4, 5]
    assert to_sorted_tuples(table.read().filter("value >= 0")) == [
        ("a", 2),
        ("b", 4),
        ("c", 3),
        ("d", 5),
    ]
    assert table.read().count() == 5004


def test_table_rejects_schema_mismatch_and_unsafe_labels(table, pairs):
    with pytest.raises(TypeError):
        table.append(pairs(("a", 1)).withColumn("value", F.lit("text")))
    with pytest.raises(ValueError):
        table.append(pairs(), "../elsewhere")


def test_sql_can_query_source_and_published_tables(tiny_warehouse, pairs):
    tiny_warehouse.publish({"targets": pairs(("P1", 2), ("P2", 9))})
    query = (
        "SELECT count(*) FROM sales JOIN targets ON key = product_id WHERE value < :bar"
    )
    assert to_sorted_tuples(tiny_warehouse.sql(query, bar=5)) == [(3,)]


def test_publishing_keeps_previous_version_until_write_completes(spark, tmp_path):
    target = tmp_path / "note.json"
    documents.write_json_document(
        spark.sql("SELECT struct('é' AS b) AS a, NULL AS absent"), str(target)
    )
    with pytest.raises(SimulatedJobFailure), files.publishing(
        spark, str(target)
    ) as staging_path:
        files.write_text(spark, staging_path, "{")
        raise SimulatedJobFailure
    assert json.loads(target.read_text("utf-8")) == {"a": {"b": "é"}}
    documents.write_json_document(spark.sql("SELECT 2 AS a"), str(target))
    assert json.loads(target.read_text("utf-8")) == {"a": 2}
    assert len(list(tmp_path.glob("_previous/*.json"))) == 1


def test_csv_round_trip_preserves_edge_case_text(spark, tmp_path):
    rows = [
        (a, b, "#x")
        for a in EDGE_CASE_TEXTS
        for b in [*EDGE_CASE_TEXTS, '\0"', '""', "\uffff"]
    ]
    csv_files.write_csv(
        spark.createDataFrame(rows, THREE_TEXT_SCHEMA), str(tmp_path / "texts")
    )
    expected = spark.createDataFrame(
        [[v or None for v in row] for row in rows], THREE_TEXT_SCHEMA
    )
    result = csv_files.read_csv(spark, str(tmp_path / "texts"), THREE_TEXT_SCHEMA.names)
    assert_tables_equal(result.accepted.select(THREE_TEXT_SCHEMA.names), expected)
    part_files = sorted(tmp_path.glob("texts/part-*"))
    parsed = [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), "")))
        for part in part_files
    ]
    assert [row for part in parsed for row in part[1:]] == [
        [v or "" for v in row] for row in rows
    ]


SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_handles_splits_inside_multiline_quoted_fields(
    spark, tmp_path, line_end
):
    rows = [(a, b, "#x") for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS] + [
        ('"\n\n' * 600, "\n", '\n"\r')
    ]
    for name in ("one.csv", "two.csv"):
        with (tmp_path / name).open("w", newline="", encoding="utf-8") as csv_file:
            csv.writer(csv_file, lineterminator=line_end).writerows(
                [THREE_TEXT_SCHEMA.names, *rows, []]
            )
    expected = spark.createDataFrame(
        [[v or None for v in row] for row in rows * 2], THREE_TEXT_SCHEMA
    )
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        result = csv_files.read_csv(spark, str(tmp_path), THREE_TEXT_SCHEMA.names)
        assert_tables_equal(result.accepted.select(THREE_TEXT_SCHEMA.names), expected)


# Some of these files are intentionally malformed.
CSV_SAMPLES = {
    "windows.csv": '\ufeffa,b,c\r\n1,"x\r\ny","c\r\nd"\r\n\r\n',
    "inches.csv": 'a,b,c\n2,27" monitor,\n3,"5"" disk\n",8" disk',
    "upper.csv": '\n"A", B ,C\n4,5,6\n',
    "swapped.csv": "c,a\n9,7\n8\n",
    "overlong.csv": 'a,b\n1,"big,\nred"\n2,big, red\n',
    "unknown.csv": "a,b,colour\n1,2,3\n",
    "repeated.csv": "a,a\n1,2\n",
    "unclosed.csv": 'a,b,c\n0,,\n1,"2,3\n4,5,6\n',
    "_hidden.csv": "a,b,c\n1,2,3\n",
}


@pytest.mark.parametrize("split_bytes", ["128m", "9"], ids=["one split", "many splits"])
def test_malformed_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, split_bytes
):
    for name, content in CSV_SAMPLES.items():
        (tmp_path / name).write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        result = csv_files.read_csv(spark, str(tmp_path), THREE_TEXT_SCHEMA.names)
    assert to_sorted_tuples(result.accepted) == [
        ("inches.csv", [], "2", '27" monitor', None),
        ("inches.csv", [], "3", '5" disk\n', '8" disk'),
        ("overlong.csv", ["c"], "1", "big,\nred", None),
        ("swapped.csv", ["b"], "7", None, "9"),
        ("swapped.csv", ["b"], None, None, "8"),
        ("unclosed.csv", [], "0", None, None),
        ("upper.csv", [], "4", "5", "6"),
        ("windows.csv", [], "1", "x\r\ny", "c\r\nd"),
    ]
    assert to_sorted_tuples(result.set_aside) == [
        ("_hidden.csv", 0, csv_files.HIDDEN, None),
        ("overlong.csv", 4, csv_files.OVERLONG, "2,big, red"),
        ("repeated.csv", 1, csv_files.BAD_HEADER, "a,a"),
        ("unclosed.csv", 3, csv_files.UNCLOSED, '1,"2,3'),
        ("unclosed.csv", 4, csv_files.UNCLOSED, "4,5,6"),
        ("unknown.csv", 1, csv_files.BAD_HEADER, "a,b,colour"),
    ]


def test_positional_read_matches_csv_module_on_fuzzed_files(spark, tmp_path):
    rng = random.Random(2)
    expected_accepted = []
    expected_rejected = []
    tokens = [
        ",",
        '"',
        '""',
        "\\",
        "\r",
        "\n",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "😀",
        "text",
    ]
    tokens += ["\0", "\u2028", "\uffff"]
    for file_index in range(40):
        name = f"file {file_index}+%é.csv"
        lines = ["a,b,c"]
        for _ in range(rng.randrange(12)):
            num_fields = rng.choice([1, 2, 3, 3, 3, 4, 5])
            fields = [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(num_fields)
            ]
            csv.writer(buffer := io.StringIO()).writerow(fields)
            lines += [buffer.getvalue().removesuffix("\r\n"), *[""] * rng.randrange(2)]
            if num_fields > 3:
                expected_rejected.append((name, buffer.getvalue().removesuffix("\r\n")))
            else:
                expected_accepted.append(
                    (
                        name,
                        *(field or None for field in fields),
                        *[None] * (3 - num_fields),
                    )
                )
        line_endings = [
            *rng.choices(["\n", "\r\n"], k=len(lines) - 1),
            rng.choice(["", "\n"]),
        ]
        (tmp_path / name).write_bytes(
            "".join(map("".join, zip(lines, line_endings))).encode()
        )
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "long.csv").write_text('\na,b,c\n"' + 'x""\n' * 50_000 + '"')
    expected_accepted.append(("long.csv", 'x"\n' * 50_000, None, None))
    # Intentionally malformed: the quoted field is never closed.
    (tmp_path / "broken.csv").write_text('a,b,c\n1,"2,3\n4,5,6\n')
    expected_rejected += [("broken.csv", '1,"2,3'), ("broken.csv", "4,5,6")]

    result = csv_files.read_csv(
        spark, str(tmp_path), THREE_TEXT_SCHEMA.names, by_position=True
    )
    valid_df = result.accepted.filter("file_name <> 'broken.csv'").drop("absent")
    assert_tables_equal(
        valid_df, spark.createDataFrame(expected_accepted, valid_df.schema)
    )
    assert sorted(result.set_aside.select("file_name", "record").collect()) == sorted(
        expected_rejected
    )
