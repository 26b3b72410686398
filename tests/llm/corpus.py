"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka ri to mu sen lo vi an te sho".split(),
    "bö": "ström ach ber zü keit pf ung ö ein tz".split(),
    "cc": "да ни ско ро вет мы при ло ще ка".split(),
}
# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = """score predicted fingerprint component_id held_out n_words matches hits secrets spans
    doc bytes start length offset shard place salt row word fold found license rejected""".split()
# Use small Arrow batches and disable broadcast joins, so groups span batches and joins shuffle.
FRAGMENTED_EXECUTION_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def generate_text(seed, num_words, lang="aa"):
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 4])))
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(words).strip()


# Nulls, ties, duplicates, unusual whitespace, characters of every UTF-8 width, and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "ONE"),
    (6, "Ärger É İ ß ǅ\u00a0x\u2003y\u0085z \0 😀😀 中文。 e\u0301"),
    (7, "12345 !!! ..."),
    (None, generate_text(1, 60)),
    (None, generate_text(2, 60)),
    (None, None),
    (8, generate_text(3, 80)),
    (8, generate_text(3, 80)),
    (8, generate_text(4, 80, "bö")),
    (-(2**63), generate_text(3, 80)),
    (2**63 - 1, generate_text(5, 70, "cc")),
    (9, generate_text(6, 50_000)),
    (10, "x" * 40_000),
    (11, "la " * 10_000),
]


def documents(spark, rows, parts=3):
    """Create a DataFrame from `(doc_id, text[, lang])` rows, adding all `CONFLICTING_COLUMNS`."""
    return spark.createDataFrame(_to_table(rows)).repartition(parts)


def write_corpus(corpus_dir, rows, labels=(), benchmark_items=()):
    """Write a corpus from `(doc_id, text)`, `(doc_id, quality)` and `(item_id, text)` rows."""
    tables = {
        "documents": _to_table(rows),
        "labels": _to_typed_table(labels, doc_id=pa.int64(), quality=pa.int32()),
        "benchmark": _to_typed_table(
            benchmark_items, item_id=pa.int64(), text=pa.string()
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, Path(corpus_dir) / f"{name}.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir, table_name, *columns):
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def _to_table(rows):
    padded_rows = [(*row, None)[:3] for row in rows]
    table = _to_typed_table(
        padded_rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string()
    )
    lengths = [None if row[1] is None else len(row[1]) for row in rows]
    table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def _to_typed_table(rows, **column_types):
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
