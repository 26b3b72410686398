"""Predefined corpus reports. Each takes a SparkSession and a directory containing
`documents.parquet` and, where needed, `labels.parquet` and `benchmark.parquet`.

Reports that can be expressed in SQL have an equivalent DuckDB query in an adjacent constant, and
the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    decontamination,
    language_id,
    language_model,
    packing,
    quality,
    repeats,
    simhash,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, assigned by id checksum. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train a quality model on the labels in `data_dir`, excluding a 20% holdout."""
    labels = read_table(spark, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~is_held_out(5, 0)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the quality filter."""
    docs = read_table(spark, data_dir)
    scored = quality.with_quality(docs, fit_quality_model(spark, docs, data_dir))
    return scored.select("doc_id", is_held_out(5, 0), "score", "predicted")


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), placed AS (
    SELECT kind, id, words, unnest(range(1, len(words) + 1)) AS place FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, words[place:place + 12] AS wording
    FROM placed WHERE kind = 'item' AND (place = 1 OR place + 12 <= len(words))
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS word
    FROM (SELECT id, place, width, words[place:place + width - 1] AS wording
          FROM placed, (SELECT DISTINCT width FROM windows) WHERE kind = 'document')
    JOIN windows USING (width, wording)
), totals AS (
    SELECT id, count(DISTINCT word) AS covered, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE kind = 'document'
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-gram overlap with the benchmark and a contamination flag."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.with_contamination(
        read_table(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of duplicate 200-byte substrings."""
    dedup_config = repeats.SubstringDedupConfig(
        keep_first=False, whole_characters=False
    )
    return repeats.remove_duplicate_substrings(
        read_table(spark, data_dir), dedup_config
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir)
    model = language_model.fit_language_model(docs.filter(~is_held_out(5, 1)))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        is_held_out(5, 1),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir)
    identifier = language_id.fit_language_identifier(docs.filter(~is_held_out(3, 1)))
    return language_id.with_language(docs, identifier).select(
        "doc_id", is_held_out(3, 1), "lang_pred", "score", "cross_entropy", "rejected"
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that readers can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece when packed into 2,048-token sequences."""
    return with_checksum(packing.pack_documents(read_table(spark, data_dir))).drop(
        "ids"
    )
