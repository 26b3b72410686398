"""Pipeline that turns raw documents into packed training sequences.

`sf_dir` is a directory containing `documents.parquet`, the quality labels in `labels.parquet`,
and `benchmark.parquet`, whose content must be excluded from training.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    decontamination,
    packing,
    quality,
    queries,
    secret_scan,
    simhash,
)
from tillwise.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Rows are classified by text only, with null as empty. Without usable labels, all rows are kept.
    """
    return quality.drop_low_quality(
        docs, queries.fit_quality_model(spark, docs, sf_dir)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Null IDs sort last, duplicate rows are kept once, and all empty texts form one cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Rows are evaluated by text only. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute `n_chars`, if present, without dropping any rows.

    A null text stays null and retains its original `n_chars`.
    """
    masked_df = secret_scan.mask_secrets(docs, secret_scan.fit_secret_scanner(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens.

    A null or empty text yields a single end token, long texts span multiple sequences, and null
    IDs sort last.
    """
    return queries.with_checksum(packing.pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read.

    Null texts are treated as empty, rows with a null or duplicate ID are evaluated by their text,
    extra columns pass through until packing, and an empty input produces an empty output.
    """
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
