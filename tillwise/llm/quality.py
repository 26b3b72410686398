"""Document quality classifier: a small neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.execution import map_text_blocks
from tillwise.llm.network import Network, fit_network
from tillwise.llm.texts import Texts
from tillwise.llm.word_vectors import fit_word_vectors, pool_word_vectors

# Set below 0.5 so that a document is rejected only if it is clearly more likely to be low quality.
MIN_SCORE = 0.3
SCORE_DIGITS = 9


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier network. Model size is independent of corpus size."""

    vectors: np.ndarray
    network: Network

    def score(self) -> Column:
        """Return the probability that `text` is high quality. Null is scored as empty text."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_block(texts: Texts) -> pa.Array:
            model = broadcast_model.value
            scores = model.network.probabilities(
                pool_word_vectors(texts, model.vectors)
            )
            # Round because the last digits of a matrix product depend on the block's other rows.
            return pa.array(scores.round(SCORE_DIGITS))

        return map_text_blocks(score_block, "double")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 50_000
) -> QualityModel:
    """Fit word vectors on all of `docs` and train the network on `labels(doc_id, quality)`.

    The network is trained on at most `max_training_rows` labelled documents, sampled by id hash.
    A label is used only if it is 0 or 1, matches a document, and has no conflicting label. Labels
    and rows are deduplicated. If fewer than two classes remain, all documents get the same
    score.
    """
    vectors = fit_word_vectors(docs)
    features, targets = _collect_training_data(docs, labels, vectors, max_training_rows)
    return QualityModel(vectors, fit_network(features, targets))


def with_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace the `score` and `predicted` (1 if `score >= min_score`, else 0) columns.

    Each row is scored independently on its full text, so null ids and duplicate rows need no
    special handling. Null and empty texts get the same score. Empty input returns no rows.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows that score at least `min_score`, leaving their columns unchanged."""
    return docs.filter(model.score() >= min_score)


def _collect_training_data(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(limit)
    )
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: Texts) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in pool_word_vectors(texts, broadcast_vectors.value)]
        )

    training_table = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            map_text_blocks(extract_features, "binary").alias("features"),
        )
        .distinct()
        .orderBy(*sample_order, "features")
        .limit(limit)
        .toArrow()
    )
    n_features = pool_word_vectors(Texts.of(pa.array([""])), vectors).size
    features = np.frombuffer(
        b"".join(training_table["features"].to_pylist()), np.float32
    )
    return features.reshape(-1, n_features), training_table["label"].to_numpy()
