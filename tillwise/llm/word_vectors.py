"""Word vectors trained by random indexing (Kanerva et al., 2000), with per-document pooling.

Each word has a fixed, sparse, random index vector. Its context vector is the sum of its
neighbours' index vectors across the corpus, so words in similar contexts get similar vectors.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillwise.llm import arrays
from tillwise.llm.execution import aggregate_text_counts
from tillwise.llm.texts import Texts, build_byte_class_table

# Alphanumeric runs and punctuation runs both count as words. Case is preserved.
WORDS_AND_MARKS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")
# The non-zero entries of an index vector.
INDEX_SIGNS = (1, -1, 1, -1)
# Number of following words each word is compared with, and number of powers (1, 2, 4, ...) pooled.
POOLED_DISTANCE, POOLED_POWERS = 2, 5
# Chunk size, in words, for pooling long documents.
WORDS_AT_ONCE = 1 << 13


def fit_word_vectors(
    docs: DataFrame, num_buckets: int = 1 << 15, dimensions: int = 64, window: int = 2
) -> np.ndarray:
    """Fit a unit vector per word on all texts, using `window` context words on each side.

    Words are hashed into `num_buckets` rows, so the result size is independent of the corpus.
    Each row is the word's index vector plus the part of its context vector that is orthogonal
    to the mean context.
    """
    random_axes = (
        arrays.splitmix64(np.arange(len(INDEX_SIGNS) * num_buckets)) % dimensions
    )
    axes = random_axes.astype(np.int16).reshape(-1, num_buckets)
    index_vectors = np.zeros((num_buckets, dimensions))
    for axis, sign in zip(axes, INDEX_SIGNS):
        index_vectors[np.arange(num_buckets), axis] += sign
    accumulate = partial(_accumulate_contexts, axes=axes, window=window)
    contexts = aggregate_text_counts(docs, accumulate, index_vectors.shape).astype(
        np.float64
    )
    mean_direction = _l2_normalize(contexts.sum(axis=0))
    residuals = _l2_normalize(contexts) - np.outer(
        _l2_normalize(contexts) @ mean_direction, mean_direction
    )
    return _l2_normalize(residuals + _l2_normalize(index_vectors)).astype(np.float32)


def pool_word_vectors(texts: Texts, vectors: np.ndarray) -> np.ndarray:
    """Return one feature row per text: the mean word vector, its norm, the log word count, and the
    similarity of nearby words. Texts with no words get all zeros.

    Similarity features are the means of several powers of the cosine similarity. The higher powers
    respond only to repeated words.
    """
    word_ids, offsets = _hash_words_to_buckets(texts, len(vectors))
    text_ids = arrays.segment_ids(offsets)
    word_counts = np.diff(offsets)
    vector_sums = np.zeros((len(texts), vectors.shape[1]))
    cosines = np.zeros((POOLED_DISTANCE, len(word_ids)))
    for row, (text_start, text_end) in enumerate(zip(offsets, offsets[1:])):
        for start in range(text_start, text_end, WORDS_AT_ONCE):
            chunk_vectors = vectors.take(
                word_ids[start:text_end][: WORDS_AT_ONCE + POOLED_DISTANCE], axis=0
            )
            vector_sums[row] += np.einsum("ij->j", chunk_vectors[:WORDS_AT_ONCE])
            for distance, cosines_at_distance in enumerate(cosines, 1):
                dot_products = np.einsum(
                    "ij,ij->i", chunk_vectors[distance:], chunk_vectors[:-distance]
                )
                cosines_at_distance[start : start + len(dot_products)] = dot_products
    means = vector_sums / np.maximum(word_counts, 1)[:, None]
    max_cosines = cosines.max(axis=0)
    features = [means, np.linalg.norm(means, axis=1), np.log1p(word_counts)]
    for _ in range(POOLED_POWERS):
        features.append(
            np.bincount(text_ids, max_cosines, len(texts)) / np.maximum(word_counts, 1)
        )
        max_cosines *= max_cosines
    return np.column_stack(features).astype(np.float32)


def _hash_words_to_buckets(
    texts: Texts, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    words = texts.runs(WORDS_AND_MARKS)
    return (texts.hashes(words.starts, words.ends) % num_buckets).view(
        np.int64
    ), words.offsets


def _accumulate_contexts(
    texts: Texts, contexts: np.ndarray, axes: np.ndarray, window: int
) -> None:
    word_ids, offsets = _hash_words_to_buckets(texts, len(contexts))
    text_ids = arrays.segment_ids(offsets)
    flat_contexts = contexts.reshape(-1)
    for distance in range(1, window + 1):
        same_text = text_ids[distance:] == text_ids[:-distance]
        left = word_ids[:-distance][same_text]
        right = word_ids[distance:][same_text]
        for word, neighbour in (left, right), (right, left):
            row_offsets = word * contexts.shape[1]
            for axis, sign in zip(axes, INDEX_SIGNS):
                np.add.at(flat_contexts, row_offsets + axis.take(neighbour), sign)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
