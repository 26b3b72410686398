"""Score texts with a word-level maximum-entropy language model and a unigram baseline.

Texts are split on ASCII whitespace, ASCII-lowercased, and terminated with an end-of-text token.
Words are assigned to classes by suffix. Every training word has its own symbol, both as context
and as target. Rarer words sit deeper in their class's tree, which grows with the vocabulary. Only
out-of-vocabulary (OOV) words share a symbol, one per class.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays
from tillwise.llm.execution import (
    Batches,
    aggregate_text_counts,
    map_batches,
    map_text_blocks,
    text_bytes,
)
from tillwise.llm.maxent import MaxEnt
from tillwise.llm.texts import NON_WHITESPACE, Spans, Texts, iter_blocks
from tillwise.operators.joins import join_dimensions
from tillwise.scratch import materialize

# Additive smoothing, so that unseen words have a non-zero probability.
SMOOTHING = 0.5
# Longer words are broadcast only as hashes, regardless of frequency.
MAX_COMMON_WORD_BYTES = 64
BLOCK_BYTES = 1 << 21
# Approximate number of tokens a training task processes per gradient table it returns.
TOKENS_PER_TASK = 1 << 23
# Each feature gets ROW_GROWTH * sqrt(vocabulary size) additional weight rows.
ROW_GROWTH = 4


class CommonWords(NamedTuple):
    """The most frequent words with their counts."""

    words: pa.Array
    counts: np.ndarray


class Vocabulary(NamedTuple):
    """Sorted word hashes, their symbols, and the OOV symbol of each class."""

    hashes: np.ndarray
    symbols: np.ndarray
    unknown: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Rare word strings stay in a DataFrame; memory use is about 20 bytes per word."""

    word_counts: DataFrame
    tokens: int
    distinct: int
    common: CommonWords
    vocabulary: Vocabulary
    maxent: MaxEnt


def fit_language_model(
    docs: DataFrame,
    classes: int = 64,
    rows_per_feature: int = 1 << 12,
    rounds: int = 4,
    common_words: int = 1 << 17,
) -> LanguageModel:
    """Count all words, then run `rounds` gradient steps, each on a disjoint shard of the texts.

    Training is a single pass, and duplicate rows are not removed. A null text yields only the
    end-of-text token. The model is independent of partitioning. `common_words` caps the number of
    words broadcast as strings. Each feature has `rows_per_feature` weight rows, plus more as the
    vocabulary grows.
    """
    texts = docs.select(text_bytes().alias("text"))
    partial_counts = map_batches(texts, _count_words, "word binary, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = word_counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    most_frequent = (
        word_counts.filter(F.length("word") <= MAX_COMMON_WORD_BYTES)
        .orderBy(F.desc("count"), "word")
        .limit(common_words)
        .toArrow()
    )
    words = most_frequent["word"].combine_chunks().cast(pa.large_binary())
    common = CommonWords(words, most_frequent["count"].to_numpy())
    vocabulary, counts, parents = _build_vocabulary(word_counts, classes)
    num_rows = rows_per_feature + ROW_GROWTH * math.isqrt(vocab_size)
    maxent = MaxEnt.untrained(counts, num_rows, parents)
    sc = docs.sparkSession.sparkContext
    curvature = np.zeros_like(maxent.weights)
    num_tasks = max(
        sc.defaultParallelism, num_tokens // (max(rounds, 1) * TOKENS_PER_TASK)
    )
    static_bc = sc.broadcast((vocabulary, counts, parents))
    for round_idx in range(rounds):
        shard_df = texts.filter(
            F.pmod(F.xxhash64("text"), rounds) == round_idx
        ).coalesce(num_tasks)
        weights_bc = sc.broadcast(maxent.weights)
        shape = (2, *maxent.weights.shape)
        accumulate = _GradientTask(static_bc, weights_bc).add
        maxent = maxent.stepped(
            aggregate_text_counts(shard_df, accumulate, shape, BLOCK_BYTES), curvature
        )
        weights_bc.destroy()
    static_bc.destroy()
    return LanguageModel(
        word_counts, num_tokens, vocab_size, common, vocabulary, maxent
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, regardless of id: `doc_id`, `n_tokens`, `n_known` (tokens seen
    in training), and the log10 probability under the baseline (`base_score`) and model (`score`).

    A null or empty text yields only the end-of-text token. For a model fitted on no text, every
    token is OOV. Long texts are not truncated, duplicate rows are each scored, other columns are
    ignored, and empty input returns no rows.
    """
    sc = docs.sparkSession.sparkContext
    model_bc = sc.broadcast((model.common, model.vocabulary, model.maxent))
    schema = "n_tokens long, log_counts double, log_shares double, rare array<binary>"
    score_col = map_text_blocks(
        partial(_score_block, model_bc), schema, block_bytes=BLOCK_BYTES
    )
    indexed_df = docs.select("doc_id", score_col.alias("scored")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "scored.*"
    )
    scored_df = materialize(
        indexed_df.withColumn("n_common", F.col("n_tokens") - F.size("rare"))
    )
    rare_stats_df = (
        join_dimensions(
            scored_df.select("row", F.explode("rare").alias("word")),
            {"word": model.word_counts},
        )
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("logs"),
        )
    )
    n_known = F.col("n_common") + F.zeroifnull("n_rare")
    oov_log_counts = (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
    log_counts = F.col("log_counts") + F.zeroifnull("logs") + oov_log_counts
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_shares")).alias("score"),
    )


def _tokenize(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Return lowercased tokens and per-text offsets. The end-of-text token is the empty string."""
    words = texts.runs(NON_WHITESPACE)
    text_ends = texts.offsets[1:]
    starts, ends = (
        np.insert(bounds, words.offsets[1:], text_ends) for bounds in words[:2]
    )
    tokens = Spans(starts, ends, words.offsets + np.arange(len(texts) + 1))
    return texts.lowered().strings(tokens), tokens.offsets


def _count_words(batches: Batches) -> Iterator[list]:
    for batch in batches:
        block_counts = [
            _tokenize(texts)[0].value_counts()
            for texts in iter_blocks(batch[0], BLOCK_BYTES)
        ]
        counts_table = pa.Table.from_struct_array(pa.chunked_array(block_counts))
        merged = counts_table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield from (
            chunk.columns
            for chunk in merged.select(["values", "counts_sum"]).to_batches()
        )


def _word_classes(words: pa.Array, classes: int) -> np.ndarray:
    """Bucket words by a hash of their last two bytes, a proxy for part of speech, language and punctuation."""
    texts = Texts.of(words)
    ends = texts.offsets[1:]
    return (
        texts.hashes(np.maximum(ends - 2, texts.offsets[:-1]), ends) % classes
    ).view(np.int64)


def _word_hashes(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)


def _hashed_counts(word_counts: DataFrame, classes: int) -> list[np.ndarray]:
    """Collect the hash, count and class of every word, sorted by those columns in that order."""

    def hash_batches(batches: Batches) -> Iterator[list]:
        for words, counts in (batch.columns for batch in batches):
            yield [_word_hashes(words), counts, _word_classes(words, classes)]

    table = map_batches(
        word_counts, hash_batches, "hash long, count long, class short"
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [column.to_numpy() for column in table.columns]


def _build_vocabulary(
    word_counts: DataFrame, classes: int
) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """Assign each word a symbol; return the vocabulary and the tree's smoothed `counts` and `parents`.

    Each class gets enough nodes to hold its words plus one OOV symbol. Words fill the leaf slots
    from the top down, in descending order of frequency.
    """
    hashes, frequencies, word_class = _hashed_counts(word_counts, classes)
    pa.default_memory_pool().release_unused()
    class_sizes = np.bincount(word_class, minlength=classes)
    fanout = max(classes // 4, 2)
    node_offsets = classes + arrays.lengths_to_offsets(
        np.maximum(class_sizes - 1, 0) // (classes - 1)
    )
    counts = np.zeros((node_offsets[-1], classes))
    parents = []
    symbols = np.zeros(len(hashes), np.min_scalar_type(counts.size))
    oov_symbols = np.zeros(classes, np.int64)
    for class_id in range(classes):
        nodes = np.append(class_id, np.arange(*node_offsets[class_id : class_id + 2]))
        parent_idx, child_idx = np.divmod(np.arange(len(nodes) - 1), fanout)
        parent_slots = nodes[parent_idx] * classes + child_idx
        slots = (nodes[:, None] * classes + np.arange(classes)).ravel()
        leaves = np.delete(slots, parent_idx * classes + child_idx)
        word_ids = np.flatnonzero(word_class == class_id)
        word_ids = word_ids[np.argsort(-frequencies[word_ids], kind="stable")]
        symbols[word_ids], oov_symbols[class_id] = (
            leaves[: len(word_ids)],
            leaves[len(word_ids)],
        )
        counts.flat[leaves[: len(word_ids) + 1]] = (
            np.append(frequencies[word_ids], 0) + SMOOTHING
        )
        for node, parent_slot in zip(nodes[:0:-1], parent_slots[::-1]):
            counts.flat[parent_slot] = counts[node].sum()
        parents.append(parent_slots)
    return Vocabulary(hashes, symbols, oov_symbols), counts, np.concatenate(parents)


def _lookup_symbols(tokens: pa.DictionaryArray, vocabulary: Vocabulary) -> np.ndarray:
    words = tokens.dictionary
    hashes = _word_hashes(tokens.dictionary)
    symbols = vocabulary.unknown[_word_classes(words, len(vocabulary.unknown))]
    if len(vocabulary.hashes):
        # Search in ascending order for better CPU cache locality.
        order = np.argsort(hashes)
        indices = np.searchsorted(vocabulary.hashes[:-1], hashes[order])
        is_known = vocabulary.hashes[indices] == hashes[order]
        symbols[order[is_known]] = vocabulary.symbols[indices[is_known]]
    return symbols.take(tokens.indices.to_numpy())


@dataclass(frozen=True)
class _GradientTask:
    """Accumulate gradients, building the model once per task. Only the weights are rebroadcast each step."""

    fixed: Broadcast
    weights: Broadcast

    def add(self, texts: Texts, gradient_counts: np.ndarray) -> None:
        tokens, offsets = _tokenize(texts)
        symbols = _lookup_symbols(tokens.dictionary_encode(), self.fixed.value[0])
        self._maxent.add_gradient(symbols, offsets, gradient_counts)

    @cached_property
    def _maxent(self) -> MaxEnt:
        return MaxEnt(*self.fixed.value[1:], self.weights.value)


def _score_block(shared: Broadcast, texts: Texts) -> pa.Array:
    """Compute partial scores, factoring P(word) as count(word) * share, where share is
    P(symbol) / count(symbol). Rare word counts are added later by a join."""
    (common, vocabulary, maxent), (tokens, offsets) = shared.value, _tokenize(texts)
    encoded = tokens.dictionary_encode()
    symbols = _lookup_symbols(encoded, vocabulary)
    common_idx = arrays.find_indices(common.words, encoded.dictionary).take(
        encoded.indices.to_numpy()
    )
    log_shares = maxent.log_probabilities(symbols, offsets) - np.log(
        maxent.counts.take(symbols)
    )
    log_counts = np.append(np.log10(common.counts + SMOOTHING), 0)[common_idx]
    rare_positions = np.flatnonzero(common_idx < 0)
    return arrays.struct_array(
        n_tokens=np.diff(offsets),
        log_counts=arrays.segment_sums(log_counts, offsets),
        log_shares=arrays.segment_sums(log_shares, offsets) / math.log(10),
        rare=pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, offsets), tokens.take(rare_positions)
        ),
    )
