"""Character n-gram models with interpolated Kneser-Ney smoothing, one per language.

An n-gram's key is a rolling hash: each character is hashed to `SYMBOL_BITS` bits and shifted in
from the right. A right shift gives the context's key, and a mask gives the (n-1)-gram suffix's key.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm import arrays
from tillwise.llm.execution import Batches, map_batches, text_bytes
from tillwise.llm.texts import Texts, iter_blocks

ORDER = 5
SYMBOL_BITS = 12
DISCOUNT = 0.75
MAX_LANGUAGES = 2000
BLOCK_BYTES = 1 << 21
# Each run of characters between words is collapsed to this symbol.
SEPARATOR_SYMBOL = 0


class NgramLevel(NamedTuple):
    """One order of a model: discounted n-gram probabilities and per-context backoff weights.

    Both are looked up by binary search over sorted keys.
    """

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


# The levels of one language's model, from unigrams to the highest order.
CharacterModel = tuple[NgramLevel, ...]


def ngram_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each symbol, and each text's offsets into the keys.

    A text's symbols are its lowercased letters and Unicode marks, with one separator after each
    word. A text without letters has no symbols.
    """
    strings = [
        text.decode(errors="replace") + " " for text in texts.to_arrow().to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.int32)
    char_offsets = arrays.lengths_to_offsets([len(string) for string in strings])
    symbol_table = np.zeros(code_points.max() + 1, np.uint16)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbol_table[code_point] = 1 + ord(chr(code_point).lower()[0]) % (
                2**SYMBOL_BITS - 1
            )
    symbols = symbol_table.take(code_points)
    keep_mask = (symbols | np.roll(symbols, 1)) != SEPARATOR_SYMBOL
    keep_mask &= np.repeat(
        [any(map(str.isalpha, string)) for string in strings], np.diff(char_offsets)
    )
    keep_indices = np.flatnonzero(keep_mask)
    symbols = symbols.take(keep_indices)
    offsets = np.searchsorted(keep_indices, char_offsets)
    keys = np.zeros(len(symbols), np.int64)
    for lag in reversed(range(min(ORDER, len(keys)))):
        keys <<= SYMBOL_BITS
        keys[lag:] |= symbols[: len(keys) - lag]
    for position in range(ORDER - 1):
        keys[offsets[:-1][np.diff(offsets) > position] + position] &= _ngram_mask(
            position + 1
        )
    return keys, offsets


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Count the n-grams in `(lang, fold, text)` rows, returning `(lang, fold, gram, count)`."""

    def count_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            labels = batch.drop_columns("text").to_pandas()
            for (lang, fold), rows in labels.groupby(["lang", "fold"]).indices.items():
                blocks = iter_blocks(batch["text"].take(rows), BLOCK_BYTES)
                block_counts = (
                    np.unique_counts(ngram_keys(block)[0]) for block in blocks
                )
                keys, counts = map(np.concatenate, zip(*block_counts))
                grams, inverse = np.unique_inverse(keys)
                totals = np.bincount(inverse, counts).astype(np.int64)
                yield [
                    pa.repeat(lang, len(grams)),
                    np.full(len(grams), fold),
                    grams,
                    totals,
                ]

    df = docs.select("lang", "fold", text_bytes().alias("text"))
    partial_counts = map_batches(
        df, count_partition, "lang string, fold long, gram long, count long"
    )
    return partial_counts.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


def estimate_models(counts: DataFrame, max_grams: int) -> dict[str, CharacterModel]:
    """Build each language's model from `(lang, gram, count)`.

    Probabilities are estimated from all counts. The models are then pruned to a total of
    `max_grams` n-grams, ranked by relative frequency within their language. The probability mass
    of pruned n-grams backs off to the next lower order.
    """
    lang_totals = counts.groupBy("lang").agg(F.sum("count")).take(MAX_LANGUAGES + 1)
    if len(lang_totals) > MAX_LANGUAGES:
        raise ValueError(
            f"column lang holds more than {MAX_LANGUAGES} different values"
        )
    if not lang_totals:
        return {}
    suffix = F.col("gram").bitwiseAND(
        F.lit(list(map(_ngram_mask, range(ORDER + 1))))[F.col("order")]
    )
    frequencies = (
        counts.withColumn("order", F.explode(F.lit(list(range(1, ORDER + 1)))))
        .groupBy("lang", "order", suffix.alias("gram"))
        .agg(F.sum("count").alias("frequency"))
    )
    # Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    frequency = F.max(F.when(F.col("cut") == 0, F.col("frequency")))
    count = F.when(F.col("order") == ORDER, frequency).otherwise(F.sum("cut"))
    context_cols = ["lang", "order", "context"]
    probability = (F.col("count") - DISCOUNT) / F.sum("count").over(
        Window.partitionBy(context_cols)
    )
    lang_total = F.create_map(*(F.lit(value) for row in lang_totals for value in row))[
        F.col("lang")
    ]
    top_grams = (
        frequencies.withColumn("cut", F.explode(F.lit([0, 1])))
        .withColumn("order", F.col("order") - F.col("cut"))
        .withColumns({"gram": suffix, "context": F.shiftright(suffix, SYMBOL_BITS)})
        .where(F.col("order") > 0)
        .repartition(*context_cols)
        .groupBy(*context_cols, "gram")
        .agg(count.alias("count"), frequency.alias("frequency"))
        .withColumns(
            {"probability": probability, "share": F.col("frequency") / lang_total}
        )
        .orderBy(F.desc("share"), "order", "lang", "gram")
        .limit(max_grams)
        .select("lang", F.col("order").cast("byte"), "gram", "probability")
        .toArrow()
    )
    models = {}
    for lang in sorted(top_grams["lang"].unique().to_pylist()):
        lang_grams = top_grams.filter(pc.equal(top_grams["lang"], lang))
        order_tables = (
            lang_grams.filter(pc.equal(lang_grams["order"], order + 1))
            for order in range(ORDER)
        )
        models[lang] = tuple(
            _build_level(table.sort_by("gram")) for table in order_tables
        )
    return models


def code_lengths(
    texts: Texts, models: Sequence[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a texts x models matrix of code lengths in bits, and each text's symbol count."""
    keys, offsets = ngram_keys(texts)
    # Look up each distinct n-gram once. `inverse` maps higher-order n-grams to their suffixes.
    encoded = pa.array(keys).dictionary_encode()
    grams = encoded.dictionary.to_numpy()
    grams_by_order = []
    for order in range(ORDER, 0, -1):
        grams, inverse = np.unique_inverse(grams & _ngram_mask(order))
        grams_by_order.insert(0, (grams, inverse))
    bits = np.zeros((len(texts), len(models)))
    gram_indices = encoded.indices.to_numpy().astype(np.int64)
    for model_index, model in enumerate(models):
        probs = 2.0**-SYMBOL_BITS
        for level, (grams, inverse) in zip(model, grams_by_order):
            discounted = _look_up(level.grams, level.probabilities, grams, 0)
            backoff = _look_up(level.contexts, level.backoffs, grams >> SYMBOL_BITS, 1)
            probs = (discounted + backoff * probs).take(inverse)
        bits[:, model_index] = arrays.segment_sums(
            -np.log2(probs).take(gram_indices), offsets
        )
    return bits, np.diff(offsets)


def _build_level(table: pa.Table) -> NgramLevel:
    grams = table["gram"].to_numpy()
    probabilities = table["probability"].to_numpy()
    offsets = arrays.run_offsets(grams >> SYMBOL_BITS)
    contexts = grams[offsets[:-1]] >> SYMBOL_BITS
    backoffs = 1 - arrays.segment_sums(probabilities, offsets)
    return NgramLevel(grams, probabilities, contexts, backoffs)


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: int
) -> np.ndarray:
    if not len(keys):
        return np.full(len(queries), default)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


def _ngram_mask(order: int) -> int:
    return (1 << SYMBOL_BITS * order) - 1
