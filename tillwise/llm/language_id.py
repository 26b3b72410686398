"""Identify a text's language by selecting the character model with the lowest cross-entropy."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import arrays, kneser_ney
from tillwise.llm.execution import (
    Batches,
    map_batches,
    map_text_blocks,
    text_bytes,
    with_struct_fields,
)
from tillwise.llm.kneser_ney import BLOCK_BYTES, CharacterModel
from tillwise.llm.texts import Texts, iter_blocks
from tillwise.scratch import materialize

UNDETERMINED = "und"
# One in this many texts is held out from the initial models for calibration.
FOLDS = 10
TEMPERATURES = np.geomspace(1, 16, 9)
# Bin width of the cross-entropy histogram, in bits per symbol.
ENTROPY_STEP = 0.02
# Margin in bits per symbol, so that a threshold estimated from few texts is not too strict.
ENTROPY_MARGIN = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration.

    `limits` holds each language's cross-entropy threshold for rejection, and `temperature` scales
    code lengths to give calibrated probabilities.
    """

    models: Mapping[str, CharacterModel]
    limits: Mapping[str, float]
    temperature: float


def fit_language_identifier(
    docs: DataFrame, max_grams: int = 1_000_000, rejection_rate: float = 0.005
) -> LanguageIdentifier:
    """Train a language identifier on the `text` and `lang` columns.

    Rows with a null language or no letters are ignored. Duplicate rows count each time.

    `max_grams` caps the combined size of all models. The thresholds and temperature are calibrated
    on texts held out from an initial set of models, so that about `rejection_rate` of a language's
    texts exceed its threshold. The final models are trained on the held-out texts as well.
    """
    fold = F.least(F.pmod(F.xxhash64(text_bytes()), FOLDS), F.lit(1)).alias("fold")
    labelled_df = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), fold, "text"
    )
    counts = materialize(kneser_ney.count_ngrams(labelled_df))
    initial_models = kneser_ney.estimate_models(counts.where("fold > 0"), max_grams)
    thresholds, temperature = _calibrate(
        labelled_df.where("fold = 0"), initial_models, rejection_rate
    )
    return LanguageIdentifier(
        kneser_ney.estimate_models(counts, max_grams), thresholds, temperature
    )


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add language prediction columns to every row, using only its text.

    - `lang_pred`: the language with the lowest cross-entropy, with ties broken by name.
    - `score`: its calibrated probability among the known languages.
    - `cross_entropy`: in bits per symbol.
    - `rejected`: whether the cross-entropy exceeds the language's threshold or the score is
      below 0.5.

    A null text or a text without letters is labelled `und` and rejected, with score 0 and null
    cross-entropy. The same applies to every text if the identifier has no models. Long texts are
    not truncated, ids are ignored, existing columns with these names are replaced, and empty input
    produces no rows.
    """
    identifier_bc = docs.sparkSession.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    prediction = map_text_blocks(
        lambda texts: _identify_languages(texts, identifier_bc.value),
        schema,
        "text",
        BLOCK_BYTES,
    )
    return with_struct_fields(docs, prediction)


def _identify_languages(texts: Texts, identifier: LanguageIdentifier) -> pa.Array:
    languages = list(identifier.models)
    bits, lengths = kneser_ney.code_lengths(texts, list(identifier.models.values()))
    is_undetermined = (lengths == 0) | (not languages)
    bits = bits if languages else np.zeros((len(texts), 1))
    pred_indices = np.where(is_undetermined, len(languages), bits.argmin(axis=1))
    score = np.where(
        is_undetermined, 0, _posteriors(bits, identifier.temperature).max(axis=1)
    )
    entropy = bits.min(axis=1) / np.maximum(lengths, 1)
    thresholds = np.array(
        [*(identifier.limits.get(lang, np.inf) for lang in languages), np.inf]
    )
    return arrays.struct_array(
        lang_pred=pa.array([*languages, UNDETERMINED]).take(pred_indices),
        score=score,
        cross_entropy=pa.array(entropy, mask=is_undetermined),
        rejected=(entropy > thresholds[pred_indices]) | (score < 0.5),
    )


def _posteriors(bits: np.ndarray, temperature: float) -> np.ndarray:
    odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / temperature)
    return odds / odds.sum(axis=1, keepdims=True)


def _calibrate(
    holdout_df: DataFrame, models: Mapping[str, CharacterModel], rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return each language's rejection threshold and the temperature that minimizes log loss.

    Both are derived from a single histogram over the held-out texts.
    """
    models_bc = holdout_df.sparkSession.sparkContext.broadcast(list(models.values()))
    languages = list(models)
    loss_cols = [f"loss_{i}" for i in range(len(TEMPERATURES))]

    def score_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            blocks = iter_blocks(batch["text"], BLOCK_BYTES)
            block_results = [
                kneser_ney.code_lengths(texts, models_bc.value) for texts in blocks
            ]
            bits, lengths = map(np.concatenate, zip(*block_results))
            rows = np.flatnonzero(lengths)
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[rows]
            entropy_bins = np.ceil(bits[rows, labels] / lengths[rows] / ENTROPY_STEP)
            label_probs = (_posteriors(bits, t)[rows, labels] for t in TEMPERATURES)
            # The epsilon caps the loss so that a mislabelled text cannot determine the temperature.
            yield [
                labels,
                entropy_bins,
                *(-np.log(prob + 1e-4) for prob in label_probs),
            ]

    schema = ", ".join(
        ["lang int", "step int", *(f"{loss_col} double" for loss_col in loss_cols)]
    )
    known_lang_df = holdout_df.where(F.col("lang").isin(languages)).select(
        "lang", text_bytes().alias("text")
    )
    histogram = (
        map_batches(known_lang_df, score_partition, schema)
        .groupBy("lang", "step")
        .agg(
            F.count("*").alias("texts"),
            *(F.sum(loss_col).alias(loss_col) for loss_col in loss_cols),
        )
        .toArrow()
        .to_pandas()
        .sort_values(["lang", "step"])
    )
    thresholds = {}
    for lang_index, bins in histogram.groupby("lang"):
        quantile_bin = bins.step[
            bins.texts.cumsum() >= (1 - rejection_rate) * bins.texts.sum()
        ].min()
        thresholds[languages[lang_index]] = (
            quantile_bin * ENTROPY_STEP + ENTROPY_MARGIN / np.sqrt(bins.texts.sum())
        )
    return thresholds, float(TEMPERATURES[histogram[loss_cols].sum().round(6).argmin()])
