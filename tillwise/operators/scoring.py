"""Quintile scoring from 1 to 5, where equal values always get equal scores.

A measure with at most five distinct values is scored by dense rank, rescaled to a maximum of 5.
Any other measure is split at its exact quintile boundaries into right-closed bins. Duplicate
boundaries are merged, which leaves k < 5 bins and scores from 1 to k.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import join_dimensions
from tillwise.operators.quantiles import exact_quantiles
from tillwise.scratch import materialize

MAX_SCORE = 5
QUINTILES = (0, 20, 40, 60, 80, 100)


class ScoreSpec(NamedTuple):
    """The column to score, and whether higher values get higher scores."""

    measure: str
    ascending: bool = True


def compute_score_scales(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the bin boundaries (`cuts`) and rank-based flag (`by_rank`) per group and measure."""
    upper_bounds = F.coalesce(
        "few_values", F.slice(F.array_distinct("quantiles"), 2, MAX_SCORE)
    )
    return exact_quantiles(df, measures, QUINTILES, group_cols, few=MAX_SCORE).select(
        *group_cols,
        "measure",
        F.slice(upper_bounds, 1, F.size(upper_bounds) - 1).alias("cuts"),
        F.col("few_values").isNotNull().alias("by_rank"),
    )


def build_score_columns(
    df: DataFrame, specs: Mapping[str, ScoreSpec]
) -> dict[str, Column]:
    """Compute the scales over all rows and return a column expression for each score."""
    measures = sorted({spec.measure for spec in specs.values()})
    scales = dict.fromkeys(measures, (F.array().cast("array<int>"), F.lit(False)))
    for measure, cuts, by_rank in compute_score_scales(df, measures).collect():
        scales[measure] = F.lit(cuts), F.lit(by_rank)
    return {
        name: _score_expr(spec, *scales[spec.measure]) for name, spec in specs.items()
    }


def with_group_scores(
    df: DataFrame, specs: Mapping[str, ScoreSpec], group_cols: Sequence[str]
) -> DataFrame:
    """Add one column per score, computed within each group.

    Null keys form their own group. Scans `df` twice.
    """
    measures = sorted({spec.measure for spec in specs.values()})
    group_key = F.to_json(F.struct(*group_cols)).alias("_group")
    scale_aggs = {
        f"_{measure}_{field}": F.max(F.when(F.col("measure") == measure, F.col(field)))
        for measure in measures
        for field in ("cuts", "by_rank")
    }
    scales = (
        compute_score_scales(df, measures, group_cols)
        .groupBy(group_key)
        .agg(*(expr.alias(name) for name, expr in scale_aggs.items()))
    )

    def group_score_expr(spec: ScoreSpec) -> Column:
        return _score_expr(
            spec, F.col(f"_{spec.measure}_cuts"), F.col(f"_{spec.measure}_by_rank")
        )

    return (
        join_dimensions(
            df.select("*", group_key), {"_group": materialize(scales)}, "left"
        )
        .withColumns({name: group_score_expr(spec) for name, spec in specs.items()})
        .drop("_group", *scale_aggs)
    )


def _score_expr(spec: ScoreSpec, cuts: Column, by_rank: Column) -> Column:
    value = F.col(spec.measure)
    num_bins = F.size(cuts) + 1
    num_cuts_below = sum(
        F.when(F.get(cuts, i) < value, 1).otherwise(0) for i in range(MAX_SCORE - 1)
    )
    bin_rank = num_cuts_below + 1 if spec.ascending else num_bins - num_cuts_below
    score = F.when(by_rank, F.ceil(bin_rank * MAX_SCORE / num_bins)).otherwise(bin_rank)
    return F.when(value.isNotNull(), score.cast("int"))
