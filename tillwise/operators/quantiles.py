"""Exact quantiles that scale to high-cardinality columns.

Spark's `percentile` collects all distinct values of a group in a single buffer. This module first
builds a histogram of ordered buckets, uses its counts to find the few buckets that contain the
target positions, and sorts only those.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of the value's natural log. All positive monetary amounts fit in 12,000 buckets,
# and the bucket around 10,000.00 spans 4,000 distinct amounts.
DEFAULT_RESOLUTION = 256


def choose_resolution(row_count: int) -> int:
    """Choose a resolution for continuous values that balances bucket count against bucket size."""
    return max(DEFAULT_RESOLUTION, math.isqrt(row_count))


def exact_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    few: int = 0,
    resolution: int = DEFAULT_RESOLUTION,
) -> DataFrame:
    """Compute exact quantiles, with one row per group and `measure` that has non-null values.

    Nulls are ignored. `quantiles` has one entry per percentile, linearly interpolated at zero-based
    position (n - 1) x percentile / 100, with no rounding error for integers and decimals.
    `few_values` lists the distinct values in ascending order if there are at most `few`, and is
    null otherwise.
    """
    value = F.col("value")
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)
    # Wrap the grouping keys in a struct to make the join below null-safe.
    value_counts = (
        df.unpivot(list(by), list(measures), "measure", "value")
        .filter(value.isNotNull())
        .groupBy(*by, "measure", "value")
        .agg(F.count("*").alias("size"))
        .select(
            F.struct(*by, "measure").alias("group"),
            F.coalesce(bucket, F.lit(0)).alias("bucket"),
            "value",
            "size",
        )
    )

    position_hundredths = F.transform(
        F.lit(list(percentiles)), lambda p: (F.col("n") - 1) * p
    )
    is_candidate = F.col("has_few") | F.exists(position_hundredths, _covers_position)

    group_window = Window.partitionBy("group")
    candidate_buckets = (
        value_counts.groupBy("group", "bucket")
        .agg(F.sum("size").alias("size"), F.count("*").alias("different"))
        .withColumns(
            {
                "start": F.sum("size").over(group_window.orderBy("bucket"))
                - F.col("size"),
                "n": F.sum("size").over(group_window),
                "has_few": F.sum("different").over(group_window) <= few,
            }
        )
        .filter(is_candidate)
        .drop("size", "different")
    )

    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    return (
        value_counts.join(candidate_buckets, ["group", "bucket"])
        .withColumn(
            "start", F.col("start") + F.sum("size").over(bucket_window) - F.col("size")
        )
        .filter(is_candidate)
        .groupBy("group", "n", "has_few")
        # The collected list is bounded: two values per percentile, or at most `few`.
        .agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("kept"))
        .select(
            "group.*",
            F.transform(position_hundredths, _interpolate).alias("quantiles"),
            F.when(F.col("has_few"), F.col("kept.value")).alias("few_values"),
        )
    )


def _covers_position(hundredths: Column) -> Column:
    """Check whether [`start`, `start` + `size`) holds the floor or ceiling of `hundredths` / 100."""
    start, size = F.col("start"), F.col("size")
    return ((start - 1) * 100 < hundredths) & (hundredths < (start + size) * 100)


def _interpolate(hundredths: Column) -> Column:
    def get_value_at(position: Column) -> Column:
        entries_up_to_position = F.filter(
            "kept", lambda entry: entry["start"] * 100 <= position
        )
        return F.element_at(entries_up_to_position, -1)["value"]

    lower = get_value_at(hundredths)
    upper = get_value_at(hundredths + 99)
    fraction = (hundredths % 100).cast("decimal(2,0)") * Decimal("0.01")
    return lower + (upper - lower) * fraction


def approx_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each percentile per measure in one pass, with rank error at most n / `accuracy`."""
    fractions = [p / 100 for p in percentiles]
    return (
        df.select(*(F.col(name).cast("double") for name in measures))
        .unpivot([], None, "measure", "value")
        .groupBy("measure")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", fractions, accuracy).alias("quantile"),
        )
        .withColumn("percent", F.lit(list(percentiles)))
        .select("measure", "n", F.inline(F.arrays_zip("percent", "quantile")))
        .select("measure", "percent", "n", "quantile")
    )
