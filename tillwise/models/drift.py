"""Measure feature drift since training using the population stability index (PSI)."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import zero_if_null, rounded_ratio
from tillwise.models.inputs import CHURN_FEATURES, build_active_features
from tillwise.operators.features import DAYS_PER_MONTH
from tillwise.operators.ranking import with_running_totals
from tillwise.schemas import MONEY_SUM, Shop

NUM_BINS = 5
# Values are compared in fixed point, rounded from their exact value to six decimal places.
FIXED_POINT_SCALE = 10**6


class BinEdge(NamedTuple):
    """A bin boundary (None if unbounded) and the number of baseline customers at or below it."""

    value: Decimal | None
    customers: int


def build_model_inputs(shop: Shop, as_of: date) -> DataFrame:
    """Return active customers with the columns required by `compute_feature_drift`."""
    denominator_cols = ("priced_orders", "customer_lifetime_days")
    return build_active_features(shop, as_of, (*CHURN_FEATURES, *denominator_cols))


def compute_feature_drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare customer counts per feature and baseline quintile, and compute each feature's PSI.

    Both inputs come from `build_model_inputs`. A `stability_index` below 0.1 is commonly
    considered stable, and one above 0.25 suggests retraining. Returns no rows if either input is
    empty.
    """
    baseline_count, edges = _compute_quintile_edges(baseline_df)
    first_edge = BinEdge(None, 0)
    last_edge = BinEdge(None, baseline_count)
    bins = [
        _bin_stats(feature, bin_no, *bounds)
        for feature in CHURN_FEATURES
        for bin_no, bounds in enumerate(
            pairwise([first_edge, *edges[feature], last_edge]), 1
        )
    ]
    feature_window = Window.partitionBy("feature")
    expected, actual = (
        (F.col(name) + 0.5) / F.sum(F.col(name) + 0.5).over(feature_window)
        for name in ("customers_before", "customers_now")
    )
    both_non_empty = F.lit(baseline_count > 0) & (F.count("*") > 0)
    return (
        _to_fixed_point(current_df)
        .agg(F.array(*bins).alias("bins"), both_non_empty.alias("has_both"))
        .filter("has_both")
        .select(F.inline("bins"))
        .withColumn("stability_index", (actual - expected) * F.log(actual / expected))
        .withColumn("stability_index", F.sum("stability_index").over(feature_window))
    )


def _to_fixed_point(features_df: DataFrame) -> DataFrame:
    fractions = {name: (F.col(name), F.lit(1)) for name in CHURN_FEATURES} | {
        "avg_order_value": (F.col("total_revenue"), "priced_orders"),
        "purchase_frequency": (
            F.col("total_orders") * DAYS_PER_MONTH,
            "customer_lifetime_days",
        ),
    }
    fixed_point_cols = (
        zero_if_null(
            rounded_ratio(numerator.cast(MONEY_SUM) * FIXED_POINT_SCALE, denominator, 0)
        ).alias(name)
        for name, (numerator, denominator) in fractions.items()
    )
    return features_df.select(*fixed_point_cols)


def _compute_quintile_edges(
    features_df: DataFrame,
) -> tuple[int, dict[str, list[BinEdge]]]:
    """Return the customer count and each feature's quintile edges in ascending order.

    Every feature has one value per customer, so a single running count covers all features.
    """
    unpivoted_df = _to_fixed_point(features_df).unpivot([], None, "feature", "value")
    value_counts_df = unpivoted_df.groupBy("feature", "value").count()
    customer_count = (F.col("reached_overall") / len(CHURN_FEATURES)).cast("long")
    count_below = (F.col("reached") - F.col("count")) % customer_count
    cumulative_count = count_below + F.col("count")
    edge_ranks = F.array(
        *(F.ceil(customer_count * i / NUM_BINS) for i in range(1, NUM_BINS))
    )
    edge_rows = (
        with_running_totals(
            value_counts_df, ["feature", "value"], {"reached": F.col("count")}
        )
        .filter(
            F.exists(
                edge_ranks, lambda rank: rank.between(count_below + 1, cumulative_count)
            )
        )
        .select(
            "feature",
            "value",
            cumulative_count.alias("customers"),
            customer_count.alias("size"),
        )
        .collect()
    )
    edges = defaultdict(list)
    for row in sorted(edge_rows):
        edges[row.feature].append(BinEdge(row.value, row.customers))
    return edge_rows[0].size if edge_rows else 0, edges


def _bin_stats(feature: str, bin_no: int, lower: BinEdge, upper: BinEdge) -> Column:
    """Return an aggregate over the current customers that builds one bin's output row."""
    value = F.col(feature)
    in_bin = F.coalesce((value > lower.value) & (value <= upper.value), F.lit(True))
    return F.struct(
        F.lit(feature).alias("feature"),
        F.lit(bin_no).alias("bin_no"),
        (F.lit(upper.value).cast("double") / FIXED_POINT_SCALE).alias("upper_edge"),
        F.lit(upper.customers - lower.customers).cast("long").alias("customers_before"),
        F.count_if(in_bin).alias("customers_now"),
    )
