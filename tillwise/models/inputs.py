"""Numeric model features, with standardization and correlation helpers."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.features import customer_features
from tillwise.schemas import Shop
from tillwise.scratch import materialize

CLUSTER_FEATURES = (
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "days_since_last_order",
    "categories_purchased",
    "brands_purchased",
    "purchase_frequency",
)
CHURN_FEATURES = (*CLUSTER_FEATURES, "total_reviews")

# Minimum number of active customers required to fit a model.
MIN_CUSTOMERS = 100
SEED = 42


def build_active_features(
    shop: Shop, as_of: date, columns: Sequence[str], min_lifetime_days: int = 1
) -> DataFrame:
    """Return the ID and given features of active customers, materialized for repeated passes."""
    active_df = customer_features(shop, as_of, min_lifetime_days).filter(
        F.col("total_orders") > 0
    )
    return materialize(active_df.select("customer_id", *columns))


def finite_or_zero(name: str) -> Column:
    """Cast a column to double, replacing null, NaN and infinity with 0."""
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def _population_stddev(name: str) -> Column:
    """Return the population standard deviation aggregate.

    A constant column yields exactly 0, regardless of floating-point error.
    """
    return F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations used to standardize features to z-scores."""

    features: Sequence[str]
    averages: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute each feature's mean and standard deviation over all rows."""
        means, stddevs = (
            df.select(*(finite_or_zero(name).alias(name) for name in features))
            .agg(
                F.array(*map(F.avg, features)),
                F.array(*map(_population_stddev, features)),
            )
            .first()
        )
        return cls(list(features), means, stddevs)

    @property
    def columns(self) -> list[str]:
        """The names of the z-score columns."""
        return [f"z_{name}" for name in self.features]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the z-score columns. Features that were constant during fitting are set to 0."""
        z_scores = [
            (finite_or_zero(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(self.features, self.averages, self.deviations)
        ]
        return df.withColumns(dict(zip(self.columns, z_scores)))


def feature_correlations(
    df: DataFrame, features: Sequence[str] = CHURN_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, or null if either is constant."""
    pairs = list(combinations(sorted(features), 2))
    moments_df = df.select(
        *(finite_or_zero(name).alias(name) for name in features)
    ).agg(
        F.count("*").alias("customer_count"),
        *(_population_stddev(name).alias(name) for name in features),
        *(F.covar_pop(a, b).alias(f"{a}_with_{b}") for a, b in pairs),
    )
    pair_structs = [
        F.struct(
            F.lit(a).alias("feature_a"),
            F.lit(b).alias("feature_b"),
            F.try_divide(f"{a}_with_{b}", F.col(a) * F.col(b)).alias("coefficient"),
        )
        for a, b in pairs
    ]
    coefficient = F.col("coefficient")
    clamped = F.when(F.abs(coefficient) > 1, F.signum(coefficient)).otherwise(
        coefficient
    )
    return moments_df.select(F.inline(F.array(*pair_structs)), "customer_count").select(
        "feature_a", "feature_b", "customer_count", clamped.alias("correlation")
    )
