"""Churn prediction: labelling, train/test split, random forest training and retention targeting.

The default label is a threshold on recency, which is also a feature. Because of this target
leakage, the model only learns a smoothed version of the label and its accuracy says nothing about
forecasting. `build_forward_examples` avoids the leakage by taking labels from a later period.

Callers that already know the number of customers can pass it as `count` to avoid recounting.
"""

from collections.abc import Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import safe_divide
from tillwise.functions.draws import uniform_draw
from tillwise.models.forest import MAX_TRAINING_ROWS, Forest, balanced_weight
from tillwise.models.inputs import CHURN_FEATURES, MIN_CUSTOMERS, SEED
from tillwise.operators.features import completed, customer_features, filter_shop_before
from tillwise.operators.lifetime_value import (
    HIGH_CHURN_PROBABILITY,
    remaining_months_by_churn_risk,
    remaining_months_by_recency,
    with_lifetime_value,
)
from tillwise.operators.quantiles import exact_quantiles, choose_resolution
from tillwise.schemas import Shop
from tillwise.scratch import materialize

LABEL_COLUMN = "is_churned"


def with_churn_label(
    active_customers: DataFrame, min_days: int = 180, quantile: float = 0.75
) -> DataFrame:
    """Label customers as churned if their recency exceeds both `min_days` and the given quantile."""
    # Recency has one distinct value per calendar day, so Spark's exact percentile uses little memory.
    threshold_expr = F.greatest(
        F.percentile("days_since_last_order", quantile), F.lit(float(min_days))
    )
    threshold = F.lit(active_customers.agg(threshold_expr).first()[0])
    is_churned = (F.col("days_since_last_order") > threshold).cast("int")
    return active_customers.withColumns(
        {"churn_threshold": threshold, LABEL_COLUMN: is_churned}
    )


def churn_rate(labelled: DataFrame, min_class_share: float = 0.05) -> DataFrame:
    """Return the churn threshold and rate, flagged if the classes are too imbalanced to train on."""
    churned_count = F.count_if(F.col(LABEL_COLUMN) == 1)
    rate = safe_divide(churned_count, F.count("*"))
    return labelled.agg(
        F.count("*").alias("active_customers"),
        churned_count.alias("churned_customers"),
        F.max("churn_threshold").alias("churn_threshold"),
        rate.alias("churn_rate"),
        (~rate.between(min_class_share, 1 - min_class_share)).alias("extreme_rate"),
    )


def build_forward_examples(
    shop: Shop, as_of: date, horizon_days: int = 180
) -> DataFrame:
    """Build features as of `horizon_days` before `as_of`, labelled churned if no purchase followed."""
    cutoff = as_of - timedelta(days=horizon_days)
    order_date = F.col("order_date")
    retained_customers = (
        completed(
            shop.sales.filter((order_date >= cutoff) & (order_date < as_of)),
            "customer_id",
        )
        .distinct()
        .withColumn(LABEL_COLUMN, F.lit(0))
    )
    return materialize(
        customer_features(filter_shop_before(shop, cutoff), cutoff)
        .filter(F.col("total_orders") > 0)
        .select("customer_id", *CHURN_FEATURES)
        .join(retained_customers, "customer_id", "left")
        .fillna(1, [LABEL_COLUMN])
    )


def with_train_test_split(
    labelled: DataFrame,
    test_percent: int = 30,
    seed: int = SEED,
    count: int | None = None,
) -> DataFrame:
    """Add a stratified `split_name`, holding out `test_percent` of each class to within one customer.

    Each customer gets a pseudo-random value derived from their id, and each class is split at the
    exact quantile of those values. Using row numbers would move each class into a single partition.
    """
    randomized = labelled.withColumn(
        "_draw", uniform_draw(F.col("customer_id"), seed, "split")
    )
    resolution = choose_resolution(count or labelled.count())
    is_test = F.lit(False)
    for cutoff in exact_quantiles(
        randomized, ["_draw"], [test_percent], [LABEL_COLUMN], 0, resolution
    ).collect():
        is_test |= (F.col(LABEL_COLUMN) == cutoff[LABEL_COLUMN]) & (
            F.col("_draw") < cutoff.quantiles[0]
        )
    return randomized.withColumn(
        "split_name", F.when(is_test, "test").otherwise("train")
    ).drop("_draw")


def with_class_weights(split_df: DataFrame) -> DataFrame:
    """Add `class_weight` to the training rows so that every class has the same total weight."""
    is_train = F.col("split_name") == "train"
    class_counts = dict(
        split_df.filter(is_train).groupBy(LABEL_COLUMN).count().collect()
    )
    return split_df.withColumn(
        "class_weight", F.when(is_train, balanced_weight(LABEL_COLUMN, class_counts))
    )


def fit(
    split_df: DataFrame,
    features: Sequence[str] = CHURN_FEATURES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    count: int | None = None,
) -> Forest | None:
    """Fit a random forest on the training rows, or return None if there are too few customers."""
    if (count or split_df.count()) < MIN_CUSTOMERS:
        return None
    train_df = split_df.filter(F.col("split_name") == "train")
    return Forest.fit(
        train_df, LABEL_COLUMN, features, max_training_rows=max_training_rows
    )


def score(model: Forest, customers: DataFrame) -> DataFrame:
    """Add `churn_probability` to `customers`, which must contain the model's feature columns."""
    return model.with_probability(customers, "churn_probability")


def train(active_customers: DataFrame) -> Forest | None:
    """Train a model on the default label, or return None if there are too few customers."""
    count = active_customers.count()
    return fit(
        with_train_test_split(with_churn_label(active_customers), count=count),
        count=count,
    )


def fit_and_score(
    labelled: DataFrame, count: int | None = None
) -> tuple[Forest | None, DataFrame]:
    """Return the model and all customers with their split and probability (null without a model)."""
    count = count or labelled.count()
    split_df = with_train_test_split(labelled, count=count)
    model = fit(split_df, count=count)
    if model is None:
        return None, split_df.withColumn(
            "churn_probability", F.lit(None).cast("double")
        )
    return model, materialize(score(model, split_df))


def filter_scored(scored: DataFrame) -> DataFrame:
    """Keep customers with a churn probability: all of them, or none if no model was trained."""
    return scored.filter(F.col("churn_probability").isNotNull())


def evaluate_on_test_set(scored: DataFrame) -> DataFrame:
    """Return the test set confusion matrix and accuracy, or no rows if no model was trained."""
    is_test = F.col("split_name") == "test"
    is_churned = F.col(LABEL_COLUMN) == 1
    predicted_churn = F.col("churn_probability") > 0.5
    return (
        filter_scored(scored)
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(is_churned).alias("churned_customers"),
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.count_if(is_test & predicted_churn & is_churned).alias("true_positives"),
            F.count_if(is_test & predicted_churn & ~is_churned).alias(
                "false_positives"
            ),
            F.count_if(is_test & ~predicted_churn & ~is_churned).alias(
                "true_negatives"
            ),
            F.count_if(is_test & ~predicted_churn & is_churned).alias(
                "false_negatives"
            ),
            F.avg(F.when(is_test, (predicted_churn == is_churned).cast("int"))).alias(
                "accuracy"
            ),
        )
        .filter(F.col("active_customers") > 0)
    )


def feature_importance(spark: SparkSession, model: Forest | None) -> DataFrame:
    """Return the features ranked by descending importance, or no rows if `model` is None."""
    importances = model.importances() if model else {}
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    columns = {
        "feature": pa.array(ranked, pa.string()),
        "importance": pa.array(map(importances.get, ranked), pa.float64()),
        "importance_rank": pa.array(range(1, len(ranked) + 1), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_high_risk_flag(
    scored: DataFrame,
    risk_percentile: int = 90,
    value_percentile: int = 70,
    count: int | None = None,
) -> DataFrame:
    """Flag customers who exceed both the churn probability threshold and the revenue threshold.

    Both thresholds are percentiles, with the risk threshold capped at `HIGH_CHURN_PROBABILITY`.
    """
    measures = ["churn_probability", "total_revenue"]
    resolution = choose_resolution(count or scored.count())
    quantiles_df = exact_quantiles(
        scored, measures, [risk_percentile, value_percentile], resolution=resolution
    )
    quantiles = {row.measure: row.quantiles for row in quantiles_df.collect()}
    risk_threshold = value_threshold = None
    if "churn_probability" in quantiles:
        risk_threshold = min(quantiles["churn_probability"][0], HIGH_CHURN_PROBABILITY)
        value_threshold = quantiles["total_revenue"][1]
    is_at_risk = F.col("churn_probability") > F.col("risk_threshold")
    is_high_value = F.col("total_revenue") > F.col("value_threshold")
    thresholds = {"risk_threshold": risk_threshold, "value_threshold": value_threshold}
    return scored.withColumns(
        {
            name: F.lit(threshold).cast("double")
            for name, threshold in thresholds.items()
        }
    ).withColumn("high_risk", (is_at_risk & is_high_value).eqNullSafe(True))


def with_churn_aware_value(flagged: DataFrame) -> DataFrame:
    """Add lifetime value based on churn risk, falling back to recency if no customer is high risk."""
    none_flagged = flagged.filter("high_risk").isEmpty()
    return with_lifetime_value(
        flagged,
        (
            remaining_months_by_recency()
            if none_flagged
            else remaining_months_by_churn_risk()
        ),
    )
