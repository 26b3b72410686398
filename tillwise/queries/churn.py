"""Churn labels and predictions. Model training requires at least 100 active customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import churn
from tillwise.models.inputs import CHURN_FEATURES, build_active_features
from tillwise.operators.features import active_customers
from tillwise.plans.analytics import ANALYSIS_COLUMNS
from tillwise.queries import REPORT_DATE
from tillwise.queries import sql_parts as sql
from tillwise.scratch import materialize
from tillwise.sources.dataset import read_shop


def _label_customers(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    shop = read_shop(spark, data_dir)
    active_df = active_customers(shop.customers, shop.sales, as_of)
    recency_df = materialize(active_df.select("customer_id", "days_since_last_order"))
    return churn.with_churn_label(recency_df)


def _score_customers(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    active_df = build_active_features(
        read_shop(spark, data_dir), as_of, ANALYSIS_COLUMNS
    )
    _, scored_df = churn.fit_and_score(churn.with_churn_label(active_df))
    return scored_df


def churn_labels(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Label active customers as churned if days since their last order exceed the threshold."""
    return _label_customers(spark, data_dir, as_of)


CHURN_LABELS_SQL = f"""
SELECT customer_id, days_since_last_order,
    greatest(quantile_cont(days_since_last_order, 0.75) OVER (), 180) AS churn_threshold,
    (days_since_last_order > churn_threshold)::INT AS is_churned
FROM {sql.active_customers()}"""


def churn_rate(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the churn threshold, the churn rate and a flag for extreme class imbalance."""
    return churn.churn_rate(_label_customers(spark, data_dir, as_of))


CHURN_RATE_SQL = f"""
SELECT count(*) AS active_customers, count(*) FILTER (is_churned = 1) AS churned_customers,
    max(churn_threshold) AS churn_threshold, avg(is_churned) AS churn_rate,
    churn_rate < 0.05 OR churn_rate > 0.95 AS extreme_rate
FROM ({CHURN_LABELS_SQL})"""


def churn_training_split(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a stratified 70/30 train/test split of customers, with balanced class weights."""
    split_df = churn.with_train_test_split(_label_customers(spark, data_dir, as_of))
    weighted_df = churn.with_class_weights(split_df)
    return weighted_df.select(
        "customer_id", churn.LABEL_COLUMN, "split_name", "class_weight"
    )


def churn_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Train a random forest and return each active customer's churn probability."""
    scored_df = churn.filter_scored(_score_customers(spark, data_dir, as_of))
    return scored_df.select(
        "customer_id", churn.LABEL_COLUMN, "split_name", "churn_probability"
    )


def churn_accuracy(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Evaluate the churn model on the held-out test set."""
    return churn.evaluate_on_test_set(_score_customers(spark, data_dir, as_of))


def churn_feature_importance(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the churn model's feature importances in descending order."""
    active_df = build_active_features(read_shop(spark, data_dir), as_of, CHURN_FEATURES)
    return churn.feature_importance(spark, churn.train(active_df))


def high_risk_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return active customers, flagging those with both high revenue and high churn probability."""
    flagged_df = churn.with_high_risk_flag(_score_customers(spark, data_dir, as_of))
    return churn.filter_scored(flagged_df).select(
        "customer_id",
        "total_revenue",
        "churn_probability",
        "risk_threshold",
        "value_threshold",
        "high_risk",
    )


def churn_aware_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return customer lifetime values, using a shorter expected lifetime for predicted churners."""
    flagged_df = churn.with_high_risk_flag(_score_customers(spark, data_dir, as_of))
    return churn.with_churn_aware_value(flagged_df).select(
        "customer_id",
        "churn_probability",
        "predicted_lifetime_months",
        "historical_clv",
        "predicted_clv",
        "total_clv",
        "clv_tier",
    )


def churn_forward_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict the probability of no purchase in the last 180 days, using only earlier data."""
    _, scored_df = churn.fit_and_score(
        churn.build_forward_examples(read_shop(spark, data_dir), as_of)
    )
    return churn.filter_scored(scored_df).select(
        "customer_id",
        "days_since_last_order",
        churn.LABEL_COLUMN,
        "split_name",
        "churn_probability",
    )
