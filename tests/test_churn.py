from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    settings,
    sql,
    to_sorted_tuples,
)
from tillwise.models import churn
from tillwise.models.inputs import CHURN_FEATURES, build_active_features
from tillwise.plans.analytics import ANALYSIS_COLUMNS
from tillwise.queries import REPORT_DATE, sql_parts
from tillwise.queries import churn as queries
from tillwise.queries.customers import CUSTOMER_LIFETIME_VALUE_SQL
from tillwise.sources.dataset import read_shop


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    active_df = build_active_features(
        read_shop(spark, sample_dir), REPORT_DATE, ANALYSIS_COLUMNS
    )
    return churn.fit_and_score(churn.with_churn_label(active_df))


def make_labelled_df(spark, num_retained, num_churned):
    return spark.range(num_retained + num_churned).select(
        F.col("id").cast("string").alias("customer_id"),
        (F.col("id") >= num_retained).cast("int").alias(churn.LABEL_COLUMN),
        *((F.col("id") % 7).alias(name) for name in CHURN_FEATURES),
    )


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = pd.Series(scores).rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize(
    "recencies, threshold",
    [([10, 100, 200, 400, 500], 400), ([10, 20, 30, 40, 181], 180)],
)
def test_churn_label_requires_inactivity_above_both_thresholds(
    spark, recencies, threshold
):
    active_df = spark.createDataFrame(
        [(days,) for days in recencies], "days_since_last_order int"
    )
    actual = churn.with_churn_label(active_df).collect()
    assert [row[1:] for row in actual] == [(threshold, 0)] * 4 + [(threshold, 1)]


@pytest.mark.parametrize("stayed, churned", [(5003, 778), (10, 1), (7, 0), (0, 0)])
def test_split_is_stratified_and_class_weights_are_balanced(spark, stayed, churned):
    split_df = churn.with_class_weights(
        churn.with_train_test_split(make_labelled_df(spark, stayed, churned))
    )
    rows = split_df.toPandas()
    is_train = rows.split_name == "train"
    assert list(rows.class_weight.notna()) == list(is_train)
    for _, class_rows in rows.groupby(churn.LABEL_COLUMN):
        assert abs((class_rows.split_name == "test").sum() - 0.3 * len(class_rows)) <= 1
        assert class_rows.class_weight.sum() == pytest.approx(
            is_train.sum() / (1 + bool(churned))
        )


def test_model_is_accurate_on_test_set(spark, sample_dir, fitted):
    model, scored_df = fitted
    labels = sql(
        sample_dir, f"SELECT customer_id, is_churned FROM ({queries.CHURN_LABELS_SQL})"
    )
    assert_tables_equal(scored_df.select("customer_id", churn.LABEL_COLUMN), labels)
    test_set = scored_df.where("split_name = 'test'").toPandas()
    assert test_set.churn_probability.between(0, 1).all()
    metrics = churn.evaluate_on_test_set(scored_df).first()
    assert (
        metrics.accuracy
        == ((test_set.churn_probability > 0.5) == test_set.is_churned).mean()
        >= 0.95
    )
    assert sum(metrics[4:8]) == metrics.test_rows == len(test_set)
    importance = churn.feature_importance(spark, model).collect()
    assert importance[0].feature == "days_since_last_order"
    assert sum(row.importance for row in importance) == pytest.approx(1)


def test_scores_do_not_depend_on_partitioning(spark, sample_dir, fitted):
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "3"}):
        rescored_df = queries.churn_scores(spark, sample_dir)
    assert to_sorted_tuples(rescored_df) == to_sorted_tuples(
        fitted[1].select(*rescored_df.columns)
    )


def test_identical_customers_produce_forest_without_splits(spark):
    identical_df = make_labelled_df(spark, 120, 0).withColumns(
        dict.fromkeys(CHURN_FEATURES, F.lit(1))
    )
    model, scored_df = churn.fit_and_score(identical_df)
    assert set(model.importances().values()) == {0}
    assert to_sorted_tuples(scored_df.select("churn_probability").distinct()) == [(0,)]


def test_held_out_rows_are_excluded_from_training(spark):
    split_df = make_labelled_df(spark, 70, 30).withColumn(
        "split_name", F.when(F.col(churn.LABEL_COLUMN) == 1, "test").otherwise("train")
    )
    # Scoring must also work in a session that has observed metrics.
    split_df.observe(Observation(), F.count("*")).collect()
    model = churn.fit(split_df)
    assert {
        row.churn_probability for row in churn.score(model, split_df).collect()
    } == {0}
    assert set(model.importances().values()) == {0}
    assert churn.fit(split_df.where("customer_id <> '0'")) is None


def test_model_separates_rare_churners_from_many_ties_at_threshold(spark):
    row_id = F.col("id")
    days = F.when(row_id < 20, 181).when(row_id < 1000, 180).otherwise(row_id % 170)
    features = {
        **dict.fromkeys(CHURN_FEATURES, row_id % 7),
        "days_since_last_order": days,
    }
    active_df = spark.range(2000).withColumns(
        {"customer_id": row_id.cast("string"), **features}
    )
    labelled_df = churn.with_churn_label(active_df)
    assert (
        churn.evaluate_on_test_set(churn.fit_and_score(labelled_df)[1]).first().accuracy
        == 1
    )


def test_risk_flags_and_lifetime_values_are_derived_from_scores(fitted):
    rows = churn.with_churn_aware_value(churn.with_high_risk_flag(fitted[1])).collect()
    risk_cutoff = min(0.7, np.quantile([row.churn_probability for row in rows], 0.9))
    value_cutoff = np.quantile([float(row.total_revenue) for row in rows], 0.7)
    assert any(row.high_risk for row in rows)
    for row in rows:
        assert (row.risk_threshold, row.value_threshold) == pytest.approx(
            (risk_cutoff, value_cutoff)
        )
        assert row.high_risk == (
            row.churn_probability > risk_cutoff
            and float(row.total_revenue) > value_cutoff
        )
        months = (
            6
            if row.churn_probability > 0.7
            else 24 if row.days_since_last_order < 90 else 12
        )
        monthly_orders = max(
            Fraction(1, 10), Fraction(30 * row.total_orders, row.customer_lifetime_days)
        )
        avg_order_value = Fraction(row.total_revenue) / max(row.priced_orders, 1)
        assert row.predicted_clv == round(avg_order_value * monthly_orders * months, 2)


def test_risk_threshold_falls_back_to_quantile_when_scores_are_low(spark):
    rows = [(i / 100, Decimal(i)) for i in range(11)]
    scored_df = spark.createDataFrame(
        rows, "churn_probability double, total_revenue decimal(22,2)"
    )
    flagged_df = churn.with_high_risk_flag(scored_df).where("high_risk")
    assert to_sorted_tuples(flagged_df) == [(0.1, 10, 0.09, 7, True)]


def test_without_model_clv_uses_recency_and_scores_are_null(spark, tiny_dir):
    clv_df = queries.churn_aware_lifetime_value(spark, tiny_dir)
    expected = sql(tiny_dir, CUSTOMER_LIFETIME_VALUE_SQL).drop_columns(
        "predicted_monthly_orders"
    )
    assert_tables_equal(
        clv_df.where("churn_probability IS NULL").select(*expected.column_names),
        expected,
    )
    for query in (
        queries.churn_accuracy,
        queries.churn_feature_importance,
        queries.high_risk_customers,
    ):
        assert query(spark, tiny_dir).isEmpty()


def test_forward_examples_do_not_leak_future_data_into_features(spark, awkward_dir):
    columns = ["customer_id", "total_orders", "total_revenue", "days_since_last_order"]
    expected_sql = f"""
    SELECT {", ".join(columns)}, (NOT EXISTS (
        FROM {sql_parts.COMPLETED_SALES} s WHERE s.customer_id = c.customer_id
            AND order_date BETWEEN '2025-01-02' AND '2025-06-30'))::INT AS is_churned
    FROM {sql_parts.active_customers(date(2025, 1, 2), only_earlier_sales=True)} c"""
    examples_df = churn.build_forward_examples(
        read_shop(spark, awkward_dir), REPORT_DATE
    )
    assert_tables_equal(
        examples_df.select(*columns, churn.LABEL_COLUMN), sql(awkward_dir, expected_sql)
    )


def test_forward_model_auc_is_comparable_to_recency_baseline(spark, sample_dir):
    test_set = (
        queries.churn_forward_model(spark, sample_dir)
        .where("split_name = 'test'")
        .toPandas()
    )
    baseline_auc = area_under_curve(test_set.days_since_last_order, test_set.is_churned)
    assert (
        area_under_curve(test_set.churn_probability, test_set.is_churned)
        >= baseline_auc - 0.03
    )
