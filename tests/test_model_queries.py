"""Cross-check the model-based queries against each other and against exact SQL features."""

from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import numpy as np
import pytest

from tests.support import CODEGEN_CONF, index_by_customer, settings, sql
from tillwise.cli import discover_queries
from tillwise.queries import customers, dashboards

QUERY_NAMES = (
    "stream_churn_scoring",
    "export_marts",
    "customer_analytics",
    "customer_mart",
    "business_insights",
    "churn_aware_lifetime_value",
    "high_risk_customers",
    "churn_scores",
    "churn_accuracy",
    "churn_feature_importance",
    "churn_training_split",
    "cluster_silhouettes",
    "kmeans_clusters",
)


@pytest.fixture(scope="module")
def found(spark, sample_dir):
    queries = discover_queries()

    def run_query(name):
        result = queries[name](spark, sample_dir).toArrow()
        return (
            index_by_customer(result)
            if "customer_id" in result.column_names
            else result.to_pandas()
        )

    with settings(spark, CODEGEN_CONF), ThreadPoolExecutor(6) as pool:
        return SimpleNamespace(
            **dict(zip(QUERY_NAMES, pool.map(run_query, QUERY_NAMES)))
        )


@pytest.fixture(scope="module")
def active(sample_dir):
    return index_by_customer(sql(sample_dir, customers.CUSTOMER_FEATURES_SQL)).query(
        "total_orders > 0"
    )


def test_churn_probabilities_match_across_queries(found, active):
    assert list(found.churn_scores.index) == list(active.index)
    for result in (
        found.high_risk_customers,
        found.churn_aware_lifetime_value,
        found.customer_analytics,
        found.stream_churn_scoring,
    ):
        assert result.churn_probability.equals(found.churn_scores.churn_probability)


def test_accuracy_is_computed_on_test_split(found):
    test_scores = found.churn_scores[found.churn_training_split.split_name == "test"]
    is_correct = (test_scores.churn_probability > 0.5) == test_scores.is_churned
    [report] = found.churn_accuracy.itertuples()
    assert report.accuracy == is_correct.mean() >= 0.95
    assert report.true_positives == (is_correct & test_scores.is_churned).sum()
    assert found.churn_feature_importance.feature[0] == "days_since_last_order"


def test_segments_include_features_cluster_and_lifetime_value(found, active):
    segments = found.customer_analytics
    assert segments.total_revenue.equals(active.total_revenue)
    assert segments.last_purchase_date.equals(active.last_order_date)
    assert segments.segment_score.equals(found.kmeans_clusters.cluster_id + 1)
    assert segments.lifetime_value.equals(found.churn_aware_lifetime_value.total_clv)


def test_customer_mart_matches_segments(found):
    segments = found.customer_analytics[found.customer_analytics.lifetime_value > 0]
    risk_percent = segments.churn_probability.map(
        lambda probability: (100 * Decimal(repr(probability))).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
    )
    value_at_risk = (segments.lifetime_value * risk_percent / 100).map(
        lambda amount: round(amount, 2)
    )
    assert found.customer_mart.churn_risk_percent.equals(risk_percent)
    assert found.customer_mart.value_at_risk.equals(value_at_risk)


def test_insights_match_customer_aggregates(found, active):
    [insights] = found.business_insights.itertuples()
    high_risk = active[found.high_risk_customers.high_risk]
    assert (
        insights.predicted_revenue
        == found.churn_aware_lifetime_value.predicted_clv.sum()
    )
    assert insights.at_risk_customers == len(high_risk) > 0
    assert insights.retention_value == high_risk.total_revenue.sum()


def test_streamed_features_equal_batch_features(found, active):
    streamed = found.stream_churn_scoring.drop(columns="churn_probability")
    np.testing.assert_allclose(
        streamed.astype(float), active[streamed.columns].astype(float)
    )


def test_kmeans_cost_decreases_with_k_and_matches_five_cluster_model(found):
    costs = found.cluster_silhouettes.set_index("k").total_cost.sort_index()
    assert list(costs.index) == list(range(2, 9)) and costs.is_monotonic_decreasing
    assert costs[5] == pytest.approx(found.kmeans_clusters.distance_sq.sum())


@pytest.mark.parametrize(
    "mart, statement, amount",
    [
        ("sales_transactions", dashboards.SALES_MART_SQL, "total_amount"),
        ("product_performance", dashboards.PRODUCT_PERFORMANCE_SQL, "total_revenue"),
        ("monthly_trends", dashboards.MONTHLY_TRENDS_SQL, "monthly_revenue"),
        (
            "geographic_performance",
            dashboards.GEOGRAPHIC_PERFORMANCE_SQL,
            "total_revenue",
        ),
    ],
    ids=["sales", "products", "months", "countries"],
)
def test_manifest_reports_row_count_and_control_total_per_extract(
    found, sample_dir, mart, statement, amount
):
    expected = sql(sample_dir, statement).to_pandas()[amount]
    entry = found.export_marts.set_index("mart").loc[mart]
    assert list(entry) == [len(expected), expected.dropna().sum(), True]
