"""Check clustering against a brute-force NumPy reference, using features computed by DuckDB."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    index_by_customer,
    settings,
    sql,
)
from tillwise.models import clusters, seeding
from tillwise.models.inputs import CLUSTER_FEATURES, Scaling, build_active_features
from tillwise.queries import REPORT_DATE
from tillwise.queries import clusters as queries
from tillwise.queries.customers import CUSTOMER_FEATURES_SQL, RFM_SEGMENTS_SQL
from tillwise.sources.dataset import read_shop


def squared_distances(points, centroids):
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def run_lloyd_kmeans(points, centroids, iterations):
    for _ in range(iterations):
        labels = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == i].mean(0) if i in labels else centroid
                for i, centroid in enumerate(centroids)
            ]
        )
    return labels, ((points - centroids[labels]) ** 2).sum()


def best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(7), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        costs.append(run_lloyd_kmeans(points, centroids, 60)[1])
    return min(costs)


def make_customers_from_points(spark, points):
    features = pd.DataFrame(
        np.array(points, dtype=float), columns=list(CLUSTER_FEATURES)
    )
    return spark.createDataFrame(
        features.assign(customer_id=features.index.astype(str))
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def points(folder):
    return index_by_customer(sql(folder, queries.STANDARDIZED_FEATURES_SQL))


@pytest.fixture(scope="module")
def clustered(spark, folder):
    return queries.kmeans_clusters(spark, folder).toArrow()


def test_clusters_converge_to_low_cost_and_are_numbered_by_revenue(points, clustered):
    actual = index_by_customer(clustered)
    assert list(actual.index) == list(points.index)
    revenues = actual.total_revenue.astype(float).groupby(actual.cluster_id).mean()
    assert list(revenues.index) == [0, 1, 2, 3, 4] and revenues.is_monotonic_increasing
    distances = squared_distances(
        points.values, points.groupby(actual.cluster_id).mean().values
    )
    assigned_distances = distances[np.arange(len(actual)), actual.cluster_id]
    np.testing.assert_allclose(
        actual.distance_sq, assigned_distances, rtol=1e-8, atol=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 1.1 * best_kmeans_cost(points.values, 5)


def test_clusters_do_not_depend_on_partitioning(spark, folder, clustered):
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "3"}):
        assert_tables_equal(queries.kmeans_clusters(spark, folder), clustered)


def test_profiles_match_per_cluster_aggregates(spark, folder, clustered):
    features = index_by_customer(sql(folder, CUSTOMER_FEATURES_SQL))[
        list(CLUSTER_FEATURES)
    ].astype(float)
    groups = features.groupby(index_by_customer(clustered).cluster_id)
    profiles = queries.cluster_profiles(spark, folder).toPandas()
    assert list(profiles.customer_count) == list(groups.size())
    assert profiles.revenue_pct.sum() == pytest.approx(100)
    averages = profiles[["avg_orders", "avg_revenue", "avg_order_value", "avg_recency"]]
    np.testing.assert_allclose(
        averages.astype(float), groups.mean().iloc[:, :4], atol=0.00501
    )


def test_silhouette_scores_match_pairwise_reference(spark, folder, points):
    active_df = build_active_features(
        read_shop(spark, folder), REPORT_DATE, CLUSTER_FEATURES
    )
    assignments_df = clusters.assign_clusters_by_k(active_df, [2, 8])
    pairwise_distances = squared_distances(points.values, points.values)
    for metrics in clusters.evaluate_clusters(assignments_df).collect():
        labels = index_by_customer(
            assignments_df.where(f"k = {metrics.k}").toArrow()
        ).cluster_id.values
        is_member = labels[:, None] == np.arange(metrics.k)
        sizes = is_member.sum(axis=0)
        distance_sums = pairwise_distances @ is_member
        intra = distance_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
        inter = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
        silhouettes = np.where(
            sizes[labels] > 1, (inter - intra) / np.maximum(intra, inter), 0
        )
        assert metrics.silhouette == pytest.approx(silhouettes.mean())
        assert (metrics.customer_count, metrics.smallest_cluster) == (
            len(points),
            sizes.min(),
        )
        assert metrics.total_cost <= 1.1 * best_kmeans_cost(points.values, metrics.k)


def test_rfm_seeded_clusters_match_twenty_lloyd_iterations(spark, folder, points):
    initial_centroids = points.groupby(
        index_by_customer(sql(folder, RFM_SEGMENTS_SQL)).rfm_segment
    ).mean()
    labels, _ = run_lloyd_kmeans(points.values, initial_centroids.values, 20)
    actual = index_by_customer(queries.rfm_seeded_clusters(spark, folder).toArrow())
    assert list(actual.cluster_name) == list(initial_centroids.index[labels])


def test_recovers_synthetic_clusters_and_single_outlier(spark):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(np.arange(5), [12_000, 5000, 2000, 300, 1])
    centroids = np.vstack([rng.normal(0, 30, (4, 7)), np.full(7, 3000)])
    df = make_customers_from_points(
        spark, centroids[true_labels] + rng.normal(0, 1, (len(true_labels), 7))
    )
    actual = clusters.fit_cluster_model(df).assign(df).toPandas()
    assert (
        len(set(zip(true_labels, actual.cluster_id)))
        == actual.cluster_id.nunique()
        == 5
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_empty_clusters_are_filled_while_distinct_points_remain(
    spark, monkeypatch, different
):
    monkeypatch.setattr(
        seeding, "draw_start", lambda sample, k, _: sample.points[[0] * k]
    )
    df = make_customers_from_points(
        spark, [[0.1] * 7] * 100 + [[0.1 + i] * 7 for i in range(different)]
    )
    actual = clusters.fit_cluster_model(df).appraise(df).toPandas()
    assert list(actual.cluster_id) == [0] * 100 + list(range(different))
    assert actual.distance_sq.max() < 1e-18


@pytest.mark.parametrize("k", [3, 5, 8])
def test_initialization_is_robust_to_outliers_across_seeds(k):
    values = np.random.default_rng(k).pareto(1.5, (600, 7))
    sample = seeding.Candidates(
        (values - values.mean(axis=0)) / values.std(axis=0), np.ones(600)
    )
    reference_cost = best_kmeans_cost(sample.points, k)
    for rng in map(np.random.default_rng, range(5)):
        inits = (seeding.draw_start(sample, k, rng) for _ in range(clusters.NUM_STARTS))
        assert (
            min(run_lloyd_kmeans(sample.points, init, 1)[1] for init in inits)
            <= 1.02 * reference_cost
        )


def test_model_is_not_fitted_below_minimum_customer_count(spark, tiny_dir):
    assert (
        clusters.fit_cluster_model(make_customers_from_points(spark, np.eye(99, 7)))
        is None
    )
    for query in (queries.cluster_profiles, queries.cluster_silhouettes):
        assert query(spark, tiny_dir).isEmpty()
    assert queries.rfm_seeded_clusters(spark, tiny_dir).count() == 2


def test_scaling_treats_null_and_non_finite_values_as_zero(spark):
    values = [None, float("nan"), float("-inf"), 4.0]
    df = spark.createDataFrame([(value, 0.1) for value in values], "a double, b double")
    scaled = Scaling.fit(df, ["a", "b"]).apply(df).toPandas()
    np.testing.assert_allclose(scaled.z_a, np.array([-1, -1, -1, 3]) / 3**0.5)
    assert list(scaled.z_b) == [0] * 4
