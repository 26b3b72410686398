"""Behavioural clustering. Queries that fit a model return no rows below 100 active customers."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tillwise.models import clusters, drift, inputs
from tillwise.models.inputs import CHURN_FEATURES, CLUSTER_FEATURES
from tillwise.operators import features, rfm
from tillwise.plans import loading, saved_models
from tillwise.queries import REFRESH_DATE, REPORT_DATE
from tillwise.queries.customers import CUSTOMER_FEATURES_SQL
from tillwise.session import run_concurrently
from tillwise.sources.dataset import read_raw_tables, read_raw_table, read_shop
from tillwise.sources.warehouse import Warehouse

_ACTIVE_CUSTOMERS_SUBQUERY = f"(FROM ({CUSTOMER_FEATURES_SQL}) WHERE total_orders > 0)"


def _load_active_features(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return inputs.build_active_features(
        read_shop(spark, data_dir), as_of, CLUSTER_FEATURES
    )


def standardized_features(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the seven clustering features of active customers as z-scores."""
    active_df = _load_active_features(spark, data_dir, as_of)
    scaler = inputs.Scaling.fit(active_df, CLUSTER_FEATURES)
    return scaler.apply(active_df).select("customer_id", *scaler.columns)


STANDARDIZED_FEATURES_SQL = "SELECT customer_id, {} FROM {}".format(
    ", ".join(
        f"""if(min({name}) OVER () = max({name}) OVER (), 0,
            ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS z_{name}"""
        for name in CLUSTER_FEATURES
    ),
    _ACTIVE_CUSTOMERS_SUBQUERY,
)


def feature_correlations(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return pairwise correlations of the eight model features for active customers."""
    features_df = features.customer_features(read_shop(spark, data_dir), as_of)
    return inputs.feature_correlations(features_df.filter("total_orders > 0"))


FEATURE_CORRELATIONS_SQL = (
    f"WITH active AS MATERIALIZED {_ACTIVE_CUSTOMERS_SUBQUERY}\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS customer_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM active""" for a, b in combinations(sorted(CHURN_FEATURES), 2)
    )
)


def _cluster_customers(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    active_df = _load_active_features(spark, data_dir, as_of)
    return clusters.with_clusters(active_df, clusters.fit_cluster_model(active_df))


def kmeans_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Assign active customers to five k-means clusters, numbered by ascending mean revenue."""
    clustered_df = _cluster_customers(spark, data_dir, as_of)
    return clustered_df.select(
        "customer_id", "cluster_id", "total_revenue", "distance_sq"
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return summary statistics and a business label for each of the five clusters."""
    return clusters.cluster_profiles(_cluster_customers(spark, data_dir, as_of))


def cluster_silhouettes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the cost and silhouette score of the stored cluster assignments for k = 2 to 8."""
    assignments_df = clusters.assign_clusters_by_k(
        _load_active_features(spark, data_dir, as_of), range(2, 9)
    )
    stored_df = (
        Warehouse.temporary(spark).table("cluster_assignments").replace(assignments_df)
    )
    return clusters.evaluate_clusters(stored_df)


def rfm_seeded_clusters(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each active customer's RFM segment and cluster, seeding clusters from the segments."""
    refined_df = clusters.refine_segments(
        rfm.with_rfm(_load_active_features(spark, data_dir, as_of))
    )
    return refined_df.select("customer_id", "rfm_segment", "cluster_name")


def cluster_scoring_saved_model(
    spark: SparkSession,
    data_dir: str,
    training_date: date = REPORT_DATE,
    as_of: date = REFRESH_DATE,
) -> DataFrame:
    """Compare the saved model's cluster assignments at training time and after the deliveries."""
    warehouse = Warehouse.temporary(spark, data_dir)

    def fit_and_save() -> DataFrame:
        active_df = _load_active_features(spark, data_dir, training_date)
        saved_models.train_clusters(warehouse, active_df)
        return active_df

    def merge_and_build_features() -> DataFrame:
        raw_tables = {
            name: read_raw_table(spark, data_dir, name)
            for name in ("customers", "sales")
        }
        loading.merge_deliveries(warehouse, raw_tables)
        return inputs.build_active_features(warehouse.shop(), as_of, CLUSTER_FEATURES)

    baseline_df, current_df = run_concurrently(
        spark, [fit_and_save, merge_and_build_features]
    )
    return clusters.compare_cluster_assignments(
        baseline_df, current_df, saved_models.cluster_model(warehouse)
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    training_date: date = REPORT_DATE,
    as_of: date = REFRESH_DATE,
) -> DataFrame:
    """Measure drift in the cluster and churn model features after merging the deliveries."""
    warehouse = Warehouse.temporary(spark, data_dir)

    def build_baseline_features() -> DataFrame:
        return drift.build_model_inputs(read_shop(spark, data_dir), training_date)

    def merge_and_build_features() -> DataFrame:
        loading.merge_deliveries(warehouse, read_raw_tables(spark, data_dir))
        return drift.build_model_inputs(warehouse.shop(), as_of)

    return drift.compute_feature_drift(
        *run_concurrently(spark, [build_baseline_features, merge_and_build_features])
    )
