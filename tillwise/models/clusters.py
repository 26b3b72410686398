"""Fit, score, label and evaluate behavioural clusters of active customers."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arithmetic import (
    money_sum,
    zero_if_null,
    percent_of_total,
    rounded_mean,
    rounded_mean_of_ratios,
)
from tillwise.functions.bands import cluster_name
from tillwise.models import kmeans, seeding
from tillwise.models.inputs import CLUSTER_FEATURES, MIN_CUSTOMERS, SEED, Scaling
from tillwise.operators.combining import union_by_name
from tillwise.sources.tables import Table

CLUSTER_COUNT = 5
NUM_STARTS = 10
MAX_ITERATIONS = 300
# Convergence threshold: the maximum fraction of customers closer to another cluster's mean.
TOLERANCE = 0.005


@dataclass(frozen=True)
class ClusterModel:
    """A feature scaler and its fitted clusters, numbered from 0 by ascending mean revenue."""

    scaling: Scaling
    clusters: kmeans.Clustering

    def assign(self, training_df: DataFrame) -> DataFrame:
        """Add `cluster_id` to the customers the model was trained on."""
        return self._nearest(training_df, self.clusters.centres)

    def place(self, customers_df: DataFrame) -> DataFrame:
        """Predict `cluster_id` for new or changed customers using the nearest cluster mean."""
        return self._nearest(customers_df, self.clusters.means)

    def _nearest(self, customers_df: DataFrame, centres: np.ndarray) -> DataFrame:
        cluster_id = kmeans.nearest(self.scaling.columns, centres).alias("cluster_id")
        return self.scaling.apply(customers_df).select(
            *customers_df.columns, cluster_id
        )

    def appraise(self, training_df: DataFrame) -> DataFrame:
        """Like `assign`, but also add `distance_sq` to the assigned cluster mean and `silhouette`.

        The mean squared distance to a cluster's members equals the squared distance to their mean
        plus their variance, so the silhouette needs no pairwise distances between customers.
        """
        columns, (centres, means, sizes, costs) = self.scaling.columns, self.clusters
        cluster_id = F.col("cluster_id")
        centroid_dists = F.col("_to_means")
        avg_dists = [
            centroid_dists[i] + var for i, var in enumerate((costs / sizes).tolist())
        ]
        size = F.lit(sizes.tolist())[cluster_id]
        within = F.try_divide(F.array(*avg_dists)[cluster_id] * size, size - 1)
        between = F.array_min(
            F.array(*(F.when(cluster_id != i, d) for i, d in enumerate(avg_dists)))
        )
        silhouette = zero_if_null(
            F.try_divide(between - within, F.greatest(within, between))
        )
        assignment_cols = {
            "cluster_id": kmeans.nearest(columns, centres),
            "_to_means": kmeans.squared_distances(columns, means),
        }
        return (
            self.scaling.apply(training_df)
            .withColumns(assignment_cols)
            .withColumns(
                {"distance_sq": centroid_dists[cluster_id], "silhouette": silhouette}
            )
            .drop("_to_means", *columns)
        )

    def save(self, table: Table) -> None:
        """Overwrite the table with a single row containing the model."""
        arrays = {
            name: array.tolist() for name, array in self.clusters._asdict().items()
        }
        values = {**asdict(self.scaling), **arrays}
        row_df = table.spark.range(1, numPartitions=1)
        table.replace(
            row_df.select(*(F.lit(value).alias(name) for name, value in values.items()))
        )

    @classmethod
    def load(cls, table: Table) -> "ClusterModel":
        """Load a model written by `save`."""
        row = table.read().first()
        clusters = kmeans.Clustering(
            *(np.array(row[name]) for name in kmeans.Clustering._fields)
        )
        return cls(Scaling(row.features, row.averages, row.deviations), clusters)


def fit_cluster_models(
    active_df: DataFrame,
    k_values: Sequence[int],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
    count: int | None = None,
) -> dict[int, ClusterModel]:
    """Return the best of `num_starts` k-means runs per k, or no models for too few customers.

    All runs share the same passes over `active_df`, which should be materialized. Pass its row
    `count` if already known.
    """
    if (count or active_df.count()) < MIN_CUSTOMERS:
        return {}
    scaling = Scaling.fit(active_df, CLUSTER_FEATURES)
    scaled_df = scaling.apply(active_df)
    candidates = seeding.sample_candidates(
        scaled_df, scaling.columns, max(k_values), seed
    )
    initial_centres = [
        seeding.draw_start(candidates, k, np.random.default_rng([seed, k, run_id]))
        for k in k_values
        for run_id in range(num_starts)
    ]
    runs = kmeans.run_lloyd_iterations(
        scaled_df.select(*scaling.columns),
        initial_centres,
        MAX_ITERATIONS,
        TOLERANCE,
        refill=True,
    )

    def select_best_run(k: int) -> kmeans.Clustering:
        runs_for_k = (run for run in runs if len(run.centres) == k)
        best_run = min(
            runs_for_k, key=lambda run: (-np.count_nonzero(run.sizes), run.costs.sum())
        )
        revenue = best_run.means[:, CLUSTER_FEATURES.index("total_revenue")]
        order = [
            i for i in np.lexsort((*best_run.means.T, revenue)) if best_run.sizes[i]
        ]
        return kmeans.Clustering(*(array[order] for array in best_run))

    return {k: ClusterModel(scaling, select_best_run(k)) for k in k_values}


def fit_cluster_model(
    active_df: DataFrame, k: int = CLUSTER_COUNT, count: int | None = None
) -> ClusterModel | None:
    """Fit a model with `k` clusters, or return None if there are too few customers."""
    return fit_cluster_models(active_df, [k], count=count).get(k)


def with_clusters(training_df: DataFrame, model: ClusterModel | None) -> DataFrame:
    """Apply `model.appraise`; with no model, return an empty DataFrame with the same columns."""
    if model:
        return model.appraise(training_df)
    placeholders = {
        "cluster_id": F.lit(0),
        "distance_sq": F.lit(0.0),
        "silhouette": F.lit(0.0),
    }
    return training_df.limit(0).withColumns(placeholders)


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Summarize each cluster's size, revenue and mean behaviour, and derive its segment name."""
    profiles_df = clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("customer_count"),
        rounded_mean("total_revenue").alias("avg_revenue"),
        money_sum("total_revenue").alias("cluster_revenue"),
        rounded_mean("total_orders").alias("avg_orders"),
        rounded_mean_of_ratios("avg_order_value").alias("avg_order_value"),
        rounded_mean("days_since_last_order").alias("avg_recency"),
        rounded_mean("categories_purchased").alias("avg_categories"),
        rounded_mean_of_ratios("purchase_frequency").alias("avg_frequency"),
    )
    segment_name = cluster_name(
        F.col("avg_revenue"), F.col("avg_orders"), F.col("avg_recency")
    )
    return profiles_df.select(
        "cluster_id",
        segment_name.alias("segment_name"),
        *profiles_df.columns[1:],
        percent_of_total("cluster_revenue").alias("revenue_pct"),
    ).orderBy("cluster_id")


def assign_clusters_by_k(active_df: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Return each customer's cluster, squared distance and silhouette for each value of `k`."""
    models = fit_cluster_models(active_df, k_values)
    return union_by_name(
        *(
            with_clusters(active_df, models.get(k)).select(
                F.lit(k).alias("k"),
                "customer_id",
                "cluster_id",
                "distance_sq",
                "silhouette",
            )
            for k in k_values
        )
    )


def evaluate_clusters(assignments_df: DataFrame) -> DataFrame:
    """Compute the total cost, mean silhouette and smallest cluster size for each value of `k`."""
    silhouette = F.when(F.count("*") > 1, F.sum("silhouettes") / F.sum("members"))
    return (
        assignments_df.groupBy("k", "cluster_id")
        .agg(
            F.count("*").alias("members"),
            F.sum("distance_sq").alias("cost"),
            F.sum("silhouette").alias("silhouettes"),
        )
        .groupBy("k")
        .agg(
            F.sum("members").alias("customer_count"),
            F.sum("cost").alias("total_cost"),
            silhouette.alias("silhouette"),
            F.min("members").alias("smallest_cluster"),
        )
    )


def compare_cluster_assignments(
    baseline_df: DataFrame, current_df: DataFrame, model: ClusterModel | None
) -> DataFrame:
    """Compare each customer's order count and cluster on two dates using the same model.

    The cluster is null for a date on which the customer was inactive.
    """

    def select_with_suffix(clustered_df: DataFrame, suffix: str) -> DataFrame:
        return clustered_df.select(
            "customer_id",
            F.col("total_orders").alias(f"orders_{suffix}"),
            F.col("cluster_id").alias(f"cluster_{suffix}"),
        )

    if model:
        baseline_df = model.assign(baseline_df)
        current_df = model.place(current_df)
    else:
        baseline_df = with_clusters(baseline_df, None)
        current_df = with_clusters(current_df, None)
    return (
        select_with_suffix(baseline_df, "before")
        .join(select_with_suffix(current_df, "now"), "customer_id", "full")
        .fillna(0, ["orders_before", "orders_now"])
        .select(
            "customer_id",
            "orders_before",
            "orders_now",
            "cluster_before",
            "cluster_now",
        )
    )


def refine_segments(segmented_df: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Add `cluster_name` by running k-means initialized with the RFM segment means.

    The result is deterministic, and each cluster keeps the name of the segment that seeded it.
    """
    scaling = Scaling.fit(segmented_df, CLUSTER_FEATURES)
    scaled_df = scaling.apply(segmented_df)
    segments = sorted(scaled_df.groupBy("rfm_segment").avg(*scaling.columns).collect())
    if not segments:
        return segmented_df.withColumn("cluster_name", F.col("rfm_segment"))
    initial_centres = np.array([segment[1:] for segment in segments])
    [result] = kmeans.run_lloyd_iterations(
        scaled_df.select(*scaling.columns), [initial_centres], max_iterations
    )
    segment_names = F.lit([segment.rfm_segment for segment in segments])
    assigned_name = segment_names[kmeans.nearest(scaling.columns, result.centres)]
    return scaled_df.withColumn("cluster_name", assigned_name).drop(*scaling.columns)
