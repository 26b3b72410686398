"""Distributed k-means that runs multiple initializations at once.

Spark ML's `KMeans` supports neither restarts nor custom initial centres, and running it once per
initialization multiplies the passes over the data. Here each iteration is one distributed pass
that updates every run: tasks compute partial aggregates per centre, and a `groupBy` merges them.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances below this threshold are treated as floating-point error.
SQUARED_DISTANCE_EPSILON = 1e-18


class Clustering(NamedTuple):
    """The `centres` used to assign points, and the mean, size and cost of each cluster."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray


def squared_distances(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array column of each row's squared Euclidean distance to each centre."""

    def squared_distance(centre: list[float]) -> Column:
        terms = (
            f"pow(`{name}` - {coord!r}D, 2)" for name, coord in zip(columns, centre)
        )
        return F.expr(" + ".join(terms))

    return F.array(*map(squared_distance, centres.tolist()))


def nearest(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    distances = squared_distances(columns, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def run_lloyd_iterations(
    points_df: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int,
    tolerance: float = 0.0,
    refill: bool = False,
) -> list[Clustering]:
    """Run Lloyd's algorithm on `points_df` from each set of initial centres.

    A run converges when the fraction of points closer to another cluster's mean than to their own
    is at most `tolerance`. An empty cluster keeps its centre, or with `refill` is reinitialized
    to the point farthest from its assigned centre.
    """
    active_centres = dict(enumerate(initial_centres))
    results: dict[int, Clustering] = {}
    for _ in range(max_iterations):
        if not active_centres:
            break
        prev_centres = {
            run_id: results[run_id].centres
            for run_id in active_centres
            if run_id in results
        }
        stats_pdf = (
            _aggregate_clusters(points_df, active_centres, prev_centres)
            .toArrow()
            .to_pandas()
        )
        for run_id, run_pdf in stats_pdf.sort_values("cluster").groupby("start"):
            clustering = _build_clustering(
                active_centres.pop(run_id), run_pdf, points_df.columns
            )
            needs_refill = (
                refill
                and not clustering.sizes.all()
                and run_pdf["reach"].max() > SQUARED_DISTANCE_EPSILON
            )
            # This pass used the last result's means as centres, so it tests their convergence.
            has_converged = (
                run_id in prev_centres
                and np.array_equal(clustering.sizes > 0, results[run_id].sizes > 0)
                and run_pdf["moved"].sum() <= tolerance * clustering.sizes.sum()
            )
            if needs_refill or not has_converged:
                results[run_id], active_centres[run_id] = (
                    clustering,
                    clustering.means.copy(),
                )
            if needs_refill:
                active_centres[run_id][clustering.sizes.argmin()] = run_pdf[
                    "farthest"
                ].iloc[0]
    return [results[run_id] for run_id in range(len(initial_centres))]


def _build_clustering(
    centres: np.ndarray, stats_pdf: pd.DataFrame, columns: list[str]
) -> Clustering:
    """Build a `Clustering` from per-cluster aggregates.

    Sums are relative to the centres to avoid catastrophic cancellation when the cost is small.
    """
    sizes = stats_pdf["size"].to_numpy()
    shifts = stats_pdf[columns].to_numpy() / np.maximum(sizes, 1)[:, None]
    costs = np.maximum(
        stats_pdf["cost"].to_numpy() - sizes * (shifts**2).sum(axis=1), 0
    )
    return Clustering(centres, centres + shifts, sizes, costs)


def _aggregate_clusters(
    points_df: DataFrame,
    current_centres: dict[int, np.ndarray],
    prev_centres: dict[int, np.ndarray],
) -> DataFrame:
    """Assign points to their nearest centre and aggregate to one row per run and cluster.

    Each row includes the cluster's `size`, `cost` and summed offsets from its centre, and the
    number of points that had a different assignment under `prev_centres`.
    """
    feature_cols = points_df.columns

    # Keep this function self-contained so that executors need only NumPy and Arrow.
    def aggregate_batches(batches):
        def assign_labels(points, centres):
            return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)

        for batch in batches:
            points = np.column_stack([column.to_numpy() for column in batch.columns])
            for run_id, centres in current_centres.items():
                k, labels = len(centres), assign_labels(points, centres)
                prev_labels = (
                    assign_labels(points, prev_centres[run_id])
                    if run_id in prev_centres
                    else labels
                )
                offsets = points - centres[labels]
                sq_dists = np.einsum("ij,ij->i", offsets, offsets)
                yield pa.RecordBatch.from_pydict(
                    {
                        "start": np.full(k, run_id),
                        "cluster": np.arange(k),
                        "reach": np.full(k, sq_dists.max()),
                        "farthest": [points[sq_dists.argmax()]] * k,
                        "size": np.bincount(labels, minlength=k),
                        "moved": np.bincount(
                            labels[labels != prev_labels], minlength=k
                        ),
                        "cost": np.bincount(labels, sq_dists, k),
                        **{
                            name: np.bincount(labels, values, k)
                            for name, values in zip(feature_cols, offsets.T)
                        },
                    }
                )

    schema = (
        "start long, cluster long, reach double, farthest array<double>, size long, moved long, "
        + ", ".join(f"`{name}` double" for name in ("cost", *feature_cols))
    )
    return (
        points_df.mapInArrow(aggregate_batches, schema)
        .groupBy("start", "cluster")
        .agg(
            F.max("reach").alias("reach"),
            F.max(F.struct("reach", "farthest"))["farthest"].alias("farthest"),
            *(
                F.sum(name).alias(name)
                for name in ("size", "moved", "cost", *feature_cols)
            ),
        )
    )
