"""K-means initialization. Good initial centres avoid poor local optima and save full passes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import uniform_draw
from tillwise.models import kmeans

ROUNDS = 3
# Each round samples 2 * k candidates, and at least this many.
MIN_DRAWS = 64
TRIALS_PER_CENTRE = 4
SPARE_CENTRES = 3
MAX_SETTLING_STEPS = 50


class Candidates(NamedTuple):
    """Candidate centres, each the mean of a group of customers and weighted by the group size."""

    points: np.ndarray
    weights: np.ndarray

    def distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each centre."""
        sq_norm_sums = np.add.outer(
            (self.points**2).sum(axis=1), (centres**2).sum(axis=1)
        )
        return np.maximum(sq_norm_sums - 2 * self.points @ centres.T, 0)


def sample_candidates(
    points_df: DataFrame, columns: Sequence[str], k: int, seed: int
) -> Candidates:
    """Sample candidates for up to `k` centres from z-scores with k-means|| (Bahmani et al., 2012).

    Each round samples from all customers, weighted by squared distance to the nearest existing
    candidate, so that outliers are not missed. A final pass assigns every customer to the nearest
    candidate to compute the weights. All initializations share these passes.
    """
    centres = np.zeros((1, len(columns)))
    for round_no in range(ROUNDS):
        exponential_draw = -F.log1p(
            -uniform_draw(F.col("customer_id"), seed, f"seeding-{round_no}")
        )
        distances_df = points_df.withColumn("_gap", _gap(columns, centres))
        eligible_df = distances_df.filter(
            F.col("_gap") > kmeans.SQUARED_DISTANCE_EPSILON
        )
        ranked_df = eligible_df.orderBy(
            exponential_draw / F.col("_gap"), "customer_id"
        ).select(*columns)
        centres = np.vstack([centres, *ranked_df.take(max(MIN_DRAWS, 2 * k))])
    [clusters] = kmeans.run_lloyd_iterations(
        points_df.select(*columns), [centres], max_iterations=1
    )
    return Candidates(
        clusters.means[clusters.sizes > 0],
        clusters.sizes[clusters.sizes > 0].astype(float),
    )


def _gap(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return each row's squared distance to the nearest of a large set of centres."""

    # Keep this function self-contained so that executors need only NumPy and Arrow.
    def min_squared_distance(*arrays: pa.Array) -> pa.Array:
        points = np.array([array.to_numpy() for array in arrays])
        min_dists = np.inf
        for centre in centres:
            min_dists = np.minimum(
                min_dists, ((points - centre[:, None]) ** 2).sum(axis=0)
            )
        return pa.array(min_dists)

    return F.arrow_udf(min_squared_distance, "double").asNondeterministic()(*columns)


def draw_start(candidates: Candidates, k: int, rng: np.random.Generator) -> np.ndarray:
    """Choose initial centres by oversampling with greedy k-means++ and merging down to `k`.

    With extreme outliers, ten plain k-means++ runs can all finish 10% above the best cost.
    """
    centres, weights = _refine_centres(
        candidates, _seed_centres(candidates, k + SPARE_CENTRES, rng)
    )
    while len(centres) > k:
        centres, weights = _merge_closest_pair(centres, weights)
    return _refine_centres(candidates, centres)[0]


def _seed_centres(
    candidates: Candidates, count: int, rng: np.random.Generator
) -> np.ndarray:
    centres = []
    min_dists = np.full(len(candidates.points), np.inf)
    sample_weights = candidates.weights
    for _ in range(count):
        trials = rng.choice(
            candidates.points,
            TRIALS_PER_CENTRE,
            p=sample_weights / sample_weights.sum(),
        )
        trial_dists = np.minimum(candidates.distances(trials), min_dists[:, None])
        best_idx = (candidates.weights @ trial_dists).argmin()
        centres.append(trials[best_idx])
        min_dists = trial_dists[:, best_idx]
        sample_weights = (
            candidates.weights * min_dists if min_dists.any() else candidates.weights
        )
    return np.array(centres)


def _refine_centres(
    candidates: Candidates, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on the candidates and return the centres and cluster weights."""
    for _ in range(MAX_SETTLING_STEPS):
        labels = candidates.distances(centres).argmin(axis=1)
        membership = (labels == np.arange(len(centres))[:, None]) * candidates.weights
        weights = membership.sum(axis=1, keepdims=True)
        prev_centres = centres
        centres = np.divide(
            membership @ candidates.points,
            weights,
            out=prev_centres.copy(),
            where=weights > 0,
        )
        if np.abs(centres - prev_centres).max() < 0.01:
            break
    return centres, weights.ravel()


def _merge_closest_pair(
    centres: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the pair of clusters with the smallest increase in cost (Ward's criterion)."""
    weights = np.maximum(weights, 1e-9)
    a, b = np.triu_indices(len(centres), 1)
    merge_costs = ((centres[a] - centres[b]) ** 2).sum(axis=1) / (
        1 / weights[a] + 1 / weights[b]
    )
    pair = [a[merge_costs.argmin()], b[merge_costs.argmin()]]
    merged_centre = np.average(centres[pair], axis=0, weights=weights[pair])
    return (
        np.vstack([np.delete(centres, pair, axis=0), merged_centre]),
        np.append(np.delete(weights, pair), weights[pair].sum()),
    )
