"""Multi-start k-means in which all starts share the same passes over the data.

Run sequentially, ten starts of thirty iterations would scan the table three hundred times.
Instead, each k-means++ step and each Lloyd iteration updates every start in a single aggregation.
Sampling is based on hashes of row ids, so it is independent of partitioning and row order.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import FitError
from riskloom.operators.lloyd import (
    MAX_ITERATIONS,
    Clustering,
    run_lloyd,
    with_nearest_center_per_set,
)

# Default number of random starts and their seed.
NUM_STARTS = 10
SEED = 42

# Step multiplier for center updates that keep their direction. Below 2, inertia still cannot increase.
OVERRELAXATION_FACTOR = 1.9

# Squared distances this small are rounding noise.
_NOISE_FLOOR = 1e-26


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    id_col: str,
    cluster_counts: Sequence[int],
    num_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
    tolerance: float = 1e-4,
) -> dict[int, Clustering]:
    """Fit k-means on standardised, non-null points and return the lowest-inertia clustering for each k.

    ``id_col`` identifies a row. Values of k above the number of distinct points are skipped.
    ``tolerance`` applies to the squared center shift and is relative to the within-cluster variance,
    which a single extreme outlier can make very small.
    """
    seeded_centers = init_centers(
        points, columns, id_col, max(cluster_counts), num_starts, seed
    )
    # The first k centers of a k-means++ initialisation are themselves a valid initialisation for k clusters.
    initial_center_sets = [
        centers[:k]
        for k in cluster_counts
        for centers in seeded_centers
        if k <= len(centers)
    ]

    def has_converged(result: Clustering) -> bool:
        variance = result.inertia.sum() / result.sizes.sum() / len(columns)
        return np.square(result.moves).sum() <= tolerance * variance + _NOISE_FLOOR

    results, _ = run_lloyd(
        points,
        columns,
        initial_center_sets,
        has_converged,
        max_iterations,
        stride=OVERRELAXATION_FACTOR,
    )
    best_by_k = {}
    for k in dict.fromkeys(len(result.centers) for result in results):
        valid_results = [
            result
            for result in results
            if len(result.centers) == k and result.sizes.all()
        ]
        if not valid_results:
            raise FitError(f"no start kept {k} clusters occupied")
        # Compare in single precision so that summation order cannot break ties between equal optima.
        best_by_k[k] = min(
            valid_results, key=lambda result: np.float32(result.inertia.sum())
        )
    return best_by_k


def init_centers(
    points: DataFrame,
    columns: Sequence[str],
    id_col: str,
    num_centers: int,
    num_starts: int,
    seed: int,
) -> list[np.ndarray]:
    """Select up to ``num_centers`` distinct points per start by greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each center takes one pass, which scores every start's candidates and samples the next candidates for each.
    """
    num_trials = 2 + int(math.log(num_centers))
    [first_centers] = points.agg(
        _weighted_sample_agg(columns, id_col, f"{seed}", "1D", num_starts)
    ).first()
    candidates = [
        (start_id, np.array([center]))
        for start_id, center in enumerate(first_centers)
        if center
    ]
    centers_by_start: dict[int, np.ndarray] = {}
    while candidates:
        sample_expr = _weighted_sample_agg(
            columns,
            id_col,
            f"{seed}, {len(candidates[0][1])}, _set",
            "squared_distance",
            num_trials,
        )
        grouped = with_nearest_center_per_set(
            points, columns, [centers for _, centers in candidates]
        ).groupBy("_set")
        outcomes = sorted(
            grouped.agg(F.sum("squared_distance").cast("float"), sample_expr).collect(),
            key=_inertia_sort_key,
        )
        best_by_start = {
            candidates[set_id][0]: (candidates[set_id][1], samples)
            for set_id, _, samples in outcomes
        }
        centers_by_start |= {
            start_id: centers for start_id, (centers, _) in best_by_start.items()
        }
        candidates = [
            (start_id, np.vstack([centers, point]))
            for start_id, (centers, samples) in sorted(best_by_start.items())
            for point in samples
            if point and len(centers) < num_centers
        ]
    return [centers_by_start[start_id] for start_id in sorted(centers_by_start)]


def _inertia_sort_key(outcome: tuple) -> tuple[float, int]:
    set_id, inertia, _ = outcome
    return -inertia, -set_id


def _weighted_sample_agg(
    columns: Sequence[str], id_col: str, salt: str, weight_sql: str, num_samples: int
) -> Column:
    """Build an aggregate that samples points with probability proportional to ``weight_sql``.

    Each sample is the point with the smallest exponential variate, using its weight as the rate.
    """

    def build_sample_sql(sample_id: int) -> str:
        uniform_sql = f"xxhash64({salt}, {sample_id}, {id_col}) / {2.0**64}D + 0.5D"
        return f"min_by(array({', '.join(columns)}), if({weight_sql} > {_NOISE_FLOOR}D, -ln({uniform_sql}) / {weight_sql}, NULL))"

    return F.expr(f"array({', '.join(map(build_sample_sql, range(num_samples)))})")
