"""Nearest-center assignment and Lloyd's k-means algorithm, batched over multiple sets of centers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import nested_literal

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clustering:
    """Cluster statistics from assigning points to ``centers``. Each array has one row per cluster.

    ``means`` holds the mean of each cluster's points. ``inertia`` is measured against ``centers``.
    """

    centers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: np.ndarray

    @classmethod
    def empty(cls, centers: np.ndarray) -> "Clustering":
        """Create a clustering with no assigned points and means equal to the centers."""
        return cls(
            centers,
            centers.copy(),
            np.zeros(len(centers), dtype=np.int64),
            np.zeros(len(centers)),
        )

    @property
    def moves(self) -> np.ndarray:
        """The shift vector from each center to its cluster mean."""
        return self.means - self.centers

    def reordered(self, order: np.ndarray) -> "Clustering":
        """Return a copy with the clusters reindexed in the given order."""
        return Clustering(
            self.centers[order],
            self.means[order],
            self.sizes[order],
            self.inertia[order],
        )


def with_nearest_center(
    points: DataFrame,
    columns: Sequence[str],
    centers: np.ndarray,
    scales: np.ndarray | None = None,
) -> DataFrame:
    """Add the index of the nearest center as ``cluster``, and the ``squared_distance`` to it.

    Differences are divided by the per-center ``scales``. Ties resolve to the lowest index, and a
    point with a null coordinate gets nulls.
    """
    with_centers_df = points.withColumn(
        "_centers", nested_literal(centers.ravel().tolist(), "array<double>")
    )
    return _assign_nearest_center(
        with_centers_df, columns, len(centers), scales
    ).select(*points.columns, "cluster", "squared_distance")


def with_nearest_center_per_set(
    points: DataFrame,
    columns: Sequence[str],
    center_sets: Sequence[np.ndarray],
    scales: np.ndarray | None = None,
) -> DataFrame:
    """Explode each point into one row per center ``_set``, with its ``cluster`` and ``squared_distance``."""
    center_sets_literal = nested_literal(
        [centers.ravel().tolist() for centers in center_sets], "array<array<double>>"
    )
    exploded_df = points.select(
        "*", F.posexplode(center_sets_literal).alias("_set", "_centers")
    )
    return _assign_nearest_center(
        exploded_df, columns, max(map(len, center_sets)), scales
    )


def compute_clusterings(
    points: DataFrame,
    columns: Sequence[str],
    center_sets: Sequence[np.ndarray],
    scales: np.ndarray | None = None,
) -> list[Clustering]:
    """Compute cluster statistics for every set of centers in a single aggregation. Points must be non-null."""
    cluster_stats_df = (
        with_nearest_center_per_set(points, columns, center_sets, scales)
        .groupBy("_set", "cluster")
        .agg(F.count("*"), F.sum("squared_distance"), *map(F.avg, columns))
    )
    results = [Clustering.empty(centers) for centers in center_sets]
    for set_id, cluster, size, inertia, *mean in cluster_stats_df.collect():
        result = results[set_id]
        result.sizes[cluster], result.inertia[cluster], result.means[cluster] = (
            size,
            inertia,
            mean,
        )
    return results


def run_lloyd(
    points: DataFrame,
    columns: Sequence[str],
    initial_center_sets: Sequence[np.ndarray],
    has_converged: Callable[[Clustering], bool],
    max_iterations: int = MAX_ITERATIONS,
    scales: np.ndarray | None = None,
    stride: float = 1.0,
) -> tuple[list[Clustering], int]:
    """Run Lloyd's algorithm from each set of initial centers until convergence or ``max_iterations``.

    Updates that keep their direction are scaled by ``stride`` (over-relaxation) to speed up convergence.
    Returns the final clustering of each start and the number of shared passes over the data.
    """
    results: dict[int, Clustering] = {}
    active_centers = dict(enumerate(initial_center_sets))
    num_passes = 0
    while active_centers and num_passes < max_iterations:
        pass_results = dict(
            zip(
                active_centers,
                compute_clusterings(
                    points, columns, list(active_centers.values()), scales
                ),
                strict=True,
            )
        )
        num_passes, active_centers = num_passes + 1, {}
        for start_id, result in pass_results.items():
            is_same_direction = (
                start_id in results
                and np.vdot(result.moves, results[start_id].moves) > 0
            )
            if not has_converged(result):
                active_centers[start_id] = (
                    result.means + is_same_direction * (stride - 1) * result.moves
                )
        results |= pass_results
    return list(results.values()), num_passes


def _assign_nearest_center(
    points: DataFrame,
    columns: Sequence[str],
    max_centers: int,
    scales: np.ndarray | None,
) -> DataFrame:
    """Assign each row to the nearest of up to ``max_centers`` centers in its flattened ``_centers`` array."""

    def build_distance_sql(center_index: int) -> str:
        terms = []
        for axis, name in enumerate(columns):
            diff = f"{name} - get(_centers, {center_index * len(columns) + axis})"
            terms.append(
                f"pow({diff}, 2)"
                if scales is None
                else f"pow(({diff}) / {scales[center_index, axis]}D, 2)"
            )
        return " + ".join(terms)

    distance_columns = [
        f"_distance_{center_index}" for center_index in range(max_centers)
    ]
    when_clauses = " ".join(
        f"WHEN {name} THEN {center_index}"
        for center_index, name in enumerate(distance_columns)
    )
    return (
        points.selectExpr(
            "*",
            *(
                f"{build_distance_sql(center_index)} AS {name}"
                for center_index, name in enumerate(distance_columns)
            ),
        )
        .selectExpr(
            "*", f"least({', '.join(distance_columns)}, NULL) AS squared_distance"
        )
        .selectExpr("*", f"CASE squared_distance {when_clauses} END AS cluster")
    )
