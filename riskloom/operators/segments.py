"""Customer segmentation by recency, frequency and monetary value (RFM), and the derived risk label.

Transactions have no default labels, so the lowest-spending segment is used as a proxy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import FitError, InvalidInputError
from riskloom.functions.columns import nested_literal, create_local_df
from riskloom.functions.numbers import to_indicator
from riskloom.operators import lloyd
from riskloom.operators.kmeans import SEED, NUM_STARTS, fit_kmeans
from riskloom.operators.moments import fit_scalings, standardize
from riskloom.schema import CUSTOMER_KEY, RFM_MEASURES, TARGET
from riskloom.storage.scratch import cached

NUM_SEGMENTS = 3
SCALED_MEASURES = tuple(f"{name}_z" for name in RFM_MEASURES)

_MONETARY_INDEX = RFM_MEASURES.index("monetary")
_TABLE_SCHEMA = ", ".join(
    [
        "segment_id bigint",
        *(
            f"{name}_{suffix} double"
            for suffix in ("center", "scale")
            for name in RFM_MEASURES
        ),
    ]
)


def standardize_measures(customers: DataFrame) -> DataFrame:
    """Add the RFM measures standardized over customers with a non-null recency."""
    return standardize(
        customers,
        fit_scalings(_select_valid_points(customers, RFM_MEASURES), RFM_MEASURES),
        F.isnotnull("recency"),
    )


def cluster_customers(
    customers: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Add a k-means ``segment_id``, the ``squared_distance`` to the segment mean, and the risk label.

    Segments are numbered by ascending mean monetary value, and segment 0 is labeled high risk.
    Customers with a null recency are excluded from the fit and get nulls.
    """
    scaled_df = standardize_measures(customers)
    clustering = _fit_segments(scaled_df, num_segments, num_starts, seed)
    cluster_mean = F.get(
        nested_literal(clustering.means.tolist(), "array<array<double>>"), "cluster"
    )
    squared_distance = sum(
        F.pow(F.col(name) - cluster_mean[axis], 2)
        for axis, name in enumerate(SCALED_MEASURES)
    )
    return lloyd.with_nearest_center(
        scaled_df, SCALED_MEASURES, clustering.centers
    ).select(
        *customers.columns,
        F.col("cluster").alias("segment_id"),
        squared_distance.alias("squared_distance"),
        to_indicator(F.col("cluster") == 0).alias(TARGET),
    )


def sweep_segment_counts(
    customers: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means for each ``k`` and return every segment's center, size and inertia."""
    with cached(
        _select_valid_points(
            standardize_measures(customers), [CUSTOMER_KEY, *SCALED_MEASURES]
        )
    ) as points:
        clusterings = fit_kmeans(
            points, SCALED_MEASURES, CUSTOMER_KEY, k_values, num_starts, seed=seed
        )
    rows = []
    for k, clustering in clusterings.items():
        clustering = clustering.reordered(
            np.argsort(clustering.centers[:, _MONETARY_INDEX], kind="stable")
        )
        rows += [
            (k, i, *clustering.centers[i], clustering.sizes[i], clustering.inertia[i])
            for i in range(k)
        ]
    center_fields = ", ".join(f"{name} double" for name in SCALED_MEASURES)
    schema = f"k int, segment_id int, {center_fields}, customers bigint, inertia double"
    return create_local_df(customers.sparkSession, rows, schema)


@dataclass(frozen=True)
class Segmentation:
    """Persisted segment centers in original units, ordered by id, with per-segment scales."""

    ids: list[int]
    centers: np.ndarray
    scales: np.ndarray

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        num_segments: int = NUM_SEGMENTS,
        num_starts: int = NUM_STARTS,
        seed: int = SEED,
    ) -> "Segmentation":
        """Fit the same centers as :func:`cluster_customers`, in a form that can be persisted and reused."""
        scalings = fit_scalings(
            _select_valid_points(customers, RFM_MEASURES), RFM_MEASURES
        )
        clustering = _fit_segments(
            standardize(customers, scalings), num_segments, num_starts, seed
        )
        means, scales = np.array(
            [(scaling.mean, scaling.scale) for scaling in scalings.values()]
        ).T
        return cls(
            list(range(num_segments)),
            means + clustering.centers * scales,
            np.tile(scales, (num_segments, 1)),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Segmentation":
        """Load a segmentation from ``segment_id`` and each measure's ``_center`` and ``_scale`` columns."""
        rows = table.orderBy("segment_id").collect()
        if not rows:
            raise InvalidInputError(
                "a segmentation needs centers, but the table is empty"
            )
        centers, scales = (
            np.array(
                [[row[f"{name}_{suffix}"] for name in RFM_MEASURES] for row in rows],
                dtype=float,
            )
            for suffix in ("center", "scale")
        )
        return cls([row.segment_id for row in rows], centers, scales)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to the table format that :meth:`from_table` reads."""
        rows = [
            (i, *center, *scale)
            for i, center, scale in zip(self.ids, self.centers, self.scales)
        ]
        return create_local_df(spark, rows, _TABLE_SCHEMA)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest center's ``segment_id`` and ``squared_distance``, breaking ties by lowest id."""
        assigned_df = lloyd.with_nearest_center(
            customers, RFM_MEASURES, self.centers, self.scales
        )
        segment_id = F.get(nested_literal(self.ids, "array<bigint>"), "cluster").alias(
            "segment_id"
        )
        return assigned_df.select(*customers.columns, segment_id, "squared_distance")

    def profiles(self, customers: DataFrame) -> DataFrame:
        """Return each segment's size, mean RFM measures and high-risk flag."""
        clustering = self._members(
            _select_valid_points(customers, RFM_MEASURES), self.centers
        )
        high_risk_id = self._risky_id(clustering)
        rows = [
            (
                segment_id,
                size,
                *(mean if size else [None] * len(RFM_MEASURES)),
                int(segment_id == high_risk_id),
            )
            for segment_id, size, mean in zip(
                self.ids, clustering.sizes, clustering.means
            )
        ]
        mean_fields = ", ".join(f"mean_{name} double" for name in RFM_MEASURES)
        schema = f"segment_id bigint, customers bigint, {mean_fields}, {TARGET} int"
        return create_local_df(customers.sparkSession, rows, schema)

    def label(self, customers: DataFrame) -> DataFrame:
        """Add ``segment_id`` and label the segment with the lowest current mean spend as high risk."""
        high_risk_id = self._risky_id(
            self._members(_select_valid_points(customers, RFM_MEASURES), self.centers)
        )
        assigned_df = self.assign(customers).drop("squared_distance")
        return assigned_df.withColumn(
            TARGET, to_indicator(F.col("segment_id") == F.lit(high_risk_id))
        )

    def refine(
        self,
        customers: DataFrame,
        tolerance: float = 1e-4,
        max_iterations: int = lloyd.MAX_ITERATIONS,
    ) -> DataFrame:
        """Warm-start k-means from the current centers, keeping ids and scales so segments stay comparable.

        The result can be persisted as the new segmentation. It also includes each segment's size
        as ``customers`` and the iteration count as ``rounds``.
        """

        def has_converged(result: lloyd.Clustering) -> bool:
            return np.square(result.moves / self.scales).sum() <= tolerance

        with cached(_select_valid_points(customers, RFM_MEASURES)) as points:
            [clustering], iterations = lloyd.run_lloyd(
                points,
                RFM_MEASURES,
                [self.centers],
                has_converged,
                max_iterations,
                self.scales,
            )
            sizes = self._members(points, clustering.means).sizes
        rows = [
            (segment_id, *center, *scale, size, iterations)
            for segment_id, center, scale, size in zip(
                self.ids, clustering.means, self.scales, sizes
            )
        ]
        return create_local_df(
            customers.sparkSession,
            rows,
            f"{_TABLE_SCHEMA}, customers bigint, rounds int",
        )

    def _members(self, points: DataFrame, centers: np.ndarray) -> lloyd.Clustering:
        return lloyd.compute_clusterings(points, RFM_MEASURES, [centers], self.scales)[
            0
        ]

    def _risky_id(self, clustering: lloyd.Clustering) -> int | None:
        non_empty = np.flatnonzero(clustering.sizes)
        return (
            self.ids[non_empty[clustering.means[non_empty, _MONETARY_INDEX].argmin()]]
            if len(non_empty)
            else None
        )


def _fit_segments(
    scaled_df: DataFrame, num_segments: int, num_starts: int, seed: int
) -> lloyd.Clustering:
    """Return the best clustering of the standardized measures, ordered by ascending mean spend."""
    with cached(
        _select_valid_points(scaled_df, [CUSTOMER_KEY, *SCALED_MEASURES])
    ) as points:
        clustering = fit_kmeans(
            points, SCALED_MEASURES, CUSTOMER_KEY, [num_segments], num_starts, seed=seed
        ).get(num_segments)
    if clustering is None:
        raise FitError(
            f"{num_segments} segments need at least {num_segments} customers that have a readable time"
            " and differ in recency, frequency or monetary value"
        )
    return clustering.reordered(
        np.argsort(clustering.means[:, _MONETARY_INDEX], kind="stable")
    )


def _select_valid_points(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    return customers.filter(F.isnotnull("recency")).select(*columns)
