"""Test customer clustering against a reference NumPy implementation of k-means."""

import numpy as np
import pytest

from riskloom.errors import FitError, InvalidInputError
from riskloom.functions.columns import create_local_df
from riskloom.operators.segments import (
    SCALED_MEASURES,
    Segmentation,
    cluster_customers,
    sweep_segment_counts,
)
from riskloom.plans import labeling
from riskloom.plans.shared_sql import RAW_CUSTOMERS
from riskloom.schema import RFM_MEASURES
from tests import brute_force
from tests.comparing import assert_rows_equal, query_to_pandas


def customers(spark, points):
    rows = [(f"c{i:05}", *point) for i, point in enumerate(points)]
    return create_local_df(
        spark,
        rows,
        "customer_id string, recency double, frequency double, monetary double",
    )


def load_customer_points(data_dir) -> np.ndarray:
    customers_pdf = query_to_pandas(
        f"FROM {RAW_CUSTOMERS} WHERE recency IS NOT NULL", data_dir
    ).sort_values("customer_id")
    return customers_pdf[list(RFM_MEASURES)].to_numpy(float)


def assert_good_segments(segments_df, measures: np.ndarray) -> None:
    actual = segments_df.toPandas().sort_values("customer_id")
    points = brute_force.standardize(measures)
    assignments = actual.segment_id.to_numpy()
    centers = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(3)]
    )
    distances = brute_force.squared_distances(points, centers)
    assert list(centers[:, 2]) == sorted(centers[:, 2])
    assert list(actual.is_high_risk) == list(assignments == 0)
    np.testing.assert_allclose(
        actual.squared_distance,
        distances[np.arange(len(points)), assignments],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert actual.squared_distance.sum() <= 1.02 * brute_force.best_inertia(points, 3)


def test_lowest_spending_cluster_is_labeled_high_risk(spark):
    centers = [(5, 2, 9000), (300, 2, 100), (5, 90, -400)]
    points = [(r + n % 3, f, m + n) for r, f, m in centers for n in range(10)] + [
        (None, 1, -1e9)
    ]
    labels_df = (
        cluster_customers(customers(spark, points))
        .orderBy("customer_id")
        .select("segment_id", "is_high_risk")
    )
    assert labels_df.collect() == [(2, 0)] * 10 + [(1, 0)] * 10 + [(0, 1)] * 10 + [
        (None, None)
    ]


@pytest.mark.parametrize(
    "points", [[], [(1, 1, 1), (2, 2, 2)], [(1, 1, 1), (2, 2, 2)] * 5]
)
def test_too_few_distinct_customers_raises_fit_error(spark, points):
    with pytest.raises(FitError, match="at least 3 customers"):
        cluster_customers(customers(spark, points))


def test_near_duplicate_points_leave_no_empty_segments(spark):
    points = [(1, 1, 0.01), (1, 1, 0.02), (1, 1, 0.02), (9, 9, 1e9)]
    segments_df = cluster_customers(customers(spark, points)).orderBy("customer_id")
    assert [row.segment_id for row in segments_df.collect()] == [0, 1, 1, 2]
    assert_rows_equal(
        sweep_segment_counts(customers(spark, points)).groupBy("k").sum("customers"),
        [(2, 4), (3, 4)],
    )


def test_clustering_is_independent_of_partitioning(spark):
    points = np.random.default_rng(5).gamma([1, 2, 0.5], size=(3000, 3))
    segments_df = cluster_customers(customers(spark, points))
    assert_good_segments(segments_df, points)
    assert_rows_equal(
        cluster_customers(customers(spark, points).repartition(7)),
        segments_df.collect(),
    )


def test_clustering_handles_extreme_outlier(spark):
    points = np.random.default_rng(6).gamma([1, 2, 0.5], size=(3000, 3))
    points[0] = 1e7
    assert_good_segments(cluster_customers(customers(spark, points)), points)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_kmeans_segment_quality_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_good_segments(
        labeling.kmeans_segments(spark, data_dir), load_customer_points(data_dir)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sweep_over_segment_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = brute_force.standardize(load_customer_points(data_dir))
    sweep = (
        labeling.segment_count_sweep(spark, data_dir)
        .toPandas()
        .sort_values("segment_id")
    )
    assert set(sweep.k) == set(range(2, 9))
    for k, segments in sweep.groupby("k"):
        centers = segments[list(SCALED_MEASURES)].to_numpy()
        distances = brute_force.squared_distances(points, centers)
        assignments = distances.argmin(axis=1)
        assert segments.monetary_z.is_monotonic_increasing
        assert list(segments.customers) == list(np.bincount(assignments))
        np.testing.assert_allclose(
            segments.inertia, np.bincount(assignments, distances.min(axis=1)), atol=1e-9
        )
        np.testing.assert_allclose(
            centers,
            [points[assignments == i].mean(axis=0) for i in range(k)],
            atol=0.01,
        )
        assert segments.inertia.sum() <= 1.1 * brute_force.best_inertia(points, k)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_segment_refinement_matches_lloyd_kmeans(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    saved_centers = query_to_pandas(
        "FROM segment_centers ORDER BY segment_id", data_dir
    )
    initial_centers, scales = (
        saved_centers[[f"{name}_{suffix}" for name in RFM_MEASURES]].to_numpy()
        for suffix in ("center", "scale")
    )
    points = load_customer_points(data_dir)
    centers, iterations = brute_force.run_lloyd_kmeans(
        points, initial_centers, scales, tolerance=1e-4
    )
    sizes = np.bincount(
        brute_force.squared_distances(points, centers, scales).argmin(axis=1),
        minlength=len(initial_centers),
    )
    assert_rows_equal(
        labeling.refine_saved_segments(spark, data_dir),
        [
            (i, *center, size, iterations)
            for i, center, size in zip(
                saved_centers.segment_id, centers, sizes.tolist()
            )
        ],
    )


def test_segmentation_rejects_empty_centers_table(spark, sample_dir):
    with pytest.raises(InvalidInputError, match="centers"):
        Segmentation.from_table(
            spark.read.parquet(f"{sample_dir}/segment_centers.parquet").limit(0)
        )
