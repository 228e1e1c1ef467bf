"""Test profiling on small tables and the error bounds of approximate statistics."""

import numpy as np
import pytest

from riskloom.functions.columns import create_local_df
from riskloom.operators.distributions import compute_density_curves, histograms
from riskloom.operators.outliers import Box
from riskloom.operators.profiling import compute_correlations
from riskloom.plans import exploration, exploration_sql
from tests.comparing import assert_rows_equal, query_to_pandas


def numbers(spark, values):
    return create_local_df(spark, zip(values), "x double")


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark):
    assert_rows_equal(
        histograms(numbers(spark, [1, 2, 3, 10, None]), ["x"], bins=3),
        [("x", 1, 1.0, 4.0, 3), ("x", 2, 4.0, 7.0, 0), ("x", 3, 7.0, 10.0, 1)],
    )


def test_histogram_bins_include_lower_edge(spark):
    histogram_df = histograms(
        numbers(spark, [step / 100 for step in range(0, 351, 7)]), ["x"]
    )
    assert [row.row_count for row in histogram_df.orderBy("bin_no").collect()] == [
        1
    ] * 49 + [2]


@pytest.mark.parametrize("value", [4.0, 0.1, 1e300])
def test_constant_column_has_histogram_but_no_density(spark, value):
    df = numbers(spark, [value] * 3)
    bins = histograms(df, ["x"], bins=2).orderBy("bin_no").collect()
    assert [(row.lower_edge, row.row_count) for row in bins] == [
        (value - 0.5, 0),
        (value, 3),
    ]
    assert compute_density_curves(df, ["x"]).isEmpty()


@pytest.mark.parametrize("far_out", [[], [-4e4, 9e5]])
def test_density_is_exact_in_tails_and_approximation_is_within_tolerance(
    spark, far_out
):
    values = np.concatenate([np.random.default_rng(2).lognormal(3, 1, 20_000), far_out])
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    scaled_offsets = (
        np.linspace(values.min(), values.max(), 200)[:, None] - values
    ) / bandwidth
    expected = np.exp(-(scaled_offsets**2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    exact, approximate = (
        compute_density_curves(numbers(spark, values), ["x"], approximate=use_approx)
        .orderBy("point_no")
        .toPandas()
        .density
        for use_approx in (False, True)
    )
    np.testing.assert_allclose(
        exact, np.where(expected < 1e-30, 0, expected), rtol=1e-9
    )
    np.testing.assert_allclose(
        approximate, expected, rtol=0, atol=0.01 * expected.max()
    )


def test_correlations_use_pairwise_complete_rows(spark):
    df = create_local_df(
        spark,
        [(1, 2, 0.1), (2, 4, 0.1), (3, 7, 0.1), (None, 1, 9)],
        "a int, b int, c double",
    )
    actual = {
        (row[0], row[1]): row[2:]
        for row in compute_correlations(df.repartition(3), ["a", "b", "c"]).collect()
    }
    assert (
        actual["a", "b"] == actual["b", "a"] == (3, pytest.approx(0.993399, abs=1e-6))
    )
    assert actual["a", "c"] == (3, None) and actual["c", "c"] == (4, 1.0)


def test_whiskers_end_at_observations_and_fences_are_inclusive(spark):
    df = numbers(spark, [1, 2, 3, 4, 100])
    box = Box.fit(df, "x")
    assert_rows_equal(
        box.statistics(df), [(5, 2.0, 3.0, 4.0, -1.0, 7.0, 1.0, 4.0, 0, 1)]
    )
    edge_cases_df = numbers(spark, [-1.5, -1, 7, 7.5, np.inf, np.nan, None])
    assert_rows_equal(box.outliers(edge_cases_df), [(-1.5, "low"), (7.5, "high")])


def test_outlier_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    exploration.amount_outliers(spark, sample_dir).explain("formatted")
    assert "PushedFilters: [Or(LessThan(amount" in capsys.readouterr().out


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approximate_percentiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = (
        exploration.approx_amount_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("level_pct")
    )
    for name in ("amount", "txn_value"):
        values = query_to_pandas(
            f"SELECT {name} FROM raw_transactions WHERE isfinite({name}) ORDER BY 1",
            data_dir,
        )[name]
        column_estimates = estimates[estimates.column_name == name]
        target_ranks = column_estimates.level_pct / 100 * len(values)
        assert list(column_estimates.level_pct) == list(range(1, 100)) and set(
            column_estimates.value_count
        ) == {len(values)}
        assert column_estimates.estimate.is_monotonic_increasing
        assert (
            values.searchsorted(column_estimates.estimate, "left")
            <= target_ranks + 0.001 * len(values) + 1
        ).all()
        assert (
            values.searchsorted(column_estimates.estimate, "right")
            >= target_ranks - 0.001 * len(values) - 1
        ).all()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_distinct_estimates_are_within_tolerance_and_varies_flag_is_exact(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = query_to_pandas(exploration_sql.VARYING_COLUMNS_SQL, data_dir).set_index(
        "column_name"
    )
    present_counts = (
        query_to_pandas(exploration_sql.TABLE_OVERVIEW_SQL, data_dir)
        .set_index("column_name")
        .present_count
    )
    rows = exploration.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for name, present_count, estimate, varies in rows:
        assert (present_count, varies) == (present_counts[name], exact.varies[name])
        assert estimate == pytest.approx(exact.distinct_count[name], rel=0.05)


def test_approximate_amount_density_is_within_tolerance(spark, medium_dir):
    exact = query_to_pandas(exploration_sql.AMOUNT_DENSITY_SQL, medium_dir)
    merged = (
        exploration.approx_amount_density(spark, medium_dir)
        .toPandas()
        .merge(exact, on=["column_name", "point_no"])
    )
    peaks = merged.groupby("column_name").density_y.transform("max")
    assert (
        len(merged) == 400
        and ((merged.density_x - merged.density_y).abs() <= 0.01 * peaks).all()
    )
