"""Test quantiles, ranks and bins against NumPy and pandas, using the large-table code paths."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df
from riskloom.operators.binning import QuantileBins, with_quantile_bins
from riskloom.operators.quantiles import (
    compute_exact_quantiles,
    compute_order_statistics,
    build_quantile_table,
)
from riskloom.operators.ranking import with_percentile_ranks, with_group_positions
from riskloom.operators.series import ROW_WEIGHT
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")

QUANTILE_LEVELS = [0, 0.1, 0.25, 0.5, 0.7, 0.9, 1]
RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "long_tail": RNG.lognormal(5, 4, 900) * RNG.choice([-1, 1], 900),
    "one_hot_value": np.where(
        RNG.random(900) < 0.4, 500.0, RNG.normal(500, 2, 900).round(2)
    ),
    "narrow_and_far_out": 1e9 + RNG.random(900) ** 8,
    "constant": np.full(900, 0.1),
}


def numbers(spark, values):
    return create_local_df(spark, zip(values), "x double").repartition(3)


def test_exact_quantiles_match_numpy_across_distributions(spark):
    df = create_local_df(
        spark,
        zip(*DISTRIBUTIONS.values()),
        ", ".join(f"{name} double" for name in DISTRIBUTIONS),
    )
    stats = compute_exact_quantiles(df, list(DISTRIBUTIONS), QUANTILE_LEVELS)
    for name, values in DISTRIBUTIONS.items():
        assert list(map(stats[name].quantile, QUANTILE_LEVELS)) == pytest.approx(
            np.quantile(values, QUANTILE_LEVELS), rel=1e-12
        )


@given(st.lists(st.floats(), min_size=40))
def test_order_statistics_match_sorted_finite_values(spark, values):
    stats = compute_order_statistics(
        numbers(spark, [1.0, None, *values]), ["x"], range
    )["x"]
    assert [stats.at[position] for position in range(stats.count)] == sorted(
        filter(math.isfinite, [1.0, *values])
    )


def test_row_weights_are_equivalent_to_repeated_rows(spark):
    values = DISTRIBUTIONS["one_hot_value"][:60]
    weights = RNG.integers(1, 40, 60)
    df = create_local_df(spark, zip(values, weights), f"x double, {ROW_WEIGHT} bigint")
    stats = compute_exact_quantiles(df, ["x"], QUANTILE_LEVELS)["x"]
    assert list(map(stats.quantile, QUANTILE_LEVELS)) == pytest.approx(
        np.quantile(np.repeat(values, weights), QUANTILE_LEVELS)
    )


def test_quantile_at_integer_position_has_no_rounding_error(spark):
    stats = compute_exact_quantiles(numbers(spark, np.arange(91.0)), ["x"], [0.7])["x"]
    assert stats.quantile(0.7) == stats.first_reaching(0.7) == 63


@pytest.mark.parametrize("shape", ["one_hot_value", "narrow_and_far_out"])
def test_order_statistics_are_within_rank_error(spark, shape):
    values = np.sort(DISTRIBUTIONS[shape])
    stats = compute_order_statistics(
        numbers(spark, values), ["x"], lambda _: [90, 450, 800], rank_error=0.05
    )
    assert all(
        values[position - 45] <= value <= values[position + 45]
        for position, value in stats["x"].at.items()
    )


def test_grouped_quantiles_with_skewed_group_sizes(spark):
    pdf = pd.DataFrame(
        {
            "g": [f"g{i % 150}" if i % 3 else "hot" for i in range(900)],
            "x": DISTRIBUTIONS["one_hot_value"],
        }
    )
    rows = pdf.assign(weight=1).itertuples(index=False)
    df = create_local_df(spark, rows, "series string, value double, weight int")
    expected = pdf.groupby("g").x.quantile([0.25, 0.9]).unstack()
    assert_rows_equal(
        build_quantile_table(df, {"q1": 0.25, "p90": 0.9}, len(expected)),
        expected.itertuples(),
    )


def test_group_keys_differing_after_nul_character_are_distinct(spark):
    rows = [("a\0b", 1, 1), ("a\0b", 2, 1), ("a\0c", 9, 1)]
    df = create_local_df(spark, rows, "series string, value double, weight int")
    assert_rows_equal(
        build_quantile_table(df, {"median": 0.5}, 2), [("a\0b", 1.5), ("a\0c", 9.0)]
    )


def test_percentile_ranks_average_ties_and_skip_missing_values(spark):
    ranked_df = with_percentile_ranks(
        numbers(spark, [10, 20, 20, 30, None, math.inf]), {"x": "rank"}
    )
    assert_rows_equal(
        ranked_df.select("rank"),
        [(0.25,), (0.625,), (0.625,), (1.0,), (None,), (None,)],
    )


def test_percentile_ranks_match_pandas_with_many_ties(spark):
    values = pd.Series([*DISTRIBUTIONS["one_hot_value"], 0.0, -0.0])
    assert_rows_equal(
        with_percentile_ranks(numbers(spark, values), {"x": "rank"}),
        zip(values, values.rank(pct=True)),
    )


@given(st.sets(st.text(), min_size=60))
def test_group_positions_follow_code_point_order(spark, texts):
    rows = [(len(text) % 2, text) for text in texts]
    groups = [
        sorted(text for group, text in rows if group == group_key)
        for group_key in (0, 1)
    ]
    expected = [
        (group, text, groups[group].index(text), len(groups[group]))
        for group, text in rows
    ]
    assert_rows_equal(
        with_group_positions(
            create_local_df(spark, rows, "g int, text string"), ["g"], ["text"]
        ),
        expected,
    )


def test_skewed_group_is_numbered_across_partitions_without_join(spark, capsys):
    positions_df = with_group_positions(
        spark.range(40_000).selectExpr("id div 39990 AS g", "-id AS key"),
        ["g"],
        ["key"],
    )
    partition_counts_df = positions_df.groupBy(F.spark_partition_id()).agg(
        F.count("place").alias("rows")
    )
    assert partition_counts_df.agg(F.max("rows")).first()[0] < 16_000
    assert positions_df.where(
        "g = 0 AND (place != 39989 + key OR group_size != 39990)"
    ).isEmpty()
    positions_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_duplicate_bin_edges_are_merged(spark):
    df = numbers(spark, [1, 1, 1, 1, 1, 1, 2, 3, 4, 5])
    assert list(map(float, QuantileBins.fit(df, ["x"]).edges["x"])) == [1, 1.4, 3.2, 5]
    assert_rows_equal(
        with_quantile_bins(df, ["x"]).groupBy("x_bin").count(), [(1, 6), (2, 2), (3, 2)]
    )


@pytest.mark.parametrize("shape", ["long_tail", "one_hot_value"])
def test_quantile_bins_match_pandas_qcut(spark, shape):
    values = DISTRIBUTIONS[shape].round(6)
    expected = pd.qcut(values, 5, labels=False, duplicates="drop") + 1
    assert_rows_equal(
        with_quantile_bins(numbers(spark, values), ["x"]),
        zip(values, expected.tolist()),
    )


def test_values_equal_after_rounding_share_a_bin(spark):
    values = [-9.0, -0.305, -0.31, -0.304, 0.3, 0.1 + 0.2, 0.3049, 0.305, 7.0, 8.0, 9.0]
    expected = (
        pd.qcut(
            [-9, -0.31, -0.31, -0.3, 0.3, 0.3, 0.3, 0.31, 7, 8, 9],
            5,
            labels=False,
            duplicates="drop",
        )
        + 1
    )
    assert_rows_equal(
        with_quantile_bins(numbers(spark, values), ["x"], decimals=2),
        zip(values, expected.tolist()),
    )
