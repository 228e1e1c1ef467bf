"""Tests for rank-based proxy labels and when they replace the provided labels."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from riskloom.functions.columns import create_local_df
from riskloom.operators.labels import build_training_table, with_rank_labels
from riskloom.plans import labeling, labeling_sql
from tests.comparing import assert_rows_equal, query_to_pandas

RANKING_SCHEMA = "recency_days bigint, total_amount double"


def test_rank_scores_and_high_risk_threshold(spark):
    customers_df = create_local_df(
        spark, zip([1, 5, 5, 10, 30], [500, 100, 300, 100, -50]), RANKING_SCHEMA
    )
    assert_rows_equal(
        with_rank_labels(customers_df).select("rank_score", "is_high_risk"),
        [(0.12, 0), (0.5, 0), (0.38, 0), (0.68, 0), (0.92, 1)],
    )


def test_tied_customers_are_all_high_risk_unless_recency_is_null(spark):
    customers_df = create_local_df(
        spark, [(4, 0.1 + 0.2), (4, 0.3), (4, 0.3), (None, 0.3)], RANKING_SCHEMA
    )
    assert_rows_equal(
        with_rank_labels(customers_df).select("recency_days", "is_high_risk"),
        [(4, 1)] * 3 + [(None, 0)],
    )


def test_floating_point_error_does_not_break_score_ties(spark):
    ranks = zip(range(1, 301), np.random.default_rng(0).permutation(300) + 1)
    actual_pdf = with_rank_labels(
        create_local_df(spark, ranks, RANKING_SCHEMA)
    ).toPandas()
    exact_scores = [
        Fraction(3 * r + 2 * (300 - int(a)), 1500)
        for r, a in zip(actual_pdf.recency_days, actual_pdf.total_amount)
    ]
    grouped_scores = actual_pdf.groupby(pd.Series(exact_scores)).rank_score
    assert (grouped_scores.size() > 1).any() and (grouped_scores.nunique() == 1).all()


@pytest.mark.parametrize(
    ("positives", "source", "risky"),
    [(5, "given", 5), (4, "rank", 10), (None, "rank", 10)],
)
def test_falls_back_to_proxy_if_labels_missing_or_below_five_percent_positive(
    spark, positives, source, risky
):
    rows = [
        (f"c{n}", n, "2024-01-01 00:00:00", int(n >= 100 - (positives or 0)))
        for n in range(100)
    ]
    df = create_local_df(
        spark,
        rows,
        "customer_id string, amount double, transaction_time string, is_high_risk int",
    )
    training_table = build_training_table(
        df.drop("is_high_risk") if positives is None else df
    )
    assert (training_table.label_source, training_table.given_positives) == (
        source,
        positives or 0,
    )
    assert_rows_equal(
        training_table.rows.groupBy("is_high_risk").count(),
        [(1, risky), (0, 100 - risky)],
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approximate_rank_labels_are_close_to_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_pdf = (
        query_to_pandas(labeling_sql.RANK_RISK_LABELS_SQL, data_dir)
        .set_index("customer_id")
        .sort_index()
    )
    approx_pdf = (
        labeling.approx_rank_risk_labels(spark, data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        approx_pdf.rank_score.astype(float), exact_pdf.rank_score, atol=0.002
    )
    outside_margin = ~(
        (exact_pdf.rank_score - exact_pdf.rank_score.quantile(0.9)).abs() <= 0.01
    )
    assert list(approx_pdf.is_high_risk[outside_margin]) == list(
        exact_pdf.is_high_risk[outside_margin]
    )
    assert (
        approx_pdf.dropna()
        .sort_values("rank_score")
        .is_high_risk.is_monotonic_increasing
    )
