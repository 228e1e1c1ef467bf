"""Test that floating-point error does not create spurious signal from mathematically equal values."""

import itertools
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df
from riskloom.functions.money import money_sum
from riskloom.operators.customers import (
    attach_customer_stats,
    customer_features,
    customer_stats,
    rfm_measures,
)
from riskloom.operators.labels import build_training_table
from riskloom.operators.logistic import fit_logistic
from riskloom.operators.metrics import estimate_aucs, compare_models
from riskloom.operators.moments import fit_scalings
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.profiling import compute_correlations
from riskloom.operators.segments import standardize_measures
from riskloom.operators.tuning import grid_search
from riskloom.plans import inputs
from tests.comparing import assert_rows_equal

LABELED_TRANSACTION_SCHEMA = "transaction_id string, customer_id string, amount double, transaction_time string, is_high_risk int"


def make_transactions_df(spark, amounts_by_customer):
    rows = [
        ("t", f"c{i}", amount, "2024-01-01 00:00:00", i % 2)
        for i, amounts in enumerate(amounts_by_customer)
        for amount in amounts
    ]
    return create_local_df(spark, rows, LABELED_TRANSACTION_SCHEMA)


def test_identical_amounts_produce_constant_average(spark):
    transactions_df = make_transactions_df(
        spark, ([9.99] * (1 + i % 37) for i in range(500))
    )
    stats_df = customer_stats(transactions_df)
    customers_df = build_training_table(transactions_df).rows
    preprocessor = Preprocessor.fit([transactions_df, stats_df], ["average_amount"], [])
    assert preprocessor.rules[0].scale == 1
    assert preprocessor.matrix(
        attach_customer_stats(transactions_df, stats_df)
    ).distinct().collect() == [(0.0,)]

    term = fit_logistic(customers_df).terms[2]
    assert (term.feature, term.scaling.scale, term.weight) == ("average_amount", 1, 0)
    correlations_df = compute_correlations(
        customers_df, ["average_amount", "total_amount"]
    )
    assert_rows_equal(
        correlations_df.dropna().select("column_a", "column_b"),
        [("total_amount", "total_amount")],
    )


@pytest.mark.parametrize(
    "amounts",
    [
        (0.1, 0.2, 0.3, 1234.56, -77.7),
        (1000.01, 1000.02, 1000.02, 1000.04),
        (1 / 3, math.pi, -1e5 / 7, 0.1),
    ],
)
def test_results_are_independent_of_transaction_order(spark, awkward_dir, amounts):
    transactions_df = make_transactions_df(spark, itertools.permutations(amounts))
    assert standardize_measures(rfm_measures(transactions_df)).select(
        "monetary_z"
    ).distinct().collect() == [(0.0,)]
    customers_df = build_training_table(transactions_df).rows
    models = inputs.registry(spark, awkward_dir).all_models()
    for metrics_df in (
        compare_models(customers_df, models),
        estimate_aucs(customers_df, models),
    ):
        assert {row.roc_auc for row in metrics_df.collect()} == {0.5}
    assert {
        auc for aucs in grid_search(customers_df).fold_aucs.values() for auc in aucs
    } == {0.5}


def test_money_sum_preserves_precision_and_range(spark):
    rng = random.Random(0)
    cases = [
        [0.1, 0.2],
        [1e300, 1e300],
        [1e-300, 2e-300],
        [0.004] * 3,
        [rng.gauss(0, 1e4) for _ in range(999)],
    ]
    rows = [
        (n, order, amount)
        for n, case in enumerate(cases)
        for order in range(3)
        for amount in case
    ]
    shuffled_df = create_local_df(
        spark, rng.sample(rows, len(rows)), "n int, order int, amount double"
    )
    totals = sorted(
        shuffled_df.groupBy("n", "order")
        .agg(money_sum(F.col("amount")))
        .drop("order")
        .distinct()
        .collect()
    )
    assert [total for _, total in totals] == [
        pytest.approx(math.fsum(case), rel=1e-14, abs=0) for case in cases
    ]
    assert totals[0][1] == 0.3


def test_decimal_amounts_are_summed_as_decimals(spark):
    rows = [
        ("a", Decimal("10000000000000000.01"), ""),
        ("a", Decimal("-10000000000000000.00"), ""),
    ]
    df = create_local_df(
        spark,
        rows,
        "customer_id string, amount decimal(20, 2), transaction_time string",
    )
    assert customer_features(df).first().total_amount == 0.01


def test_column_varying_by_one_ulp_is_treated_as_constant(spark):
    df = create_local_df(spark, [(0.1 + 0.2, 1), (0.3, 2)], "x double, y double")
    assert (
        fit_scalings(df, ["x"])["x"].scale
        == Preprocessor.fit(df, ["x"], []).rules[0].scale
        == 1
    )
    assert (
        compute_correlations(df, ["x", "y"]).filter("column_a = 'x'").dropna().isEmpty()
    )
