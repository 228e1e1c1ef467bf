"""Tests for time features and customer aggregates, using datasets small enough to verify by hand."""

import datetime
import math

import pytest

from riskloom.errors import InvalidInputError
from riskloom.functions.columns import create_local_df
from riskloom.operators import customers
from riskloom.operators.timeline import build_monthly_snapshots, with_time_features
from tests.comparing import assert_rows_equal

TIMESTAMPED_SCHEMA = "customer_id string, amount double, transaction_start_time string"
ROWS = [
    ("a", 40, "2024-05-10 08:00:00"),
    ("a", 100, "2024-05-11 13:00:00"),
    ("b", 7, "2024-05-08 14:00:00"),
]
FEATURE_ROWS = [("a", 2, 140.0, 70.0, math.sqrt(1800), 1), ("b", 1, 7.0, 7.0, 0.0, 3)]


def test_extracts_time_features(spark):
    df = create_local_df(
        spark, [["2024-07-19 21:05:00"], ["soon"]], "transaction_start_time string"
    )
    assert_rows_equal(
        with_time_features(df),
        [(datetime.datetime(2024, 7, 19, 21, 5), 21, 19, 7, 2024), (None,) * 5],
    )


@pytest.mark.parametrize("time_column", ["transaction_start_time", "transaction_time"])
@pytest.mark.parametrize("money_type", ["bigint", "decimal(21,2)"])
def test_features_support_either_time_column_and_amount_type(
    spark, time_column, money_type
):
    df = create_local_df(
        spark, ROWS, f"customer_id string, amount {money_type}, {time_column} string"
    )
    assert_rows_equal(customers.customer_features(df), FEATURE_ROWS)


def test_features_require_time_column_even_for_empty_input(spark):
    with pytest.raises(
        InvalidInputError, match="transaction_start_time or transaction_time"
    ):
        customers.customer_features(
            create_local_df(spark, [], "customer_id string, amount double")
        )


def test_features_handle_missing_values_and_null_customer_ids(spark):
    rows = [
        ("no amount", math.nan, "2024-05-01 00:00:00"),
        ("no time", 5, None),
        (None, 9, "2024-05-04 00:00:00"),
    ]
    assert_rows_equal(
        customers.customer_features(create_local_df(spark, rows, TIMESTAMPED_SCHEMA)),
        [("no amount", 0, 0.0, None, 0.0, 4), ("no time", 1, 5.0, 5.0, 0.0, None)],
    )


def test_attach_customer_stats_preserves_rows_and_needs_no_time_column(spark):
    df = create_local_df(
        spark, [("a", 40), ("a", 100), (None, 3)], "customer_id string, amount bigint"
    )
    stats = (140.0, 70.0, 2, math.sqrt(1800))
    assert_rows_equal(
        customers.attach_customer_stats(df),
        [("a", 40, *stats), ("a", 100, *stats), (None, 3, *[None] * 4)],
    )


def test_identical_amounts_have_zero_stddev_across_partitions(spark):
    df = create_local_df(
        spark, [("a", 0.1, None)] * 23, TIMESTAMPED_SCHEMA
    ).repartition(7)
    assert customers.customer_features(df).first().std_amount == 0.0


def test_merged_stddev_is_numerically_stable_for_large_amounts(spark):
    left_df, right_df = (
        customers.mergeable_summary(
            create_local_df(
                spark,
                [("a", 1e12 + offset, None) for offset in batch],
                TIMESTAMPED_SCHEMA,
            )
        )
        for batch in ([0.25, 0.5], [0.75, 1.0, 1.25])
    )
    merged_df = customers.with_amount_stats(
        customers.merge_summaries(left_df, right_df)
    )
    assert merged_df.first().std_amount == pytest.approx(math.sqrt(0.15625))


def test_snapshots_are_point_in_time_and_skip_empty_months(spark):
    extra_rows = [
        (None, 1, "2024-08-11 13:00:00"),
        ("b", 9, "2024-09-10 13:00:00"),
        ("a", 1e6, "never"),
    ]
    may, august, september = (datetime.date(2024, month, 1) for month in (5, 8, 9))
    customer_a, customer_b = (row[:-1] for row in FEATURE_ROWS)
    assert_rows_equal(
        build_monthly_snapshots(
            create_local_df(spark, ROWS + extra_rows, TIMESTAMPED_SCHEMA)
        ),
        [
            *((may, *row) for row in FEATURE_ROWS),
            (august, *customer_a, 93),
            (august, *customer_b, 95),
            (september, *customer_a, 123),
            (september, "b", 2, 16.0, 8.0, math.sqrt(2), 1),
        ],
    )


def test_customer_summary_prunes_unused_columns(spark, sample_dir, capsys):
    summary_df = customers.summarize_customers(
        spark.read.parquet(f"{sample_dir}/raw_transactions.parquet")
    )
    summary_df.select("customer_id", "total_amount").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<customer_id:string,amount:double>" in plan
        and "partial_sum" in plan
    )
