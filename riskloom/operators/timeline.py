"""Transaction time features and month-end customer snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import nested_literal
from riskloom.functions.money import money_sum
from riskloom.functions.times import extract_time_parts, transaction_time
from riskloom.operators.customers import (
    MERGEABLE_COLUMNS,
    between_group_sum_of_squares,
    summarize_customers,
    with_amount_stats,
    with_recency,
)
from riskloom.schema import CUSTOMER_KEY, FEATURES
from riskloom.storage.scratch import materialize


def with_time_features(
    transactions: DataFrame, parsed_as: str = "transaction_start_time"
) -> DataFrame:
    """Parse the transaction timestamp into ``parsed_as`` and add its hour, day, month and year."""
    parsed_df = transactions.withColumn(parsed_as, transaction_time(transactions))
    return parsed_df.withColumns(extract_time_parts(F.col(parsed_as)))


def build_monthly_snapshots(transactions: DataFrame) -> DataFrame:
    """Compute each customer's features as of the end of every month that has transactions.

    Snapshots are point-in-time correct, so they can be used for backtesting. Customers appear
    from their first active month onward. Transactions without a valid timestamp are excluded.
    """
    parsed_df = transactions.select(
        CUSTOMER_KEY, "amount", transaction_time(transactions).alias("transaction_time")
    )
    month = F.trunc(F.col("transaction_time").cast("date"), "month")
    monthly_stats = materialize(
        summarize_customers(parsed_df.withColumn("month", month), by=["month"]).select(
            CUSTOMER_KEY, "month", *MERGEABLE_COLUMNS
        )
    ).filter(F.isnotnull("month"))
    # Safe to collect: one row per calendar month, regardless of transaction volume.
    calendar = sorted(
        monthly_stats.groupBy(F.col("month").cast("string").alias("snapshot_month"))
        .agg(F.max("last_transaction").cast("string").alias("latest"))
        .collect()
    )
    months = nested_literal(
        [row.snapshot_month for row in calendar], "array<string>"
    ).cast("array<date>")
    latest_timestamps = nested_literal(
        [row.latest for row in calendar], "array<string>"
    ).cast("array<timestamp_ntz>")

    indexed_stats = monthly_stats.filter(F.isnotnull(CUSTOMER_KEY)).withColumn(
        "month_no", F.array_position(months, F.col("month")).cast("int") - 1
    )
    snapshots = with_amount_stats(
        _accumulate_monthly_stats(indexed_stats, len(calendar))
    ).withColumn(
        "snapshot_no", F.explode(F.sequence("month_no", F.col("next_month_no") - 1))
    )
    return with_recency(snapshots, F.get(latest_timestamps, "snapshot_no")).select(
        F.get(months, "snapshot_no").alias("snapshot_month"), CUSTOMER_KEY, *FEATURES
    )


def _accumulate_monthly_stats(monthly_stats: DataFrame, month_count: int) -> DataFrame:
    """Convert each customer's monthly aggregates into cumulative aggregates.

    Each window partition has one row per active month, regardless of the customer's transaction count.
    """
    window = Window.partitionBy(CUSTOMER_KEY).orderBy("month_no")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = F.col("transaction_count")
    total = F.col("total_amount")
    between_group_ss = between_group_sum_of_squares(
        F.sum(count).over(preceding_window),
        F.sum(total).over(preceding_window),
        count,
        total,
    )
    return monthly_stats.withColumn(
        "squared_deviations", F.col("squared_deviations") + between_group_ss
    ).select(
        CUSTOMER_KEY,
        "month_no",
        F.lead("month_no", default=month_count).over(window).alias("next_month_no"),
        F.sum(count).over(running_window).alias("transaction_count"),
        money_sum(total, lambda part: F.sum(part).over(running_window)).alias(
            "total_amount"
        ),
        F.sum("squared_deviations").over(running_window).alias("squared_deviations"),
        F.min("min_amount").over(running_window).alias("min_amount"),
        F.max("max_amount").over(running_window).alias("max_amount"),
        "last_transaction",
    )
