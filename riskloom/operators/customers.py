"""Per-customer aggregates used to build models, segments and labels.

Everything derives from a single aggregation, the *summary*. Partial aggregation runs before the
shuffle, so even a customer with a third of all transactions causes no skew, and two summaries can
be merged without rereading their transactions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from riskloom.functions.money import money_add, money_sum, squared_deviations
from riskloom.functions.numbers import finite, zero_if_missing
from riskloom.functions.times import (
    elapsed_days,
    time_column,
    time_literal,
    transaction_time,
)
from riskloom.operators.joins import join_lookup, prefilter_by_keys
from riskloom.operators.series import ROW_WEIGHT
from riskloom.schema import (
    AMOUNT_STATS,
    CUSTOMER_KEY,
    FEATURES,
    RFM_MEASURES,
    TARGET,
    TIME_COLUMNS,
)
from riskloom.storage.scratch import materialize

# Summary columns required for the model features and combined by `merge_summaries`.
MERGEABLE_COLUMNS = (
    "transaction_count",
    "total_amount",
    "squared_deviations",
    "min_amount",
    "max_amount",
    "last_transaction",
)
LABEL_COUNT_COLUMNS = ("labeled_rows", "positive_rows")
LATEST_TIME_EXPR = "CAST(max(last_transaction) AS STRING) AS latest_time"
_RECENCY_COLUMNS = ("recency", "recency_days")


def summarize_customers(
    transactions: DataFrame, by: Sequence[str] = (), time_format: str | None = None
) -> DataFrame:
    """Aggregate a batch or stream by customer and ``by``, skipping aggregates whose input columns are absent.

    Rows with a null customer key form their own group because they count towards the latest timestamp.
    Select only the columns you need so that Catalyst can prune unused aggregates and input columns.
    """
    inputs = [F.col(name) for name in (CUSTOMER_KEY, *by)]
    agg_exprs: dict[str, str | Column] = {"row_count": "count(*)"}
    if "transaction_id" in transactions.columns:
        inputs.append(F.col("transaction_id"))
        agg_exprs["frequency"] = "count(transaction_id)"
    if "amount" in transactions.columns:
        inputs += [
            finite("amount").alias("amount"),
            F.col("amount").alias("amount_as_given"),
        ]
        total_exprs = [money_sum(F.col("amount")), F.lit(0.0)]
        if isinstance(transactions.schema["amount"].dataType, DecimalType):
            total_exprs.insert(0, F.try_sum("amount_as_given").cast("double"))
        agg_exprs |= {
            "transaction_count": "count(amount)",
            "total_amount": F.coalesce(*total_exprs),
            "squared_deviations": F.coalesce(
                squared_deviations(F.col("amount")), F.lit(0.0)
            ),
            "min_amount": "min(amount)",
            "max_amount": "max(amount)",
        }
    if set(TIME_COLUMNS) & set(transactions.columns):
        parsed_time = transaction_time(transactions, time_format).alias("time")
        inputs += [parsed_time, F.col(time_column(transactions)).alias("time_as_given")]
        agg_exprs |= {
            "first_transaction": "min(time)",
            "last_transaction": "max(time)",
            "unreadable_times": "count(time_as_given) - count(time)",
        }
    if TARGET in transactions.columns:
        inputs.append(valid_label_or_null(F.col(TARGET)).alias("label"))
        agg_exprs |= {
            "given_label": "max(label)",
            "labeled_rows": "count(label)",
            "positive_rows": "count_if(label = 1)",
        }
    aggregates = [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in agg_exprs.items()
    ]
    return transactions.select(*inputs).groupBy(CUSTOMER_KEY, *by).agg(*aggregates)


def valid_label_or_null(label: Column) -> Column:
    """Return the label if it is 0 or 1, otherwise null (unlabeled)."""
    numeric_label = label.try_cast("double")
    return F.when(numeric_label == 1, 1).when(numeric_label == 0, 0)


def mergeable_summary(transactions: DataFrame) -> DataFrame:
    """Compute the summary columns to persist for incremental updates."""
    projected = transactions.select(CUSTOMER_KEY, "amount", time_column(transactions))
    return summarize_customers(projected).select(CUSTOMER_KEY, *MERGEABLE_COLUMNS)


def merge_summaries(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two summaries, returning one combined row for each customer in ``updates``.

    ``updates`` is read several times and should be materialized. Extra columns in ``existing`` are kept.
    """
    extra_columns = [
        name
        for name in existing.columns
        if name not in (CUSTOMER_KEY, *MERGEABLE_COLUMNS)
    ]
    old_summary = prefilter_by_keys(existing, updates, CUSTOMER_KEY).select(
        F.col(CUSTOMER_KEY).alias("known_id"),
        F.struct(*MERGEABLE_COLUMNS).alias("old"),
        *extra_columns,
    )
    old_count = F.coalesce("old.transaction_count", F.lit(0))
    old_total = zero_if_missing(F.col("old.total_amount"))
    new_count = F.col("transaction_count")
    new_total = F.col("total_amount")
    merged_deviations = (
        zero_if_missing(F.col("old.squared_deviations"))
        + F.col("squared_deviations")
        + between_group_sum_of_squares(old_count, old_total, new_count, new_total)
    )
    return updates.join(
        old_summary, F.col(CUSTOMER_KEY).eqNullSafe(F.col("known_id")), "left"
    ).select(
        CUSTOMER_KEY,
        (old_count + new_count).alias("transaction_count"),
        money_add(old_total, new_total).alias("total_amount"),
        merged_deviations.alias("squared_deviations"),
        F.least("old.min_amount", "min_amount").alias("min_amount"),
        F.greatest("old.max_amount", "max_amount").alias("max_amount"),
        F.greatest("old.last_transaction", "last_transaction").alias(
            "last_transaction"
        ),
        *extra_columns,
    )


def between_group_sum_of_squares(
    count_a: Column, total_a: Column, count_b: Column, total_b: Column
) -> Column:
    """Return the correction term for merging two groups' squared deviations (Chan, Golub and LeVeque, 1979).

    Unlike a difference of sums of squares, this is numerically stable for large, nearly equal amounts.
    """
    mean_diff = total_a / count_a - total_b / count_b
    correction = F.pow(mean_diff, 2) * count_a * count_b / (count_a + count_b)
    return F.when((count_a > 0) & (count_b > 0), correction).otherwise(0.0)


def with_amount_stats(summary: DataFrame) -> DataFrame:
    """Add ``average_amount`` (null if no amounts), sample ``std_amount`` (0 if fewer than two) and ``monetary``."""
    stddev_expr = "if(min_amount < max_amount, sqrt(squared_deviations / (transaction_count - 1)), 0D)"
    return summary.withColumns(
        {
            "average_amount": F.expr(
                "if(min_amount < max_amount, total_amount / transaction_count, min_amount)"
            ),
            "std_amount": F.expr(stddev_expr),
            "monetary": F.col("total_amount"),
        }
    )


def latest_time(summary: DataFrame) -> str | None:
    """Return the latest transaction timestamp in the summary as a string."""
    return summary.selectExpr(LATEST_TIME_EXPR).first()[0]


def with_recency(summary: DataFrame, as_of: Column) -> DataFrame:
    """Add the days from the last transaction to ``as_of``: ``recency`` (0-based) and ``recency_days`` (1-based)."""
    days = elapsed_days(F.col("last_transaction"), as_of)
    return summary.withColumns({"recency": days, "recency_days": days + 1})


def with_active_days(summary: DataFrame) -> DataFrame:
    """Add ``active_days``: 1 plus the whole days between the first and the last transaction."""
    days = elapsed_days(F.col("first_transaction"), F.col("last_transaction"))
    return summary.withColumn("active_days", days + 1)


def materialize_summary(
    transactions: DataFrame, columns: Sequence[str], time_format: str | None = None
) -> DataFrame:
    """Materialize the requested aggregates in one pass, including the row for null customer keys.

    ``columns`` may contain any summary column, or any column added by the ``with_*`` functions above.
    """
    needs_recency = bool(set(_RECENCY_COLUMNS) & set(columns))
    materialized_columns = [name for name in columns if name not in _RECENCY_COLUMNS]
    if needs_recency:
        time_column(transactions)
        materialized_columns.append("last_transaction")
    summary = with_amount_stats(
        summarize_customers(transactions, time_format=time_format)
    )
    if "active_days" in columns:
        summary = with_active_days(summary)
    materialized = materialize(
        summary.select(CUSTOMER_KEY, *dict.fromkeys(materialized_columns))
    )
    if needs_recency:
        materialized = with_recency(
            materialized, time_literal(latest_time(materialized))
        )
    return materialized.select(CUSTOMER_KEY, *columns)


def build_customer_table(transactions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the output of :func:`materialize_summary`, excluding null customer keys."""
    return materialize_summary(transactions, columns).filter(F.isnotnull(CUSTOMER_KEY))


def customer_features(transactions: DataFrame) -> DataFrame:
    """Compute the five model features for each customer."""
    return build_customer_table(transactions, FEATURES)


def rfm_measures(transactions: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer."""
    return build_customer_table(transactions, RFM_MEASURES)


def features_from_summary(summary: DataFrame) -> DataFrame:
    """Return the five model features and the last transaction time from a materialized summary."""
    features = with_recency(
        with_amount_stats(summary), time_literal(latest_time(summary))
    )
    return features.filter(F.isnotnull(CUSTOMER_KEY)).select(
        CUSTOMER_KEY, *FEATURES, "last_transaction"
    )


def customer_stats(transactions: DataFrame) -> DataFrame:
    """Materialize each customer's amount statistics, with the customer's row count as the row weight.

    The row for null customer keys is kept, with null statistics.
    """
    summary = with_amount_stats(summarize_customers(transactions))
    label_counts = [name for name in LABEL_COUNT_COLUMNS if name in summary.columns]
    has_customer = F.isnotnull(CUSTOMER_KEY)
    stats = [F.when(has_customer, F.col(name)).alias(name) for name in AMOUNT_STATS]
    return materialize(
        summary.select(
            CUSTOMER_KEY, *stats, F.col("row_count").alias(ROW_WEIGHT), *label_counts
        )
    )


def attach_customer_stats(
    transactions: DataFrame, stats: DataFrame | None = None
) -> DataFrame:
    """Join the total, mean, count and standard deviation of the customer's amounts onto each transaction."""
    stats = customer_stats(transactions) if stats is None else stats
    key_counts = stats.withColumnRenamed(ROW_WEIGHT, "row_count")
    return join_lookup(
        transactions,
        stats.select(CUSTOMER_KEY, *AMOUNT_STATS),
        CUSTOMER_KEY,
        key_counts,
    )
