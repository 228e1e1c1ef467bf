"""Build the training target from given labels, falling back to rank-based proxy labels if they are insufficient."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import to_indicator
from riskloom.functions.search import with_count_below
from riskloom.functions.times import time_column, time_literal
from riskloom.operators.customers import (
    LATEST_TIME_EXPR,
    build_customer_table,
    materialize_summary,
    summarize_customers,
    with_recency,
)
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.operators.ranking import with_average_ranks
from riskloom.operators.reports import fill_missing_combinations
from riskloom.operators.segments import Segmentation
from riskloom.schema import AMOUNT_STATS, CUSTOMER_KEY, FEATURES, RFM_MEASURES, TARGET
from riskloom.storage.scratch import materialize

# The proxy score combines long inactivity and low spending. Scores at or above the cutoff quantile are positive.
RECENCY_WEIGHT = 0.6
SPENDING_WEIGHT = 0.4
CUTOFF_LEVEL = 0.9

# Minimum count and percentage of positive customers required to use the given labels.
MIN_POSITIVES = 2
MIN_POSITIVE_PERCENT = 5

# Number of evenly spaced quantiles used to approximate ranks.
_RANK_STEPS = 500
_RANK_COLUMNS = ("recency_days", "spending")


@dataclass(frozen=True)
class TrainingTable:
    """Customer rows with complete features and a target, plus metadata on the label source."""

    rows: DataFrame
    label_source: str
    given_positives: int
    min_positives: int


def with_rank_labels(
    customers: DataFrame, cutoff_quantile: float = CUTOFF_LEVEL
) -> DataFrame:
    """Add percentile ranks of ``recency_days`` and ``total_amount``, their weighted score, and a proxy label.

    Equal scores share a label, so ties can push the positive rate above ``1 - cutoff_quantile``.
    Customers with null recency get a null score and a label of 0.
    """
    ranked_df = with_average_ranks(_with_spending(customers), _RANK_COLUMNS)
    # Use decimals and a common denominator so that mathematically equal scores compare equal.
    recency_rank = "CAST(recency_days_rank AS DECIMAL(15, 1))"
    recency_count = "CAST(recency_days_ranked AS DECIMAL(14))"
    spending_rank = "CAST(spending_rank AS DECIMAL(15, 1))"
    spending_count = "CAST(spending_ranked AS DECIMAL(14))"
    score_numerator = (
        f"{RECENCY_WEIGHT}BD * {recency_rank} * {spending_count}"
        f" + {SPENDING_WEIGHT}BD * ({spending_count} - {spending_rank}) * {recency_count}"
    )
    scored_df = ranked_df.select(
        *customers.columns,
        F.expr("recency_days_rank / recency_days_ranked AS recency_rank"),
        F.expr("spending_rank / spending_ranked AS amount_rank"),
        F.expr(
            f"double({score_numerator}) / recency_days_ranked / spending_ranked AS rank_score"
        ),
    )
    return _label_top_scores(materialize(scored_df), cutoff_quantile)


def with_approximate_rank_labels(
    customers: DataFrame, cutoff_quantile: float = CUTOFF_LEVEL
) -> DataFrame:
    """Approximate :func:`with_rank_labels` without shuffling customers. Scores are accurate to within 0.002.

    Ranks are looked up among approximate quantiles of each column. The cutoff among the resulting
    scores is exact, since an estimated one could flip the labels of a large group of tied customers.
    """
    ranked_df = _with_spending(customers)
    probabilities = [(step + 0.5) / _RANK_STEPS for step in range(_RANK_STEPS)]
    ranks = dict.fromkeys(_RANK_COLUMNS, F.lit(None).cast("double"))
    for name, column_stats in compute_exact_quantiles(
        ranked_df, _RANK_COLUMNS, probabilities, rank_error=0.25 / _RANK_STEPS
    ).items():
        quantiles = list(map(column_stats.nearest_rank, probabilities))
        # Each quantile counts once if a value reaches it and again if the value exceeds it, which
        # gives tied values their average rank.
        boundaries = sorted(
            [
                *quantiles,
                *(math.nextafter(quantile, -math.inf) for quantile in quantiles),
            ]
        )
        ranked_df = with_count_below(
            ranked_df, f"{name}_passed", F.col(name).cast("double"), boundaries
        )
        percentile_rank = (
            F.col(f"{name}_passed") / len(boundaries) + 0.5 / column_stats.count
        )
        ranks[name] = F.when(F.isnotnull(name), F.least(percentile_rank, F.lit(1.0)))
    score = RECENCY_WEIGHT * ranks["recency_days"] + SPENDING_WEIGHT * (
        1 - ranks["spending"]
    )
    return _label_top_scores(
        materialize(ranked_df.select(*customers.columns, score.alias("rank_score"))),
        cutoff_quantile,
    )


def aggregate_customer_labels(transactions: DataFrame) -> DataFrame:
    """Return each customer's ``given_label``: 1 if any transaction is labelled 1, else 0 if any is 0, else null."""
    summary_df = summarize_customers(
        _with_target(transactions).select(CUSTOMER_KEY, TARGET)
    )
    return summary_df.filter(F.isnotnull(CUSTOMER_KEY)).select(
        CUSTOMER_KEY, "given_label"
    )


def compute_label_sufficiency(customers: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return one row indicating whether enough customers have a ``given_label`` of 1 to train on.

    ``extra_aggs`` are computed in the same pass. Rows with a null customer key count only towards those.
    """
    counts_df = customers.selectExpr(
        f"count({CUSTOMER_KEY}) AS customers",
        f"count({CUSTOMER_KEY}, given_label) AS labeled_customers",
        f"count({CUSTOMER_KEY}) FILTER (WHERE given_label = 1) AS positives",
        f"greatest({MIN_POSITIVES}, count({CUSTOMER_KEY}) * {MIN_POSITIVE_PERCENT} div 100) AS min_positives",
        *extra_aggs,
    )
    return counts_df.withColumn(
        "sufficient", F.col("positives") >= F.col("min_positives")
    )


def build_training_table(transactions: DataFrame) -> TrainingTable:
    """Build a table with each customer's features, target and original ``given_label``.

    If positive labels are absent or too rare, the rank proxy replaces all given labels. Customers
    with a missing feature or target count towards that decision and are dropped afterwards.
    """
    time_column(transactions)
    summary_df = materialize_summary(
        _with_target(transactions), [*AMOUNT_STATS, "last_transaction", "given_label"]
    )
    stats = compute_label_sufficiency(summary_df, LATEST_TIME_EXPR).first()
    customers = with_recency(summary_df, time_literal(stats.latest_time))
    customers = customers.filter(F.isnotnull(CUSTOMER_KEY)).select(
        CUSTOMER_KEY, *FEATURES, "given_label"
    )
    if stats.sufficient:
        label_source = "given"
        labeled_df = customers.withColumn(TARGET, F.col("given_label"))
    else:
        label_source = "rank"
        labeled_df = with_rank_labels(customers)
    training_df = labeled_df.select(
        CUSTOMER_KEY, *FEATURES, TARGET, "given_label"
    ).dropna(subset=[*FEATURES, TARGET])
    return TrainingTable(
        training_df, label_source, stats.positives, stats.min_positives
    )


def compute_label_agreement(
    transactions: DataFrame, segmentation: Segmentation
) -> DataFrame:
    """Count customers for each combination of given label, segment label and rank label.

    Both proxy labels are computed over all customers; those without a given label or timestamp are then excluded.
    """
    customers = build_customer_table(
        transactions, [*RFM_MEASURES, "recency_days", "total_amount", "given_label"]
    )
    segmented_df = segmentation.label(customers).withColumnRenamed(
        TARGET, "segment_label"
    )
    ranked_df = with_rank_labels(
        segmented_df.select(
            "recency_days", "total_amount", "given_label", "segment_label"
        )
    )
    label_columns = ["given_label", "segment_label", "rank_label"]
    counts_df = (
        ranked_df.withColumnRenamed(TARGET, "rank_label")
        .groupBy(*label_columns)
        .agg(F.count("*").alias("customers"))
    )
    return fill_missing_combinations(counts_df, label_columns).fillna(0, ["customers"])


def _with_target(transactions: DataFrame) -> DataFrame:
    if TARGET in transactions.columns:
        return transactions
    return transactions.withColumn(TARGET, F.lit(None).cast("int"))


def _with_spending(customers: DataFrame) -> DataFrame:
    """Add ``spending``, the total rounded to cents so that summation order cannot break ties."""
    return customers.withColumn("spending", F.round("total_amount", 2))


def _label_top_scores(scored_df: DataFrame, cutoff_quantile: float) -> DataFrame:
    score_quantiles = compute_exact_quantiles(
        scored_df, ["rank_score"], [cutoff_quantile]
    ).get("rank_score")
    cutoff = F.lit(
        score_quantiles.first_reaching(cutoff_quantile) if score_quantiles else None
    )
    return scored_df.withColumn(
        TARGET, F.coalesce(to_indicator(F.col("rank_score") >= cutoff), F.lit(0))
    )
