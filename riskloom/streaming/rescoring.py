"""Incrementally rescore customers against a historical baseline as new transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.numbers import sigmoid
from riskloom.functions.times import time_literal
from riskloom.operators.customers import (
    MERGEABLE_COLUMNS,
    latest_time,
    merge_summaries,
    mergeable_summary,
    with_amount_stats,
    with_recency,
)
from riskloom.operators.scoring import RiskModel, is_high_risk
from riskloom.schema import AMOUNT_STATS, CUSTOMER_KEY, FEATURES
from riskloom.storage.scratch import cached
from riskloom.storage.versions import Version, VersionedFolder
from riskloom.streaming.runner import start_updating, get_output_table
from riskloom.streaming.transactions import build_running_summary

SCORE_COLUMNS = (CUSTOMER_KEY, "score_before", "score_after", "class_changed")

# Stored in the score table so that a customer can be rescored without a new transaction.
_SCORING_INPUT_COLUMNS = (CUSTOMER_KEY, *AMOUNT_STATS, "last_transaction", "before")

# Use point lookups on the history for up to this many customers. More would hit most Parquet pages.
MAX_LOOKUPS = 2048


def start_rescoring(
    feed: DataFrame,
    history: DataFrame,
    model: RiskModel,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the baseline score and the updated score of every customer in the feed.

    The history is aggregated on the first run and not read again. Each micro-batch upserts customers
    with new transactions, plus those whose recency grew by a day or who were scored by another model.
    The summary is sorted by customer id hash and the scores by the time they become stale, so a small
    batch reads only a few Parquet pages of either.
    """
    baseline = _get_or_create_baseline(history, f"{output.rstrip('/')}/history")
    return start_updating(
        build_running_summary(feed),
        output,
        every,
        lambda batch_df: _rescore(batch_df, baseline, model, output),
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores maintained by :func:`start_rescoring`."""
    return get_output_table(spark, output, CUSTOMER_KEY).read().select(*SCORE_COLUMNS)


def _get_or_create_baseline(history: DataFrame, path: str) -> Version:
    """Return the version holding the history summary and its latest timestamp, creating it if missing."""
    spark = history.sparkSession
    folder = VersionedFolder(spark, path)
    if folder.latest() is None:
        with folder.publish() as version:
            summary = mergeable_summary(history)
            keyed = summary.withColumn("key_hash", F.hash(CUSTOMER_KEY))
            keyed.repartitionByRange("key_hash").sortWithinPartitions(
                "key_hash"
            ).write.parquet(version.path("summary"))
            stored_summary = spark.read.schema(summary.schema).parquet(
                version.path("summary")
            )
            version.notes["latest_time"] = latest_time(stored_summary)
    return folder.current()


def read_customer_history(customers: DataFrame, baseline: Version) -> DataFrame:
    """Read the stored history for at least these customers, with their baseline features in ``before``."""
    history = customers.sparkSession.read.parquet(baseline.path("summary"))
    hashes = [
        str(row[0])
        for row in customers.select(F.hash(CUSTOMER_KEY))
        .limit(MAX_LOOKUPS + 1)
        .collect()
    ]
    if len(hashes) <= MAX_LOOKUPS:
        history = history.filter(f"key_hash IN ({', '.join(hashes) or 'NULL'})")
    baseline_features = with_recency(
        with_amount_stats(history), time_literal(baseline.notes["latest_time"])
    )
    return baseline_features.select(
        CUSTOMER_KEY, *MERGEABLE_COLUMNS, F.struct(*FEATURES).alias("before")
    )


def _rescore(
    batch_df: DataFrame, baseline: Version, model: RiskModel, output: str
) -> None:
    table = get_output_table(
        batch_df.sparkSession, output, CUSTOMER_KEY, sort_by="stale_from"
    )
    previous_version = table.versions.latest()
    with cached(batch_df):
        timestamps = [
            latest_time(batch_df),
            (previous_version or baseline).notes["latest_time"],
        ]
        metadata = {
            "latest_time": max(filter(None, timestamps), default=None),
            "model": model.parameters(),
        }
        as_of = time_literal(metadata["latest_time"])
        customers = batch_df.filter(F.isnotnull(CUSTOMER_KEY))
        updates = with_amount_stats(
            merge_summaries(read_customer_history(customers, baseline), customers)
        ).select(*_SCORING_INPUT_COLUMNS)
        if previous_version:
            other_customers = table.read().join(customers, CUSTOMER_KEY, "anti")
            if previous_version.notes["model"] == metadata["model"]:
                other_customers = other_customers.filter(F.col("stale_from") <= as_of)
            updates = updates.unionByName(
                other_customers.select(*_SCORING_INPUT_COLUMNS)
            )
        table.upsert(_with_scores(with_recency(updates, as_of), model), **metadata)


def _with_scores(customers: DataFrame, model: RiskModel) -> DataFrame:
    margin_before = model.margin(within="before")
    margin_after = model.margin()
    return customers.select(
        *_SCORING_INPUT_COLUMNS,
        F.expr("last_transaction + recency_days * INTERVAL 24 HOURS AS stale_from"),
        sigmoid(margin_before).alias("score_before"),
        sigmoid(margin_after).alias("score_after"),
        (is_high_risk(margin_before) != is_high_risk(margin_after)).alias(
            "class_changed"
        ),
    )
