"""Structured Streaming jobs for the transaction feed.

A message can be redelivered at any time, so seen message ids stay in the state store
indefinitely. A watermark would bound that state, but would also drop late messages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import transaction_time
from riskloom.operators.customers import features_from_summary, mergeable_summary
from riskloom.operators.outliers import Box
from riskloom.schema import CUSTOMER_KEY
from riskloom.streaming.runner import (
    data_path,
    start_appending,
    start_upserting,
    get_output_table,
)

ALERT_SCHEMA = "message_id bigint, transaction_id string, customer_id string, amount double, side string"


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``.

    Streaming ``dropDuplicates`` does no map-side aggregation, so a burst of redeliveries of one
    message would skew a single task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["message_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )


def build_running_summary(feed: DataFrame) -> DataFrame:
    """Aggregate deduplicated messages into a running summary per customer."""
    messages = feed.select(
        "message_id",
        CUSTOMER_KEY,
        "amount",
        transaction_time(feed).alias("transaction_time"),
    )
    return mergeable_summary(deduplicate_messages(messages))


def start_customer_features(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the customer summary table, upserting only the customers in each micro-batch."""
    return start_upserting(build_running_summary(feed), output, every, CUSTOMER_KEY)


def read_customer_features(spark: SparkSession, output: str) -> DataFrame:
    """Read the features maintained by :func:`start_customer_features`, as of the stream's latest event time."""
    return features_from_summary(get_output_table(spark, output, CUSTOMER_KEY).read())


def start_outlier_alerts(
    feed: DataFrame, box: Box, output: str, every: str | None = None
) -> StreamingQuery:
    """Append one alert per message outside the box plot fences. Only outliers enter the state store."""
    outliers = box.outliers(
        feed.select("message_id", "transaction_id", CUSTOMER_KEY, "amount")
    )
    return start_appending(deduplicate_messages(outliers), output, every)


def read_outlier_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written so far by :func:`start_outlier_alerts`."""
    return spark.read.schema(ALERT_SCHEMA).parquet(data_path(output))
