"""Customer feature store that merges new transactions incrementally without rescanning the history."""

from collections.abc import Iterator
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import time_column
from riskloom.operators.customers import (
    features_from_summary,
    merge_summaries,
    mergeable_summary,
)
from riskloom.schema import CUSTOMER_KEY, require_columns
from riskloom.storage.keyed_table import KeyedTable
from riskloom.storage.scratch import materialize
from riskloom.storage.versions import Version


class FeatureStore:
    """Store of mergeable customer summaries and processed message ids.

    Both are committed atomically, so an interrupted merge leaves the previous version intact and
    each message is counted exactly once, even if it is redelivered within or across batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = KeyedTable(spark, path, CUSTOMER_KEY)

    def build(self, history: DataFrame) -> None:
        """Build the store from a transaction table, replacing any existing state."""
        with self._table.versions.publish() as version:
            self._table.write_into(
                version, mergeable_summary(history), replace_all=True
            )

    def merge(self, batch_df: DataFrame) -> int:
        """Merge a batch's unprocessed messages into the store and return their count."""
        require_columns(batch_df, "message_id")
        with self._table.versions.publish() as version:
            existing_summaries = self._table.read()
            messages = batch_df.select(
                "message_id", CUSTOMER_KEY, "amount", time_column(batch_df)
            )
            self._unseen(messages).write.parquet(version.path("messages"))
            new_messages = self.spark.read.schema(messages.schema).parquet(
                version.path("messages")
            )
            count, min_id, max_id = _get_message_id_stats(new_messages)
            self._table.write_into(
                version,
                merge_summaries(
                    existing_summaries, materialize(mergeable_summary(new_messages))
                ),
            )
            version.notes.update(
                messages=count,
                lowest_id=min_id,
                highest_id=max_id,
                highest_ever=self._highest_ever(max_id),
            )
        return count

    def features(self) -> DataFrame:
        """Return features for all customers. Recency is computed on read, so it also advances for inactive ones."""
        return features_from_summary(self._table.read())

    def _unseen(self, messages: DataFrame) -> DataFrame:
        """Return deduplicated, unprocessed messages, reading only prior batches with overlapping id ranges."""
        count, min_id, max_id = _get_message_id_stats(messages)
        overlapping_paths = []
        for version in self._loads():
            metadata = version.notes
            # When ids increase across batches, the high-water mark stops the scan at the latest batch.
            if not count or (
                metadata.get("highest_ever") is not None
                and metadata["highest_ever"] < min_id
            ):
                break
            if (
                metadata["messages"]
                and metadata["lowest_id"] <= max_id
                and min_id <= metadata["highest_id"]
            ):
                overlapping_paths.append(version.path("messages"))
        # Redelivered messages are exact duplicates, so distinct() is sufficient.
        deduplicated = messages.distinct()
        if not overlapping_paths:
            return deduplicated
        processed_ids = self.spark.read.schema("message_id bigint").parquet(
            *overlapping_paths
        )
        return deduplicated.join(processed_ids, "message_id", "anti")

    def _loads(self) -> Iterator[Version]:
        """Return the versions created by merges since the last full build, newest first."""
        return takewhile(
            lambda version: "messages" in version.notes, self._table.versions.history()
        )

    def _highest_ever(self, batch_max_id: int | None) -> int | None:
        """Return the message id high-water mark across this batch and all earlier ones."""
        max_ids = [batch_max_id]
        for version in self._loads():
            max_ids.append(
                version.notes.get("highest_ever", version.notes["highest_id"])
            )
            if "highest_ever" in version.notes:
                break
        return max(
            (message_id for message_id in max_ids if message_id is not None),
            default=None,
        )


def _get_message_id_stats(messages: DataFrame) -> tuple[int, int | None, int | None]:
    return tuple(
        messages.agg(
            F.count("message_id"), F.min("message_id"), F.max("message_id")
        ).first()
    )
