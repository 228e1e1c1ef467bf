"""A Parquet table with one row per key, upserted by writing only the changed rows."""

import functools
import itertools
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.storage.versions import Version, VersionedFolder


class KeyedTable:
    """A merge-on-read table stored as a full snapshot followed by deltas. Null is a valid key.

    After ``max_changes`` deltas, the next upsert compacts the table into a new snapshot, keeping reads
    cheap for long-running streams. With ``sort_by``, a filter on that column skips most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        *,
        max_changes: int = 16,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path)
        self.key = key
        self.max_changes = max_changes
        self.sort_by = sort_by

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_versions = self._parts()
        if not active_versions:
            raise MissingInputError(
                f"nothing has been published under {self.versions.root}"
            )
        return self._overlay([self._rows(version) for version in active_versions])

    def upsert(self, rows: DataFrame, **metadata: Any) -> None:
        """Insert or update the given rows, which must be unique by key. This operation is idempotent.

        To bound a stream's storage use, versions written by this run are deleted once two newer
        snapshots exist. This gives readers one compaction interval to finish.
        """
        with self.versions.publish() as version:
            self.write_into(version, rows)
            version.notes.update(metadata)
        if version.notes["full_copy"]:
            snapshots = (v for v in self.versions.history() if v.notes["full_copy"])
            for previous_snapshot in itertools.islice(snapshots, 1, 2):
                self.versions.expire_own(older_than=previous_snapshot)

    def write_into(
        self, version: Version, rows: DataFrame, *, replace_all: bool = False
    ) -> None:
        """Write an upsert into a version that the caller publishes along with other outputs."""
        active_versions = [] if replace_all else self._parts()
        is_snapshot = not active_versions or len(active_versions) > self.max_changes
        if active_versions and is_snapshot:
            # Stage the delta: it is read twice below, and a micro-batch may only be evaluated once.
            rows.write.parquet(version.path("changes"))
            delta_df = self.spark.read.schema(rows.schema).parquet(
                version.path("changes")
            )
            rows = self._overlay([delta_df, *map(self._rows, active_versions)])
        (
            rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
        ).write.parquet(version.path("rows"))
        version.notes.update(full_copy=is_snapshot, schema=rows.schema.jsonValue())

    def _parts(self) -> list[Version]:
        """Return the versions that make up the table, from the newest back to the latest snapshot."""
        active_versions = []
        for version in self.versions.history():
            active_versions.append(version)
            if version.notes["full_copy"]:
                break
        return active_versions

    def _rows(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.notes["schema"])
        return self.spark.read.schema(schema).parquet(version.path("rows"))

    def _overlay(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        *delta_dfs, snapshot_df = dfs_newest_first
        if not delta_dfs:
            return snapshot_df
        changed_df = functools.reduce(
            DataFrame.unionByName,
            (
                delta_df.withColumn("_age", F.lit(age))
                for age, delta_df in enumerate(delta_dfs)
            ),
        )
        changed_keys_df = changed_df.select(F.col(self.key).alias("_key"))
        unchanged_df = snapshot_df.join(
            changed_keys_df, F.col(self.key).eqNullSafe(F.col("_key")), "anti"
        )
        if len(delta_dfs) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(self.key).orderBy("_age")
            )
            changed_df = changed_df.withColumn("_place", row_number).filter(
                "_place = 1"
            )
        return unchanged_df.unionByName(changed_df.select(snapshot_df.columns))
