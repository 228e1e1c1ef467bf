"""Store intermediate tables in shared storage so they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import ConfigurationError
from riskloom.session import session_defaults
from riskloom.storage import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_RUN_FOLDER = f"riskloom-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder."""
    folder = filesystem.own(f"{_get_scratch_root(spark).rstrip('/')}/{_RUN_FOLDER}")
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. Because the copy is Parquet, later reads benefit
    from column pruning and the planner has accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but clean up shuffle files immediately. Intended for very large shuffles."""
    with session_defaults(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's intermediate tables. DataFrames that depend on them can no longer be read."""
    filesystem.remove_owned_folders(spark, lambda folder: folder.endswith(_RUN_FOLDER))


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_dir().name
    raise ConfigurationError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)
