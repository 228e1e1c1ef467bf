"""Helpers for reading file streams and starting queries that checkpoint alongside their output.

The jobs accept any streaming DataFrame with the required columns, so Kafka sources also work.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskloom.session import session_defaults
from riskloom.storage import filesystem
from riskloom.storage.keyed_table import KeyedTable

# Cap micro-batch size per shuffle partition to limit reprocessing if a query fails during a backlog.
MAX_BATCH_BYTES_PER_PARTITION = 128 * 1024**2

# State grows with customers and messages, so keep it off-heap and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving Parquet files in a directory."""
    return _build_stream_reader(spark, path, files_per_batch).load(
        format="parquet", schema=schema
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the non-blank lines of JSON Lines files as ``file_name`` and ``payload`` columns.

    Files are processed in the order they were written. Lines are read as raw text, so a truncated
    record cannot corrupt another.
    """
    lines = _build_stream_reader(spark, path, files_per_batch).load(format="text")
    return lines.selectExpr(
        "_metadata.file_path AS file_name", "value AS payload"
    ).filter("trim(payload) != ''")


def data_path(output: str) -> str:
    """Return the data path within a streaming job's output directory."""
    return f"{output.rstrip('/')}/data"


def start_appending(
    df: DataFrame, output: str, every: str | None, *partition_cols: str
) -> StreamingQuery:
    """Append to a Parquet sink with exactly-once semantics; readers see only committed batches."""
    writer = df.writeStream.format("parquet").option("path", data_path(output))
    return _start_query(
        df.sparkSession,
        writer.partitionBy(*partition_cols) if partition_cols else writer,
        output,
        every,
    )


def start_updating(
    aggregate_df: DataFrame,
    output: str,
    every: str | None,
    write_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Pass the updated rows of a streaming aggregate to ``write_batch`` after each micro-batch.

    The rows hold running totals rather than increments, so replaying a batch after a restart
    is idempotent.
    """
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    return _start_query(aggregate_df.sparkSession, writer, output, every)


def start_upserting(
    aggregate_df: DataFrame, output: str, every: str | None, key: str
) -> StreamingQuery:
    """Upsert a streaming aggregate with one row per key into the output table."""
    return start_updating(
        aggregate_df,
        output,
        every,
        lambda batch_df: get_output_table(batch_df.sparkSession, output, key).upsert(
            batch_df
        ),
    )


def get_output_table(
    spark: SparkSession, output: str, key: str, sort_by: str | None = None
) -> KeyedTable:
    """Return the keyed table that an update-mode job writes to."""
    return KeyedTable(spark, data_path(output), key, sort_by=sort_by)


def _build_stream_reader(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataStreamReader:
    filesystem.require_path_exists(spark, path)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.option("path", path)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return reader.option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES_PER_PARTITION * num_partitions
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``1 minute``); if unset, process available data and stop."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so these settings can be restored afterwards.
    with session_defaults(spark, STATE_STORE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{output.rstrip('/')}/checkpoint"
        ).start()
