"""Read text files with line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import with_running_totals
from riskloom.storage.scratch import materialize


def read_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Read each ``line_text`` with its ``file_name``, ``block`` offset and a ``serial`` consecutive within the block."""
    return spark.read.text(path, lineSep=separator, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )


def compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the per-block offsets that convert ``serial`` to ``line_id`` and ``line_no``.

    The input must be materialized and contain all lines. Large files are split into blocks that are
    read in parallel, so a line's number is its position in its block plus the line counts of earlier blocks.
    """
    blocks_df = materialize(
        lines_df.groupBy(F.lit(True).alias("all_files"), "file_name", "block").agg(
            F.count("*").alias("lines"), F.min("serial").alias("first_serial")
        )
    )
    blocks_df = with_running_totals(
        blocks_df, ["all_files"], ["file_name", "block"], ["lines"]
    )
    id_offset = F.expr("lines_before - first_serial + 1")
    file_offset = F.min("lines_before").over(Window.partitionBy("file_name"))
    return materialize(
        blocks_df.select(
            "file_name",
            "block",
            id_offset.alias("to_id"),
            (id_offset - file_offset).alias("to_no"),
        )
    )


def with_line_numbers(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add ``line_no`` within each file and ``line_id`` across files sorted by name. Both are 1-based."""
    line_number_exprs = (
        F.expr("serial + to_id AS line_id"),
        F.expr("serial + to_no AS line_no"),
    )
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        *lines_df.columns, *line_number_exprs
    )


def read_numbered_lines(
    spark: SparkSession, path: str, separator: str | None = None
) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``line_no`` and ``line_text`` for every line."""
    lines_df = materialize(read_lines(spark, path, separator))
    return with_line_numbers(lines_df, compute_block_offsets(lines_df)).select(
        "line_id", "file_name", "line_no", "line_text"
    )
