"""Read transaction exports line by line, so malformed lines can be quarantined with their location."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.schema import EXPORT_HEADER, TRANSACTION_SCHEMA
from riskloom.sources.csv_lines import infer_types, classify_line, parse_lines
from riskloom.sources.tables import is_parquet
from riskloom.sources.text_lines import read_numbered_lines

EXPORT_HEADER_LINE = ",".join(EXPORT_HEADER)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``line_id``, ``file_name``, ``line_no`` and ``line_text`` for every export line.

    The path may contain either raw CSV files or a Parquet table with those columns.
    """
    return (
        spark.read.parquet(path)
        if is_parquet(spark, path)
        else read_numbered_lines(spark, path)
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``problem`` and the twelve typed transaction columns to every data line.

    Headers and blank lines are dropped, and missing trailing fields are null. For a malformed line,
    ``problem`` is ``quoting``, ``too_many_fields`` or ``bad_number`` and all typed columns are null.
    """
    return parse_lines(_filter_data_lines(lines_df), TRANSACTION_SCHEMA)


def infer_export_schema(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each export column from all parseable data lines."""
    return infer_types(_filter_data_lines(lines_df), list(EXPORT_HEADER))


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(classify_line(EXPORT_HEADER_LINE) == "data")
