"""Queries for CSV ingestion and export."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.exchange import (
    export_transactions,
    ingest_exports,
    read_ingested_lines,
)
from riskloom.jobs.release import release_model
from riskloom.sources.export_lines import infer_export_schema
from riskloom.sources.tables import read_table, read_transactions, table_path
from riskloom.storage.scratch import new_scratch_path


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job and return each data line with its parsed values or parse error."""
    version = ingest_exports(
        spark, table_path(data_dir, "export_lines"), new_scratch_path(spark, "ingested")
    )
    return read_ingested_lines(spark, version)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV column's inferred data type and the counts used to infer it."""
    return infer_export_schema(read_table(spark, data_dir, "export_lines"))


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw transactions as CSV and return the rows read back from the files."""
    output_path = new_scratch_path(spark, "export")
    export_transactions(spark, table_path(data_dir, "raw_transactions"), output_path)
    return read_transactions(spark, output_path)


def exports_to_published_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the CSV exports and return the customers scored by the published model."""
    output_path = new_scratch_path(spark, "release")
    scores_version = release_model(
        spark,
        table_path(data_dir, "export_lines"),
        f"{output_path}/registry",
        output_path,
    )
    return spark.read.parquet(scores_version.path("customers"))
