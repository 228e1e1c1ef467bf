"""Jobs that ingest CSV files from external systems and export transactions as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.money import money_sum
from riskloom.functions.numbers import finite
from riskloom.schema import CUSTOMER_KEY, TRANSACTION_SCHEMA, require_columns
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import write_csv
from riskloom.sources.export_lines import parse_export_lines, read_export_lines
from riskloom.sources.tables import (
    MAIN_TABLE,
    STRICT_READ_OPTIONS,
    ReadOptions,
    compute_fingerprint,
    read_transactions,
)
from riskloom.storage.scratch import materialize
from riskloom.storage.versions import Version, VersionedFolder


def ingest_exports(spark: SparkSession, source: str, output: str) -> Version:
    """Parse CSV exports, publishing valid lines as typed ``transactions`` and invalid lines as ``rejected``.

    Rejected lines keep their file name, line number, rejection reason and raw text. ``source`` points
    to either the CSV files or a table of their lines.
    """
    source_fingerprint = compute_fingerprint(spark, source)
    parsed = parse_export_lines(read_export_lines(spark, source))
    is_rejected = F.isnotnull("problem")
    # Materialize to avoid reparsing, since both outputs need the parse result of every line.
    parsed = materialize(
        parsed.withColumn("line_text", F.when(is_rejected, F.col("line_text")))
    )
    valid_df = parsed.filter(~is_rejected).select("line_id", *TRANSACTION_SCHEMA.names)
    rejected_df = parsed.filter(is_rejected).select(
        "line_id", "file_name", "line_no", "problem", "line_text"
    )
    with VersionedFolder(spark, output).publish() as version:
        counts_by_reason, *_ = run_concurrently(
            spark,
            lambda: dict(parsed.groupBy("problem").count().collect()),
            lambda: valid_df.write.parquet(version.path("transactions")),
            lambda: rejected_df.write.parquet(version.path("rejected")),
        )
        version.notes[MAIN_TABLE] = "transactions"
        version.notes.update(
            source=source,
            fingerprint=source_fingerprint,
            rows=counts_by_reason.pop(None, 0),
            rejected=counts_by_reason,
        )
    return version


def read_ingested_lines(spark: SparkSession, version: Version) -> DataFrame:
    """Return every ingested data line with either its rejection reason or its parsed values."""
    valid_df = spark.read.parquet(version.path("transactions"))
    rejected_df = spark.read.parquet(version.path("rejected")).select(
        "line_id", "problem"
    )
    return rejected_df.unionByName(valid_df, allowMissingColumns=True)


def load_files(
    spark: SparkSession,
    source: str,
    output: str,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> Version:
    """Publish external CSV files as typed ``transactions``, with a reconciliation report.

    Each row records its ``source_file``, and invalid lines go to ``rejected``. ``files`` lists each file's
    line counts, distinct customers and net amount for reconciliation against the sender's control totals.
    """
    csv_load = options.load_csv(spark, source)
    transactions = options.with_times_read(
        csv_load.rows(F.col("file_name").alias("source_file"))
    )
    require_columns(transactions, CUSTOMER_KEY, "amount")
    totals = transactions.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count_distinct(CUSTOMER_KEY).alias("customers"),
        F.round(money_sum(finite("amount")), 2).alias("net_amount"),
    )
    file_stats = (
        csv_load.files()
        .join(totals, "file_name", "left")
        .fillna(0, ["customers", "net_amount"])
    )
    with VersionedFolder(spark, output).publish() as version:
        counts, *_ = run_concurrently(
            spark,
            csv_load.counts,
            lambda: transactions.write.parquet(version.path("transactions")),
            lambda: csv_load.bad_lines().write.parquet(version.path("rejected")),
            lambda: file_stats.write.parquet(version.path("files")),
        )
        version.notes.update({MAIN_TABLE: "transactions", "source": source, **counts})
    return version


def export_transactions(
    spark: SparkSession,
    source: str,
    output: str,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> Version:
    """Publish a transaction table as CSV with a header row, replacing the previous export.

    Other tools do not distinguish empty strings from nulls, so both are written as empty fields.
    """
    transactions = read_transactions(spark, source, options)
    with VersionedFolder(spark, output).replace() as version:
        write_csv(transactions, version.path("transactions"), keep_empty_text=False)
        version.notes.update({MAIN_TABLE: "transactions", "source": source})
    return version
