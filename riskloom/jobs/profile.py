"""Profile a transaction table: schema, missing values, distributions, correlations and outliers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import present
from riskloom.operators import profiling
from riskloom.operators.distributions import EvenBins, compute_density_curves
from riskloom.operators.moments import EMPTY_MOMENTS, Moments
from riskloom.operators.outliers import Box
from riskloom.operators.quantiles import OrderStatistics
from riskloom.schema import (
    CATEGORY_COLUMNS,
    CUSTOMER_KEY,
    MARKET_COLUMNS,
    MONEY_COLUMNS,
)
from riskloom.session import run_concurrently
from riskloom.sources.tables import (
    STRICT_READ_OPTIONS,
    ReadOptions,
    read_materialized_transactions,
)
from riskloom.storage.scratch import materialize
from riskloom.storage.versions import Version, VersionedFolder

COUNTED_COLUMNS = (*CATEGORY_COLUMNS, *MARKET_COLUMNS)

Reports = dict[str, DataFrame]
Quartiles = dict[str, OrderStatistics]


def profile(
    spark: SparkSession,
    source: str,
    output: str,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> Version:
    """Publish one Parquet table per report and list the reports in the manifest.

    A report is skipped if the source lacks its columns. Moments are computed along with the quartiles,
    and the reports share scans wherever their aggregations can be combined.
    """
    transactions = read_materialized_transactions(spark, source, options)
    quartiles = profiling.compute_quartiles(
        transactions, profiling.get_numeric_columns(transactions)
    )
    with VersionedFolder(spark, output).publish() as version:

        def write_reports(
            builder: Callable[[DataFrame, Quartiles], Reports],
        ) -> list[str]:
            reports = builder(transactions, quartiles)
            for name, report in reports.items():
                report.write.parquet(version.path(name))
            return list(reports)

        builders = (
            _build_summary_reports,
            _build_preview_report,
            _build_count_reports,
            _build_density_report,
            _build_outlier_report,
        )
        report_names = run_concurrently(
            spark, *(partial(write_reports, builder) for builder in builders)
        )
        version.notes.update(
            source=source, reports=[name for names in report_names for name in names]
        )
    return version


def _build_summary_reports(transactions: DataFrame, quartiles: Quartiles) -> Reports:
    """Build the summary, correlation and box plot reports from a single aggregation."""
    numeric_cols = profiling.get_numeric_columns(transactions)
    aggregates = profiling.completeness_aggs(transactions) + (
        [profiling.pairwise_correlation_agg(numeric_cols)] if numeric_cols else []
    )
    if "amount" in numeric_cols:
        aggregates.append(
            F.struct(*_get_amount_box_plot(quartiles).aggregates()).alias("box")
        )
    totals_df = materialize(transactions.agg(*aggregates))
    totals = totals_df.first()
    reports = {"summary": profiling.summarize_columns(transactions, totals, quartiles)}
    if numeric_cols:
        reports["correlations"] = profiling.build_correlation_matrix(
            transactions.sparkSession, totals, numeric_cols
        )
    return reports | (
        {"box_statistics": totals_df.select("box.*")}
        if "amount" in numeric_cols
        else {}
    )


def _build_preview_report(transactions: DataFrame, _: Quartiles) -> Reports:
    """Build the preview from collected rows, since writing a ``limit`` directly would open every file."""
    rows = profiling.preview(transactions).toArrow()
    return {
        "preview": transactions.sparkSession.createDataFrame(rows, transactions.schema)
    }


def _build_count_reports(transactions: DataFrame, quartiles: Quartiles) -> Reports:
    """Build the histograms and categorical value counts from a shared aggregation."""
    bins = EvenBins.over(_get_money_moments(transactions, quartiles))
    category_cols = {
        name: present(transactions.schema[name])
        for name in COUNTED_COLUMNS
        if name in transactions.columns
    }
    if not bins.edges and not category_cols:
        return {}
    counts = profiling.count_values(transactions, bins.numbers() | category_cols)
    reports = {"histograms": bins.histograms(counts)} if bins.edges else {}
    if category_cols:
        reports["value_counts"] = profiling.rank_counts(
            counts.filter(F.col("column_name").isin(*category_cols))
        )
    return reports


def _build_density_report(transactions: DataFrame, quartiles: Quartiles) -> Reports:
    moments = _get_money_moments(transactions, quartiles)
    return (
        {
            "densities": compute_density_curves(
                transactions, list(moments), moments=moments
            )
        }
        if moments
        else {}
    )


def _build_outlier_report(transactions: DataFrame, quartiles: Quartiles) -> Reports:
    if "amount" not in profiling.get_numeric_columns(transactions):
        return {}
    id_cols = [
        name
        for name in ("transaction_id", CUSTOMER_KEY)
        if name in transactions.columns
    ]
    return {
        "outliers": _get_amount_box_plot(quartiles).outliers(
            transactions.select(*id_cols, "amount")
        )
    }


def _get_amount_box_plot(quartiles: Quartiles) -> Box:
    return Box.from_quartiles("amount", quartiles.get("amount"))


def _get_money_moments(
    transactions: DataFrame, quartiles: Quartiles
) -> dict[str, Moments]:
    money_cols = [
        name
        for name in MONEY_COLUMNS
        if name in profiling.get_numeric_columns(transactions)
    ]
    return {
        name: quartiles[name].moments if name in quartiles else EMPTY_MOMENTS
        for name in money_cols
    }
