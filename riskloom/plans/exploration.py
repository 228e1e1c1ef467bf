"""Queries for exploratory data analysis of the raw transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df
from riskloom.functions.numbers import finite
from riskloom.jobs.profile import COUNTED_COLUMNS, profile
from riskloom.operators import profiling
from riskloom.operators.distributions import compute_density_curves, histograms
from riskloom.operators.outliers import Box
from riskloom.operators.preprocessing import fill_missing_category
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.operators.ranking import with_percentile_ranks
from riskloom.plans.inputs import raw_transactions
from riskloom.schema import CUSTOMER_KEY, MONEY_COLUMNS
from riskloom.sources.tables import table_path
from riskloom.storage.scratch import new_scratch_path

_PERCENTILES = [percent / 100 for percent in range(1, 100)]


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full profiling job and return its per-column summary."""
    reports = profile(
        spark,
        table_path(data_dir, "raw_transactions"),
        new_scratch_path(spark, "profile"),
    )
    return spark.read.parquet(reports.path("summary"))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and missing value count, computed in a single pass."""
    return profiling.profile_table(raw_transactions(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five transactions with the lowest IDs as a preview."""
    transactions = raw_transactions(spark, data_dir)
    return profiling.preview(transactions, order=transactions.columns)


def amount_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each monetary column."""
    return histograms(raw_transactions(spark, data_dir), MONEY_COLUMNS)


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monetary column's Gaussian kernel density estimate (KDE), raw and scaled to histogram counts."""
    return compute_density_curves(raw_transactions(spark, data_dir), MONEY_COLUMNS)


def approx_amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each KDE curve to within 1% of its peak density, using one kernel per group of nearby values."""
    curves = compute_density_curves(
        raw_transactions(spark, data_dir), MONEY_COLUMNS, approximate=True
    )
    return curves.drop("scaled_count")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for product category, channel, currency and country."""
    return profiling.value_counts(raw_transactions(spark, data_dir), COUNTED_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the numeric columns."""
    transactions = raw_transactions(spark, data_dir)
    return profiling.compute_correlations(
        transactions, profiling.get_numeric_columns(transactions)
    )


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for amounts: quartiles, IQR fences, whiskers and outlier counts."""
    transactions = raw_transactions(spark, data_dir)
    return Box.fit(transactions).statistics(transactions)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount is outside the IQR fences."""
    transactions = raw_transactions(spark, data_dir).select(
        "transaction_id", CUSTOMER_KEY, "amount"
    )
    return Box.fit(transactions).outliers(transactions)


def category_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quantiles of amounts by product category."""
    category_column = "product_category"
    transactions = raw_transactions(spark, data_dir).withColumn(
        category_column, fill_missing_category(category_column)
    )
    return profiling.summarize_groups(transactions, category_column, "amount")


def varying_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact distinct count and whether it is usable as a predictor."""
    transactions = raw_transactions(spark, data_dir)
    is_candidate = F.col("column_name").isin(
        profiling.get_predictor_columns(transactions)
    )
    return profiling.count_distinct_values(transactions).withColumn(
        "is_predictor", F.col("varies") & is_candidate
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to cheaply distinguish IDs from categorical columns."""
    return profiling.estimate_distinct_counts(raw_transactions(spark, data_dir))


def amount_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentile rank of each transaction amount, using the average rank for ties."""
    amounts = raw_transactions(spark, data_dir).select(
        "transaction_id", CUSTOMER_KEY, finite("amount").alias("amount")
    )
    return with_percentile_ranks(amounts, {"amount": "amount_rank"})


def exact_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 1 to 99 of each monetary column, with linear interpolation."""
    quantiles_by_column = compute_exact_quantiles(
        raw_transactions(spark, data_dir), MONEY_COLUMNS, _PERCENTILES
    )
    rows = [
        (name, percent, quantiles.count, quantiles.quantile(level))
        for name, quantiles in quantiles_by_column.items()
        for percent, level in enumerate(_PERCENTILES, start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, level_pct int, value_count bigint, quantile double",
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of each monetary column, with rank error below 0.1%."""
    quantiles_by_column = compute_exact_quantiles(
        raw_transactions(spark, data_dir),
        MONEY_COLUMNS,
        _PERCENTILES,
        rank_error=0.0009,
    )
    rows = [
        (name, percent, quantiles.count, quantiles.nearest_rank(level))
        for name, quantiles in quantiles_by_column.items()
        for percent, level in enumerate(_PERCENTILES, start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, level_pct int, value_count bigint, estimate double",
    )
