"""Queries for transaction-level and customer-level feature engineering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite
from riskloom.functions.times import transaction_time
from riskloom.jobs.feature_store import FeatureStore
from riskloom.jobs.prepare import prepare
from riskloom.operators import customers
from riskloom.operators.binning import with_quantile_bins
from riskloom.operators.profiling import compute_correlations
from riskloom.operators.segments import standardize_measures
from riskloom.operators.timeline import build_monthly_snapshots, with_time_features
from riskloom.plans.inputs import raw_transactions
from riskloom.schema import CUSTOMER_KEY, FEATURES, RFM_MEASURES
from riskloom.sources.tables import read_table, read_transactions, table_path
from riskloom.storage.scratch import new_scratch_path


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation job and read back its CSV output."""
    output_path = new_scratch_path(spark, "prepared")
    prepare(spark, table_path(data_dir, "raw_transactions"), output_path)
    return read_transactions(spark, output_path)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's raw and parsed timestamp, with its hour, day, month and year."""
    timestamps = raw_transactions(spark, data_dir).select(
        "transaction_id", "transaction_start_time"
    )
    return with_time_features(timestamps, parsed_as="started_at")


def snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two reference timestamps for recency: the latest transaction time and one day later."""
    transactions = raw_transactions(spark, data_dir)
    latest_time_df = transactions.agg(
        F.max(transaction_time(transactions)).alias("latest_time")
    )
    return latest_time_df.selectExpr(
        "latest_time", "latest_time + INTERVAL 1 DAY AS snapshot_time"
    )


def attach_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with the per-customer sum, mean, count and standard deviation of amounts."""
    amounts = raw_transactions(spark, data_dir).select(
        "transaction_id", CUSTOMER_KEY, finite("amount").alias("amount")
    )
    return customers.attach_customer_stats(amounts)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five model features for each customer."""
    return customers.customer_features(raw_transactions(spark, data_dir))


def customer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last transaction timestamps and activity span in days."""
    spans = customers.with_active_days(
        customers.summarize_customers(raw_transactions(spark, data_dir))
    )
    return spans.filter(F.isnotnull(CUSTOMER_KEY)).select(
        CUSTOMER_KEY, "first_transaction", "last_transaction", "active_days"
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and standardised recency, frequency and monetary (RFM) measures for each customer."""
    return standardize_measures(
        customers.rfm_measures(raw_transactions(spark, data_dir))
    )


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a quintile (1 to 5) for recency, frequency and monetary value."""
    measures = customers.rfm_measures(raw_transactions(spark, data_dir))
    return with_quantile_bins(measures, RFM_MEASURES, decimals=2).drop(*RFM_MEASURES)


def customer_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate feature correlations to detect collinearity, which makes model coefficients unstable."""
    candidate_features = [*FEATURES, "frequency", "active_days"]
    features_df = customers.build_customer_table(
        raw_transactions(spark, data_dir), candidate_features
    )
    return compute_correlations(features_df, candidate_features).toDF(
        "feature_a", "feature_b", "customers", "correlation"
    )


def monthly_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time snapshots of customer features as of each month end."""
    return build_monthly_snapshots(raw_transactions(spark, data_dir))


def refresh_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature store from historical transactions, merge in the feed and return the updated features."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    store.build(raw_transactions(spark, data_dir))
    store.merge(read_table(spark, data_dir, "transaction_feed"))
    return store.features().select(CUSTOMER_KEY, *FEATURES)
