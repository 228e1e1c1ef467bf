"""Queries for customer segmentation and proxy labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import labels
from riskloom.operators.customers import build_customer_table, rfm_measures
from riskloom.operators.joins import join_lookup
from riskloom.operators.segments import cluster_customers, sweep_segment_counts
from riskloom.operators.series import union
from riskloom.plans.inputs import (
    labeled_transactions,
    raw_transactions,
    load_segmentation,
)
from riskloom.schema import CUSTOMER_KEY, FEATURES, RFM_MEASURES, TARGET
from riskloom.sources.tables import read_table

_RANK_COLUMNS = ("recency_days", "total_amount")


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with a valid timestamp into three segments and label the lowest-spending one high risk."""
    return cluster_customers(
        _load_rfm_measures(spark, data_dir).dropna(subset=["recency"])
    ).drop(*RFM_MEASURES)


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best clustering for each k from 2 to 8 to evaluate the choice of three segments."""
    return sweep_segment_counts(_load_rfm_measures(spark, data_dir))


def assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest saved centroid."""
    return (
        load_segmentation(spark, data_dir)
        .assign(_load_rfm_measures(spark, data_dir))
        .drop(*RFM_MEASURES)
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, mean RFM measures and high-risk flag for each saved segment."""
    return load_segmentation(spark, data_dir).profiles(
        _load_rfm_measures(spark, data_dir)
    )


def refine_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the saved centroids on the current customers until convergence."""
    centroids = load_segmentation(spark, data_dir).refine(
        _load_rfm_measures(spark, data_dir)
    )
    return centroids.drop(*(f"{name}_scale" for name in RFM_MEASURES))


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each transaction using the saved segmentation, without reclustering."""
    transactions = raw_transactions(spark, data_dir)
    customers = build_customer_table(transactions, [*RFM_MEASURES, "row_count"])
    customer_labels = (
        load_segmentation(spark, data_dir)
        .label(customers)
        .select(CUSTOMER_KEY, "segment_id", TARGET)
    )
    return join_lookup(
        transactions.select("transaction_id", CUSTOMER_KEY),
        customer_labels,
        CUSTOMER_KEY,
        customers,
    )


def rank_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the top 10% of customers as high risk, using a score that combines recency and spending ranks."""
    return labels.with_rank_labels(
        build_customer_table(raw_transactions(spark, data_dir), _RANK_COLUMNS)
    ).drop(*_RANK_COLUMNS)


def approx_rank_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign risk labels from sketch-based approximate ranks, for datasets too large to rank exactly."""
    customers = build_customer_table(raw_transactions(spark, data_dir), _RANK_COLUMNS)
    return labels.with_approximate_rank_labels(customers).drop(*_RANK_COLUMNS)


def customer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the provided labels by customer: high risk if any of their transactions is high risk."""
    return labels.aggregate_customer_labels(
        labeled_transactions(spark, data_dir)
    ).withColumnRenamed("given_label", TARGET)


def label_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transaction table has enough positive labels for training."""

    def compute_sufficiency(table_name: str) -> DataFrame:
        counts = labels.compute_label_sufficiency(
            labels.aggregate_customer_labels(read_table(spark, data_dir, table_name))
        )
        return counts.select(F.lit(table_name).alias("table_name"), "*")

    return union(
        [
            compute_sufficiency(name)
            for name in (
                "raw_transactions",
                "labeled_transactions",
                "pilot_transactions",
            )
        ]
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features, target and label source (provided or rank-based)."""
    table = labels.build_training_table(labeled_transactions(spark, data_dir))
    return table.rows.select(
        CUSTOMER_KEY, *FEATURES, TARGET, F.lit(table.label_source).alias("label_source")
    )


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement among the two proxy labels and the provided labels."""
    return labels.compute_label_agreement(
        labeled_transactions(spark, data_dir), load_segmentation(spark, data_dir)
    )


def _load_rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_measures(raw_transactions(spark, data_dir))
