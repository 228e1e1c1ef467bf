"""Loaders for the input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.labels import build_training_table
from riskloom.operators.segments import Segmentation
from riskloom.sources.registry import ModelRegistry
from riskloom.sources.tables import read_table, table_path


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw, unlabelled transactions."""
    return read_table(spark, data_dir, "raw_transactions")


def labeled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled transactions used for training."""
    return read_table(spark, data_dir, "labeled_transactions")


def load_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features and target, built from the labelled transactions."""
    return build_training_table(labeled_transactions(spark, data_dir)).rows


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scoring service requests."""
    return read_table(spark, data_dir, "score_requests")


def registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Return the registry of saved risk models."""
    return ModelRegistry(spark, table_path(data_dir, "risk_models"))


def load_segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    """Load the segmentation from its saved centroids."""
    return Segmentation.from_table(read_table(spark, data_dir, "segment_centers"))
