"""Query plans for scoring customers and requests with registered models and monitoring the results."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import score
from riskloom.operators import monitoring, portfolio
from riskloom.operators.customers import customer_features
from riskloom.operators.timeline import build_monthly_snapshots
from riskloom.plans.inputs import raw_transactions, registry, score_requests
from riskloom.schema import CUSTOMER_KEY, FEATURES, TARGET
from riskloom.sources import requests
from riskloom.sources.tables import table_path
from riskloom.storage.scratch import new_scratch_path


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its typed fields, or all validation errors if it is rejected."""
    return requests.validate_requests(score_requests(spark, data_dir)).drop(
        "received_at", "payload"
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch scoring job and return its output."""
    output_version = score.score_requests(
        spark,
        table_path(data_dir, "score_requests"),
        table_path(data_dir, "risk_models"),
        new_scratch_path(spark, "answers"),
    )
    results_df = score.read_scoring_results(spark, output_version.path("answers"))
    return results_df.select(
        "request_id", "accepted", CUSTOMER_KEY, "risk_score", TARGET
    )


def predict_with_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction job with the latest model and return each customer's class and risk band."""
    output_version = score.predict(
        spark,
        table_path(data_dir, "raw_transactions"),
        table_path(data_dir, "risk_models"),
        new_scratch_path(spark, "predictions"),
    )
    return spark.read.parquet(output_version.path("predictions")).select(
        CUSTOMER_KEY, "model_version", "predicted", "risk_band"
    )


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's margin, probability and decision for every customer."""
    return (
        registry(spark, data_dir)
        .serving()
        .decide(_load_customer_features(spark, data_dir))
        .drop(*FEATURES)
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked feature contributions to each customer's margin."""
    return (
        registry(spark, data_dir)
        .serving()
        .explain(_load_customer_features(spark, data_dir))
    )


def riskiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk customers, each with their top contributing feature."""
    return (
        registry(spark, data_dir)
        .serving()
        .riskiest(_load_customer_features(spark, data_dir))
    )


def risk_exposure_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exposure by product category, channel and risk band."""
    return portfolio.compute_exposure_by_category(
        raw_transactions(spark, data_dir), registry(spark, data_dir).serving()
    )


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month customer migration between risk bands."""
    model = registry(spark, data_dir).serving()
    return portfolio.compute_band_migration(
        build_monthly_snapshots(raw_transactions(spark, data_dir)), model
    )


def request_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected requests by day, field and reason to help identify faulty clients."""
    return monitoring.summarize_rejections(
        requests.validate_requests(score_requests(spark, data_dir))
    )


def model_swap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the serving and latest models' decisions on past valid requests."""
    model_registry = registry(spark, data_dir)
    return monitoring.compute_swap_matrix(
        _load_valid_requests(spark, data_dir),
        model_registry.serving(),
        model_registry.latest(),
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bin drift of request features, using the customer portfolio as the baseline."""
    return monitoring.compute_feature_drift(
        _load_customer_features(spark, data_dir), _load_valid_requests(spark, data_dir)
    )


def request_history_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's decision with one based on the customer's transaction history."""
    model = registry(spark, data_dir).serving()
    return monitoring.compare_request_and_history_scores(
        _load_valid_requests(spark, data_dir), raw_transactions(spark, data_dir), model
    )


def _load_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_features(raw_transactions(spark, data_dir))


def _load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.filter_valid_requests(score_requests(spark, data_dir))
