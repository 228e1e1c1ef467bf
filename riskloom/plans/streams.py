"""Query plans that run each streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.outliers import Box
from riskloom.plans.inputs import raw_transactions, registry
from riskloom.schema import FEED_SCHEMA, REQUEST_SCHEMA
from riskloom.sources.tables import table_path
from riskloom.storage.scratch import new_scratch_path
from riskloom.streaming import requests, rescoring, transactions
from riskloom.streaming.runner import read_stream


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's response to every valid request."""
    output_path = new_scratch_path(spark, "answers")
    model = registry(spark, data_dir).serving()
    requests.start_answering(
        _read_request_stream(spark, data_dir), model, output_path
    ).awaitTermination()
    return (
        requests.read_scoring_responses(spark, output_path)
        .filter("accepted")
        .drop("accepted", "errors", "payload")
    )


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest decision for each customer."""
    output_path = new_scratch_path(spark, "decisions")
    model = registry(spark, data_dir).serving()
    requests.start_latest_decisions(
        _read_request_stream(spark, data_dir), model, output_path
    ).awaitTermination()
    return requests.read_latest_decisions(spark, output_path)


def stream_scoring_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly scoring metrics: request volume, rejections, high-risk decisions and mean score."""
    output_path = new_scratch_path(spark, "hourly")
    model = registry(spark, data_dir).serving()
    requests.start_hourly_figures(
        _read_request_stream(spark, data_dir), model, output_path
    ).awaitTermination()
    return requests.read_hourly_figures(spark, output_path)


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer features from the transaction feed, deduplicated by message ID."""
    output_path = new_scratch_path(spark, "customers")
    transactions.start_customer_features(
        _read_transaction_stream(spark, data_dir), output_path
    ).awaitTermination()
    return transactions.read_customer_features(spark, output_path)


def stream_rescore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore customers in the feed and return their old and new scores, flagging class changes."""
    output_path = new_scratch_path(spark, "rescored")
    model = registry(spark, data_dir).serving()
    history_df = raw_transactions(spark, data_dir)
    rescoring.start_rescoring(
        _read_transaction_stream(spark, data_dir), history_df, model, output_path
    ).awaitTermination()
    return rescoring.read_scores(spark, output_path)


def stream_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per message whose amount is outside the IQR fences fitted on historical data."""
    output_path = new_scratch_path(spark, "alerts")
    iqr_stats = Box.fit(raw_transactions(spark, data_dir))
    transactions.start_outlier_alerts(
        _read_transaction_stream(spark, data_dir), iqr_stats, output_path
    ).awaitTermination()
    return transactions.read_outlier_alerts(spark, output_path)


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "score_requests"), REQUEST_SCHEMA)


def _read_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "transaction_feed"), FEED_SCHEMA)
