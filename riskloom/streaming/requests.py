"""Structured Streaming jobs for scoring requests.

These jobs use no watermark, so late requests are never dropped. Their state is one row per
customer or per hour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.jobs import score
from riskloom.operators.monitoring import compute_hourly_metrics, get_latest_decisions
from riskloom.operators.scoring import RiskModel
from riskloom.schema import CUSTOMER_KEY
from riskloom.sources.requests import filter_valid_requests, validate_requests
from riskloom.streaming.runner import (
    data_path,
    start_appending,
    start_upserting,
    get_output_table,
)


def start_answering(
    requests: DataFrame, model: RiskModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Write one result per request: responses to partition ``accepted=true``, rejections to ``accepted=false``."""
    return start_appending(
        score.build_responses(requests, model), output, every, "accepted"
    )


def read_scoring_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses written so far by :func:`start_answering`."""
    return score.read_scoring_results(spark, data_path(output))


def read_jsonl_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses for a JSON Lines stream, including each request's source ``file_name``."""
    return score.read_scoring_results(
        spark, data_path(output), score.LINE_METADATA_SCHEMA
    )


def start_latest_decisions(
    requests: DataFrame, model: RiskModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each customer's latest decision. An older request that arrives late only updates the count."""
    return start_upserting(
        get_latest_decisions(filter_valid_requests(requests), model),
        output,
        every,
        CUSTOMER_KEY,
    )


def read_latest_decisions(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_latest_decisions`."""
    return get_output_table(spark, output, CUSTOMER_KEY).read()


def start_hourly_figures(
    requests: DataFrame, model: RiskModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert request volume, rejections, high-risk decisions and mean score for each clock hour."""
    return start_upserting(
        compute_hourly_metrics(validate_requests(requests), model),
        output,
        every,
        "hour_start",
    )


def read_hourly_figures(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_hourly_figures`."""
    return get_output_table(spark, output, "hour_start").read()
