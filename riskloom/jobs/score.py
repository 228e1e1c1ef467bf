"""Batch scoring of JSON requests or of all customers in a transaction table."""

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.customers import materialize_summary
from riskloom.operators.scoring import RiskModel
from riskloom.schema import CUSTOMER_KEY, FEATURES, TARGET, require_columns
from riskloom.session import run_concurrently
from riskloom.sources.registry import SERVING_ALIAS, ModelRegistry
from riskloom.sources.requests import read_requests, validate_requests
from riskloom.sources.tables import STRICT_READ_OPTIONS, ReadOptions, read_transactions
from riskloom.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

# Columns that identify a request read from a table or from a line of a streamed file, respectively.
REQUEST_METADATA_SCHEMA = "request_id bigint, received_at timestamp_ntz"
LINE_METADATA_SCHEMA = "file_name string"

_RESPONSE_SCHEMA = (
    "customer_id string, model_version bigint, risk_score double, is_high_risk boolean,"
    " errors array<string>, payload string, accepted boolean"
)


def build_responses(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Return one response per batch or streaming request: a decision, or the errors and payload if rejected."""
    accepted = F.col("accepted")
    return model.decide(validate_requests(requests)).select(
        *requests.drop("payload").columns,
        CUSTOMER_KEY,
        model.version_column(),
        "risk_score",
        TARGET,
        "errors",
        F.when(~accepted, F.col("payload")).alias("payload"),
        accepted,
    )


def read_scoring_results(
    spark: SparkSession, path: str, metadata_schema: str = REQUEST_METADATA_SCHEMA
) -> DataFrame:
    """Read the responses and rejected requests written by the batch or streaming job."""
    return spark.read.schema(f"{metadata_schema}, {_RESPONSE_SCHEMA}").parquet(path)


def score_requests(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    alias: str = SERVING_ALIAS,
) -> Version:
    """Score requests from a Parquet table or JSON Lines files with the model that ``alias`` points to.

    The ``answers`` output is partitioned into ``accepted=true`` for responses and ``accepted=false`` for
    rejected requests and their errors. A single write produces both, so each payload is parsed once.
    """
    model = ModelRegistry(spark, registry).serving(alias)
    responses = build_responses(read_requests(spark, source), model)
    with VersionedFolder(spark, output).publish() as version:
        responses.write.partitionBy("accepted").parquet(version.path("answers"))
        counts = dict(
            read_scoring_results(spark, version.path("answers"))
            .groupBy("accepted")
            .count()
            .collect()
        )
        version.notes.update(
            source=source,
            model_version=model.version,
            accepted=counts.get(True, 0),
            rejected=counts.get(False, 0),
        )
    return version


def predict(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    options: ReadOptions = STRICT_READ_OPTIONS,
) -> Version:
    """Publish each customer's score, class and risk band from the latest model as ``predictions``.

    Customers that cannot be scored are kept, with ``no_time`` or ``no_amount`` as the ``unscored_reason``.
    The manifest counts these customers and the unparseable timestamps, which helps detect a wrong time format.
    """
    model = ModelRegistry(spark, registry).latest()
    # Keep timestamps as strings until the aggregation so that parse failures can be counted.
    transactions = read_transactions(
        spark, source, dataclasses.replace(options, time_format=None)
    )
    require_columns(transactions, CUSTOMER_KEY, "amount")
    summary = materialize_summary(
        transactions,
        [*FEATURES, "last_transaction", "unreadable_times"],
        options.time_format,
    )
    reason = F.when(F.isnull("last_transaction"), "no_time").when(
        F.isnull("average_amount"), "no_amount"
    )
    summary = summary.withColumn(
        "unscored_reason", F.when(F.isnotnull(CUSTOMER_KEY), reason)
    )
    predictions = model.predict(summary.filter(F.isnotnull(CUSTOMER_KEY))).select(
        CUSTOMER_KEY,
        "model_version",
        "risk_score",
        "predicted",
        "risk_band",
        "last_transaction",
        "recency_days",
        "unscored_reason",
    )
    quality_metrics = summary.selectExpr(
        "coalesce(sum(unreadable_times), 0) AS unreadable_times",
        "count(unscored_reason) AS unscored_customers",
    )
    with VersionedFolder(spark, output).publish() as version:
        counts, _ = run_concurrently(
            spark,
            quality_metrics.first,
            lambda: predictions.write.parquet(version.path("predictions")),
        )
        version.notes.update(
            source=source, model_version=model.version, **counts.asDict()
        )
    if any(counts):
        log.warning(
            "%s has %d unreadable times, and %d customers are unscored", source, *counts
        )
    return version
