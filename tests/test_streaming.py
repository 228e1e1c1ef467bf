"""Streaming jobs must match the batch result regardless of micro-batch boundaries or restarts."""

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom import cli
from riskloom.functions.columns import create_local_df
from riskloom.operators.outliers import Box
from riskloom.plans import inputs, streams_sql
from riskloom.plans.shared_sql import VALIDATED_REQUESTS
from riskloom.schema import FEED_SCHEMA, REQUEST_SCHEMA
from riskloom.sources.requests import REQUEST_FIELDS
from riskloom.sources.tables import table_path
from riskloom.storage import filesystem
from riskloom.storage.versions import VersionedFolder
from riskloom.streaming import requests, rescoring, transactions
from riskloom.streaming.runner import STATE_STORE_SETTINGS, read_stream
from tests.comparing import assert_matches_sql, assert_rows_equal

SCHEMAS = {"score_requests": REQUEST_SCHEMA, "transaction_feed": FEED_SCHEMA}


@dataclass
class StreamingJobCase:
    table: str
    start: Callable
    needs: tuple[str, ...]
    read: Callable
    sql: str


def read_responses(spark, output):
    return (
        requests.read_scoring_responses(spark, output)
        .filter("accepted")
        .drop("accepted", "errors", "payload")
    )


JOB_CASES = [
    StreamingJobCase(
        "score_requests",
        requests.start_answering,
        ("model",),
        read_responses,
        streams_sql.RESPONSES_SQL,
    ),
    StreamingJobCase(
        "score_requests",
        requests.start_latest_decisions,
        ("model",),
        requests.read_latest_decisions,
        streams_sql.LATEST_DECISIONS_SQL,
    ),
    StreamingJobCase(
        "score_requests",
        requests.start_hourly_figures,
        ("model",),
        requests.read_hourly_figures,
        streams_sql.HOURLY_FIGURES_SQL,
    ),
    StreamingJobCase(
        "transaction_feed",
        transactions.start_customer_features,
        (),
        transactions.read_customer_features,
        streams_sql.FEED_FEATURES_SQL,
    ),
    StreamingJobCase(
        "transaction_feed",
        transactions.start_outlier_alerts,
        ("box",),
        transactions.read_outlier_alerts,
        streams_sql.OUTLIER_ALERTS_SQL,
    ),
    StreamingJobCase(
        "transaction_feed",
        rescoring.start_rescoring,
        ("history", "model"),
        rescoring.read_scores,
        streams_sql.RESCORED_CUSTOMERS_SQL,
    ),
]


def write_input_files(data_dir: str, table: str, input_dir, *parts: int) -> None:
    """Shuffle a table, split it into three parts and write the selected parts to the input directory."""
    rows = pq.read_table(table_path(data_dir, table))
    input_dir.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            rows.take(np.random.default_rng(0).permutation(len(rows))[part::3]),
            input_dir / f"{part}.parquet",
        )


@pytest.mark.parametrize("job", JOB_CASES, ids=lambda job: job.start.__name__)
def test_matches_batch_result_after_out_of_order_input_restart_and_replay(
    spark, awkward_dir, tmp_path, job
):
    history_df = inputs.raw_transactions(spark, awkward_dir)
    arg_factories = {
        "model": inputs.registry(spark, awkward_dir).serving,
        "box": lambda: Box.fit(history_df),
        "history": lambda: history_df,
    }
    job_args = [arg_factories[name]() for name in job.needs]
    input_dir = tmp_path / "inbox"
    output = tmp_path / "output"

    def process_available_files() -> None:
        stream_df = read_stream(
            spark, str(input_dir), SCHEMAS[job.table], files_per_batch=1
        )
        job.start(stream_df, *job_args, str(output)).awaitTermination()

    write_input_files(awkward_dir, job.table, input_dir, 0, 1)
    process_available_files()
    # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
    for commit_file in (output / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    write_input_files(awkward_dir, job.table, input_dir, 2)
    process_available_files()

    assert_matches_sql(job.read(spark, str(output)), job.sql, awkward_dir)
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_failed_batch_write_is_retried_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    feed_df = read_stream(
        spark, table_path(awkward_dir, "transaction_feed"), FEED_SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(filesystem, "write_text", raise_disk_full)
        transactions.start_customer_features(feed_df, str(tmp_path)).awaitTermination()
    transactions.start_customer_features(feed_df, str(tmp_path)).awaitTermination()
    features_df = transactions.read_customer_features(spark, str(tmp_path))
    assert_matches_sql(features_df, streams_sql.FEED_FEATURES_SQL, awkward_dir)


def test_bulk_duplicates_are_dropped_before_state_store(spark, sample_dir, tmp_path):
    feed_table = pq.read_table(table_path(sample_dir, "transaction_feed"))
    pq.write_table(
        feed_table.take([0] * 50_000 + list(range(len(feed_table)))),
        tmp_path / "feed.parquet",
    )
    stream_df = read_stream(spark, f"{tmp_path}/feed.parquet", FEED_SCHEMA)
    query = transactions.start_customer_features(stream_df, f"{tmp_path}/output")
    query.awaitTermination()

    [dedupe_operator] = [
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    ]
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 50
    features_df = transactions.read_customer_features(spark, f"{tmp_path}/output")
    assert_matches_sql(features_df, streams_sql.FEED_FEATURES_SQL, sample_dir)


def test_running_query_scores_or_rejects_every_request(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output = f"{tmp_path}/output"
    input_dir.mkdir()
    model = inputs.registry(spark, awkward_dir).serving()
    query = requests.start_answering(
        read_stream(spark, str(input_dir), REQUEST_SCHEMA),
        model,
        output,
        every="1 second",
    )
    try:
        inputs.score_requests(spark, awkward_dir).write.mode("append").parquet(
            str(input_dir)
        )
        # The first call may return early if a trigger listed the input directory just before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    responses_df = requests.read_scoring_responses(spark, output).select(
        "request_id", "accepted", "errors"
    )
    assert_matches_sql(
        responses_df,
        f"SELECT request_id, accepted, errors FROM {VALIDATED_REQUESTS}",
        awkward_dir,
    )


def test_restart_with_different_model_rescores_all_customers_without_history_input(
    spark, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output = f"{tmp_path}/output"
    registry = inputs.registry(spark, awkward_dir)
    history_df = inputs.raw_transactions(spark, awkward_dir)
    for parts, seed_df, model in (
        ((0, 1), history_df, registry.latest()),
        ((2,), history_df.limit(0), registry.serving()),
    ):
        write_input_files(awkward_dir, "transaction_feed", input_dir, *parts)
        rescoring.start_rescoring(
            read_stream(spark, str(input_dir), FEED_SCHEMA), seed_df, model, output
        ).awaitTermination()
    assert_matches_sql(
        rescoring.read_scores(spark, output),
        streams_sql.RESCORED_CUSTOMERS_SQL,
        awkward_dir,
    )


def test_jsonl_requests_are_processed_exactly_once_across_restart(
    spark, awkward_dir, tmp_path
):
    # Synthetic request; a truncated copy is also sent as a malformed payload.
    request = json.dumps(
        {field.name: 1 for field in REQUEST_FIELDS} | {"CustomerId": "c"}
    )
    input_dir = tmp_path / "inbox"
    output = f"{tmp_path}/output"
    input_dir.mkdir()
    args = cli.parse_args(
        [
            "stream-score",
            str(input_dir),
            table_path(awkward_dir, "risk_models"),
            output,
            "--json-lines",
        ]
    )
    for name, lines in (
        ("1.jsonl", [request[:-9], request, " ", request]),
        ("2.jsonl", ["", request]),
    ):
        (input_dir / name).write_text("\n".join(lines))
        args.run(spark, args)
    assert_rows_equal(
        requests.read_jsonl_responses(spark, output).selectExpr(
            "right(file_name, 7)", "customer_id", "errors", "payload"
        ),
        [
            ("1.jsonl", None, ["payload:malformed"], request[:-9]),
            *((name, "c", [], None) for name in ("1.jsonl", "1.jsonl", "2.jsonl")),
        ],
    )


def test_small_batch_avoids_full_history_scan(spark, awkward_dir, tmp_path):
    history_df = spark.range(300_000).selectExpr(
        "'c' || id AS customer_id", "1D AS amount", "'' AS transaction_time"
    )
    feed_df = read_stream(
        spark, table_path(awkward_dir, "transaction_feed"), FEED_SCHEMA
    )
    model = inputs.registry(spark, awkward_dir).serving()
    rescoring.start_rescoring(
        feed_df, history_df, model, str(tmp_path)
    ).awaitTermination()

    lookup_keys_df = create_local_df(
        spark, [("c7",), ("c299999",), ("new",)], "customer_id string"
    )
    matched_df = rescoring.read_customer_history(
        lookup_keys_df, VersionedFolder(spark, f"{tmp_path}/history").current()
    )
    assert {row.customer_id for row in matched_df.collect()} == {"c7", "c299999"}
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000
