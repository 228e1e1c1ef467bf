"""Command-line interface with one subcommand per job. Each prints a JSON run summary."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.errors import RiskloomError
from riskloom.jobs.encode import apply_preprocessor, encode_with_woe
from riskloom.jobs.exchange import export_transactions, ingest_exports, load_files
from riskloom.jobs.feature_store import FeatureStore
from riskloom.jobs.prepare import prepare
from riskloom.jobs.profile import profile
from riskloom.jobs.release import release_model
from riskloom.jobs.retrain import retrain
from riskloom.jobs.score import predict, score_requests
from riskloom.jobs.train import train
from riskloom.operators.outliers import Box
from riskloom.plans.catalog import QUERIES
from riskloom.schema import FEED_SCHEMA, REQUEST_SCHEMA, TRANSACTION_SCHEMA
from riskloom.session import build_session
from riskloom.sources.registry import SERVING_ALIAS, ModelRegistry
from riskloom.sources.tables import ReadOptions, read_parquet, read_transactions
from riskloom.storage.scratch import clear_scratch
from riskloom.storage.versions import Version, VersionedFolder
from riskloom.streaming import requests, rescoring, transactions
from riskloom.streaming.runner import read_line_stream, read_stream

Summary = dict[str, Any]

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "source": {
        "help": "transactions: Parquet, headered CSV, or another job's output folder"
    },
    "exports": {"help": "CSV export files, or a Parquet table of their lines"},
    "requests": {
        "help": "Parquet with request_id, received_at and a JSON payload, or JSON Lines"
    },
    "feed": {
        "help": "Parquet with message_id, received_at and the transaction columns"
    },
    "registry": {"help": "the model registry's folder"},
    "files": {"help": "headered CSV files"},
    "models": {"help": "a Parquet table of models, which is only read"},
    "preprocessor": {"help": "a saved preprocessor, or the output folder of prepare"},
    "store": {"help": "the feature store's folder"},
    "output": {"help": "the folder for the results"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a ready-made query; see docs/queries.md",
    },
    "tables": {"help": "the folder that holds the standard tables"},
    "version": {"type": int, "help": "a registered model version"},
    "--alias": {
        "default": SERVING_ALIAS,
        "help": "the serving alias (default: %(default)s)",
    },
    "--register-as": {"metavar": "ALIAS", "help": "an alias for the new model version"},
    "--infer-schema": {
        "action": "store_true",
        "help": "infer all column types of a CSV source",
    },
    "--header": {
        "metavar": "LINE",
        "help": "the CSV header, if not every file begins with it",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--bad-lines": {
        "metavar": "FOLDER",
        "help": "set bad CSV lines aside there (default: fail at the first)",
    },
    "--time-format": {
        "metavar": "FORMAT",
        "help": "how times are written, e.g. 'DD/MM/YYYY hh:mm' (default: ISO)",
    },
    "--json-lines": {
        "action": "store_true",
        "help": "the requests arrive as JSON Lines files, not as Parquet",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, e.g. '1 minute' (default: catch up and stop)",
    },
}

# Source format options; see ReadOptions.
_FORMAT_FLAGS = ("--infer-schema", "--header", "--multi-line", "--time-format")
_READ_FLAGS = (*_FORMAT_FLAGS, "--bad-lines")

_commands: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], Summary], Sequence[str]]
] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job in its own Spark session and return the exit code."""
    args = parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            print(json.dumps(args.run(spark, args), indent=2))
        except RiskloomError as error:
            print(f"riskloom {args.command}: {error}", file=sys.stderr)
            return 1
        finally:
            clear_scratch(spark)
    return 0


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse CLI arguments, exposing the selected subcommand's handler as ``run(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Customer credit risk from transactions."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subcommands = parser.add_subparsers(
        dest="command", metavar="COMMAND", required=True
    )
    for name, (handler, arguments) in _commands.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subcommand.set_defaults(run=handler)
        for argument in (*arguments, *(_READ_FLAGS if "source" in arguments else ())):
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def _register_command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _commands[name] = (handler, arguments)
        return handler

    return register


@_register_command("profile", "source", "output")
def _profile(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Profile a transaction table."""
    return _summarize_version(
        profile(spark, args.source, args.output, _build_read_options(args))
    )


@_register_command("ingest", "exports", "output")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Ingest CSV exports into a typed table, quarantining invalid lines."""
    return _summarize_version(ingest_exports(spark, args.exports, args.output))


@_register_command("load", "files", "output", *_FORMAT_FLAGS)
def _load(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Load CSV files into a typed table, with a per-file reconciliation report."""
    return _summarize_version(
        load_files(spark, args.files, args.output, _build_read_options(args))
    )


@_register_command("export", "source", "output")
def _export(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Export transactions as CSV with a header row."""
    return _summarize_version(
        export_transactions(spark, args.source, args.output, _build_read_options(args))
    )


@_register_command("prepare", "source", "output")
def _prepare(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Add time features, customer statistics and a proxy risk label."""
    return _summarize_version(
        prepare(spark, args.source, args.output, _build_read_options(args))
    )


@_register_command("encode", "source", "preprocessor", "output")
def _encode(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Encode transactions as a feature matrix using a saved preprocessor."""
    return _summarize_version(
        apply_preprocessor(
            spark,
            args.source,
            args.preprocessor,
            args.output,
            _build_read_options(args),
        )
    )


@_register_command("evidence", "source", "output")
def _encode_woe(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Fit weights of evidence, report information values and encode the transactions."""
    return _summarize_version(
        encode_with_woe(spark, args.source, args.output, _build_read_options(args))
    )


@_register_command("train", "source", "registry", "--register-as")
def _train(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Tune, evaluate and register a model."""
    run = train(
        spark, args.source, args.registry, args.register_as, _build_read_options(args)
    )
    return {"model_version": run.model.version, **run.record}


@_register_command("start-registry", "models", "registry")
def _init_registry(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Initialize a registry from a table of existing models."""
    registry = ModelRegistry(spark, args.registry)
    registry.start_from(args.models)
    return {
        "latest_version": registry.latest().version,
        "serving_version": registry.serving().version,
    }


@_register_command("retrain", "source", "registry", "--alias")
def _retrain(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Train a new model and promote it if it outperforms the serving model on held-out customers."""
    result = retrain(
        spark, args.source, args.registry, args.alias, _build_read_options(args)
    )
    versions = {
        "old_version": result.old_version,
        "new_version": result.run.model.version,
    }
    return {
        **versions,
        "serving_version": result.winner,
        "old_auc": result.old_auc,
        **result.run.record,
    }


@_register_command("release", "exports", "registry", "output", "--register-as")
def _release(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Ingest, prepare, train and score in a single run, skipping steps that are up to date."""
    return _summarize_version(
        release_model(spark, args.exports, args.registry, args.output, args.register_as)
    )


@_register_command("promote", "registry", "version", "--alias")
def _promote(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Promote a model version to serving, or roll back to an earlier one."""
    return {
        "model_version": ModelRegistry(spark, args.registry)
        .promote(args.version, args.alias)
        .version
    }


@_register_command("predict", "source", "registry", "output")
def _predict(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Classify every customer with the latest model."""
    return _summarize_version(
        predict(
            spark, args.source, args.registry, args.output, _build_read_options(args)
        )
    )


@_register_command("score", "requests", "registry", "output", "--alias")
def _score(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Validate and score a table of requests."""
    return _summarize_version(
        score_requests(spark, args.requests, args.registry, args.output, args.alias)
    )


@_register_command("query", "name", "tables", "output")
def _query(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Run a predefined query and publish the result as Parquet."""
    result = QUERIES[args.name](spark, args.tables)
    with VersionedFolder(spark, args.output).publish() as version:
        result.write.parquet(version.path(args.name))
        version.notes.update(
            source=args.tables, query=args.name, columns=result.columns
        )
    return _summarize_version(version)


@_register_command("build-features", "source", "store")
def _build_features(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Build a customer feature store from the transaction history."""
    FeatureStore(spark, args.store).build(_read_source(spark, args))
    return {"store": args.store}


@_register_command("merge-features", "feed", "store")
def _merge_features(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Merge a batch of messages into the feature store."""
    return {
        "new_messages": FeatureStore(spark, args.store).merge(
            read_parquet(spark, args.feed)
        )
    }


@_register_command(
    "stream-score",
    "requests",
    "registry",
    "output",
    "--alias",
    "--every",
    "--json-lines",
)
def _stream_score(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Score requests as they arrive."""
    return _run_request_stream(requests.start_answering, spark, args, args.json_lines)


@_register_command(
    "stream-decisions", "requests", "registry", "output", "--alias", "--every"
)
def _stream_decisions(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Maintain the latest decision for each customer."""
    return _run_request_stream(requests.start_latest_decisions, spark, args)


@_register_command(
    "stream-monitor", "requests", "registry", "output", "--alias", "--every"
)
def _stream_monitor(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Maintain hourly metrics for the scoring service."""
    return _run_request_stream(requests.start_hourly_figures, spark, args)


@_register_command("stream-features", "feed", "output", "--every")
def _stream_features(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Keep customer features up to date from the feed."""
    feed = read_stream(spark, args.feed, FEED_SCHEMA)
    return _await_query(
        transactions.start_customer_features(feed, args.output, args.every)
    )


@_register_command(
    "stream-rescore", "feed", "source", "registry", "output", "--alias", "--every"
)
def _stream_rescore(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Rescore customers as new transactions arrive on the feed."""
    model = ModelRegistry(spark, args.registry).serving(args.alias)
    feed = read_stream(spark, args.feed, FEED_SCHEMA)
    history = _read_source(spark, args)
    return _await_query(
        rescoring.start_rescoring(feed, history, model, args.output, args.every)
    )


@_register_command("stream-alerts", "feed", "source", "output", "--every")
def _stream_alerts(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Alert on amounts outside the outlier bounds fitted on historical transactions."""
    feed = read_stream(spark, args.feed, FEED_SCHEMA)
    box_stats = Box.fit(_read_source(spark, args))
    return _await_query(
        transactions.start_outlier_alerts(feed, box_stats, args.output, args.every)
    )


def _build_read_options(args: argparse.Namespace) -> ReadOptions:
    schema = None if args.infer_schema else TRANSACTION_SCHEMA
    return ReadOptions(
        schema,
        args.header,
        args.multi_line,
        vars(args).get("bad_lines"),
        args.time_format,
    )


def _read_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_transactions(spark, args.source, _build_read_options(args))


def _summarize_version(version: Version) -> Summary:
    return {"folder": version.folder, **version.notes}


def _run_request_stream(
    start_query: Callable[..., StreamingQuery],
    spark: SparkSession,
    args: argparse.Namespace,
    json_lines: bool = False,
) -> Summary:
    model = ModelRegistry(spark, args.registry).serving(args.alias)
    stream = (
        read_line_stream(spark, args.requests)
        if json_lines
        else read_stream(spark, args.requests, REQUEST_SCHEMA)
    )
    return _await_query(start_query(stream, model, args.output, args.every))


def _await_query(query: StreamingQuery) -> Summary:
    query.awaitTermination()
    return {
        "query_id": query.id,
        "last_batch": query.lastProgress.batchId if query.lastProgress else None,
    }
