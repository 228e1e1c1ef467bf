"""Tests for the command-line interface."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from riskloom import cli


def run_process(*argv: str) -> subprocess.CompletedProcess:
    command = [sys.executable, "-m", "riskloom", "--master", "local[2]", *argv]
    return subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )


def test_job_prints_json_summary(sample_dir, tmp_path):
    result = run_process(
        "export", f"{sample_dir}/raw_transactions.parquet", str(tmp_path)
    )
    assert result.returncode == 0, result.stderr
    assert list(Path(json.loads(result.stdout)["folder"]).glob("transactions/*.csv"))


def test_failure_prints_error_without_traceback(tmp_path):
    result = run_process("prepare", f"{tmp_path}/absent.csv", f"{tmp_path}/out")
    assert result.returncode == 1 and "Traceback" not in result.stderr
    assert f"riskloom prepare: input not found: {tmp_path}/absent.csv" in result.stderr


@pytest.mark.parametrize(
    ("lines", "summary_key"),
    [
        (
            [
                "score {0}/score_requests.parquet {0}/risk_models.parquet {1} --alias staging"
            ],
            "model_version",
        ),
        (
            ["predict {0}/raw_transactions.parquet {0}/risk_models.parquet {1}"],
            "model_version",
        ),
        (
            [
                "build-features {0}/raw_transactions.parquet {1}",
                "merge-features {0}/transaction_feed.parquet {1}",
            ],
            "new_messages",
        ),
        (
            ["start-registry {0}/risk_models.parquet {1}", "promote {1} 2"],
            "model_version",
        ),
        (
            [
                "start-registry {0}/risk_models.parquet {1}",
                "retrain {0}/labeled_transactions.parquet {1}",
            ],
            "old_auc",
        ),
        (
            [
                "export {0}/pilot_transactions.parquet {1}/csv",
                "load {1}/csv {1}/typed --multi-line",
            ],
            "rejected",
        ),
        (
            [
                "prepare {0}/raw_transactions.parquet {1}",
                "encode {0}/pilot_transactions.parquet {1} {1}/m",
            ],
            "width",
        ),
        (["evidence {0}/labeled_transactions.parquet {1}"], "information_values"),
        (["query riskiest_customers {0} {1}"], "columns"),
        (
            ["stream-monitor {0}/score_requests.parquet {0}/risk_models.parquet {1}"],
            "last_batch",
        ),
        (
            [
                "stream-alerts {0}/transaction_feed.parquet {0}/raw_transactions.parquet {1}"
            ],
            "last_batch",
        ),
    ],
)
def test_subcommands_dispatch_to_jobs(spark, sample_dir, tmp_path, lines, summary_key):
    for line in lines:
        args = cli.parse_args(
            [arg.format(sample_dir, tmp_path) for arg in line.split()]
        )
        summary = json.loads(json.dumps(args.run(spark, args)))
    assert summary[summary_key] is not None
