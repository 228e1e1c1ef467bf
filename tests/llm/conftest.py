"""Fixtures for the test tokenizers and for Spark settings that distribute small tables across many tasks."""

import os
from pathlib import Path

import pytest
import tokenizers

from riskloom.llm.queries import TOKENIZER_FILE, load_default_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_default_tokenizer(spark)


@pytest.fixture
def library_tokenizer():
    """Load the same vocabulary with Hugging Face ``tokenizers``, which defines the file format."""
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )


@pytest.fixture
def spread_out(configure):
    """Simulate a large table: disable broadcast joins and partition coalescing, and use tiny Arrow batches."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
