"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from riskloom.operators import joins, quantiles, ranking
from riskloom.session import build_session
from tests import awkward_tables

# Each Hypothesis example runs a Spark job, so prefer a few large examples to many small ones.
settings.register_profile(
    "spark",
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables under {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a dataset of about 150 customers."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset of about 1,500 customers, large enough for accuracy assertions."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), rows=400)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset with models and segment centers but no transactions, export lines or requests."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def executed_plans(spark, configure):
    """Return a function that lists the physical plans of all queries executed since the test began."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        }
    )

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                status_store.executionsList()
            )
        )

    last_id = max((query.executionId() for query in list_executions()), default=-1)
    return lambda: [
        query.physicalPlanDescription()
        for query in list_executions()
        if query.executionId() > last_id
    ]


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-table code paths: no broadcast joins, multi-range ranking and multi-pass quantiles."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "TINY_BYTES", 0)
    monkeypatch.setattr(quantiles, "MAX_SERIES", 2)
    monkeypatch.setattr(ranking, "SINGLE_RANGE_ROWS", 5)
    monkeypatch.setattr(ranking, "MIN_ROWS_PER_RANGE", 5)
    monkeypatch.setattr(quantiles, "CELLS_PER_PASS", 16)
