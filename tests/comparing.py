"""Helpers for comparing Spark results with expected rows, ignoring row order and floating-point error."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.functions.columns import create_local_df

TABLES = (
    "raw_transactions",
    "labeled_transactions",
    "pilot_transactions",
    "transaction_feed",
    "export_lines",
    "score_requests",
    "risk_models",
    "segment_centers",
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "VARCHAR[]": "array<string>",
}


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def query_to_pandas(sql: str, data_dir) -> pd.DataFrame:
    """Run a SQL query against the tables in ``data_dir`` and return a pandas DataFrame."""
    with open_tables(data_dir) as connection:
        return connection.sql(sql).df()


def evaluate_each(
    spark: SparkSession, texts: list[str | None], expression: Column
) -> list:
    """Evaluate an expression over the ``text`` column for each input string."""
    return [
        row[0]
        for row in create_local_df(spark, zip(texts), "text string")
        .select(expression)
        .collect()
    ]


def assert_matches_sql(result: DataFrame, sql: str, data_dir) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(result: DataFrame, expected) -> None:
    """Assert that the result has the expected rows, including duplicates, in any order."""
    actual = sorted(map(tuple, result.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        f"{round(value, 7) + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats
