"""Helpers for quoting column names and embedding small Python values in a query plan."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Return the name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, as CSV headers can."""
    return F.col(quote_identifier(name))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a nested value.

    Spark does not inline these literals in generated code, so changing only the value between
    iterations does not trigger recompilation.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def name_at(index_col: str, names: Sequence[str]) -> Column:
    """Look up a name by the zero-based index in ``index_col``."""
    return F.get(nested_literal(list(names), "array<string>"), index_col)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or metrics whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), names=struct_type.names), struct_type
    )


def add_pushdown_barrier(df: DataFrame, *column_names: str) -> DataFrame:
    """Block predicate pushdown through the given expensive columns, moving them to the end of the schema.

    With a plain projection, Catalyst inlines an expression into every filter that references it,
    which would parse the same text repeatedly. It never inlines through a generator.
    """
    other_columns = [named(name) for name in df.columns if name not in column_names]
    return df.select(*other_columns, F.inline(F.array(F.struct(*column_names))))
