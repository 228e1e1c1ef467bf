"""Unpivot columns to long format so they can all be processed in a single pass."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from riskloom.functions.columns import nested_literal, named
from riskloom.functions.numbers import finite

# Optional frequency weight column: each row counts that many times. It lets transaction-level
# statistics use per-customer aggregates without joining them to the transactions.
ROW_WEIGHT = "row_weight"


def stack_values(
    tables: DataFrame | Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the columns into ``series``, ``value`` and ``weight``; missing values are null.

    With several tables, each contributes whichever of the columns it contains.
    """
    stacked_dfs = []
    for table in as_tables(tables):
        if present_columns := [name for name in columns if name in table.columns]:
            weight = F.col(ROW_WEIGHT) if ROW_WEIGHT in table.columns else F.lit(1)
            stacked_df = table.select(
                weight.cast("long").alias(ROW_WEIGHT),
                *(finite(name).alias(name) for name in present_columns),
            ).unpivot(ROW_WEIGHT, list(map(named, present_columns)), "series", "value")
            stacked_dfs.append(stacked_df.withColumnRenamed(ROW_WEIGHT, "weight"))
    return union(stacked_dfs)


def aggregate_by_value(
    df: DataFrame, values: Sequence[Column], sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum ``sum_columns`` by the distinct non-null values of several expressions of any type.

    Each row has the expression's index as ``position`` and its value as ``text``. Values are
    grouped in one slot column per data type and cast to string only after aggregation.
    """
    values_df = df.select(
        *(value.alias(f"cell_{i}") for i, value in enumerate(values)), *sum_columns
    )
    fields = values_df.schema.fields[: len(values)]
    slot_types = list(dict.fromkeys(field.dataType for field in fields))
    stack_args = [str(len(fields))]
    for position, field in enumerate(fields):
        stack_args.append(f"if({field.name} IS NULL, NULL, {position})")
        stack_args += [
            field.name if data_type == field.dataType else _get_placeholder(data_type)
            for data_type in slot_types
        ]
    slots = [f"slot_{index}" for index in range(len(slot_types))]
    stacked_df = values_df.selectExpr(
        f"stack({', '.join(stack_args)})", *sum_columns
    ).toDF("position", *slots, *sum_columns)

    slot_index = F.get(
        nested_literal(
            [slot_types.index(field.dataType) for field in fields], "array<int>"
        ),
        "position",
    )
    text = F.get(
        F.array(*(F.col(slot).cast("string") for slot in slots)), slot_index
    ).alias("text")
    grouped = stacked_df.filter(F.isnotnull("position")).groupBy("position", *slots)
    return grouped.agg(text, *(F.sum(name).alias(name) for name in sum_columns))


def as_tables(tables: DataFrame | Sequence[DataFrame]) -> Sequence[DataFrame]:
    """Wrap a single DataFrame in a list; return a sequence unchanged."""
    return [tables] if isinstance(tables, DataFrame) else tables


def union(tables: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name."""
    return functools.reduce(DataFrame.unionByName, tables)


def _get_placeholder(data_type: DataType) -> str:
    """Return the SQL placeholder for an unused slot. Null grouping keys bypass Spark's fast hash map."""
    return (
        f"CAST(0 AS {data_type.simpleString()})"
        if isinstance(data_type, (NumericType, StringType))
        else "NULL"
    )
