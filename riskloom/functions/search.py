"""Binary search and binning over sorted boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import nested_literal


def with_count_below(
    df: DataFrame, output_col: str, value: Column, boundaries: list
) -> DataFrame:
    """Add a column counting the boundaries that are strictly less than ``value``.

    Boundaries must be sorted, JSON-serializable and of the same type as ``value``. The binary search
    uses one projection per step so that it stays in generated code.
    """
    search_df = df.withColumns({"_value": value, output_col: F.lit(0)})
    steps = [
        boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        for bit in reversed(range(len(boundaries).bit_length()))
    ]
    value_type = search_df.schema["_value"].dataType.simpleString()
    search_df = search_df.withColumn(
        "_steps", nested_literal(steps, f"array<array<{value_type}>>")
    )
    for step in range(len(steps)):
        search_df = search_df.withColumn(
            output_col,
            F.expr(
                f"2 * {output_col} + if(get(_steps[{step}], {output_col}) < _value, 1, 0)"
            ),
        )
    return search_df.drop("_value", "_steps")


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based index of the value's right-closed bin, preserving nulls.

    ``edges`` is a short list of interior bin edges in ascending order.
    """
    bin_expr = F.when(value.isNull(), None)
    for bin_index, edge in enumerate(edges, start=1):
        bin_expr = bin_expr.when(value <= edge, bin_index)
    return bin_expr.otherwise(len(edges) + 1)
