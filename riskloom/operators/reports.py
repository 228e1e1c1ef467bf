"""Post-processing helpers for reports, whose row counts do not depend on the input size."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df


def add_row_numbers(
    report: DataFrame, order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add 1-based row numbers to a report, sorted ascending by ``order``."""
    sort_keys = [key.alias(f"key_{position}") for position, key in enumerate(order)]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct(*report.columns).alias("line")))
    )
    return (
        report.agg(sorted_rows.alias("lines"))
        .select(F.posexplode("lines.line").alias("position", "line"))
        .select("line.*", (F.col("position") + 1).alias(output_column))
    )


def fill_missing_combinations(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a null-filled row for each combination of binary keys missing from a report."""
    grid = create_local_df(
        counts.sparkSession,
        itertools.product((0, 1), repeat=len(keys)),
        ", ".join(f"{key} int" for key in keys),
    )
    typed_grid = grid.select(
        [F.col(key).cast(counts.schema[key].dataType) for key in keys]
    )
    return typed_grid.join(counts, list(keys), "left")
