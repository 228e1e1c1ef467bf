"""Exact ranks and running totals over tables too large for one window partition.

A globally ordered window runs in a single task. Here the table is range-partitioned on sampled
keys, each range is summed in its own task, and the totals of preceding ranges are added as offsets.
Sampling affects only partition balance, never the result.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite
from riskloom.functions.search import with_count_below
from riskloom.operators.joins import join_lookup
from riskloom.operators.series import stack_values
from riskloom.storage.scratch import materialize

# Tables with up to this many rows are not range-partitioned.
SINGLE_RANGE_ROWS = 50_000
MIN_ROWS_PER_RANGE = 5_000
MAX_ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 32_768
SAMPLED_KEYS_PER_RANGE = 32


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weights: Sequence[str],
    rows: int | None = None,
) -> DataFrame:
    """Add each weight column's sum over the group's preceding rows and over the whole group.

    The new columns are ``<weight>_before`` and ``<weight>_total``. ``order`` must be unique within
    a group, so aggregate ties into one row first; this also avoids skew from hot keys. The input
    is scanned several times and should be materialized. Pass ``rows`` to skip counting it.
    """
    rows = df.count() if rows is None else rows
    num_ranges = _choose_range_count(
        rows, df.sparkSession.sparkContext.defaultParallelism
    )
    if num_ranges == 1:
        return df.withColumns(_window_totals(by, order, weights))

    ranged_df = _with_range_id(df, [*by, *order], rows, num_ranges)
    # Union each group's offset from preceding ranges as an extra row that sorts first in its
    # range. Joining the offsets instead would shuffle the table a second time.
    offsets = (
        ranged_df.groupBy(*by, "_range")
        .agg(*(F.sum(weight).alias(weight) for weight in weights))
        .withColumns(_window_totals(by, ["_range"], weights))
        .drop(*weights)
        .withColumnsRenamed({f"{weight}_before": weight for weight in weights})
    )
    running_window = Window.partitionBy(*by, "_range").orderBy("_is_own", *order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for weight in weights:
        totals[f"{weight}_before"] = F.sum(weight).over(running_window) - F.col(weight)
        totals[f"{weight}_total"] = F.max(f"{weight}_total").over(running_window)
    return (
        ranged_df.withColumn("_is_own", F.lit(True))
        .unionByName(
            offsets.withColumn("_is_own", F.lit(False)), allowMissingColumns=True
        )
        .repartitionById(num_ranges, "_range")
        .withColumns(totals)
        .filter("_is_own")
        .select(*df.columns, *totals)
    )


def with_group_positions(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based position within its group as ``place``, plus ``group_size``."""
    totals = with_running_totals(
        df.withColumn("_one", F.lit(1).cast("long")), by, order, ["_one"]
    )
    return totals.drop("_one").withColumnsRenamed(
        {"_one_before": "place", "_one_total": "group_size"}
    )


def with_average_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_rank``, ascending from 1 with ties averaged, and ``<column>_ranked``.

    ``<column>_ranked`` is the number of ranked values. Both are null for a missing value. Ranks
    are joined back by value, so the input should be materialized.
    """
    counts = materialize(
        stack_values(df, columns)
        .filter(F.isnotnull("value"))
        .groupBy("series", "value")
        .agg(F.count("*").alias("row_count"))
    )
    # Count once to size both the range partitions and each column's join.
    distinct_counts = dict(counts.groupBy("series").count().collect())
    rank = F.col("row_count_before") + (F.col("row_count") + 1) / 2
    ranks = materialize(
        with_running_totals(
            counts, ["series"], ["value"], ["row_count"], sum(distinct_counts.values())
        ).select("series", "value", "row_count", rank.alias("rank"), "row_count_total")
    )
    for name in columns:
        column_ranks = ranks.filter(F.col("series") == name).withColumnsRenamed(
            {
                "value": "_value",
                "rank": f"{name}_rank",
                "row_count_total": f"{name}_ranked",
            }
        )
        keyed_df = df.withColumn("_value", finite(name))
        df = join_lookup(
            keyed_df,
            column_ranks.drop("series", "row_count"),
            "_value",
            column_ranks,
            distinct_counts.get(name, 0),
        ).drop("_value")
    return df


def with_percentile_ranks(df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
    """Add percentile ranks (average rank / count): 10, 20, 20, 30 give 0.25, 0.625, 0.625 and 1.

    ``outputs`` maps each input column to its output column name.
    """
    ranked_df = with_average_ranks(df, list(outputs))
    percentile_ranks = [
        (F.col(f"{name}_rank") / F.col(f"{name}_ranked")).alias(output)
        for name, output in outputs.items()
    ]
    return ranked_df.select(*df.columns, *percentile_ranks)


def _choose_range_count(rows: int, cores: int) -> int:
    if rows <= SINGLE_RANGE_ROWS:
        return 1
    target_parallelism = min(cores, math.ceil(rows / MIN_ROWS_PER_RANGE))
    return min(
        max(target_parallelism, math.ceil(rows / MAX_ROWS_PER_RANGE)), MAX_RANGES
    )


def _with_range_id(
    df: DataFrame, keys: Sequence[str], rows: int, num_ranges: int
) -> DataFrame:
    """Add the partition id ``_range``. Boundaries are literals, so it is stable across passes and retries."""
    key = F.struct(*keys)
    sample = df.select(key.alias("key")).sample(
        min(1.0, num_ranges * SAMPLED_KEYS_PER_RANGE / rows), seed=0
    )
    boundaries_expr = f"transform(sequence(1L, {num_ranges - 1}), i -> get(keys, i * size(keys) div {num_ranges}))"
    sorted_keys = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
    boundaries = json.loads(
        sorted_keys.select(F.to_json(F.expr(boundaries_expr))).first()[0]
    )
    return with_count_below(df, "_range", key, boundaries)


def _window_totals(
    by: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for weight in weights:
        totals[f"{weight}_before"] = F.sum(weight).over(running_window) - F.col(weight)
        totals[f"{weight}_total"] = F.sum(weight).over(full_window)
    return totals
