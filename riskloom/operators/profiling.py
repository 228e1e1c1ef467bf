"""Data profiling: column completeness, summary statistics, value counts and correlations."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from riskloom.functions.columns import create_local_df, name_at, named
from riskloom.functions.numbers import differs_beyond_tolerance, finite, present
from riskloom.operators.quantiles import (
    OrderStatistics,
    compute_exact_quantiles,
    build_quantile_table,
)
from riskloom.operators.ranking import with_group_positions
from riskloom.operators.series import aggregate_by_value
from riskloom.schema import NON_PREDICTORS, TARGET
from riskloom.storage.scratch import materialize

QUARTILES = (0.25, 0.5, 0.75)

# 2^14 HyperLogLog registers per column give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_GROUPS = 512


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def get_predictor_columns(df: DataFrame, target: str = TARGET) -> list[str]:
    """Return all column names except the target, IDs, raw timestamp and market columns."""
    return [
        name for name in df.columns if name != target and name not in NON_PREDICTORS
    ]


def preview(df: DataFrame, num_rows: int = 5, order: Sequence[str] = ()) -> DataFrame:
    """Return the first ``num_rows`` rows. Without ``order``, the rows are arbitrary and little data is scanned."""
    return (
        df.orderBy([named(name).asc_nulls_last() for name in order]) if order else df
    ).limit(num_rows)


def completeness_aggs(df: DataFrame) -> list[Column]:
    """Build the aggregates for :func:`profile_table`: ``row_count`` and the non-missing counts in ``present``."""
    counts = F.array(*(F.count(present(field)) for field in df.schema))
    return [F.count("*").alias("row_count"), counts.alias("present")]


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and missing and non-missing value counts."""
    counts_df = df.agg(*completeness_aggs(df)).select(
        "row_count", F.posexplode("present").alias("position", "present_count")
    )
    return counts_df.select(
        name_at("position", df.columns).alias("column_name"),
        (F.col("position") + 1).alias("column_no"),
        name_at("position", [dtype for _, dtype in df.dtypes]).alias("data_type"),
        "row_count",
        (F.col("row_count") - F.col("present_count")).alias("missing_count"),
        "present_count",
    )


def compute_quartiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, OrderStatistics]:
    """Compute the order statistics for the exact quartiles of each column that has a finite value."""
    return compute_exact_quantiles(df, columns, QUARTILES)


def summarize_columns(
    df: DataFrame, agg_row: Row, order_stats: Mapping[str, OrderStatistics]
) -> DataFrame:
    """Return missing counts for all columns, plus mean, standard deviation, range and quartiles for numeric ones.

    ``agg_row`` holds the results of :func:`completeness_aggs` and ``order_stats`` those of
    :func:`compute_quartiles`, so ``df`` is not scanned.
    """
    rows, numeric_cols = [], get_numeric_columns(df)
    for name, present_count in zip(df.columns, agg_row.present, strict=True):
        stats = [None] * 7
        if name in order_stats:
            moments = order_stats[name].moments
            quartiles = map(order_stats[name].quantile, QUARTILES)
            stats = [
                moments.mean,
                moments.sample_std,
                moments.minimum,
                *quartiles,
                moments.maximum,
            ]
        kind = "number" if name in numeric_cols else "text"
        rows.append(
            (
                name,
                kind,
                agg_row.row_count,
                agg_row.row_count - present_count,
                present_count,
                *stats,
            )
        )
    schema = (
        "column_name string, kind string, row_count bigint, missing_count bigint, present_count bigint,"
        " mean_value double, std_value double, min_value double, q1 double, q2 double, q3 double, max_value double"
    )
    return create_local_df(df.sparkSession, rows, schema)


def summarize_groups(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute count, mean, sample standard deviation, range, quartiles and 90th percentile per group.

    ``group_col`` must be a non-null string column.
    """
    values_df = df.select(
        F.col(group_col).alias("series"),
        finite(value_col).alias("value"),
        F.lit(1).alias("weight"),
    )
    agg_exprs = (
        "count(value) AS value_count",
        "avg(value) AS mean_value",
        "CASE WHEN min(value) < max(value) THEN stddev_samp(value) WHEN count(value) > 1 THEN 0 END AS std_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    moments_df = materialize(values_df.groupBy("series").agg(*map(F.expr, agg_exprs)))
    levels = {"q1": 0.25, "q2": 0.5, "q3": 0.75, "p90": 0.9}
    return moments_df.join(
        build_quantile_table(values_df, levels, moments_df.count()), "series", "left"
    ).select(
        F.col("series").alias(group_col),
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *levels,
        "max_value",
    )


def count_values(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Count rows per non-null ``category`` of each named expression in one pass, and materialize the result."""
    aggregated_df = aggregate_by_value(
        df.withColumn("_rows", F.lit(1)), list(exprs.values()), ["_rows"]
    )
    counts_df = aggregated_df.select(name_at("position", list(exprs)), "text", "_rows")
    return materialize(counts_df.toDF("column_name", "category", "row_count"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value in each column, ranked by descending frequency."""
    return rank_counts(
        count_values(df, {name: present(df.schema[name]) for name in columns})
    )


def rank_counts(counts_df: DataFrame) -> DataFrame:
    """Add each category's ``count_rank`` within its column to the result of :func:`count_values`."""
    ranked_df = with_group_positions(
        counts_df.withColumn("rarity", -F.col("row_count")),
        ["column_name"],
        ["rarity", "category"],
    )
    return ranked_df.select(
        *counts_df.columns, (F.col("place") + 1).alias("count_rank")
    )


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Count each column's distinct non-missing values exactly; ``varies`` flags non-constant columns.

    Unpivoting shuffles much narrower rows than running one ``count_distinct`` per column.
    """
    counts_df = (
        aggregate_by_value(df, [present(field) for field in df.schema])
        .groupBy("position")
        .count()
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    distinct_count = F.coalesce("count", F.lit(0))
    return names_df.join(counts_df, "position", "left").select(
        "column_name",
        distinct_count.alias("distinct_count"),
        (distinct_count > 1).alias("varies"),
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate distinct counts to within a few percent without shuffling values. ``varies`` is exact."""
    hashed_df = df.select(
        [_hash_value(field).alias(f"c{i}") for i, field in enumerate(df.schema)]
    )
    hash_cols = hashed_df.columns
    # Merge the sketches in two stages, so that no task receives one from every input partition.
    partial_sketches_df = hashed_df.groupBy(
        F.spark_partition_id() % _SKETCH_GROUPS
    ).agg(
        *(F.count(name).alias(f"{name}_count") for name in hash_cols),
        *(F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in hash_cols),
    )
    counts, estimates = partial_sketches_df.agg(
        F.array(*(F.zeroifnull(F.sum(f"{name}_count")) for name in hash_cols)),
        F.array(*(F.hll_sketch_estimate(F.hll_union_agg(name)) for name in hash_cols)),
    ).first()
    # A sketch never counts a value twice, so only columns with an estimate of 1 need an exact check.
    fields_to_check = [
        field for field, estimate in zip(df.schema, estimates) if estimate == 1
    ]
    varying_cols = {
        name for name, estimate in zip(df.columns, estimates) if estimate > 1
    }
    if fields_to_check:
        varies_df = df.agg(
            *(F.min(value) != F.max(value) for value in map(present, fields_to_check))
        )
        varying_cols |= {
            field.name
            for field, varies in zip(fields_to_check, varies_df.first())
            if varies
        }
    return create_local_df(
        df.sparkSession,
        zip(
            df.columns, counts, estimates, (name in varying_cols for name in df.columns)
        ),
        "column_name string, present_count bigint, distinct_estimate bigint, varies boolean",
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair, over the rows that have both values.

    The result is null where either column is constant on those rows. All pairs are computed in one pass.
    """
    return build_correlation_matrix(
        df.sparkSession, df.agg(pairwise_correlation_agg(columns)).first(), columns
    )


def pairwise_correlation_agg(columns: Sequence[str]) -> Column:
    """Build the ``pairs`` aggregate for :func:`compute_correlations`: each pair's row count and correlation."""
    pair_stats = []
    for a, b in itertools.combinations_with_replacement(list(map(finite, columns)), 2):
        x, y = (
            (a, b) if a is b else (F.when(b.isNotNull(), a), F.when(a.isNotNull(), b))
        )
        pearson = (
            F.lit(1.0)
            if a is b
            else F.try_divide(F.covar_pop(a, b), F.stddev_pop(x) * F.stddev_pop(y))
        )
        both_vary = differs_beyond_tolerance(
            F.min(x), F.max(x)
        ) & differs_beyond_tolerance(F.min(y), F.max(y))
        pair_stats.append(
            F.struct(
                F.count(x).alias("rows"), F.when(both_vary, pearson).alias("pearson")
            )
        )
    return F.array(*pair_stats).alias("pairs")


def build_correlation_matrix(
    spark: SparkSession, agg_row: Row, columns: Sequence[str]
) -> DataFrame:
    """Expand the :func:`pairwise_correlation_agg` result in ``agg_row`` into one row per ordered column pair."""
    stats_by_pair = {}
    for (a, b), (row_count, pearson) in zip(
        itertools.combinations_with_replacement(columns, 2), agg_row.pairs, strict=True
    ):
        stats_by_pair[a, b] = stats_by_pair[b, a] = (
            row_count,
            pearson and min(max(pearson, -1.0), 1.0),
        )
    schema = "column_a string, column_b string, pair_count bigint, correlation double"
    return create_local_df(
        spark, [(*pair, *stats) for pair, stats in stats_by_pair.items()], schema
    )


def _hash_value(field: StructField) -> Column:
    """Return a 64-bit hash of each non-missing value; 0 and -0 get the same hash."""
    value = present(field)
    return F.when(value.isNotNull(), F.xxhash64(value))
