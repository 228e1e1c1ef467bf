"""Rank features by how much the positive label rate varies across their bins.

The functions accept a transactions table, optionally together with its ``customer_stats``.
Passing both gives the same result as joining the statistics first, but avoids the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df, name_at, named
from riskloom.functions.numbers import to_indicator, present
from riskloom.operators.binning import QUANTILE_BINS, QuantileBins
from riskloom.operators.customers import LABEL_COUNT_COLUMNS, valid_label_or_null
from riskloom.operators.profiling import get_numeric_columns, get_predictor_columns
from riskloom.operators.reports import add_row_numbers
from riskloom.operators.series import ROW_WEIGHT, as_tables, aggregate_by_value, union
from riskloom.schema import TARGET, TIME_PARTS
from riskloom.storage.scratch import materialize

_BIN_SCHEMA = "feature string, bin_label string, row_count bigint, positives bigint"


def fit_predictor_bins(
    tables: DataFrame | Sequence[DataFrame],
    target: str = TARGET,
    discrete_columns: Sequence[str] = TIME_PARTS,
    bins: int = QUANTILE_BINS,
    rank_error: float = 0.0,
) -> QuantileBins:
    """Fit quantile bins for the numeric predictors, except ``discrete_columns``, which are grouped by value."""
    columns = [
        name
        for df in as_tables(tables)
        for name in get_candidate_features(df, target)
        if name in get_numeric_columns(df) and name not in discrete_columns
    ]
    return QuantileBins.fit(tables, columns, bins, rank_error=rank_error)


def compute_bin_target_rates(
    tables: DataFrame | Sequence[DataFrame],
    target: str = TARGET,
    bins: QuantileBins | None = None,
) -> DataFrame:
    """Compute the positive label rate per bin for each non-constant predictor.

    ``bins`` defaults to the result of :func:`fit_predictor_bins`. Other predictors get one bin per value.
    """
    bins = bins or fit_predictor_bins(tables, target)
    counts_df = materialize(_count_labels_by_bin(tables, target, bins))
    # One row per predictor column, so it is small enough to broadcast.
    features_df = (
        counts_df.groupBy("feature")
        .agg(F.count("*").alias("occupied"))
        .filter(_is_non_constant(bins))
    )
    return counts_df.filter("row_count > 0").join(
        F.broadcast(features_df), "feature", "semi"
    )


def compute_feature_importance(
    tables: DataFrame | Sequence[DataFrame],
    target: str = TARGET,
    bins: QuantileBins | None = None,
) -> DataFrame:
    """Rank predictors by the sample standard deviation of their rates from :func:`compute_bin_target_rates`.

    Bins are weighted equally regardless of size. A predictor with a single bin gets a null score.
    """
    bins = bins or fit_predictor_bins(tables, target)
    scores_df = (
        _count_labels_by_bin(tables, target, bins)
        .groupBy("feature")
        .agg(
            F.count("*").alias("occupied"),
            F.count("positive_rate").alias("bin_count"),
            F.stddev_samp("positive_rate").alias("importance_score"),
        )
        .filter(_is_non_constant(bins))
        .drop("occupied")
    )
    sort_keys = [
        F.isnull("importance_score"),
        -F.round("importance_score", 9),
        F.col("feature"),
    ]
    return add_row_numbers(scores_df, sort_keys, "importance_rank")


def get_candidate_features(df: DataFrame, target: str = TARGET) -> list[str]:
    """Return the candidate feature columns of a transactions or ``customer_stats`` table."""
    helper_columns = (ROW_WEIGHT, *LABEL_COUNT_COLUMNS)
    return [
        name for name in get_predictor_columns(df, target) if name not in helper_columns
    ]


def _is_non_constant(bins: QuantileBins) -> Column:
    """Build a filter for non-constant predictors, including those whose distinct values all fall in one bin."""
    return (F.col("occupied") > 1) | F.col("feature").isin(
        list(filter(bins.varies, bins.edges))
    )


def _count_labels_by_bin(
    tables: DataFrame | Sequence[DataFrame], target: str, bins: QuantileBins
) -> DataFrame:
    """Compute label counts and the positive rate for every non-empty bin, including unlabelled bins."""
    tables = as_tables(tables)
    per_table_counts = [
        _count_table_bins(df, target, bins)
        for df in tables
        if get_candidate_features(df, target)
    ]
    counts_df = union(
        per_table_counts or [create_local_df(tables[0].sparkSession, [], _BIN_SCHEMA)]
    )
    return counts_df.withColumn("positive_rate", F.try_divide("positives", "row_count"))


def _count_table_bins(df: DataFrame, target: str, bins: QuantileBins) -> DataFrame:
    features = get_candidate_features(df, target)
    if not set(LABEL_COUNT_COLUMNS) <= set(df.columns):
        label = valid_label_or_null(named(target))
        df = df.withColumns(
            dict(zip(LABEL_COUNT_COLUMNS, (to_indicator(label.isNotNull()), label)))
        )
    bin_keys = [
        bins.number(name) if name in bins.edges else present(df.schema[name])
        for name in features
    ]
    return aggregate_by_value(df, bin_keys, LABEL_COUNT_COLUMNS).select(
        name_at("position", features).alias("feature"),
        F.col("text").alias("bin_label"),
        F.col("labeled_rows").alias("row_count"),
        F.zeroifnull("positive_rows").alias("positives"),
    )
