"""Exact, linearly interpolated quantiles without sorting the table.

Spark's ``percentile`` collects every distinct value into one buffer. Here the first pass builds a
fine-grained histogram, and each further pass splits only the buckets that contain a target
position. Only bucket aggregates are shuffled, and monetary columns usually resolve in two passes.
The input must be deterministic across passes, so materialize it if it is itself a floating-point
aggregate.
"""

import functools
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.functions.columns import create_local_df
from riskloom.functions.numbers import magnitude_bucket
from riskloom.operators.moments import Moments
from riskloom.operators.ranking import with_running_totals
from riskloom.operators.series import stack_values
from riskloom.storage.scratch import materialize

BAND_RESOLUTION = 128
MAX_SERIES = 64
# Maximum number of buckets per refinement pass, across all series.
CELLS_PER_PASS = 1 << 19

# Maps a series' value count to the zero-based positions to look up.
PositionSelector = Callable[[int], Iterable[int]]


@dataclass
class OrderStatistics:
    """A series' value count and its values at selected zero-based positions in sorted order.

    The first pass also computes the ``missing`` value count and, for unweighted rows, the
    ``moments``.
    """

    count: int
    missing: int = 0
    moments: Moments | None = None
    at: dict[int, float] = field(default_factory=dict)

    def quantile(self, level: float) -> float:
        """Return the linearly interpolated value at position ``level * (count - 1)``."""
        position = quantile_position(level, self.count)
        lower = self.at[math.floor(position)]
        upper = self.at[math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    def first_reaching(self, level: float) -> float:
        """Return the smallest value at or above the quantile, with no rounding error."""
        return self.at[math.ceil(quantile_position(level, self.count))]

    def nearest_rank(self, level: float) -> float:
        """Return the smallest value whose cumulative fraction is at least ``level``."""
        return self.at[max(math.ceil(quantile_position(level, self.count + 1)) - 1, 0)]


@dataclass(frozen=True)
class _Bucket:
    """A series' value range from ``low`` to ``high``, with the target positions it contains."""

    series: str
    band: int
    low: float
    high: float
    first_place: int
    rows: int
    places: tuple[int, ...]


def quantile_position(level: float, count: int) -> Fraction:
    """Return ``level * (count - 1)`` as an exact fraction; with floats, 0.7 * 90 is just under 63."""
    return Fraction(level).limit_denominator(1_000_000) * (count - 1)


def compute_exact_quantiles(
    tables: DataFrame | Sequence[DataFrame],
    columns: Sequence[str],
    levels: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Compute the order statistics for the given quantiles of each column with a finite value.

    A positive ``rank_error`` saves passes by allowing positions to be off by up to that fraction
    of the count.
    """
    return compute_order_statistics(
        tables,
        columns,
        functools.partial(_get_bracketing_positions, levels),
        rank_error,
    )


def compute_order_statistics(
    tables: DataFrame | Sequence[DataFrame],
    columns: Sequence[str],
    places: PositionSelector,
    rank_error: float = 0.0,
) -> dict[str, OrderStatistics]:
    """Find each column's values at positions ``places(count)``. Resolved columns are not rescanned."""
    if not columns:
        return {}
    return _search_order_statistics(
        stack_values(tables, columns),
        functools.partial(stack_values, tables),
        places,
        rank_error,
    )


def build_quantile_table(
    values: DataFrame, levels: dict[str, float], series_count: int
) -> DataFrame:
    """Return one row of exact quantiles per non-empty series, for any number of series.

    ``levels`` maps output column names to quantile levels. Above ``MAX_SERIES`` series there are
    too many buckets to collect to the driver, so this falls back to sorting.
    """
    if series_count <= MAX_SERIES:
        stats = _search_order_statistics(
            values,
            lambda _: values,
            functools.partial(_get_bracketing_positions, levels.values()),
            0.0,
        )
        rows = [
            (series, *map(stats[series].quantile, levels.values())) for series in stats
        ]
        return create_local_df(
            values.sparkSession,
            rows,
            f"series string, {' double, '.join(levels)} double",
        )
    counts = (
        values.where(F.isnotnull("value"))
        .groupBy("series", "value")
        .agg(F.sum("weight").alias("n"))
    )
    cumulative_counts = with_running_totals(
        materialize(counts), ["series"], ["value"], ["n"]
    )
    return cumulative_counts.groupBy("series").agg(
        *(_interpolate(level).alias(name) for name, level in levels.items())
    )


def _get_bracketing_positions(levels: Iterable[float], count: int) -> list[int]:
    positions = [quantile_position(level, count) for level in levels]
    return [*map(math.floor, positions), *map(math.ceil, positions)]


def _search_order_statistics(
    values: DataFrame,
    load_series: Callable[[list[str]], DataFrame],
    places: PositionSelector,
    rank_error: float,
) -> dict[str, OrderStatistics]:
    """Bucket ``values`` by magnitude, then refine unresolved series, rereading them with ``load_series``."""
    stats, unresolved = {}, []
    bands = _collect_bucket_stats(
        _with_magnitude_band(values).groupBy("series", "band"),
        "avg(value) center",
        "var_pop(value) variance",
    )
    totals = bands.groupby("series", observed=True).weight.sum()
    for series, buckets in bands.dropna(subset="band").groupby("series", observed=True):
        count = int(buckets.weight.sum())
        stats[series] = OrderStatistics(
            count, int(totals[series]) - count, _pool_moments(buckets)
        )
        target_positions = set(places(stats[series].count))
        unresolved += _resolve_positions(
            stats[series], series, buckets, 0, target_positions, rank_error
        )
    while unresolved:
        parents, unresolved = unresolved, []
        remaining = load_series(sorted({parent.series for parent in parents}))
        for parent_index, buckets in _split_buckets(
            _with_magnitude_band(remaining), parents
        ).groupby("parent"):
            parent = parents[parent_index]
            unresolved += _resolve_positions(
                stats[parent.series],
                parent.series,
                buckets,
                parent.first_place,
                parent.places,
                rank_error,
            )
    return stats


def _with_magnitude_band(values: DataFrame) -> DataFrame:
    return values.withColumn("band", magnitude_bucket(F.col("value"), BAND_RESOLUTION))


def _pool_moments(buckets: pd.DataFrame) -> Moments | None:
    if not buckets.weight.equals(buckets.rows):
        return None
    with np.errstate(over="ignore", invalid="ignore"):
        mean = np.average(buckets.center, weights=buckets.rows)
        variance = np.average(
            buckets.variance + np.square(buckets.center - mean), weights=buckets.rows
        )
    return Moments(
        int(buckets.rows.sum()),
        *map(float, (mean, variance, buckets.low.min(), buckets.high.max())),
    )


def _collect_bucket_stats(grouped: GroupedData, *extra_exprs: str) -> pd.DataFrame:
    agg_exprs = (
        "min(value) low",
        "max(value) high",
        "sum(weight) weight",
        "count(*) rows",
        *extra_exprs,
    )
    # Dictionary-encode series names in Arrow, since pandas would compare them only up to a NUL character.
    return (
        grouped.agg(*map(F.expr, agg_exprs))
        .toArrow()
        .to_pandas(strings_to_categorical=True)
        .sort_values("low")
    )


def _resolve_positions(
    stats: OrderStatistics,
    series: str,
    buckets: pd.DataFrame,
    first_place: int,
    places: Iterable[int],
    rank_error: float,
) -> list[_Bucket]:
    """Record the positions these sorted buckets resolve in ``stats``; return the buckets to split further."""
    ends = first_place + buckets.weight.cumsum().to_numpy()
    starts = ends - buckets.weight.to_numpy()
    lows = buckets.low.to_numpy()
    highs = buckets.high.to_numpy()
    unresolved: dict[int, list[int]] = {}
    for position in places:
        i = int(np.searchsorted(ends, position, side="right"))
        if position == starts[i] or lows[i] == highs[i]:
            stats.at[position] = float(lows[i])
        elif ends[i] - 1 - position <= rank_error * stats.count:
            stats.at[position] = float(highs[i])
        else:
            unresolved.setdefault(i, []).append(position)
    return [
        _Bucket(
            series,
            band=int(buckets.band.iat[i]),
            low=float(lows[i]),
            high=float(highs[i]),
            first_place=int(starts[i]),
            rows=int(buckets.rows.iat[i]),
            places=tuple(positions),
        )
        for i, positions in unresolved.items()
    ]


def _split_buckets(banded_df: DataFrame, parents: Sequence[_Bucket]) -> pd.DataFrame:
    """Aggregate equal-width slices of each bucket. Small buckets are split directly into single values."""
    slices_per_bucket = max(CELLS_PER_PASS // len(parents), 2)
    targets = create_local_df(
        banded_df.sparkSession,
        [
            (
                index,
                bucket.series,
                bucket.band,
                bucket.low,
                bucket.high,
                2**52 if bucket.rows <= slices_per_bucket else slices_per_bucket,
            )
            for index, bucket in enumerate(parents)
        ],
        "parent int, series string, band bigint, start double, stop double, slices bigint",
    )
    # Safe to broadcast: there is at most one row per target position.
    return _collect_bucket_stats(
        banded_df.join(F.broadcast(targets), ["series", "band"])
        .where("value BETWEEN start AND stop")
        .groupBy(
            "parent",
            "band",
            F.expr("floor((value - start) / (stop - start) * slices) slice"),
        )
    )


def _interpolate(level: float) -> Column:
    """Build the aggregate expression for one quantile from a group's cumulative value counts."""
    numerator, denominator = quantile_position(level, 2).as_integer_ratio()
    scaled_position = f"({numerator} * (n_total - 1))"
    lower = F.expr(
        f"max(value) FILTER (WHERE n_before * {denominator} <= {scaled_position})"
    )
    upper = F.expr(
        f"min(value) FILTER (WHERE (n_before + n - 1) * {denominator} >= {scaled_position})"
    )
    return lower + (upper - lower) * F.expr(
        f"max({scaled_position} % {denominator}) / {denominator}"
    )
