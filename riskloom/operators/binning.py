"""Equal-frequency binning that keeps tied values in the same bin."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame

from riskloom.functions.numbers import finite
from riskloom.functions.search import bin_number
from riskloom.operators.quantiles import (
    OrderStatistics,
    compute_exact_quantiles,
    quantile_position,
)

QUANTILE_BINS = 5

# Values are binned as if rounded to this many decimals, so sums that differ only by floating-point error share a bin.
DECIMALS = 6


@dataclass(frozen=True)
class QuantileBins:
    """Bin edges per column: the distinct quantiles from minimum to maximum, as exact decimals.

    Heavy ties result in fewer bins. A constant column has one edge and a column without values has none.
    """

    edges: dict[str, list[Fraction]]
    decimals: int = DECIMALS

    @classmethod
    def fit(
        cls,
        tables: DataFrame | Sequence[DataFrame],
        columns: Sequence[str],
        bins: int = QUANTILE_BINS,
        decimals: int = DECIMALS,
        rank_error: float = 0.0,
    ) -> "QuantileBins":
        """Fit the bin edges. Each edge's rank may be off by up to ``rank_error`` times the row count."""
        levels = [i / bins for i in range(bins + 1)]
        edges: dict[str, list[Fraction]] = {name: [] for name in columns}
        for name, order_stats in compute_exact_quantiles(
            tables, columns, levels, rank_error
        ).items():
            edges[name] = sorted(
                {_quantile_edge(order_stats, level, decimals) for level in levels}
            )
        return cls(edges, decimals)

    def varies(self, column: str) -> bool:
        """Return whether the column had at least two distinct values."""
        return len(self.edges[column]) > 1

    def count(self, column: str) -> int:
        """Return the number of bins for the column."""
        return max(len(self.edges[column]) - 1, 1)

    def number(self, column: str) -> Column:
        """Return the 1-based bin number. Bins include their upper edge, and the outer bins are unbounded."""
        upper_bounds = [
            _unrounded_upper_bound(edge, self.decimals)
            for edge in self.edges[column][1:-1]
        ]
        return bin_number(finite(column), upper_bounds)


def with_quantile_bins(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = QUANTILE_BINS,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Add ``<column>_bin`` using quantiles fitted on ``df``. Missing values get a null bin."""
    quantile_bins = QuantileBins.fit(df, columns, bins, decimals)
    return df.withColumns(
        {f"{name}_bin": quantile_bins.number(name) for name in columns}
    )


def _round_half_up(value: float, decimals: int) -> Fraction:
    """Round the value's decimal ``repr``, with ties going away from zero."""
    units = math.floor(Fraction(repr(abs(value))) * 10**decimals + Fraction(1, 2))
    return Fraction(units if value > 0 else -units, 10**decimals)


def _quantile_edge(
    order_stats: OrderStatistics, level: float, decimals: int
) -> Fraction:
    """Interpolate a quantile of the rounded values. Rounding preserves order, so it can follow sorting."""
    position = quantile_position(level, order_stats.count)
    lower = _round_half_up(order_stats.at[math.floor(position)], decimals)
    upper = _round_half_up(order_stats.at[math.ceil(position)], decimals)
    return lower + (upper - lower) * (position % 1)


def _unrounded_upper_bound(edge: Fraction, decimals: int) -> float:
    """Return the largest double that rounds to at most ``edge``, which avoids rounding every row."""
    midpoint = float((math.floor(edge * 10**decimals) + Fraction(1, 2)) / 10**decimals)
    return (
        midpoint
        if _round_half_up(midpoint, decimals) <= edge
        else math.nextafter(midpoint, -math.inf)
    )
