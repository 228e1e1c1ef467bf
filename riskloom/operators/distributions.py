"""Compute histograms and kernel density estimates."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import nested_literal, create_local_df
from riskloom.functions.numbers import finite
from riskloom.operators.moments import Moments, compute_column_moments
from riskloom.operators.profiling import count_values
from riskloom.operators.series import stack_values

BINS = 50
GRID_POINTS = 200

# Densities below this threshold are reported as 0.
MIN_DENSITY = 1e-30

# At this resolution, replacing a cell's values with their mean changes any non-negligible kernel by less than 0.5%.
_CELLS_PER_BANDWIDTH = 40
_SQRT_TWO_PI = math.sqrt(2 * math.pi)


@dataclass(frozen=True)
class EvenBins:
    """Equal-width bin edges from each column's minimum to its maximum.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant column
    spans its value +/- 0.5, and a column without values has no bins.
    """

    edges: dict[str, list[float]]

    @classmethod
    def over(cls, moments: Mapping[str, Moments], bins: int = BINS) -> "EvenBins":
        """Build equal-width bins from each column's moments."""
        edges: dict[str, list[float]] = {}
        for name, stats in moments.items():
            padding = 0.0 if stats.varies else 0.5
            edges[name] = (
                _decimal_linspace(
                    stats.minimum - padding, stats.maximum + padding, bins
                )
                if stats.count
                else []
            )
        return cls(edges)

    def numbers(self) -> dict[str, Column]:
        """Return a 1-based bin number expression for each column."""
        return {
            name: self._number(finite(name), edges)
            for name, edges in self.edges.items()
        }

    def histograms(self, counts: DataFrame) -> DataFrame:
        """Return every bin with its ``row_count``, given the result of ``count_values`` on :meth:`numbers`."""
        all_bins = create_local_df(
            counts.sparkSession,
            [
                (name, str(i), i, edges[i - 1], edges[i])
                for name, edges in self.edges.items()
                for i in range(1, len(edges))
            ],
            "column_name string, category string, bin_no int, lower_edge double, upper_edge double",
        )
        return (
            all_bins.join(counts, ["column_name", "category"], "left")
            .drop("category")
            .fillna(0, "row_count")
        )

    @staticmethod
    def _number(value: Column, edges: list[float]) -> Column:
        if not edges:
            return F.lit(None).cast("int")
        # Floating-point division can be off by one bin near an edge, so correct the estimate against the edges.
        bins = len(edges) - 1
        bounds = nested_literal(edges, "array<double>")
        normalized = F.try_divide(value - edges[0], F.lit(edges[-1] - edges[0]))
        estimate = F.least((normalized * bins).cast("int"), F.lit(bins - 1))
        corrected = (
            estimate
            + 1
            + (value >= bounds[estimate + 1]).cast("int")
            - (value < bounds[estimate]).cast("int")
        )
        return F.when(value.isNotNull(), F.least(corrected, F.lit(bins)))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = BINS) -> DataFrame:
    """Compute each column's histogram using :class:`EvenBins`, including empty bins."""
    even_bins = EvenBins.over(compute_column_moments(df, columns), bins)
    return even_bins.histograms(count_values(df, even_bins.numbers()))


def compute_density_curves(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = GRID_POINTS,
    bins: int = BINS,
    moments: Mapping[str, Moments] | None = None,
    *,
    approximate: bool = False,
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth on a uniform grid over each column's range.

    ``scaled_count`` is the density scaled to match a histogram with ``bins`` bins. Each value contributes
    only to the grid points within its kernel's cutoff radius. With ``approximate``, nearby values are
    binned first, which keeps the error within 1% of the peak density. Constant columns produce no rows.
    """
    moments = compute_column_moments(df, columns) if moments is None else moments
    kernels = {
        name: _Kernel.over(moments[name], num_points)
        for name in columns
        if moments[name].varies
    }
    values = stack_values(df, columns).filter(
        F.isnotnull("value") & F.col("series").isin(list(kernels))
    )
    if approximate:
        values = _bin_nearby_values(_with_kernel(values, kernels))

    grid = create_local_df(
        df.sparkSession,
        [
            (
                name,
                point,
                grid_value,
                moments[name].count,
                kernel.step * (num_points - 1) / bins,
            )
            for name, kernel in kernels.items()
            for point, grid_value in enumerate(
                _decimal_linspace(
                    moments[name].minimum, moments[name].maximum, num_points - 1
                )
            )
        ],
        "series string, point int, grid_value double, value_count bigint, bin_width double",
    )
    raw_density = F.col("total") / F.col("value_count")
    density = F.when(raw_density >= MIN_DENSITY, raw_density).otherwise(0.0)
    return grid.join(
        _sum_kernels(_with_kernel(values, kernels), num_points),
        ["series", "point"],
        "left",
    ).select(
        F.col("series").alias("column_name"),
        (F.col("point") + 1).alias("point_no"),
        "grid_value",
        density.alias("density"),
        (density * F.col("value_count") * F.col("bin_width")).alias("scaled_count"),
    )


@dataclass(frozen=True)
class _Kernel:
    """A column's evaluation grid, bandwidth and kernel cutoff radius (``reach``)."""

    start: float
    step: float
    bandwidth: float
    reach: float

    @classmethod
    def over(cls, moments: Moments, num_points: int) -> "_Kernel":
        bandwidth = moments.sample_std * moments.count**-0.2
        # Contributions below this threshold cannot change a density above MIN_DENSITY at double precision.
        log_threshold = math.log(MIN_DENSITY * 1e-16) + math.log(
            bandwidth * _SQRT_TWO_PI
        )
        cutoff_radius = bandwidth * math.sqrt(2 * max(-log_threshold, 1.0))
        return cls(
            moments.minimum,
            (moments.maximum - moments.minimum) / (num_points - 1),
            bandwidth,
            cutoff_radius,
        )


def _with_kernel(values: DataFrame, kernels: Mapping[str, _Kernel]) -> DataFrame:
    kernel_by_series = nested_literal(
        {name: vars(kernel) for name, kernel in kernels.items()},
        "map<string, struct<start: double, step: double, bandwidth: double, reach: double>>",
    )
    return values.withColumn("kernel", kernel_by_series[F.col("series")]).select(
        *values.columns, "kernel.*"
    )


def _bin_nearby_values(values: DataFrame) -> DataFrame:
    cell_index = F.expr(f"floor((value - start) / bandwidth * {_CELLS_PER_BANDWIDTH})")
    return values.groupBy("series", cell_index).agg(
        F.avg("value").alias("value"), F.sum("weight").alias("weight")
    )


def _sum_kernels(values: DataFrame, num_points: int) -> DataFrame:
    """Sum the weighted kernels into ``total`` at each grid point within the cutoff radius of any value."""
    pdf_expr = f"exp(-0.5D * pow((start + point * step - value) / bandwidth, 2)) / (bandwidth * {_SQRT_TWO_PI}D)"
    return (
        values.selectExpr(
            "*",
            "int(greatest(ceil((value - start - reach) / step), 0)) AS first_point",
            f"int(least(floor((value - start + reach) / step), {num_points - 1})) AS last_point",
        )
        .selectExpr(
            "*",
            "explode(if(first_point <= last_point, sequence(first_point, last_point), NULL)) AS point",
        )
        .groupBy("series", "point")
        .agg(F.expr(f"sum(weight * {pdf_expr}) AS total"))
    )


def _decimal_linspace(start: float, stop: float, steps: int) -> list[float]:
    """Return evenly spaced points, endpoints included, using exact arithmetic so 0.3 is not 0.30000000000000004."""
    first = Fraction(repr(start))
    last = Fraction(repr(stop))
    return [float(first + (last - first) * i / steps) for i in range(steps + 1)]
