"""Summary statistics (count, mean, variance, range) and standard scaling for numeric columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.numbers import differs_beyond_tolerance, finite


@dataclass(frozen=True)
class Scaling:
    """Standard scaling parameters for one column: ``(value - mean) / scale``."""

    mean: float
    scale: float

    def apply(self, value: Column) -> Column:
        """Return the standardised value."""
        return (value - self.mean) / self.scale


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a column's finite values. All fields but ``count`` are None if there are none."""

    count: int
    mean: float | None
    variance: float | None
    minimum: float | None
    maximum: float | None

    @property
    def varies(self) -> bool:
        """Whether the range exceeds rounding error, which can give a constant column a tiny variance."""
        return self.count > 1 and differs_beyond_tolerance(self.minimum, self.maximum)

    def filled(self, fill_value: float, missing_count: int) -> "Moments":
        """Return the moments after imputing missing values with ``fill_value``, which must be within the range."""
        count = self.count + missing_count
        delta = fill_value - self.mean
        variance = (
            (self.variance + delta * delta * missing_count / count) * self.count / count
        )
        return Moments(
            count,
            self.mean + delta * missing_count / count,
            variance,
            self.minimum,
            self.maximum,
        )

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two values."""
        if self.count < 2:
            return None
        return (
            math.sqrt(self.variance * self.count / (self.count - 1))
            if self.varies
            else 0.0
        )

    @property
    def scaling(self) -> Scaling:
        """The scaling by mean and population standard deviation. A constant column is only centred."""
        if self.varies:
            return Scaling(self.mean, math.sqrt(self.variance) or 1.0)
        return Scaling(self.minimum or 0.0, 1.0)


EMPTY_MOMENTS = Moments(0, None, None, None, None)


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of the given columns in a single pass."""
    return (
        _unpack_moments(df.agg(_moments_agg(columns)).first(), columns)
        if columns
        else {}
    )


def compute_grouped_moments(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> dict[int, dict[str, Moments]]:
    """Compute column moments grouped by a low-cardinality integer key, such as a fold number."""
    rows = df.groupBy(group_col).agg(_moments_agg(columns)).collect()
    return {row[group_col]: _unpack_moments(row, columns) for row in rows}


def fit_scalings(df: DataFrame, columns: Sequence[str]) -> dict[str, Scaling]:
    """Fit standard scaling parameters for each column."""
    return {
        name: moments.scaling
        for name, moments in compute_column_moments(df, columns).items()
    }


def standardize(
    df: DataFrame, scalings: Mapping[str, Scaling], condition: Column | None = None
) -> DataFrame:
    """Add ``<column>_z`` for each scaling; it is null on rows that do not satisfy ``condition``."""
    is_included = F.lit(True) if condition is None else condition
    return df.withColumns(
        {
            f"{name}_z": F.when(is_included, scalings[name].apply(finite(name)))
            for name in scalings
        }
    )


def _moments_agg(columns: Sequence[str]) -> Column:
    agg_funcs = {
        "n": F.count,
        "mean": F.avg,
        "variance": F.var_pop,
        "low": F.min,
        "high": F.max,
    }
    column_stats = [
        F.struct(*(agg_func(value).alias(name) for name, agg_func in agg_funcs.items()))
        for value in map(finite, columns)
    ]
    return F.array(*column_stats).alias("moments")


def _unpack_moments(row: Row, columns: Sequence[str]) -> dict[str, Moments]:
    return {name: Moments(*stats) for name, stats in zip(columns, row.moments)}
