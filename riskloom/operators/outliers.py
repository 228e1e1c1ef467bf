"""Box-plot statistics and outlier detection based on the interquartile range (IQR)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite
from riskloom.operators.profiling import QUARTILES, compute_quartiles
from riskloom.operators.quantiles import OrderStatistics

# Tukey's rule: the fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Box:
    """A column's quartiles and Tukey fences. All are None if the column has no finite values."""

    column: str
    q1: float | None = None
    q2: float | None = None
    q3: float | None = None
    lower_fence: float | None = None
    upper_fence: float | None = None

    @classmethod
    def fit(cls, df: DataFrame, column: str = "amount") -> "Box":
        """Fit the fences from the column's exact quartiles."""
        return cls.from_quartiles(column, compute_quartiles(df, [column]).get(column))

    @classmethod
    def from_quartiles(cls, column: str, order_stats: OrderStatistics | None) -> "Box":
        """Build a ``Box`` from precomputed quartiles."""
        if order_stats is None:
            return cls(column)
        q1, q2, q3 = map(order_stats.quantile, QUARTILES)
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        return cls(column, q1, q2, q3, q1 - fence_offset, q3 + fence_offset)

    def outliers(self, df: DataFrame) -> DataFrame:
        """Return the rows of a batch or stream that lie strictly outside the fences, with their ``side``."""
        value = F.col(self.column)
        is_low = value < self._number("lower_fence")
        is_high = value > self._number("upper_fence")
        # Comparing the raw column allows predicate pushdown, so the scan can skip whole row groups.
        outliers_df = df.filter((is_low | is_high) & finite(value).isNotNull())
        return outliers_df.withColumn("side", F.when(is_low, "low").otherwise("high"))

    def statistics(self, df: DataFrame) -> DataFrame:
        """Return a single row with the value count, quartiles, fences, whiskers and outlier counts."""
        return df.agg(*self.aggregates())

    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions of :meth:`statistics`, so they can share a pass with others."""
        value = finite(self.column)
        lower = self._number("lower_fence")
        upper = self._number("upper_fence")
        inlier = F.when(value.between(lower, upper), value)
        box_fields = ("q1", "q2", "q3", "lower_fence", "upper_fence")
        return [
            F.count(value).alias("value_count"),
            *(self._number(name).alias(name) for name in box_fields),
            F.min(inlier).alias("lower_whisker"),
            F.max(inlier).alias("upper_whisker"),
            F.count_if(value < lower).alias("low_outliers"),
            F.count_if(value > upper).alias("high_outliers"),
        ]

    def _number(self, name: str) -> Column:
        return F.lit(getattr(self, name)).cast("double")
