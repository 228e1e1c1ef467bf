"""Build a feature matrix from transactions by imputing, standardising and one-hot encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.functions.columns import nested_literal, create_local_df, named
from riskloom.functions.numbers import finite, to_indicator, zero_if_missing
from riskloom.operators.joins import join_lookup
from riskloom.operators.moments import Moments, Scaling
from riskloom.operators.quantiles import compute_exact_quantiles
from riskloom.operators.ranking import with_group_positions
from riskloom.operators.series import as_tables, stack_values
from riskloom.schema import (
    AMOUNT_STATS,
    CATEGORY_COLUMNS,
    MISSING_CATEGORY,
    MONEY_COLUMNS,
)
from riskloom.session import run_concurrently
from riskloom.storage.scratch import materialize
from riskloom.storage.versions import VersionedFolder

MATRIX_NUMERIC_COLUMNS = (*MONEY_COLUMNS, *AMOUNT_STATS)

# Subdirectory of a job's output that holds its fitted preprocessor.
PREPROCESSOR_FOLDER = "preprocessor"

_VOCABULARY_SCHEMA = "source_column string, category string, position int"


@dataclass(frozen=True)
class NumericEncoding:
    """Fitted parameters for one numeric column: median imputation followed by standardisation."""

    column: str
    median: float
    mean: float
    scale: float

    def encode(self) -> Column:
        """Return the imputed and standardised column."""
        imputed = F.coalesce(finite(self.column), F.lit(self.median))
        return Scaling(self.mean, self.scale).apply(imputed)


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing parameters fitted on one DataFrame that can be applied to any other.

    The ``vocabulary`` maps each category to its zero-based position in code point order. It is kept
    as a DataFrame, so there is no limit on cardinality.
    """

    numbers: tuple[str, ...]
    rules: tuple[NumericEncoding, ...]
    vocabulary: DataFrame
    vocabulary_sizes: dict[str, int]

    @classmethod
    def fit(
        cls,
        tables: DataFrame | Sequence[DataFrame],
        numeric_cols: Sequence[str] = MATRIX_NUMERIC_COLUMNS,
        categorical_cols: Sequence[str] = CATEGORY_COLUMNS,
    ) -> "Preprocessor":
        """Fit on a single table, or on a table followed by its ``customer_stats``.

        A numeric column with no finite values gets no encoding.
        """
        tables = as_tables(tables)
        encodings, (vocabulary_df, vocabulary_sizes) = run_concurrently(
            tables[0].sparkSession,
            lambda: _fit_numeric_encodings(tables, numeric_cols),
            lambda: _fit_vocabulary(tables[0], categorical_cols),
        )
        return cls(tuple(numeric_cols), encodings, vocabulary_df, vocabulary_sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load the latest preprocessor from ``path``: either its save path or the output of the job that saved it."""
        version = VersionedFolder(spark, path).latest()
        if version and "rules" not in version.notes:
            version = VersionedFolder(spark, version.path(PREPROCESSOR_FOLDER)).latest()
        if version is None:
            raise MissingInputError(f"no preprocessor has been saved under {path}")
        return cls(
            tuple(version.notes["numbers"]),
            tuple(NumericEncoding(**params) for params in version.notes["rules"]),
            spark.read.schema(_VOCABULARY_SCHEMA).parquet(version.path("vocabulary")),
            version.notes["vocabulary_sizes"],
        )

    def save(self, path: str) -> None:
        """Save the fitted parameters, superseding any previously saved under ``path``."""
        with VersionedFolder(self.vocabulary.sparkSession, path).publish() as version:
            self.vocabulary.write.parquet(version.path("vocabulary"))
            version.notes.update(
                numbers=self.numbers,
                rules=[vars(encoding) for encoding in self.rules],
                vocabulary_sizes=self.vocabulary_sizes,
            )

    @property
    def width(self) -> int:
        """The number of columns in the feature matrix."""
        return len(self.rules) + sum(self.vocabulary_sizes.values())

    @property
    def matrix_columns(self) -> list[str]:
        """The encoded column names, in slot order."""
        return [
            *(f"{name}_z" for name in self.numbers),
            *(f"{name}_flags" for name in self.vocabulary_sizes),
        ]

    def first_slots(self) -> dict[str, int]:
        """Return the one-based slot of each categorical column's first category."""
        slots, next_slot = {}, len(self.rules) + 1
        for column, size in self.vocabulary_sizes.items():
            slots[column] = next_slot
            next_slot += size
        return slots

    def layout(self) -> DataFrame:
        """Return one row per feature matrix column, with its slot, source column and fitted parameters."""
        spark = self.vocabulary.sparkSession
        numeric_df = create_local_df(
            spark,
            [
                (slot, enc.column, None, enc.median, enc.mean, enc.scale)
                for slot, enc in enumerate(self.rules, 1)
            ],
            "slot int, source_column string, category string,"
            " fill_value double, mean_value double, scale_value double",
        )
        first_slot = nested_literal(self.first_slots(), "map<string, int>")[
            F.col("source_column")
        ]
        categorical_df = self.vocabulary.select(
            (first_slot + F.col("position")).alias("slot"), "source_column", "category"
        )
        return numeric_df.unionByName(categorical_df, allowMissingColumns=True)

    def index(self, df: DataFrame) -> DataFrame:
        """Add the sparse form of the feature matrix: ``<numeric_col>_z`` and ``<categorical_col>_position``.

        Numeric columns without a fitted encoding and unseen categories yield null.
        """
        encoded_exprs = {encoding.column: encoding.encode() for encoding in self.rules}
        null_double = F.lit(None).cast("double")
        df = df.withColumns(
            {f"{name}_z": encoded_exprs.get(name, null_double) for name in self.numbers}
        )
        for column in self.vocabulary_sizes:
            positions_df = self.vocabulary.filter(
                F.col("source_column") == column
            ).select(
                F.col("category").alias("_category"),
                F.col("position").alias(f"{column}_position"),
            )
            keyed_df = df.withColumn("_category", fill_missing_category(column))
            df = join_lookup(keyed_df, positions_df, "_category").drop("_category")
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<numeric_col>_z``, the one-hot ``<categorical_col>_flags`` and ``<categorical_col>_slot``.

        An unseen category gets all-zero flags and a null slot.
        """
        encoded_exprs = {}
        first_slots = self.first_slots()
        for column, size in self.vocabulary_sizes.items():
            position = F.col(f"{column}_position")
            one_hot = F.array_insert(
                F.array_repeat(F.lit(0), size - 1), position + 1, 1
            )
            encoded_exprs[f"{column}_flags"] = F.coalesce(
                one_hot, F.array_repeat(F.lit(0), size)
            )
            encoded_exprs[f"{column}_slot"] = position + first_slots[column]
        position_cols = [f"{column}_position" for column in self.vocabulary_sizes]
        return self.index(df).withColumns(encoded_exprs).drop(*position_cols)

    def matrix(self, df: DataFrame, *keys: str) -> DataFrame:
        """Transform ``df`` and select only the key columns and encoded columns."""
        return self.transform(df).select(*keys, *self.matrix_columns)


def missing_count(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> Column:
    """Count each row's missing values across the given columns."""
    return sum(
        (
            to_indicator(value.isNull())
            for value in (*map(finite, numeric_cols), *map(named, categorical_cols))
        ),
        F.lit(0),
    )


def fill_missing_category(column: str) -> Column:
    """Cast the column to string and replace nulls with the ``missing`` category."""
    return F.coalesce(named(column).cast("string"), F.lit(MISSING_CATEGORY))


def compute_medians(
    tables: DataFrame | Sequence[DataFrame], columns: Sequence[str]
) -> dict[str, float]:
    """Compute the exact median of each column that has at least one finite value."""
    order_stats = compute_exact_quantiles(tables, columns, [0.5])
    return {
        name: order_stats[name].quantile(0.5) for name in columns if name in order_stats
    }


def impute(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Impute numeric columns with their median and categorical ones with ``missing``; add ``filled_count``."""
    medians = compute_medians(df, numeric_cols)
    return df.withColumns(
        {
            **{
                name: F.coalesce(finite(name), F.lit(medians.get(name)))
                for name in numeric_cols
            },
            **{name: fill_missing_category(name) for name in categorical_cols},
            "filled_count": missing_count(numeric_cols, categorical_cols),
        }
    )


def _fit_numeric_encodings(
    tables: Sequence[DataFrame], columns: Sequence[str]
) -> tuple[NumericEncoding, ...]:
    """Fit the encodings, reusing moments from the median computation. Weighted tables need a separate pass."""
    order_stats = compute_exact_quantiles(tables, columns, [0.5])
    medians = {
        name: order_stats[name].quantile(0.5) for name in columns if name in order_stats
    }
    moments = {
        name: stats.moments.filled(medians[name], stats.missing)
        for name, stats in order_stats.items()
        if stats.moments
    }
    moments |= _compute_imputed_moments(
        tables, {name: medians[name] for name in medians if name not in moments}
    )
    return tuple(
        NumericEncoding(name, medians[name], **vars(moments[name].scaling))
        for name in medians
    )


def _compute_imputed_moments(
    tables: Sequence[DataFrame], medians: dict[str, float]
) -> dict[str, Moments]:
    if not medians:
        return {}
    # Centre on the median, so imputed values have an offset of 0. The median is also within one
    # standard deviation of the mean, which avoids catastrophic cancellation in the variance below.
    offset = zero_if_missing(
        F.col("value") - nested_literal(medians, "map<string, double>")[F.col("series")]
    )
    agg_exprs = (
        "sum(weight)",
        "sum(offset * weight) / sum(weight)",
        "sum(offset * offset * weight) / sum(weight)",
        "min(value)",
        "max(value)",
    )
    values_df = stack_values(tables, list(medians)).withColumn("offset", offset)
    return {
        name: Moments(
            count,
            medians[name] + mean_offset,
            mean_sq_offset - mean_offset * mean_offset,
            minimum,
            maximum,
        )
        for name, count, mean_offset, mean_sq_offset, minimum, maximum in values_df.groupBy(
            "series"
        )
        .agg(*map(F.expr, agg_exprs))
        .collect()
    }


def _fit_vocabulary(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    if not columns:
        return create_local_df(df.sparkSession, [], _VOCABULARY_SCHEMA), {}
    categories_df = materialize(
        df.select([fill_missing_category(name).alias(name) for name in columns])
        .unpivot([], None, "source_column", "category")
        .distinct()
    )
    sizes = dict(categories_df.groupBy("source_column").count().collect())
    vocabulary_df = with_group_positions(
        categories_df, ["source_column"], ["category"]
    ).select("source_column", "category", F.col("place").cast("int").alias("position"))
    return materialize(vocabulary_df), {name: sizes.get(name, 0) for name in columns}
