"""Weight of evidence (WoE) encoding: replace each feature bin with its relative log-odds of risk.

WoE puts numeric and categorical features on a common log-odds scale for use in a scorecard.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import nested_literal, create_local_df
from riskloom.functions.numbers import present
from riskloom.operators.binning import QuantileBins
from riskloom.operators.importance import (
    compute_bin_target_rates,
    fit_predictor_bins,
    get_candidate_features,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.reports import add_row_numbers
from riskloom.operators.series import as_tables
from riskloom.schema import require_columns
from riskloom.storage.scratch import materialize
from riskloom.storage.versions import VersionedFolder

# Added to both class counts of a bin so that single-class bins have a finite WoE.
SMOOTHING = 0.5

# Features with up to this many bins are encoded with a map literal; larger ones use a join.
INLINE_BINS = 64

_WOE_SCHEMA = "feature string, bin_label string, row_count bigint, positives bigint, weight double, information double"


@dataclass(frozen=True)
class EvidenceWeights:
    """Fitted WoE encoder: feature bins, plus the ``weight`` and ``information`` of each bin with labelled rows."""

    features: tuple[str, ...]
    bins: QuantileBins
    weights: DataFrame

    @classmethod
    def fit(cls, tables: DataFrame | Sequence[DataFrame]) -> "EvidenceWeights":
        """Fit bins and weights on labelled transactions, optionally followed by their ``customer_stats``."""
        bins = fit_predictor_bins(tables)
        counts_df = compute_bin_target_rates(tables, bins=bins).withColumns(
            {
                "risky": F.col("positives") + SMOOTHING,
                "safe": F.expr("row_count - positives") + SMOOTHING,
            }
        )
        # One row per feature, so it is small enough to broadcast.
        totals_df = counts_df.groupBy("feature").agg(
            F.sum("risky").alias("all_risky"), F.sum("safe").alias("all_safe")
        )
        positive_share = F.expr("risky / all_risky")
        negative_share = F.expr("safe / all_safe")
        woe = F.log(positive_share / negative_share)
        weights_df = counts_df.join(F.broadcast(totals_df), "feature").select(
            "feature",
            "bin_label",
            "row_count",
            "positives",
            woe.alias("weight"),
            ((positive_share - negative_share) * woe).alias("information"),
        )
        return cls(
            tuple(
                name
                for table in as_tables(tables)
                for name in get_candidate_features(table)
            ),
            bins,
            materialize(weights_df),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EvidenceWeights":
        """Load the latest saved bins and weights from ``path``."""
        version = VersionedFolder(spark, path).current()
        edges = {
            name: list(map(Fraction, feature_edges))
            for name, feature_edges in version.notes["edges"].items()
        }
        weights_df = spark.read.schema(_WOE_SCHEMA).parquet(version.path("weights"))
        return cls(tuple(version.notes["features"]), QuantileBins(edges), weights_df)

    def save(self, path: str) -> None:
        """Save the bins and weights to ``path``, replacing any previous version."""
        with VersionedFolder(self.weights.sparkSession, path).publish() as version:
            self.weights.write.parquet(version.path("weights"))
            edges = {
                name: list(map(str, feature_edges))
                for name, feature_edges in self.bins.edges.items()
            }
            version.notes.update(features=self.features, edges=edges)

    def information_values(self) -> DataFrame:
        """Return each feature's ``information_value`` and ``information_rank``, ranking the highest value first."""
        features_df = create_local_df(
            self.weights.sparkSession, zip(self.features), "feature string"
        )
        iv_expr = F.coalesce(F.sum("information"), F.lit(0.0)).alias(
            "information_value"
        )
        iv_df = (
            self.weights.unionByName(features_df, allowMissingColumns=True)
            .groupBy("feature")
            .agg(iv_expr)
        )
        return add_row_numbers(
            iv_df,
            [-F.round("information_value", 12), F.col("feature")],
            "information_rank",
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a ``<feature>_woe`` column per feature. Missing values and bins without labelled rows encode as 0."""
        require_columns(df, *self.features)
        bin_counts = self.weights.groupBy("feature").count().collect()
        high_cardinality_features = [
            name for name, bin_count in bin_counts if bin_count > INLINE_BINS
        ]
        inline_rows = self.weights.filter(
            ~F.col("feature").isin(high_cardinality_features)
        ).collect()
        woe_columns = {}
        for name in self.features:
            bin_key = (
                self.bins.number(name)
                if name in self.bins.edges
                else present(df.schema[name])
            )
            output_col = f"{name}_woe"
            bin_label = bin_key.cast("string")
            if name in high_cardinality_features:
                woe_lookup = (
                    self.weights.filter(F.col("feature") == name)
                    .select("bin_label", "weight")
                    .toDF("_bin", output_col)
                )
                df = join_lookup(
                    df.withColumn("_bin", bin_label), woe_lookup, "_bin"
                ).drop("_bin")
                woe = F.col(output_col)
            else:
                woe_lookup = {
                    row.bin_label: row.weight
                    for row in inline_rows
                    if row.feature == name
                }
                woe = nested_literal(woe_lookup, "map<string, double>")[bin_label]
            woe_columns[output_col] = F.coalesce(woe, F.lit(0.0))
        return df.withColumns(woe_columns)
