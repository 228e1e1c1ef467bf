"""The risk model as column expressions, shared by batch and streaming scoring."""

import functools
import itertools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import nested_literal, create_local_df
from riskloom.functions.numbers import to_indicator, sigmoid
from riskloom.operators.moments import Scaling
from riskloom.operators.reports import add_row_numbers
from riskloom.schema import CUSTOMER_KEY, TARGET

HIGH_RISK = "HIGH RISK"
LOW_RISK = "LOW RISK"
UNSCORED = "UNSCORED"

# Margins are rounded to this many decimals for sorting, so customers with identical histories tie.
ORDERING_DECIMALS = 9


@dataclass(frozen=True)
class FeatureTerm:
    """A model feature with its scaling and weight."""

    feature: str
    scaling: Scaling
    weight: float

    def contribution(self, within: str | None = None) -> Column:
        """Return the feature's contribution to the margin."""
        value = F.col(f"{within}.{self.feature}" if within else self.feature)
        return self.weight * (value - self.scaling.mean) / self.scaling.scale


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model with its fitted feature scaling. ``version`` is set on registration."""

    intercept: float
    terms: tuple[FeatureTerm, ...]
    version: int | None = None

    def margin(self, within: str | None = None) -> Column:
        """Return the log-odds of high risk, or null if any feature is null.

        Features are read from top-level columns, or from the struct column named by ``within``.
        """
        contributions = (term.contribution(within) for term in self.terms)
        return functools.reduce(operator.add, contributions, F.lit(self.intercept))

    def parameters(self) -> list[float]:
        """Return the intercept followed by each term's mean, scale and weight."""
        term_parameters = (
            (term.scaling.mean, term.scaling.scale, term.weight) for term in self.terms
        )
        return [self.intercept, *itertools.chain.from_iterable(term_parameters)]

    def version_column(self) -> Column:
        """Return the version as a ``model_version`` column."""
        return F.lit(self.version).cast("long").alias("model_version")

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``margin`` and the corresponding probability, ``risk_score``."""
        return features.withColumn("margin", self.margin()).withColumn(
            "risk_score", sigmoid(F.col("margin"))
        )

    def decide(self, features: DataFrame) -> DataFrame:
        """Score each row and set the ``is_high_risk`` flag. A score of exactly 0.5 is low risk."""
        return self.score(features).withColumn(TARGET, is_high_risk(F.col("margin")))

    def predict(self, features: DataFrame) -> DataFrame:
        """Score each row and add ``model_version``, the 0/1 class ``predicted`` and ``risk_band``."""
        margin = F.col("margin")
        return self.score(features).select(
            "*",
            self.version_column(),
            to_indicator(is_high_risk(margin)).alias("predicted"),
            risk_band(margin).alias("risk_band"),
        )

    def explain(self, customers: DataFrame) -> DataFrame:
        """Return one row per scorable customer and feature, ranked by descending contribution."""
        reasons = self._scorable(customers).select(
            CUSTOMER_KEY, F.posexplode(self._reasons()).alias("place", "reason")
        )
        return reasons.select(
            CUSTOMER_KEY,
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
            (F.col("place") + 1).alias("reason_rank"),
        )

    def riskiest(self, customers: DataFrame, count: int = 100) -> DataFrame:
        """Return the top ``count`` customers by margin, each with its top contributing feature."""
        order = [-F.round("margin", ORDERING_DECIMALS), F.col(CUSTOMER_KEY)]
        top_customers = (
            self.score(self._scorable(customers)).orderBy(*order).limit(count)
        )
        main_reason = self._reasons()[0]["feature"].alias("main_reason")
        return add_row_numbers(top_customers, order, "risk_rank").select(
            "risk_rank", CUSTOMER_KEY, "risk_score", main_reason
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each term's scaling and weight, plus a row for the intercept."""
        rows = [
            (t.feature, t.scaling.mean, t.scaling.scale, t.weight) for t in self.terms
        ]
        rows.append(("intercept", None, None, self.intercept))
        return create_local_df(
            spark,
            rows,
            "term string, mean_value double, scale_value double, weight double",
        )

    def _scorable(self, customers: DataFrame) -> DataFrame:
        return customers.dropna(subset=[term.feature for term in self.terms])

    def _reasons(self) -> Column:
        """Return an array of terms sorted by descending contribution, breaking ties by term order."""
        reasons = []
        for position, term in enumerate(self.terms):
            contribution = term.contribution()
            reasons.append(
                F.struct(
                    (-contribution).alias("descending"),
                    F.lit(position).alias("position"),
                    F.lit(term.feature).alias("feature"),
                    F.col(term.feature).cast("double").alias("feature_value"),
                    contribution.alias("contribution"),
                )
            )
        return F.sort_array(F.array(*reasons))


def round_for_ordering(margin: Column) -> Column:
    """Round the margin so that identical histories tie despite floating-point error."""
    return F.rint(margin * 10.0**ORDERING_DECIMALS) / 10.0**ORDERING_DECIMALS


def is_high_risk(margin: Column) -> Column:
    """Return whether the predicted probability is strictly above 0.5."""
    return margin > 0


def risk_band(margin: Column, unscored_label: str | None = None) -> Column:
    """Map the margin to ``HIGH RISK`` or ``LOW RISK``, or to ``unscored_label`` if it is null."""
    return (
        F.when(margin.isNull(), unscored_label)
        .when(is_high_risk(margin), HIGH_RISK)
        .otherwise(LOW_RISK)
    )


def with_model_margins(features: DataFrame, models: Sequence[RiskModel]) -> DataFrame:
    """Explode each row across a few models with the same features, adding ``model_no`` and ``margin``."""
    parameters = [model.parameters() for model in models]
    contributions = [
        f"_model[{3 * i + 3}] * ({term.feature} - _model[{3 * i + 1}]) / _model[{3 * i + 2}]"
        for i, term in enumerate(models[0].terms)
    ]
    exploded_models = F.posexplode(
        nested_literal(parameters, "array<array<double>>")
    ).alias("model_no", "_model")
    margin = F.expr(" + ".join(["_model[0]", *contributions]))
    return (
        features.select("*", exploded_models)
        .withColumn("margin", margin)
        .drop("_model")
    )
