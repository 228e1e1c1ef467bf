"""Tune the regularization strength by cross-validated ROC AUC."""

import statistics
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import OneClassError
from riskloom.functions.columns import create_local_df
from riskloom.operators.logistic import NO_FOLD, FitSpec, fit_logistic_models
from riskloom.operators.metrics import evaluate
from riskloom.operators.moments import compute_grouped_moments
from riskloom.operators.scoring import RiskModel, with_model_margins
from riskloom.operators.splits import NUM_FOLDS, assign_stratified_folds
from riskloom.schema import FEATURES, TARGET
from riskloom.storage.scratch import materialize

# Inverse regularization strengths to try.
C_VALUES = (0.1, 1.0, 10.0)


@dataclass(frozen=True)
class GridSearchResult:
    """Per-fold AUCs (None where a class was absent) and the model fitted on all rows, for each C."""

    fold_sizes: list[int]
    fold_aucs: dict[float, list[float | None]]
    models: dict[float, RiskModel]

    def mean_auc(self, c_value: float) -> float | None:
        """Return the unweighted mean AUC, ignoring folds where it is undefined."""
        valid_aucs = [auc for auc in self.fold_aucs[c_value] if auc is not None]
        return statistics.fmean(valid_aucs) if valid_aucs else None

    @property
    def best_c(self) -> float:
        """The C with the highest mean AUC, breaking ties by smallest C."""
        return max(
            sorted(self.fold_aucs), key=lambda c_value: self.mean_auc(c_value) or 0.0
        )

    def best_model(self) -> RiskModel:
        """Return the model fitted on all rows with the best C."""
        if not self.models:
            raise OneClassError
        return self.models[self.best_c]

    def scores(self, spark: SparkSession) -> DataFrame:
        """Return the cross-validation scores, one row per C and fold."""
        rows = [
            (
                f"{c_value:g}",
                fold,
                size,
                auc,
                self.mean_auc(c_value),
                c_value == self.best_c,
            )
            for c_value, aucs in self.fold_aucs.items()
            for fold, (size, auc) in enumerate(zip(self.fold_sizes, aucs))
        ]
        schema = "c_value string, fold int, held_out bigint, roc_auc double, mean_auc double, is_best boolean"
        return create_local_df(spark, rows, schema)


def grid_search(
    customers: DataFrame,
    c_values: Sequence[float] = C_VALUES,
    num_folds: int = NUM_FOLDS,
) -> GridSearchResult:
    """Cross-validate each C over stratified folds, fitting the scaling on each training split.

    All fold models and the final model for each C are trained in shared passes, so the whole
    search scans the customers about as often as a single fit does.
    """
    folds_df = materialize(
        assign_stratified_folds(customers, num_folds).select(*FEATURES, TARGET, "fold")
    )
    training_sets = folds_df.withColumn(
        "held_out", F.explode(F.lit([NO_FOLD, *range(num_folds)]))
    )
    moments = compute_grouped_moments(
        training_sets.filter("fold != held_out"), [*FEATURES, TARGET], "held_out"
    )
    trainable_folds = [
        held_out for held_out in sorted(moments) if moments[held_out][TARGET].varies
    ]
    fit_specs = [
        FitSpec(c_value, moments[held_out], held_out)
        for held_out in trainable_folds
        for c_value in c_values
    ]
    models = dict(
        zip(
            ((spec.held_out, spec.c_value) for spec in fit_specs),
            fit_logistic_models(folds_df, fit_specs),
        )
    )
    aucs = _compute_validation_aucs(
        folds_df, {key: model for key, model in models.items() if key[0] != NO_FOLD}
    )

    def count_training_rows(fold: int) -> int:
        return moments[fold][TARGET].count if fold in moments else 0

    return GridSearchResult(
        fold_sizes=[
            count_training_rows(NO_FOLD) - count_training_rows(fold)
            for fold in range(num_folds)
        ],
        fold_aucs={
            c_value: [aucs.get((fold, c_value)) for fold in range(num_folds)]
            for c_value in c_values
        },
        models={
            c_value: model
            for (held_out, c_value), model in models.items()
            if held_out == NO_FOLD
        },
    )


def _compute_validation_aucs(
    folds_df: DataFrame, models: dict[tuple[int, float], RiskModel]
) -> dict[tuple[int, float], float | None]:
    if not models:
        return {}
    keys = list(models)
    held_out = F.get(F.lit([fold for fold, _ in keys]), "model_no")
    scored_df = with_model_margins(folds_df, list(models.values())).filter(
        F.col("fold") == held_out
    )
    return {
        keys[row.model_no]: row.roc_auc
        for row in evaluate(scored_df, "model_no").collect()
    }
