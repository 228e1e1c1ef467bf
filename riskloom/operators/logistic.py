"""Fit L2-regularised logistic regression on customer features or on the encoded feature matrix."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import OneClassError
from riskloom.functions.columns import create_local_df
from riskloom.operators import log_loss
from riskloom.operators.blocks import RowBlocks, row_blocks
from riskloom.operators.customers import valid_label_or_null
from riskloom.operators.moments import Moments, compute_column_moments
from riskloom.operators.newton import (
    DenseDerivatives,
    Derivatives,
    ImplicitDerivatives,
    minimize,
)
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.scoring import RiskModel, FeatureTerm
from riskloom.schema import FEATURES, TARGET

NO_FOLD = -1

# Above this many columns, use Hessian-vector products instead of materializing the Hessian.
MAX_DENSE_WIDTH = 1024


@dataclass(frozen=True)
class FitSpec:
    """Settings for one model: inverse regularisation strength, training data moments and held-out fold."""

    c_value: float
    moments: Mapping[str, Moments]
    held_out: int = NO_FOLD


def fit_logistic(
    customers: DataFrame, c_value: float = 1.0, features: Sequence[str] = FEATURES
) -> RiskModel:
    """Standardise the features and fit a logistic regression. Features and target must be non-null."""
    moments = compute_column_moments(customers, [*features, TARGET])
    if not moments[TARGET].varies:
        raise OneClassError
    return fit_logistic_models(customers, [FitSpec(c_value, moments)], features)[0]


def fit_logistic_models(
    customers: DataFrame, specs: Sequence[FitSpec], features: Sequence[str] = FEATURES
) -> list[RiskModel]:
    """Fit multiple models in shared passes over the data. Holding out a fold requires a ``fold`` column."""
    scalings = [[spec.moments[name].scaling for name in features] for spec in specs]
    means = np.array([[scaling.mean for scaling in row] for row in scalings])
    scales = np.array([[scaling.scale for scaling in row] for row in scalings])
    held_out = np.array([spec.held_out for spec in specs])
    fold = F.lit(0) if (held_out == NO_FOLD).all() else F.col("fold")
    num_weights = 1 + len(features)

    with row_blocks(customers, [F.col(TARGET), fold, *map(F.col, features)]) as blocks:

        def compute_derivatives(
            model_indices: list[int], weights: np.ndarray
        ) -> list[Derivatives]:
            block_fn = functools.partial(
                log_loss.scaled_fits,
                held_out=held_out[model_indices],
                means=means[model_indices],
                scales=scales[model_indices],
                weights=weights,
            )
            return [
                DenseDerivatives.unpack(sums, num_weights)
                for sums in blocks.total(block_fn)
            ]

        solutions = minimize(
            compute_derivatives, [spec.c_value for spec in specs], num_weights
        ).tolist()
    return [
        RiskModel(intercept, tuple(map(FeatureTerm, features, scaling, weights)))
        for scaling, (intercept, *weights) in zip(scalings, solutions)
    ]


def fit_encoded_matrix(
    transactions: DataFrame, preprocessor: Preprocessor, c_value: float = 1.0
) -> DataFrame:
    """Fit on the labelled rows and return the weight of each matrix column, with the intercept in slot 0.

    The preprocessor's vocabulary must cover every category in these rows. One-hot columns are stored
    as sparse indices, so the cost per row does not grow with the vocabulary size.
    """
    labeled_df = transactions.withColumn(
        TARGET, valid_label_or_null(F.col(TARGET))
    ).dropna(subset=[TARGET])
    dense_columns = [
        F.lit(1),
        *(F.col(f"{rule.column}_z") for rule in preprocessor.rules),
    ]
    sparse_indices = [
        F.col(f"{name}_position") + offset
        for name, offset in preprocessor.first_slots().items()
    ]

    with row_blocks(
        preprocessor.index(labeled_df), [F.col(TARGET), *dense_columns, *sparse_indices]
    ) as blocks:
        if not blocks.total(log_loss.class_counts).all():
            raise OneClassError
        [weights] = minimize(
            lambda _, candidate_weights: [
                _compute_encoded_derivatives(
                    blocks, len(dense_columns), candidate_weights[0]
                )
            ],
            [c_value],
            1 + preprocessor.width,
        )
    weights_df = create_local_df(
        transactions.sparkSession, enumerate(weights), "slot int, weight double"
    )
    return weights_df.join(preprocessor.layout(), "slot", "left").select(
        "slot",
        F.coalesce("source_column", F.lit("intercept")).alias("source_column"),
        "category",
        "weight",
    )


def _compute_encoded_derivatives(
    blocks: RowBlocks, dense: int, weights: np.ndarray
) -> Derivatives:
    def sum_over_blocks(block_fn, **kwargs) -> np.ndarray:
        return blocks.total(
            functools.partial(block_fn, dense=dense, weights=weights, **kwargs)
        )

    if len(weights) <= MAX_DENSE_WIDTH:
        return DenseDerivatives.unpack(
            sum_over_blocks(log_loss.encoded_fit), len(weights)
        )
    [loss], gradient, diagonal = np.split(
        sum_over_blocks(log_loss.encoded_slopes), [1, 1 + len(weights)]
    )
    return ImplicitDerivatives(
        loss,
        gradient,
        diagonal,
        lambda vector: sum_over_blocks(log_loss.encoded_hessian_times, vector=vector),
    )
