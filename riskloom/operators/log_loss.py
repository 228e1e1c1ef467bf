"""Logistic loss and its derivatives for one block of rows. These functions run on the executors.

Results are packed into a flat vector: the loss, the gradient, then the Hessian in row-major order.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def class_counts(block: np.ndarray) -> np.ndarray:
    """Return the row counts for target 0 and target 1."""
    return np.bincount(block[:, 0].astype(np.int64), minlength=2).astype(float)


def scaled_fits(
    block: np.ndarray,
    held_out: np.ndarray,
    means: np.ndarray,
    scales: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the loss, gradient and Hessian of each model for rows of (target, fold, features).

    Each model excludes its ``held_out`` fold and uses that split's scaling. Its first weight is the intercept.
    """
    num_weights = weights.shape[1]
    results = np.empty((len(weights), 1 + num_weights + num_weights * num_weights))
    for fold in np.unique(held_out):
        model_indices = np.flatnonzero(held_out == fold)
        train_columns = block.T.compress(block[:, 1] != fold, axis=1)
        design = np.ones((num_weights, train_columns.shape[1]))
        design[1:] = (train_columns[2:] - means[model_indices[0], :, None]) / scales[
            model_indices[0], :, None
        ]
        for model_index in model_indices:
            loss, residuals, curvature = _compute_loss_and_derivatives(
                weights[model_index] @ design, train_columns[0]
            )
            results[model_index] = np.concatenate(
                [[loss], design @ residuals, ((design * curvature) @ design.T).ravel()]
            )
    return results


def encoded_fit(block: np.ndarray, dense: int, weights: np.ndarray) -> np.ndarray:
    """Compute the loss, gradient and Hessian for rows of (target, ``dense`` numeric values, active one-hot indices)."""
    dense_values, sparse_indices = _split_dense_sparse(block, dense)
    num_weights = len(weights)
    loss, residuals, curvature = _compute_loss_and_derivatives(
        _matvec(dense_values, sparse_indices, weights), block[:, 0]
    )
    hessian = np.zeros((num_weights, num_weights))
    for i, column in enumerate(dense_values.T):
        hessian[i] = hessian[:, i] = _transpose_matvec(
            dense_values, sparse_indices, column * curvature, num_weights
        )
    for row_indices in sparse_indices:
        for col_indices in sparse_indices:
            np.add.at(
                hessian.ravel(), row_indices * num_weights + col_indices, curvature
            )
    return np.concatenate(
        [
            [loss],
            _transpose_matvec(dense_values, sparse_indices, residuals, num_weights),
            hessian.ravel(),
        ]
    )


def encoded_slopes(block: np.ndarray, dense: int, weights: np.ndarray) -> np.ndarray:
    """Compute the loss, gradient and Hessian diagonal. Replaces :func:`encoded_fit` for very wide matrices."""
    dense_values, sparse_indices = _split_dense_sparse(block, dense)
    loss, residuals, curvature = _compute_loss_and_derivatives(
        _matvec(dense_values, sparse_indices, weights), block[:, 0]
    )
    gradient = _transpose_matvec(dense_values, sparse_indices, residuals, len(weights))
    diagonal = _transpose_matvec(
        np.square(dense_values), sparse_indices, curvature, len(weights)
    )
    return np.concatenate([[loss], gradient, diagonal])


def encoded_hessian_times(
    block: np.ndarray, dense: int, weights: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    """Compute the Hessian-vector product for :func:`encoded_fit` without materializing the Hessian."""
    dense_values, sparse_indices = _split_dense_sparse(block, dense)
    _, _, curvature = _compute_loss_and_derivatives(
        _matvec(dense_values, sparse_indices, weights), block[:, 0]
    )
    return _transpose_matvec(
        dense_values,
        sparse_indices,
        curvature * _matvec(dense_values, sparse_indices, vector),
        len(weights),
    )


def _compute_loss_and_derivatives(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total loss and its first two derivatives with respect to each margin, avoiding overflow."""
    signs = 2 * targets - 1
    signed_margins = signs * margins
    exp_neg_abs = np.exp(-np.abs(signed_margins))
    max_prob = 1 / (1 + exp_neg_abs)
    loss = np.log1p(exp_neg_abs).sum() - np.minimum(signed_margins, 0).sum()
    error_prob = np.where(signed_margins < 0, max_prob, exp_neg_abs * max_prob)
    return loss, -signs * error_prob, exp_neg_abs * max_prob * max_prob


def _split_dense_sparse(block: np.ndarray, dense: int) -> tuple[np.ndarray, np.ndarray]:
    return block[:, 1 : 1 + dense], block[:, 1 + dense :].T.astype(np.int64)


def _matvec(
    dense_values: np.ndarray, sparse_indices: Sequence[np.ndarray], vector: np.ndarray
) -> np.ndarray:
    return dense_values @ vector[: dense_values.shape[1]] + sum(
        vector[indices] for indices in sparse_indices
    )


def _transpose_matvec(
    dense_values: np.ndarray,
    sparse_indices: Sequence[np.ndarray],
    row_weights: np.ndarray,
    num_columns: int,
) -> np.ndarray:
    result = sum(
        (np.bincount(indices, row_weights, num_columns) for indices in sparse_indices),
        np.zeros(num_columns),
    )
    result[: dense_values.shape[1]] = row_weights @ dense_values
    return result
