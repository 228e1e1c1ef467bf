"""Unoptimized reference implementations of model fitting and metrics, for data that fits in memory."""

import numpy as np
import pandas as pd

from riskloom.schema import FEATURES, TARGET


def standardize(values: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    """Standardize using the mean and population standard deviation of ``like`` (default: ``values``)."""
    like = values if like is None else like
    return (values - like.mean(axis=0)) / np.where(
        np.ptp(like, axis=0) > 0, like.std(axis=0), 1.0
    )


def with_intercept(values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(values)), values])


def logistic_loss(
    weights: np.ndarray, design_matrix: np.ndarray, targets: np.ndarray, c_value: float
) -> float:
    return (
        weights @ weights / 2
        + c_value
        * np.logaddexp(0, -(2 * targets - 1) * (design_matrix @ weights)).sum()
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic_weights(
    design_matrix: np.ndarray, targets: np.ndarray, c_value: float
) -> np.ndarray:
    """Fit with damped Newton steps. The objective is strictly convex, so a zero gradient implies the optimum."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(300):
        p = sigmoid(design_matrix @ weights)
        gradient = weights + c_value * design_matrix.T @ (p - targets)
        hessian = (
            np.eye(len(weights))
            + c_value * (design_matrix.T * (p * (1 - p))) @ design_matrix
        )
        weights -= 0.25 * np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-8
    return weights


def fit_and_predict_margins(
    train_df: pd.DataFrame, test_df: pd.DataFrame, c_value: float
) -> np.ndarray:
    """Fit a logistic regression on ``train_df`` and return the margins for ``test_df``."""
    x_train, x_test = (df[list(FEATURES)].to_numpy(float) for df in (train_df, test_df))
    weights = fit_logistic_weights(
        with_intercept(standardize(x_train)), train_df[TARGET].to_numpy(), c_value
    )
    return with_intercept(standardize(x_test, like=x_train)) @ weights


def auc(scores, targets) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    targets = np.asarray(targets)
    score_diffs = scores[targets == 1, None] - scores[targets == 0]
    return float((np.sign(score_diffs) + 1).mean() / 2) if score_diffs.size else None


def fold_aucs(customers: pd.DataFrame, c_value: float) -> list[float | None]:
    customers = customers.sort_values("customer_id")
    by_class = customers.groupby(TARGET)
    folds = 3 * by_class.cumcount() // by_class[TARGET].transform("size")
    aucs = []
    for fold in range(3):
        train_df = customers[folds != fold]
        test_df = customers[folds == fold]
        has_both_classes = train_df[TARGET].nunique() == 2
        aucs.append(
            auc(fit_and_predict_margins(train_df, test_df, c_value), test_df[TARGET])
            if has_both_classes
            else None
        )
    return aucs


def squared_distances(
    points: np.ndarray, centers: np.ndarray, scales=1.0
) -> np.ndarray:
    return np.square((points[:, None, :] - centers) / scales).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centers: np.ndarray, scales=1.0, tolerance: float = 0.0
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers and the iteration count."""
    for iteration in range(1, 301):
        assignments = squared_distances(points, centers, scales).argmin(axis=1)
        previous_centers = centers
        centers = centers.copy()
        for cluster in np.unique(assignments):
            centers[cluster] = points[assignments == cluster].mean(axis=0)
        if np.square((centers - previous_centers) / scales).sum() <= tolerance:
            break
    return centers, iteration


def best_inertia(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest inertia across ten k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < num_clusters:
            weights = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        inertias.append(
            squared_distances(points, run_lloyd_kmeans(points, centers)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)
