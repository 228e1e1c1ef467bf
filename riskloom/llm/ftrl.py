"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from riskloom.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[row_idx]
        entry_idx = concat_ranges(self.offsets[row_idx], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_idx],
            self.values[entry_idx],
        )

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        sums = np.zeros(len(self.offsets) - 1)
        is_nonempty = np.diff(self.offsets) > 0
        sums[is_nonempty] = np.add.reduceat(values, self.offsets[:-1][is_nonempty])
        return sums

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logits of each row, given ``weights`` with one row per class."""
        return np.column_stack(
            [
                self.row_sums(class_weights[self.features] * self.values)
                for class_weights in weights
            ]
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate learning rates ``alpha / (beta + sqrt(n))`` and elastic-net penalties.

    The optimizer state is ``z`` and ``sqrt(n)`` for each class and feature. Summing the states of several
    runs sums their objectives, so shards can be trained independently and merged to compute weights.
    Small shards are trained beyond ``epochs`` until ``min_steps`` batches have been processed.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 2
    batch_rows: int = 32
    min_steps: int = 100
    seed: int = 42

    def run(
        self, rows: SparseRows, labels: np.ndarray, num_classes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Train on ``rows`` and return the observed features with their ``z`` and ``sqrt(n)``, one row per class."""
        local_idx, features = pd.factorize(rows.features)
        rows = SparseRows(rows.offsets, local_idx, rows.values)
        z, sqrt_n = np.zeros((2, num_classes, len(features)))
        num_batches = math.ceil(len(labels) / self.batch_rows)
        rng = np.random.default_rng(self.seed)
        for _ in range(max(self.epochs, math.ceil(self.min_steps / num_batches))):
            for batch in np.array_split(rng.permutation(len(labels)), num_batches):
                self._step(z, sqrt_n, rows.take(batch), labels[batch])
        return features, z, sqrt_n

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights, which are 0 wherever ``abs(z)`` is at most the L1 penalty."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def _step(
        self, z: np.ndarray, sqrt_n: np.ndarray, batch: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the accumulators in place for the features that occur in the batch."""
        local_idx, features = pd.factorize(batch.features)
        weights = self.weights(z[:, features], sqrt_n[:, features])
        errors = softmax(
            SparseRows(batch.offsets, local_idx, batch.values).times(weights)
        )
        errors[np.arange(len(labels)), labels] -= 1
        row = parent_indices(batch.offsets)
        gradient = np.stack(
            [
                np.bincount(local_idx, error[row] * batch.values, len(features))
                for error in errors.T
            ]
        )
        new_sqrt_n = np.hypot(sqrt_n[:, features], gradient)
        z[:, features] += (
            gradient - (new_sqrt_n - sqrt_n[:, features]) / self.alpha * weights
        )
        sqrt_n[:, features] = new_sqrt_n


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimizes log loss on held-out logits.

    Targets use Laplace smoothing, so a perfectly classified sample cannot drive the temperature to 0.
    """
    num_samples, num_classes = logits.shape
    targets = (np.eye(num_classes)[labels] * num_samples + 1) / (
        num_samples + num_classes
    )
    low, high = 0.05, 20.0
    for _ in range(40):
        mid = math.sqrt(low * high)
        is_overconfident = np.sum((softmax(logits / mid) - targets) * logits) > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return mid
