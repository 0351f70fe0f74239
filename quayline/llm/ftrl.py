"""Sparse multinomial logistic regression with probability calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quayline.llm.ngrams import SparseRows

TEMPERATURE_RANGE = (0.01, 100.0)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SparseWeights:
    """Weights indexed as ``by_class[c, places[slot]]``. Slots without weights map to index 0."""

    places: np.ndarray
    by_class: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return one row of class scores per sparse input row."""
        indices = self.places[rows.slots]
        return np.stack(
            [rows.row_sums(w[indices] * rows.values) for w in self.by_class], axis=1
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with elastic-net penalties (McMahan et al., KDD 2013).

    The per-coordinate learning rate is ``rate / (smoothing + sqrt(sum of squared gradients))``.
    A weight stays exactly zero until its ``evidence`` (the gradient accumulator ``z`` in the
    paper) exceeds ``l1`` in magnitude.
    """

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        examples: Sequence[tuple[SparseRows, int]],
        slot_count: int,
        class_count: int,
    ) -> SparseWeights:
        """Train on ``(row, label)`` examples one at a time, in the given order."""
        used = np.zeros(slot_count, bool)
        for row, _ in examples:
            used[row.slots] = True
        slot_to_index = used.cumsum() - 1
        evidence, sq_grads = np.zeros((2, used.sum(), class_count))
        for row, label in [*examples] * self.epochs:
            indices = slot_to_index[row.slots]
            values = row.values
            row_evidence = evidence.take(indices, 0)
            row_sq_grads = sq_grads.take(indices, 0)
            grad_norms = np.sqrt(row_sq_grads)
            weights = self._leader(row_evidence, grad_norms)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            row_sq_grads += gradient * gradient
            row_evidence += (
                gradient - (np.sqrt(row_sq_grads) - grad_norms) / self.rate * weights
            )
            evidence[indices], sq_grads[indices] = row_evidence, row_sq_grads

        weights = self._leader(evidence, np.sqrt(sq_grads))
        active = weights.any(axis=1)
        indices = np.zeros(slot_count, np.int64)
        indices[np.flatnonzero(used)[active]] = np.arange(1, active.sum() + 1)
        by_class = np.vstack([np.zeros(class_count), weights[active]]).T
        return SparseWeights(indices, np.ascontiguousarray(by_class, np.float32))

    def _leader(self, evidence: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss plus the regularisation terms."""
        thresholded = evidence - evidence.clip(-self.l1, self.l1)
        return -thresholded / ((self.smoothing + grad_norms) / self.rate + self.l2)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature that minimises held-out log loss (Guo et al., ICML 2017).

    As in Platt scaling, the target probability for n rows is smoothed to (n + 1) / (n + 2). This
    keeps the temperature above zero when every prediction is correct. Returns 1 for empty input.
    """
    row_count, class_count = logits.shape
    if not row_count or class_count < 2:
        return 1.0
    label_smoothing = 1 / (row_count + 2)
    targets = np.full(logits.shape, label_smoothing / (class_count - 1))
    targets[np.arange(row_count), labels] = 1 - label_smoothing
    low, high = TEMPERATURE_RANGE
    while high / low > 1.0001:
        mid = (low * high) ** 0.5
        overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if overconfident else (low, mid)
    return low
