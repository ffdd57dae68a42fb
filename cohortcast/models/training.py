"""Shared training utilities: trials, early stopping and the softmax loss."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np

from cohortcast.functions.losses import CLASS_CLIP
from cohortcast.operators.selection import NO_FOLD

logger = logging.getLogger(__name__)


class Trial(NamedTuple):
    """A model to fit: its hyperparameters, its held-out fold, and whether that fold is used for validation."""

    settings: Any
    fold: int = NO_FOLD
    validates: bool = True


class RoundLoss(NamedTuple):
    """Training and validation log loss after a round (1-based). A loss is None if its split has no devices."""

    round_no: int
    train_loss: float | None
    valid_loss: float | None


@dataclass
class FitResult:
    """The model from the best round and the full loss history."""

    model: Any
    history: list = field(default_factory=list)

    @property
    def best_round(self) -> int:
        return best_round([entry.valid_loss for entry in self.history])

    @property
    def valid_loss(self) -> float | None:
        return self.history[self.best_round - 1].valid_loss

    def record(self, loss_sums: np.ndarray) -> None:
        """Append a round to the history, given the output of `compute_loss_sums`."""
        self.history.append(
            RoundLoss(
                len(self.history) + 1,
                *[safe_mean(*split_sums) for split_sums in loss_sums],
            )
        )
        logger.info("%s", self.history[-1])

    def is_done(self, max_rounds: int, patience: int | None) -> bool:
        return len(self.history) >= max_rounds or should_stop_early(
            [entry.valid_loss for entry in self.history], patience
        )


def best_round(losses: Sequence[float | None]) -> int:
    """Return the earliest round (1-based) with the lowest loss, or the last round if there is no validation."""
    return (
        len(losses)
        if not losses or losses[0] is None
        else 1 + losses.index(min(losses))
    )


def should_stop_early(losses: Sequence[float | None], patience: int | None) -> bool:
    """Return True if the loss has not improved in the last `patience` rounds."""
    return patience is not None and len(losses) - best_round(losses) >= patience


def safe_mean(total: float, count: float) -> float | None:
    return float(total / count) if count else None


def softmax(logits: np.ndarray, axis: int = 0) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


def soft_threshold(values: np.ndarray, threshold: np.ndarray | float) -> np.ndarray:
    """Apply an L1 penalty by shrinking `values` towards zero by `threshold`, clipping at zero."""
    return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)


def compute_loss_sums(
    probs: np.ndarray, labels: np.ndarray, folds: np.ndarray, trial: Trial
) -> np.ndarray:
    """Return [total log loss, device count] for training and validation. `probs` has shape (classes, devices)."""
    losses = -np.log(np.maximum(probs[labels, np.arange(len(labels))], CLASS_CLIP))
    split_masks = (folds != trial.fold, (folds == trial.fold) & trial.validates)
    return np.array([[losses[mask].sum(), mask.sum()] for mask in split_masks])


def compute_gradient_and_hessian(
    probs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the log loss with respect to the logits, and a diagonal bound on its Hessian."""
    return probs - (labels == np.arange(len(probs))[:, None]), np.maximum(
        2 * probs * (1 - probs), CLASS_CLIP
    )
