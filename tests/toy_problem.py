"""A small synthetic classification dataset, available as dense NumPy arrays and as stored examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

from cohortcast.cohorts import CLASS_NAMES, N_CLASSES
from cohortcast.models.examples import Examples
from cohortcast.models.sparse import SparseRows
from cohortcast.sources.tables import create_small_df


@dataclass
class ToyProblem:
    """Synthetic classification dataset for model tests.

    `bins` has shape (n_devices, n_features), with 0 marking an absent feature.
    Class 11 never occurs, and the first device has no features.
    """

    bins: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    rows: SparseRows
    examples: Examples

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        n_bins: int = 1,
        n_devices: int = 600,
        n_features: int = 9,
    ) -> ToyProblem:
        rng = np.random.default_rng(5)
        labels = rng.integers(N_CLASSES - 1, size=n_devices)
        folds = np.arange(n_devices) % 4
        feature_mask = (
            rng.random((n_devices, n_features))
            < rng.choice([0.05, 0.7], (N_CLASSES, n_features))[labels]
        )
        bins = feature_mask * (
            1
            if n_bins == 1
            else rng.integers(1, 4, feature_mask.shape) + labels[:, None] % 2
        )
        bins[0] = 0
        vectors = [
            [int(j * n_bins + row[j] * (n_bins > 1)) for j in np.flatnonzero(row)]
            for row in bins
        ]
        examples_df = create_small_df(
            spark,
            [
                (
                    f"d{i}",
                    CLASS_NAMES[y],
                    int(y > 5) if i % 9 else None,
                    3 + y % 6 / 5 if i % 7 else None,
                    fold,
                    vector,
                )
                for i, (y, fold, vector) in enumerate(
                    zip(labels.tolist(), folds.tolist(), vectors)
                )
            ],
            "device_id string, grp string, gender_code int, log_age double, fold int, feature_indices array<int>",
        )
        rows = SparseRows(
            np.cumsum([0, *map(len, vectors)]),
            np.array([idx for vector in vectors for idx in vector]),
        )
        return cls(
            bins, labels, folds, rows, Examples.store(examples_df, n_features * n_bins)
        )

    def loss(self, probs: np.ndarray, fold: int = 0) -> float:
        return float(
            -np.log(
                probs[np.arange(len(self.label)), self.label][self.fold == fold]
            ).mean()
        )

    def prior_loss(self, fold: int = 0) -> float:
        return self.loss(
            np.tile(np.exp(self.examples.prior_scores(fold)), (len(self.label), 1)),
            fold,
        )
