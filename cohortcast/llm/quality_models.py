"""The two views of the co-trained classifier, and their calibrated combination. All scores are log-odds of label 1."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortcast.llm.buffers import to_byte_buffer
from cohortcast.llm.quality_features import N_RATIO_FEATURES, WORD_BUCKETS

Rows = pa.Table | pa.RecordBatch
METADATA_BUCKETS = 256


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> LogisticModel:
        """Fit an L2-regularized logistic regression using Newton's method with step halving."""
        feature_means = (
            features.mean(axis=0) if len(features) else np.zeros(features.shape[1])
        )
        design_matrix = np.column_stack(
            [features - feature_means, np.ones(len(features))]
        )
        l2_penalties = np.append(np.full(len(feature_means), penalty), 1e-3)

        def compute_loss(weights: np.ndarray) -> float:
            scores = design_matrix @ weights
            return (
                np.logaddexp(0, scores).sum()
                - labels @ scores
                + l2_penalties @ weights**2 / 2
            )

        weights = np.zeros(len(l2_penalties))
        for _ in range(50):
            probabilities = sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * (probabilities * (1 - probabilities))
            ) @ design_matrix + np.diag(l2_penalties)
            step = np.linalg.solve(
                hessian,
                design_matrix.T @ (probabilities - labels) + l2_penalties * weights,
            )
            while compute_loss(weights - step) > compute_loss(weights):
                step /= 2
            weights = weights - step
            if np.abs(step).max() < 1e-4:
                break
        return cls(weights[:-1], weights[-1] - feature_means @ weights[:-1])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


class ContentView:
    """Text-only classifier based on ratio features and the text's most predictive words for each class.

    Each word gets two scores: a smoothed target encoding of its documents' labels, and the statistical significance of
    their deviation from the prior. The latter grows with document frequency, so words unique to one heavily duplicated
    document are not mistaken for signal.
    """

    # Additive smoothing: the number of pseudo-documents at the class prior added to every word's count.
    SMOOTHING = 2

    def __init__(self, rows: Rows, labels: np.ndarray):
        words, offsets = self._words(rows)
        residuals = np.repeat(
            (labels - labels.mean()).astype(np.float32), np.diff(offsets)
        )
        doc_freqs, residual_sums = (
            np.bincount(words, weights, WORD_BUCKETS).astype(np.float32)
            for weights in (None, residuals)
        )
        self.spread = max(float(labels.std()) * len(labels) ** 0.5, 1)
        self.ratings = self._rated(residual_sums, doc_freqs)
        # Use leave-one-out encoding so that a training document's own label does not leak into its word scores.
        leave_one_out_scores = self._rated(
            residual_sums[words] - residuals, doc_freqs[words] - 1
        )
        self.model = LogisticModel.fit(
            self._inputs(rows, leave_one_out_scores, offsets), labels, penalty=0.01
        )

    def __call__(self, rows: Rows) -> np.ndarray:
        words, offsets = self._words(rows)
        return self.model(self._inputs(rows, self.ratings.take(words, axis=0), offsets))

    def _rated(self, residual_sums: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
        doc_freqs = doc_freqs + self.SMOOTHING
        return np.stack(
            [
                residual_sums / doc_freqs,
                residual_sums / np.sqrt(doc_freqs) / self.spread,
            ],
            axis=1,
        )

    @staticmethod
    def _words(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        words, offsets = to_byte_buffer(rows["words"])
        return words.view("<u4"), offsets // 4

    @staticmethod
    def _inputs(rows: Rows, word_scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the feature matrix. Word count is included because more words give more extreme scores by chance."""
        score_extrema = np.zeros((len(rows), 4))
        n_words = np.diff(offsets)
        starts = offsets[:-1][n_words > 0]
        nonempty_extrema = [
            ufunc.reduceat(scores, starts)
            for scores in word_scores.T
            for ufunc in (np.minimum, np.maximum)
        ]
        score_extrema[n_words > 0] = np.column_stack(nonempty_extrema)
        ratios = (
            to_byte_buffer(rows["shares"])[0].view("<f4").reshape(-1, N_RATIO_FEATURES)
        )
        return np.column_stack(
            [ratios, np.sqrt(ratios), score_extrema, np.log1p(n_words) / 10]
        )


class MetadataView:
    """Metadata-only classifier based on the page's hashed (field, value) pairs."""

    def __init__(self, rows: Rows, labels: np.ndarray):
        features = np.zeros((len(rows), METADATA_BUCKETS))
        np.add.at(features, self._cells(rows), 1)
        self.model = LogisticModel.fit(features, labels, penalty=2.0)

    def __call__(self, rows: Rows) -> np.ndarray:
        row_indices, buckets = self._cells(rows)
        return (
            np.bincount(row_indices, self.model.weights[buckets], len(rows))
            + self.model.intercept
        )

    @staticmethod
    def _cells(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        bucket_lists = pa.table(rows)["metadata"].combine_chunks()
        return (
            np.repeat(np.arange(len(rows)), bucket_lists.value_lengths().to_numpy()),
            bucket_lists.flatten().to_numpy(),
        )


VIEWS = (ContentView, MetadataView)


class CombinedViews:
    """Calibrates each view on held-out labels (Platt, 1999), then combines their log-odds assuming independence."""

    # Calibration is skipped if either class has fewer held-out rows than this.
    MIN_HELD_OUT = 5

    def __init__(self, views: list, prior: float, held_out: Rows, labels: np.ndarray):
        self.views = views
        self.scales = [LogisticModel(np.ones(1), 0.0)] * len(views)
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        if min(n_positive, n_negative) >= self.MIN_HELD_OUT:
            smoothed_labels = np.where(
                labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
            )
            self.scales = [
                LogisticModel.fit(view(held_out)[:, None], smoothed_labels, penalty=1.0)
                for view in views
            ]
            prior = smoothed_labels.mean()
        self.prior_score = np.log(prior / (1 - prior))

    def __call__(self, rows: Rows) -> np.ndarray:
        log_likelihood_ratios = [
            calibrator(view(rows)[:, None]) - self.prior_score
            for view, calibrator in zip(self.views, self.scales)
        ]
        return self.prior_score + sum(log_likelihood_ratios)
