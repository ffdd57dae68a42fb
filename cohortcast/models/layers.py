"""Forward pass, losses and backpropagation of the multi-task network for one mini-batch.

Hidden layers use SReLU, a rectifier that learns two thresholds and two slopes per unit (Jin et al. 2016).
The gender and log-age heads are attached to the first hidden layer, and the class head to the last.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortcast.cohorts import N_CLASSES
from cohortcast.functions.losses import CLASS_CLIP
from cohortcast.models.sparse import SparseRows
from cohortcast.models.training import softmax

Weights = dict[str, np.ndarray]

# Key of the weight matrix with one row per token. A mini-batch only accesses the rows of the tokens it contains.
TOKEN_WEIGHTS = "hidden0"

# Approximate cost of one entry in a sparse matrix product, measured in dense matrix cells.
CELLS_PER_ENTRY = 48


class Targets(NamedTuple):
    """Training targets per device. Gender and log age are NaN where unknown."""

    label: np.ndarray
    gender: np.ndarray
    log_age: np.ndarray


class Inputs(NamedTuple):
    """A dense mini-batch, restricted to the token `columns` that occur in it."""

    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows, dtype: type) -> Inputs | SparseInputs:
        """Build a dense or sparse mini-batch, whichever is cheaper to multiply."""
        columns, local_indices = np.unique(rows.columns, return_inverse=True)
        if CELLS_PER_ENTRY * len(local_indices) < rows.n_rows * len(columns):
            return SparseInputs(columns, rows._replace(columns=local_indices), dtype)
        values = np.zeros((rows.n_rows, len(columns)), dtype)
        values[rows.entry_rows, local_indices] = (
            1 if rows.amounts is None else rows.amounts
        )
        return cls(columns, values)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self.values @ matrix

    def transposed_times(self, error: np.ndarray) -> np.ndarray:
        """Compute `values.T @ error`. Most tokens occur on one device per batch, so only need its error scaled."""
        by_token = np.ascontiguousarray(self.values.T)
        nonzero = by_token != 0
        first_row = nonzero.argmax(axis=1)
        shared_tokens = np.flatnonzero(np.count_nonzero(nonzero, axis=1) != 1)
        product = error.take(first_row, axis=0)
        amounts = by_token[np.arange(len(first_row)), first_row]
        product[amounts != 1] *= amounts[amounts != 1, None]
        product[shared_tokens] = by_token.take(shared_tokens, axis=0) @ error
        return product


class SparseInputs(NamedTuple):
    """A sparse mini-batch whose `rows` refer to tokens by their index in `columns`."""

    columns: np.ndarray
    rows: SparseRows
    dtype: type

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self.rows.times(matrix.astype(self.dtype, copy=False))

    def transposed_times(self, error: np.ndarray) -> np.ndarray:
        return self.rows.transposed(len(self.columns)).times(error)


class ScoringInputs(NamedTuple):
    """A double-precision batch. Frequent `columns` are stored densely in `values`, and the rest sparsely in `rare`."""

    columns: np.ndarray
    is_common: np.ndarray
    values: np.ndarray
    rare: SparseRows

    @classmethod
    def of(cls, rows: SparseRows) -> ScoringInputs:
        columns, rows = rows.compacted()
        is_common = CELLS_PER_ENTRY * np.bincount(rows.columns) >= rows.n_rows
        return cls(columns, is_common, *rows.split(is_common, float))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self.values @ matrix[self.is_common] + self.rare.times(
            matrix.astype(float, copy=False)
        )


class _Layer(NamedTuple):
    inputs: np.ndarray | Inputs | SparseInputs | ScoringInputs
    below: np.ndarray
    above: np.ndarray
    kept: np.ndarray | float
    outputs: np.ndarray


class ForwardResult(NamedTuple):
    """Class probabilities, auxiliary outputs (`side`: gender logit and log age), and cached layer activations."""

    probs: np.ndarray
    side: np.ndarray
    layers: list[_Layer]


def init_weights(
    layer_sizes: list[int], class_bias: np.ndarray, side_bias: list[float], seed: int
) -> Weights:
    """Initialize Glorot-uniform weights for `layer_sizes` (input layer first), with the given output biases."""
    rng = np.random.default_rng(seed)

    def glorot_uniform(fan_in: int, fan_out: int) -> np.ndarray:
        return (2 * rng.random((fan_in, fan_out), np.float32) - 1) * (
            6 / (fan_in + fan_out)
        ) ** 0.5

    weights = {
        "class": glorot_uniform(layer_sizes[-1], N_CLASSES),
        "class_bias": class_bias,
    }
    weights["side"], weights["side_bias"] = glorot_uniform(layer_sizes[1], 2), np.array(
        side_bias
    )
    for i, (fan_in, units) in enumerate(zip(layer_sizes, layer_sizes[1:])):
        weights[f"hidden{i}"], weights[f"bias{i}"] = glorot_uniform(
            fan_in, units
        ), np.zeros(units)
        # Rows: left threshold, left slope, distance to the right threshold, right slope.
        weights[f"srelu{i}"] = np.vstack(
            [np.zeros(units), glorot_uniform(2, units), np.ones(units)]
        )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights,
    inputs: Inputs | SparseInputs | ScoringInputs,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> ForwardResult:
    layers, activations = [], inputs
    for i in range(sum(name.startswith("hidden") for name in weights)):
        left, left_slope, span, right_slope = weights[f"srelu{i}"]
        outputs = (
            activations @ weights[f"hidden{i}"]
            if i
            else inputs.times(weights[TOKEN_WEIGHTS][inputs.columns])
        )
        outputs += weights[f"bias{i}"]
        # NumPy compares against a row of zeros faster than against a scalar zero.
        below = outputs - left
        above = outputs - (left + np.abs(span))
        zeros = np.zeros(len(left), outputs.dtype)
        np.minimum(below, zeros, out=below)
        np.maximum(above, zeros, out=above)
        outputs += (left_slope - 1) * below
        outputs += (right_slope - 1) * above
        dropout_mask = 1.0
        if dropout:
            dropout_mask = (
                rng.random(outputs.shape, np.float32) >= dropout
            ) * np.float32(1 / (1 - dropout))
            outputs *= dropout_mask
        layers.append(_Layer(activations, below, above, dropout_mask, outputs))
        activations = outputs
    probs = softmax(activations @ weights["class"] + weights["class_bias"], axis=1)
    return ForwardResult(
        probs, layers[0].outputs @ weights["side"] + weights["side_bias"], layers
    )


def task_loss_sums(result: ForwardResult, targets: Targets) -> np.ndarray:
    """Return [loss sum, labeled device count] for each of the class, gender and log-age tasks."""
    logit, log_age = result.side.T.astype(float)
    losses = (
        -np.log(
            np.maximum(result.probs[np.arange(len(logit)), targets.label], CLASS_CLIP),
            dtype=float,
        ),
        (np.logaddexp(0, logit) - targets.gender * logit)[~np.isnan(targets.gender)],
        ((log_age - targets.log_age) ** 2)[~np.isnan(targets.log_age)],
    )
    return np.array([[task_losses.sum(), len(task_losses)] for task_losses in losses])


def compute_gradients(
    weights: Weights,
    result: ForwardResult,
    targets: Targets,
    loss_weights: tuple[float, float, float],
) -> Weights:
    """Backpropagate the weighted sum of mean task losses. The TOKEN_WEIGHTS gradient covers only the batch's tokens."""
    dtype = result.probs.dtype
    one_hot = np.eye(N_CLASSES, dtype=dtype)[targets.label]
    class_error = (result.probs - one_hot) * (loss_weights[0] / len(one_hot))
    logit, log_age = result.side.T
    side_error = np.stack(
        [
            0.5 + 0.5 * np.tanh(logit / 2) - targets.gender,
            2 * (log_age - targets.log_age),
        ],
        axis=1,
    )
    n_labeled = np.maximum(np.isfinite(side_error).sum(axis=0), 1)
    side_error = (np.nan_to_num(side_error) * loss_weights[1:] / n_labeled).astype(
        dtype
    )
    gradients = {
        "class": result.layers[-1].outputs.T @ class_error,
        "class_bias": class_error.sum(axis=0),
        "side": result.layers[0].outputs.T @ side_error,
        "side_bias": side_error.sum(axis=0),
    }

    error = class_error @ weights["class"].T
    for i, layer in reversed(list(enumerate(result.layers))):
        if i == 0:
            error += side_error @ weights["side"].T
        error *= layer.kept
        _, left_slope, span, right_slope = weights[f"srelu{i}"]
        left_error = error * (layer.below < 0)
        right_error = error * (layer.above > 0)
        left_error *= left_slope - 1
        right_error *= right_slope - 1
        right_threshold_grad = -right_error.sum(axis=0)
        gradients[f"srelu{i}"] = np.stack(
            [
                right_threshold_grad - left_error.sum(axis=0),
                np.einsum("ij,ij->j", error, layer.below),
                right_threshold_grad * np.sign(span),
                np.einsum("ij,ij->j", error, layer.above),
            ]
        )
        error += left_error
        error += right_error
        gradients[f"hidden{i}"] = (
            layer.inputs.T @ error if i else layer.inputs.transposed_times(error)
        )
        gradients[f"bias{i}"] = error.sum(axis=0)
        if i:
            error = error @ weights[f"hidden{i}"].T
    return gradients
