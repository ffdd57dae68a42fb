"""A multi-task network that learns gender and age alongside the class, trained on all blocks in parallel.

In each epoch, every block runs shuffled mini-batch Nadam (Dozat 2016) from the same weights, and Spark averages the
deltas, weighted by block size (McDonald, Hall and Mann 2010). Averaging alone would divide an epoch's progress by the
number of blocks, since each runs only a fraction of the steps. Blocks scale up their learning rate to compensate
(Goyal et al. 2017), so to first order an epoch matches one sequential pass over all mini-batches.

A block receives and returns only the weight rows of its own tokens, and its optimizer moments stay on the executors.
The block count depends only on the data and settings, so results are reproducible across clusters.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from cohortcast.cohorts import N_CLASSES
from cohortcast.models.blocks import (
    Block,
    add_up_blocks,
    cached_blocks,
    choose_block_count,
)
from cohortcast.models.delivery import split_by_token_range, with_own_rows
from cohortcast.models.examples import Examples
from cohortcast.models.layers import (
    TOKEN_WEIGHTS,
    ForwardResult,
    Inputs,
    ScoringInputs,
    Targets,
    Weights,
    forward,
    compute_gradients,
    init_weights,
    task_loss_sums,
)
from cohortcast.models.sparse import SparseRows, SparseSums
from cohortcast.models.state import PartitionedState
from cohortcast.models.training import FitResult, Trial, should_stop_early, safe_mean
from cohortcast.session import get_driver_heap_bytes

logger = logging.getLogger(__name__)

# Nadam's decay rates for the first and second moments, and its guard against division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8

# A network's weights are copied many times while they are broadcast and their deltas collected.
HEAP_PER_WEIGHT_BYTE = 24
MAX_CONCURRENT_NETWORKS = 12
MAX_CONCURRENT_WEIGHT_BYTES = 48 << 20

# A single block needs no averaging, so it runs this many epochs per pass. Results differ only by rounding error.
LONE_EPOCHS = 16

# Each epoch's broadcast is retained until the next checkpoint, so large models are checkpointed more often.
CHECKPOINT_EVERY = 16
MAX_REPLAY_BYTES = 96 << 20

SCORING_BATCH_SIZE = 256
VALIDATION_BATCH_SIZE = 8_192
UPDATE_CHUNK_ELEMENTS = 24_576

_TRAINING = "training"
_VALIDATION = "validation"
_SUPERSEDED = "superseded"


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters.

    `loss_weights` apply to the class, gender and age losses. `patience` monitors their total on the validation set.

    Devices are partitioned into `blocks` blocks: fewer if there are too few mini-batches, or more if needed to fit in
    memory. Learning rate scaling per block is capped at `max_block_rate`, above which Nadam would not converge.
    """

    hidden_units: tuple[int, ...] = (512, 512)
    dropout_percent: int = 50
    learning_rate: float = 0.0001
    batch_size: int = 128
    max_epochs: int = 20
    patience: int | None = 2
    loss_weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    seed: int = 0
    blocks: int = 4
    max_block_rate: float = 0.005
    min_devices: int = 1


class EpochLoss(NamedTuple):
    """The total training loss during an epoch and the validation losses after it. `valid_loss` is the class loss."""

    epoch_no: int
    train_loss: float | None
    valid_loss: float | None
    gender_loss: float | None
    age_loss: float | None
    total_loss: float | None


@dataclass(frozen=True)
class NetworkModel:
    weights: Weights

    @property
    def token_rows(self) -> np.ndarray:
        return self.weights[TOKEN_WEIGHTS]

    def with_token_rows(self, token_rows: np.ndarray) -> NetworkModel:
        return NetworkModel(self.weights | {TOKEN_WEIGHTS: token_rows})

    def predict(self, rows: SparseRows) -> np.ndarray:
        return _run_inference(self.weights, rows).probs


@dataclass
class NetworkFit(FitResult):
    """The result of training a network. `start_loss` is the validation class loss before the first update."""

    start_loss: float | None = None


def train_network(
    examples: Examples,
    trial: Trial,
    resume_from: NetworkModel | None = None,
    on_improved: Callable[[NetworkModel], None] | None = None,
) -> NetworkFit:
    """Train with early stopping on total validation loss, and keep the model with the lowest validation class loss.

    `on_improved` is called with each new best model.
    """
    settings = trial.settings
    n_training = examples.total("n_rows", trial.fold)
    fit = NetworkFit(resume_from or _init_network(examples, trial))
    n_blocks = max(
        choose_block_count(examples),
        min(settings.blocks, n_training // settings.batch_size),
    )
    trial = trial._replace(
        validates=trial.validates and examples.fold_size(trial.fold) > 0
    )
    with (
        cached_blocks(examples, n_blocks, _build_token_block) as blocks,
        closing(_iter_epochs(examples, blocks, trial, fit.model)) as epochs,
    ):
        fit.start_loss = next(epochs)[1].valid_loss
        for model, losses in epochs:
            fit.history.append(losses)
            logger.info("%s", losses)
            if model and fit.best_round == losses.epoch_no:
                fit.model = model
                if on_improved:
                    on_improved(model)
            if should_stop_early(
                [entry.total_loss for entry in fit.history], settings.patience
            ):
                break
    return fit


def get_max_concurrent_networks(examples: Examples, settings: NetworkSettings) -> int:
    """Return how many networks of this size can train concurrently. This affects run time only, not results."""
    layer_sizes = [examples.width, *settings.hidden_units, N_CLASSES]
    weight_bytes = 4 * sum(
        fan_in * fan_out for fan_in, fan_out in zip(layer_sizes, layer_sizes[1:])
    )
    budget_bytes = min(
        get_driver_heap_bytes(examples.frame.sparkSession) // HEAP_PER_WEIGHT_BYTE,
        MAX_CONCURRENT_WEIGHT_BYTES,
    )
    return max(1, min(MAX_CONCURRENT_NETWORKS, budget_bytes // weight_bytes))


def nadam_step(
    stack: np.ndarray,
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
    step_scale: float = 1,
) -> np.ndarray:
    """Apply a Nadam update in place to a stack of weights, first moments and second moments.

    To approximate `step_scale` regular steps, the learning rate is multiplied by it and the decay rates raised to it.
    """
    weights, first_moment, second_moment = stack
    rate = learning_rate * step_scale
    beta1 = MEAN_DECAY**step_scale
    beta2 = SQUARE_DECAY**step_scale
    scratch = (1 - beta1) * gradient
    first_moment *= beta1
    first_moment += scratch
    np.square(gradient, out=scratch)
    scratch *= 1 - beta2
    second_moment *= beta2
    second_moment += scratch
    update = first_moment * (rate * beta1 / (1 - beta1 ** (step + 1)))
    update += np.multiply(gradient, rate * (1 - beta1) / (1 - beta1**step), out=scratch)
    np.sqrt(np.multiply(second_moment, 1 / (1 - beta2**step), out=scratch), out=scratch)
    scratch += EPSILON
    update /= scratch
    weights -= update
    return stack


def _iter_epochs(
    examples: Examples, blocks: RDD, trial: Trial, model: NetworkModel
) -> Iterator[tuple[NetworkModel | None, EpochLoss]]:
    """Yield the model and its losses initially and after each epoch. One pass validates an epoch and trains the next.

    The model is None if the next epoch is already known to supersede it.
    """
    spark = examples.frame.sparkSession
    settings = trial.settings
    n_blocks = blocks.getNumPartitions()
    weight_bytes = sum(values.nbytes for values in model.weights.values())
    train_loss, total_losses = None, []
    checkpoint_every = max(1, min(CHECKPOINT_EVERY, MAX_REPLAY_BYTES // weight_bytes))
    with PartitionedState(
        spark, blocks, lambda idx, block: _BlockState({}, []), 1, checkpoint_every
    ) as store:
        for span in _split_into_batches(
            range(settings.max_epochs + 1), LONE_EPOCHS if n_blocks == 1 else 1
        ):
            base_model = model.with_token_rows(None)
            task_inputs, release = with_own_rows(
                spark,
                store.pairs,
                lambda pair: pair[0].tokens,
                model.token_rows,
                base_model,
            )
            run_pass = partial(
                _run_block_epochs,
                trial,
                examples.total("n_rows", trial.fold),
                span,
                tuple(total_losses),
            )
            store.advance(task_inputs.map(run_pass), release)
            totals = add_up_blocks(
                store.states.flatMap(lambda state: state.report),
                n_blocks,
                _merge_sums,
                weight_bytes,
            )
            for epoch in span:
                report = {
                    key: total
                    for (report_epoch, key), total in totals.items()
                    if report_epoch == epoch
                }
                losses = EpochLoss(
                    epoch,
                    train_loss,
                    *_compute_mean_losses(report.get(_VALIDATION), settings),
                )
                total_losses.append(losses.total_loss)
                yield None if _SUPERSEDED in report else model, losses
                model, train_loss = (
                    _apply_weight_deltas(model, report),
                    _compute_mean_losses(report.get(_TRAINING), settings)[-1],
                )
            del totals, report


def _run_block_epochs(
    trial: Trial, n_training: int, span: range, total_losses: tuple, supplied: tuple
) -> tuple:
    """On one block, validate each epoch in `span` and train the next.

    The deltas that produce a superseded model are merged into the following epoch's deltas.
    """
    (block, state), token_rows, base_model = supplied
    model = base_model.with_token_rows(token_rows)
    reports = {}
    class_loss = None
    for epoch in span:
        model = (
            _apply_weight_deltas(model, reports[epoch - 1], block.tokens)
            if reports
            else model
        )
        state = _EpochRunner(trial, epoch + 1, n_training).run(
            block, model.weights, state.moments
        )
        reports[epoch], previous_loss = dict(state.report), class_loss
        class_loss, *_, total_loss = _compute_mean_losses(
            reports[epoch].get(_VALIDATION), trial.settings
        )
        if epoch - 2 in reports and (class_loss is None or class_loss < previous_loss):
            for key in [key for key in reports[epoch - 2] if isinstance(key, tuple)]:
                reports[epoch - 1][key] = (
                    reports[epoch - 2].pop(key).plus(reports[epoch - 1][key])
                )
            reports[epoch - 1][_SUPERSEDED] = True
        total_losses = (*total_losses, total_loss)
        if should_stop_early(total_losses[1:], trial.settings.patience):
            break
    keyed_reports = [
        ((epoch, key), value)
        for epoch, report in reports.items()
        for key, value in report.items()
    ]
    return block, _BlockState(state.moments, keyed_reports)


def _apply_weight_deltas(
    model: NetworkModel, report: dict, tokens: np.ndarray | None = None
) -> NetworkModel:
    """Return a copy of the model with the report's deltas applied.

    Deltas are keyed by (weight name, range index). Pass `tokens` if the model holds only those tokens' rows.
    """
    weights = {name: values.copy() for name, values in model.weights.items()}
    for key, delta in report.items():
        if isinstance(key, tuple):
            is_partial = key[0] == TOKEN_WEIGHTS and tokens is not None
            weights[key[0]][
                np.searchsorted(tokens, delta.keys) if is_partial else delta.keys
            ] += delta.values
    return NetworkModel(weights)


class _TokenBlock(NamedTuple):
    """A block whose `devices` rows refer to tokens by their index in `tokens`."""

    tokens: np.ndarray
    devices: Block

    def mini_batch(self, rows: np.ndarray) -> tuple[SparseRows, Targets]:
        devices = self.devices
        return devices.rows.take(rows), Targets(
            devices.label[rows], devices.gender[rows], devices.log_age[rows]
        )


class _BlockState(NamedTuple):
    """A block's optimizer moments and its keyed partial results from the last pass."""

    moments: Weights
    report: list[tuple]


@dataclass(frozen=True)
class _EpochRunner:
    trial: Trial
    number: int
    n_training: int

    def run(
        self, block: _TokenBlock, weights: Weights, moments: Weights
    ) -> _BlockState:
        is_holdout = block.devices.fold == self.trial.fold
        report = []
        if self.trial.validates:
            batches = map(
                block.mini_batch,
                _split_into_batches(np.flatnonzero(is_holdout), VALIDATION_BATCH_SIZE),
            )
            losses = (
                task_loss_sums(_run_inference(weights, rows), targets)
                for rows, targets in batches
            )
            report.append((_VALIDATION, sum(losses, np.zeros((3, 2)))))
        if is_holdout.all() or self.number > self.trial.settings.max_epochs:
            return _BlockState({}, report)

        stacks = {
            name: np.empty((3, *values.shape), np.float32)
            for name, values in weights.items()
        }
        for name, stack in stacks.items():
            stack[0], stack[1:] = weights[name], moments.get(name, 0)
        report.append(
            (_TRAINING, self._descend(block, np.flatnonzero(~is_holdout), stacks))
        )
        for name, stack in stacks.items():
            delta = (stack[0] - weights[name]) * np.float32(
                np.count_nonzero(~is_holdout) / self.n_training
            )
            rows = block.tokens if name == TOKEN_WEIGHTS else np.arange(len(delta))
            report += [
                ((name, idx), SparseSums(rows[chunk], delta[chunk]))
                for idx, chunk in split_by_token_range(rows)
            ]
        return _BlockState({name: stack[1:] for name, stack in stacks.items()}, report)

    def _descend(
        self, block: _TokenBlock, train_indices: np.ndarray, stacks: Weights
    ) -> np.ndarray:
        """Train on the block's mini-batches, updating `stacks` in place, and return the loss sums."""
        settings = self.trial.settings
        losses = np.zeros((3, 2))
        rng = np.random.default_rng(
            [settings.seed, self.number, abs(int(block.devices.key[0]))]
        )
        batches = _split_into_batches(
            rng.permutation(train_indices), settings.batch_size
        )
        step_scale = math.ceil(self.n_training / settings.batch_size) / len(batches)
        if step_scale * settings.learning_rate > settings.max_block_rate:
            step_scale = max(1, settings.max_block_rate / settings.learning_rate)
        weights = {name: stack[0] for name, stack in stacks.items()}
        for step, rows in enumerate(batches, (self.number - 1) * len(batches) + 1):
            vectors, targets = block.mini_batch(rows)
            inputs = Inputs.of(vectors, np.float32)
            result = forward(weights, inputs, settings.dropout_percent / 100, rng)
            losses += task_loss_sums(result, targets)
            for name, gradient in compute_gradients(
                weights, result, targets, settings.loss_weights
            ).items():
                tokens = inputs.columns if name == TOKEN_WEIGHTS else None
                _apply_nadam_update(
                    stacks[name],
                    gradient,
                    tokens,
                    step,
                    settings.learning_rate,
                    step_scale,
                )
        return losses


def _apply_nadam_update(
    stack: np.ndarray, gradient: np.ndarray, rows: np.ndarray | None, *step_args: float
) -> None:
    """Apply a Nadam step to the given `rows` of a stack (all if None), in chunks that fit in the CPU cache."""
    chunk_size = max(1, UPDATE_CHUNK_ELEMENTS // math.prod(gradient.shape[1:]))
    for start in range(0, len(gradient), chunk_size):
        chunk = slice(start, start + chunk_size)
        if rows is None:
            nadam_step(stack[:, chunk], gradient[chunk], *step_args)
        else:
            stack[:, rows[chunk]] = nadam_step(
                stack.take(rows[chunk], axis=1), gradient[chunk], *step_args
            )


def _build_token_block(block: Block) -> _TokenBlock:
    tokens, (offsets, local_indices, amounts) = block.rows.compacted()
    rows = SparseRows(
        offsets, local_indices.astype(np.min_scalar_type(len(tokens))), amounts
    )
    if amounts is not None and (amounts == 1).all():
        rows = rows._replace(amounts=None)
    return _TokenBlock(tokens, block._replace(rows=rows))


def _run_inference(weights: Weights, rows: SparseRows) -> ForwardResult:
    """Run a forward pass without dropout, deduplicating rows so that identical vectors are scored only once."""
    unique_rows, inverse_indices = rows.distinct()
    probs = np.empty((unique_rows.n_rows, N_CLASSES))
    side = np.empty((unique_rows.n_rows, 2))
    for batch in _split_into_batches(np.arange(unique_rows.n_rows), SCORING_BATCH_SIZE):
        probs[batch], side[batch], _ = forward(
            weights, ScoringInputs.of(unique_rows.take(batch))
        )
    return ForwardResult(probs[inverse_indices], side[inverse_indices], [])


def _merge_sums(
    left: SparseSums | np.ndarray, right: SparseSums | np.ndarray
) -> SparseSums | np.ndarray:
    return left.plus(right) if isinstance(left, SparseSums) else left + right


def _init_network(examples: Examples, trial: Trial) -> NetworkModel:
    """Initialize a network with the biases of its three heads set to the training set's base rates."""
    n_male, n_with_gender = (
        examples.total(name, trial.fold) for name in ("gender_code", "n_gender_code")
    )
    mean_log_age = safe_mean(
        examples.total("log_age", trial.fold), examples.total("n_log_age", trial.fold)
    )
    side_bias = [
        np.log((n_male + 0.5) / (n_with_gender - n_male + 0.5)),
        mean_log_age or 0.0,
    ]
    layer_sizes = [examples.width, *trial.settings.hidden_units]
    return NetworkModel(
        init_weights(
            layer_sizes,
            examples.prior_scores(trial.fold),
            side_bias,
            trial.settings.seed,
        )
    )


def _split_into_batches(items: np.ndarray | range, size: int) -> list:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _compute_mean_losses(
    loss_sums: np.ndarray | None, settings: NetworkSettings
) -> list[float | None]:
    """Return the mean class, gender and age losses and their weighted total. Tasks without labels contribute zero."""
    if loss_sums is None:
        return [None] * 4
    means = [safe_mean(*task_sums) or 0.0 for task_sums in loss_sums]
    return [*means, float(np.dot(means, settings.loss_weights))]
