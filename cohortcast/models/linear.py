"""An L1-regularized linear softmax model on binary token features, trained iteratively.

Each round updates all weights simultaneously by their coordinate-wise Newton steps times the learning rate. This can
overshoot for co-occurring tokens, so a step that increases the objective is rejected and retried at half the size.
Evaluating a step takes one pass over the blocks, shared by all trials. Each task aggregates its blocks locally, so the
data transferred per round scales with vocabulary size and core count, not device count. For large vocabularies, the
weights stay on the executors between rounds, and only their losses are collected until training ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from cohortcast.cohorts import N_CLASSES
from cohortcast.models.blocks import (
    MAX_COLLECTED_BYTES,
    Block,
    add_up_blocks,
    cached_blocks,
    choose_block_count,
    pair_work_with_blocks,
    parallelize_unbatched,
)
from cohortcast.models.delivery import can_broadcast, with_own_rows
from cohortcast.models.examples import Examples
from cohortcast.models.sparse import RowGroups, SparseRows, SparseSums
from cohortcast.models.state import PartitionedState
from cohortcast.models.training import (
    FitResult,
    Trial,
    compute_gradient_and_hessian,
    compute_loss_sums,
    soft_threshold,
    softmax,
)

# A smaller block costs more to schedule than to compute.
MIN_BLOCK_ENTRIES = 100_000

# Maximum number of devices whose probabilities and derivatives a task holds in memory at once.
TILE_ROWS = 16_384

# Columns present in at least this fraction of a tile's devices are cheaper to multiply in dense form.
DENSE_COLUMN_THRESHOLD = 1 / 12

# Number of devices whose dense columns are unpacked at once, small enough to fit in the CPU cache.
UNPACKED_ROWS = 256

# Number of trials run in parallel on separate cores. Higher values mean fewer block groups send sums per trial.
LANES = 4

# Up to this total size, partial sums are collected directly to avoid a shuffle.
SMALL_SUMS_BYTES = 2 << 20

# Number of tasks whose partial sums are merged by one reduce task.
FAN_IN = 16

# Number of passes between checkpoints of the executor-side weights to shared storage.
CHECKPOINT_EVERY = 16

# After each accepted step, a reduced step size grows back towards the learning rate by this factor.
LEARNING_RATE_GROWTH = 1.1

# Relative increase in the objective that is tolerated as floating-point error.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearSettings:
    """Linear model hyperparameters. `l1_penalty` is relative to the summed loss and does not apply to intercepts."""

    learning_rate: float
    l1_penalty: float
    max_rounds: int
    patience: int | None = None

    @property
    def min_devices(self) -> int:
        """Minimum device count per token. The L1 penalty keeps the weights of rarer tokens at zero."""
        return int(self.l1_penalty) + 1


@dataclass(frozen=True)
class LinearModel:
    """A linear softmax model. `weights` has shape (classes, 1 + columns), with the intercepts first."""

    weights: np.ndarray

    @property
    def token_rows(self) -> np.ndarray:
        return self.weights.T[1:]

    def with_token_rows(self, token_rows: np.ndarray) -> LinearModel:
        return LinearModel(np.column_stack([self.weights[:, 0], token_rows.T]))

    def predict(self, rows: SparseRows) -> np.ndarray:
        return softmax(_compute_scores(self.weights, _add_intercept(rows))).T


def train_linear(examples: Examples, trials: Sequence[Trial]) -> list[FitResult]:
    """Fit all trials, in batches that bound the size of the distributed weights and collected sums."""
    spark = examples.frame.sparkSession
    initial_states = [
        _OptimizerState.start(trial, examples.prior_scores(trial.fold), examples.width)
        for trial in trials
    ]
    bytes_per_fit = 2 * initial_states[0].proposal.nbytes
    trials_per_batch = max(1, MAX_COLLECTED_BYTES // bytes_per_fit)
    fits = []
    n_blocks = choose_block_count(
        examples,
        len(trials),
        worthwhile=examples.total("n_entries") // MIN_BLOCK_ENTRIES,
    )
    n_groups = min(
        n_blocks,
        max(1, spark.sparkContext.defaultParallelism // min(len(trials), LANES)),
    )

    with cached_blocks(
        examples, n_groups * math.ceil(n_blocks / n_groups), _build_linear_block
    ) as blocks:
        if n_groups < n_blocks:
            # Materialize the cache first, so that coalesce groups blocks by executor locality.
            blocks.count()
            blocks = blocks.coalesce(n_groups)
        for start in range(0, len(trials), trials_per_batch):
            states = dict(enumerate(initial_states[start : start + trials_per_batch]))
            trackers = [
                _TrialProgress(state.trial.settings) for state in states.values()
            ]
            is_small = n_groups * len(states) * bytes_per_fit <= SMALL_SUMS_BYTES
            optimize = (
                _optimize_on_driver
                if is_small or not can_broadcast(spark, initial_states[0].proposal)
                else _optimize_on_cluster
            )
            best_weights = optimize(spark, blocks, trackers, states)
            fits += [
                FitResult(LinearModel(best_weights[idx]), tracker.fit.history)
                for idx, tracker in enumerate(trackers)
            ]
    return fits


class _DescentDirection(NamedTuple):
    """The weight update for `columns` per unit of learning rate, about half the size of the gradient and Hessian sums.

    A weight's `slope` includes the L1 penalty, unless a full step would make it reach or cross zero. Those weights are
    indexed by `crossing`, with the L1 shrinkage for each in `pull`.
    """

    columns: np.ndarray
    slope: np.ndarray
    crossing: np.ndarray
    pull: np.ndarray

    @classmethod
    def of(
        cls, settings: LinearSettings, weights: np.ndarray, sums: SparseSums
    ) -> _DescentDirection:
        has_curvature = sums.values[:, -1] > 0
        columns = sums.keys[has_curvature].astype(np.int32)
        gradient, hessian = np.split(sums.values[has_curvature].T, 2)
        coefs = weights[:, columns]
        newton_step = gradient / hessian
        shrinkage = settings.l1_penalty * (columns > 0) / hessian
        slope = np.where(
            coefs == 0,
            soft_threshold(gradient, settings.l1_penalty * (columns > 0)) / hessian,
            newton_step,
        )
        penalized_slope = slope + np.sign(coefs) * shrinkage
        crosses_zero = (coefs != 0) & (
            np.sign(coefs - settings.learning_rate * penalized_slope) != np.sign(coefs)
        )
        crossing = np.flatnonzero(crosses_zero).astype(np.min_scalar_type(coefs.size))
        return cls(
            columns,
            np.where(crosses_zero, slope, penalized_slope),
            crossing,
            shrinkage[crosses_zero],
        )

    def step(self, weights: np.ndarray, rate: float) -> np.ndarray:
        updated = weights.copy()
        coefs = weights[:, self.columns] - rate * self.slope
        coefs.flat[self.crossing] = soft_threshold(
            coefs.flat[self.crossing], rate * self.pull
        )
        updated[:, self.columns] = coefs
        return updated


class _OptimizerState(NamedTuple):
    """A trial's last accepted weights and descent direction, the `proposal` to evaluate next, and its best weights."""

    trial: Trial
    rate: float
    proposal: np.ndarray
    best: np.ndarray
    weights: np.ndarray | None = None
    direction: _DescentDirection | None = None
    losses: np.ndarray | None = None
    objective: float = np.inf
    n_accepted: int = 0

    @classmethod
    def start(
        cls, trial: Trial, intercepts: np.ndarray, n_features: int
    ) -> _OptimizerState:
        weights = np.column_stack([intercepts, np.zeros((N_CLASSES, n_features))])
        return cls(trial, trial.settings.learning_rate, weights, weights)

    def after(self, aggregates: tuple | None) -> _OptimizerState:
        """Accept or reject the proposal given its losses and sums. `aggregates` is None if there are no devices."""
        losses, sums = aggregates or (
            np.zeros((2, 2)),
            SparseSums(np.zeros(0, int), np.zeros((0, 2 * N_CLASSES))),
        )
        settings = self.trial.settings
        weights = self.proposal
        objective = losses[0, 0] + settings.l1_penalty * np.abs(weights[:, 1:]).sum()
        if objective > self.objective * (1 + ROUNDING_TOLERANCE):
            return self._replace(
                rate=self.rate / 2,
                proposal=self.direction.step(self.weights, self.rate / 2),
            )
        rate = min(self.rate * LEARNING_RATE_GROWTH, settings.learning_rate)
        direction = _DescentDirection.of(settings, weights, sums)
        proposal = direction.step(weights, rate)
        n_accepted = self.n_accepted + 1
        return _OptimizerState(
            self.trial,
            rate,
            proposal,
            self.best,
            weights,
            direction,
            losses,
            objective,
            n_accepted,
        )


class _TrialProgress:
    """Tracks a trial's loss history, whether its last accepted weights are its best, and whether it has finished."""

    def __init__(self, settings: LinearSettings):
        self.settings = settings
        self.fit = FitResult(None)
        self.objective = np.inf
        self.is_best, self.is_done = False, False

    def absorb(self, losses: np.ndarray, objective: float, n_accepted: int) -> None:
        # The initial weights count as accepted, but not as a training round.
        if n_accepted - 1 > len(self.fit.history):
            self.fit.record(losses)
        self.objective, self.is_best = objective, self.fit.best_round == len(
            self.fit.history
        )
        self.is_done = self.fit.is_done(
            self.settings.max_rounds, self.settings.patience
        )


class _Tile(NamedTuple):
    """A slice of a block's devices, indexed both by device and by column over the block columns in `used`.

    The `common` columns are excluded from both sparse indexes and bit-packed in `bits`, one row per device.
    """

    common: np.ndarray
    bits: np.ndarray
    by_device: RowGroups
    by_column: RowGroups
    used: np.ndarray
    label: np.ndarray
    fold: np.ndarray

    def unpacked(self) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(self.bits), UNPACKED_ROWS):
            chunk = slice(start, start + UNPACKED_ROWS)
            yield chunk, np.unpackbits(
                self.bits[chunk], axis=1, count=len(self.common)
            ).astype(float)

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = self.by_device.sums(weights)
        common_weights = weights[self.common]
        for chunk, dense in self.unpacked():
            product[chunk] += dense @ common_weights
        return product

    def transposed_times(self, per_device: np.ndarray) -> np.ndarray:
        product = self.by_column.sums(per_device)
        product[self.common] = sum(
            dense.T @ per_device[chunk] for chunk, dense in self.unpacked()
        )
        return product


class _LinearBlock(NamedTuple):
    """A block split into tiles, which refer to columns by their index in `columns`."""

    columns: np.ndarray
    tiles: list[_Tile]


def _add_intercept(rows: SparseRows) -> SparseRows:
    return SparseRows(
        rows.offsets + np.arange(rows.n_rows + 1),
        np.insert(rows.columns + 1, rows.offsets[:-1], 0),
    )


def _build_linear_block(block: Block) -> _LinearBlock:
    block_columns = np.append(np.int32(0), np.unique(block.rows.columns) + 1)
    tiles = []
    for devices in np.array_split(
        np.arange(len(block.label)), math.ceil(len(block.label) / TILE_ROWS)
    ):
        tile_columns, rows = _add_intercept(block.rows.take(devices)).compacted()
        is_common = np.bincount(rows.columns) >= DENSE_COLUMN_THRESHOLD * len(devices)
        dense, rows = rows.split(is_common, bool)
        common = np.flatnonzero(is_common)
        bits = np.packbits(dense, axis=1)
        transposed = rows.transposed(len(tile_columns))
        used = np.searchsorted(block_columns, tile_columns).astype(np.int32)
        by_device = RowGroups.of(rows.offsets, rows.columns, len(used))
        by_column = RowGroups.of(transposed.offsets, transposed.columns, len(devices))
        tiles.append(
            _Tile(
                common,
                bits,
                by_device,
                by_column,
                used,
                block.label[devices],
                block.fold[devices],
            )
        )
    return _LinearBlock(block_columns, tiles)


def _compute_scores(weights: np.ndarray, rows: SparseRows) -> np.ndarray:
    column_indices = rows.columns.astype(np.intp)
    return np.array(
        [
            np.add.reduceat(weight_row.take(column_indices), rows.offsets[:-1])
            for weight_row in weights
        ]
    )


def _optimize_on_driver(
    spark: SparkSession, blocks: RDD, descents: list[_TrialProgress], positions: dict
) -> dict[int, np.ndarray]:
    """Return each trial's best weights. Every pass distributes the proposals and collects the sums to the driver."""
    work_rdd = pair_work_with_blocks(blocks, list(positions))
    while active_trials := _get_active_trials(descents):
        token_weights = np.stack(
            [positions[idx].proposal.T for idx in active_trials], axis=1
        )
        trials = [(idx, positions[idx].trial) for idx in active_trials]
        task_inputs, release = with_own_rows(
            spark, work_rdd, lambda pair: pair[1].columns, token_weights, trials
        )
        partials = task_inputs.flatMap(_measure).mapPartitions(_sum_partials)
        totals = add_up_blocks(
            partials,
            blocks.getNumPartitions(),
            _merge_sums,
            2 * token_weights.nbytes,
            fan_in=FAN_IN,
        )
        release()
        positions = _update_states(active_trials, positions, totals)
        for idx, *metrics in _get_trial_metrics(active_trials, positions):
            descents[idx].absorb(*metrics)
    return dict(_get_best_weights([tracker.is_best for tracker in descents], positions))


def _optimize_on_cluster(
    spark: SparkSession, blocks: RDD, descents: list[_TrialProgress], positions: dict
) -> dict[int, np.ndarray]:
    """Like `_optimize_on_driver`, but keep optimizer states in cached partitions cross-joined with the block groups."""
    n_partitions = min(
        len(positions),
        max(1, blocks.context.defaultParallelism // blocks.getNumPartitions()),
    )
    partition_ids = parallelize_unbatched(
        blocks.context.parallelize(range(n_partitions), n_partitions)
    )
    initial_states = blocks.context.broadcast(
        [dict(list(positions.items())[i::n_partitions]) for i in range(n_partitions)]
    )
    with PartitionedState(
        spark, partition_ids, lambda _, i: initial_states.value[i], 1, CHECKPOINT_EVERY
    ) as store:
        store.advance(store.pairs)
        store.states.count()
        while active_trials := _get_active_trials(descents):
            states_rdd = store.states
            partials = (
                blocks.cartesian(states_rdd)
                .flatMap(partial(_evaluate_cached_states, active_trials))
                .mapPartitions(_sum_partials)
            )
            shuffled = partials.partitionBy(n_partitions, int)
            totals = parallelize_unbatched(
                shuffled.mapPartitions(lambda sums: [dict(_sum_partials(sums))])
            )
            store.advance(
                states_rdd.zip(totals).map(
                    partial(_update_cached_states, active_trials)
                ),
                shuffled.cleanShuffleDependencies,
            )
            for idx, *metrics in store.states.flatMap(
                partial(_get_trial_metrics, active_trials)
            ).collect():
                descents[idx].absorb(*metrics)
        best_weights = store.states.flatMap(
            partial(_get_best_weights, [tracker.is_best for tracker in descents])
        ).collectAsMap()
    initial_states.destroy()
    return best_weights


def _get_active_trials(descents: list[_TrialProgress]) -> dict[int, bool]:
    """Map each unfinished trial's index to whether its last accepted weights are its best."""
    return {
        idx: tracker.is_best
        for idx, tracker in enumerate(descents)
        if not tracker.is_done
    }


def _update_states(
    current: dict[int, bool], positions: dict, totals: dict
) -> dict[int, _OptimizerState]:
    states = {
        idx: state._replace(best=state.weights) if current.get(idx) else state
        for idx, state in positions.items()
    }
    return states | {
        idx: state.after(totals.get(idx))
        for idx, state in states.items()
        if idx in current
    }


def _update_cached_states(current: dict[int, bool], pair: tuple) -> tuple:
    return None, _update_states(current, *pair)


def _get_trial_metrics(current: dict[int, bool], positions: dict) -> list[tuple]:
    return [
        (idx, state.losses, state.objective, state.n_accepted)
        for idx, state in positions.items()
        if idx in current
    ]


def _get_best_weights(is_best: list[bool], positions: dict) -> list[tuple]:
    return [
        (idx, state.weights if is_best[idx] else state.best)
        for idx, state in positions.items()
    ]


def _measure(supplied: tuple) -> Iterator[tuple]:
    """Yield a block's partial sums for each trial assigned to the task."""
    (trial_indices, block), token_weights, trials = supplied
    for (idx, trial), weights in zip(trials, token_weights.transpose(1, 0, 2)):
        if idx in trial_indices:
            yield idx, _compute_block_sums(block, trial, weights)


def _evaluate_cached_states(current: dict[int, bool], pair: tuple) -> Iterator[tuple]:
    block, states = pair
    for idx, state in states.items():
        if idx in current:
            yield idx, _compute_block_sums(
                block, state.trial, state.proposal.T[block.columns]
            )


def _compute_block_sums(
    block: _LinearBlock, trial: Trial, weights: np.ndarray
) -> tuple[np.ndarray, SparseSums]:
    """Compute a block's loss sums and its per-column gradient and diagonal Hessian."""
    losses = np.zeros((2, 2))
    per_column = np.zeros((len(block.columns), 2 * N_CLASSES))
    for tile in block.tiles:
        probs = softmax(
            np.ascontiguousarray(tile.times(weights.take(tile.used, axis=0)).T)
        )
        per_device = np.concatenate(compute_gradient_and_hessian(probs, tile.label))
        per_device *= tile.fold != trial.fold
        per_column[tile.used] += tile.transposed_times(per_device.T)
        losses += compute_loss_sums(probs, tile.label, tile.fold, trial)
    return losses, SparseSums(block.columns, per_column)


def _sum_partials(partials: Iterable[tuple]) -> Iterable[tuple]:
    totals = {}
    for idx, sums in partials:
        totals[idx] = _merge_sums(totals[idx], sums) if idx in totals else sums
    return totals.items()


def _merge_sums(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1].plus(right[1])
