"""Multiclass gradient-boosted trees from distributed histograms (Friedman 2001; Chen and Guestrin 2016).

Each round adds one tree per class, grown level by level. In each pass, every block sums gradients per open leaf and
column, Spark aggregates those histograms by tree, and only each leaf's best split is collected to the driver.

Every split uses the exact gradients after all earlier rounds. If all devices are in one block, no aggregation is
needed, so a single pass grows all levels locally and produces the same trees. Only the device scores change between
rounds, so only they are cached and checkpointed again.

Inputs are binned: feature f in bin b maps to column f * n_bins + b, and a missing feature sorts below all bins.
Tokens have one bin. A gradient g and its hessian h are packed into the complex number g + ih, so one sum adds both.

A split on a token usually moves few devices, so token splits use histogram subtraction: blocks sum only the smaller
child, and its sibling is derived from the parent histogram cached on the executors. For tokens, g and h are quantized
to a grid on which all sums are exact, so subtraction gives the same result as summing the sibling directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from cohortcast.cohorts import N_CLASSES
from cohortcast.models.blocks import (
    UNCOMPRESSED,
    Block,
    add_up_blocks,
    block_cells,
    cached_blocks,
    choose_block_count,
    share_out,
    parallelize_unbatched,
)
from cohortcast.models.draws import drawn, scrambled
from cohortcast.models.examples import Examples
from cohortcast.models.sparse import (
    SparseColumns,
    SparseRows,
    SparseSums,
    segmented_argmax,
    segmented_suffix_sums,
    sum_by_key,
)
from cohortcast.models.state import PartitionedState
from cohortcast.models.training import (
    FitResult,
    Trial,
    compute_gradient_and_hessian,
    compute_loss_sums,
    soft_threshold,
    softmax,
)

# Every trial stores scores for each device, so concurrent trials are limited to this many blocks of scores per core.
TRIAL_BLOCKS_PER_CORE = 8

# Intervals, in rounds, for caching the scores (single-block training) and for checkpointing them to shared storage.
CACHE_EVERY = 4
CHECKPOINT_EVERY = 32

# Histogram cells and devices summed per tile, small enough to fit in the CPU cache.
TILE_CELLS = 32_768
TILE_ROWS = 1_024

# Number of column bitmaps that a task caches, since many trees split on the same columns.
COLUMN_CACHE_SIZE = 1_024

# Gains are rounded to this many decimals, so that summation order does not affect tie-breaking.
GAIN_DECIMALS = 9


@dataclass(frozen=True)
class BoostingSettings:
    """A split must gain more than `min_split_gain` and give each child a hessian sum of at least `min_child_weight`."""

    learning_rate: float
    max_depth: int
    max_rounds: int
    patience: int | None = None
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0
    min_split_gain: float = 0.0
    row_share: float = 1.0
    column_share: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_depth < 1:
            raise ValueError(f"max_depth must be at least 1, not {self.max_depth}")

    @property
    def min_devices(self) -> int:
        """Minimum number of devices a token needs to be a split candidate, as a device's hessian is at most 1/2."""
        return max(1, int(2 * self.min_child_weight))


@dataclass(frozen=True)
class BoostedModel:
    """Tree t contributes to class t % 12 and has `n_splits[t]` consecutive `splits` and `n_splits[t] + 1` `values`.

    The i-th split (leaf, column) of a tree moves that leaf's devices in this bin or a higher one to leaf i + 1.
    """

    prior: np.ndarray
    width: np.ndarray
    n_bins: np.ndarray
    n_splits: np.ndarray
    splits: np.ndarray
    values: np.ndarray

    def predict(self, rows: SparseRows) -> np.ndarray:
        return softmax(self.scores(rows.by_column(), rows.n_rows)).T

    def scores(
        self, columns: SparseColumns, n_rows: int, mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Return raw scores (classes x devices): the prior plus the output of all trees, or only those in `mask`."""
        mask = np.ones(len(self.n_splits), bool) if mask is None else mask
        scores = np.repeat(self.prior[:, None], n_rows, axis=1)
        splits = self.splits[np.repeat(mask, self.n_splits)]
        split_rows = zip(
            splits[:, 0].tolist(),
            _rows_at_or_above_bins(columns, splits[:, 1], int(self.n_bins)),
        )
        value_offsets = np.cumsum(self.n_splits + 1) - self.n_splits - 1
        for tree_id in np.flatnonzero(mask).tolist():
            leaves = np.zeros(n_rows, np.intp)
            for new_leaf, (leaf, candidates) in zip(
                range(1, self.n_splits[tree_id] + 1), split_rows
            ):
                _reassign_leaf(leaves, candidates, leaf, new_leaf)
            scores[tree_id % N_CLASSES] += self.values[value_offsets[tree_id] :].take(
                leaves
            )
        return scores

    def splitting_on(self, feature: int) -> np.ndarray:
        """Return a mask of the trees that split on `feature`."""
        tree_ids = np.repeat(np.arange(len(self.n_splits)), self.n_splits)
        return (
            np.bincount(
                tree_ids[self.splits[:, 1] // self.n_bins == feature],
                minlength=len(self.n_splits),
            )
            > 0
        )


def train_boosted(
    examples: Examples, trials: Sequence[Trial], n_bins: int = 1
) -> list[FitResult]:
    """Fit all trials in batches that share passes over the data, sized so their state fits in cluster memory."""
    n_blocks = choose_block_count(examples)
    with cached_blocks(
        examples, n_blocks, partial(_build_tree_block, n_bins)
    ) as blocks:
        cells_per_core = TRIAL_BLOCKS_PER_CORE * block_cells(
            examples.frame.sparkSession
        )
        n_scores = N_CLASSES * max(examples.total("n_rows"), 1)
        batch_size = max(
            1, cells_per_core * blocks.context.defaultParallelism // n_scores
        )
        trial_states = [
            _TrialState(trial, examples.prior_scores(trial.fold)) for trial in trials
        ]
        for start in range(0, len(trial_states), batch_size):
            _train_trials(
                examples, blocks, trial_states[start : start + batch_size], n_bins
            )
    return [state.result(examples.width, n_bins) for state in trial_states]


class _TreeBlock(NamedTuple):
    """A block prepared for boosting. `row_keys` and `feature_keys` are hashes for sampling rows and `columns.present`.

    `rows` holds the same entries as `columns` in row-major order, as indices into `columns.present`. Devices with
    identical feature vectors share a `kind` ID and their scores. `first_of_kind` holds the first device with each ID.
    """

    columns: SparseColumns
    rows: SparseRows
    label: np.ndarray
    fold: np.ndarray
    row_keys: np.ndarray
    feature_keys: np.ndarray
    kind: np.ndarray
    first_of_kind: np.ndarray


class _Scores(NamedTuple):
    """A trial's raw scores (classes x distinct feature vectors), with the precomputed softmax max and denominator."""

    values: np.ndarray
    highest: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Scores:
        max_scores = values.max(axis=0)
        return cls(values, max_scores, np.exp(values - max_scores).sum(axis=0))


@dataclass(frozen=True)
class _GradientPairs:
    """The g + ih of one class, computed on demand for the requested devices. A `grid` of 0 disables quantization."""

    scores: _Scores
    block: _TreeBlock
    label: int
    grid: float

    def take(self, devices: np.ndarray) -> np.ndarray:
        (values, max_scores, exp_sums), vector_ids = self.scores, self.block.kind.take(
            devices
        ).astype(np.intp)
        probs = np.exp(
            values[self.label].take(vector_ids) - max_scores.take(vector_ids)
        ) / exp_sums.take(vector_ids)
        (gradient,), (hessian,) = compute_gradient_and_hessian(
            probs[None], self.block.label.take(devices) - self.label
        )
        if self.grid:
            gradient = np.rint(gradient / self.grid) * self.grid
            hessian = np.maximum(np.rint(hessian / self.grid), 1) * self.grid
        grad_pairs = np.empty(len(devices), complex)
        grad_pairs.real, grad_pairs.imag = gradient, hessian
        return grad_pairs


class _Tree(NamedTuple):
    """A tree being grown. `open_leaves` may still split. Once there are none, `values` holds the leaf outputs.

    `totals` is each leaf's g + ih. Blocks build histograms for the `summed` leaves, keyed by the leading entries of
    `open_leaves`. When only one child of each new split is summed, its histogram is therefore keyed by its parent.
    """

    splits: np.ndarray = np.zeros((0, 2), np.int64)
    open_leaves: tuple[int, ...] = (0,)
    depth: int = 0
    values: np.ndarray = np.zeros(1)
    totals: np.ndarray = np.zeros(1, complex)
    summed: tuple[int, ...] = (0,)

    def leaves(
        self, get_bitmap: Callable[[int], np.ndarray], known_bitmaps: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Return a device bitmap per leaf, applying only the splits not yet reflected in `known_bitmaps`."""
        bitmaps = list(known_bitmaps)
        for leaf, column in self.splits[len(known_bitmaps) - 1 :].tolist():
            bitmaps.append(bitmaps[leaf] & get_bitmap(column))
            bitmaps[leaf] = bitmaps[leaf] ^ bitmaps[-1]
        return bitmaps


class _PartialSums(NamedTuple):
    """A partial aggregate: either a trial's loss sums, or a tree's totals and histogram for its `summed` leaves."""

    totals: np.ndarray | None
    histogram: SparseSums | None = None
    tree: _Tree | None = None

    def plus(self, other: _PartialSums) -> _PartialSums:
        return _PartialSums(
            self.totals + other.totals,
            self.histogram and self.histogram.plus(other.histogram),
            self.tree,
        )


@dataclass
class _TrialState:
    """One trial's finished trees and losses."""

    trial: Trial
    prior: np.ndarray
    fit: FitResult = field(default_factory=lambda: FitResult(None))
    trees: list[_Tree] = field(default_factory=list)

    def result(self, width: int, n_bins: int) -> FitResult:
        best_trees = self.trees[: N_CLASSES * self.fit.best_round]
        self.fit.model = BoostedModel(
            self.prior,
            np.array(width),
            np.array(n_bins),
            np.array([len(tree.splits) for tree in best_trees], np.int64),
            np.concatenate([_Tree().splits, *(tree.splits for tree in best_trees)]),
            np.concatenate([np.zeros(0), *(tree.values for tree in best_trees)]),
        )
        return self.fit


def _train_trials(
    examples: Examples, blocks: RDD, trial_states: list[_TrialState], n_bins: int
) -> None:
    """Train a batch of trials, keying trees by (trial, class). A round's first pass also evaluates the round before."""
    trials = [state.trial for state in trial_states]
    priors = [state.prior for state in trial_states]
    replicas, get_keys = share_out(
        blocks,
        [(i, label) for i in range(len(trial_states)) for label in range(N_CLASSES)],
    )

    def init_state(partition: int, block: _TreeBlock) -> tuple[list, dict]:
        tree_keys = get_keys(partition)
        n_vectors = len(block.first_of_kind)
        return tree_keys, {
            i: _Scores.of(np.repeat(priors[i][:, None], n_vectors, axis=1))
            for i in dict(tree_keys)
        }

    active, round_idx = dict(enumerate(trial_states)), 0
    # No sum exceeds the device count, so quantizing to the float spacing at that count keeps every sum exact.
    grid = float(np.spacing(examples.total("n_rows") + 1.0)) if n_bins == 1 else 0.0
    # With multiple blocks each level takes a pass, and each pass would recompute any uncached rounds.
    cache_every = CACHE_EVERY if blocks.getNumPartitions() == 1 else 1
    with PartitionedState(
        examples.frame.sparkSession, replicas, init_state, cache_every, CHECKPOINT_EVERY
    ) as scores:
        while active:
            this_round = _BoostingRound(
                trials,
                round_idx,
                examples.width,
                n_bins,
                blocks.getNumPartitions(),
                grid,
            )
            continuing = [
                trial_id
                for trial_id in active
                if round_idx < trials[trial_id].settings.max_rounds
            ]
            trees, levels = {
                (trial_id, label): _Tree()
                for trial_id in continuing
                for label in range(N_CLASSES)
            }, []
            trees, losses = this_round.deepen(scores.pairs, trees, levels)
            for trial_id, state in list(active.items()) if round_idx else ():
                state.fit.record(losses.get(trial_id, np.zeros((2, 2))))
                if state.fit.is_done(
                    trials[trial_id].settings.max_rounds,
                    trials[trial_id].settings.patience,
                ):
                    del active[trial_id]
            while open_trees := {
                key: tree
                for key, tree in trees.items()
                if tree.open_leaves and key[0] in active
            }:
                trees |= this_round.deepen(scores.pairs, open_trees, levels)[0]
            for level in levels:
                level.unpersist()
            new_trees = {
                i: [trees.get((i, label), _Tree()) for label in range(N_CLASSES)]
                for i in active
            }
            for trial_id, state in active.items():
                state.trees += new_trees[trial_id]
            scores.advance(scores.pairs.map(partial(_add_trees, new_trees, n_bins)))
            round_idx += 1


@dataclass(frozen=True)
class _BoostingRound:
    trials: list[Trial]
    number: int
    width: int
    n_bins: int
    n_blocks: int
    grid: float = 0.0

    def deepen(
        self, state_rdd: RDD, trees: dict[tuple, _Tree], levels: list[RDD]
    ) -> tuple[dict[tuple, _Tree], dict[int, np.ndarray]]:
        """Run one pass and return the trees grown by at least one level, along with each trial's loss sums.

        `levels` holds the previous pass's cached parent histograms, if any. They are replaced in place by the new ones.
        """
        partials = state_rdd.flatMap(partial(self._measure, trees))
        n_tasks = min(
            N_CLASSES * len(self.trials), state_rdd.context.defaultParallelism
        )
        n_tasks = levels[-1].getNumPartitions() if levels else n_tasks
        finalize = partial(self._settle_all, levels)
        results = add_up_blocks(
            partials,
            self.n_blocks,
            _PartialSums.plus,
            finish_all=finalize,
            last_tasks=n_tasks,
        )
        while len(levels) > 1:
            levels.pop(0).unpersist()
        grown_trees = {key: results.pop(key, _Tree(open_leaves=())) for key in trees}
        return grown_trees, {trial_id: sums for (trial_id,), sums in results.items()}

    def _measure(self, trees: dict[tuple, _Tree], pair: tuple) -> Iterator[tuple]:
        """Yield a block's loss sums keyed by (trial,) and its per-tree partial sums keyed by (trial, class)."""
        block, (tree_keys, scores) = pair
        is_first_pass = not any(tree.depth for tree in trees.values())
        get_bitmap = _make_split_bitmap_lookup(block, self.n_bins)
        for trial_id, trial_scores in scores.items():
            if (trial_id, 0) in tree_keys and is_first_pass:
                probs = softmax(trial_scores.values).take(block.kind, axis=1)
                yield (trial_id,), _PartialSums(
                    compute_loss_sums(
                        probs, block.label, block.fold, self.trials[trial_id]
                    )
                )
            for key in (
                key for key in tree_keys if key[0] == trial_id and key in trees
            ):
                aggregate = self._summer(
                    block,
                    key,
                    _GradientPairs(trial_scores, block, key[1], self.grid),
                    get_bitmap,
                )
                sums = aggregate(trees[key])
                parent_histogram = None
                while self.n_blocks == 1 and sums.tree.open_leaves:
                    tree, parent_histogram = self._settle(key, sums, parent_histogram)
                    sums = (
                        aggregate(tree)
                        if tree.open_leaves
                        else _PartialSums(None, None, tree)
                    )
                yield key, sums

    def _summer(
        self,
        block: _TreeBlock,
        key: tuple[int, int],
        grad_pairs: _GradientPairs | np.ndarray,
        get_bitmap: Callable | None = None,
    ) -> Callable[[_Tree], _PartialSums]:
        """Return a function that sums `grad_pairs` over one tree's sampled rows and columns at successive depths."""
        trial = self.trials[key[0]]
        present = block.columns.present
        seed = hash((trial.settings.seed, self.number, key[1]))
        row_mask = (block.fold != trial.fold) & drawn(
            block.row_keys, seed, trial.settings.row_share
        )
        col_mask = drawn(block.feature_keys, seed, trial.settings.column_share)
        leaf_bitmaps, get_bitmap = [
            np.packbits(row_mask)
        ], get_bitmap or _make_split_bitmap_lookup(block, self.n_bins)

        def aggregate(tree: _Tree) -> _PartialSums:
            if self.n_bins == 1 and not tree.depth:
                root_pairs = grad_pairs.take(np.arange(len(row_mask))) * row_mask
                sums = _column_sums(block.columns, root_pairs)
                histogram = SparseSums(present.astype(np.int64), sums).where(
                    (sums.imag > 0) & col_mask
                )
                return _PartialSums(root_pairs.sum(keepdims=True), histogram, tree)
            leaf_bitmaps[:] = tree.leaves(get_bitmap, leaf_bitmaps)
            leaf_rows = [_bitmap_to_indices(leaf_bitmaps[leaf]) for leaf in tree.summed]
            devices = np.concatenate(leaf_rows)
            slots = np.arange(len(leaf_rows)).repeat([*map(len, leaf_rows)])
            leaf_pairs = grad_pairs.take(devices)
            cells, sums = _build_histogram(
                block.rows, devices, slots, len(leaf_rows), leaf_pairs, col_mask
            )
            slot = cells // max(len(present), 1)
            keys = np.take(tree.open_leaves, slot) * self.width + present.take(
                cells - slot * len(present)
            )
            return _PartialSums(
                sum_by_key(slots, leaf_pairs, len(leaf_rows)),
                SparseSums(keys, sums),
                tree,
            )

        return aggregate

    def _settle_all(self, levels: list[RDD], totals: RDD) -> RDD:
        """Finalize `totals` for collection, appending any parent histograms that the next pass needs to `levels`."""
        if self.n_blocks == 1 or not self.grid:
            return totals.map(
                lambda pair: (pair[0], self._settle(pair[0][0], pair[1])[0])
            )

        def finalize_partition(records: list[tuple], previous: dict) -> dict:
            return {
                key: self._settle(key[0], sums, previous[key][1] if previous else None)
                for key, sums in records
            }

        partitions = parallelize_unbatched(totals.glom())
        zipped = (
            partitions.zip(levels[-1])
            if levels
            else partitions.map(lambda records: (records, {}))
        )
        levels.append(
            parallelize_unbatched(
                zipped.map(lambda pair: finalize_partition(*pair))
            ).persist(UNCOMPRESSED)
        )
        return levels[-1].flatMap(
            lambda results: [(key, result) for key, (result, _) in results.items()]
        )

    def _settle(
        self,
        key: tuple,
        aggregated: _PartialSums,
        parent_histogram: SparseSums | None = None,
    ) -> tuple[_Tree | np.ndarray, SparseSums | None]:
        """Return the loss sums or the tree with each open leaf's best split, plus the next level's parent histogram."""
        leaf_totals, histogram, tree = aggregated
        if histogram is None:
            return tree or leaf_totals, None
        settings = self.trials[key[0]].settings
        sums = tree.totals.copy()
        sums[list(tree.summed)] = leaf_totals
        if parent_histogram is not None:
            histogram = _complete_sibling_histograms(
                tree, parent_histogram, histogram, self.width
            )
        if self.grid:
            # A token whose hessian sum is too small to split a leaf cannot split any of its descendants either.
            hessian = histogram.values.imag
            histogram = histogram.where(
                hessian >= max(settings.min_child_weight, self.grid)
            )
        leaves, columns, right_sums = _find_best_splits(
            settings, sums, histogram, self.width, self.n_bins
        )
        new_leaves = len(sums) + np.arange(len(leaves))
        sums = np.append(sums, right_sums)
        sums[leaves] -= right_sums
        splits = np.concatenate([tree.splits, np.column_stack([leaves, columns])])
        depth = tree.depth + 1
        if depth >= settings.max_depth or not len(leaves):
            newton_steps = soft_threshold(sums.real, settings.l1_penalty) / (
                sums.imag + settings.l2_penalty
            )
            return (
                _Tree(splits, (), depth, -settings.learning_rate * newton_steps),
                None,
            )
        open_leaves = (*leaves.tolist(), *new_leaves.tolist())
        if not self.grid:
            return (
                _Tree(splits, open_leaves, depth, totals=sums, summed=open_leaves),
                None,
            )
        smaller_children = np.where(
            right_sums.imag <= sums.imag[leaves], new_leaves, leaves
        )
        was_split = np.bincount(leaves, minlength=len(sums)) > 0
        parent_histogram = histogram.where(was_split.take(histogram.keys // self.width))
        return (
            _Tree(
                splits,
                open_leaves,
                depth,
                totals=sums,
                summed=tuple(smaller_children.tolist()),
            ),
            parent_histogram,
        )


def _build_tree_block(n_bins: int, block: Block) -> _TreeBlock:
    columns, (present, rows) = (
        block.rows.by_column(),
        block.rows._replace(amounts=None).compacted(),
    )
    columns = columns._replace(
        rows=columns.rows.astype(np.min_scalar_type(rows.n_rows))
    )
    rows = rows._replace(columns=rows.columns.astype(np.min_scalar_type(len(present))))
    keys = (scrambled(block.key), scrambled(present // n_bins))
    vector_ids = rows.distinct()[1].astype(np.int32)
    return _TreeBlock(
        columns,
        rows,
        block.label,
        block.fold,
        *keys,
        vector_ids,
        np.unique(vector_ids, return_index=True)[1],
    )


def _column_sums(columns: SparseColumns, grad_pairs: np.ndarray) -> np.ndarray:
    """Sum `grad_pairs` over the devices of each column in `columns.present`."""
    offsets = columns.offsets
    sums = np.zeros(len(columns.present), complex)
    tile_starts = np.searchsorted(offsets, np.arange(0, offsets[-1], TILE_CELLS))
    for start, end in pairwise(np.unique(np.append(tile_starts, len(sums))).tolist()):
        terms = grad_pairs.take(columns.rows[offsets[start] : offsets[end]])
        sums[start:end] = np.add.reduceat(terms, offsets[start:end] - offsets[start])
    return sums


def _build_histogram(
    rows: SparseRows,
    devices: np.ndarray,
    slots: np.ndarray,
    n_slots: int,
    grad_pairs: np.ndarray,
    col_mask: np.ndarray,
) -> SparseSums:
    """Sum `grad_pairs` by key slot * len(col_mask) + column, for the columns in `col_mask`. `slots` must be sorted."""
    n_columns = len(col_mask)
    starts = np.searchsorted(slots, np.arange(n_slots + 1)).tolist()
    chunks = []
    tile_slots = max(1, TILE_CELLS // max(n_columns, 1))
    sums = np.zeros(min(tile_slots, n_slots) * n_columns, complex)
    col_mask = np.tile(col_mask, min(tile_slots, n_slots))
    for first_slot in range(0, n_slots, tile_slots):
        end = starts[min(first_slot + tile_slots, n_slots)]
        for start in range(starts[first_slot], end, TILE_ROWS):
            row_slice = slice(start, min(start + TILE_ROWS, end))
            tile = rows.take(devices[row_slice])
            cells = tile.columns.astype(np.intp)
            lengths = tile.lengths
            if tile_slots > 1:
                cells += ((slots[row_slice] - first_slot) * n_columns).repeat(lengths)
            np.add.at(sums, cells, grad_pairs[row_slice].repeat(lengths))
        (nonzero_cells,) = (sums.imag > 0).nonzero()
        sampled_cells = nonzero_cells.compress(col_mask.take(nonzero_cells))
        chunks.append(
            (sampled_cells + first_slot * n_columns, sums.take(sampled_cells))
        )
        sums[nonzero_cells] = 0
    return SparseSums(*map(np.concatenate, zip(*chunks)))


def _complete_sibling_histograms(
    tree: _Tree, parents: SparseSums, summed: SparseSums, width: int
) -> SparseSums:
    """Return the histogram of all open leaves over the cells of `parents`, subtracting `summed` to get the siblings."""
    left, right = np.reshape(tree.open_leaves, (2, -1))
    n_cells = np.diff(
        np.searchsorted(parents.keys, left * width), append=len(parents.keys)
    )
    idx = np.searchsorted(summed.keys, parents.keys)
    child_sums = np.append(summed.values, 0).take(
        np.where(np.append(summed.keys, -1).take(idx) == parents.keys, idx, -1)
    )
    right_sums = np.where(
        (right == tree.summed).repeat(n_cells), child_sums, parents.values - child_sums
    )
    keys = np.concatenate(
        [parents.keys, parents.keys + ((right - left) * width).repeat(n_cells)]
    )
    return SparseSums(keys, np.concatenate([parents.values - right_sums, right_sums]))


def _make_split_bitmap_lookup(
    block: _TreeBlock, n_bins: int
) -> Callable[[int], np.ndarray]:
    """Return a cached lookup from a split column to the bitmap of devices that go to the right child."""

    @lru_cache(COLUMN_CACHE_SIZE)
    def get_bitmap(column: int) -> np.ndarray:
        bounds = np.array(
            [column, (column // n_bins + 1) * n_bins], block.columns.present.dtype
        )
        (start, end), goes_right = block.columns.starts(bounds), np.zeros(
            len(block.label), bool
        )
        goes_right.put(block.columns.rows[start:end], True)
        return np.packbits(goes_right)

    return get_bitmap


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    (nonzero_bytes,) = (bitmap != 0).nonzero()
    (set_bits,) = np.unpackbits(bitmap.take(nonzero_bytes)).view(bool).nonzero()
    return nonzero_bytes.take(set_bits >> 3) << 3 | set_bits & 7


def _decode_leaf_indices(bitmaps: list[np.ndarray], n_rows: int) -> np.ndarray:
    """Decode each device's leaf index from the leaf bitmaps, one bit at a time."""
    stacked = np.array(bitmaps)
    indices = np.zeros(n_rows, np.min_scalar_type(len(bitmaps)))
    for bit in reversed(range((len(bitmaps) - 1).bit_length())):
        indices += indices
        indices += np.unpackbits(
            np.bitwise_or.reduce(stacked[np.arange(len(bitmaps)) >> bit & 1 == 1]),
            count=n_rows,
        )
    return indices


def _rows_at_or_above_bins(
    columns: SparseColumns, thresholds: np.ndarray, n_bins: int
) -> Iterator[np.ndarray]:
    """For each bin in `thresholds`, yield the rows in that bin or a higher bin of the same feature."""
    starts = columns.starts(thresholds)
    ends = columns.starts((thresholds // n_bins + 1) * n_bins)
    return (
        columns.rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )


def _reassign_leaf(
    leaves: np.ndarray, candidates: np.ndarray, leaf: int, new_leaf: int
) -> None:
    leaves.put(candidates.compress(leaves.take(candidates) == leaf), new_leaf)


def _add_trees(added: dict[int, list[_Tree]], n_bins: int, pair: tuple) -> tuple:
    """Update the block's scores with a round's trees and drop the scores of finished trials."""
    block, (tree_keys, scores) = pair
    scores = {
        trial_id: trial_scores.values
        for trial_id, trial_scores in scores.items()
        if trial_id in added
    }
    get_bitmap = _make_split_bitmap_lookup(block, n_bins)
    root_bitmap = np.packbits(np.ones(len(block.label), bool))
    for trial_id, trial_scores in scores.items():
        for class_scores, tree in zip(trial_scores, added[trial_id]):
            leaves = _decode_leaf_indices(
                tree.leaves(get_bitmap, [root_bitmap]), len(block.label)
            )
            class_scores += tree.values.take(leaves.take(block.first_of_kind))
    return block, (
        tree_keys,
        {
            trial_id: _Scores.of(trial_scores)
            for trial_id, trial_scores in scores.items()
        },
    )


def _find_best_splits(
    settings: BoostingSettings,
    leaf_sums: np.ndarray,
    histogram: SparseSums,
    width: int,
    n_bins: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leaves with enough gain to split, the best column for each, and the right child's g + ih sum."""
    right_sums = (
        histogram.values
        if n_bins == 1
        else segmented_suffix_sums(histogram.keys // n_bins, histogram.values)
    )
    cells, right_sums = SparseSums(histogram.keys, right_sums).where(
        right_sums.imag >= settings.min_child_weight
    )
    leaf = cells // max(width, 1)
    left_sums = leaf_sums.take(leaf) - right_sums

    def leaf_score(sums: np.ndarray) -> np.ndarray:
        return np.maximum(np.abs(sums.real) - settings.l1_penalty, 0) ** 2 / (
            sums.imag + settings.l2_penalty
        )

    gain = np.round(
        leaf_score(right_sums)
        + leaf_score(left_sums)
        - leaf_score(leaf_sums).take(leaf),
        GAIN_DECIMALS,
    )
    gain[left_sums.imag < settings.min_child_weight] = 0
    best = segmented_argmax(leaf, gain)
    best = best[gain[best] > settings.min_split_gain]
    return leaf[best], cells[best] - leaf[best] * width, right_sums[best]
