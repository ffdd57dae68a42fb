"""A random forest of fully grown trees, each trained on all training devices (Breiman 2001; Panda et al. 2009).

The top levels of each tree are grown from class histograms aggregated over all blocks. Once a node's devices fit in
one task, they are shuffled to that task, which finishes the subtree locally. Bootstrap samples and candidate features
are derived from device and node hashes, so the trees do not depend on when that switch happens or on the block count.

Thousands of deep trees are far larger than their training data. They are built in an RDD and written to a table, and
tasks stream over them per block for both training and scoring. No tree is ever collected or broadcast.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.cohorts import N_CLASSES
from cohortcast.models.binning import N_BINS
from cohortcast.models.blocks import (
    Block,
    block_cells,
    cached_blocks,
    cached_partitions,
    choose_block_count,
)
from cohortcast.models.draws import bootstrap_counts, scrambled
from cohortcast.models.examples import Examples
from cohortcast.models.sparse import SparseRows, SparseSums, find_run_starts
from cohortcast.models.training import Trial
from cohortcast.models.trees import (
    Branches,
    Grove,
    Members,
    candidate_features,
    child_keys,
    class_histogram,
    dense_bins,
    gini_splits,
)
from cohortcast.workspace import materialize, create_scratch_dir

# Number of leaf groups that one task finishes, and number of stored tree tops that it reads per batch.
LEAF_GROUPS_PER_TASK = 8
TREE_TOPS_PER_READ = 64

# Every tree shuffles its own copy of the devices, so trees are finished in waves of this many tasks per core.
WAVE_TASKS_PER_CORE = 2

_TREE_GROUP_SCHEMA = "n_trees int, grove binary"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split is the best by Gini impurity among sqrt(n_features) features.

    `pooled` selects Spark ML's forest instead, which holds all trees in one process and suits few or shallow trees.
    """

    n_trees: int
    max_depth: int
    seed: int = 0
    pooled: bool = False


@dataclass(frozen=True)
class Forest:
    """A stored table of tree groups: `grove` is a serialized group and `n_trees` counts the trees that start in it."""

    groves: DataFrame
    n_features: int

    @property
    def n_trees(self) -> int:
        return self.groves.agg(F.sum("n_trees")).first()[0] or 0

    def transform(self, vectors_df: DataFrame) -> DataFrame:
        """Add a `probs` column, smoothed by one extra vote split across the classes so that no probability is zero."""
        spark = vectors_df.sparkSession
        n_features = self.n_features
        devices_df = vectors_df.select("device_id", "feature_indices")
        n_blocks = max(
            1,
            math.ceil(
                devices_df.count()
                * (n_features + 8 * N_CLASSES)
                / (4 * block_cells(spark))
            ),
        )
        deduplicated_df = devices_df.repartition(n_blocks, "device_id").dropDuplicates(
            ["device_id"]
        )
        with cached_partitions(
            deduplicated_df, partial(_ScoringBatch.of, n_features)
        ) as batches:
            keyed_batches = batches.mapPartitionsWithIndex(
                lambda i, items: ((i, batch) for batch in items)
            ).cache()
            tree_groups = self.groves.select("grove").rdd
            votes = (
                tree_groups.cartesian(keyed_batches)
                .mapPartitions(_count_votes)
                .reduceByKey(np.add, n_blocks)
            )
            rows = (
                keyed_batches.join(votes, n_blocks)
                .values()
                .flatMap(lambda pair: pair[0].results(pair[1]))
            )
            probs_df = materialize(
                spark.createDataFrame(rows, "device_id string, probs array<double>")
            )
            keyed_batches.unpersist()
        return vectors_df.join(probs_df.hint("merge"), "device_id").select(
            *vectors_df.columns, "probs"
        )


def train_forest(examples: Examples, trial: Trial) -> Forest:
    """Train a forest on the labelled devices, excluding the trial's holdout fold."""
    spark = examples.frame.sparkSession
    training = examples.outside(trial.fold)
    settings = trial.settings
    n_features = examples.width // N_BINS
    n_rows = max(training.total("n_rows"), 1)
    tasks = _ForestTasks(
        n_features,
        settings.max_depth,
        plot_rows=block_cells(spark) // (2 * math.isqrt(n_features)),
    )
    keys = scrambled(np.arange(settings.n_trees) + (settings.seed << 32))
    trees_per_top = max(1, tasks.plot_rows * 9 // 10 // n_rows)
    initial_tops = [
        (i, _TreeTop.of(keys[i : i + trees_per_top]))
        for i in range(0, len(keys), trees_per_top)
    ]
    groups_per_top = math.ceil(n_rows / tasks.plot_rows)
    output_dir = create_scratch_dir(spark)

    with cached_blocks(training, choose_block_count(training)) as blocks:
        sc = blocks.context
        n_partitions = min(
            len(initial_tops),
            math.ceil(2 * sc.defaultParallelism / blocks.getNumPartitions()),
        )
        n_reducers = min(len(initial_tops), sc.defaultParallelism)
        tops = sc.parallelize(initial_tops, n_partitions)
        while tops.filter(lambda pair: tasks.is_open(pair[1]).any()).count():
            sums = (
                tops.cartesian(blocks)
                .flatMap(tasks.measure)
                .reduceByKey(_add_sums, n_reducers)
            )
            tops = _materialize_rdd(
                spark, tops.leftOuterJoin(sums, n_reducers).mapValues(tasks.deepen)
            ).coalesce(n_partitions)
        n_tasks = WAVE_TASKS_PER_CORE * sc.defaultParallelism
        tops_per_wave = max(1, n_tasks * LEAF_GROUPS_PER_TASK // groups_per_top)
        for start in range(0, len(initial_tops), tops_per_wave):
            top_ids = {
                top_id for top_id, _ in initial_tops[start : start + tops_per_wave]
            }
            n_groups = len(top_ids) * groups_per_top
            groups = tasks.gather(
                tops,
                top_ids,
                blocks,
                max(min(n_groups, n_tasks), n_groups // LEAF_GROUPS_PER_TASK),
            )
            spark.createDataFrame(
                groups.map(tasks.finish), _TREE_GROUP_SCHEMA
            ).write.mode("append").parquet(output_dir)
            groups.cleanShuffleDependencies(blocking=True)
    return Forest(spark.read.schema(_TREE_GROUP_SCHEMA).parquet(output_dir), n_features)


class _TreeTop(NamedTuple):
    """The top levels of a batch of trees, with each node's key, depth, weight and whether it is closed to splitting."""

    n_trees: int
    branches: Branches
    key: np.ndarray
    depth: np.ndarray
    weight: np.ndarray
    final: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> _TreeTop:
        n = len(keys)
        return cls(
            n,
            Branches.of_leaves(n),
            keys,
            np.zeros(n, int),
            np.full(n, np.inf),
            np.zeros(n, bool),
        )

    def members(self, block: Block, bins: np.ndarray) -> Members:
        weights = bootstrap_counts(self.key[: self.n_trees], block.key)
        tree, row = np.nonzero(weights)
        return Members(
            self.branches.walk(bins, tree, row),
            row,
            block.label[row],
            weights[tree, row].astype(np.int32),
        )


@dataclass(frozen=True)
class _ForestTasks:
    """Distributed training steps. A leaf group is a set of tree-top leaves with a total weight of about `plot_rows`."""

    n_features: int
    max_depth: int
    plot_rows: int

    def is_open(self, top: _TreeTop) -> np.ndarray:
        return (top.branches.child < 0) & ~top.final & (top.weight > self.plot_rows)

    def measure(self, pair: tuple[tuple[int, _TreeTop], Block]) -> Iterator[tuple]:
        (top_id, top), block = pair
        if (is_open := self.is_open(top)).any():
            bins = dense_bins(block.rows, self.n_features)
            members = top.members(block, bins)
            members = members.where(is_open[members.node])
            cells, sums = class_histogram(
                bins, members, candidate_features(top.key, self.n_features)
            )
            yield top_id, (
                members.class_counts(len(is_open)).astype(int),
                SparseSums(cells, sums.astype(int)),
            )

    def deepen(self, joined: tuple[_TreeTop, tuple | None]) -> _TreeTop:
        top, sums = joined
        is_open = self.is_open(top)
        if sums is None:
            return top._replace(final=top.final | is_open)
        counts, histogram = sums
        splits = gini_splits(
            histogram, counts, candidate_features(top.key, self.n_features)
        )
        splits = splits._make(
            values[top.depth[splits.node] < self.max_depth] for values in splits
        )
        weights = np.column_stack(
            [counts[splits.node].sum(axis=1) - splits.upper_weight, splits.upper_weight]
        ).ravel()
        return _TreeTop(
            top.n_trees,
            top.branches.grown(splits),
            np.append(top.key, child_keys(top.key[splits.node])),
            np.append(top.depth, np.repeat(top.depth[splits.node] + 1, 2)),
            np.append(top.weight, weights),
            np.append(top.final | is_open, np.zeros(len(weights), bool)),
        )

    def plots(self, top: _TreeTop) -> np.ndarray:
        weight = np.where(top.final, 0, top.weight)
        return ((np.cumsum(weight) - weight) // self.plot_rows).astype(int)

    def gather(self, tops: RDD, top_ids: set[int], blocks: RDD, n_tasks: int) -> RDD:
        """Cogroup the tree tops in `top_ids` with their training rows from all blocks, keyed by leaf group."""
        tops = tops.filter(lambda pair: pair[0] in top_ids)
        groups = tops.flatMap(
            lambda pair: [
                ((pair[0], i), pair[1]) for i in set(self.plots(pair[1]).tolist())
            ]
        )
        return groups.cogroup(tops.cartesian(blocks).flatMap(self.hand_over), n_tasks)

    def hand_over(self, pair: tuple[tuple[int, _TreeTop], Block]) -> Iterator[tuple]:
        """Yield a block's devices keyed by leaf group. Unsplittable leaves of any size emit only class weights."""
        (top_id, top), block = pair
        members = top.members(block, dense_bins(block.rows, self.n_features))
        counts = members.where(top.final[members.node]).class_counts(len(top.key))
        node, label = np.nonzero(counts)
        aggregated = Members(node, np.zeros_like(node), label, counts[node, label])
        members = Members(
            *map(
                np.concatenate, zip(members.where(~top.final[members.node]), aggregated)
            )
        )
        group_ids = self.plots(top)[members.node]
        order = np.argsort(group_ids, kind="stable")
        for indices in np.split(order, find_run_starts(group_ids[order]))[1:]:
            rows, local_rows = np.unique(members.row[indices], return_inverse=True)
            group_members = members.where(indices)._replace(row=local_rows)
            downcast = Members(
                *(
                    values.astype(np.min_scalar_type(values.max()))
                    for values in group_members
                )
            )
            yield (top_id, int(group_ids[indices[0]])), (
                block.rows.take(rows),
                downcast,
            )

    def finish(self, leaf_group: tuple) -> tuple[int, bytes]:
        """Grow all subtrees of a leaf group together, level by level."""
        (_, group_id), ((top,), chunks) = leaf_group
        bins, members = self._unpacked(chunks)
        branches = top.branches
        keys = top.key
        depths = top.depth
        all_counts = []
        while len(keys):
            counts = members.class_counts(len(keys))
            all_counts.append(counts)
            can_split = (np.count_nonzero(counts, axis=1) > 1) & (
                depths < self.max_depth
            )
            members = _filter_members(members, can_split)
            candidates = candidate_features(keys[can_split], self.n_features)
            splits = gini_splits(
                class_histogram(bins, members, candidates),
                counts[can_split],
                candidates,
            )
            members = _filter_members(
                members, np.bincount(splits.node, minlength=len(candidates)) > 0
            )
            goes_right = (
                bins[members.row, splits.feature[members.node]]
                >= splits.first_bin[members.node]
            )
            members = members._replace(node=2 * members.node + goes_right)
            parents = np.flatnonzero(can_split)[splits.node]
            branches = branches.grown(
                splits._replace(node=parents + len(branches.child) - len(keys))
            )
            keys = child_keys(keys[parents])
            depths = np.repeat(depths[parents] + 1, 2)
        tree_group = Grove.of(top.n_trees, branches, np.concatenate(all_counts))
        return top.n_trees * (group_id == 0), tree_group.to_bytes()

    def _unpacked(
        self, chunks: Iterable[tuple[SparseRows, Members]]
    ) -> tuple[np.ndarray, Members]:
        bins = [np.zeros((0, self.n_features), np.uint8)]
        members = [np.zeros((4, 0), int)]
        n_rows = 0
        for rows, chunk_members in chunks:
            bins.append(dense_bins(rows, self.n_features))
            members.append(
                np.array(
                    chunk_members._replace(row=chunk_members.row.astype(int) + n_rows),
                    int,
                )
            )
            n_rows += rows.n_rows
        node, row, label, weight = np.hstack(members)
        return np.vstack(bins), Members(node, row, label, weight.astype(np.int32))


def _filter_members(members: Members, node_mask: np.ndarray) -> Members:
    """Keep the members of the nodes in `node_mask` and reindex those nodes from zero."""
    members = members.where(np.flatnonzero(node_mask[members.node]))
    return members._replace(node=(np.cumsum(node_mask) - 1)[members.node])


def _add_sums(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1].plus(right[1])


def _materialize_rdd(spark: SparkSession, rdd: RDD) -> RDD:
    path = f"{create_scratch_dir(spark)}/crowns"
    rdd.saveAsPickleFile(path, TREE_TOPS_PER_READ)
    return rdd.context.pickleFile(path)


class _ScoringBatch(NamedTuple):
    """Devices to score. `bins` is deduplicated, since devices without events differ only by handset."""

    device_ids: list[str]
    bins: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, n_features: int, devices: pa.RecordBatch) -> _ScoringBatch:
        bins = dense_bins(SparseRows.from_arrow(devices["feature_indices"]), n_features)
        _, unique_indices, rows = np.unique(
            bins.view(f"V{n_features}").ravel(), return_index=True, return_inverse=True
        )
        return cls(devices["device_id"].to_pylist(), bins[unique_indices], rows)

    def results(self, votes: np.ndarray) -> Iterator[tuple[str, list[float]]]:
        votes = votes + 1 / N_CLASSES
        return zip(
            self.device_ids,
            (votes / votes.sum(axis=1, keepdims=True))[self.rows].tolist(),
        )


def _count_votes(pairs: Iterable[tuple]) -> Iterable[tuple[int, np.ndarray]]:
    votes = defaultdict(float)
    for group_row, (batch_id, batch) in pairs:
        votes[batch_id] += Grove.from_bytes(group_row.grove).votes(batch.bins)
    return votes.items()
