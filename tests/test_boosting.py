import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from cohortcast.cohorts import N_CLASSES
from cohortcast.models import boosting
from cohortcast.models.blocks import (
    BLOCK_CELLS_SETTING,
    Block,
    cached_blocks,
    parallelize_unbatched,
)
from cohortcast.models.boosting import BoostingSettings, train_boosted
from cohortcast.models.sparse import SparseRows
from cohortcast.models.state import PartitionedState
from cohortcast.models.training import Trial, softmax
from tests.support import session_settings
from tests.toy_problem import ToyProblem

SETTINGS = BoostingSettings(
    learning_rate=0.3, max_depth=3, max_rounds=4, l1_penalty=0.5, min_split_gain=0.1
)
SUBSAMPLED_SETTINGS = replace(SETTINGS, max_rounds=10, row_share=0.7, column_share=0.7)


@pytest.fixture(scope="module")
def toy(spark):
    return ToyProblem.build(spark)


def brute_force_boosting(toy, settings):
    """Compute reference training predictions by trying every threshold of every feature on dense arrays."""
    train_mask = toy.fold != 0
    y_true = np.eye(N_CLASSES)[toy.label]
    score_history = [np.tile(toy.examples.prior_scores(0), (len(y_true), 1))]

    def sum_grad_hess(scores, label, node_mask):
        p = softmax(scores[node_mask & train_mask], axis=1)[:, label]
        grad_sum = (p - y_true[node_mask & train_mask, label]).sum()
        return (
            np.sign(grad_sum) * max(abs(grad_sum) - settings.l1_penalty, 0),
            (2 * p * (1 - p)).sum(),
        )

    def find_best_split(scores, label, node_mask):
        best_gain = settings.min_split_gain
        best_split = None
        for column in toy.bins.T:
            for threshold in range(1, column.max() + 1):
                children = [
                    node_mask & (column >= threshold),
                    node_mask & (column < threshold),
                ]
                stats = [
                    sum_grad_hess(scores, label, mask)
                    for mask in (*children, node_mask)
                ]
                right, left, parent = (
                    g * g / (h + settings.l2_penalty) for g, h in stats
                )
                if (
                    min(h for _, h in stats) >= settings.min_child_weight
                    and right + left - parent > best_gain + 1e-9
                ):
                    best_gain = right + left - parent
                    best_split = children
        return best_split

    for _ in range(settings.max_rounds):
        scores = score_history[-1].copy()
        for label in range(N_CLASSES):
            active_leaves, final_leaves = [np.ones(len(y_true), bool)], []
            for _ in range(settings.max_depth):
                splits = [
                    (leaf, find_best_split(score_history[-1], label, leaf))
                    for leaf in active_leaves
                ]
                final_leaves += [leaf for leaf, children in splits if children is None]
                active_leaves = [
                    child for _, children in splits for child in children or []
                ]
            for leaf in final_leaves + active_leaves:
                g, h = sum_grad_hess(score_history[-1], label, leaf)
                scores[leaf, label] -= (
                    settings.learning_rate * g / (h + settings.l2_penalty)
                )
        score_history.append(scores)
    return softmax(score_history[-1], axis=1)[train_mask]


@pytest.mark.parametrize("cells", [10**6, 4_000])
@pytest.mark.parametrize("n_bins", [1, 8])
def test_trees_match_brute_force_search_on_exact_gradients(spark, n_bins, cells):
    toy = ToyProblem.build(spark, n_bins)
    with session_settings(spark, {BLOCK_CELLS_SETTING: cells}):
        (fit,) = train_boosted(toy.examples, [Trial(SETTINGS, 0)], n_bins)
    assert fit.model.predict(toy.rows)[toy.fold != 0] == pytest.approx(
        brute_force_boosting(toy, SETTINGS)
    )


def test_early_stopping_keeps_trees_up_to_best_round(toy):
    settings = replace(
        SETTINGS,
        learning_rate=1.0,
        l1_penalty=0,
        min_split_gain=0,
        max_rounds=100,
        patience=3,
    )
    (fit,) = train_boosted(toy.examples, [Trial(settings, 0)])
    assert len(fit.history) == fit.best_round + 3 < 100
    assert len(fit.model.n_splits) == N_CLASSES * fit.best_round
    assert fit.valid_loss == pytest.approx(toy.loss(fit.model.predict(toy.rows)))
    assert fit.valid_loss < toy.prior_loss()


def test_model_is_independent_of_block_size_and_other_trials(spark, toy):
    (baseline,) = train_boosted(toy.examples, [Trial(SUBSAMPLED_SETTINGS, 0)])
    with session_settings(spark, {BLOCK_CELLS_SETTING: 900}):
        reseeded, batched = train_boosted(
            toy.examples,
            [
                Trial(replace(SUBSAMPLED_SETTINGS, seed=1), 0),
                Trial(SUBSAMPLED_SETTINGS, 0),
            ],
        )
    assert batched.model.predict(toy.rows) == pytest.approx(
        baseline.model.predict(toy.rows)
    )
    assert reseeded.valid_loss != pytest.approx(baseline.valid_loss)


def test_cache_eviction_does_not_change_results(spark, toy, monkeypatch):
    (baseline,) = train_boosted(toy.examples, [Trial(SUBSAMPLED_SETTINGS, 0)])
    add_up_blocks = boosting.add_up_blocks
    lineages = []

    def evict_then_aggregate(partials, *args, **kwargs):
        jsc = spark.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        lineages.append(partials.toDebugString())
        return add_up_blocks(partials, *args, **kwargs)

    monkeypatch.setattr(boosting, "CHECKPOINT_EVERY", boosting.CACHE_EVERY)
    monkeypatch.setattr(boosting, "add_up_blocks", evict_then_aggregate)
    (recovered,) = train_boosted(toy.examples, [Trial(SUBSAMPLED_SETTINGS, 0)])
    assert recovered.history == baseline.history
    assert b"ReliableCheckpointRDD" in lineages[-1]


def test_rescoring_only_affected_trees_matches_full_rescoring(spark):
    toy = ToyProblem.build(spark, 8)
    model = train_boosted(toy.examples, [Trial(replace(SETTINGS, max_depth=2), 0)], 8)[
        0
    ].model
    bins = toy.bins.copy()
    columns = toy.rows.by_column()
    bins[:, 4] = np.random.default_rng(0).permutation(bins[:, 4])
    rows, features = np.nonzero(bins)
    permuted_rows = SparseRows(
        np.searchsorted(rows, range(601)), features * 8 + bins[rows, features]
    )
    affected = model.splitting_on(4)
    delta = model.scores(
        columns.with_feature(4, bins[:, 4], 8), 600, affected
    ) - model.scores(columns, 600, affected)
    assert 0 < affected.mean() < 1
    assert softmax(model.scores(columns, 600) + delta).T == pytest.approx(
        model.predict(permuted_rows)
    )


def test_checkpoints_store_state_without_blocks(spark):
    blocks = parallelize_unbatched(
        spark.sparkContext.parallelize(["block a", "block b"], 2)
    )
    with PartitionedState(
        spark, blocks, lambda i, block: i, cache_every=1, checkpoint_every=2
    ) as state:
        for _ in range(2):
            state.advance(state.pairs.mapValues(lambda count: count + 10))
            pairs = state.pairs.collect()
        assert pairs == [("block a", 20), ("block b", 21)]
        assert state.states.isCheckpointed() and state.states.collect() == [20, 21]


def test_each_task_adds_completed_trees_once_regardless_of_depth(
    spark, toy, monkeypatch
):
    add_trees = boosting._add_trees
    share_out = boosting.share_out
    task_counts = []
    call_count = spark.sparkContext.accumulator(0)

    def add_trees_spy(*args):
        call_count.add(1)
        return add_trees(*args)

    def share_out_spy(*args):
        replicas, assignment = share_out(*args)
        task_counts.append(replicas.getNumPartitions())
        return replicas, assignment

    monkeypatch.setattr(boosting, "_add_trees", add_trees_spy)
    monkeypatch.setattr(boosting, "share_out", share_out_spy)
    with session_settings(spark, {BLOCK_CELLS_SETTING: 4_000}):
        train_boosted(toy.examples, [Trial(replace(SETTINGS, max_rounds=2), 0)])
    assert call_count.value == 2 * task_counts[0]


def test_blocks_and_state_are_cached_deserialized_with_disk_spill(spark, toy):
    with cached_blocks(toy.examples, 2) as blocks, PartitionedState(
        spark, blocks, lambda i, block: i, 1, 8
    ) as state:
        state.advance(state.pairs)
        storage_levels = [blocks.getStorageLevel(), state.states.getStorageLevel()]
    assert all(level.deserialized and level.useDisk for level in storage_levels)


def test_histogram_does_not_materialize_per_token_gradients():
    n_devices, n_tokens = 20_000, 1_000_000
    rows = SparseRows(
        np.arange(0, n_tokens + 1, 50), np.arange(n_tokens, dtype=np.int32) % 500
    )
    block = boosting._build_tree_block(
        1, Block(rows, *[np.arange(n_devices) % N_CLASSES] * 5)
    )
    boosting_round = boosting._BoostingRound([Trial(SETTINGS)], 0, 500, 1, 2)
    tracemalloc.start()
    try:
        sums = boosting_round._summer(block, (0, 0), np.full(n_devices, 2 + 1j))(
            boosting._Tree()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sums.histogram.values.tolist() == [4_000 + 2_000j] * 500
    assert peak_bytes < 4 * n_tokens


def test_non_root_levels_aggregate_only_smaller_child_of_token_split(
    spark, toy, monkeypatch
):
    add_up_blocks = boosting.add_up_blocks
    hessian_sums = []

    def add_up_blocks_spy(partials, *args, **kwargs):
        hessian_sums.append(
            sum(
                sums.totals.imag.sum()
                for key, sums in partials.collect()
                if len(key) == 2
            )
        )
        return add_up_blocks(partials, *args, **kwargs)

    monkeypatch.setattr(boosting, "add_up_blocks", add_up_blocks_spy)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with session_settings(spark, {BLOCK_CELLS_SETTING: 4_000}):
        train_boosted(toy.examples, [Trial(replace(SETTINGS, max_rounds=1), 0)])
    root_sum, *non_root_sums, _ = hessian_sums
    assert len(non_root_sums) == 2 and 0 < max(non_root_sums) <= root_sum / 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_deep_token_trees_are_bitwise_identical_across_partitionings(spark, toy):
    trial = Trial(
        replace(
            SUBSAMPLED_SETTINGS,
            max_depth=6,
            max_rounds=2,
            min_child_weight=0,
            min_split_gain=0,
        ),
        0,
    )
    (baseline,) = train_boosted(toy.examples, [trial])
    with session_settings(spark, {BLOCK_CELLS_SETTING: 4_000}):
        (partitioned,) = train_boosted(toy.examples, [trial])
    assert partitioned.model.splits.tolist() == baseline.model.splits.tolist()
    assert partitioned.model.values.tolist() == baseline.model.values.tolist()


def test_parent_histograms_survive_executor_loss(spark, toy, monkeypatch):
    trial = Trial(replace(SETTINGS, max_rounds=1), 0)
    add_up_blocks = boosting.add_up_blocks
    (baseline,) = train_boosted(toy.examples, [trial])

    def aggregate_then_simulate_executor_loss(*args, **kwargs):
        result = add_up_blocks(*args, **kwargs)
        jsc = spark.sparkContext._jsc
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
        return result

    monkeypatch.setattr(
        boosting, "add_up_blocks", aggregate_then_simulate_executor_loss
    )
    with session_settings(spark, {BLOCK_CELLS_SETTING: 4_000}):
        (recovered,) = train_boosted(toy.examples, [trial])
    assert recovered.model.values.tolist() == baseline.model.values.tolist()
