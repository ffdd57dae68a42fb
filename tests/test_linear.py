import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from cohortcast.cohorts import N_CLASSES
from cohortcast.models import blocks, linear
from cohortcast.models.blocks import BLOCK_CELLS_SETTING, Block
from cohortcast.models.delivery import BROADCAST_BYTES_SETTING
from cohortcast.models.linear import LinearSettings, train_linear
from cohortcast.models.sparse import RowGroups, SparseRows
from cohortcast.models.training import Trial, softmax
from cohortcast.plans.devices_sql import LABELLED_DEVICES
from cohortcast.plans.features_sql import PHONE_TOKENS
from cohortcast.plans.handset_models import INTERCEPT, l1_softmax_weights
from tests.support import run_sql, session_settings
from tests.toy_problem import ToyProblem

SETTINGS = LinearSettings(learning_rate=0.3, l1_penalty=2, max_rounds=8)


@pytest.fixture(scope="module")
def toy(spark):
    return ToyProblem.build(spark)


def test_weights_converge_to_regularized_optimum(toy):
    (fit,) = train_linear(
        toy.examples, [Trial(replace(SETTINGS, learning_rate=1.0, max_rounds=250))]
    )
    inputs = np.column_stack([np.ones(len(toy.label)), toy.bins])
    targets = np.eye(N_CLASSES)[toy.label]

    def objective(weights):
        loss = -np.log(
            (softmax(inputs @ weights.T, axis=1) * targets).sum(axis=1)
        ).sum()
        return loss + SETTINGS.l1_penalty * np.abs(weights[:, 1:]).sum()

    optimum = np.zeros_like(fit.model.weights)
    for _ in range(8_000):
        optimum -= 0.002 * (softmax(inputs @ optimum.T, axis=1) - targets).T @ inputs
        optimum[:, 1:] -= np.clip(optimum[:, 1:], -0.004, 0.004)
    assert objective(fit.model.weights) == pytest.approx(objective(optimum), rel=0.01)
    assert fit.model.predict(toy.rows) == pytest.approx(
        softmax(inputs @ fit.model.weights.T, axis=1)
    )


def test_model_is_independent_of_block_size_broadcasting_and_other_trials(spark, toy):
    (single_fit,) = train_linear(toy.examples, [Trial(SETTINGS, 0)])
    with session_settings(
        spark, {BLOCK_CELLS_SETTING: 900, BROADCAST_BYTES_SETTING: 0}
    ):
        _, batched_fit = train_linear(
            toy.examples,
            [Trial(replace(SETTINGS, max_rounds=2), 1), Trial(SETTINGS, 0)],
        )
    assert batched_fit.model.weights == pytest.approx(single_fit.model.weights)
    assert single_fit.valid_loss == pytest.approx(
        toy.loss(single_fit.model.predict(toy.rows))
    )
    assert single_fit.valid_loss < toy.prior_loss()


def test_training_does_not_overshoot_with_hundreds_of_tokens_per_device(spark):
    wide = ToyProblem.build(spark, n_devices=200, n_features=800)
    (fit,) = train_linear(
        wide.examples, [Trial(replace(SETTINGS, learning_rate=0.5, l1_penalty=0))]
    )
    assert (np.diff([entry.train_loss for entry in fit.history]) < 0).all()


def test_first_step_scales_with_learning_rate_and_objective_never_increases_on_wide_data(
    spark, monkeypatch
):
    wide = ToyProblem.build(spark, n_devices=200, n_features=800)
    trials = [
        Trial(replace(SETTINGS, learning_rate=rate, max_rounds=1))
        for rate in (0.005, 0.01, 0.02)
    ]
    steps = [
        np.abs(fit.model.token_rows).sum()
        for fit in train_linear(wide.examples, trials)
    ]
    assert (
        steps == pytest.approx([steps[0], 2 * steps[0], 4 * steps[0]]) and steps[0] > 0
    )

    absorb = linear._TrialProgress.absorb
    objectives = []

    def spy_absorb(progress, *sums):
        absorb(progress, *sums)
        objectives.append(progress.objective)

    monkeypatch.setattr(linear._TrialProgress, "absorb", spy_absorb)
    (fit,) = train_linear(wide.examples, [Trial(replace(SETTINGS, learning_rate=1.0))])
    assert (np.diff(objectives) <= 0).all() and len(set(objectives)) == 1 + len(
        fit.history
    ) < len(objectives)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_handset_objective_converges_to_reference_minimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = l1_softmax_weights(spark, data_dir).toPandas()
    weights = result.pivot(index="feature", columns="grp", values="weight")
    tokens_query = f"FROM ({LABELLED_DEVICES}) JOIN ({PHONE_TOKENS}) USING (device_id) WHERE family <> 'concated'"
    tokens = run_sql(tokens_query, data_dir).to_pandas().assign(one=1.0)
    inputs, targets = (
        tokens.pivot_table("one", "device_id", name, fill_value=0.0)
        for name in ("feature", "grp")
    )
    assert list(weights.index) == [INTERCEPT, *inputs.columns]
    inputs, targets = (
        np.column_stack([np.ones(len(inputs)), inputs]),
        targets.to_numpy(),
    )

    def objective(coefs):
        return (
            -np.log((softmax(inputs @ coefs, axis=1) * targets).sum(axis=1)).sum()
            + np.abs(coefs[1:]).sum()
        )

    # Accelerated proximal gradient descent from zero, with a safe step size for each feature.
    step = 1 / (1.5 * inputs.sum(axis=0))[:, None]
    optimum = lookahead = np.zeros(weights.shape)
    for i in range(1_500):
        updated = lookahead - step * (
            inputs.T @ (softmax(inputs @ lookahead, axis=1) - targets)
        )
        updated[1:] -= np.clip(updated[1:], -step[1:], step[1:])
        optimum, lookahead = updated, updated + i / (i + 3) * (updated - optimum)
    assert result["objective"].to_numpy() == pytest.approx(
        objective(weights.to_numpy())
    )
    assert result["objective"][0] == pytest.approx(objective(optimum), rel=0.001)


def test_row_group_sums_are_correct_for_any_group_size():
    rng = np.random.default_rng(0)
    lengths = [0, 1, 5_000, 0, *range(70), *[3] * 2_000]
    offsets = np.cumsum([0, *lengths])
    table = rng.normal(size=(256, 3))
    rows = rng.integers(len(table), size=offsets[-1])
    expected = [table[indices].sum(axis=0) for indices in np.split(rows, offsets[1:-1])]
    assert RowGroups.of(offsets, rows, len(table)).sums(table) == pytest.approx(
        np.array(expected)
    )


def test_partial_sum_count_does_not_exceed_core_count(spark, toy, monkeypatch):
    add_up_blocks = linear.add_up_blocks
    n_cores = spark.sparkContext.defaultParallelism
    partial_counts = []

    def spy_add_up_blocks(partials, *args, **kwargs):
        partial_counts.append(partials.count())
        return add_up_blocks(partials, *args, **kwargs)

    monkeypatch.setattr(linear, "add_up_blocks", spy_add_up_blocks)
    with session_settings(spark, {BLOCK_CELLS_SETTING: 5_000 // n_cores}):
        train_linear(toy.examples, [Trial(replace(SETTINGS, max_rounds=1), 0)])
    assert 0 < max(partial_counts) <= n_cores


def test_large_sums_are_collected_as_about_one_value_per_weight(spark, monkeypatch):
    wide = ToyProblem.build(spark, n_devices=200, n_features=800)
    absorb = linear._TrialProgress.absorb
    sizes = []
    trial = Trial(replace(SETTINGS, learning_rate=0.002, max_rounds=3), 0)
    (expected,) = train_linear(wide.examples, [trial])

    def spy_absorb(progress, *sums):
        sizes.append(len(pickle.dumps(sums)))
        absorb(progress, *sums)

    monkeypatch.setattr(linear, "SMALL_SUMS_BYTES", 0)
    monkeypatch.setattr(linear._TrialProgress, "absorb", spy_absorb)
    with session_settings(spark, {BLOCK_CELLS_SETTING: 30_000}):
        (fit,) = train_linear(wide.examples, [trial])
    assert fit.model.weights == pytest.approx(expected.model.weights)
    assert max(sizes) < 1.2 * fit.model.weights.nbytes


def test_training_pass_does_not_materialize_probabilities_for_whole_block():
    n_devices = 280_000
    rows = SparseRows(
        np.arange(n_devices + 1) * 2, np.arange(2 * n_devices, dtype=np.int32) % 600
    )
    block = linear._build_linear_block(
        Block(rows, *[np.arange(n_devices) % N_CLASSES] * 5)
    )
    tracemalloc.start()
    try:
        list(
            linear._measure(
                (([0], block), np.zeros((601, 1, N_CLASSES)), [(0, Trial(SETTINGS, 0))])
            )
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < n_devices * N_CLASSES * 8


def test_large_weights_are_collected_once_and_survive_cache_eviction(
    spark, monkeypatch
):
    wide = ToyProblem.build(spark, n_devices=200, n_features=800)
    collect = RDD.collect
    sizes = []
    trials = [
        Trial(replace(SETTINGS, learning_rate=1.0, patience=1), 0),
        Trial(replace(SETTINGS, max_rounds=3)),
    ]
    expected = train_linear(wide.examples, trials)

    def evict_caches_and_collect(rdd):
        context = spark.sparkContext._jsc
        for rdd_id in context.getPersistentRDDs():
            context.sc().env().blockManager().master().removeRdd(rdd_id, True)
        sizes.append(len(pickle.dumps(collected := collect(rdd))))
        return collected

    monkeypatch.setattr(linear, "SMALL_SUMS_BYTES", 0)
    monkeypatch.setattr(linear, "CHECKPOINT_EVERY", 3, raising=False)
    monkeypatch.setattr(RDD, "collect", evict_caches_and_collect)
    with session_settings(spark, {BLOCK_CELLS_SETTING: 10_000}):
        fits = train_linear(wide.examples, trials)
    for fit, baseline in zip(fits, expected, strict=True):
        assert fit.model.weights == pytest.approx(baseline.model.weights) and len(
            fit.history
        ) == len(baseline.history)
    assert fits[0].valid_loss == pytest.approx(
        wide.loss(fits[0].model.predict(wide.rows))
    )
    assert sum(sizes) < 1.2 * sum(fit.model.weights.nbytes for fit in fits)


def test_packed_blocks_drop_device_ids_and_downcast_amounts(toy, monkeypatch):
    with_amounts = toy.examples.frame.selectExpr(
        "*", "transform(feature_indices, index -> 1L) AS amounts"
    )
    monkeypatch.setattr(blocks, "cached_partitions", lambda df, pack: dict(df.dtypes))
    dtypes = blocks.cached_blocks(replace(toy.examples, frame=with_amounts), 2)
    assert "device_id" not in dtypes and dtypes["amounts"] == "array<float>"


def test_common_tokens_are_bit_packed_without_changing_sums():
    rng = np.random.default_rng(0)
    dense = rng.random((5_000, 200)) < np.tile([0.6, 0.01], 100)
    devices, tokens = np.nonzero(dense)
    rows = SparseRows(np.searchsorted(devices, range(5_001)), tokens)
    label = np.arange(5_000) % N_CLASSES
    block = linear._build_linear_block(Block(rows, *[label] * 5))
    weights = rng.normal(0, 0.1, (201, N_CLASSES))
    inputs = np.column_stack([np.ones(len(dense)), dense])[label != 0]
    probs = softmax(inputs @ weights, axis=1)
    expected = inputs.T @ np.hstack(
        [probs - np.eye(N_CLASSES)[label[label != 0]], 2 * probs * (1 - probs)]
    )
    assert linear._compute_block_sums(block, Trial(SETTINGS, 0), weights)[
        1
    ].values == pytest.approx(expected)
    assert len(pickle.dumps(block)) < len(tokens)
