import pickle
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext

from cohortcast.cohorts import N_CLASSES
from cohortcast.models import network
from cohortcast.models.blocks import Block
from cohortcast.models.layers import (
    TOKEN_WEIGHTS,
    Inputs,
    Targets,
    forward,
    compute_gradients,
    init_weights,
    task_loss_sums,
)
from cohortcast.models.network import NetworkSettings, nadam_step, train_network
from cohortcast.models.sparse import SparseRows
from cohortcast.models.training import Trial, best_round
from cohortcast.operators.selection import NO_FOLD
from cohortcast.plans.modelling import build_fold_vocabularies, train_token_models
from cohortcast.plans.presets import NETWORK_PHONE
from tests.toy_problem import ToyProblem

SETTINGS = NetworkSettings(
    (24, 16),
    dropout_percent=10,
    learning_rate=0.01,
    batch_size=8,
    max_epochs=3,
    patience=None,
)


@pytest.fixture(scope="module")
def toy(spark):
    return ToyProblem.build(spark)


@pytest.mark.parametrize("hidden", [[5], [5, 4]])
def test_gradients_match_finite_differences(hidden):
    rng = np.random.default_rng(0)
    loss_weights = (1.0, 0.5, 0.25)
    initial_weights = init_weights(
        [7, *hidden], np.zeros(N_CLASSES), [0.0, 3.0], seed=0
    )
    weights = {
        name: values + rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    inputs = Inputs(np.array([0, 2, 3, 6]), rng.normal(size=(6, 4)))
    gender = np.array([0, 1, np.nan, 1, 0, 1])
    log_age = np.array([np.nan, *[3.2] * 5])
    targets = Targets(rng.integers(N_CLASSES, size=6), gender, log_age)

    def run_forward():
        return forward(weights, inputs, 0.3, np.random.default_rng(1))

    def loss():
        sums = task_loss_sums(run_forward(), targets)
        return np.dot(sums[:, 0] / sums[:, 1], loss_weights)

    analytic = compute_gradients(weights, run_forward(), targets, loss_weights)
    for name, values in weights.items():
        numeric = np.zeros(values.shape)
        for index in np.ndindex(values.shape):
            for shift, sign in ((1e-6, 1), (-2e-6, -1)):
                values[index] += shift
                numeric[index] += sign * loss() / 2e-6
            values[index] += 1e-6
        assert analytic[name] == pytest.approx(
            numeric[inputs.columns] if name == TOKEN_WEIGHTS else numeric, abs=1e-6
        ), name


def test_nadam_converges_on_quadratic():
    state = np.zeros((3, 2))
    optimum = np.array([3.0, -0.5])
    for step in range(1, 500):
        nadam_step(state, (state[0] - optimum) * [100, 0.01], step, 0.05)
    assert state[0] == pytest.approx(optimum, abs=1e-3)


def test_multi_block_training_converges_as_fast_as_single_block(spark):
    toy = ToyProblem.build(spark, n_devices=8_000)
    settings = replace(SETTINGS, learning_rate=0.0003, batch_size=64, max_epochs=20)
    baseline, *fits = (
        train_network(toy.examples, Trial(replace(settings, blocks=blocks), 0))
        for blocks in (1, 4, 16)
    )
    assert baseline.valid_loss == pytest.approx(
        toy.loss(baseline.model.predict(toy.rows))
    )
    assert baseline.valid_loss < toy.prior_loss() - 0.3
    assert [fit.valid_loss for fit in fits] == pytest.approx(
        [baseline.valid_loss] * 2, abs=0.05
    )
    # Plain averaging over 4 and 16 blocks would give only 1/4 and 1/16 of the early loss reduction.
    early_gains = [
        fit.start_loss - fit.history[3].valid_loss for fit in (baseline, *fits)
    ]
    assert min(early_gains) > 0.8 * early_gains[0]


def test_result_is_independent_of_parallelism_and_cache_eviction(
    spark, toy, monkeypatch
):
    trial = Trial(replace(SETTINGS, max_epochs=4), 0)
    baseline = train_network(toy.examples, trial)
    add_up_blocks = network.add_up_blocks

    def evict_caches_and_aggregate(*args):
        context = spark.sparkContext._jsc
        for rdd_id in context.getPersistentRDDs():
            context.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return add_up_blocks(*args)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(network, "CHECKPOINT_EVERY", 2)
    monkeypatch.setattr(network, "add_up_blocks", evict_caches_and_aggregate)
    assert train_network(toy.examples, trial).history == baseline.history
    assert baseline.valid_loss < toy.prior_loss() - 0.3


def test_input_amounts_are_not_scaled():
    rows = SparseRows(np.array([0, 2]), np.array([3, 8]), np.array([1.0, 250.0]))
    assert Inputs.of(rows, np.float32).values.tolist() == [[1, 250]]


def test_resuming_with_zero_learning_rate_preserves_loss(toy):
    initial_fit = train_network(toy.examples, Trial(SETTINGS, 0))
    zero_lr_settings = replace(SETTINGS, learning_rate=0.0, max_epochs=1)
    resumed = train_network(
        toy.examples, Trial(zero_lr_settings, 0), resume_from=initial_fit.model
    )
    assert resumed.start_loss == pytest.approx(initial_fit.valid_loss, abs=1e-12)
    assert resumed.valid_loss == pytest.approx(initial_fit.valid_loss, abs=1e-5)


def test_early_stopping_uses_total_loss_but_keeps_model_with_best_class_loss(toy):
    saved = []
    settings = replace(
        SETTINGS,
        learning_rate=0.03,
        max_epochs=60,
        patience=3,
        loss_weights=(1.0, 5.0, 5.0),
    )
    fit = train_network(toy.examples, Trial(settings, 0), on_improved=saved.append)
    class_losses = [entry.valid_loss for entry in fit.history]
    assert (
        len(fit.history)
        == best_round([entry.total_loss for entry in fit.history]) + 3
        < 60
    )
    assert (
        len(saved) == len(set(np.minimum.accumulate(class_losses)))
        and saved[-1] is fit.model
    )
    assert toy.loss(fit.model.predict(toy.rows)) == pytest.approx(min(class_losses))


@pytest.mark.parametrize(("fold", "patience"), [(0, None), (0, 2), (NO_FOLD, 2)])
def test_single_block_fit_is_independent_of_epochs_per_pass(
    toy, monkeypatch, fold, patience
):
    settings = replace(
        SETTINGS,
        learning_rate=0.1,
        batch_size=100,
        max_epochs=20,
        patience=patience,
        blocks=1,
    )
    trial = Trial(settings, fold)
    fused = train_network(toy.examples, trial)
    monkeypatch.setattr(network, "LONE_EPOCHS", 1)
    unfused = train_network(toy.examples, trial)
    # Accumulating updates before applying them rounds differently in single precision.
    assert np.array(fused.history, float) == pytest.approx(
        np.array(unfused.history, float), abs=1e-5, nan_ok=True
    )
    assert fused.model.predict(toy.rows) == pytest.approx(
        unfused.model.predict(toy.rows), abs=1e-5
    )


def test_empty_training_set_leaves_weights_unchanged(toy):
    only_held_out = toy.examples.outside(1).outside(2).outside(3)
    fit = train_network(
        only_held_out, Trial(replace(SETTINGS, max_epochs=9, patience=2), 0)
    )
    assert [(entry.train_loss, entry.valid_loss) for entry in fit.history] == [
        (None, fit.valid_loss)
    ] * 3


def test_large_weight_broadcasts_are_released(toy, monkeypatch):
    trial = Trial(replace(SETTINGS, max_epochs=4), 0)
    with_own_rows = network.with_own_rows
    active = []
    counts = []
    expected = train_network(toy.examples, trial).history

    def track_broadcasts(*args):
        result, release = with_own_rows(*args)
        active.append(release)
        counts.append(len(active))
        return result, lambda: (active.remove(release), release())

    monkeypatch.setattr(network, "MAX_REPLAY_BYTES", 1)
    monkeypatch.setattr(network, "with_own_rows", track_broadcasts)
    assert train_network(toy.examples, trial).history == expected
    assert max(counts) <= 3 and not active


def test_sweep_can_keep_loss_history_without_weights(toy):
    cases = [(toy.examples, Trial(replace(SETTINGS, max_epochs=1), 0))]
    (full_fit,), (history_only,) = train_token_models(cases), train_token_models(
        cases, keep_networks=False
    )
    assert (
        history_only.history == full_fit.history
        and history_only.model is None
        and full_fit.model is not None
    )


def test_predict_deduplicates_rows_with_equal_tokens_and_amounts(monkeypatch):
    weights = init_weights([9, 5, 4], np.zeros(N_CLASSES), [0.0, 3.0], seed=0)
    batch_sizes = []
    unique_rows = SparseRows(
        np.array([0, 2, 2, 4, 5]),
        np.array([3, 8, 3, 8, 3]),
        np.array([1.0, 1.0, 1.0, 2.0, 1.0]),
    )
    rows = unique_rows.take(np.arange(1_000) % 4)

    def spy_forward(*args):
        result = forward(*args)
        batch_sizes.append(len(result.probs))
        return result

    monkeypatch.setattr(network, "forward", spy_forward)
    expected = forward(weights, Inputs.of(rows, np.float64)).probs
    assert network.NetworkModel(weights).predict(rows) == pytest.approx(
        expected, abs=1e-12
    )
    assert batch_sizes == [4]


def test_batch_with_few_tokens_per_device_uses_sparse_multiplication():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 5, (300, 400)) * (rng.random((300, 400)) < 0.005)
    devices, tokens = np.nonzero(dense)
    inputs = Inputs.of(
        SparseRows(
            np.searchsorted(devices, range(301)), tokens, dense[devices, tokens]
        ),
        np.float64,
    )
    matrix = rng.normal(size=(400, 6))
    error = rng.normal(size=(300, 6))
    assert not isinstance(inputs, Inputs)
    assert inputs.times(matrix[inputs.columns]) == pytest.approx(dense @ matrix)
    assert inputs.transposed_times(error) == pytest.approx(
        (dense.T @ error)[inputs.columns]
    )


def test_binary_token_block_is_built_and_stored_in_few_bytes_per_token():
    n_tokens = 500_000
    columns = np.arange(n_tokens, dtype=np.int32) % 2_000 * 3
    rows = SparseRows(
        np.arange(0, n_tokens + 1, 500), columns, np.ones(n_tokens, np.float32)
    )
    tracemalloc.start()
    try:
        block = network._build_token_block(
            Block(rows, *[np.zeros(rows.n_rows, int)] * 5)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (block.tokens[block.devices.rows.columns] == columns).all()
    assert peak < 10 * n_tokens and len(pickle.dumps(block)) < 3 * n_tokens


def test_predict_uses_dense_multiplication_only_for_common_tokens(monkeypatch):
    rng, dense_widths = np.random.default_rng(0), []
    dense = rng.integers(1, 5, (256, 500)) * (
        rng.random((256, 500)) < np.tile([0.8, *[0.003] * 9], 50)
    )
    devices, tokens = np.nonzero(dense)
    rows = SparseRows(
        np.searchsorted(devices, range(257)), tokens, dense[devices, tokens]
    )
    weights = init_weights([500, 5, 4], np.zeros(N_CLASSES), [0.0, 3.0], seed=0)

    def spy_forward(weights, inputs):
        dense_widths.append(inputs.values.shape[1])
        return forward(weights, inputs)

    monkeypatch.setattr(network, "forward", spy_forward)
    expected = forward(weights, Inputs(np.arange(500), dense.astype(float))).probs
    assert network.NetworkModel(weights).predict(rows) == pytest.approx(
        expected, abs=1e-12
    )
    assert dense_widths == [50]


def test_gradient_of_single_device_tokens_skips_matrix_multiplication():
    rng, row_counts = np.random.default_rng(0), []

    class MatmulSpy(np.ndarray):
        def __rmatmul__(self, left):
            row_counts.append(len(left))
            return left @ np.asarray(self)

    values = np.hstack([np.eye(20), rng.integers(1, 4, (20, 3)), 7 * np.eye(20)[::-1]])
    error = rng.normal(size=(20, 6))
    gradient = Inputs(np.arange(43), values).transposed_times(error.view(MatmulSpy))
    assert np.asarray(gradient) == pytest.approx(values.T @ error)
    assert row_counts == [3]


def test_nadam_step_allocates_at_most_two_temporary_arrays():
    state = np.zeros((3, 40, 512), np.float32)
    gradient = np.ones((40, 512), np.float32)
    tracemalloc.start()
    try:
        nadam_step(state, gradient, 1, 0.1)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert state[:, 0, 0] == pytest.approx([-0.1 * (1 + 0.09 / 0.19), 0.1, 0.001])
    assert peak < 2.5 * gradient.nbytes


def test_rare_token_gradient_is_computed_without_extra_copies():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 0, 2, *[1] * 600, 30, 0])
    error = rng.random((128, 512), np.float32)
    devices = rng.integers(128, size=offsets[-1])
    tracemalloc.start()
    try:
        gradient = SparseRows(offsets, devices).times(error)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        gradient
        == [
            sum(error[idx], np.zeros(512, np.float32))
            for idx in np.split(devices, offsets[1:-1])
        ]
    ).all()
    assert peak < 1.5 * gradient.nbytes
