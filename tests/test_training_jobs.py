"""End-to-end tests for the training jobs. Presets are scaled down only to keep the suite fast."""

import numpy as np
import pandas as pd
import pytest

from cohortcast.cohorts import CLASS_NAMES
from cohortcast.plans import handset_models, presets
from cohortcast.plans.devices_sql import MODELLED_DEVICES
from cohortcast.plans.evaluation_sql import CROSS_VALIDATED_PRIOR
from cohortcast.plans.features_sql import TOKEN_FEATURES
from cohortcast.plans.matrices import fold_token_selection
from cohortcast.sources.submissions import read_submissions
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

SMALL_NETWORK_SETTINGS = {
    "hidden_units": (32, 32),
    "max_epochs": 3,
    "learning_rate": 0.004,
    "batch_size": 64,
}
FOREST = presets.FOREST_DENSE.with_settings(n_trees=200)
BOOSTED = presets.BOOSTED_DENSE.with_settings(max_rounds=4)
LINEAR = presets.LINEAR_TOKENS.with_settings(max_rounds=10)
NETWORK = presets.NETWORK_LABELS_HOURS.with_settings(**SMALL_NETWORK_SETTINGS)
PHONE_NETWORK = presets.NETWORK_PHONE.with_settings(**SMALL_NETWORK_SETTINGS)


def log_loss(predictions: pd.DataFrame) -> float:
    return np.mean(
        [
            -np.log(probs[CLASS_NAMES.index(grp)])
            for grp, probs in zip(predictions.grp, predictions.probs)
        ]
    )


def assert_valid_probabilities(column: pd.Series) -> None:
    probs = np.stack(column)
    assert (
        probs.shape[1] == len(CLASS_NAMES)
        and (probs >= 0).all()
        and np.allclose(probs.sum(axis=1), 1, atol=1e-9)
    )


def assert_valid_training_result(
    spark, result_df, data_dir, output_dir
) -> pd.DataFrame:
    """Assert that each device is scored once, the loss matches the holdout set, and the submission matches the test rows."""
    assert_rows_equal(
        result_df.select("device_id", "split", "grp"),
        collect_sorted_rows(run_sql(MODELLED_DEVICES, data_dir)),
    )
    predictions = result_df.toPandas()
    assert_valid_probabilities(predictions.probs)
    assert predictions.valid_loss.to_numpy() == pytest.approx(
        log_loss(predictions[predictions.held_out])
    )
    (submission_path,) = output_dir.glob(
        f"submission_*_{predictions.valid_loss[0]:.6f}_*"
    )
    test_rows = predictions[predictions.split == "test"]
    expected = [
        (device_id, *map(float, probs))
        for device_id, probs in zip(test_rows.device_id, test_rows.probs)
    ]
    assert_rows_equal(
        read_submissions(spark, [submission_path]).drop("file_no"), expected
    )
    return predictions


def assert_beats_prior_baseline(predictions: pd.DataFrame) -> None:
    priors = predictions.grp[~predictions.held_out].value_counts(normalize=True)
    assert (
        log_loss(predictions[predictions.held_out])
        < -np.log(predictions.grp[predictions.held_out].map(priors)).mean()
    )


def prior_loss(data_dir) -> float:
    return run_sql(CROSS_VALIDATED_PRIOR, data_dir)["mean_loss"][0].as_py()


def test_loaded_network_matches_trained_network_predictions(spark, odd_dir):
    predictions = handset_models.saved_model_scoring(
        spark, odd_dir, preset=PHONE_NETWORK
    ).toPandas()
    assert sorted(predictions.device_id) == sorted(
        {row[1] for row in make_edge_case_tables()["phone_brand_device_model"]} - {None}
    )
    assert predictions.n_known.max() == 3 > predictions.n_known.min()
    assert_valid_probabilities(predictions.probs)
    assert np.allclose(
        np.stack(predictions.probs), np.stack(predictions.trained_probs), atol=1e-12
    )
