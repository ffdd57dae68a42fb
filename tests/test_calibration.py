import numpy as np
import pytest

from cohortcast.cohorts import CLASS_COLUMNS, CLASS_NAMES
from cohortcast.plans.calibration import calibrate_run_scores
from cohortcast.plans.devices_sql import LABELLED_DEVICES
from cohortcast.sources.submissions import read_submissions
from tests.support import assert_rows_equal, run_sql, write_tables


def apply_power_calibration(scores, power):
    values = np.clip(scores[list(CLASS_COLUMNS)].to_numpy(), 1e-15, 1 - 1e-15) ** power
    return values / values.sum(axis=1, keepdims=True)


def loss(scores, power):
    return -np.log(
        apply_power_calibration(scores, power)[
            np.arange(len(scores)), scores.grp.map(CLASS_NAMES.index)
        ]
    ).mean()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fitted_power_is_no_worse_than_grid_search(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    scores = run_sql(
        f"FROM model_scores LEFT JOIN ({LABELLED_DEVICES}) USING (device_id)", data_dir
    ).to_pandas()
    report = calibrate_run_scores(spark, data_dir, str(tmp_path)).collect()
    assert sorted(run.run_name for run in report) == sorted(set(scores.run_name))
    for run in report:
        valid = scores[scores.run_name == run.run_name].dropna(
            subset=["device_id", *CLASS_COLUMNS]
        )
        labelled = valid.dropna(subset="grp")
        assert (run.n_fitted, run.n_written) == (len(labelled), len(valid))
        expected_confidence = (
            apply_power_calibration(valid, run.power).max(axis=1).mean()
            if len(valid)
            else None
        )
        assert run.mean_confidence == pytest.approx(expected_confidence)
        if labelled.empty:
            assert (run.power, run.loss_before, run.loss_after) == (1, None, None)
        else:
            assert (run.loss_before, run.loss_after) == pytest.approx(
                (loss(labelled, 1), loss(labelled, run.power))
            )
            assert (
                run.loss_after
                <= min(loss(labelled, power) for power in np.geomspace(0.1, 10, 400))
                + 1e-7
            )
    submissions = read_submissions(
        spark, list(tmp_path.glob("submission_*"))
    ).toPandas()
    assert len(submissions) == sum(run.n_written for run in report)
    assert np.allclose(submissions[list(CLASS_COLUMNS)].sum(axis=1), 1)


def test_fitted_power_stays_within_bounds(spark, tmp_path):
    scores = [
        ("timid", "a", 0.12, *[0.08] * 11, None, None),
        ("wrong", "a", 0.0, 1.0, *[0.0] * 10, None, None),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        model_scores=scores,
        gender_age_train=[(1, "a", "F", 20, "F23-")],
    )
    assert_rows_equal(
        calibrate_run_scores(spark, data_dir).select("run_name", "power"),
        [("timid", 10.0), ("wrong", 0.1)],
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert calibrate_run_scores(spark, empty_dir).count() == 0
