import csv
import gzip
import re

import pytest

from cohortcast.cohorts import CLASS_COLUMNS, CLASS_NAMES
from cohortcast.plans.blends import blend_prediction_files, write_submission_files
from cohortcast.plans.evaluation_sql import LOG_LOSS_BY_RUN
from cohortcast.sources.submissions import read_submissions, write_submission
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql

TIMESTAMP_PATTERN = r"\d{4}(-\d\d){4}"


def test_files_are_blended_by_column_name_and_written_in_id_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "device_id,F23-,M39+\n9,0.2,0.8\n10,0.5,0.5\n010,1,\n010,1,NaN\n,1,1\n"
    )
    (tmp_path / "b.csv").write_text("m_39_up,device_id,F23-,note\n0.4,9,0.6,x\n")
    blend = blend_prediction_files(
        spark, [tmp_path / "a.csv", tmp_path / "b.csv"], str(tmp_path / "out")
    )
    assert_rows_equal(
        blend.select("device_id", "n_rows", "f_0_23", "f_24_26", "m_39_up"),
        [
            ("9", 2, 0.4, None, 0.6),
            ("10", 1, 0.5, None, 0.5),
            ("010", 2, 1.0, None, None),
        ],
    )
    (output_dir,) = (tmp_path / "out").iterdir()
    assert re.fullmatch(f"submission_stacked_{TIMESTAMP_PATTERN}", output_dir.name)
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(output_dir.glob("part-*"))
    ]
    assert {tuple(part[0]) for part in parts} == {("device_id", *CLASS_NAMES)}
    assert [row[0] for part in parts for row in part[1:]] == ["010", "10", "9"]


def test_rejects_file_without_device_id_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,F23-\n9,1\n")
    with pytest.raises(ValueError, match="device_id"):
        blend_prediction_files(spark, [tmp_path / "a.csv"])


def test_each_run_is_written_as_single_gzip_file(spark, odd_dir, tmp_path):
    report = write_submission_files(
        spark, odd_dir, str(tmp_path), single_file=True, gzip=True
    )
    losses = run_sql(LOG_LOSS_BY_RUN, odd_dir).select(["run_name", "log_loss"])
    assert_rows_equal(
        report.select("run_name", "log_loss"), collect_sorted_rows(losses)
    )

    tables = make_edge_case_tables()
    test_devices = {device for (device,) in tables["gender_age_test"]} - {None}
    for run in report.collect():
        scores = [
            row[1 : 2 + len(CLASS_COLUMNS)]
            for row in tables["model_scores"]
            if row[0] == run.run_name
        ]
        expected = [row for row in scores if row[0] in test_devices]
        assert re.fullmatch(f"submission_[^/]+_{TIMESTAMP_PATTERN}", run.output_name)
        assert run.log_loss is None or f"_{run.log_loss:.6f}_" in run.output_name
        (part,) = (tmp_path / run.output_name).glob("part-*.gz")
        header, *lines = csv.reader(
            gzip.decompress(part.read_bytes()).decode().splitlines()
        )
        actual = [
            (line[0], *(float(cell) if cell else None for cell in line[1:]))
            for line in lines
        ]
        assert header == ["device_id", *CLASS_NAMES]
        assert sorted(actual, key=repr) == sorted(expected, key=repr)

        devices = {row[0] for row in expected}
        assert (run.n_rows, run.n_devices, run.n_missing) == (
            len(expected),
            len(devices),
            len(test_devices - devices),
        )
        assert run.n_incomplete == sum(None in row for row in expected)
        assert run.prob_sum == pytest.approx(
            sum(cell or 0 for row in expected for cell in row[1:])
        )


def test_existing_submission_is_not_overwritten(spark, tmp_path):
    scores = spark.range(1).selectExpr("'a' AS device_id", "0.5D AS f_0_23")
    paths = [write_submission(scores, str(tmp_path / "run")) for _ in range(2)]
    assert paths == [str(tmp_path / "run"), str(tmp_path / "run_2")]
    assert read_submissions(spark, paths).count() == 2
