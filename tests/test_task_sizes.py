import re

import pytest

from cohortcast.operators.devices import get_labelled_devices
from cohortcast.operators.joins import (
    MAX_PARTITION_BYTES_SETTING,
    TASK_INPUT_SETTING,
    join_repartitioned,
    spread,
)
from cohortcast.plans import audits, estimates, matrices, modelling, reports
from cohortcast.plans.presets import LINEAR_FOLDS
from cohortcast.sources.tables import Tables
from cohortcast.workspace import get_input_size_bytes
from tests.support import assert_rows_equal, collect_sorted_rows, session_settings

JOBS = [
    reports.category_reach_by_class,
    audits.train_test_token_coverage,
    matrices.fold_token_selection,
    estimates.approx_token_selection,
    matrices.select_top_tokens,
    matrices.selected_design_matrix,
    matrices.anova_f_scores,
]


@pytest.mark.parametrize("job", JOBS)
def test_smaller_task_input_size_adds_tasks_without_changing_results(
    spark, odd_dir, job
):
    sc = spark.sparkContext
    expected = collect_sorted_rows(job(spark, odd_dir))
    tables = Tables(spark, odd_dir)
    n_tasks = 3 * sc.defaultParallelism
    tracker = sc.statusTracker()
    bytes_per_task = (
        get_input_size_bytes(tables.events) + get_input_size_bytes(tables.app_events)
    ) // n_tasks
    sc.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        with session_settings(spark, {TASK_INPUT_SETTING: bytes_per_task}):
            assert_rows_equal(job(spark, odd_dir), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages = [
        stage
        for job_id in tracker.getJobIdsForGroup(job.__name__)
        for stage in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage)
        >= n_tasks
    )


@pytest.mark.parametrize(
    ("n_tasks", "chosen", "expected"),
    [(300, None, str(16 << 20)), (300, "64m", "64m"), (2, None, None)],
)
def test_max_partition_bytes_is_lowered_only_for_large_shuffles_when_unset(
    spark, small_dir, n_tasks, chosen, expected
):
    session = spark.newSession()
    events = Tables(session, small_dir).events
    session.conf.set(TASK_INPUT_SETTING, get_input_size_bytes(events) // n_tasks)
    if chosen:
        session.conf.set(MAX_PARTITION_BYTES_SETTING, chosen)
    spread(events, "device_id")
    assert session.conf.get(MAX_PARTITION_BYTES_SETTING, None) == expected


def test_join_with_aggregate_keeps_enough_partitions_for_input_size(
    salting_spark, small_dir
):
    tables = Tables(salting_spark, small_dir)
    events = tables.events.select("device_id", "event_id")
    labelled = get_labelled_devices(tables.train)
    with session_settings(
        salting_spark, {TASK_INPUT_SETTING: get_input_size_bytes(events) // 20}
    ):
        joined = join_repartitioned(events, labelled, "device_id", "left")
        assert joined.rdd.getNumPartitions() >= 20
        assert_rows_equal(
            joined, collect_sorted_rows(events.join(labelled, "device_id", "left"))
        )


def test_labelled_device_vocabulary_is_built_without_sorting_tokens(
    salting_spark, monkeypatch
):
    tokens = salting_spark.range(100).selectExpr(
        "string(id % 10) AS device_id", "string(id) AS feature"
    )
    labelled = salting_spark.range(3).selectExpr("string(id) AS device_id")
    monkeypatch.setattr(modelling.Vocabulary, "fit", lambda df, min_devices: df)
    (labelled_tokens,) = modelling.build_fold_vocabularies(
        tokens, labelled, LINEAR_FOLDS, [0]
    )
    assert labelled_tokens.count() == 30
    assert not re.search(
        "Sort", labelled_tokens._jdf.queryExecution().executedPlan().toString()
    )
