"""Jobs that write submissions, blend prediction runs and fit blend weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_COLUMNS
from cohortcast.functions.arrays import array_sum
from cohortcast.functions.losses import class_probabilities
from cohortcast.functions.nulls import all_not_null
from cohortcast.operators.blending import (
    compute_leave_one_out_losses,
    blend_by_mean,
    fit_mixture_weights,
)
from cohortcast.operators.devices import get_distinct_devices, get_labelled_devices
from cohortcast.operators.joins import join_skewed
from cohortcast.plans.evaluation import log_loss_by_run
from cohortcast.session import map_concurrently
from cohortcast.sources.submissions import (
    read_submissions,
    build_submission_name,
    write_submission,
)
from cohortcast.sources.tables import Tables, create_small_df
from cohortcast.workspace import materialize, resolve_output_dir

_SUBMISSION_REPORT_SCHEMA = (
    "run_name string, n_rows bigint, n_devices bigint, n_incomplete bigint, n_missing bigint, "
    "prob_sum double, log_loss double, output_name string"
)


def blend_prediction_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str | None = None
) -> DataFrame:
    """Average any number of prediction files per device and class, and write the blend sorted by device."""
    blend = materialize(blend_by_mean(read_submissions(spark, paths)))
    write_submission(
        blend.orderBy("device_id"),
        f"{resolve_output_dir(spark, output_dir)}/{build_submission_name('stacked')}",
    )
    return blend


def blend_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the blend's log loss with and without each run, evaluated on the same devices."""
    tables = Tables(spark, data_dir)
    return compute_leave_one_out_losses(
        tables.scores, get_labelled_devices(tables.train)
    )


def fit_blend_weights(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit each run's blend weight by minimizing log loss on the labelled devices."""
    tables = Tables(spark, data_dir)
    return fit_mixture_weights(
        tables.scores, get_labelled_devices(tables.train), iterations
    )


def write_submission_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    gzip: bool = False,
) -> DataFrame:
    """Write each run's test predictions, named by validation loss, then read them back and report completeness."""
    tables = Tables(spark, data_dir)
    losses = dict(
        log_loss_by_run(spark, data_dir).select("run_name", "log_loss").collect()
    )
    if not losses:
        return create_small_df(spark, [], _SUBMISSION_REPORT_SCHEMA)
    output_root = resolve_output_dir(spark, output_dir)
    test_devices = get_distinct_devices(tables.test)
    test_scores = materialize(
        join_skewed(tables.scores, test_devices, "device_id").sortWithinPartitions(
            "run_name"
        )
    )

    def write_run(run: str) -> str:
        path = f"{output_root}/{build_submission_name(run, losses[run])}"
        return write_submission(
            test_scores.where(F.col("run_name") == run), path, single_file, gzip
        )

    paths = map_concurrently(spark, write_run, losses)
    file_stats = (
        read_submissions(spark, paths)
        .groupBy("file_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("device_id").alias("n_devices"),
            F.count_if(~all_not_null(CLASS_COLUMNS)).alias("n_incomplete"),
            F.sum(array_sum(F.array_compact(class_probabilities()))).alias("prob_sum"),
        )
    )
    manifest = create_small_df(
        spark,
        [
            (i, run, loss, paths[i].rpartition("/")[2])
            for i, (run, loss) in enumerate(losses.items())
        ],
        "file_no int, run_name string, log_loss double, output_name string",
    )
    return (
        manifest.join(file_stats, "file_no", "left")
        .fillna(0, file_stats.columns)
        .withColumn("n_missing", test_devices.count() - F.col("n_devices"))
        .select(
            "run_name",
            "n_rows",
            "n_devices",
            "n_incomplete",
            "n_missing",
            "prob_sum",
            "log_loss",
            "output_name",
        )
    )
