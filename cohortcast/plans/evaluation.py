"""Jobs that evaluate supplied prediction runs against the labelled devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_COLUMNS, N_CLASSES
from cohortcast.functions.losses import (
    CLASS_CLIP,
    binary_cross_entropy,
    class_probabilities,
    clip,
    log_loss,
    top_class,
)
from cohortcast.operators.blending import weighted_count, weighted_mean, with_targets
from cohortcast.operators.devices import get_labelled_devices
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.rows import drop_null_rows, get_distinct_keys
from cohortcast.sources.schemas import FILE_ORDER_COLUMN
from cohortcast.sources.tables import Tables


def log_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and accuracy per run, skipping unlabelled devices and rows with null probabilities."""
    row_losses = _compute_row_losses(Tables(spark, data_dir), "left")
    is_scored = F.col("loss").isNotNull()
    is_correct = (top_class(class_probabilities()) == F.col("label")).cast("int")
    return row_losses.groupBy("run_name").agg(
        weighted_count(is_scored).alias("n_scored"),
        weighted_count(~is_scored).alias("n_skipped"),
        weighted_mean(F.col("loss")).alias("log_loss"),
        weighted_mean(F.when(is_scored, is_correct)).alias("accuracy"),
    )


def log_loss_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's log loss by true class and device data coverage: apps, events only, or no events."""
    tables = Tables(spark, data_dir)
    events = tables.events.select(FILE_ORDER_COLUMN, "device_id", "event_id").where(
        F.col("device_id").isNotNull()
    )
    app_event_ids = get_distinct_keys(
        tables.app_events.where(F.col("app_id").isNotNull()), "event_id"
    )
    segments = (
        join_skewed(
            events,
            app_event_ids.withColumn("segment", F.lit("apps")),
            "event_id",
            "left",
        )
        .groupBy("device_id")
        .agg(
            F.when(F.count("segment") > 0, "apps")
            .otherwise("events_only")
            .alias("segment")
        )
    )
    row_losses = _compute_row_losses(tables, "inner").dropna(subset=list(CLASS_COLUMNS))
    return (
        join_skewed(row_losses, segments, "device_id", "left")
        .fillna({"segment": "no_events"})
        .groupBy("run_name", "segment", "grp")
        .agg(
            F.sum("n_rows").alias("n_scored"),
            weighted_mean(F.col("loss")).alias("log_loss"),
        )
    )


def multitask_loss_by_run(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, float, float] = (1.0, 0.5, 0.5),
) -> DataFrame:
    """Compute class, gender and age losses, with unweighted and weighted totals, for runs that predict all three."""
    tables = Tables(spark, data_dir)
    predictions = drop_null_rows(tables.scores).withColumnRenamed(
        "log_age", "predicted_log_age"
    )
    labelled_predictions = with_targets(
        predictions, drop_null_rows(get_labelled_devices(tables.train))
    )
    class_loss = F.col("class_loss")
    gender_loss = F.col("gender_loss")
    age_loss = F.col("age_loss")
    return (
        labelled_predictions.groupBy("run_name")
        .agg(
            F.sum("n_rows").alias("n_scored"),
            weighted_mean(log_loss(class_probabilities(), F.col("label"))).alias(
                "class_loss"
            ),
            weighted_mean(
                binary_cross_entropy(F.col("p_male"), F.col("gender_code"))
            ).alias("gender_loss"),
            weighted_mean((F.col("predicted_log_age") - F.col("log_age")) ** 2).alias(
                "age_loss"
            ),
        )
        .withColumn("total_loss", class_loss + gender_loss + age_loss)
        .withColumn(
            "weighted_loss",
            weights[0] * class_loss + weights[1] * gender_loss + weights[2] * age_loss,
        )
    )


def cross_validate_prior(
    spark: SparkSession, data_dir: str, n_folds: int = 7
) -> DataFrame:
    """Compute the cross-validated log loss of the class-prior baseline, which every trained model must beat.

    Stratified fold sizes are derived from the class counts, so no per-device fold assignment is needed.
    """
    class_size, fold = F.col("count"), F.col("fold")
    n_valid = F.floor(class_size / n_folds) + (fold < class_size % n_folds).cast("int")
    fold_window = Window.partitionBy("fold")
    n_absent_classes = N_CLASSES - F.count("*").over(fold_window)
    fold_priors = (
        get_labelled_devices(Tables(spark, data_dir).train)
        .groupBy("grp")
        .count()
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
        .withColumns({"n_valid": n_valid, "n_train": class_size - n_valid})
        .withColumn(
            "share",
            clip(
                F.try_divide("n_train", F.sum("n_train").over(fold_window)), CLASS_CLIP
            ),
        )
        .withColumn(
            "share",
            F.col("share")
            / (F.sum("share").over(fold_window) + n_absent_classes * CLASS_CLIP),
        )
    )
    loss = F.try_divide(F.sum(-F.log("share") * F.col("n_valid")), F.sum("n_valid"))
    fold_losses = fold_priors.groupBy("fold").agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_valid").alias("n_valid"),
        F.when(F.sum("n_train") > 0, loss).alias("fold_loss"),
    )
    folds = spark.range(n_folds).select(F.col("id").cast("int").alias("fold"))
    return (
        folds.join(fold_losses, "fold", "left")
        .fillna(0, ["n_train", "n_valid"])
        .withColumn("mean_loss", fold_losses.agg(F.avg("fold_loss")).scalar())
    )


def _compute_row_losses(tables: Tables, how: str) -> DataFrame:
    scores = tables.scores.select("run_name", "device_id", *CLASS_COLUMNS)
    scores_with_targets = with_targets(scores, get_labelled_devices(tables.train), how)
    return scores_with_targets.withColumn(
        "loss", log_loss(class_probabilities(), F.col("label"))
    )
