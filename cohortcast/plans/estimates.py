"""Low-cost approximations from mergeable sketches, for sizing and tuning jobs before running them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.text import make_token, token_family
from cohortcast.operators.activity import device_activity
from cohortcast.operators.apps import (
    join_app_events_to_devices,
    get_device_apps,
    with_labels,
)
from cohortcast.operators.devices import get_labelled_devices
from cohortcast.operators.rows import drop_null_rows
from cohortcast.operators.selection import compute_anova_scores
from cohortcast.operators.tokens import APP, BRAND, LABEL, MODEL, app_token_array
from cohortcast.plans.features import build_device_tokens, label_event_counts
from cohortcast.sources.tables import Tables
from cohortcast.workspace import materialize

# Distinct counts use 2^14 HyperLogLog registers, for a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the token matrix's row, column and non-zero counts, per family and overall ('all').

    Exploded tokens are aggregated directly into the sketches, which avoids a shuffle to deduplicate them.
    """
    tables = Tables(spark, data_dir)
    apps = with_labels(
        get_device_apps(tables.events, tables.app_events), tables.app_labels
    )
    usage_tokens = apps.select("device_id", F.explode(app_token_array()))
    tokens = (
        build_device_tokens(tables, (BRAND, MODEL)).drop("amount").union(usage_tokens)
    )
    entries = tokens.withColumn("family", token_family(F.col("feature")))
    metric_keys = {
        "n_devices": ["device_id"],
        "n_features": ["feature"],
        "n_cells": ["device_id", "feature"],
    }
    sketches = entries.groupBy("family").agg(
        *[
            _build_hll_sketch(*columns).alias(name)
            for name, columns in metric_keys.items()
        ]
    )
    with_total = sketches.withColumn(
        "family", F.explode(F.array("family", F.lit("all")))
    )
    return with_total.groupBy("family").agg(
        *[_estimate_union_cardinality(name).alias(name) for name in metric_keys]
    )


def approx_token_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per app and label token. A label's sketch is the union of its apps' sketches."""
    tables = Tables(spark, data_dir)
    device_app_events = join_app_events_to_devices(
        drop_null_rows(tables.events), tables.app_events
    )
    app_sketches = device_app_events.groupBy("app_id").agg(
        _build_hll_sketch("device_id").alias("devices")
    )
    label_sketches = with_labels(app_sketches, tables.app_labels).select(
        F.explode("labels").alias("label_id"), "devices"
    )
    by_label = label_sketches.groupBy(make_token(LABEL, F.col("label_id")))
    return app_sketches.select(
        make_token(APP, F.col("app_id")).alias("feature"),
        F.hll_sketch_estimate("devices").alias("n_devices"),
    ).union(by_label.agg(_estimate_union_cardinality("devices")))


def approx_feature_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 32
) -> DataFrame:
    """Estimate the cut points that divide each activity feature into `n_bins` equal-frequency bins."""
    metrics = ["counts", "mean_longitude", "mean_latitude"]
    activity = device_activity(Tables(spark, data_dir).events, *metrics).unpivot(
        [], metrics, "feature", "value"
    )
    values = activity.dropna().union(
        label_event_counts(spark, data_dir).select("feature", "n_events")
    )
    quantiles = [cut_no / n_bins for cut_no in range(1, n_bins)]
    cut_points = values.groupBy("feature").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("cuts"),
    )
    return cut_points.select(
        "feature", "n_values", F.posexplode("cuts").alias("slot", "cut_value")
    ).select("feature", (F.col("slot") + 1).alias("cut_no"), "n_values", "cut_value")


def approx_token_selection(
    spark: SparkSession, data_dir: str, percent: int = 23
) -> DataFrame:
    """Flag the top `percent`% of tokens by ANOVA score, using an approximate threshold to avoid a global sort."""
    tables = Tables(spark, data_dir)
    scores = materialize(
        compute_anova_scores(
            build_device_tokens(tables), get_labelled_devices(tables.train)
        ).select("feature", "score")
    )
    cutoff = scores.agg(
        F.percentile_approx("score", (100 - percent) / 100, 10 * QUANTILE_ACCURACY)
    ).first()[0]
    threshold = F.lit(cutoff).cast("double")
    return scores.withColumns(
        {"threshold": threshold, "selected": F.col("score") > threshold}
    )


def _build_hll_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)


def _estimate_union_cardinality(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
