"""Blend the predictions of several runs. Scores have the schema (run_name, device_id, twelve class columns)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_COLUMNS
from cohortcast.functions.arrays import sql_array
from cohortcast.functions.losses import (
    class_index,
    class_probabilities,
    log_loss,
    true_class_probability,
)
from cohortcast.operators.joins import join_skewed
from cohortcast.workspace import materialize


def with_targets(
    scores: DataFrame, labelled: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate `scores` and add the row count `n_rows`, each device's targets and the class index `label`."""
    distinct_scores = scores.groupBy(scores.columns).agg(F.count("*").alias("n_rows"))
    return join_skewed(
        distinct_scores,
        labelled.withColumn("label", class_index(F.col("grp"))),
        "device_id",
        how,
    )


def weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of `value` weighted by `n_rows`, ignoring nulls."""
    return F.try_divide(
        F.sum(value * F.col("n_rows")), weighted_count(value.isNotNull())
    )


def weighted_count(condition: Column) -> Column:
    """Return an aggregate expression that sums `n_rows` over the rows matching `condition`."""
    return F.coalesce(F.sum(F.when(condition, F.col("n_rows"))), F.lit(0))


def blend_by_mean(scores: DataFrame) -> DataFrame:
    """Return n_rows and the mean non-null score of each class per device, without clipping or normalization."""
    by_device = scores.where(F.col("device_id").isNotNull()).groupBy("device_id")
    return by_device.agg(
        F.count("*").alias("n_rows"),
        *[F.avg(name).alias(name) for name in CLASS_COLUMNS],
    )


def compute_leave_one_out_losses(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute the blend's log loss with and without each run, on the devices covered by the remaining runs.

    Leaving out a run only affects the devices it scored, so one row is processed per existing (run, device) pair.
    All other devices are accounted for through the totals of the full blend.
    """
    partial_sums = scores.groupBy("run_name", "device_id").agg(
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in CLASS_COLUMNS],
        *[F.expr(f"count({name}) AS n_{name}") for name in CLASS_COLUMNS],
    )
    window_spec = "PARTITION BY device_id ORDER BY run_name"
    # Sum the other runs directly, since subtracting a run from the total would lose precision on tiny probabilities.
    other_run_sums = [
        f"coalesce(sum({name}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + "
        f"coalesce(sum({name}) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS other_{name}"
        for name in partial_sums.columns[2:]
    ]
    loo_blend = sql_array(
        f"try_divide(other_{name}, other_n_{name})" for name in CLASS_COLUMNS
    )
    full_blend = sql_array(
        f"try_divide({name} + other_{name}, n_{name} + other_n_{name})"
        for name in CLASS_COLUMNS
    )
    label = class_index(F.col("grp"))
    losses = (
        partial_sums.join(labelled.select("device_id", "grp"), "device_id", "left")
        .selectExpr(
            "*", *other_run_sums, f"row_number() OVER ({window_spec}) = 1 AS is_first"
        )
        .select(
            "run_name",
            "is_first",
            log_loss(full_blend, label).alias("full"),
            log_loss(loo_blend, label).alias("without"),
        )
    )

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    device_loss = F.when(F.col("is_first"), F.col("full"))
    uncovered_loss = F.when(F.col("without").isNull(), F.col("full"))
    run_totals = materialize(
        losses.groupBy("run_name").agg(
            F.count(device_loss).alias("n_first"),
            sum_or_zero(device_loss).alias("first_loss"),
            F.count(uncovered_loss).alias("n_lost"),
            sum_or_zero(uncovered_loss).alias("lost_loss"),
            sum_or_zero(F.col("without") - F.col("full")).alias("change"),
        )
    )
    total_devices, total_loss = run_totals.agg(
        F.sum("n_first"), F.sum("first_loss")
    ).first()
    n_devices = F.lit(total_devices) - F.col("n_lost")
    loss_with = F.lit(total_loss) - F.col("lost_loss")
    return run_totals.select(
        "run_name",
        n_devices.alias("n_devices"),
        F.try_divide(loss_with, n_devices).alias("loss_with"),
        F.try_divide(loss_with + F.col("change"), n_devices).alias("loss_without"),
    )


def fit_mixture_weights(
    scores: DataFrame, labelled: DataFrame, iterations: int
) -> DataFrame:
    """Fit blend weights by expectation-maximization on the labelled devices scored by every run.

    Each iteration is one aggregation over materialized true-class probabilities; only the weights are collected.
    """
    true_prob = true_class_probability(class_probabilities(), F.col("label"))
    scored = with_targets(
        scores.select("run_name", "device_id", *CLASS_COLUMNS).dropna(), labelled
    )
    run_probs = materialize(
        scored.groupBy("run_name", "device_id").agg(weighted_mean(true_prob).alias("q"))
    )
    run_names = run_probs.select("run_name").distinct()
    runs = sorted(name for (name,) in run_names.collect())
    probs_by_run = F.sort_array(F.collect_list(F.struct("run_name", "q")))["q"]
    devices = materialize(
        run_probs.groupBy("device_id")
        .agg(probs_by_run.alias("q"))
        .where(F.size("q") == len(runs))
    )
    n_devices = devices.count()

    def apply_weights(weights: list[float]) -> DataFrame:
        terms = f"zip_with(q, array({', '.join(f'{weight}D' for weight in weights)}), (q, weight) -> q * weight)"
        return devices.selectExpr(
            f"{terms} AS terms", f"aggregate({terms}, 0D, (a, b) -> a + b) AS blend"
        )

    weights = [1 / len(runs) for _ in runs]
    mean_responsibilities = sql_array(
        f"avg(terms[{run_idx}] / blend)" for run_idx in range(len(runs))
    )
    for _ in range(iterations if n_devices else 0):
        weights = apply_weights(weights).agg(mean_responsibilities).first()[0]
    blend_loss = apply_weights(weights).agg(F.avg(-F.log("blend"))).first()[0]

    weight_map = F.map_from_arrays(
        F.lit(runs).cast("array<string>"), F.lit(weights).cast("array<double>")
    )
    return run_names.where(F.lit(n_devices > 0)).select(
        "run_name",
        weight_map[F.col("run_name")].alias("weight"),
        F.lit(n_devices).cast("bigint").alias("n_devices"),
        F.lit(blend_loss).cast("double").alias("blend_loss"),
    )
