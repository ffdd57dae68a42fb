"""Calibrate predictions by temperature scaling, with one power (inverse temperature) per run (Guo et al. 2017)."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_COLUMNS
from cohortcast.functions.losses import CLASS_CLIP, class_probabilities, clip
from cohortcast.operators.blending import weighted_mean, with_targets
from cohortcast.operators.devices import get_labelled_devices
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.rows import drop_null_rows
from cohortcast.session import map_concurrently
from cohortcast.sources.submissions import build_submission_name, write_submission
from cohortcast.sources.tables import Tables, create_small_df
from cohortcast.workspace import materialize, resolve_output_dir

LEAST_POWER, GREATEST_POWER = 0.1, 10.0

# Convergence tolerance: the maximum gap between a run's loss and its loss at the optimal power.
TOLERANCE = 1e-8


def calibrate_run_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each run's power on labelled devices, apply it to all complete rows, renormalize and write the result.

    Return per run: rows fitted, power, log loss before and after, rows written and mean top-class probability.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    complete_scores = drop_null_rows(
        tables.scores.select("run_name", "device_id", *CLASS_COLUMNS)
    )
    log_probs = complete_scores.withColumns(
        {name: F.log(clip(F.col(name), CLASS_CLIP)) for name in CLASS_COLUMNS}
    )
    searches = {
        run: _PowerSearch()
        for (run,) in tables.scores.select("run_name").distinct().collect()
    }
    target_log_prob = F.get(class_probabilities(), F.col("label")).alias("truth")
    labelled = with_targets(log_probs, get_labelled_devices(tables.train)).select(
        "run_name", "n_rows", target_log_prob, *CLASS_COLUMNS
    )
    _fit_powers(materialize(labelled), searches)

    prob_exprs = [f"share_{name} AS {name}" for name in CLASS_COLUMNS]
    calibrated = _with_calibrated_probs(log_probs, searches).selectExpr(
        "run_name", "device_id", *prob_exprs
    )
    calibrated = materialize(calibrated.sortWithinPartitions("run_name"))

    def write_run(run: str) -> str:
        name = build_submission_name(f"{run}_calibrated", searches[run].loss)
        return write_submission(
            calibrated.where(F.col("run_name") == run), f"{output_root}/{name}"
        )

    map_concurrently(spark, write_run, searches)
    fit_results = create_small_df(
        spark,
        [
            (run, search.n_fitted, search.power, search.first_loss, search.loss)
            for run, search in searches.items()
        ],
        "run_name string, n_fitted bigint, power double, loss_before double, loss_after double",
    )
    mean_confidence = F.avg(F.greatest(*CLASS_COLUMNS)).alias("mean_confidence")
    output_stats = calibrated.groupBy("run_name").agg(
        F.count("*").alias("n_written"), mean_confidence
    )
    return fit_results.join(output_stats, "run_name", "left").fillna({"n_written": 0})


@dataclass
class _PowerSearch:
    """Bracketed Newton's method. The loss is convex in the power, so its gradient bounds the optimality gap."""

    power: float = 1.0
    low: float = LEAST_POWER
    high: float = GREATEST_POWER
    n_fitted: int = 0
    first_loss: float | None = None
    loss: float | None = None
    tried: set[float] = field(default_factory=set)

    def goes_on(
        self, n_fitted: int, loss: float, gradient: float, curvature: float
    ) -> bool:
        """Record the evaluation at `power`. Return False if converged; otherwise update `power` and return True."""
        self.n_fitted, self.loss, self.first_loss = (
            n_fitted,
            loss,
            loss if self.loss is None else self.first_loss,
        )
        self.low, self.high = (
            (self.low, self.power) if gradient > 0 else (self.power, self.high)
        )
        if abs(gradient) * (self.high - self.low) <= TOLERANCE:
            return False
        candidate = min(
            max(self.power - gradient / max(curvature, 1e-300), LEAST_POWER),
            GREATEST_POWER,
        )
        is_untried_bound = (
            candidate in (LEAST_POWER, GREATEST_POWER) and candidate not in self.tried
        )
        self.tried.add(self.power)
        in_bracket = self.low < candidate < self.high or (
            is_untried_bound and self.low <= candidate <= self.high
        )
        self.power = candidate if in_bracket else math.sqrt(self.low * self.high)
        return True


def _fit_powers(labelled: DataFrame, searches: dict[str, _PowerSearch]) -> None:
    """Fit `searches` in place. Each pass computes the loss and its first two derivatives for all unconverged runs."""
    mean, second_moment = (
        " + ".join(f"share_{name} * pow({name}, {order})" for name in CLASS_COLUMNS)
        for order in (1, 2)
    )
    metric_exprs = [
        "ln(total) - power * truth",
        f"{mean} - truth",
        f"{second_moment} - pow({mean}, 2)",
    ]
    while searches:
        by_run = _with_calibrated_probs(labelled, searches).groupBy("run_name")
        metric_rows = by_run.agg(
            F.sum("n_rows"), *(weighted_mean(F.expr(expr)) for expr in metric_exprs)
        ).collect()
        searches = {
            run: searches[run]
            for run, *metrics in metric_rows
            if searches[run].goes_on(*metrics)
        }


def _with_calibrated_probs(
    log_probs: DataFrame, searches: dict[str, _PowerSearch]
) -> DataFrame:
    """Add `share_<class>`, the calibrated probabilities, to rows of log probabilities."""
    powers = [(run, search.power) for run, search in searches.items()]
    return (
        join_skewed(
            log_probs,
            create_small_df(
                log_probs.sparkSession, powers, "run_name string, power double"
            ),
            "run_name",
        )
        .withColumn(
            "total",
            F.expr(" + ".join(f"exp(power * {name})" for name in CLASS_COLUMNS)),
        )
        .selectExpr(
            "*",
            *(f"exp(power * {name}) / total AS share_{name}" for name in CLASS_COLUMNS),
        )
    )
