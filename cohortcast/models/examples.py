"""The input table that all models use for training and scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortcast.cohorts import N_CLASSES
from cohortcast.functions.losses import class_index
from cohortcast.workspace import materialize


@dataclass(frozen=True)
class Examples:
    """Materialized feature vectors of `width` columns, with aggregates of the labelled rows by fold and class.

    The DataFrame has the columns device_id, grp, gender_code, log_age, fold, feature_indices and optionally amounts.
    Rows with a null grp are only used for scoring.
    """

    frame: DataFrame
    width: int
    totals: list[Row]

    @classmethod
    def store(cls, vectors_df: DataFrame, width: int) -> Examples:
        examples_df = materialize(
            vectors_df.withColumn("label", class_index(F.col("grp")))
        )
        totals_df = (
            examples_df.where(F.col("label").isNotNull())
            .groupBy("fold", "label")
            .agg(
                F.count("*").alias("n_rows"),
                F.sum(F.size("feature_indices")).alias("n_entries"),
                *[
                    F.count(name).alias(f"n_{name}")
                    for name in ("gender_code", "log_age")
                ],
                *[F.sum(name).alias(name) for name in ("gender_code", "log_age")],
            )
        )
        return cls(examples_df, width, totals_df.collect())

    def outside(self, fold: int) -> Examples:
        """Return the labelled devices in all folds except `fold`."""
        remaining_totals = [row for row in self.totals if row.fold != fold]
        return Examples(
            self.frame.where(F.col("fold") != fold), self.width, remaining_totals
        )

    def total(self, column: str, exclude_fold: int | None = None) -> float:
        """Sum a column of `totals` over the labelled devices, optionally excluding one fold."""
        return sum(row[column] or 0 for row in self.totals if row.fold != exclude_fold)

    def fold_size(self, fold: int) -> int:
        return sum(row.n_rows for row in self.totals if row.fold == fold)

    def prior_scores(self, exclude_fold: int) -> np.ndarray:
        """Return log class priors, excluding one fold. A pseudocount of 0.5 keeps them finite for absent classes."""
        counts = np.full(N_CLASSES, 0.5)
        for row in self.totals:
            counts[row.label] += row.n_rows * (row.fold != exclude_fold)
        return np.log(counts / counts.sum())
