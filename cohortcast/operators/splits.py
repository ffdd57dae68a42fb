"""Reproducible random splits of exact size.

Devices are ordered by a seeded hash of their id, so splits are independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.ordering import number_rows, lookup_by_group

HOLDOUT_SEED = 10
FOLD_SEED = 1024


def with_holdout(
    devices: DataFrame, train_percent: int, seed: int = HOLDOUT_SEED
) -> DataFrame:
    """Add `held_out`, which is false for exactly floor(train_percent * n / 100) of the n devices."""
    if not 0 <= train_percent <= 100:
        raise ValueError(
            f"train_percent must lie between 0 and 100, not {train_percent}"
        )
    numbered = number_rows(devices, _seeded_random_order(seed), "_draw")
    return numbered.frame.withColumn(
        "held_out", F.col("_draw") >= train_percent * numbered.total // 100
    ).drop("_draw")


def with_stratified_folds(
    labelled: DataFrame, n_folds: int, seed: int = FOLD_SEED
) -> DataFrame:
    """Add `class_size` and `fold`, assigning each class's randomly ordered devices round-robin from fold 0."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    numbered = number_rows(labelled, _seeded_random_order(seed), "_draw", within="grp")
    return numbered.frame.withColumns(
        {
            "class_size": lookup_by_group(F.col("grp"), numbered.sizes),
            "fold": (F.col("_draw") % n_folds).cast("int"),
        }
    ).drop("_draw")


def _seeded_random_order(seed: int) -> list[Column]:
    return [F.md5(F.concat(F.lit(f"{seed}:"), F.col("device_id"))), F.col("device_id")]
