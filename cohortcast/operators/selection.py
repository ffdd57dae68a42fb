"""Univariate token selection by the one-way ANOVA F statistic.

Scores are aggregated from stored tokens only; class sizes account for the implicit zeros of the sparse matrix.
Scores and selections have a `fold` column identifying the held-out fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_NAMES
from cohortcast.functions.arrays import long_array
from cohortcast.functions.losses import class_index
from cohortcast.operators.joins import join_repartitioned
from cohortcast.operators.ordering import number_rows, lookup_by_group
from cohortcast.operators.vectors import Vocabulary

# Sentinel fold that holds out no devices, used to fit on the full training set.
NO_FOLD = -1

# Sentinel scores for an undefined F statistic: constant features rank last, perfect separators first.
CONSTANT_FEATURE_SCORE = -1.0
PERFECT_SEPARATION_SCORE = 1e18


def compute_anova_scores(
    tokens: DataFrame, labelled: DataFrame, folds: Sequence[int] = (NO_FOLD,)
) -> DataFrame:
    """Compute (fold, feature, n_devices, status, f_score, score) for all features and `folds` in one pass.

    `labelled` needs device_id, grp and, unless only NO_FOLD is requested, fold. status is 'constant',
    'separating' (zero within-class variance) or 'scored'. score is f_score rounded to six decimals, or a sentinel.
    """
    device_fold = F.col("fold") if "fold" in labelled.columns else F.lit(0)
    labelled = labelled.select("device_id", "grp", device_fold.alias("own_fold"))
    class_sizes = _count_training_devices_by_class(labelled, folds)
    fold = F.col("fold")
    n = lookup_by_group(
        fold, {fold_id: sum(counts) for fold_id, counts in class_sizes.items()}
    )
    k = lookup_by_group(
        fold,
        {
            fold_id: sum(count > 0 for count in counts)
            for fold_id, counts in class_sizes.items()
        },
    )

    class_size = F.col("class_size")
    n_present = F.col("present")
    total = F.col("total")
    mean = F.col("mean")
    feature_stats = (
        _sum_amounts_by_class(tokens, labelled, class_sizes)
        .withColumn(
            "mean",
            F.try_divide(F.sum(total).over(Window.partitionBy("feature", "fold")), n),
        )
        .groupBy("feature", "fold")
        .agg(
            F.coalesce(F.sum(n_present), F.lit(0)).alias("n_devices"),
            (F.min("lowest") == F.max("highest")).alias("one_value"),
            F.bool_and(
                (n_present == class_size) & (F.col("lowest") == F.col("highest"))
            ).alias("equal_within_classes"),
            F.sum((class_size * F.col("squares") - total * total) / class_size).alias(
                "within"
            ),
            (
                F.sum(class_size * (total / class_size - mean) ** 2)
                + (n - F.sum(class_size)) * F.max(mean) ** 2
            ).alias("between"),
        )
    )

    is_constant = (
        (k < 2)
        | (F.col("n_devices") == 0)
        | ((F.col("n_devices") == n) & F.col("one_value"))
    )
    status = (
        F.when(is_constant, "constant")
        .when(F.col("equal_within_classes"), "separating")
        .otherwise("scored")
    )
    f_score = F.try_divide(F.col("between") * (n - k), F.col("within") * (k - 1))
    # Round to 12 decimals first so floating-point noise cannot change how an exact half is rounded.
    rounded_score = F.round(F.round("f_score", 12), 6)
    sentinel = F.when(
        F.col("status") == "separating", PERFECT_SEPARATION_SCORE
    ).otherwise(CONSTANT_FEATURE_SCORE)
    return (
        feature_stats.withColumn("status", status)
        .select(
            "fold",
            "feature",
            "n_devices",
            "status",
            F.when(F.col("status") == "scored", f_score).alias("f_score"),
        )
        .withColumn("score", F.coalesce(rounded_score, sentinel))
    )


def select_percentile(scores: DataFrame, percent: int) -> DataFrame:
    """Return (fold, feature, score, selected), flagging the top `percent` of each fold's m features.

    Scores above the interpolated (100 - percent)th percentile are selected. Ties at the threshold are added in
    code point order until floor(percent * m / 100) features are selected. Both rules use a single exact ranking.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    ranked = number_rows(
        scores.select("fold", "feature", "score"),
        [F.desc("score"), "feature"],
        "rank",
        "fold",
    )
    n_features = max(ranked.sizes.values(), default=0)
    # Rank of the highest score at or below the percentile.
    threshold_rank = -(-percent * (n_features - 1) // 100)
    threshold = F.lit(None).cast("double")
    for fold, score in (
        ranked.frame.where(F.col("rank") == threshold_rank)
        .select("fold", "score")
        .collect()
    ):
        threshold = F.when(F.col("fold") == fold, score).otherwise(threshold)
    is_selected = (F.col("rank") < percent * n_features // 100) | (
        F.col("score") > threshold
    )
    return ranked.frame.select(
        "fold", "feature", "score", is_selected.alias("selected")
    )


def build_selected_vocabulary(selection: DataFrame, fold: int = NO_FOLD) -> Vocabulary:
    """Build a vocabulary of the features selected for `fold`, indexed in code point order."""
    return Vocabulary.of(
        selection.where((F.col("fold") == fold) & F.col("selected")).select("feature")
    )


def _count_training_devices_by_class(
    labelled: DataFrame, folds: Sequence[int]
) -> dict[int, list[int]]:
    """Count the training devices per class when each fold is held out."""
    count_rows = labelled.groupBy("grp", "own_fold").count().collect()
    return {
        fold: [
            sum(
                count
                for grp, device_fold, count in count_rows
                if grp == name and device_fold != fold
            )
            for name in CLASS_NAMES
        ]
        for fold in folds
    }


def _sum_amounts_by_class(
    tokens: DataFrame, labelled: DataFrame, class_sizes: dict[int, list[int]]
) -> DataFrame:
    """Aggregate amounts per feature, fold and class. Unlabelled and held-out devices yield a row of nulls."""
    amount = F.col("amount").cast("double")
    fold_stats = (
        join_repartitioned(
            tokens,
            labelled.withColumn("label", class_index(F.col("grp"))),
            "device_id",
            "left",
        )
        .groupBy("feature", "label", "own_fold")
        .agg(
            F.struct(
                "label",
                F.count("*").alias("present"),
                F.sum(amount).alias("total"),
                F.sum(amount * amount).alias("squares"),
                F.min(amount).alias("lowest"),
                F.max(amount).alias("highest"),
            ).alias("sums")
        )
    )
    training_sets = F.array(
        *[
            F.struct(F.lit(fold).alias("fold"), long_array(counts).alias("sizes"))
            for fold, counts in class_sizes.items()
        ]
    )
    # Each feature now has one row per class and fold, so all later steps can reuse one shuffle by feature.
    exploded = fold_stats.repartition("feature").select(
        "feature", "own_fold", "sums", F.inline(training_sets)
    )
    training_stats = exploded.withColumn(
        "sums", F.when(F.col("own_fold") != F.col("fold"), F.col("sums"))
    )
    return training_stats.groupBy("feature", "fold", "sums.label").agg(
        F.max(F.get("sizes", F.col("sums.label"))).alias("class_size"),
        F.sum("sums.present").alias("present"),
        F.sum("sums.total").alias("total"),
        F.sum("sums.squares").alias("squares"),
        F.min("sums.lowest").alias("lowest"),
        F.max("sums.highest").alias("highest"),
    )
