"""Per-row losses of class, gender and age predictions. Class probabilities are arrays in class order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_COLUMNS, CLASS_NAMES
from cohortcast.functions.arrays import array_sum, sql_array

# Probabilities are clipped this far from 0 and 1 so that a confidently wrong prediction has a finite loss.
CLASS_CLIP = 1e-15
GENDER_CLIP = 1e-7


def class_index(class_name: Column) -> Column:
    """Return the zero-based index of a class name, or null if it is unknown."""
    position = F.array_position(
        sql_array(f"'{name}'" for name in CLASS_NAMES), class_name
    )
    return (F.nullif(position, F.lit(0)) - 1).cast("int")


def class_probabilities() -> Column:
    """Combine the twelve class columns of a score table into one array."""
    return sql_array(CLASS_COLUMNS)


def clip(probability: Column, eps: float) -> Column:
    """Clip `probability` to [eps, 1 - eps], preserving nulls."""
    return (
        F.when(probability < eps, eps)
        .when(probability > 1 - eps, 1 - eps)
        .otherwise(probability)
    )


def true_class_probability(probabilities: Column, true_index: Column) -> Column:
    """Return the true class's probability after clipping and normalizing, or null if any probability is null."""
    total = array_sum(
        F.transform(probabilities, lambda probability: clip(probability, CLASS_CLIP))
    )
    return clip(F.get(probabilities, true_index), CLASS_CLIP) / total


def log_loss(probabilities: Column, true_index: Column) -> Column:
    return -F.log(true_class_probability(probabilities, true_index))


def top_class(probabilities: Column) -> Column:
    """Return the argmax of `probabilities`, breaking ties by lowest index."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def binary_cross_entropy(probability: Column, label: Column) -> Column:
    """Return the cross-entropy loss of `probability` against a `label` of 0 or 1."""
    clipped = clip(probability, GENDER_CLIP)
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))
