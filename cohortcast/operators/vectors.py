"""Convert token tables to sparse vectors. The vocabulary is a DataFrame and is never collected to the driver."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arrays import (
    evaluate_once,
    collect_sorted_entries,
    sparse_to_dense,
)
from cohortcast.operators.joins import join_dimension, spread
from cohortcast.operators.ordering import number_rows


@dataclass(frozen=True)
class Vocabulary:
    """Maps each `feature` to a unique `feature_index` in [0, `size`)."""

    frame: DataFrame
    size: int

    @classmethod
    def of(cls, features: DataFrame) -> Vocabulary:
        """Index distinct features from 0 in code point order, keeping their other columns."""
        numbered = number_rows(features, ["feature"], "feature_index")
        return cls(numbered.frame, numbered.total)

    @classmethod
    def fit(cls, tokens: DataFrame, min_devices: int = 1) -> Vocabulary:
        """Build a vocabulary of features present on at least `min_devices` devices, with that count as n_devices."""
        device_counts = tokens.groupBy("feature").agg(F.count("*").alias("n_devices"))
        return cls.of(device_counts.where(F.col("n_devices") >= min_devices))


def with_sparse_vectors(
    devices: DataFrame,
    tokens: DataFrame,
    vocabulary: Vocabulary,
    required: bool = False,
) -> DataFrame:
    """Add each device's ascending `feature_indices` and their `amounts`, ignoring out-of-vocabulary tokens.

    A device without known tokens gets empty arrays, or fails the job if a vector is `required`.
    """
    indexed_tokens = join_dimension(
        tokens, vocabulary.frame.select("feature", "feature_index"), "feature"
    )
    sorted_entries = collect_sorted_entries(F.col("feature_index"), F.col("amount"))
    vectors = (
        spread(indexed_tokens, "device_id")
        .groupBy("device_id")
        .agg(sorted_entries.alias("_entries"))
    )
    on_missing = F.array().cast("array<struct<index: int, value: bigint>>")
    if required:
        on_missing = F.raise_error(
            F.concat(F.lit("no feature vector for device "), F.col("device_id"))
        )
    entries = F.coalesce("_entries", on_missing)
    return devices.join(vectors, "device_id", "left").select(
        *devices.columns,
        entries["index"].alias("feature_indices"),
        entries["value"].alias("amounts"),
    )


def with_dense_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Add `features`, the sparse vector expanded to a dense array<double> of length `size`."""
    entries = F.arrays_zip("feature_indices", "amounts").cast(
        "array<struct<index: int, value: double>>"
    )
    zipped = vectors.withColumn("features", evaluate_once(entries))
    return zipped.withColumn(
        "features", sparse_to_dense(F.col("features"), size, F.lit(0.0))
    )
