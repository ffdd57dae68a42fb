"""Device-level transformations: handset attributes, class labels and train/test splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_NAMES
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.ordering import (
    deduplicate_keep_first,
    build_ordinal_dictionary,
    lookup_by_group,
)
from cohortcast.session import map_concurrently
from cohortcast.sources.schemas import FILE_ORDER_COLUMN
from cohortcast.workspace import materialize


def get_labelled_devices(train: DataFrame) -> DataFrame:
    """Return device_id, grp, gender_code and log_age for devices whose first training row has a valid class."""
    labelled = deduplicate_keep_first(train, "device_id", FILE_ORDER_COLUMN).where(
        F.col("grp").isin(*CLASS_NAMES)
    )
    return labelled.select(
        "device_id",
        "grp",
        F.when(F.col("gender") == "M", 1)
        .when(F.col("gender") == "F", 0)
        .alias("gender_code"),
        F.when(F.col("age") >= 1, F.log("age")).alias("log_age"),
    )


def get_distinct_devices(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null device ids across all `dfs`."""
    device_ids = dfs[0].select("device_id")
    for df in dfs[1:]:
        device_ids = device_ids.union(df.select("device_id"))
    return device_ids.where(F.col("device_id").isNotNull()).distinct()


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union `train` (split 'train') with the distinct devices of `test` (split 'test', other columns null)."""
    test_devices = get_distinct_devices(test).withColumn("split", F.lit("test"))
    return train.withColumn("split", F.lit("train")).unionByName(
        test_devices, allowMissingColumns=True
    )


def count_devices_by_class(labelled: DataFrame) -> dict[str, int]:
    """Count devices per class, in class order, omitting classes with no devices."""
    counts = dict(labelled.groupBy("grp").count().collect())
    return {name: counts[name] for name in CLASS_NAMES if name in counts}


def class_code(classes: list[str]) -> Column:
    """Encode `grp` as its index in `classes`."""
    return lookup_by_group(
        F.col("grp"), {name: code for code, name in enumerate(classes)}
    ).cast("int")


def deduplicate_phones(phones: DataFrame) -> DataFrame:
    """Keep the first handset row of each device, even if a later row is more complete."""
    return deduplicate_keep_first(phones, "device_id", FILE_ORDER_COLUMN)


@dataclass(frozen=True)
class EncodedPhones:
    """Handsets with brand_code and model_code, and the lookup tables for decoding them."""

    devices: DataFrame
    brands: DataFrame
    models: DataFrame


def encode_phones(phones: DataFrame) -> EncodedPhones:
    """Encode the brand and model of each device's first row as sorted ordinals; n_rows counts all its input rows."""
    deduped = materialize(
        deduplicate_keep_first(
            phones, "device_id", FILE_ORDER_COLUMN, F.count("*").alias("n_rows")
        )
    )
    brands, models = map_concurrently(
        phones.sparkSession,
        lambda col_names: build_ordinal_dictionary(deduped, *col_names),
        [("phone_brand", "brand_code"), ("device_model", "model_code")],
    )
    encoded = join_skewed(
        join_skewed(deduped, brands, "phone_brand", "left"),
        models,
        "device_model",
        "left",
    )
    columns = [
        "device_id",
        "phone_brand",
        "device_model",
        "brand_code",
        "model_code",
        "n_rows",
    ]
    return EncodedPhones(encoded.select(columns), brands, models)
