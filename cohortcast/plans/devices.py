"""Device-level jobs: handset encoding, training targets and validation splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.arrays import one_hot
from cohortcast.operators.activity import device_activity
from cohortcast.operators.apps import join_app_events_to_devices
from cohortcast.operators.devices import (
    class_code,
    count_devices_by_class,
    encode_phones,
    deduplicate_phones,
    get_labelled_devices,
    union_train_test,
)
from cohortcast.operators.ordering import deduplicate_keep_first
from cohortcast.operators.splits import (
    FOLD_SEED,
    HOLDOUT_SEED,
    with_holdout,
    with_stratified_folds,
)
from cohortcast.sources.schemas import FILE_ORDER_COLUMN
from cohortcast.sources.tables import Tables
from cohortcast.workspace import resolve_output_dir


def phone_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each device's first handset with sorted ordinal codes, and write both lookup tables for decoding."""
    encoded = encode_phones(Tables(spark, data_dir).phones)
    output_store = Tables(spark, resolve_output_dir(spark, output_dir))
    output_store.write("brand_codes", encoded.brands)
    output_store.write("model_codes", encoded.models)
    return encoded.devices


def device_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test devices with their handset and activity counts, to show data coverage for modelling."""
    tables = Tables(spark, data_dir)
    train = deduplicate_keep_first(
        tables.train.select(FILE_ORDER_COLUMN, "device_id", "grp"),
        "device_id",
        FILE_ORDER_COLUMN,
    )
    app_counts = (
        join_app_events_to_devices(tables.events, tables.app_events, "is_active")
        .groupBy("device_id", "app_id")
        .agg(F.bool_or("is_active").alias("is_active"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_apps"), F.count_if("is_active").alias("n_active_apps")
        )
    )
    return (
        union_train_test(train, tables.test)
        .select("device_id", "split", "grp")
        .join(
            deduplicate_phones(tables.phones).select(
                F.lit(True).alias("has_phone"), "*"
            ),
            "device_id",
            "left",
        )
        .join(device_activity(tables.events, "n_events"), "device_id", "left")
        .join(app_counts, "device_id", "left")
        .fillna({"has_phone": False, "n_events": 0, "n_apps": 0, "n_active_apps": 0})
    )


def training_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class code, one-hot class, gender and log age of each labelled device."""
    labelled = get_labelled_devices(Tables(spark, data_dir).train)
    classes = list(count_devices_by_class(labelled))
    return labelled.withColumn("class_code", class_code(classes)).select(
        "device_id",
        "grp",
        "class_code",
        one_hot(F.col("class_code"), len(classes)).alias("one_hot"),
        "gender_code",
        "log_age",
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    train_percent: int = 90,
    seed: int = HOLDOUT_SEED,
) -> DataFrame:
    """Split the labelled devices into reproducible random training and validation sets of exact size."""
    labelled = get_labelled_devices(Tables(spark, data_dir).train)
    return with_holdout(labelled.select("device_id", "grp"), train_percent, seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 10, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the labelled devices to reproducible random folds, stratified by class."""
    labelled = get_labelled_devices(Tables(spark, data_dir).train)
    return with_stratified_folds(labelled.select("device_id", "grp"), n_folds, seed)
