"""Data quality checks to run on the source tables before building features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.cohorts import CLASS_NAMES, COHORTS
from cohortcast.functions.text import token_family
from cohortcast.operators.devices import get_labelled_devices, union_train_test
from cohortcast.operators.joins import join_dimension, join_skewed, join_repartitioned
from cohortcast.operators.ordering import deduplicate_keep_first
from cohortcast.operators.zones import (
    NO_ZONE,
    materialize_event_zones,
    with_local_hour,
    with_local_time,
    with_utc_offset,
    with_timezone,
)
from cohortcast.plans.features import build_device_tokens
from cohortcast.sources.schemas import FILE_ORDER_COLUMN
from cohortcast.sources.tables import Tables
from cohortcast.workspace import materialize

# Foreign key relationships, as (child table, parent table, join key).
FOREIGN_KEYS = (
    ("app_events", "device_events", "event_id"),
    ("app_events", "app_labels", "app_id"),
    ("app_labels", "label_categories", "label_id"),
    ("device_events", "phone_brand_device_model", "device_id"),
    ("gender_age_train", "phone_brand_device_model", "device_id"),
    ("gender_age_test", "phone_brand_device_model", "device_id"),
)


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, unmatched and duplicate join keys for each foreign key relationship.

    Both sides are counted per key first, so join cardinality is computed without running the row-level join.
    """
    tables = Tables(spark, data_dir)
    child_rows = F.col("child_rows")
    parent_rows = F.col("parent_rows")

    def audit_foreign_key(child: str, parent: str, key: str) -> DataFrame:
        child_counts = (
            tables.read(child).groupBy(key).agg(F.count("*").alias("child_rows"))
        )
        parent_counts = (
            tables.read(parent).groupBy(key).agg(F.count("*").alias("parent_rows"))
        )
        is_unmatched = F.col(key).isNotNull() & parent_rows.isNull()
        return child_counts.join(parent_counts, key, "left").agg(
            F.lit(child).alias("child_table"),
            F.lit(parent).alias("parent_table"),
            _sum_or_zero(child_rows).alias("n_rows"),
            _sum_or_zero(F.when(F.col(key).isNull(), child_rows)).alias("n_null_keys"),
            _sum_or_zero(F.when(is_unmatched, child_rows)).alias("n_unmatched_rows"),
            F.count_if(is_unmatched).alias("n_unmatched_keys"),
            _sum_or_zero(F.when(parent_rows > 1, child_rows)).alias(
                "n_multiplied_rows"
            ),
            _sum_or_zero(child_rows * parent_rows).alias("n_pairs"),
        )

    return reduce(
        DataFrame.union,
        [audit_foreign_key(*foreign_key) for foreign_key in FOREIGN_KEYS],
    )


def class_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per training row and failed check: null device id, invalid or conflicting class, gender or age."""
    gender = F.col("gender")
    age = F.col("age")
    grp = F.col("grp")
    train = Tables(spark, data_dir).train
    labels = F.struct(gender, age, grp)
    first_labels = deduplicate_keep_first(
        train.select(FILE_ORDER_COLUMN, "device_id", labels.alias("first_claim")),
        "device_id",
        FILE_ORDER_COLUMN,
    )

    matches_class = F.lit(False)
    for cohort in COHORTS:
        in_range = (
            age >= cohort.min_age
            if cohort.max_age is None
            else age.between(cohort.min_age, cohort.max_age)
        )
        matches_class |= (grp == cohort.name) & (gender == cohort.gender) & in_range
    invalid_class = grp.isNull() | ~grp.isin(*CLASS_NAMES)
    invalid_gender = gender.isNull() | ~gender.isin("F", "M")
    invalid_age = age.isNull() | (age < 1)
    checks = {
        "no_device": F.col("device_id").isNull(),
        "bad_class": invalid_class,
        "bad_gender": invalid_gender,
        "bad_age": invalid_age,
        "class_mismatch": ~(
            invalid_class | invalid_gender | invalid_age | matches_class
        ),
        "conflicting_repeat": labels != F.col("first_claim"),
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    joined = join_skewed(train, first_labels, "device_id", "left")
    return joined.select(
        FILE_ORDER_COLUMN, "device_id", F.explode(failed_checks).alias("problem")
    )


def zone_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each time zone's fixed offset, event counts and how often the offset gives the wrong local hour."""
    tables = Tables(spark, data_dir)
    events = with_timezone(materialize_event_zones(tables.events, tables.polygons))
    metrics = {
        "n_events": F.count("*"),
        "n_devices": F.count_distinct("device_id"),
        "n_borrowed": F.count_if(
            F.col("own_zone").isNull() & (F.col("timezone") != NO_ZONE)
        ),
        "n_hour_differs": F.count_if(F.col("local_hour") != F.hour("local_ts")),
    }
    zone_stats = (
        with_local_time(with_local_hour(events, tables.offsets))
        .groupBy("timezone")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    zones = tables.polygons.select(F.col("zone_name").alias("timezone")).union(
        spark.range(1).select(F.lit(NO_ZONE))
    )
    return (
        with_utc_offset(zones.distinct(), tables.offsets)
        .join(zone_stats, "timezone", "left")
        .fillna(0, list(metrics))
    )


def train_test_token_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per token family, how much of the test vocabulary is unseen in the labelled training data."""
    tables = Tables(spark, data_dir)
    split_flags = (
        union_train_test(get_labelled_devices(tables.train), tables.test)
        .groupBy("device_id")
        .agg(
            *[
                F.bool_or(F.col("split") == split).alias(f"in_{split}")
                for split in ("train", "test")
            ]
        )
    )
    tokens = materialize(
        join_repartitioned(
            build_device_tokens(tables).drop("amount"), split_flags, "device_id", "left"
        ).fillna(False)
    )
    features = materialize(
        tokens.groupBy("feature")
        .agg(
            F.bool_or("in_train").alias("in_train"),
            F.bool_or("in_test").alias("in_test"),
        )
        .withColumn("unseen", F.col("in_test") & ~F.col("in_train"))
    )
    family = token_family(F.col("feature")).alias("family")
    feature_counts = features.groupBy(family).agg(
        F.count("*").alias("n_features"),
        F.count_if("in_train").alias("n_train_features"),
        F.count_if("in_test").alias("n_test_features"),
        F.count_if("unseen").alias("n_unseen_features"),
    )
    device_counts = (
        join_dimension(
            tokens.where("in_test"), features.select("feature", "unseen"), "feature"
        )
        .groupBy(family, "device_id")
        .agg(F.bool_or("unseen").alias("unseen"))
        .groupBy("family")
        .agg(
            F.count("*").alias("n_test_devices"),
            F.count_if("unseen").alias("n_unseen_devices"),
        )
    )
    return feature_counts.join(device_counts, "family", "left").fillna(0)


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
