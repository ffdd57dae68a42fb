"""Long-format token tables of (key, feature, amount) rows, with features formatted as `family:value`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.text import tokens_to_text, make_token
from cohortcast.operators.apps import with_labels
from cohortcast.operators.joins import spread

# Token families.
BRAND = "phone_brand"
MODEL = "device_model"
BRAND_MODEL = "concated"
APP = "app_id"
LABEL = "label_id"
LOCAL_HOUR = "local_hour"

HANDSET_FAMILIES = (BRAND, MODEL, BRAND_MODEL)
USAGE_FAMILIES = (APP, LABEL)
FAMILIES = (*HANDSET_FAMILIES, *USAGE_FAMILIES, LOCAL_HOUR)


def build_handset_tokens(
    handsets: DataFrame, families: Sequence[str] = HANDSET_FAMILIES
) -> DataFrame:
    """Build one token per family for each (device_id, phone_brand, device_model) row."""
    brand = F.col("phone_brand")
    model = F.col("device_model")
    values_by_family = {BRAND: brand, MODEL: model, BRAND_MODEL: F.concat(brand, model)}
    features = F.array(
        *[make_token(family, values_by_family[family]) for family in families]
    )
    return handsets.select(
        "device_id", F.explode(features).alias("feature"), _unit_amount()
    )


def app_token_array() -> Column:
    """Return an array of the tokens for an app's `labels`, followed by its app token."""
    return F.array_append(
        _label_token_array(F.col("labels")), make_token(APP, F.col("app_id"))
    )


def build_usage_tokens(apps: DataFrame, app_labels: DataFrame | None) -> DataFrame:
    """Build app tokens from distinct (device_id, app_id) rows, plus label tokens if `app_labels` is given.

    The input has only one row per device and app, so it can be repartitioned by device before exploding labels.
    """
    if app_labels is None:
        return apps.select(
            "device_id",
            make_token(APP, F.col("app_id")).alias("feature"),
            _unit_amount(),
        )
    repartitioned = spread(with_labels(apps, app_labels), "device_id", [apps])
    # Append a null label to each row as a placeholder for the app token.
    exploded = repartitioned.withColumn(
        "label_id", F.explode(F.array_append("labels", F.lit(None)))
    )
    is_app = F.col("label_id").isNull()
    deduplicated = exploded.select(
        "device_id", "label_id", F.when(is_app, F.col("app_id")).alias("app_id")
    ).distinct()
    feature = F.when(is_app, make_token(APP, F.col("app_id"))).otherwise(
        make_token(LABEL, F.col("label_id"))
    )
    return deduplicated.select("device_id", feature.alias("feature"), _unit_amount())


def build_presence_tokens(
    events: DataFrame, key: str, family: str, value: Column
) -> DataFrame:
    """Build one token with amount 1 per non-null key and distinct value, including null values."""
    tokens = events.where(F.col(key).isNotNull()).select(
        key, make_token(family, value).alias("feature")
    )
    return tokens.distinct().select(key, "feature", _unit_amount())


def build_count_tokens(
    events: DataFrame, key: str, family: str, value: Column
) -> DataFrame:
    """Build one token per non-null key and non-null value, with the row count as its amount."""
    counts = (
        events.where(F.col(key).isNotNull() & value.isNotNull())
        .groupBy(key, value.alias("_value"))
        .count()
    )
    return counts.select(
        key,
        make_token(family, F.col("_value")).alias("feature"),
        F.col("count").alias("amount"),
    )


def build_hour_slot_tokens(histograms: DataFrame) -> DataFrame:
    """Explode each (device_id, hour_counts) row into 24 local-hour tokens, including zero counts."""
    hourly_counts = histograms.select(
        "device_id", F.posexplode("hour_counts").alias("hour", "amount")
    )
    return hourly_counts.select(
        "device_id", make_token(LOCAL_HOUR, F.col("hour")).alias("feature"), "amount"
    )


def build_usage_bags(apps: DataFrame, app_labels: DataFrame, key: str) -> DataFrame:
    """Aggregate distinct (`key`, app_id) rows into n_apps, n_labels, app_bag and label_bag per key.

    Apps are already deduplicated, so bag size is bounded by the app catalogue rather than by event volume.
    """
    aggregated = (
        with_labels(apps, app_labels)
        .repartition(key)
        .groupBy(key)
        .agg(
            F.collect_list(make_token(APP, F.col("app_id"))).alias("apps"),
            F.array_distinct(F.flatten(F.collect_list("labels"))).alias("labels"),
        )
    )
    return aggregated.select(
        key,
        F.size("apps").cast("bigint").alias("n_apps"),
        F.size("labels").cast("bigint").alias("n_labels"),
        tokens_to_text(F.col("apps")).alias("app_bag"),
        tokens_to_text(_label_token_array(F.col("labels"))).alias("label_bag"),
    )


def _label_token_array(labels: Column) -> Column:
    return F.transform(labels, lambda label: make_token(LABEL, label))


def _unit_amount() -> Column:
    return F.lit(1).cast("bigint").alias("amount")
