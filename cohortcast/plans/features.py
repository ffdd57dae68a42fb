"""Jobs that build dense profiles and token tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.text import make_token, token_family
from cohortcast.operators.apps import (
    filter_active_apps,
    get_device_apps,
    collect_event_tags,
    label_counts,
)
from cohortcast.operators.dense import MISSING, dense_profiles
from cohortcast.operators.devices import (
    class_code,
    count_devices_by_class,
    encode_phones,
    get_distinct_devices,
    deduplicate_phones,
    get_labelled_devices,
    union_train_test,
)
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.rows import drop_null_rows, get_distinct_keys
from cohortcast.operators.tokens import (
    APP,
    BRAND,
    FAMILIES,
    HANDSET_FAMILIES,
    LABEL,
    LOCAL_HOUR,
    MODEL,
    build_count_tokens,
    build_handset_tokens,
    build_hour_slot_tokens,
    build_presence_tokens,
    build_usage_bags,
    build_usage_tokens,
)
from cohortcast.operators.zones import build_local_hour_histograms, build_zone_grid
from cohortcast.session import map_concurrently, run_concurrently
from cohortcast.sources.tables import Tables
from cohortcast.workspace import materialize, resolve_output_dir

STANDARD_FAMILIES = (BRAND, MODEL, APP, LABEL)
FAMILIES_WITH_HOURS = (*STANDARD_FAMILIES, LOCAL_HOUR)

# Output table names.
TOKENS = "tokens"
DENSE_TABLES = {"train": "train_features", "test": "test_features"}


def build_device_tokens(
    tables: Tables,
    families: Sequence[str] = STANDARD_FAMILIES,
    localized_events: DataFrame | None = None,
    handsets: DataFrame | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Build (device_id, feature, amount) rows for the given token families, reading only the required tables.

    Handset tokens cover the train and test devices, or `handsets` if given. App, label and hour tokens cover any
    device in the event log, or in `events` if given. Hours come from `localized_events` if given, and
    otherwise from the raw events.
    """
    if not families or set(families) - set(FAMILIES):
        raise ValueError(f"families must be some of {FAMILIES}, not {tuple(families)}")
    if events is None and set(families) - set(HANDSET_FAMILIES):
        events = tables.events
    token_dfs = []
    if handset_families := [
        family for family in HANDSET_FAMILIES if family in families
    ]:
        if handsets is None:
            devices = get_distinct_devices(tables.train, tables.test)
            handsets = devices.join(
                deduplicate_phones(tables.phones), "device_id", "left"
            )
        token_dfs.append(build_handset_tokens(handsets, handset_families))
    if APP in families or LABEL in families:
        apps = get_device_apps(events, tables.app_events)
        usage_tokens = build_usage_tokens(
            apps, tables.app_labels if LABEL in families else None
        )
        token_dfs.append(
            usage_tokens
            if APP in families
            else usage_tokens.where(token_family(F.col("feature")) == LABEL)
        )
    if LOCAL_HOUR in families and localized_events is not None:
        token_dfs.append(
            build_count_tokens(
                localized_events, "device_id", LOCAL_HOUR, F.col("local_hour")
            )
        )
    elif LOCAL_HOUR in families:
        histograms = build_local_hour_histograms(
            events, build_zone_grid(tables.polygons), tables.offsets
        )
        token_dfs.append(build_hour_slot_tokens(histograms).where(F.col("amount") > 0))
    return reduce(DataFrame.union, token_dfs)


def token_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each device's brand, model, app and label tokens, the base features for all sparse models."""
    tokens = build_device_tokens(Tables(spark, data_dir))
    return (
        Tables(spark, resolve_output_dir(spark, output_dir))
        .write(TOKENS, tokens)
        .drop("amount")
    )


def token_features_with_hours(
    spark: SparkSession, data_dir: str, families: Sequence[str] = FAMILIES_WITH_HOURS
) -> DataFrame:
    """Return tokens for the given families. `amount` is the event count for local hours and 1 otherwise."""
    return build_device_tokens(Tables(spark, data_dir), families)


def phone_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brand, model and feature-cross tokens for every train and test device, so that all can be scored."""
    tokens = build_device_tokens(Tables(spark, data_dir), HANDSET_FAMILIES)
    return tokens.select(
        "device_id", token_family(F.col("feature")).alias("family"), "feature"
    )


def dense_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unused_label: int = MISSING,
) -> DataFrame:
    """Build one numeric row per train and test device, and write two wide tables with the same feature columns."""
    tables = Tables(spark, data_dir)
    labelled = get_labelled_devices(tables.train)
    class_counts, phones = run_concurrently(
        spark,
        lambda: count_devices_by_class(labelled),
        lambda: encode_phones(tables.phones),
    )
    encoded_train = labelled.select(
        "device_id", class_code(list(class_counts)).alias("class_code")
    )
    devices = union_train_test(encoded_train, tables.test).join(
        phones.devices, "device_id", "left"
    )
    profiles = dense_profiles(
        devices, tables.events, tables.app_events, tables.app_labels, unused_label
    )
    profiles = replace(profiles, frame=materialize(profiles.frame))

    wide_df = profiles.wide()
    splits = {
        DENSE_TABLES["train"]: wide_df.where(F.col("split") == "train").drop("split"),
        DENSE_TABLES["test"]: wide_df.where(F.col("split") == "test").drop(
            "split", "class_code"
        ),
    }
    output_store = Tables(spark, resolve_output_dir(spark, output_dir))
    map_concurrently(spark, lambda split: output_store.write(*split), splits.items())
    return profiles.frame


def label_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per device and app label, the events in which an app with that label was active."""
    tables = Tables(spark, data_dir)
    counts = label_counts(tables.events, tables.app_events, tables.app_labels)
    return counts.select(
        "device_id",
        "label_id",
        make_token("cat", F.col("label_id")).alias("feature"),
        "n_events",
    )


def event_label_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels of the active apps for each event ID."""
    tables = Tables(spark, data_dir)
    active_apps = get_distinct_keys(
        filter_active_apps(tables.app_events), "event_id", "app_id"
    ).repartition("event_id")
    event_labels = collect_event_tags(
        active_apps, tables.app_labels, "label_id"
    ).withColumn("label_id", F.explode("label_id"))
    return event_labels.withColumn("feature", make_token("cat", F.col("label_id")))


def event_token_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build app and label token bags for each event that has apps and no null fields."""
    tables = Tables(spark, data_dir)
    bags = build_usage_bags(
        get_distinct_keys(tables.app_events, "event_id", "app_id"),
        tables.app_labels,
        "event_id",
    )
    events = drop_null_rows(tables.events).select("src_pos", "event_id", "device_id")
    return join_skewed(events, bags, "event_id").select(
        *events.columns, "app_bag", "label_bag"
    )


def device_token_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each device's distinct app and label tokens, ignoring events with null fields."""
    tables = Tables(spark, data_dir)
    return build_usage_bags(
        get_device_apps(tables.events, tables.app_events),
        tables.app_labels,
        "device_id",
    )


def user_activity_tokens(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    key: str = "user_id",
    time: str = "ts",
    token_columns: Sequence[str] = ("event_type",),
) -> DataFrame:
    """Build presence tokens from `token_columns` and hourly count tokens, for any event log and entity key."""
    events = Tables(spark, data_dir).read(table)
    token_dfs = [
        build_presence_tokens(events, key, column, F.col(column))
        for column in token_columns
    ]
    return reduce(
        DataFrame.union,
        token_dfs,
        build_count_tokens(events, key, "hour", F.hour(time)),
    )
