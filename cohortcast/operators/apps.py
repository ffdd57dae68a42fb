"""Joins from devices through events and apps to labels. An event id shared by several devices counts for each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.nulls import all_not_null
from cohortcast.operators.joins import (
    aggregate_by_key,
    join_dimension,
    join_fact_tables,
)
from cohortcast.operators.rows import drop_null_rows, get_distinct_keys


def filter_active_apps(app_events: DataFrame) -> DataFrame:
    """Return the app events in which the app was active."""
    return app_events.where(F.col("is_active"))


def join_app_events_to_devices(
    events: DataFrame, app_events: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return event_id, app_id and `extra_cols` of each app event with its device_id. May contain duplicates."""
    return join_fact_tables(
        _select_valid_app_events(app_events, *extra_cols),
        _select_event_devices(events),
        "event_id",
    )


def get_device_apps(events: DataFrame, app_events: DataFrame) -> DataFrame:
    """Return the distinct (device_id, app_id) pairs from events without nulls, including inactive apps."""
    device_apps = join_app_events_to_devices(drop_null_rows(events), app_events).select(
        "device_id", "app_id"
    )
    return aggregate_by_key(
        device_apps,
        "device_id",
        lambda df: df.distinct(),
        _select_event_devices(events),
    )


def with_labels(apps: DataFrame, app_labels: DataFrame) -> DataFrame:
    """Add `labels`, the distinct labels of each row's app. Using an array avoids row fan-out before a shuffle."""
    label_sets = app_labels.groupBy("app_id").agg(
        F.collect_set("label_id").alias("labels")
    )
    labelled = join_dimension(apps, label_sets, "app_id", "left")
    return labelled.withColumn("labels", F.coalesce("labels", F.array()))


def collect_event_tags(
    event_apps: DataFrame, app_tags: DataFrame, tag_col: str
) -> DataFrame:
    """Collect the set of app tags for each event_id. Set size is bounded by the number of distinct tags.

    `app_tags` maps app_id to `tag_col`, such as a label or a category name.
    """
    tagged = join_dimension(
        event_apps, get_distinct_keys(app_tags, "app_id", tag_col), "app_id"
    )
    return tagged.groupBy("event_id").agg(F.collect_set(tag_col).alias(tag_col))


def count_events_by_tag(
    events: DataFrame, app_events: DataFrame, app_tags: DataFrame, tag_col: str
) -> DataFrame:
    """Return (device_id, `tag_col`, n_events), counting the distinct events where an app with that tag was active.

    App events are joined to tags only after their shuffle and are immediately aggregated to one set per event.
    The sets are then shuffled by device as arrays before being exploded and counted.
    """

    def count_tags(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(tag_col, F.explode(tag_col))
            .groupBy("device_id", tag_col)
            .agg(F.count("*").alias("n_events"))
        )

    active_apps = _select_valid_app_events(filter_active_apps(app_events))
    event_tags = join_fact_tables(
        active_apps,
        _select_event_devices(events),
        "event_id",
        lambda apps: collect_event_tags(apps, app_tags, tag_col),
    )
    return aggregate_by_key(
        event_tags.select("device_id", tag_col),
        "device_id",
        count_tags,
        _select_event_devices(events),
    )


def label_counts(
    events: DataFrame, app_events: DataFrame, app_labels: DataFrame
) -> DataFrame:
    """Return (device_id, label_id, n_events). Active apps that share a label count once per event."""
    return count_events_by_tag(events, app_events, app_labels, "label_id")


def _select_valid_app_events(app_events: DataFrame, *extra_cols: str) -> DataFrame:
    return app_events.where(all_not_null(["event_id", "app_id"])).select(
        "event_id", "app_id", *extra_cols
    )


def _select_event_devices(events: DataFrame) -> DataFrame:
    return drop_null_rows(events.select("event_id", "device_id"))
