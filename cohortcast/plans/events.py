"""Event log jobs: per-device metrics, time zones and local hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.clock import HOURS, hour_name
from cohortcast.operators.activity import (
    busiest_device,
    device_activity,
    with_device_activity,
)
from cohortcast.operators.rows import drop_null_rows
from cohortcast.operators.zones import (
    materialize_event_zones,
    with_containing_zones,
    with_local_hour,
    with_local_time,
    with_timezone,
    build_zone_grid,
)
from cohortcast.sources.tables import Tables
from cohortcast.workspace import resolve_output_dir

LOCALIZED_EVENTS = "localized_events"


class MissingOffsetError(ValueError):
    """Raised when events fall in time zones that are missing from the offset table."""


def device_event_lookup(
    spark: SparkSession, data_dir: str, device_id: str | None = None
) -> DataFrame:
    """Return all events for one device, with the hour of each. Defaults to the device with the most events."""
    events = Tables(spark, data_dir).events
    target_id = busiest_device(events) if device_id is None else device_id
    device_events = events.where(F.col("device_id") == F.lit(target_id).cast("string"))
    return device_events.withColumns(
        {"event_hour": F.hour("ts"), "hour_name": hour_name(F.hour("ts"))}
    )


def device_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 24-bin histogram of each device's events by hour of day."""
    return device_activity(Tables(spark, data_dir).events, "hour_counts", "n_untimed")


def device_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, mean coordinates and hourly counts (hour00 to hour23) for each device with events."""
    metrics = ["counts", "mean_longitude", "mean_latitude"]
    activity = device_activity(Tables(spark, data_dir).events, *metrics, "hour_counts")
    return activity.selectExpr(
        "device_id",
        *metrics,
        *[f"hour_counts[{hour}] AS hour{hour:02d}" for hour in HOURS],
    )


def events_with_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its device's event count, mean coordinates and count for the same hour of day."""
    metrics = ["counts", "mean_longitude", "mean_latitude"]
    return with_device_activity(
        Tables(spark, data_dir).events, *metrics, "hour_counts"
    ).select(
        "src_pos",
        "event_id",
        "device_id",
        *metrics,
        F.get("hour_counts", F.hour("ts")).alias("same_hour_count"),
    )


def locate_point_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time zone of each distinct event location and the number of zones that contain it."""
    tables = Tables(spark, data_dir)
    coord_columns = ["longitude", "latitude"]
    points = (
        drop_null_rows(tables.events.select(coord_columns))
        .groupBy(coord_columns)
        .agg(F.count("*").alias("n_events"))
    )
    return with_containing_zones(points, build_zone_grid(tables.polygons)).select(
        *coord_columns,
        F.array_min("zones").alias("zone_name"),
        F.size(F.array_distinct("zones")).alias("n_zones"),
        "n_events",
    )


def localize_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event log with each event's time zone and local hour.

    Raises MissingOffsetError, and writes nothing, if a zone in use has no offset.
    """
    tables = Tables(spark, data_dir)
    zoned_events = materialize_event_zones(tables.events, tables.polygons)
    used_zones = (
        zoned_events.select(F.col("own_zone").alias("zone_name")).dropna().distinct()
    )
    if missing_zones := sorted(
        name
        for (name,) in used_zones.join(
            tables.offsets, "zone_name", "left_anti"
        ).collect()
    ):
        raise MissingOffsetError(
            f"events lie in zones without an offset: {', '.join(missing_zones)}"
        )
    localized = with_local_hour(with_timezone(zoned_events), tables.offsets).drop(
        "own_zone", "offset_hours"
    )
    return Tables(spark, resolve_output_dir(spark, output_dir)).write(
        LOCALIZED_EVENTS, localized
    )


def localize_events_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert events to local time using time zone rules (half-hour zones and DST) instead of fixed offsets."""
    tables = Tables(spark, data_dir)
    localized = with_local_time(
        with_timezone(materialize_event_zones(tables.events, tables.polygons))
    )
    return localized.select(
        "src_pos",
        "device_id",
        "ts",
        "timezone",
        "local_ts",
        F.hour("local_ts").alias("local_hour"),
    )
