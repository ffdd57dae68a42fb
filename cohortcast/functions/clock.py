"""Hour expressions for wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.arrays import sql_array

HOURS = range(24)

# Time zone of the event log's timestamps.
LOG_ZONE = "Asia/Shanghai"

# IANA zone IDs that Spark accepts although the JVM does not list them.
_EXTRA_ZONE_IDS = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def hour_name(hour: Column) -> Column:
    """Format an hour as `hour00` to `hour23`, preserving nulls."""
    return F.concat(F.lit("hour"), F.lpad(hour.cast("string"), 2, "0"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def shift_hour(hour: Column, offset_hours: Column) -> Column:
    """Shift `hour` by a whole number of hours, modulo 24."""
    return F.pmod(hour + offset_hours.cast("bigint"), F.lit(len(HOURS))).cast("int")


def hour_histogram(hour_col: str) -> Column:
    """Aggregate `hour_col` into an array of 24 hourly row counts, ignoring nulls."""
    return sql_array(f"count_if({hour_col} = {hour})" for hour in HOURS)


def to_local_time(spark: SparkSession, timestamp: Column, zone: Column) -> Column:
    """Convert `timestamp` from `LOG_ZONE` to local time in `zone`, or null if `zone` is not an IANA zone ID."""
    java = spark._jvm.java
    jvm_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    valid_zone_ids = [
        name
        for name in (*jvm_zone_ids, *_EXTRA_ZONE_IDS)
        if not name.startswith("SystemV/")
    ]
    return F.convert_timezone(
        F.lit(LOG_ZONE), F.when(zone.isin(valid_zone_ids), zone), timestamp
    )
