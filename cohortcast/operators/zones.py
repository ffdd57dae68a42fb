"""Resolve time zones from coordinates and derive local hours.

Point-in-polygon lookup is an equi-join on grid cell followed by ray casting. Each cell stores only the edges that
a ray from inside it can cross, so each event is resolved within its own row with no aggregation after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.arrays import evaluate_once
from cohortcast.functions.clock import HOURS, hour_histogram, shift_hour, to_local_time
from cohortcast.operators.joins import join_skewed
from cohortcast.operators.ordering import deduplicate_keep_first
from cohortcast.operators.rows import drop_null_rows
from cohortcast.sources.schemas import FILE_ORDER_COLUMN
from cohortcast.workspace import materialize

# Sentinel for events whose time zone cannot be resolved. Its UTC offset is 0.
NO_ZONE = "None"

# Cell size in degrees. Rays are cast east, so a small cell height keeps the edge lists short.
CELL_WIDTH = 8.0
CELL_HEIGHT = 0.125

# True if an eastward ray from the point crosses the edge running from (x1, y1) north to (x2, y2).
_RAY_CROSSES_EDGE_SQL = """
    edge.y1 <= latitude AND latitude < edge.y2
    AND (edge.x2 - edge.x1) * (latitude - edge.y1) > (longitude - edge.x1) * (edge.y2 - edge.y1)
"""


def build_zone_grid(polygons: DataFrame) -> DataFrame:
    """Build a spatial index with one row per grid cell (band, strip) and its candidate polygons' `outlines`."""
    bands = (
        _extract_polygon_edges(polygons)
        .withColumn("band", F.explode(F.sequence(_grid_row("y1"), _grid_row("y2"))))
        .groupBy("polygon_id", "zone_name", "band")
        .agg(
            F.min(F.least("x1", "x2")).alias("west"),
            F.max(F.greatest("x1", "x2")).alias("east"),
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        )
    )
    cells = bands.withColumn(
        "strip", F.explode(F.sequence(_grid_column("west"), _grid_column("east")))
    )
    candidate_edges = F.expr(
        f"filter(edges, edge -> {_cell_index_sql('greatest(edge.x1, edge.x2)', 180, CELL_WIDTH)} >= strip)"
    )
    outlines = F.collect_list(
        F.struct("zone_name", "west", "east", candidate_edges.alias("edges"))
    )
    return materialize(cells.groupBy("band", "strip").agg(outlines.alias("outlines")))


def with_containing_zones(points: DataFrame, grid: DataFrame) -> DataFrame:
    """Add `zones`, the zone names of all polygons that contain (longitude, latitude).

    Containment follows the even-odd rule over all rings, so holes are excluded, and a point on a shared
    boundary belongs to the polygon east or north of it.
    """
    is_inside = f"longitude >= it.west AND longitude < it.east AND size(filter(it.edges, edge -> {_RAY_CROSSES_EDGE_SQL})) % 2 = 1"
    zones = F.expr(f"coalesce(filter(outlines, it -> {is_inside}).zone_name, array())")
    indexed_points = points.withColumns(
        {"band": _grid_row("latitude"), "strip": _grid_column("longitude")}
    )
    joined = join_skewed(indexed_points, grid, ["band", "strip"], "left")
    return joined.select(*points.columns, evaluate_once(zones).alias("zones"))


def with_event_zone(events: DataFrame, grid: DataFrame) -> DataFrame:
    """Add `own_zone`: the lexicographically first zone containing the event, or null if there is none."""
    return with_containing_zones(events, grid).select(
        *events.columns, F.array_min("zones").alias("own_zone")
    )


def materialize_event_zones(events: DataFrame, polygons: DataFrame) -> DataFrame:
    """Materialize events with their `own_zone` so downstream steps do not recompute the spatial join."""
    return materialize(with_event_zone(events, build_zone_grid(polygons)))


def with_timezone(events: DataFrame) -> DataFrame:
    """Add `timezone` from the event's `own_zone`, falling back to the device's first known zone, then 'None'."""
    known_zones = drop_null_rows(
        events.select(
            "device_id", FILE_ORDER_COLUMN, F.col("own_zone").alias("timezone")
        )
    )
    joined = join_skewed(
        events,
        deduplicate_keep_first(known_zones, "device_id", FILE_ORDER_COLUMN),
        "device_id",
        "left",
    )
    timezone = F.coalesce("own_zone", "timezone", F.lit(NO_ZONE))
    return joined.select(*events.columns, timezone.alias("timezone"))


def with_utc_offset(
    df: DataFrame, offsets: DataFrame, zone_col: str = "timezone"
) -> DataFrame:
    """Add `offset_hours` for the zone in `zone_col`: 0 for NO_ZONE, null for other zones missing from `offsets`."""
    joined = join_skewed(
        df,
        offsets.select(F.col("zone_name").alias(zone_col), "offset_hours"),
        zone_col,
        "left",
    )
    offset = F.when(F.col(zone_col) == NO_ZONE, 0).otherwise(F.col("offset_hours"))
    return joined.select(*df.columns, offset.alias("offset_hours"))


def with_local_hour(events: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add `offset_hours` and the `local_hour` derived from that fixed offset."""
    return with_utc_offset(events, offsets).withColumn(
        "local_hour", shift_hour(F.hour("ts"), F.col("offset_hours"))
    )


def with_local_time(events: DataFrame) -> DataFrame:
    """Add `local_ts` using IANA rules, which handle fractional-hour offsets and daylight saving time."""
    local_ts = to_local_time(events.sparkSession, F.col("ts"), F.col("timezone"))
    return events.withColumn(
        "local_ts",
        F.when(F.col("timezone") == NO_ZONE, F.col("ts")).otherwise(local_ts),
    )


def build_local_hour_histograms(
    events: DataFrame, grid: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Count events per local hour as (device_id, hour_counts), in a single batch or streaming aggregation.

    Events with no zone of their own are counted by logged hour, and that histogram is then rotated by the offset
    of the device's first known zone. This avoids joining per-device zones back to the events.
    """
    events_with_zone = with_event_zone(
        events.where(F.col("device_id").isNotNull()), grid
    )
    has_zone = F.col("own_zone").isNotNull()
    event_hours = with_utc_offset(events_with_zone, offsets, "own_zone").select(
        "device_id",
        "offset_hours",
        F.when(has_zone, F.col(FILE_ORDER_COLUMN)).alias("zone_order"),
        F.when(has_zone, shift_hour(F.hour("ts"), F.col("offset_hours"))).alias(
            "local_hour"
        ),
        F.when(~has_zone, F.hour("ts")).alias("logged_hour"),
    )
    first_offset = F.when(
        F.count("zone_order") > 0, F.min_by("offset_hours", "zone_order")
    ).otherwise(0)
    histograms = event_hours.groupBy("device_id").agg(
        hour_histogram("local_hour").alias("placed"),
        hour_histogram("logged_hour").alias("borrowing"),
        first_offset.cast("bigint").alias("first_offset"),
    )
    start_index = shift_hour(F.lit(0), -F.col("first_offset")) + 1
    rotated = F.slice(F.concat("borrowing", "borrowing"), start_index, len(HOURS))
    hour_counts = F.coalesce(
        F.zip_with("placed", rotated, lambda matched, fallback: matched + fallback),
        F.col("placed"),
    )
    return histograms.select(
        "device_id", evaluate_once(hour_counts).alias("hour_counts")
    )


def _extract_polygon_edges(polygons: DataFrame) -> DataFrame:
    """Extract non-horizontal edges, oriented south to north so the result is independent of winding order."""
    rings = polygons.selectExpr("polygon_id", "zone_name", "explode(rings) AS ring")
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    endpoints = "sort_array(array(struct(a.lat AS y, a.lon AS x), struct(b.lat AS y, b.lon AS x)))"
    edges = rings.withColumn(
        "ends",
        F.expr(f"explode(zip_with(ring, {next_vertices}, (a, b) -> {endpoints}))"),
    )
    return edges.where("ends[0].y < ends[1].y").selectExpr(
        "polygon_id",
        "zone_name",
        "ends[0].x AS x1",
        "ends[0].y AS y1",
        "ends[1].x AS x2",
        "ends[1].y AS y2",
    )


def _grid_row(latitude: str) -> Column:
    return F.expr(_cell_index_sql(latitude, 90, CELL_HEIGHT))


def _grid_column(longitude: str) -> Column:
    return F.expr(_cell_index_sql(longitude, 180, CELL_WIDTH))


def _cell_index_sql(degrees: str, limit: int, cell_size: float) -> str:
    """Return SQL for a cell index, clamping out-of-range coordinates to bound the grid without dropping them."""
    return f"int(floor(if(abs({degrees}) > {limit}, sign({degrees}) * {limit}, {degrees}) / {cell_size}D))"
