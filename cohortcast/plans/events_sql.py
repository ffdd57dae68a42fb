"""Reference SQL for the expected output of the event jobs."""

DEVICE_EVENT_LOOKUP = """
SELECT *, hour(ts)::INT AS event_hour, strftime(ts, 'hour%H') AS hour_name
FROM device_events
WHERE device_id = (
    SELECT device_id FROM device_events WHERE device_id IS NOT NULL
    GROUP BY device_id ORDER BY count(*) DESC, device_id LIMIT 1
)
"""

_HOUR_COUNTS = ", ".join(f"count(*) FILTER (hour(ts) = {hour})" for hour in range(24))

DEVICE_HOUR_HISTOGRAM = f"""
SELECT device_id, [{_HOUR_COUNTS}] AS hour_counts, count(*) - count(ts) AS n_untimed
FROM device_events WHERE device_id IS NOT NULL GROUP BY device_id
"""

DEVICE_HOUR_PIVOT = f"""
SELECT device_id, count(event_id) AS counts, avg(longitude) AS mean_longitude, avg(latitude) AS mean_latitude,
       {", ".join(f"count(*) FILTER (hour(ts) = {hour}) AS hour{hour:02d}" for hour in range(24))}
FROM device_events WHERE device_id IS NOT NULL GROUP BY device_id
"""

EVENTS_WITH_DEVICE_STATS = """
SELECT src_pos, event_id, device_id,
       if(device_id IS NULL, NULL, count(event_id) OVER device) AS counts,
       if(device_id IS NULL, NULL, avg(longitude) OVER device) AS mean_longitude,
       if(device_id IS NULL, NULL, avg(latitude) OVER device) AS mean_latitude,
       if(device_id IS NULL OR ts IS NULL, NULL, count(*) OVER (PARTITION BY device_id, hour(ts))) AS same_hour_count
FROM device_events WINDOW device AS (PARTITION BY device_id)
"""

POINT_ZONES = """
WITH points AS (
    SELECT longitude, latitude, count(*) AS n_events FROM device_events
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY longitude, latitude
), corners AS (
    SELECT polygon_id, zone_name, ring, generate_subscripts(ring, 1) AS i
    FROM (SELECT polygon_id, zone_name, unnest(rings) AS ring FROM zone_polygons)
), edges AS MATERIALIZED (
    SELECT polygon_id, zone_name, ring[i].lon AS x1, ring[i].lat AS y1,
           ring[i % len(ring) + 1].lon AS x2, ring[i % len(ring) + 1].lat AS y2
    FROM corners
), inside AS (
    SELECT longitude, latitude, zone_name
    FROM points JOIN edges ON least(y1, y2) <= latitude AND latitude < greatest(y1, y2)
    WHERE if(latitude = y2, x2, x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)) > longitude
    GROUP BY longitude, latitude, zone_name, polygon_id HAVING count(*) % 2 = 1
)
SELECT longitude, latitude, min(zone_name) AS zone_name, count(DISTINCT zone_name)::INT AS n_zones, n_events
FROM points LEFT JOIN inside USING (longitude, latitude) GROUP BY longitude, latitude, n_events
"""

ZONED_EVENTS = f"""
WITH placed AS (
    SELECT e.*, p.zone_name AS own_zone FROM device_events e LEFT JOIN ({POINT_ZONES}) p USING (longitude, latitude)
), zoned AS (
    SELECT *, coalesce(
        own_zone, if(device_id IS NULL, NULL, arg_min(own_zone, src_pos) OVER (PARTITION BY device_id)), 'None'
    ) AS timezone
    FROM placed
)
SELECT zoned.*, (((hour(ts) + if(timezone = 'None', 0, offset_hours)) % 24 + 24) % 24)::INT AS local_hour
FROM zoned LEFT JOIN zone_offsets ON zone_name = timezone
"""

LOCALIZED_EVENTS = f"SELECT * EXCLUDE (own_zone) FROM ({ZONED_EVENTS})"

EVENTS_IN_TRUE_TIME = f"""
SELECT *, CASE
    WHEN timezone = 'None' THEN ts
    WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone(timezone, timezone('Asia/Shanghai', ts))
END AS local_ts
FROM ({ZONED_EVENTS})
"""

EXACTLY_LOCALIZED_EVENTS = f"""
SELECT src_pos, device_id, ts, timezone, local_ts, hour(local_ts)::INT AS local_hour FROM ({EVENTS_IN_TRUE_TIME})
"""
