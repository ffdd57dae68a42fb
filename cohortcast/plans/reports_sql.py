"""Reference SQL for the per-class reports."""

from cohortcast.plans.devices_sql import LABELLED_DEVICES, SHUFFLED_DEVICES_BY_CLASS
from cohortcast.plans.events_sql import ZONED_EVENTS
from cohortcast.plans.features_sql import ACTIVE_LABELS, COMPLETE_EVENTS

CATEGORY_REACH_BY_CLASS = f"""
SELECT grp, category, count(DISTINCT device_id) AS n_devices, count(DISTINCT (device_id, event_id)) AS n_events,
       n_devices / class_size AS reach
FROM ({SHUFFLED_DEVICES_BY_CLASS}) JOIN device_events USING (device_id) JOIN ({ACTIVE_LABELS}) USING (event_id)
JOIN label_categories USING (label_id)
WHERE category IS NOT NULL GROUP BY grp, category, class_size
"""

LOCAL_HOUR_PROFILE_BY_CLASS = f"""
WITH used AS MATERIALIZED (
    SELECT grp, device_id, local_hour, 1 / count(*) OVER (PARTITION BY device_id) AS share
    FROM ({ZONED_EVENTS}) JOIN ({LABELLED_DEVICES}) USING (device_id) WHERE local_hour IS NOT NULL
), slots AS (
    SELECT grp, count(DISTINCT device_id) AS class_size, unnest(range(24))::INT AS local_hour FROM used GROUP BY grp
)
SELECT grp, local_hour, count(device_id) AS n_events, count(DISTINCT device_id) AS n_devices,
       coalesce(sum(share), 0) / class_size AS mean_share
FROM slots LEFT JOIN used USING (grp, local_hour) GROUP BY grp, local_hour, class_size
"""

TOP_APPS_BY_CLASS = f"""
WITH owned AS (
    SELECT DISTINCT grp, device_id, app_id
    FROM ({LABELLED_DEVICES}) JOIN ({COMPLETE_EVENTS}) USING (device_id) JOIN app_events USING (event_id)
    WHERE app_id IS NOT NULL
), sized AS (
    SELECT *, count(DISTINCT device_id) OVER (PARTITION BY grp) AS class_size,
           count(*) OVER (PARTITION BY app_id) / count(DISTINCT device_id) OVER () AS overall_share
    FROM owned
)
SELECT grp, (row_number() OVER (PARTITION BY grp ORDER BY count(*) DESC, app_id))::INT AS app_rank, app_id,
       count(*) AS n_devices, n_devices / class_size AS class_share, class_share / overall_share AS lift
FROM sized GROUP BY grp, app_id, class_size, overall_share QUALIFY app_rank <= 20
"""
