"""Reference SQL for the expected output of the feature jobs."""

from cohortcast.plans.devices_sql import (
    DEDUPLICATED_PHONES,
    MODELLED_DEVICES,
    PHONE_CODES,
    TRAINING_TARGETS,
)
from cohortcast.plans.events_sql import DEVICE_HOUR_HISTOGRAM, ZONED_EVENTS

COMPLETE_EVENTS = "SELECT * FROM device_events WHERE COLUMNS(*) IS NOT NULL"

EVENT_TOKENS = """
SELECT event_id, 'app_id:' || app_id AS feature FROM app_events WHERE app_id IS NOT NULL
UNION SELECT event_id, 'label_id:' || label_id FROM app_events JOIN app_labels USING (app_id) WHERE label_id IS NOT NULL
"""

USAGE_TOKENS = f"SELECT DISTINCT device_id, feature FROM ({COMPLETE_EVENTS}) JOIN ({EVENT_TOKENS}) USING (event_id)"

PHONE_TOKENS = f"""
WITH handsets AS (
    SELECT * FROM (SELECT device_id FROM gender_age_train UNION SELECT device_id FROM gender_age_test)
    LEFT JOIN ({DEDUPLICATED_PHONES}) USING (device_id) WHERE device_id IS NOT NULL
), named AS (
    SELECT device_id, unnest(['phone_brand', 'device_model', 'concated']) AS family,
           unnest([phone_brand, device_model, phone_brand || device_model]) AS value
    FROM handsets
)
SELECT device_id, family, family || ':' || coalesce(value, 'nan') AS feature FROM named
"""

TOKEN_FEATURES = f"""
SELECT device_id, feature FROM ({PHONE_TOKENS}) WHERE family <> 'concated' UNION ALL SELECT * FROM ({USAGE_TOKENS})
"""

LOCAL_HOUR_TOKENS = f"""
SELECT device_id, 'local_hour:' || local_hour AS feature, count(*) AS amount FROM ({ZONED_EVENTS})
WHERE device_id IS NOT NULL AND local_hour IS NOT NULL GROUP BY device_id, local_hour
"""

TOKEN_FEATURES_WITH_HOURS = f"""
SELECT *, 1::BIGINT AS amount FROM ({TOKEN_FEATURES}) UNION ALL SELECT * FROM ({LOCAL_HOUR_TOKENS})
"""

ACTIVE_LABELS = """
SELECT DISTINCT event_id, label_id FROM app_events JOIN app_labels USING (app_id)
WHERE is_active AND event_id IS NOT NULL AND label_id IS NOT NULL
"""

EVENT_LABEL_PRESENCE = (
    f"SELECT event_id, label_id, 'cat:' || label_id AS feature FROM ({ACTIVE_LABELS})"
)

LABEL_EVENT_COUNTS = f"""
SELECT device_id, label_id, 'cat:' || label_id AS feature, count(DISTINCT event_id) AS n_events
FROM device_events JOIN ({ACTIVE_LABELS}) USING (event_id) WHERE device_id IS NOT NULL GROUP BY device_id, label_id
"""

DENSE_FEATURES = f"""
WITH devices AS (
    SELECT *,
           (SELECT coalesce(list_sort(list(DISTINCT hour(ts))), []) FROM device_events WHERE ts IS NOT NULL) AS hours,
           (SELECT coalesce(list_sort(list(DISTINCT label_id::VARCHAR)), []) FROM ({ACTIVE_LABELS})) AS labels
    FROM ({MODELLED_DEVICES})
), activity AS (
    SELECT device_id, count(event_id) AS counts, avg(longitude) AS longitude, avg(latitude) AS latitude
    FROM device_events GROUP BY device_id
), used AS (
    SELECT device_id, map(list(label_id::VARCHAR), list(n_events)) AS by_label
    FROM ({LABEL_EVENT_COUNTS}) GROUP BY device_id
)
SELECT device_id, split, if(split = 'train', class_code, NULL) AS class_code,
       coalesce(brand_code, -1) AS brand_code, coalesce(model_code, -1) AS model_code, coalesce(counts, -1) AS counts,
       coalesce(longitude, -1) AS mean_longitude, coalesce(latitude, -1) AS mean_latitude,
       [coalesce(h.hour_counts[slot + 1], -1) FOR slot IN hours] AS hour_counts,
       [coalesce(by_label[label], -1) FOR label IN labels] AS label_counts
FROM devices LEFT JOIN ({TRAINING_TARGETS}) USING (device_id) LEFT JOIN ({PHONE_CODES}) USING (device_id)
LEFT JOIN activity USING (device_id) LEFT JOIN ({DEVICE_HOUR_HISTOGRAM}) h USING (device_id)
LEFT JOIN used USING (device_id)
"""

_BAG_AGGREGATES = """
string_agg(feature, ' ' ORDER BY feature) FILTER (feature ^@ 'app_id:') AS app_bag,
coalesce(string_agg(feature, ' ' ORDER BY feature) FILTER (feature ^@ 'label_id:'), '') AS label_bag
"""

EVENT_TOKEN_BAGS = f"""
SELECT src_pos, event_id, device_id, app_bag, label_bag
FROM ({COMPLETE_EVENTS}) JOIN (SELECT event_id, {_BAG_AGGREGATES} FROM ({EVENT_TOKENS}) GROUP BY event_id) USING (event_id)
"""

DEVICE_TOKEN_BAGS = f"""
SELECT device_id, count(*) FILTER (feature ^@ 'app_id:') AS n_apps,
       count(*) FILTER (feature ^@ 'label_id:') AS n_labels, {_BAG_AGGREGATES}
FROM ({USAGE_TOKENS}) GROUP BY device_id
"""

USER_ACTIVITY_TOKENS = """
SELECT DISTINCT user_id, 'event_type:' || coalesce(event_type, 'nan') AS feature, 1::BIGINT AS amount
FROM events WHERE user_id IS NOT NULL
UNION ALL
SELECT user_id, 'hour:' || hour(ts), count(*) FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""
