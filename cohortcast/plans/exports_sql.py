"""Reference SQL for the expected output of the export jobs."""

from cohortcast.plans.features_sql import ACTIVE_LABELS, DENSE_FEATURES

DENSE_COLUMN_PROFILES = f"""
WITH profiles AS MATERIALIZED ({DENSE_FEATURES}), headers AS (
    SELECT split, ['device_id'] || if(split = 'train', ['group'], [])
           || ['phone_brand', 'device_model', 'counts', 'mean_longitude', 'mean_latitude']
           || (SELECT coalesce(list_sort(list(DISTINCT strftime(ts, 'hour%H'))), [])
               FROM device_events WHERE ts IS NOT NULL)
           || (SELECT coalesce(list_sort(list(DISTINCT 'cat:' || label_id)), []) FROM ({ACTIVE_LABELS})) AS names
    FROM (VALUES ('train'), ('test')) splits(split)
), columns AS (
    SELECT split, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no FROM headers
), records AS (
    SELECT split, device_id, [NULL::DOUBLE] || if(split = 'train', [class_code], [])
           || [brand_code, model_code, counts, mean_longitude, mean_latitude] || hour_counts || label_counts AS fields
    FROM profiles
), cells AS (
    SELECT split, device_id, unnest(fields) AS value, generate_subscripts(fields, 1) AS column_no FROM records
)
SELECT split, column_name, column_no, count(device_id) AS n_rows, count(DISTINCT device_id) AS n_devices,
       if(column_name = 'device_id' OR column_name ^@ 'mean_', NULL, count(*) FILTER (value = -1)) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS value_sum
FROM columns LEFT JOIN cells USING (split, column_no) GROUP BY split, column_name, column_no
"""
