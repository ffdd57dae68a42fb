"""Reference SQL queries for the audit jobs."""

from cohortcast.plans.audits import FOREIGN_KEYS
from cohortcast.plans.devices_sql import (
    CLASS_LIST,
    FIRST_TRAINING_ROWS,
    LABELLED_DEVICES,
    TEST_DEVICES,
)
from cohortcast.plans.events_sql import EVENTS_IN_TRUE_TIME
from cohortcast.plans.features_sql import TOKEN_FEATURES

SOURCE_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{parent}' AS parent_table, count(*) AS n_rows,
           count(*) - count({key}) AS n_null_keys, count({key}) - count(matches) AS n_unmatched_rows,
           count(DISTINCT {key}) FILTER (matches IS NULL) AS n_unmatched_keys,
           count(*) FILTER (matches > 1) AS n_multiplied_rows, coalesce(sum(matches), 0)::BIGINT AS n_pairs
    FROM {child} LEFT JOIN (SELECT {key}, count(*) AS matches FROM {parent} GROUP BY {key}) USING ({key})
    """ for child, parent, key in FOREIGN_KEYS)

CLASS_LABEL_AUDIT = f"""
WITH judged AS (
    SELECT t.src_pos, device_id, NOT coalesce(list_contains({CLASS_LIST}, t.grp), false) AS bad_class,
           NOT coalesce(t.gender IN ('F', 'M'), false) AS bad_gender, NOT coalesce(t.age >= 1, false) AS bad_age,
           try_cast(t.grp[2:3] AS INT) AS named_age,
           t.grp[1] = t.gender AND CASE t.grp[4:] WHEN '-' THEN t.age <= named_age WHEN '+' THEN t.age >= named_age
               ELSE t.age BETWEEN named_age AND try_cast(t.grp[5:] AS INT) END AS fits,
           f.src_pos IS NOT NULL AND (
               t.gender IS DISTINCT FROM f.gender OR t.age IS DISTINCT FROM f.age OR t.grp IS DISTINCT FROM f.grp
           ) AS conflicts
    FROM gender_age_train t LEFT JOIN ({FIRST_TRAINING_ROWS}) f USING (device_id)
), problems AS (
    SELECT src_pos, device_id, unnest([
        if(device_id IS NULL, 'no_device', NULL), if(bad_class, 'bad_class', NULL), if(bad_gender, 'bad_gender', NULL),
        if(bad_age, 'bad_age', NULL), if(bad_class OR bad_gender OR bad_age OR fits, NULL, 'class_mismatch'),
        if(conflicts, 'conflicting_repeat', NULL)
    ]) AS problem
    FROM judged
)
SELECT * FROM problems WHERE problem IS NOT NULL
"""

ZONE_OFFSET_AUDIT = f"""
WITH zones AS (
    SELECT zone_name AS timezone, offset_hours FROM zone_polygons LEFT JOIN zone_offsets USING (zone_name)
    UNION SELECT 'None', 0
)
SELECT timezone, offset_hours, count(src_pos) AS n_events, count(DISTINCT device_id) AS n_devices,
       count(src_pos) FILTER (own_zone IS NULL AND timezone <> 'None') AS n_borrowed,
       count(*) FILTER (local_hour <> hour(local_ts)) AS n_hour_differs
FROM zones LEFT JOIN ({EVENTS_IN_TRUE_TIME}) USING (timezone) GROUP BY timezone, offset_hours
"""

TRAIN_TEST_TOKEN_COVERAGE = f"""
WITH tokens AS (
    SELECT *, device_id IN (SELECT device_id FROM ({LABELLED_DEVICES})) AS in_train,
           device_id IN ({TEST_DEVICES}) AS in_test
    FROM ({TOKEN_FEATURES})
)
SELECT split_part(feature, ':', 1) AS family, count(DISTINCT feature) AS n_features,
       count(DISTINCT feature) FILTER (in_train) AS n_train_features,
       count(DISTINCT feature) FILTER (in_test) AS n_test_features,
       count(DISTINCT feature) FILTER (unseen) AS n_unseen_features,
       count(DISTINCT device_id) FILTER (in_test) AS n_test_devices,
       count(DISTINCT device_id) FILTER (unseen) AS n_unseen_devices
FROM (SELECT *, in_test AND NOT bool_or(in_train) OVER (PARTITION BY feature) AS unseen FROM tokens) GROUP BY family
"""
