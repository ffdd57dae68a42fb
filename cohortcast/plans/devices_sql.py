"""Reference SQL for the expected output of the device jobs."""

from cohortcast.cohorts import CLASS_NAMES

CLASS_LIST = str(list(CLASS_NAMES))

FIRST_TRAINING_ROWS = """
SELECT * FROM gender_age_train WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY src_pos) = 1
"""

LABELLED_DEVICES = f"""
SELECT device_id, grp, list_position({CLASS_LIST}, grp) AS class_no, gender, age
FROM ({FIRST_TRAINING_ROWS}) WHERE list_contains({CLASS_LIST}, grp)
"""

TEST_DEVICES = (
    "SELECT DISTINCT device_id FROM gender_age_test WHERE device_id IS NOT NULL"
)

MODELLED_DEVICES = f"""
SELECT device_id, 'train' AS split, grp FROM ({LABELLED_DEVICES})
UNION ALL SELECT device_id, 'test', NULL FROM ({TEST_DEVICES})
"""

DEDUPLICATED_PHONES = """
SELECT device_id, phone_brand, device_model, count(*) OVER (PARTITION BY device_id) AS n_rows
FROM phone_brand_device_model WHERE device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY src_pos) = 1
"""

PHONE_CODES = f"""
SELECT device_id, phone_brand, device_model,
       if(phone_brand IS NULL, NULL, dense_rank() OVER (ORDER BY phone_brand NULLS LAST) - 1)::INT AS brand_code,
       if(device_model IS NULL, NULL, dense_rank() OVER (ORDER BY device_model NULLS LAST) - 1)::INT AS model_code,
       n_rows
FROM ({DEDUPLICATED_PHONES})
"""

DEVICE_POPULATION = f"""
WITH devices AS (
    SELECT device_id, 'train' AS split, grp FROM ({FIRST_TRAINING_ROWS})
    UNION ALL SELECT device_id, 'test', NULL FROM ({TEST_DEVICES})
), logged AS (
    SELECT device_id, count(*) AS n_events FROM device_events GROUP BY device_id
), apps AS (
    SELECT device_id, count(DISTINCT app_id) AS n_apps, count(DISTINCT app_id) FILTER (is_active) AS n_active_apps
    FROM device_events JOIN app_events USING (event_id) GROUP BY device_id
)
SELECT device_id, split, grp, n_rows IS NOT NULL AS has_phone, phone_brand, device_model,
       coalesce(n_events, 0) AS n_events, coalesce(n_apps, 0) AS n_apps, coalesce(n_active_apps, 0) AS n_active_apps
FROM devices LEFT JOIN ({DEDUPLICATED_PHONES}) USING (device_id) LEFT JOIN logged USING (device_id)
LEFT JOIN apps USING (device_id)
"""

TRAINING_TARGETS = f"""
WITH coded AS (
    SELECT *, (dense_rank() OVER (ORDER BY class_no) - 1)::INT AS class_code, count(DISTINCT grp) OVER () AS n_classes
    FROM ({LABELLED_DEVICES})
)
SELECT device_id, grp, class_code, [(slot = class_code)::INT FOR slot IN range(n_classes)] AS one_hot,
       CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END AS gender_code, CASE WHEN age >= 1 THEN ln(age) END AS log_age
FROM coded
"""

HOLDOUT_SPLIT = f"""
SELECT device_id, grp,
       row_number() OVER (ORDER BY md5('10:' || device_id), device_id) > 9 * count(*) OVER () // 10 AS held_out
FROM ({LABELLED_DEVICES})
"""

SHUFFLED_DEVICES_BY_CLASS = f"""
SELECT device_id, grp, count(*) OVER (PARTITION BY grp) AS class_size,
       row_number() OVER (PARTITION BY grp ORDER BY md5('1024:' || device_id), device_id) - 1 AS place
FROM ({LABELLED_DEVICES})
"""

STRATIFIED_FOLDS = f"SELECT device_id, grp, class_size, (place % 10)::INT AS fold FROM ({SHUFFLED_DEVICES_BY_CLASS})"
