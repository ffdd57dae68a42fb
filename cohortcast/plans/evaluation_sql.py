"""Reference SQL for the expected output of the evaluation jobs."""

from cohortcast.cohorts import CLASS_COLUMNS
from cohortcast.plans.devices_sql import (
    CLASS_LIST,
    LABELLED_DEVICES,
    SHUFFLED_DEVICES_BY_CLASS,
)

# Log loss of the probability list {probs} for true class class_no; null if the class or any of the 12 values is null.
CLASS_LOSS = """
CASE WHEN list_count({probs}) = 12 AND class_no IS NOT NULL THEN -ln(
    least(greatest({probs}[class_no], 1e-15), 1 - 1e-15)
    / list_sum([least(greatest(p, 1e-15), 1 - 1e-15) FOR p IN {probs}])
) END
"""

SCORED_ROWS = f"""
SELECT *, {CLASS_LOSS.format(probs="probs")} AS loss
FROM (SELECT *, [{", ".join(CLASS_COLUMNS)}] AS probs FROM model_scores)
LEFT JOIN ({LABELLED_DEVICES}) USING (device_id)
"""

LOG_LOSS_BY_RUN = f"""
SELECT run_name, count(loss) AS n_scored, count(*) - count(loss) AS n_skipped, avg(loss) AS log_loss,
       avg((list_position(probs, list_max(probs)) = class_no)::INT) FILTER (loss IS NOT NULL) AS accuracy
FROM ({SCORED_ROWS}) GROUP BY run_name
"""

LOG_LOSS_BY_SEGMENT = f"""
SELECT run_name,
       CASE WHEN device_id IN (
                SELECT device_id FROM device_events JOIN app_events USING (event_id) WHERE app_id IS NOT NULL
            ) THEN 'apps'
            WHEN device_id IN (SELECT device_id FROM device_events) THEN 'events_only' ELSE 'no_events' END AS segment,
       grp, count(*) AS n_scored, avg(loss) AS log_loss
FROM ({SCORED_ROWS}) WHERE loss IS NOT NULL GROUP BY run_name, segment, grp
"""

MULTITASK_LOSS_BY_RUN = f"""
SELECT run_name, count(*) AS n_scored, avg(loss) AS class_loss,
       avg(-ln(if(gender = 'M', clipped, 1 - clipped))) AS gender_loss, avg((log_age - ln(age)) ** 2) AS age_loss,
       class_loss + gender_loss + age_loss AS total_loss,
       class_loss + 0.5 * gender_loss + 0.5 * age_loss AS weighted_loss
FROM (SELECT *, least(greatest(p_male, 1e-7), 1 - 1e-7) AS clipped FROM ({SCORED_ROWS}))
WHERE loss IS NOT NULL AND p_male IS NOT NULL AND log_age IS NOT NULL AND gender IN ('F', 'M') AND age >= 1
GROUP BY run_name
"""

CROSS_VALIDATED_PRIOR = f"""
WITH cells AS (
    SELECT fold, grp, count(*) FILTER (place % 7 <> fold) AS n_train, count(*) FILTER (place % 7 = fold) AS n_valid
    FROM (SELECT range::INT AS fold, unnest({CLASS_LIST}) AS grp FROM range(7))
    LEFT JOIN ({SHUFFLED_DEVICES_BY_CLASS}) USING (grp) GROUP BY fold, grp
), shares AS (
    SELECT *, least(greatest(n_train / sum(n_train) OVER (PARTITION BY fold), 1e-15), 1 - 1e-15) AS share FROM cells
), losses AS (
    SELECT fold, sum(n_train)::BIGINT AS n_train, sum(n_valid)::BIGINT AS n_valid,
           CASE WHEN sum(n_train) > 0 AND sum(n_valid) > 0
                THEN ln(sum(share)) - sum(n_valid * ln(share)) / sum(n_valid) END AS fold_loss
    FROM shares GROUP BY fold
)
SELECT *, avg(fold_loss) OVER () AS mean_loss FROM losses
"""
