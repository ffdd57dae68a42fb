"""Reference SQL queries for the blending jobs."""

from cohortcast.cohorts import CLASS_COLUMNS
from cohortcast.plans.devices_sql import LABELLED_DEVICES
from cohortcast.plans.evaluation_sql import CLASS_LOSS, SCORED_ROWS

LEAVE_ONE_OUT_LOSSES = f"""
WITH runs AS (SELECT DISTINCT run_name AS left_out FROM model_scores), blends AS (
    SELECT left_out, device_id, class_no, [{", ".join(f"avg({name})" for name in CLASS_COLUMNS)}] AS with_run,
           [{", ".join(f"avg({name}) FILTER (run_name <> left_out)" for name in CLASS_COLUMNS)}] AS without_run
    FROM (SELECT *, unnest((SELECT list(left_out) FROM runs)) AS left_out FROM model_scores)
    JOIN ({LABELLED_DEVICES}) USING (device_id)
    GROUP BY left_out, device_id, class_no HAVING list_count(without_run) = 12
)
SELECT left_out AS run_name, count(device_id) AS n_devices, avg({CLASS_LOSS.format(probs="with_run")}) AS loss_with,
       avg({CLASS_LOSS.format(probs="without_run")}) AS loss_without
FROM runs LEFT JOIN blends USING (left_out) GROUP BY left_out
"""

BLEND_WEIGHTS = f"""
WITH RECURSIVE truths AS MATERIALIZED (
    SELECT run_name, device_id, avg(exp(-loss)) AS q FROM ({SCORED_ROWS}) WHERE loss IS NOT NULL
    GROUP BY run_name, device_id
    QUALIFY count(*) OVER (PARTITION BY device_id) = count(DISTINCT run_name) OVER ()
), weights AS (
    SELECT 0 AS step, run_name, 1 / count(*) OVER () AS weight FROM truths GROUP BY run_name
    UNION ALL
    SELECT step + 1, run_name, avg(share) FROM (
        SELECT step, run_name, weight * q / sum(weight * q) OVER (PARTITION BY device_id) AS share
        FROM weights JOIN truths USING (run_name) WHERE step < 20
    ) GROUP BY step, run_name
), blended AS (
    SELECT sum(weight * q) AS q FROM weights JOIN truths USING (run_name) WHERE step = 20 GROUP BY device_id
)
SELECT run_name, weight, (SELECT count(*) FROM blended) AS n_devices, (SELECT avg(-ln(q)) FROM blended) AS blend_loss
FROM weights WHERE step = 20
"""
