"""Reference SQL for the jobs that process data from a later period."""

from cohortcast.plans.features_sql import USAGE_TOKENS

LATER_USAGE_TOKENS = f"""
WITH device_events AS (FROM later_device_events), app_events AS (FROM later_app_events) {USAGE_TOKENS}
"""

TOKEN_DRIFT = f"""
WITH earlier AS MATERIALIZED ({USAGE_TOKENS}), later AS MATERIALIZED ({LATER_USAGE_TOKENS}), counts AS (
    SELECT feature, split_part(feature, ':', 1) AS family, count(earlier.device_id) AS n_earlier,
           count(later.device_id) AS n_later, count(earlier.device_id || later.device_id) AS n_both
    FROM earlier FULL JOIN later USING (device_id, feature) GROUP BY ALL
), shares AS (
    SELECT *, (n_earlier + 1) / (SELECT count(DISTINCT device_id) + 2 FROM earlier) AS earlier_share,
           (n_later + 1) / (SELECT count(DISTINCT device_id) + 2 FROM later) AS later_share
    FROM counts
)
SELECT *, (later_share - earlier_share)
          * ln(later_share * (1 - earlier_share) / earlier_share / (1 - later_share)) AS drift
FROM shares
"""
