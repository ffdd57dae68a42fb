"""Reference SQL for the vocabulary, feature scoring and design matrix jobs."""

from cohortcast.plans.devices_sql import (
    LABELLED_DEVICES,
    MODELLED_DEVICES,
    SHUFFLED_DEVICES_BY_CLASS,
)
from cohortcast.plans.features_sql import TOKEN_FEATURES, TOKEN_FEATURES_WITH_HOURS

TOKEN_VOCABULARY = f"""
WITH tokens AS MATERIALIZED ({TOKEN_FEATURES})
SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS feature_index, split_part(feature, ':', 1) AS family,
       count(*) AS n_devices, (SELECT count(DISTINCT device_id) FROM tokens) AS matrix_rows,
       count(*) OVER () AS matrix_columns
FROM tokens GROUP BY feature
"""

SPARSE_DESIGN_MATRIX = f"""
WITH cells AS MATERIALIZED (
    SELECT *, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS feature_index FROM ({TOKEN_FEATURES_WITH_HOURS})
)
SELECT device_id, split, grp, (SELECT max(feature_index) + 1 FROM cells) AS n_features,
       list(feature_index ORDER BY feature_index) AS feature_indices, list(amount ORDER BY feature_index) AS amounts
FROM ({MODELLED_DEVICES}) JOIN cells USING (device_id) GROUP BY device_id, split, grp
"""

PRUNED_TOKENS = f"""
SELECT device_id, feature, dense_rank() OVER (ORDER BY feature) - 1 AS feature_index, n_devices
FROM (SELECT *, count(*) OVER (PARTITION BY feature) AS n_devices FROM ({TOKEN_FEATURES})) WHERE n_devices >= 5
"""

# Requires the tables tokens(device_id, feature, amount), folds(fold) and observed(fold, device_id, grp).
_F_STATISTICS = """
WITH sums AS (
    SELECT fold, feature, grp, count(*) AS present, sum(amount) AS total, sum(amount * amount) AS squares
    FROM tokens JOIN observed USING (device_id) GROUP BY ALL
), classes AS (
    SELECT fold, feature, size, present, coalesce(total, 0) AS total, coalesce(squares, 0) AS squares
    FROM (SELECT feature, unnest((SELECT list(fold) FROM folds)) AS fold FROM (SELECT DISTINCT feature FROM tokens))
    LEFT JOIN (SELECT fold, grp, count(*) AS size FROM observed GROUP BY ALL) USING (fold)
    LEFT JOIN sums USING (fold, feature, grp)
), spread AS (
    SELECT fold, feature, coalesce(sum(present), 0)::BIGINT AS n_devices, count(size) AS k, sum(size) AS n,
           sum(size * (total / size - mean) ** 2) AS between_classes,
           sum((size * squares - total * total) / size) AS within_classes,
           CASE WHEN k < 2 OR n * sum(squares) = sum(total) * sum(total) THEN 'constant'
                WHEN within_classes = 0 THEN 'separating' ELSE 'scored' END AS status
    FROM (SELECT *, sum(total) OVER w / sum(size) OVER w AS mean FROM classes WINDOW w AS (PARTITION BY fold, feature))
    GROUP BY fold, feature
)
SELECT fold, feature, n_devices, status,
       CASE status WHEN 'scored' THEN (between_classes / (k - 1)) / (within_classes / (n - k)) END AS f_score,
       CASE status WHEN 'scored' THEN round(f_score, 6) WHEN 'constant' THEN -1 ELSE 1e18 END AS score
FROM spread
"""

# Requires the table scores(fold, feature, score) and a value for the `percent` placeholder.
_PERCENTILE_RULE = """
WITH cuts AS (
    SELECT fold, count(*) AS m, list_sort(list(score)) AS sorted, (100 - {percent}) * (m - 1) AS hundredths
    FROM scores GROUP BY fold
), thresholds AS (
    SELECT fold, m, sorted[hundredths // 100 + 1] AS below,
           below + (sorted[least(hundredths // 100 + 2, m)] - below) * (hundredths % 100) / 100 AS threshold
    FROM cuts
)
SELECT fold, feature, score,
       score > threshold OR score = threshold
           AND row_number() OVER (PARTITION BY fold ORDER BY score DESC, feature) <= {percent} * m // 100 AS selected
FROM scores JOIN thresholds USING (fold)
"""

_ALL_LABELLED = f"folds AS (SELECT 0 AS fold), observed AS (SELECT 0 AS fold, * FROM ({LABELLED_DEVICES}))"
_BINARY_TOKENS = (
    f"tokens AS MATERIALIZED (SELECT *, 1 AS amount FROM ({TOKEN_FEATURES}))"
)

ANOVA_F_SCORES = f"""
WITH tokens AS MATERIALIZED ({TOKEN_FEATURES_WITH_HOURS}), {_ALL_LABELLED}
SELECT feature, n_devices, status, f_score FROM ({_F_STATISTICS})
"""

TOP_TOKENS = f"""
WITH {_BINARY_TOKENS}, {_ALL_LABELLED}, scores AS MATERIALIZED ({_F_STATISTICS})
SELECT feature, score, selected,
       if(selected, row_number() OVER (PARTITION BY selected ORDER BY feature) - 1, NULL)::INT AS selected_index
FROM ({_PERCENTILE_RULE.format(percent=23)})
"""

SELECTED_DESIGN_MATRIX = f"""
WITH kept AS MATERIALIZED (SELECT * FROM ({TOP_TOKENS}) WHERE selected), vectors AS (
    SELECT device_id, list(selected_index ORDER BY selected_index) AS feature_indices
    FROM ({TOKEN_FEATURES}) JOIN kept USING (feature) GROUP BY device_id
)
SELECT device_id, split, grp, (SELECT count(*)::INT FROM kept) AS n_features,
       coalesce(feature_indices, []) AS feature_indices
FROM ({MODELLED_DEVICES}) LEFT JOIN vectors USING (device_id)
"""

FOLD_TOKEN_SELECTION = f"""
WITH {_BINARY_TOKENS}, folds AS (SELECT range::INT AS fold FROM range(7)),
observed AS (SELECT * FROM ({SHUFFLED_DEVICES_BY_CLASS}) JOIN folds ON place % 7 <> fold),
scores AS MATERIALIZED ({_F_STATISTICS})
SELECT fold, feature, score, (count(*) OVER (PARTITION BY feature))::INT AS n_folds
FROM ({_PERCENTILE_RULE.format(percent=27)}) WHERE selected
"""
