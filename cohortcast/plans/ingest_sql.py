"""Reference SQL for the ingestion jobs."""

from cohortcast.plans.devices_sql import DEDUPLICATED_PHONES
from cohortcast.sources.schemas import SOURCE_TABLES

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_IS_INTEGER = "regexp_full_match(value, '-?[0-9]+')"
_IS_DOUBLE = r"regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"

DECLARED_FIELDS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, {len(table.fields)} AS width, {column_no} AS column_no, "
    f"'{field.name}' AS column_name, '{field.sql_type}' AS sql_type, {field.max_length or 'NULL'} AS max_length"
    for table in SOURCE_TABLES
    for column_no, field in enumerate(table.fields, 1)
)

PARSED_LINES = f"""
SELECT *, line_no = 1 OR line_text = '' AS skipped,
       CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN [
           nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)
       ] END AS fields
FROM csv_lines
"""

VALIDATED_LINES = f"""
WITH lines AS MATERIALIZED ({PARSED_LINES}), declared AS ({DECLARED_FIELDS}), cells AS (
    SELECT line_id, width, column_no, column_name, fields[column_no] AS value, length(value) > max_length AS too_long,
           value IS NOT NULL AND NOT CASE sql_type
               WHEN 'string' THEN true
               WHEN 'int' THEN {_IS_INTEGER} AND try_cast(value AS INT) IS NOT NULL
               WHEN 'bigint' THEN {_IS_INTEGER} AND try_cast(value AS BIGINT) IS NOT NULL
               WHEN 'double' THEN {_IS_DOUBLE}
               WHEN 'boolean' THEN value IN ('0', '1')
               ELSE length(value) = 19 AND try_cast(value AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM value
           END AS mistyped
    FROM lines JOIN declared USING (table_name)
), faults AS (
    SELECT line_id, width, arg_min(column_name, column_no) FILTER (mistyped) AS mistyped_column,
           arg_min(column_name, column_no) FILTER (too_long) AS long_column
    FROM cells GROUP BY line_id, width
)
SELECT lines.*,
       CASE WHEN skipped THEN 'skipped' WHEN width IS NULL THEN 'unknown_table' WHEN fields IS NULL THEN 'quoting'
            WHEN len(fields) <> width THEN 'field_count' WHEN mistyped_column IS NOT NULL THEN 'bad_type'
            WHEN long_column IS NOT NULL THEN 'too_long' ELSE 'loaded' END AS outcome,
       CASE outcome WHEN 'bad_type' THEN mistyped_column WHEN 'too_long' THEN long_column END AS column_name
FROM lines LEFT JOIN faults USING (line_id)
"""

CSV_REJECTS = f"""
SELECT line_id, table_name, file_name, line_no, outcome AS reason, column_name
FROM ({VALIDATED_LINES}) WHERE outcome NOT IN ('loaded', 'skipped')
"""

DELIVERY_SUMMARY = f"""
SELECT table_name, file_name, count(*) AS n_lines, count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'loaded') AS n_loaded, n_lines - n_skipped - n_loaded AS n_rejected,
       sum(if(outcome = 'loaded', len(fields) - list_count(fields), 0))::BIGINT AS n_null_fields
FROM ({VALIDATED_LINES}) GROUP BY table_name, file_name
"""

TYPED_EVENTS = f"""
WITH records AS MATERIALIZED (
    SELECT * FROM ({VALIDATED_LINES}) WHERE table_name = 'device_events' AND outcome = 'loaded'
)
SELECT line_id, row_number() OVER (ORDER BY file_name, line_no, line_id) AS src_pos, fields[1]::BIGINT AS event_id,
       fields[2] AS device_id, fields[3]::TIMESTAMP AS ts, fields[4]::DOUBLE AS longitude, fields[5]::DOUBLE AS latitude
FROM records
"""

INFERRED_CSV_SCHEMA = f"""
WITH lines AS MATERIALIZED ({PARSED_LINES}), cells AS (
    SELECT file_name, line_no, skipped, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS value
    FROM lines
), headers AS (
    SELECT file_name, width, column_no, value AS column_name FROM cells WHERE line_no = 1
)
SELECT file_name, column_no, column_name,
       CASE WHEN column_name IN ('device_id', 'app_id') OR count(value) = 0 THEN 'string'
            WHEN count(try_cast(value AS BIGINT)) FILTER ({_IS_INTEGER}) = count(value) THEN 'bigint'
            WHEN bool_and({_IS_DOUBLE}) THEN 'double' ELSE 'string' END AS inferred_type,
       count(value) AS n_values, count(line_no) - count(value) AS n_nulls
FROM headers LEFT JOIN (SELECT * FROM cells WHERE NOT skipped) USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
"""

INFERRED_VALUES = f"""
SELECT line_id, file_name, line_no, column_no, column_name, inferred_type,
       if(inferred_type = 'bigint', fields[column_no], NULL)::BIGINT AS bigint_value,
       if(inferred_type = 'double', fields[column_no], NULL)::DOUBLE AS double_value,
       if(inferred_type = 'string', fields[column_no], NULL) AS string_value
FROM ({PARSED_LINES})
JOIN (SELECT *, count(*) OVER (PARTITION BY file_name) AS width FROM ({INFERRED_CSV_SCHEMA})) USING (file_name)
WHERE NOT skipped AND len(fields) = width
"""

CLEAN_CATEGORY_NAMES = """
SELECT *, replace(replace(replace(category, ', ', ' '), ',', ' '), '"', '') AS clean_category,
       clean_category IS DISTINCT FROM category AS changed
FROM label_categories
"""

MERGED_PHONES = f"""
WITH delivered AS MATERIALIZED (
    SELECT line_id, fields[1] AS device_id, fields[2] AS brand, fields[3] AS model FROM ({VALIDATED_LINES})
    WHERE table_name = 'phone_brand_device_model' AND outcome = 'loaded' AND fields[1] IS NOT NULL
), merged AS (
    SELECT device_id, phone_brand, device_model, 'stored' AS origin FROM ({DEDUPLICATED_PHONES})
    UNION ALL
    SELECT device_id, brand, model, 'delivered' FROM delivered ANTI JOIN phone_brand_device_model USING (device_id)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY line_id) = 1
)
SELECT merged.*,
       count(line_id) FILTER (brand IS DISTINCT FROM phone_brand OR model IS DISTINCT FROM device_model) AS n_conflicts
FROM merged LEFT JOIN delivered USING (device_id) GROUP BY ALL
"""
