"""DuckDB reference queries for the data preparation jobs."""

from __future__ import annotations

from treewright.plans.datasets_sql import LABELLED_PURCHASES

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CSV_LINE = ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 6)
_CSV_FIELDS = ", ".join(
    f"regexp_extract(line_text, '^{_CSV_LINE}$', {group_index})"
    for group_index in range(1, 7)
)

CLEAN_LABELS = LABELLED_PURCHASES

LABEL_DISTRIBUTION = f"SELECT label, count(*) AS n_rows FROM ({LABELLED_PURCHASES}) GROUP BY label ORDER BY label"

PARSED_CSV_LINES = f"""
WITH split AS (
    SELECT line_id, file_name, regexp_full_match(line_text, '{_CSV_LINE}') AS has_shape,
           [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN [{_CSV_FIELDS}]] AS fields
    FROM transaction_lines WHERE line_text NOT IN ('', 'label,merchant,channel,amount,age,days')),
judged AS (
    SELECT line_id, file_name,
           CASE WHEN NOT has_shape THEN 'bad_shape'
                WHEN list_bool_and([field IS NULL OR field = 'NaN' OR (regexp_full_match(field, ' *{_DECIMAL} *')
                                        AND coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false))
                                    FOR field IN list_select(fields, [1, 4, 5, 6])]) THEN 'ok'
                ELSE 'bad_number' END AS status,
           if(status = 'ok', fields, NULL) AS kept
    FROM split)
SELECT line_id, file_name, status, CAST(kept[1] AS DOUBLE) AS label, kept[2] AS merchant, kept[3] AS channel,
       CAST(kept[4] AS DOUBLE) AS amount, CAST(kept[5] AS DOUBLE) AS age, CAST(kept[6] AS DOUBLE) AS days
FROM judged
"""

_JSON_OBJECTS = """
SELECT DISTINCT message_id, sent_at,
       CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
FROM request_messages
"""

DATED_MESSAGE_FIELDS = f"""
SELECT message_id, sent_at, status, kept ->> 'merchant' AS merchant, kept ->> 'channel' AS channel,
       CAST(kept ->> 'amount' AS DOUBLE) AS amount, CAST(kept ->> 'age' AS DOUBLE) AS age,
       CAST(kept ->> 'days' AS DOUBLE) AS days
FROM (SELECT message_id, sent_at,
             CASE WHEN body IS NULL THEN 'malformed'
                  WHEN list_bool_or([json_type(body, name) NOT IN ('NULL', 'VARCHAR')
                                     FOR name IN ['merchant', 'channel']])
                    OR list_bool_or([NOT regexp_full_match(json_extract_string(body, name), '{_DECIMAL}')
                                     FOR name IN ['amount', 'age', 'days']]) THEN 'bad_value'
                  ELSE 'ok' END AS status,
             if(status = 'ok', body, NULL) AS kept
      FROM ({_JSON_OBJECTS}))
"""

MESSAGE_FIELDS = f"SELECT * EXCLUDE (sent_at) FROM ({DATED_MESSAGE_FIELDS})"

MESSAGE_SCHEMA = f"""
WITH members AS (
    SELECT field_name, nullif(replace(json_type(body, field_name), 'UBIGINT', 'BIGINT'), 'NULL') AS kind
    FROM (SELECT body, unnest(json_keys(body)) AS field_name FROM ({_JSON_OBJECTS})))
SELECT field_name,
       CASE WHEN count(kind) = 0 THEN 'void'
            WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS inferred_type,
       count(*) AS n_present, count(*) - count(kind) AS n_null
FROM members GROUP BY field_name
"""
