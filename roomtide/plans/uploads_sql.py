"""SQL equivalents of the queries in :mod:`roomtide.plans.uploads`."""

from roomtide.plans.shared_sql import ROLLUP_MEASURES

_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 3)
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)

PARSED_LINES_CTE = f"""
lines AS (SELECT DISTINCT * FROM activation_lines),
headers AS (
    SELECT file_id, string_split(line_text, ',') AS header FROM lines
    WHERE line_no = 1 AND list_sort(header) = ['device', 'device_activated', 'time']
),
texts AS (
    SELECT file_id, line_no, header, regexp_full_match(line_text, '{_LINE_PATTERN}') AS well_formed,
           list_transform(
               [{", ".join(f"regexp_extract(line_text, '^{_LINE_PATTERN}$', {group})" for group in (1, 2, 3))}],
               lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           ) AS fields
    FROM lines LEFT JOIN headers USING (file_id) WHERE line_no > 1 AND line_text != ''
),
named AS (
    SELECT *, fields[list_position(header, 'time')] AS time_text, fields[list_position(header, 'device')] AS device,
           fields[list_position(header, 'device_activated')] AS value_text
    FROM texts
),
checked AS (
    SELECT file_id, line_no,
           CASE WHEN regexp_full_match(time_text, '{_TIMESTAMP_PATTERN}') AND time_text NOT LIKE '0000%'
                THEN try_cast(time_text AS TIMESTAMP) END AS time,
           device,
           CASE WHEN regexp_full_match(value_text, '-?[0-9]+') THEN try_cast(value_text AS INT) END AS device_activated,
           CASE WHEN header IS NULL THEN 'bad_header'
                WHEN NOT well_formed THEN 'bad_fields'
                WHEN time_text IS NOT NULL AND time IS NULL THEN 'bad_time'
                WHEN value_text IS NOT NULL AND device_activated IS NULL THEN 'bad_value'
                WHEN time IS NULL OR device IS NULL THEN 'incomplete'
                ELSE 'usable' END AS outcome
    FROM named
),
accepted AS (SELECT * EXCLUDE (outcome) FROM checked WHERE outcome IN ('incomplete', 'usable'))"""

INGEST_READINGS_CSV = f"WITH {PARSED_LINES_CTE} SELECT * FROM accepted"

_OUTCOME_COUNTS = ", ".join(
    f"CASE WHEN has_header THEN count(*) FILTER (outcome = '{outcome}') END AS {outcome}"
    for outcome in ("bad_fields", "bad_time", "bad_value", "incomplete", "usable")
)

VALIDATE_READING_FILES = f"""
WITH {PARSED_LINES_CTE}, files AS (SELECT DISTINCT file_id, file_id IN (SELECT file_id FROM headers) AS has_header FROM lines)
SELECT file_id,
       CASE WHEN NOT has_header THEN 'bad_header' WHEN count(outcome) = 0 THEN 'empty'
            WHEN bool_or(outcome LIKE 'bad%') THEN 'bad_lines' ELSE 'ok' END AS status,
       count(outcome) AS data_lines, {_OUTCOME_COUNTS},
       min(time) FILTER (outcome = 'usable') AS first_time, max(time) FILTER (outcome = 'usable') AS last_time
FROM files LEFT JOIN checked USING (file_id) GROUP BY file_id, has_header
"""

MERGE_UPLOADS_INTO_ROLLUP = f"""
WITH {PARSED_LINES_CTE},
together AS (
    SELECT time, device, device_activated, false AS uploaded FROM device_activations
    UNION ALL SELECT time, device, device_activated, true FROM accepted
)
SELECT device, date_trunc('hour', time) AS hour_start, {ROLLUP_MEASURES},
       CASE WHEN bool_and(uploaded) THEN 'inserted' WHEN bool_or(uploaded) THEN 'updated' ELSE 'kept' END AS merge_state
FROM together WHERE time IS NOT NULL AND device IS NOT NULL GROUP BY 1, 2
"""
