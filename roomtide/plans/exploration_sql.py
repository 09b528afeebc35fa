"""SQL equivalents of the queries in :mod:`roomtide.plans.exploration`."""

from roomtide.plans.dates import MIDSUMMER_ORIGIN
from roomtide.plans.shared_sql import VALID_READINGS_CTE, PANEL_CTE, SLOT_FIELDS

TIME_FIELDS = f"""(
    SELECT time, device, time::DATE AS reading_date,
           ((isodow(time) - 1) * 24 + hour(time))::INT AS calendar_hour_of_week,
           date_trunc('hour', time) AS slot_start,
           date_diff('hour', TIMESTAMP '{MIDSUMMER_ORIGIN}', slot_start) AS hour_slot, {SLOT_FIELDS}
    FROM device_activations WHERE time IS NOT NULL
)"""

TABLE_SHAPE = (
    "SELECT count(*) AS total_rows, 4 AS total_columns FROM device_activations"
)

COLUMN_PROFILE = """
SELECT unnest(['time', 'device', 'device_activated', 'received_at']) AS column_name, unnest([1, 2, 3, 4]) AS column_no,
       unnest(['timestamp_ntz', 'string', 'int', 'timestamp_ntz']) AS data_type, unnest(counts) AS non_null
FROM (
    SELECT [count(time), count(device), count(device_activated), count(received_at)] AS counts FROM device_activations
)
"""

EXPLORE_READINGS = f"""
SELECT *, (SELECT count(*) FROM device_activations) AS total_rows, 4 AS total_columns FROM ({COLUMN_PROFILE})
"""

READING_VALUE_COUNTS = """
SELECT device_activated, count(*) AS readings,
       (row_number() OVER (ORDER BY count(*) DESC, device_activated))::INT AS place
FROM device_activations WHERE device_activated IS NOT NULL GROUP BY device_activated
"""

PREVIEW_READINGS = """
SELECT (row_number() OVER (ORDER BY received_at, time NULLS LAST, device NULLS LAST, device_activated NULLS LAST))::INT
       AS place, time, device, device_activated, received_at
FROM device_activations QUALIFY place <= 5
"""

READING_TIME_FIELDS = f"""
SELECT time, device, reading_date, hour_of_day, calendar_hour_of_week, hour_slot, hour_of_week, day_num, week_num,
       slot_start
FROM {TIME_FIELDS}
"""

GRID_EXTENTS = f"""
WITH {VALID_READINGS_CTE},
slots AS (
    SELECT *, date_diff('hour', (min(time) OVER ())::DATE::TIMESTAMP, date_trunc('hour', time)) AS slot FROM kept
),
sizes AS (
    SELECT *, min(slot) OVER () AS low, max(slot) OVER () AS high,
           24 * (1 + (epoch_us(max(time) OVER ()) - epoch_us(min(time) OVER ())) // 86400000000) AS n
    FROM slots
),
extents AS (
    SELECT *, unnest(['observed', 'whole_days', 'from_midnight']) AS extent,
           unnest([low, low, 0]) AS first_slot, unnest([high, low + n - 1, n - 1]) AS last_slot
    FROM sizes
)
SELECT extent, min(time) AS first_time, max(time) AS last_time, count(DISTINCT device) AS devices,
       first_slot, last_slot, devices * (last_slot - first_slot + 1) AS panel_rows,
       count(DISTINCT (device, slot)) FILTER (slot BETWEEN first_slot AND last_slot) AS active_rows,
       count(*) FILTER (slot NOT BETWEEN first_slot AND last_slot) AS lost_readings
FROM extents GROUP BY extent, first_slot, last_slot
"""


def _activity_matrix_sql(period: str) -> str:
    return f"""
WITH {PANEL_CTE},
cells AS (
    SELECT *, unnest(range((SELECT max({period}_num) + 1 FROM panel))) AS {period}_num
    FROM (SELECT DISTINCT device, hour_of_{period} FROM panel)
)
SELECT device, hour_of_{period}, list(is_active ORDER BY {period}_num) AS {period}s
FROM cells LEFT JOIN panel USING (device, hour_of_{period}, {period}_num) GROUP BY 1, 2
"""


PIVOT_HOUR_BY_DAY = _activity_matrix_sql("day")
PIVOT_HOUR_BY_WEEK = _activity_matrix_sql("week")
