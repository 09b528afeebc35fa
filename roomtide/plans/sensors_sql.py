"""SQL equivalents of the exact queries in :mod:`roomtide.plans.sensors`."""

from roomtide.plans.shared_sql import ACTIVE_HOURS_CTE, PANEL_CTE

DEVICE_QUALITY_REPORT = """
WITH names AS (SELECT device FROM device_activations WHERE device IS NOT NULL UNION SELECT device FROM device_rooms)
SELECT device, device IN (SELECT device FROM device_rooms) AS is_listed, count(received_at) AS readings,
       readings - count(time) AS null_times, readings - count(device_activated) AS null_values,
       count(*) FILTER (received_at > time + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (received_at < time) AS early_rows,
       count(time) - count(DISTINCT (time, device_activated)) FILTER (time IS NOT NULL) AS resent_rows,
       min(time) AS first_time, max(time) AS last_time
FROM names LEFT JOIN device_activations USING (device) GROUP BY device
"""

SENSOR_FAULT_SPELLS = f"""
WITH {PANEL_CTE},
runs AS (SELECT *, hour_slot - row_number() OVER (PARTITION BY device, is_active ORDER BY time) AS run FROM panel)
SELECT device, min(time) AS first_hour, CASE is_active WHEN 1 THEN 'stuck' ELSE 'silent' END AS fault,
       count(*) AS hours, max(time) = (SELECT last_hour FROM bounds) AS ongoing
FROM runs GROUP BY device, is_active, run
HAVING CASE is_active WHEN 1 THEN hours >= 24 ELSE hours >= 96 AND min(time) > (SELECT b.first_hour FROM bounds b) END
"""

USAGE_DRIFT = f"""
WITH {ACTIVE_HOURS_CTE},
aged AS (SELECT *, date_diff('hour', time, max(time) OVER ()) // 336 AS periods_ago FROM active),
by_hour AS (
    SELECT device, count(*) FILTER (periods_ago = 1) AS earlier, count(*) FILTER (periods_ago = 0) AS recent
    FROM aged GROUP BY device, hour(time)
),
totals AS (
    SELECT device, sum(earlier)::BIGINT AS earlier_hours, sum(recent)::BIGINT AS recent_hours FROM by_hour GROUP BY 1
)
SELECT device, earlier_hours, recent_hours, (recent_hours - earlier_hours) / 336 AS rate_change,
       sum(abs(earlier / nullif(earlier_hours, 0) - recent / nullif(recent_hours, 0))) / 2 AS shape_shift
FROM by_hour JOIN totals USING (device) GROUP BY 1, 2, 3
"""
