"""SQL for the expected final output of each job in :mod:`roomtide.plans.streams`."""

from roomtide.plans.shared_sql import (
    CONFUSION_METRICS,
    HORIZON_SERIES,
    FORECAST_ACTUALS_CTE,
    VALID_READINGS_CTE,
    NEXT_DAY_CTE,
    PANEL_CTE,
    ROOM_READINGS_CTE,
    ROLLUP_MEASURES,
)

STREAM_HOURLY_ROLLUP = f"""
WITH {VALID_READINGS_CTE} SELECT device, date_trunc('hour', time) AS hour_start, {ROLLUP_MEASURES} FROM kept GROUP BY 1, 2
"""

STREAM_HOURLY_PANEL = f"""
WITH {PANEL_CTE}
SELECT device, time AS hour_start, is_active,
       hour_slot - max(hour_slot) FILTER (is_active = 1) OVER (PARTITION BY device ORDER BY time) AS idle_hours
FROM panel QUALIFY idle_hours IS NOT NULL
"""

STREAM_UNEXPECTED_ACTIVITY = f"""
WITH hours AS ({STREAM_HOURLY_ROLLUP})
SELECT device, hour_start, earliest_activation, readings FROM hours h
WHERE EXISTS (SELECT 1 FROM hours e WHERE e.device = h.device AND e.hour_start <= h.hour_start - INTERVAL 672 HOUR)
  AND NOT EXISTS (
      SELECT 1 FROM hours e
      WHERE e.device = h.device AND hour(e.hour_start) = hour(h.hour_start)
        AND h.hour_start::DATE - e.hour_start::DATE BETWEEN 1 AND 28
  )
"""

STREAM_OCCUPANCY_SESSIONS = f"""
WITH {VALID_READINGS_CTE},
marked AS (
    SELECT *, coalesce(time > lag(time) OVER (PARTITION BY device ORDER BY time) + INTERVAL 15 MINUTE, true) AS opens
    FROM kept
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY device ORDER BY time) AS session_no FROM marked)
SELECT device, min(time) AS session_start, max(time) AS session_end, count(*) AS readings
FROM numbered GROUP BY device, session_no
"""

STREAM_DEVICE_STATUS = f"""
WITH {VALID_READINGS_CTE}
SELECT device, time AS last_time, received_at AS last_received_at, device_activated AS last_activated,
       CASE WHEN time > max(time) OVER () - INTERVAL 15 MINUTE THEN 'occupied'
            WHEN time <= max(time) OVER () - INTERVAL 96 HOUR THEN 'offline' ELSE 'free' END AS status
FROM kept
QUALIFY row_number() OVER (
    PARTITION BY device ORDER BY time DESC, received_at DESC, device_activated DESC NULLS LAST
) = 1
"""

STREAM_BUILDING_OCCUPANCY = f"""
WITH {ROOM_READINGS_CTE}
SELECT building_id, time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(back) AS window_start,
       count(DISTINCT room_id) AS occupied_rooms, count(*) AS readings
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM placed) GROUP BY 1, 2
"""

STREAM_RATE_FORECAST = f"""
WITH {PANEL_CTE}, {NEXT_DAY_CTE}
SELECT n.time, n.device, avg(is_active) AS daily_activation_rate,
       avg(is_active) FILTER (isodow(p.time) = isodow(n.time)) AS weekly_activation_rate,
       coalesce(weekly_activation_rate >= 0.5, false)::INT AS activation_predicted
FROM next_day n LEFT JOIN panel p ON p.device = n.device AND p.hour_of_day = hour(n.time) GROUP BY 1, 2
"""

STREAM_FORECAST_SCORING = f"""
WITH {FORECAST_ACTUALS_CTE} SELECT predictor, time::DATE AS forecast_date, {CONFUSION_METRICS} FROM predictions GROUP BY 1, 2
"""

STREAM_REQUEST_ANSWERS = f"""
WITH {PANEL_CTE},
requests AS (SELECT DISTINCT request_id, cutoff FROM forecast_requests),
asks AS (
    SELECT DISTINCT *, device IN (SELECT device FROM devices) AS known
    FROM (SELECT request_id, cutoff, unnest(devices) AS device FROM forecast_requests) WHERE device IS NOT NULL
),
entries AS (
    SELECT request_id, w.time, w.device, coalesce(avg(is_active) >= 0.5, false)::INT AS predicted
    FROM (SELECT *, unnest({HORIZON_SERIES}) AS time FROM asks WHERE known) w
    LEFT JOIN panel p
      ON p.device = w.device AND p.hour_of_day = hour(w.time) AND isodow(p.time) = isodow(w.time) AND p.time < w.time
    GROUP BY 1, 2, 3
),
bodies AS (
    SELECT request_id, string_agg(
        json_object('time', strftime(time, '%Y-%m-%d %H:%M:%S'), 'device', device, 'activation_predicted', predicted),
        ',' ORDER BY time, device
    ) AS body
    FROM entries GROUP BY request_id
)
SELECT request_id, (count(*) FILTER (known))::INT AS known_devices,
       (count(*) FILTER (NOT known))::INT AS unknown_devices,
       CASE WHEN requests.cutoff IS NOT NULL THEN '[' || coalesce(any_value(body), '') || ']' END AS answer
FROM requests LEFT JOIN asks USING (request_id) LEFT JOIN bodies USING (request_id) GROUP BY request_id, requests.cutoff
"""
