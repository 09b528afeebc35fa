"""SQL equivalents of the exact queries in :mod:`roomtide.plans.buildings`."""

from roomtide.plans.dates import FORECAST_DATE
from roomtide.plans.shared_sql import VALID_READINGS_CTE, ROOM_READINGS_CTE

VENTILATION_SCHEDULE = f"""
WITH {ROOM_READINGS_CTE},
span AS (SELECT unnest(generate_series(date_trunc('hour', min(time)), max(time), INTERVAL 1 HOUR)) AS time FROM placed),
observed AS (SELECT (isodow(time) - 1) * 24 + hour(time) AS place, count(*) AS hours FROM span GROUP BY 1),
occupied AS (
    SELECT building_id, zone_id, (isodow(time) - 1) * 24 + hour(time) AS place, count(DISTINCT time::DATE) AS hours
    FROM placed GROUP BY 1, 2, 3
),
week AS (
    SELECT *, unnest(range(168)) AS place
    FROM (SELECT DISTINCT building_id, zone_id FROM placed WHERE zone_id IS NOT NULL)
)
SELECT building_id, zone_id, place::INT AS calendar_hour_of_week, coalesce(observed.hours, 0) AS observed_hours,
       coalesce(occupied.hours, 0) AS occupied_hours, 5 * occupied_hours >= observed_hours AS ventilate
FROM week LEFT JOIN observed USING (place) LEFT JOIN occupied USING (building_id, zone_id, place)
"""

HEATING_WINDOWS = f"""
WITH {ROOM_READINGS_CTE},
occupied AS (SELECT DISTINCT room_id, date_trunc('hour', time) AS time FROM placed),
history AS (
    SELECT time, TIMESTAMP '{FORECAST_DATE}' + to_hours(hour(time)) AS target,
           count(*) OVER (PARTITION BY target) AS weeks
    FROM (SELECT unnest(range(min(time), TIMESTAMP '{FORECAST_DATE}', INTERVAL 1 HOUR)) AS time FROM occupied)
    WHERE isodow(time) = isodow(DATE '{FORECAST_DATE}')
),
expected AS (
    SELECT room_id, target FROM occupied JOIN history USING (time) GROUP BY 1, 2 HAVING 2 * count(*) >= max(weeks)
),
heated AS (
    SELECT room_id, target - to_hours(early) AS time, max(1 - early) AS is_expected
    FROM (SELECT *, unnest([0, 1]) AS early FROM expected) GROUP BY 1, 2
),
runs AS (SELECT *, time - to_hours(row_number() OVER (PARTITION BY room_id ORDER BY time)) AS run FROM heated)
SELECT room_id, min(time) AS heat_from, max(time) + INTERVAL 1 HOUR AS heat_until,
       sum(is_expected)::INT AS expected_hours
FROM runs GROUP BY room_id, run
"""


def _usage_intervals_cte(timestamp_expr: str) -> str:
    """Build CTEs for room usage intervals.

    Each interval lasts from a reading until the room's next reading, capped at 15 minutes, and is split at midnight.
    """
    return f"""{ROOM_READINGS_CTE},
moments AS (SELECT DISTINCT building_id, room_id, {timestamp_expr} AS moment FROM placed),
shares AS (
    SELECT *, least(lead(moment) OVER own, moment + INTERVAL 15 MINUTE) AS ending,
           coalesce(lag(moment) OVER own < moment - INTERVAL 15 MINUTE, true) AS opens
    FROM moments WINDOW own AS (PARTITION BY room_id ORDER BY moment)
),
pieces AS (
    SELECT *, greatest(moment, on_date::TIMESTAMP) AS since, least(ending, (on_date + 1)::TIMESTAMP) AS till
    FROM (SELECT *, unnest([moment::DATE, moment::DATE + 1]) AS on_date FROM shares) WHERE since < till
)"""


LIGHTING_HOURS = f"""
WITH {_usage_intervals_cte("date_trunc('second', time)")}
SELECT room_id, on_date AS lit_date, sum(date_diff('second', since, till))::BIGINT AS lit_seconds,
       count(*) FILTER (opens AND since = moment) AS switch_ons
FROM pieces GROUP BY 1, 2
"""

PEAK_CONCURRENT_ROOMS = f"""
WITH {_usage_intervals_cte("time")},
edges AS (SELECT building_id, on_date, unnest([since, till]) AS peak_time, unnest([1, -1]) AS change FROM pieces),
levels AS (SELECT *, sum(change) OVER (PARTITION BY building_id, on_date ORDER BY peak_time) AS in_use FROM edges)
SELECT building_id, on_date AS use_date, in_use::BIGINT AS peak_rooms, peak_time FROM levels
QUALIFY row_number() OVER (PARTITION BY building_id, on_date ORDER BY in_use DESC, peak_time) = 1
"""

MEETING_ROOM_UTILISATION = f"""
WITH {VALID_READINGS_CTE},
office AS (
    SELECT time
    FROM (SELECT unnest(generate_series(date_trunc('hour', min(time)), max(time), INTERVAL 1 HOUR)) AS time FROM kept)
    WHERE isodow(time) <= 5 AND hour(time) BETWEEN 8 AND 17
),
per_room AS (
    SELECT building_id, floor_no, room_id, count(DISTINCT office.time) AS occupied
    FROM rooms JOIN device_rooms USING (room_id) LEFT JOIN kept USING (device)
    LEFT JOIN office ON office.time = date_trunc('hour', kept.time)
    WHERE lower(trim(room_kind, ' ')) = 'meeting room' GROUP BY 1, 2, 3
)
SELECT CASE grouping(building_id, floor_no) WHEN 0 THEN 'floor' WHEN 1 THEN 'building' ELSE 'all' END AS grain,
       building_id, floor_no, count(*) AS meeting_rooms, count(*) * (SELECT count(*) FROM office) AS room_hours,
       coalesce(sum(occupied), 0)::BIGINT AS occupied_hours,
       sum(occupied) / nullif(count(*) * (SELECT count(*) FROM office), 0) AS utilisation
FROM per_room GROUP BY ROLLUP (building_id, floor_no)
"""

CO_OCCUPANCY_GROUPS = f"""
WITH RECURSIVE {ROOM_READINGS_CTE},
hours AS (SELECT DISTINCT building_id, device, date_trunc('hour', time) AS time FROM placed),
sized AS (SELECT *, count(*) OVER (PARTITION BY device) AS size FROM hours),
linked AS (
    SELECT a.device, b.device AS other, building_id FROM sized a JOIN sized b USING (building_id, time)
    GROUP BY 1, 2, 3 HAVING 10 * count(*) >= 7 * (max(a.size) + max(b.size) - count(*))
),
reach AS (
    SELECT device, other FROM linked UNION SELECT r.device, l.other FROM reach r JOIN linked l ON l.device = r.other
)
SELECT device, building_id, links, group_device, group_size
FROM (SELECT device, building_id, count(*) - 1 AS links FROM linked GROUP BY 1, 2)
JOIN (SELECT device, min(other) AS group_device, count(*) AS group_size FROM reach GROUP BY 1) USING (device)
"""
