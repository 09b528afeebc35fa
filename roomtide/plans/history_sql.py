"""SQL equivalents of the queries in :mod:`roomtide.plans.history`."""

from itertools import combinations

from roomtide.operators.features import HISTORY_FEATURES, LABEL
from roomtide.plans.dates import ENCODING_DATE, FORECAST_CUTOFF, MIDDAY_CUTOFF
from roomtide.plans.shared_sql import (
    DAILY_RATES_CTE,
    FIRST_HORIZON_HOUR,
    HORIZON_SERIES,
    MODELLING_CTE,
    PANEL_CTE,
    build_modelling_cte,
    rank_sum_auc_sql,
)

HOURLY_PANEL = f"WITH {PANEL_CTE} SELECT * EXCLUDE (time) FROM panel"

MODELLING_TABLE = f"WITH {MODELLING_CTE} SELECT * EXCLUDE (time) FROM modelling"

DAILY_DEVICE_RATES = f"WITH {PANEL_CTE}, {DAILY_RATES_CTE} SELECT * FROM device_days"

DAILY_FLEET_RATES = f"WITH {PANEL_CTE}, {DAILY_RATES_CTE} SELECT * FROM fleet_days"

MIDDAY_HORIZON_FEATURES = f"""
WITH {build_modelling_cte(MIDDAY_CUTOFF)} SELECT device, time, {", ".join(HISTORY_FEATURES)} FROM modelling WHERE type = 'predict'
"""

REFRESH_FEATURES_FOR_LATE_READINGS = f"""
WITH before AS (WITH {build_modelling_cte(condition=f"received_at <= TIMESTAMP '{FORECAST_CUTOFF}'")} SELECT * FROM modelling),
after AS (WITH {MODELLING_CTE} SELECT * FROM modelling)
SELECT n.device, n.time, CASE WHEN o.device IS NULL THEN 'inserted' ELSE 'updated' END AS merge_state,
       o.is_active AS was_active, n.is_active, n.is_active_yesterday, n.is_active_last_week,
       n.daily_activation_rate, n.weekly_activation_rate
FROM after n LEFT JOIN before o ON o.device = n.device AND o.time = n.time
WHERE o.device IS NULL
   OR n.is_active IS DISTINCT FROM o.is_active
   OR n.is_active_yesterday IS DISTINCT FROM o.is_active_yesterday
   OR n.is_active_last_week IS DISTINCT FROM o.is_active_last_week
   OR n.daily_activation_rate IS DISTINCT FROM o.daily_activation_rate
   OR n.weekly_activation_rate IS DISTINCT FROM o.weekly_activation_rate
"""

WEEK_NORMALISED_RATES = f"""
WITH {PANEL_CTE},
weeks AS (
    SELECT device, week_num, avg(is_active) AS week_share
    FROM panel GROUP BY 1, 2 HAVING count(*) = 168 AND sum(is_active) > 0
),
shares AS (SELECT device, week_num, hour_of_day, avg(is_active) AS hour_share FROM panel GROUP BY 1, 2, 3),
indexes AS (SELECT *, hour_share / week_share AS value FROM shares JOIN weeks USING (device, week_num))
SELECT s.device, s.week_num, s.hour_of_day, count(i.value)::INT AS weeks_used, avg(i.value) AS normalised_rate
FROM shares s LEFT JOIN indexes i ON i.device = s.device AND i.hour_of_day = s.hour_of_day AND i.week_num < s.week_num
GROUP BY 1, 2, 3
"""

REQUEST_FEATURES = f"""
WITH {PANEL_CTE},
asks AS (SELECT DISTINCT * FROM (SELECT request_id, cutoff, unnest(devices) AS device FROM forecast_requests)),
known AS (
    SELECT DISTINCT request_id, cutoff, device, date_trunc('hour', time) AS time
    FROM asks JOIN kept USING (device) WHERE time <= cutoff AND received_at <= cutoff
),
wanted AS (SELECT *, unnest({HORIZON_SERIES}) AS time FROM (SELECT DISTINCT request_id, cutoff, device FROM known)),
history AS (
    SELECT w.*, date_diff('hour', p.time, w.time) AS age, (k.time IS NOT NULL)::INT AS is_active
    FROM wanted w
    LEFT JOIN panel p ON p.device = w.device AND p.hour_of_day = hour(w.time) AND p.time < {FIRST_HORIZON_HOUR}
    LEFT JOIN known k ON k.request_id = w.request_id AND k.device = w.device AND k.time = p.time
)
SELECT request_id, device, time, avg(is_active) FILTER (age % 24 = 0) AS daily_activation_rate,
       avg(is_active) FILTER (age % 168 = 0) AS weekly_activation_rate
FROM history GROUP BY 1, 2, 3
"""

ENCODE_FEATURES = f"""
WITH {MODELLING_CTE},
known AS (
    SELECT device, (4 + row_number() OVER (ORDER BY device))::INT AS place
    FROM kept WHERE time < TIMESTAMP '{ENCODING_DATE}' GROUP BY device
),
vectors AS (
    SELECT device, hour_slot, type, [0, 1, 2, 3, 4, place] AS places,
           [hour_of_day, hour_of_week, week_bucket7, daily_activation_rate, weekly_activation_rate,
            sign(place)] AS numbers,
           list_transform(numbers, lambda number: coalesce(number != 0, false)) AS filled
    FROM modelling LEFT JOIN known USING (device)
    WHERE type = 'predict' OR (hour_slot >= 168 AND daily_activation_rate + weekly_activation_rate IS NOT NULL)
)
SELECT device, hour_slot, type, (SELECT 5 + count(*) FROM known)::INT AS width,
       list_where(places, filled) AS positions, list_where(numbers, filled) AS entries
FROM vectors
"""

_UNPIVOTED_FEATURES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, round({name}::DOUBLE, 9) AS value, is_active FROM later"
    for name in HISTORY_FEATURES
)
_AFTER_FIRST_WEEK_CTE = f"{MODELLING_CTE}, later AS MATERIALIZED (SELECT * FROM modelling WHERE type = 'train' AND hour_slot >= 168)"

FEATURE_AUC = f"""
WITH {_AFTER_FIRST_WEEK_CTE},
used AS (SELECT * FROM ({_UNPIVOTED_FEATURES}) WHERE value IS NOT NULL),
areas AS ({rank_sum_auc_sql("used", "feature", "value", "is_active")})
SELECT feature, (SELECT count(*) FROM later) - coalesce(positives + negatives, 0) AS null_rows,
       coalesce(positives + negatives, 0) AS used_rows, auc
FROM (SELECT unnest({list(HISTORY_FEATURES)}) AS feature) LEFT JOIN areas USING (feature)
"""

FEATURE_CORRELATIONS = f"WITH {_AFTER_FIRST_WEEK_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS used_rows,
       CASE WHEN least(max({a}) - min({a}), max({b}) - min({b})) >= 1e-12 THEN corr({a}, {b}) END AS correlation
FROM later WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(sorted([LABEL, *HISTORY_FEATURES]), 2)
)
