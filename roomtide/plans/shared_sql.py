"""CTEs and expressions shared by the SQL query modules.

The SQL favours readability over performance: it enumerates every device and hour, whereas the library operates on
bitmasks and counts.
"""

from roomtide.plans.dates import FORECAST_CUTOFF

VALID_READINGS_CTE = "kept AS (SELECT * FROM device_activations WHERE time IS NOT NULL AND device IS NOT NULL)"
ACTIVE_HOURS_CTE = f"{VALID_READINGS_CTE}, active AS (SELECT DISTINCT device, date_trunc('hour', time) AS time FROM kept)"
ROOM_READINGS_CTE = f"{VALID_READINGS_CTE}, placed AS (SELECT * FROM kept JOIN device_rooms USING (device) JOIN rooms USING (room_id))"

ROLLUP_MEASURES = """
    count(*) AS readings, min(time) AS earliest_activation, max(time) AS latest_activation,
    coalesce(sum(device_activated), 0)::BIGINT AS total_activations"""

HOUR_SLOT_EXPR = "date_diff('hour', (SELECT origin FROM bounds), time) AS hour_slot"
SLOT_FIELDS = """
    (hour_slot - 24 * floor(hour_slot / 24))::INT AS hour_of_day,
    (hour_slot - 168 * floor(hour_slot / 168))::INT AS hour_of_week,
    floor(hour_slot / 24)::INT AS day_num,
    floor(hour_slot / 168)::INT AS week_num,
    (hour_of_week // 24)::INT AS day_of_week,
    (hour_of_week // 7)::INT AS week_bucket7"""

CONFUSION_METRICS = """
    count(*) FILTER (predicted = 1 AND actual = 1) AS true_pos,
    count(*) FILTER (predicted = 1 AND actual = 0) AS false_pos,
    count(*) FILTER (predicted = 0 AND actual = 0) AS true_neg,
    count(*) FILTER (predicted = 0 AND actual = 1) AS false_neg,
    avg((predicted = actual)::INT) AS accuracy"""

FIRST_HORIZON_HOUR = (
    "date_trunc('hour', cutoff - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR"
)
HORIZON_SERIES = f"generate_series({FIRST_HORIZON_HOUR}, {FIRST_HORIZON_HOUR} + INTERVAL 23 HOUR, INTERVAL 1 HOUR)"

FORECAST_ACTUALS_CTE = f"""{ACTIVE_HOURS_CTE},
judged AS (
    SELECT f.*, (a.device IS NOT NULL)::INT AS actual,
           f.device IS NOT NULL AND f.time = date_trunc('hour', f.time) AS addressed,
           CASE WHEN addressed AND activation_predicted IN (0, 1) THEN activation_predicted END AS predicted
    FROM submitted_forecasts f LEFT JOIN active a ON a.device = f.device AND a.time = f.time
),
predictions AS (SELECT * FROM judged WHERE predicted IS NOT NULL),
scored AS (SELECT * FROM judged WHERE addressed AND score BETWEEN 0 AND 1 AND NOT isnan(score))"""


def panel(source: str = "device_activations", condition: str = "true") -> str:
    """Build the ``kept``, ``bounds``, ``devices`` and ``panel`` CTEs for the readings that match ``condition``."""
    return f"""
kept AS (SELECT * FROM {source} WHERE time IS NOT NULL AND device IS NOT NULL AND {condition}),
bounds AS (
    SELECT min(time)::DATE::TIMESTAMP AS origin,
           date_trunc('hour', min(time)) AS first_hour, date_trunc('hour', max(time)) AS last_hour
    FROM kept
),
devices AS (SELECT DISTINCT device FROM kept),
hourly AS (SELECT device, date_trunc('hour', time) AS time, {ROLLUP_MEASURES} FROM kept GROUP BY 1, 2),
grid AS (
    SELECT device, unnest((SELECT generate_series(first_hour, last_hour, INTERVAL 1 HOUR) FROM bounds)) AS time
    FROM devices
),
panel AS (
    SELECT device, time, hour_slot, {SLOT_FIELDS},
           earliest_activation, latest_activation, total_activations, (readings IS NOT NULL)::INT AS is_active
    FROM (SELECT *, {HOUR_SLOT_EXPR} FROM grid) LEFT JOIN hourly USING (device, time)
)"""


def build_modelling_cte(
    cutoff: str = FORECAST_CUTOFF,
    source: str = "device_activations",
    condition: str = "true",
) -> str:
    """Build the :func:`panel` CTEs up to ``cutoff``, plus ``device_days``, ``fleet_days`` and ``modelling``."""
    return f"""{panel(source, f"time <= TIMESTAMP '{cutoff}' AND {condition}")},
ahead AS (SELECT device, unnest({HORIZON_SERIES}) AS time FROM (SELECT device, TIMESTAMP '{cutoff}' AS cutoff FROM devices)),
hours AS (
    SELECT device, time, hour_slot, {SLOT_FIELDS}, type, is_active
    FROM (
        SELECT device, time, hour_slot, 'train' AS type, is_active FROM panel
        UNION ALL SELECT device, time, {HOUR_SLOT_EXPR}, 'predict', NULL FROM ahead
    )
),
{DAILY_RATES_CTE},
modelling AS (
    SELECT h.*, w.is_active AS is_active_last_week, y.is_active AS is_active_yesterday,
           avg(h.is_active) OVER (
               PARTITION BY h.device, h.hour_of_day ORDER BY h.time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS daily_activation_rate,
           avg(h.is_active) OVER (
               PARTITION BY h.device, h.hour_of_week ORDER BY h.time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS weekly_activation_rate,
           d.activation_rate AS yesterdays_device_activation_rate,
           d.weeks_activation_rate AS last_weeks_device_activation_rate,
           f.activation_rate AS yesterdays_all_device_activation_rate,
           f.weeks_activation_rate AS last_weeks_all_device_activation_rate
    FROM hours h
    LEFT JOIN panel w ON w.device = h.device AND w.hour_slot = h.hour_slot - 168
    LEFT JOIN panel y ON y.device = h.device AND y.hour_slot = h.hour_slot - 24
    LEFT JOIN device_days d ON d.device = h.device AND d.day_num = h.day_num - 1
    LEFT JOIN fleet_days f ON f.day_num = h.day_num - 1
)"""


def rank_sum_auc_sql(table: str, group_col: str, score_col: str, label_col: str) -> str:
    """Build a query returning ``positives``, ``negatives`` and ``auc`` for each value of ``group_col``.

    ROC AUC is computed with the rank-sum formula, with tied scores assigned their mean rank.
    """
    return f"""
SELECT {group_col}, sum({label_col})::BIGINT AS positives, sum(1 - {label_col})::BIGINT AS negatives,
       (sum(mean_rank * {label_col}) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY {score_col})
              + (count(*) OVER (PARTITION BY {group_col}, {score_col}) - 1) / 2 AS mean_rank
    FROM {table}
)
GROUP BY {group_col}"""


DAILY_RATES_CTE = """
device_days AS (
    SELECT device, day_num, count(*)::INT AS hours, avg(is_active) AS activation_rate,
           CASE WHEN day_num >= 6 THEN avg(avg(is_active)) OVER (PARTITION BY device ORDER BY day_num ROWS 6 PRECEDING)
           END AS weeks_activation_rate
    FROM panel GROUP BY device, day_num
),
fleet_days AS (
    SELECT day_num, count(*) AS device_hours, sum(is_active)::BIGINT AS active_hours, avg(is_active) AS activation_rate,
           CASE WHEN day_num >= 6 THEN avg(avg(is_active)) OVER (ORDER BY day_num ROWS 6 PRECEDING)
           END AS weeks_activation_rate
    FROM panel GROUP BY day_num
)"""

NEXT_DAY_CTE = """
next_day AS (
    SELECT device, step, (SELECT last_hour FROM bounds) + to_hours(step) AS time
    FROM (SELECT device, unnest(range(1, 25)) AS step FROM devices)
)"""

PANEL_CTE = panel()
MODELLING_CTE = build_modelling_cte()
