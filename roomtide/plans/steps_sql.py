"""SQL equivalents of the exact-result queries in :mod:`roomtide.plans.steps`."""

from roomtide.operators.features import DEVICE_RATES, FLEET_RATES, HISTORY_FEATURES
from roomtide.plans.exploration_sql import TIME_FIELDS
from roomtide.plans.shared_sql import (
    ACTIVE_HOURS_CTE,
    CONFUSION_METRICS,
    DAILY_RATES_CTE,
    HORIZON_SERIES,
    VALID_READINGS_CTE,
    MODELLING_CTE,
    PANEL_CTE,
    ROLLUP_MEASURES,
)


def _time_fields_sql(columns: str) -> str:
    return f"SELECT time, device, {columns} FROM {TIME_FIELDS}"


def _modelling_sql(*columns: str, condition: str = "true") -> str:
    return f"WITH {MODELLING_CTE} SELECT device, hour_slot, {', '.join(columns)} FROM modelling WHERE {condition}"


DATE_AND_HOUR = _time_fields_sql("reading_date, hour_of_day")
CALENDAR_HOUR_OF_WEEK = _time_fields_sql("calendar_hour_of_week")
HOUR_SLOT = _time_fields_sql("hour_slot")
SLOT_CYCLE_FIELDS = _time_fields_sql("hour_slot, hour_of_day, hour_of_week")
SLOT_PERIOD_FIELDS = _time_fields_sql("hour_slot, day_num, week_num")
SLOT_DAY_OF_WEEK = _time_fields_sql("hour_slot, day_of_week, week_bucket7")
SLOT_TO_TIME = _time_fields_sql("hour_slot, slot_start")

TIME_BOUNDS = f"WITH {VALID_READINGS_CTE} SELECT min(time) AS first_time, max(time) AS last_time, min(time)::DATE AS origin FROM kept"
DISTINCT_DEVICES = f"WITH {VALID_READINGS_CTE} SELECT DISTINCT device FROM kept"

HOURLY_ROLLUP = f"""
WITH {VALID_READINGS_CTE} SELECT device, date_trunc('hour', time) AS hour_start, {ROLLUP_MEASURES} FROM kept GROUP BY 1, 2
"""

SLOT_RANGE = f"""
WITH {PANEL_CTE},
size AS (
    SELECT hour(min(time)) AS low, 24 * (1 + (epoch_us(max(time)) - epoch_us(min(time))) // 86400000000) AS n FROM kept
)
SELECT hour_slot, coalesce(sum(is_active), 0)::BIGINT AS active_devices
FROM (SELECT unnest(range(low, low + n)) AS hour_slot FROM size) LEFT JOIN panel USING (hour_slot) GROUP BY hour_slot
"""

DEVICE_HOUR_GRID = f"WITH {PANEL_CTE} SELECT device, time FROM grid"
GAP_FILL = f"""
WITH {PANEL_CTE} SELECT device, hour_slot, earliest_activation, latest_activation, total_activations FROM panel
"""
ACTIVE_FLAG = f"WITH {PANEL_CTE} SELECT device, hour_slot, total_activations, is_active FROM panel"
SORT_BY_SLOT = f"WITH {PANEL_CTE} SELECT device, hour_slot, is_active FROM panel ORDER BY hour_slot, device"

PREVIEW_ROWS = f"""
WITH {PANEL_CTE}
SELECT (row_number() OVER (ORDER BY device, hour_slot))::INT AS place, * EXCLUDE (time) FROM panel QUALIFY place <= 5
"""

HORIZON_HOURS = f"SELECT cutoff, unnest({HORIZON_SERIES}) AS time FROM (SELECT DISTINCT cutoff FROM forecast_requests)"
HORIZON_GRID = f"WITH {MODELLING_CTE} SELECT time, device FROM ahead"
FORECAST_HORIZON = f"WITH {MODELLING_CTE} SELECT * EXCLUDE (time, type) FROM hours WHERE type = 'predict'"
UNION_HISTORY_HORIZON = f"WITH {MODELLING_CTE} SELECT * EXCLUDE (time) FROM hours"
TAG_ROWS = _modelling_sql("type")

ACTIVE_YESTERDAY = _modelling_sql("is_active_yesterday")
ACTIVE_LAST_WEEK = _modelling_sql("is_active_last_week")
DAILY_ACTIVATION_RATE = _modelling_sql("daily_activation_rate")
WEEKLY_ACTIVATION_RATE = _modelling_sql("weekly_activation_rate")
RUNNING_MAX_SLOT = _modelling_sql(
    "hour_slot AS running_max_slot",
    "lag(hour_slot) OVER (PARTITION BY device, hour_of_day ORDER BY hour_slot) AS latest_slot_used",
)
DAILY_DEVICE_RATE = f"WITH {PANEL_CTE}, {DAILY_RATES_CTE} SELECT device, day_num, activation_rate FROM device_days"
ROLLING_WEEK_DEVICE_RATE = f"WITH {PANEL_CTE}, {DAILY_RATES_CTE} SELECT device, day_num, weeks_activation_rate FROM device_days"
DAILY_FLEET_RATE = f"WITH {PANEL_CTE}, {DAILY_RATES_CTE} SELECT day_num, activation_rate FROM fleet_days"
ROLLING_WEEK_FLEET_RATE = f"WITH {PANEL_CTE}, {DAILY_RATES_CTE} SELECT day_num, weeks_activation_rate FROM fleet_days"
PRIOR_DAY_DEVICE_RATES = _modelling_sql(*DEVICE_RATES)
PRIOR_DAY_FLEET_RATES = _modelling_sql(*FLEET_RATES)
ASSEMBLE_FEATURES = _modelling_sql(*HISTORY_FEATURES)

FILTER_SLOT_RANGE = _modelling_sql(
    "is_active", condition="hour_slot BETWEEN 168 AND 1320"
)
FILTER_ROW_TYPE = _modelling_sql("is_active", condition="type = 'train'")

FILTER_DEVICES = f"""
WITH {MODELLING_CTE}, listed AS (SELECT DISTINCT * FROM (SELECT split_name, unnest(devices) AS device FROM split_configs))
SELECT split_name, device, hour_slot, is_active FROM hours JOIN listed USING (device)
"""

SELECT_FEATURES_LABEL = f"""
WITH {MODELLING_CTE}
SELECT hour_slot, device, hour_of_day, hour_of_week, week_bucket7, daily_activation_rate, weekly_activation_rate,
       is_active
FROM modelling
"""

DROP_INCOMPLETE_ROWS = f"""{SELECT_FEATURES_LABEL}
WHERE type = 'train' AND hour_slot >= 168 AND daily_activation_rate IS NOT NULL AND weekly_activation_rate IS NOT NULL
"""

ONE_HOT_ENCODE = f"SELECT device, row_number() OVER (ORDER BY device) - 1 AS position FROM ({DISTINCT_DEVICES})"

PROJECT_RENAME = f"""
WITH {MODELLING_CTE} SELECT time, device, is_active_last_week AS activation_predicted FROM modelling WHERE type = 'predict'
"""

SINK_FORECAST_CSV = f"""
WITH {MODELLING_CTE}
SELECT time, device, coalesce(weekly_activation_rate >= 0.5, false)::INT AS activation_predicted
FROM modelling WHERE type = 'predict'
"""
SINK_FORECAST_JSON = SINK_FORECAST_CSV
SORT_FORECAST = f"{SINK_FORECAST_CSV} ORDER BY device, time"

SCORE_FORECAST = f"""
WITH forecast AS ({SINK_FORECAST_CSV}), {ACTIVE_HOURS_CTE},
judged AS (
    SELECT f.device, activation_predicted AS predicted, (a.device IS NOT NULL)::INT AS actual
    FROM forecast f LEFT JOIN active a ON a.device = f.device AND a.time = f.time
)
SELECT device, 0::BIGINT AS skipped, {CONFUSION_METRICS} FROM judged GROUP BY device
"""
