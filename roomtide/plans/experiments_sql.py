"""SQL equivalents of the rule-based queries in :mod:`roomtide.plans.experiments`."""

from roomtide.plans.shared_sql import CONFUSION_METRICS, PANEL_CTE

BASELINE_BACKTEST = f"""
WITH {PANEL_CTE},
signals AS (
    SELECT time::DATE AS forecast_date, day_num, is_active AS actual,
           [0, lag(is_active, 24) OVER own, lag(is_active, 168) OVER own, avg(is_active) OVER daily,
            avg(is_active) OVER weekly] AS signal
    FROM panel
    WINDOW own AS (PARTITION BY device ORDER BY time),
           daily AS (PARTITION BY device, hour_of_day ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           weekly AS (PARTITION BY device, hour_of_week ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
guesses AS (
    SELECT forecast_date, actual, unnest(['never', 'yesterday', 'last_week', 'daily_rate', 'weekly_rate']) AS rule_name,
           unnest(list_transform(signal, lambda value: coalesce(value >= 0.5, false)::INT)) AS predicted
    FROM signals WHERE day_num >= 7
)
SELECT forecast_date, rule_name, {CONFUSION_METRICS} FROM guesses GROUP BY 1, 2
"""

HISTORY_LENGTH_CURVE = f"""
WITH {PANEL_CTE},
tests AS (
    SELECT *, unnest(range(1, 9)) AS history_weeks
    FROM panel WHERE time > (SELECT last_hour - INTERVAL 168 HOUR FROM bounds)
),
rates AS (
    SELECT history_weeks, t.device, t.time, t.is_active, avg(p.is_active) AS rate
    FROM tests t JOIN panel p USING (device, hour_of_week)
    WHERE t.week_num - p.week_num BETWEEN 1 AND history_weeks GROUP BY 1, 2, 3, 4
)
SELECT history_weeks::INT AS history_weeks, count(rate) AS test_rows,
       avg(((rate >= 0.5)::INT = is_active)::INT) AS accuracy, avg(pow(rate - is_active, 2)) AS brier
FROM (SELECT unnest(range(1, 9)) AS history_weeks) LEFT JOIN rates USING (history_weeks) GROUP BY 1
"""
