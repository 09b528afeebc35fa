"""SQL equivalents of the rule-based queries in :mod:`roomtide.plans.forecasting`."""

from roomtide.plans.shared_sql import NEXT_DAY_CTE, PANEL_CTE

BACKFILL_DAILY_FORECASTS = f"""
WITH {PANEL_CTE},
calendar AS (
    SELECT generate_series(origin + INTERVAL 7 DAY, last_hour::DATE + INTERVAL 47 HOUR, INTERVAL 1 HOUR) AS times
    FROM bounds
),
wanted AS (
    SELECT device, first_time, unnest((SELECT times FROM calendar)) AS time
    FROM (SELECT device, min(time) AS first_time FROM kept GROUP BY device)
)
SELECT w.time, w.device, avg(is_active) AS weekly_activation_rate,
       coalesce(weekly_activation_rate >= 0.5, false)::INT AS activation_predicted
FROM wanted w
LEFT JOIN panel p
  ON p.device = w.device AND p.hour_of_day = hour(w.time) AND isodow(p.time) = isodow(w.time) AND p.time < w.time
WHERE first_time < w.time::DATE GROUP BY 1, 2
"""

MARKOV_FORECAST = f"""
WITH RECURSIVE {PANEL_CTE},
{NEXT_DAY_CTE},
moves AS (SELECT *, lag(is_active) OVER (PARTITION BY device ORDER BY time) AS previous FROM panel),
ratios AS (
    SELECT n.device, n.time,
           (count(*) FILTER (previous = 1 AND is_active = 1) + 1) / (count(*) FILTER (previous = 1) + 2) AS stay,
           (count(*) FILTER (previous = 0 AND is_active = 1) + 1) / (count(*) FILTER (previous = 0) + 2) AS start
    FROM next_day n LEFT JOIN moves m ON m.device = n.device AND m.hour_of_day = hour(n.time) GROUP BY 1, 2
),
chain AS (
    SELECT time, device, is_active::DOUBLE AS probability FROM panel WHERE time = (SELECT last_hour FROM bounds)
    UNION ALL
    SELECT r.time, r.device, probability * stay + (1 - probability) * start
    FROM chain c JOIN ratios r ON r.device = c.device AND r.time = c.time + INTERVAL 1 HOUR
)
SELECT * FROM chain WHERE time > (SELECT last_hour FROM bounds)
"""

SMOOTHED_RATE_FORECAST = f"""
WITH RECURSIVE {PANEL_CTE},
{NEXT_DAY_CTE},
levels AS (
    SELECT device, time, unnest([0.125, 0.25, 0.5]::DOUBLE[]) AS alpha, is_active::DOUBLE AS level, 0::DOUBLE AS miss
    FROM panel WHERE time < (SELECT first_hour + INTERVAL 168 HOUR FROM bounds)
    UNION ALL
    SELECT p.device, p.time, alpha, level + alpha * (is_active - level), is_active - level
    FROM levels l JOIN panel p ON p.device = l.device AND p.time = l.time + INTERVAL 168 HOUR
),
losses AS (
    SELECT device, alpha, sum(miss * miss) AS squared_error, min(sum(miss * miss)) OVER (PARTITION BY device) AS lowest
    FROM levels GROUP BY device, alpha
),
best AS (SELECT DISTINCT ON (device) * FROM losses WHERE squared_error <= lowest + 1e-9 ORDER BY device, alpha)
SELECT n.time, n.device, b.alpha, squared_error, level AS probability
FROM next_day n JOIN best b ON b.device = n.device
LEFT JOIN levels l ON l.device = n.device AND l.alpha = b.alpha AND l.time = n.time - INTERVAL 168 HOUR
"""
