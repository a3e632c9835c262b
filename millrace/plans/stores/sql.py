"""DuckDB SQL equivalents of the store reports."""

DAYS = "SELECT DISTINCT *, coalesce(turnover >= 0 AND isfinite(turnover), false) AS is_history FROM store_days"
HISTORY = f"SELECT * FROM ({DAYS}) WHERE is_history"

STORE_LAG_FEATURES = f"""
SELECT store_id, sales_date, turnover, lag(turnover) OVER days AS last_turnover,
       last_turnover - lag(turnover, 2) OVER days AS last_diff
FROM ({HISTORY}) WINDOW days AS (PARTITION BY store_id ORDER BY sales_date)
QUALIFY row_number() OVER days > 2
"""

STORE_MONTH_LAGS = f"""
WITH days AS (SELECT *, (1000 * year(sales_date) + month(sales_date))::INTEGER AS year_month FROM ({HISTORY})),
lagged AS (
    SELECT *, lag(month_mean) OVER months AS last_month_mean,
           last_month_mean - lag(month_mean, 2) OVER months AS last_month_diff
    FROM (SELECT store_id, year_month, avg(turnover) AS month_mean FROM days GROUP BY ALL)
    WINDOW months AS (PARTITION BY store_id ORDER BY year_month) QUALIFY row_number() OVER months > 2
)
SELECT store_id, sales_date, year_month, month_mean, last_month_mean, last_month_diff
FROM days JOIN lagged USING (store_id, year_month)
"""

STORE_LAG_GAP_FILL = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sales_date) AS step
    FROM (
        SELECT store_id, sales_date, NULL AS forecast_id, last_turnover, last_diff FROM ({STORE_LAG_FEATURES})
        UNION ALL
        SELECT store_id, sales_date, forecast_id, NULL, NULL
        FROM ({DAYS}) WHERE NOT is_history AND forecast_id IS NOT NULL
    )
),
walk(store_id, step, turnovers, diffs) AS (
    SELECT DISTINCT store_id, 0::BIGINT, []::DOUBLE[], []::DOUBLE[] FROM series
    UNION ALL
    SELECT s.store_id, s.step, list_append(turnovers, coalesce(last_turnover, list_avg(turnovers)))[-14:],
           list_append(diffs, coalesce(last_diff, list_avg(diffs)))[-14:]
    FROM walk w JOIN series s ON s.store_id = w.store_id AND s.step = w.step + 1
)
SELECT store_id, sales_date, forecast_id, turnovers[-1] AS last_turnover, diffs[-1] AS last_diff
FROM series JOIN walk USING (store_id, step) WHERE forecast_id IS NOT NULL
"""

STORE_NAIVE_BACKTEST = f"""
SELECT *, min(rmsle) OVER () AS min_rmsle, max(rmsle) OVER () AS max_rmsle, avg(rmsle) OVER () AS mean_rmsle
FROM (
    SELECT sales_date, count(*) AS store_count, sqrt(avg(pow(ln(1 + last_turnover) - ln(1 + turnover), 2))) AS rmsle
    FROM ({STORE_LAG_FEATURES}) GROUP BY ALL
)
"""

STORE_PROMO_EFFECT = f"""
SELECT day_group, count(*) AS day_count, avg(turnover / customers) AS mean_basket,
       CASE WHEN min(customers) < max(customers) THEN regr_slope(ln(turnover), ln(customers)) END AS slope,
       CASE WHEN min(customers) < max(customers) THEN regr_intercept(ln(turnover), ln(customers)) END AS intercept
FROM (
    SELECT *, unnest(['all', CASE promo WHEN 1 THEN 'promo' WHEN 0 THEN 'no_promo' END]) AS day_group
    FROM ({HISTORY}) WHERE turnover > 0 AND customers > 0
) WHERE day_group IS NOT NULL GROUP BY day_group
"""

STORE_TURNOVER_BOX_STATS = f"""
WITH factors AS (
    SELECT turnover, unnest(['day_of_week', 'promo', 'school_holiday', 'is_open']) AS factor,
           unnest([day_of_week, promo, school_holiday, is_open]) AS factor_value
    FROM ({HISTORY})
),
days AS (SELECT * FROM factors WHERE turnover > 0 OR factor IN ('school_holiday', 'is_open')),
boxes AS (
    SELECT factor, factor_value, count(*) AS day_count, quantile_cont(turnover, 0.25) AS q1,
           quantile_cont(turnover, 0.5) AS q2, quantile_cont(turnover, 0.75) AS q3
    FROM days GROUP BY ALL
),
fenced AS (
    SELECT *, turnover BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM days JOIN boxes USING (factor, factor_value)
)
SELECT factor, factor_value, day_count, q1, q2, q3, min(turnover) FILTER (inside) AS whisker_low,
       max(turnover) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL
"""

STORE_COVERAGE_CHECK = f"""
SELECT store_id, count(*) FILTER (is_history) AS history_days,
       count(forecast_id) FILTER (NOT is_history) AS forecast_days,
       min(sales_date) FILTER (is_history) AS first_date, max(sales_date) FILTER (is_history) AS last_date,
       last_date - first_date + 1 - history_days AS missing_days,
       CASE WHEN history_days > 0 AND forecast_days > 0 THEN 'both' WHEN history_days > 0 THEN 'history_only'
            WHEN forecast_days > 0 THEN 'forecast_only' ELSE 'neither' END AS coverage
FROM ({DAYS}) GROUP BY store_id
"""

STORE_CALENDAR_GAPS = f"""
WITH history AS ({HISTORY}),
calendar AS (
    SELECT store_id, unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date
    FROM history GROUP BY store_id
),
missing AS (
    SELECT *, sales_date - row_number() OVER (PARTITION BY store_id ORDER BY sales_date)::INTEGER AS run
    FROM calendar ANTI JOIN history USING (store_id, sales_date)
)
SELECT store_id, min(sales_date) AS from_date, max(sales_date) AS to_date, count(*)::INTEGER AS missing_days
FROM missing GROUP BY store_id, run
"""
