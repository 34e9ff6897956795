"""DuckDB SQL reference queries for :mod:`basketflow.queries.monitoring`."""

from basketflow.queries.shared_sql import ERROR_METRICS_SQL, DEVIATION_SEVERITY_SQL

MONITOR_PREFLIGHT = """
SELECT count(*) AS row_count, count(DISTINCT department) AS departments, max(ds) AS latest_day, count(*) > 0 AS ready
FROM forecast_feed"""

ANOMALY_SCAN = f"""
SELECT DISTINCT department, ds, actual, forecast, model, {DEVIATION_SEVERITY_SQL}
FROM forecast_feed WHERE actual IS NOT NULL AND forecast IS NOT NULL"""

LATEST_STATUS_PER_DEPARTMENT = f"""
SELECT * FROM ({ANOMALY_SCAN}) QUALIFY ds = max(ds) OVER (PARTITION BY department) ORDER BY deviation_pct DESC"""

SEVERITY_BREAKDOWN = f"""
SELECT severity, count(*) AS department_days FROM ({ANOMALY_SCAN}) GROUP BY severity ORDER BY department_days DESC"""

_SCORES = f"""count(*) AS scored_rows, {ERROR_METRICS_SQL},
    avg(100 * abs(forecast - actual) / if(actual = 0, 1, actual)) AS mape_all_days"""
FORECAST_ERROR_METRICS = f"""
SELECT department, model, false AS is_total, {_SCORES} FROM ({ANOMALY_SCAN}) GROUP BY department, model
UNION ALL SELECT 'ALL', model, true, {_SCORES} FROM ({ANOMALY_SCAN}) GROUP BY model"""

FORECAST_DEPARTMENTS = (
    "SELECT DISTINCT department FROM forecast_feed ORDER BY department"
)

FORECAST_DELTA_LINES = f"""
SELECT department, ds,
       printf('%s on %s: actual=%.0f, forecast=%.0f, deviation=%.1f%%, severity=%s.',
              department, ds::VARCHAR, actual, forecast, deviation_pct, severity) AS status_line
FROM ({FORECAST_DEPARTMENTS}) LEFT JOIN ({LATEST_STATUS_PER_DEPARTMENT}) USING (department)"""

FORECAST_CHART_SERIES = """
SELECT department, ds, 'actual' AS series, actual AS units FROM forecast_feed
UNION SELECT department, ds, 'forecast', forecast FROM forecast_feed
ORDER BY department, ds"""

# The alert and report queries below omit the free-text columns.
ALERT_FIGURES = f"""
SELECT department, ds, actual, forecast, deviation_pct FROM ({LATEST_STATUS_PER_DEPARTMENT}) WHERE severity = 'HIGH'"""

INCIDENT_FIGURES = f"""
SELECT department, alert.ds, alert.deviation_pct, if(alert.actual > alert.forecast, 'above', 'below') AS direction,
       count(*) AS days_scanned, count(*) FILTER (severity = 'HIGH') AS high_days,
       avg(scan.deviation_pct) AS mean_deviation_pct
FROM ({ALERT_FIGURES}) alert JOIN ({ANOMALY_SCAN}) scan USING (department)
GROUP BY ALL"""

STORE_DEVIATION_FIGURES = f"""
WITH sold AS (
    SELECT department, order_date AS day, count(*)::DOUBLE AS lines
    FROM store_order_items JOIN store_orders USING (order_id) JOIN store_products USING (product_id) GROUP BY ALL
),
latest AS (SELECT DISTINCT ON (department) * FROM store_forecasts WHERE forecast IS NOT NULL ORDER BY ds DESC),
compared AS (
    SELECT department, ds, coalesce(sum(lines) FILTER (day = ds), 0) AS actual, forecast,
           coalesce(sum(lines) FILTER (ds - day IN (7, 14, 21, 28)), 0) / 4 AS usual_items
    FROM latest LEFT JOIN sold USING (department) GROUP BY department, ds, forecast
)
SELECT * EXCLUDE (severity) FROM (SELECT *, {DEVIATION_SEVERITY_SQL} FROM compared) WHERE severity = 'HIGH'"""
