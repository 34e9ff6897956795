"""DuckDB reference SQL for the parts of :mod:`basketflow.queries.forecasts` that do not need a fitted model."""

from basketflow.queries.shared_sql import (
    ERROR_METRICS_SQL,
    DEVIATION_SEVERITY_SQL,
    features,
    steady_days_sql,
    fill_missing_days_sql,
)

_WITH_SERIES = f"""
WITH reported AS (SELECT department, ds, sum(coalesce(items, 0))::BIGINT AS y FROM demand_history GROUP BY ALL),
filled AS {fill_missing_days_sql("reported", "department")},
profile AS {steady_days_sql("filled")},
calendar_features AS {features("filled")},
calendar_split AS (SELECT *, max(ds) OVER () - ds AS days_back, days_back < 21 AS is_test FROM calendar_features),
reported_features AS {features("reported")},
department_split AS (
    SELECT *, row_number() OVER (PARTITION BY department ORDER BY ds)
              > 4 * count(*) OVER (PARTITION BY department) // 5 AS is_test
    FROM reported_features
)"""

SERIES_ZERO_FILL = f"{_WITH_SERIES} SELECT * FROM filled"

STEADY_STATE_WINDOW = f"{_WITH_SERIES} SELECT * FROM profile"

SERIES_FEATURES = f"""{_WITH_SERIES}
SELECT *, (dense_rank() OVER (ORDER BY department) - 1)::INT AS dept_code FROM calendar_features"""

SERIES_FEATURES_UNFILLED = f"{_WITH_SERIES} SELECT * FROM reported_features"

HOLDOUT_WINDOW = f"""{_WITH_SERIES}
SELECT (SELECT min(ds) FROM profile WHERE in_window) AS window_start,
       (SELECT max(ds) FROM profile WHERE in_window) AS window_end,
       min(ds) FILTER (NOT is_test) AS train_start, max(ds) FILTER (NOT is_test) AS train_end,
       min(ds) FILTER (is_test) AS test_start, max(ds) FILTER (is_test) AS test_end,
       count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       train_rows > 0 AND test_rows > 0 AS enough_history
FROM calendar_split"""

DEPARTMENT_HOLDOUT_SPLIT = f"""{_WITH_SERIES}
SELECT department, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       max(ds) FILTER (NOT is_test) AS train_end, min(ds) FILTER (is_test) AS test_start,
       max(ds) FILTER (is_test) AS test_end, test_rows < 5 AS skipped
FROM (SELECT DISTINCT department FROM demand_history) LEFT JOIN department_split USING (department)
GROUP BY department"""

SEASONAL_NAIVE_FORECAST = f"""{_WITH_SERIES}
SELECT department, ds, y::DOUBLE AS actual, lag_7::DOUBLE AS forecast, {DEVIATION_SEVERITY_SQL}, days_back = 0 AS is_latest
FROM calendar_split WHERE is_test"""

SEASONAL_NAIVE_BACKTEST = f"""{_WITH_SERIES}
SELECT department, (days_back // 21)::INT AS block, min(ds) AS test_start, max(ds) AS test_end, {ERROR_METRICS_SQL}
FROM (SELECT *, y AS actual, lag_7 AS forecast FROM calendar_split)
GROUP BY ALL"""

# Expected output rows for the fitted models, excluding the forecast column.
SHARED_MODEL_ROWS = f"""{_WITH_SERIES}
SELECT department, ds, if(is_test, 'test', 'train') AS split, y::DOUBLE AS actual, lag_7::DOUBLE AS baseline
FROM calendar_split"""

DEPARTMENT_TEST_ROWS = f"""{_WITH_SERIES}
SELECT department, ds, y::DOUBLE AS actual, lag_7::DOUBLE AS baseline
FROM department_split WHERE is_test QUALIFY count(*) OVER (PARTITION BY department) >= 5"""
