"""DuckDB SQL reference implementations of the queries in :mod:`basketflow.queries.warehouse`."""

from basketflow.queries.monitoring_sql import ANOMALY_SCAN
from basketflow.queries.shared_sql import (
    CHECK_STATUS_SQL,
    DATED_ORDERS_CTES,
    DAY_NAME_SQL,
    DEVIATION_SEVERITY_SQL,
    features,
    rounded_ratio_sql,
    fill_missing_days_sql,
)

WITH_LINES = f"""
WITH undated_orders AS (SELECT * FROM fact_orders WHERE user_id IS NOT NULL AND order_number IS NOT NULL),
{DATED_ORDERS_CTES},
shelved_lines AS (
    SELECT * FROM fact_order_items JOIN dim_products USING (product_id) JOIN dim_departments USING (department_id)
),
ordered_lines AS (SELECT * FROM shelved_lines JOIN fact_orders USING (order_id)),
dated_lines AS (
    SELECT *, approx_date AS ds, department_name AS department FROM shelved_lines JOIN dated_orders USING (order_id)
),
daily AS (SELECT ds, department, count(*) AS y FROM dated_lines GROUP BY ALL)
"""

REORDER_RATE_BY_DEPARTMENT = f"""{WITH_LINES}
SELECT department_name, count(*) AS total_item_orders, sum(is_reordered)::BIGINT AS total_reorders,
       {rounded_ratio_sql("100 * total_reorders", "total_item_orders")} AS reorder_rate_pct
FROM shelved_lines GROUP BY department_name ORDER BY reorder_rate_pct DESC"""

DEPARTMENT_VOLUME_SHARE = f"""{WITH_LINES}
SELECT department_name, count(order_id) AS item_volume,
       {rounded_ratio_sql("100 * item_volume", "SELECT count(*) FROM fact_order_items")} AS volume_share_pct
FROM shelved_lines GROUP BY department_name ORDER BY item_volume DESC"""

REORDER_INTERVAL_BY_DEPARTMENT = f"""{WITH_LINES}
SELECT department_name,
       {rounded_ratio_sql("sum((days_since_prior * 1e6)::BIGINT)", "count(*) * 1000000")} AS avg_days_between_orders,
       {rounded_ratio_sql("(median(days_since_prior) * 1e6)::BIGINT", "1000000")} AS median_days_between_orders
FROM ordered_lines WHERE days_since_prior IS NOT NULL GROUP BY department_name ORDER BY avg_days_between_orders"""

BASKET_SIZE_BY_DOW = f"""
SELECT order_dow, {DAY_NAME_SQL} AS day_name, count(DISTINCT order_id) AS total_orders, count(product_id) AS total_items,
       {rounded_ratio_sql("total_items", "total_orders")} AS avg_basket_size
FROM fact_order_items JOIN fact_orders USING (order_id) GROUP BY order_dow ORDER BY order_dow"""

DEPARTMENT_DEMAND_BY_HOUR = f"""{WITH_LINES}
SELECT department_name, order_hour, count(*) AS hourly_orders FROM ordered_lines GROUP BY ALL ORDER BY ALL"""

DOW_DEMAND_BY_DEPARTMENT = f"""{WITH_LINES}
SELECT department_name,
       count(*) FILTER (order_dow = 0) AS sun, count(*) FILTER (order_dow = 1) AS mon,
       count(*) FILTER (order_dow = 2) AS tue, count(*) FILTER (order_dow = 3) AS wed,
       count(*) FILTER (order_dow = 4) AS thu, count(*) FILTER (order_dow = 5) AS fri,
       count(*) FILTER (order_dow = 6) AS sat, count(*) AS total_demand
FROM ordered_lines GROUP BY ALL ORDER BY total_demand DESC"""

PEAK_ORDER_HOURS = f"""
SELECT order_hour, count(*) AS total_orders,
       {rounded_ratio_sql("100 * total_orders", "SELECT count(*) FROM fact_orders")} AS pct_of_total
FROM fact_orders GROUP BY order_hour ORDER BY order_hour"""

TOP_PRODUCTS_BY_DEPARTMENT = f"""{WITH_LINES}
SELECT department_id, department_name, product_name, count(order_id) AS order_count,
       dense_rank() OVER (PARTITION BY department_id ORDER BY order_count DESC)::INT AS rank
FROM shelved_lines GROUP BY department_id, department_name, product_name
QUALIFY rank <= 3 ORDER BY department_name, rank"""

ANALYSES = {
    "reorder_rate_by_department": REORDER_RATE_BY_DEPARTMENT,
    "department_volume_share": DEPARTMENT_VOLUME_SHARE,
    "reorder_interval_by_department": REORDER_INTERVAL_BY_DEPARTMENT,
    "basket_size_by_dow": BASKET_SIZE_BY_DOW,
    "department_demand_by_hour": DEPARTMENT_DEMAND_BY_HOUR,
    "dow_demand_by_department": DOW_DEMAND_BY_DEPARTMENT,
    "peak_order_hours": PEAK_ORDER_HOURS,
    "top_products_by_department": TOP_PRODUCTS_BY_DEPARTMENT,
}

HEADLINE_KPIS = f"""
SELECT (SELECT count(*) FROM fact_orders) AS total_orders, count(*) AS total_items,
       (SELECT count(*) FROM dim_departments) AS departments,
       {rounded_ratio_sql("count(product_id)", "count(DISTINCT order_id)")} AS avg_basket_size
FROM fact_order_items"""

WAREHOUSE_CHECKS = """
SELECT *, observed = 0 AS passed
FROM (
    SELECT 'products_with_null_name' AS name, count(*) - count(product_name) AS observed FROM dim_products
    UNION ALL SELECT 'orders_with_null_dow', count(*) - count(order_dow) FROM fact_orders
    UNION ALL SELECT 'items_without_order', count(*) FROM fact_order_items ANTI JOIN fact_orders USING (order_id)
    UNION ALL SELECT 'products_without_department', count(*)
        FROM dim_products ANTI JOIN dim_departments USING (department_id)
)"""

WAREHOUSE_KEY_CHECKS = f"""
SELECT *, observed = 0 AS passed, {CHECK_STATUS_SQL}
FROM (
    SELECT 'orders_order_id_unique' AS check_name, 'error' AS severity, count(*) - count(DISTINCT order_id) AS observed
        FROM fact_orders
    UNION ALL SELECT 'order_lines_key_unique', 'error',
        count(*) - count(DISTINCT (order_id, product_id)) FILTER (order_id IS NOT NULL AND product_id IS NOT NULL)
        FROM fact_order_items
    UNION ALL SELECT 'first_orders_have_no_gap', 'warn', count(days_since_prior) FROM fact_orders WHERE order_number = 1
    UNION ALL SELECT 'repeat_orders_have_gap', 'warn', count(*) - count(days_since_prior)
        FROM fact_orders WHERE order_number > 1
    UNION ALL SELECT 'test_orders_have_no_lines', 'warn', count(*)
        FROM fact_order_items JOIN fact_orders USING (order_id) WHERE eval_set = 'test'
)"""

ORPHAN_ORDER_ITEMS = """
SELECT i.*, o.order_id IS NULL AS missing_order, p.product_id IS NULL AS missing_product
FROM fact_order_items i
LEFT JOIN fact_orders o ON o.order_id = i.order_id
LEFT JOIN dim_products p ON p.product_id = i.product_id
WHERE missing_order OR missing_product"""

ESTIMATED_ORDER_DATES = f"{WITH_LINES} SELECT order_id, user_id, approx_date, est_order_date FROM dated_orders"

WEEKDAY_AGREEMENT = f"""{WITH_LINES}
SELECT order_number, count(*) AS orders,
       avg(if(dayofweek(est_order_date) = order_dow, 100, 0)) AS aligned_match_pct,
       avg(if(dayofweek(approx_date) = order_dow, 100, 0)) AS plain_match_pct
FROM dated_orders GROUP BY ALL"""

WAREHOUSE_DAILY_DEMAND = f"{WITH_LINES} SELECT * FROM daily"

_REACH = f"""count(*) AS item_volume, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products_sold,
    {rounded_ratio_sql("100 * sum(coalesce(is_reordered, 0))", "count(*)")} AS reorder_rate_pct"""
DEPARTMENT_AISLE_BREAKDOWN = f"""{WITH_LINES}
SELECT 'aisle' AS level, department_name, aisle_id, {_REACH} FROM shelved_lines GROUP BY department_name, aisle_id
UNION ALL SELECT 'department', department_name, NULL, {_REACH} FROM shelved_lines GROUP BY department_name
UNION ALL SELECT 'all', NULL, NULL, {_REACH} FROM shelved_lines HAVING count(*) > 0"""

CUSTOMER_REORDER_PROFILE = """
SELECT user_id, orders, coalesce(items, 0) AS items, coalesce(products, 0) AS products, avg_basket_size,
       reorder_rate_pct, median_days_between_orders
FROM (
    SELECT user_id, count(*) AS orders, median(days_since_prior) AS median_days_between_orders
    FROM fact_orders WHERE user_id IS NOT NULL GROUP BY user_id
) LEFT JOIN (
    SELECT user_id, count(*) AS items, count(DISTINCT product_id) AS products,
           count(*) / count(DISTINCT order_id) AS avg_basket_size,
           100 * sum(coalesce(is_reordered, 0)) / count(*) AS reorder_rate_pct
    FROM fact_order_items JOIN fact_orders USING (order_id) GROUP BY user_id
) USING (user_id)"""

PRODUCT_WEEKLY_TREND = f"""{WITH_LINES},
weekly AS (
    SELECT product_id, date_trunc('week', est_order_date)::DATE AS week_start, count(*) AS items
    FROM fact_order_items JOIN dated_orders USING (order_id) WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT a.*, coalesce(b.items, 0) AS previous_items, 100 * (a.items - b.items) / b.items AS change_pct
FROM weekly a LEFT JOIN weekly b ON b.product_id = a.product_id AND b.week_start = a.week_start - 7"""

AISLE_DEMAND_ANOMALIES = f"""{WITH_LINES},
aisle_days AS (
    SELECT aisle_id, est_order_date AS ds, count(*) AS y
    FROM fact_order_items JOIN dated_orders USING (order_id) JOIN dim_products USING (product_id)
    WHERE aisle_id IS NOT NULL GROUP BY ALL
),
filled AS {fill_missing_days_sql("aisle_days", "aisle_id")}
SELECT aisle_id, ds, y AS actual, lag_7 AS forecast, {DEVIATION_SEVERITY_SQL}
FROM {features("filled", "aisle_id")} QUALIFY ds > max(ds) OVER () - 21"""

ANOMALY_ROOT_CAUSE_EVIDENCE = f"""{WITH_LINES},
graded AS (
    SELECT a.department, a.ds, a.y AS actual, coalesce(b.y, 0) AS forecast, {DEVIATION_SEVERITY_SQL}
    FROM daily a LEFT JOIN daily b ON b.department = a.department AND b.ds = a.ds - 7
),
baskets AS (
    SELECT department, ds, count(DISTINCT order_id) AS orders,
           100 * sum(coalesce(is_reordered, 0)) / count(*) AS reorder_rate_pct
    FROM dated_lines GROUP BY department, ds
),
peak_hours AS (
    SELECT DISTINCT ON (department, ds) department, ds, order_hour AS peak_hour
    FROM dated_lines WHERE order_hour IS NOT NULL
    GROUP BY department, ds, order_hour ORDER BY count(*) DESC, order_hour
),
top_products AS (
    SELECT DISTINCT ON (department, ds) department, ds, product_id AS top_product_id
    FROM dated_lines GROUP BY department, ds, product_id ORDER BY count(*) DESC, product_id
)
SELECT department, ds, actual, forecast AS baseline, deviation_pct, orders, reorder_rate_pct, peak_hour, top_product_id
FROM graded JOIN baskets USING (department, ds) JOIN top_products USING (department, ds)
LEFT JOIN peak_hours USING (department, ds)
WHERE severity = 'HIGH'"""

WAREHOUSE_FEATURE_BUILD = f"{WITH_LINES} SELECT * FROM {features('daily')}"

SNAPSHOT_PUBLISH = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "department_forecast_evaluation": "FROM forecast_feed",
        "dim_departments": "FROM dim_departments",
        "anomaly_scan": ANOMALY_SCAN,
        "daily_department_features": WAREHOUSE_FEATURE_BUILD,
        "snapshot_meta": "SELECT 1",
        **{f"sql_{name}": query for name, query in ANALYSES.items()},
    }.items()
)

DOMINANT_PRODUCTS = f"""{WITH_LINES}
SELECT product_id, department_id, count(*) AS items,
       sum(count(*)) OVER (PARTITION BY department_id)::BIGINT AS department_items
FROM shelved_lines GROUP BY product_id, department_id QUALIFY 100 * items >= department_items"""

# Exact reference values for the approximate aggregations.
EXACT_DEPARTMENT_REACH = f"""{WITH_LINES}
SELECT department_name, count(*) AS item_volume, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS customers, count(DISTINCT product_id) AS products_sold,
       quantile_disc(days_since_prior, 0.49) AS lowest_median, -quantile_disc(-days_since_prior, 0.49) AS highest_median
FROM ordered_lines GROUP BY ALL"""

EXACT_ACTIVE_CUSTOMERS = f"""{WITH_LINES}
SELECT daily.ds, daily.department, count(*) AS items_7d, count(DISTINCT user_id) AS customers_7d
FROM daily JOIN dated_lines l ON l.department = daily.department AND l.ds BETWEEN daily.ds - 6 AND daily.ds
GROUP BY ALL"""
