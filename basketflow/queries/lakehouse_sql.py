"""DuckDB SQL reference queries for :mod:`basketflow.queries.lakehouse`."""

from basketflow.queries.cleaning_sql import ENTITIES, WITH_SILVER, build_silver_ctes
from basketflow.queries.shared_sql import (
    CHECK_STATUS_SQL,
    DAY_NAME_SQL,
    rounded_ratio_sql,
)
from basketflow.sources.landing import SOURCES

_GOLD = f"""
department_daily_demand AS (
    SELECT est_order_date AS ds, department_name AS department, count(*) AS items,
           count(DISTINCT order_id) AS orders, sum(reordered)::BIGINT AS reordered_items
    FROM silver_order_lines GROUP BY ALL
),
department_kpis AS (
    SELECT department_name AS department, count(*) AS item_volume, count(DISTINCT order_id) AS orders,
           count(DISTINCT product_id) AS products_sold, sum(reordered)::BIGINT AS reordered_items,
           median(days_since_prior) AS median_days_between_orders,
           {rounded_ratio_sql("100 * item_volume", "SELECT count(*) FROM silver_order_lines")} AS volume_share_pct,
           {rounded_ratio_sql("100 * reordered_items", "item_volume")} AS reorder_rate_pct,
           {rounded_ratio_sql("sum((days_since_prior * 1e6)::BIGINT)", "count(days_since_prior) * 1000000")}
               AS avg_days_between_orders
    FROM silver_order_lines GROUP BY department_name
),
overview_kpis AS (
    SELECT *, {rounded_ratio_sql("total_order_lines", "total_orders")} AS avg_basket_size
    FROM (
        SELECT (SELECT count(*) FROM silver_orders) AS total_orders,
               (SELECT count(DISTINCT user_id) FROM silver_orders) AS total_customers,
               count(*) AS total_order_lines, {rounded_ratio_sql("100 * sum(reordered)", "count(*)")} AS reorder_rate_pct,
               count(DISTINCT department_name) AS departments, count(DISTINCT product_id) AS products_sold,
               min(est_order_date) AS first_est_date, max(est_order_date) AS last_est_date
        FROM silver_order_lines
    )
),
peak_order_hours AS (
    SELECT order_hour, count(*) AS total_orders,
           {rounded_ratio_sql("100 * count(*)", "SELECT count(*) FROM silver_orders")} AS pct_of_total
    FROM silver_orders GROUP BY order_hour
),
basket_size_by_dow AS (
    SELECT order_dow, {DAY_NAME_SQL} AS day_name, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
           {rounded_ratio_sql("total_items", "total_orders")} AS avg_basket_size
    FROM silver_order_lines GROUP BY order_dow
),
department_demand_by_hour AS (
    SELECT department_name, order_hour, count(*) AS hourly_orders FROM silver_order_lines GROUP BY ALL
),
department_demand_by_dow AS (
    SELECT department_name AS department, order_dow, count(*) AS items, {DAY_NAME_SQL} AS day_name
    FROM silver_order_lines GROUP BY ALL
),
top_products_by_department AS (
    SELECT department_name, product_name, count(*) AS order_count,
           dense_rank() OVER (PARTITION BY department_name ORDER BY count(*) DESC)::INT AS rank
    FROM silver_order_lines GROUP BY department_name, product_name QUALIFY rank <= 3
)"""

_COUNT_COLUMNS = {
    "department_daily_demand": "items",
    "department_kpis": "item_volume",
    "overview_kpis": "total_order_lines",
    "peak_order_hours": "total_orders",
    "basket_size_by_dow": "total_items",
    "department_demand_by_hour": "hourly_orders",
    "department_demand_by_dow": "items",
    "top_products_by_department": "order_count",
}

_BALANCE = " UNION ALL ".join(
    f"""SELECT '{name}' AS entity, (SELECT count(*) FROM typed_{name}) AS bronze_rows,
        (SELECT count(*) FROM silver_{name}) AS silver_rows,
        (SELECT count(*) FROM quarantine WHERE quarantine.entity = '{name}') AS quarantined_rows"""
    for name in ENTITIES
)
_WITH_GOLD = f"{WITH_SILVER}, {_GOLD}, balance AS ({_BALANCE})"

_LOAD_TIMES = " UNION ALL ".join(f"SELECT ingested_at FROM {name}" for name in SOURCES)
_BEFORE_LAST_DELIVERY = (
    f"r.ingested_at::DATE < (SELECT max(ingested_at)::DATE FROM ({_LOAD_TIMES}))"
)
_WITH_EARLIER_GOLD = f"{build_silver_ctes(_BEFORE_LAST_DELIVERY)}, {_GOLD}"


def _silver_checks_sql(min_orders: int, max_quarantine_pct: float) -> str:
    return f"""
SELECT entity || '_reconciled_bronze_to_silver' AS check_name, 'error' AS severity,
       (silver_rows + quarantined_rows)::DOUBLE AS observed, observed = bronze_rows AS passed FROM balance
UNION ALL SELECT entity || '_quarantine_rate_pct', 'error', 100 * quarantined_rows / greatest(bronze_rows, 1) AS n,
       n <= {max_quarantine_pct} FROM balance WHERE entity IN ('orders', 'order_lines', 'products')
UNION ALL SELECT 'orders_min_volume', 'error', count(*) AS n, n >= {min_orders} FROM silver_orders
UNION ALL SELECT 'orders_order_id_unique', 'error', count(*) - count(DISTINCT order_id) AS n, n = 0 FROM silver_orders
UNION ALL SELECT 'order_lines_key_unique', 'error', count(*) - count(DISTINCT (order_id, product_id)) AS n, n = 0
       FROM silver_order_lines
UNION ALL SELECT 'order_lines_fully_enriched', 'error', count(*) AS n, n = 0
       FROM silver_order_lines WHERE department_name IS NULL OR est_order_date IS NULL OR order_dow IS NULL
UNION ALL SELECT 'order_lines_split_matches_order', 'error', count(*) AS n, n = 0
       FROM silver_order_lines WHERE source_split <> eval_set
UNION ALL SELECT 'departments_count', 'warn', count(*) AS n, n = 21 FROM silver_departments
UNION ALL SELECT 'aisles_count', 'warn', count(*) AS n, n = 134 FROM silver_aisles
UNION ALL SELECT 'est_date_matches_order_dow_pct', 'warn',
       coalesce(avg(if(dayofweek(est_order_date) = order_dow, 100, 0)), 0) AS n, n >= 50 FROM silver_orders
UNION ALL SELECT 'first_orders_have_no_gap', 'warn', count(days_since_prior) AS n, n = 0
       FROM silver_orders WHERE order_number = 1
UNION ALL SELECT 'repeat_orders_have_gap', 'warn', count(*) AS n, n = 0
       FROM silver_orders WHERE order_number > 1 AND days_since_prior IS NULL
UNION ALL SELECT 'test_orders_have_no_lines', 'warn', count(*) AS n, n = 0
       FROM silver_order_lines WHERE eval_set = 'test'"""


_GOLD_CHECKS = """
SELECT 'daily_demand_reconciled_to_silver' AS check_name, 'error' AS severity,
       coalesce(sum(items), 0)::DOUBLE AS observed,
       observed = (SELECT count(*) FROM silver_order_lines) AS passed FROM department_daily_demand
UNION ALL SELECT 'daily_demand_non_negative', 'error', count(*) AS n, n = 0 FROM department_daily_demand WHERE items < 0
UNION ALL SELECT 'volume_share_sums_to_100', 'error', coalesce(sum(volume_share_pct), 0) AS n, abs(n - 100) <= 0.5
       FROM department_kpis
UNION ALL SELECT 'kpis_cover_all_departments', 'error', count(*) AS n,
       n = (SELECT count(DISTINCT department_name) FROM silver_order_lines) FROM department_kpis
UNION ALL SELECT 'top_products_rank_le_3', 'error', coalesce(max(rank), 0) AS n, n <= 3
       FROM top_products_by_department"""

SILVER_TRANSFORM = f"{_WITH_GOLD} SELECT * FROM balance"

QUALITY_GATE = f"{_WITH_GOLD} SELECT *, {CHECK_STATUS_SQL} FROM ({_silver_checks_sql(3_000_000, 0.1)})"

GOLD_BUILD = _WITH_GOLD + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, coalesce(sum({column}), 0)::BIGINT AS total FROM {name}"
    for name, column in _COUNT_COLUMNS.items()
)

GOLD_CHECKS = f"{_WITH_GOLD} {_GOLD_CHECKS}"

LAKEHOUSE_RESUME_AFTER_GATE = f"""{_WITH_GOLD},
strict_gate AS ({_silver_checks_sql(3_000_000, 0.1)}),
lenient_gate AS ({_silver_checks_sql(1, 10)}),
gold_gate AS ({_GOLD_CHECKS})
SELECT run_id, check_name, stage, severity, observed, passed
FROM (
    SELECT 'first' AS run_id, 'silver' AS stage, * FROM strict_gate
    UNION ALL SELECT 'first', 'gold', * FROM gold_gate
        WHERE (SELECT bool_and(passed) FROM strict_gate WHERE severity = 'error')
    UNION ALL SELECT 'second', 'silver', * FROM lenient_gate
    UNION ALL SELECT 'second', 'gold', * FROM gold_gate
        WHERE (SELECT bool_and(passed) FROM lenient_gate WHERE severity = 'error')
)"""

_ROW_COUNTS = " UNION ALL ".join(
    [
        "SELECT 'silver' AS layer, 'quarantine' AS table_name, count(*) AS row_count FROM quarantine",
        *(
            f"SELECT 'silver', '{name}', count(*) FROM silver_{name}"
            for name in ENTITIES
        ),
        *(f"SELECT 'gold', '{name}', count(*) FROM {name}" for name in _COUNT_COLUMNS),
    ]
)
LAKEHOUSE_SCHEDULED_REFRESH = f"""
SELECT 'previous' AS run_id, * FROM ({_WITH_EARLIER_GOLD} {_ROW_COUNTS})
UNION ALL SELECT 'current', * FROM ({_WITH_GOLD} {_ROW_COUNTS})"""

INCREMENTAL_DAILY_DEMAND = f"""
SELECT ds, department,
       CASE WHEN a.items IS NULL THEN 'insert' WHEN b.items IS NULL THEN 'delete' ELSE 'update' END AS change,
       coalesce(a.items, 0) AS items_before, coalesce(b.items, 0) AS items, coalesce(b.orders, 0) AS orders,
       coalesce(b.reordered_items, 0) AS reordered_items
FROM ({_WITH_EARLIER_GOLD} SELECT * FROM department_daily_demand) a
FULL JOIN ({_WITH_GOLD} SELECT * FROM department_daily_demand) b USING (ds, department)
WHERE [a.items, a.orders, a.reordered_items] IS DISTINCT FROM [b.items, b.orders, b.reordered_items]"""

GOLD_DEPARTMENT_DAILY_DEMAND = f"{_WITH_GOLD} SELECT * FROM department_daily_demand"
GOLD_DEPARTMENT_KPIS = f"{_WITH_GOLD} SELECT * FROM department_kpis"
GOLD_OVERVIEW_KPIS = f"{_WITH_GOLD} SELECT * FROM overview_kpis"
GOLD_DEPARTMENT_DEMAND_BY_DOW = f"{_WITH_GOLD} SELECT * FROM department_demand_by_dow"
GOLD_DEPARTMENT_DEMAND_BY_HOUR = f"{_WITH_GOLD} SELECT * FROM department_demand_by_hour"
GOLD_BASKET_SIZE_BY_DOW = f"{_WITH_GOLD} SELECT * FROM basket_size_by_dow"
GOLD_PEAK_ORDER_HOURS = f"{_WITH_GOLD} SELECT * FROM peak_order_hours"
GOLD_TOP_PRODUCTS_BY_DEPARTMENT = (
    f"{_WITH_GOLD} SELECT * FROM top_products_by_department"
)

_VIOLATIONS = {
    "fact_orders": {
        "valid_order_dow": "order_dow < 0 OR order_dow > 6",
        "valid_order_hour": "order_hour < 0 OR order_hour > 23",
        "valid_days_since_prior": "days_since_prior < 0 OR days_since_prior > 30",
        "positive_order_number": "order_number < 1",
    },
    "fact_order_items": {
        "valid_reordered": "is_reordered < 0 OR is_reordered > 1",
        "positive_cart_position": "add_to_cart_order < 1",
    },
}
CONSTRAINT_GUARDED_WRITE = " UNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, '{table}' AS table_name, count(*) FILTER ({violation}) AS violations,
        count(*) FILTER (breaks_any) > 0 AS refused, count(*) FILTER (breaks_any IS NOT TRUE) AS stored_rows
    FROM (SELECT *, {" OR ".join(violations.values())} AS breaks_any FROM {table})"""
    for table, violations in _VIOLATIONS.items()
    for name, violation in violations.items()
)

_STORED_ROWS = [
    *(("bronze", name, name) for name in SOURCES),
    *(("silver", name, f"silver_{name}") for name in ENTITIES),
    ("silver", "quarantine", "quarantine"),
    *(("gold", name, name) for name in _COUNT_COLUMNS),
    ("gold", "dq_check_results", f"({_GOLD_CHECKS})"),
]
LAKEHOUSE_CATALOG_TABLES = _WITH_GOLD + " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, 'MANAGED' AS table_type, 'parquet' AS table_format,
        true AS described, count(*) AS row_count FROM {relation}"""
    for layer, name, relation in _STORED_ROWS
)

_WEEKDAY_ITEMS = ", ".join(
    f"sum(if(order_dow = {dow}, items, 0)) AS {day_name}"
    for dow, day_name in enumerate(("sun", "mon", "tue", "wed", "thu", "fri", "sat"))
)
# SELECT body for each analysis: the department, product and time slot keys, followed by the measures.
_ANALYSIS_VALUES = {
    "reorder_rate_by_department": """department, NULL, NULL, item_volume AS total_item_orders,
        reordered_items AS total_reorders, reorder_rate_pct FROM department_kpis""",
    "department_volume_share": "department, NULL, NULL, item_volume, volume_share_pct FROM department_kpis",
    "reorder_interval_by_department": """department, NULL, NULL, avg_days_between_orders, median_days_between_orders
        FROM department_kpis""",
    "dow_demand_by_department": f"""department, NULL, NULL, {_WEEKDAY_ITEMS}, sum(items) AS total_demand
        FROM department_demand_by_dow GROUP BY department""",
    "basket_size_by_dow": "NULL, NULL, order_dow, total_orders, total_items, avg_basket_size FROM basket_size_by_dow",
    "department_demand_by_hour": "department_name, NULL, order_hour, hourly_orders FROM department_demand_by_hour",
    "peak_order_hours": "NULL, NULL, order_hour, total_orders, pct_of_total FROM peak_order_hours",
}
_AGREEING_VALUES = " UNION ALL ".join(
    f"""SELECT '{analysis}' AS analysis, d::VARCHAR AS department_name, p::VARCHAR AS product_name, s::INT AS slot,
        measure, v AS sql_value, v AS gold_value, true AS agrees
    FROM (SELECT d, p, s, COLUMNS(* EXCLUDE (d, p, s))::DOUBLE FROM (SELECT {select_body}) AS named(d, p, s))
    UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (d, p, s))))"""
    for analysis, select_body in _ANALYSIS_VALUES.items()
)
# The analysis ranks products per department ID and gold per department name, so they differ when IDs share a name.
GOLD_ANALYSIS_PARITY = f"""{_WITH_GOLD} {_AGREEING_VALUES}
UNION ALL SELECT 'top_products_by_department', department_name, product_name, NULL, 'order_count',
       by_id::DOUBLE, order_count::DOUBLE, by_id IS NOT DISTINCT FROM order_count
FROM top_products_by_department FULL JOIN (
    SELECT department_name, product_name, sum(lines) AS by_id
    FROM (SELECT department_name, product_name, count(*) AS lines
          FROM silver_order_lines GROUP BY department_id, department_name, product_name
          QUALIFY dense_rank() OVER (PARTITION BY department_id ORDER BY count(*) DESC) <= 3)
    GROUP BY ALL
) USING (department_name, product_name)"""
