"""DuckDB reference SQL for :mod:`basketflow.queries.cleaning`."""

from basketflow.queries.shared_sql import DATED_ORDERS_CTES

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ORDER_TEXT = "order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order"
_LINE_TEXT = "order_id, product_id, add_to_cart_order, reordered"
_PRODUCT_TEXT = "product_id, product_name, aisle_id, department_id"
ENTITIES = ("departments", "aisles", "products", "orders", "order_lines")


def whole(column: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that casts a string column of table alias ``r`` to an integer, or NULL if it is invalid."""
    cast_expr = (
        f"TRY_CAST(trunc(TRY_CAST(trim(r.{column}, ' ') AS DOUBLE)) AS {sql_type})"
    )
    return f"CASE WHEN regexp_full_match(r.{column}, ' *{_DECIMAL} *') THEN {cast_expr} END"


def _missing_value_case(column: str) -> str:
    return f"WHEN coalesce(trim(r.{column}, ' '), '') = '' THEN 'missing:{column}'"


def _invalid_type_cases(sql_type: str, *columns: str) -> str:
    return " ".join(
        f"{_missing_value_case(c)} WHEN {whole(c, sql_type)} IS NULL THEN 'invalid_type:{c}'"
        for c in columns
    )


def _raw_columns_sql(columns: str) -> str:
    fields = ", ".join(f"{column} := r.{column}" for column in columns.split(", "))
    return f"struct_pack({fields}) AS raw, r.source_file, r.ingested_at"


def _flag_duplicates_sql(
    typed_table: str,
    keys: str,
    label: str,
    columns: str,
    tiebreaker: str = "source_file",
) -> str:
    raw_sort_keys = ", ".join(
        f"raw.{column} NULLS FIRST" for column in columns.split(", ")
    )
    return f"""
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY {keys}, fault ORDER BY source_file, ingested_at, {raw_sort_keys}, {tiebreaker}
    ) > 1 THEN 'duplicate:{label}' END) AS reason
    FROM {typed_table}"""


def _lookup_ctes(name: str, row_filter: str) -> str:
    return f"""
typed_{name}s AS (
    SELECT {whole(f"{name}_id")} AS {name}_id, trim(r.{name}, ' ') AS {name}_name, {_raw_columns_sql(f"{name}_id, {name}")},
           CASE {_invalid_type_cases("BIGINT", f"{name}_id")} {_missing_value_case(name)} END AS fault
    FROM {name}s_raw r WHERE {row_filter}
),
judged_{name}s AS ({_flag_duplicates_sql(f"typed_{name}s", f"{name}_id", f"{name}_id", f"{name}_id, {name}")}),
silver_{name}s AS (SELECT {name}_id, {name}_name FROM judged_{name}s WHERE reason IS NULL)"""


def build_silver_ctes(row_filter: str = "true") -> str:
    """Build a WITH clause with each entity's ``typed_``, ``judged_`` and ``silver_`` CTEs, plus ``quarantine``."""
    rejected_selects = (
        f"SELECT '{name}' AS entity, reason, to_json(raw)::VARCHAR AS raw_record, source_file "
        f"FROM judged_{name} WHERE reason IS NOT NULL"
        for name in ENTITIES
    )
    return f"""
WITH {_lookup_ctes("department", row_filter)}, {_lookup_ctes("aisle", row_filter)},
typed_products AS (
    SELECT {whole("product_id")} AS product_id, trim(r.product_name, ' ') AS product_name, a.*, d.*,
           {_raw_columns_sql(_PRODUCT_TEXT)},
           CASE {_invalid_type_cases("BIGINT", "product_id")} {_missing_value_case("product_name")}
                {_invalid_type_cases("BIGINT", "aisle_id", "department_id")}
                WHEN d.department_id IS NULL THEN 'unknown_department'
                WHEN a.aisle_id IS NULL THEN 'unknown_aisle' END AS fault
    FROM products_raw r
    LEFT JOIN silver_aisles a ON a.aisle_id = {whole("aisle_id")}
    LEFT JOIN silver_departments d ON d.department_id = {whole("department_id")}
    WHERE {row_filter}
),
judged_products AS ({_flag_duplicates_sql("typed_products", "product_id", "product_id", _PRODUCT_TEXT)}),
silver_products AS (
    SELECT product_id, product_name, aisle_id, aisle_name, department_id, department_name
    FROM judged_products WHERE reason IS NULL
),
typed_orders AS (
    SELECT {whole("order_id")} AS order_id, {whole("user_id")} AS user_id, lower(trim(r.eval_set, ' ')) AS eval_set,
           {whole("order_number", "INT")} AS order_number, {whole("order_dow", "INT")} AS order_dow,
           {whole("order_hour_of_day", "INT")} AS order_hour,
           CASE WHEN regexp_full_match(days_since_prior_order, ' *({_DECIMAL}|NaN|[+-]?Infinity) *')
                THEN TRY_CAST(trim(days_since_prior_order, ' ') AS DOUBLE) END AS days_since_prior,
           {_raw_columns_sql(_ORDER_TEXT)},
           CASE {_invalid_type_cases("BIGINT", "order_id", "user_id")}
                {_invalid_type_cases("INT", "order_number", "order_dow", "order_hour_of_day")}
                WHEN trim(days_since_prior_order, ' ') <> '' AND days_since_prior IS NULL
                     THEN 'invalid_type:days_since_prior_order'
                WHEN coalesce(lower(trim(r.eval_set, ' ')), '') NOT IN ('prior', 'train', 'test')
                     THEN 'invalid_eval_set'
                WHEN {whole("order_number")} < 1 THEN 'invalid_order_number'
                WHEN {whole("order_dow")} NOT BETWEEN 0 AND 6 THEN 'invalid_order_dow'
                WHEN order_hour NOT BETWEEN 0 AND 23 THEN 'invalid_order_hour'
                WHEN isnan(days_since_prior) OR days_since_prior NOT BETWEEN 0 AND 30
                     THEN 'invalid_days_since_prior' END AS fault
    FROM orders_raw r WHERE {row_filter}
),
judged_orders AS ({_flag_duplicates_sql("typed_orders", "order_id", "order_id", _ORDER_TEXT)}),
undated_orders AS (
    SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour, days_since_prior
    FROM judged_orders WHERE reason IS NULL
),
{DATED_ORDERS_CTES},
silver_orders AS (SELECT * EXCLUDE (approx_date) FROM dated_orders),
typed_order_lines AS (
    SELECT {whole("order_id")} AS order_id, {whole("product_id")} AS product_id,
           {whole("add_to_cart_order", "INT")} AS add_to_cart_order, {whole("reordered", "INT")} AS reordered,
           source_split, {_raw_columns_sql(_LINE_TEXT)},
           CASE {_invalid_type_cases("BIGINT", "order_id", "product_id")} {_invalid_type_cases("INT", "add_to_cart_order", "reordered")}
                WHEN {whole("reordered")} NOT IN (0, 1) THEN 'invalid_reordered'
                WHEN {whole("add_to_cart_order")} < 1 THEN 'invalid_add_to_cart_order' END AS fault
    FROM (
        SELECT *, 'prior' AS source_split FROM order_products_prior_raw
        UNION ALL SELECT *, 'train' FROM order_products_train_raw
    ) r WHERE {row_filter}
),
judged_order_lines AS (
    SELECT l.* REPLACE (
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN o.order_id IS NULL THEN 'orphan:order_id'
             WHEN p.product_id IS NULL THEN 'orphan:product_id' END AS reason
    ), o.* EXCLUDE (order_id), p.* EXCLUDE (product_id)
    FROM ({_flag_duplicates_sql("typed_order_lines", "order_id, product_id", "order_line", _LINE_TEXT, "source_split")}) l
    LEFT JOIN silver_orders o ON o.order_id = l.order_id
    LEFT JOIN silver_products p ON p.product_id = l.product_id
),
silver_order_lines AS (
    SELECT * EXCLUDE (raw, source_file, ingested_at, fault, reason) FROM judged_order_lines WHERE reason IS NULL
),
quarantine AS ({" UNION ALL ".join(rejected_selects)})
"""


WITH_SILVER = build_silver_ctes()

SILVER_LOOKUPS = f"""{WITH_SILVER}
SELECT 'departments' AS entity, department_id AS id, department_name AS name FROM silver_departments
UNION ALL SELECT 'aisles', * FROM silver_aisles"""

SILVER_PRODUCTS = f"{WITH_SILVER} SELECT * FROM silver_products"

ORDER_VALIDATION = f"""{WITH_SILVER}
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour,
       if(isfinite(days_since_prior), days_since_prior, NULL) AS days_since_prior, reason
FROM judged_orders"""

SILVER_ORDERS = f"{WITH_SILVER} SELECT * FROM silver_orders"

ORDER_LINE_REJECTS = f"""{WITH_SILVER}
SELECT raw.*, source_split, source_file, reason FROM judged_order_lines WHERE reason IS NOT NULL"""

SILVER_ORDER_LINES = f"{WITH_SILVER} SELECT * FROM silver_order_lines"

QUARANTINE_RECORDS = f"{WITH_SILVER} SELECT *, 'manual' AS run_id FROM quarantine"

QUARANTINE_SUMMARY = f"{WITH_SILVER} SELECT entity, reason, count(*) AS rejected_rows FROM quarantine GROUP BY ALL"

WAREHOUSE_ORDER_ITEMS = f"""{WITH_SILVER}
SELECT order_id, product_id, add_to_cart_order, reordered AS is_reordered, source_split FROM typed_order_lines"""

SILVER_WAREHOUSE_DIFFERENCE = f"""{WITH_SILVER}
SELECT {_LINE_TEXT}, count(*) FILTER (NOT cleaned) AS warehouse_rows, count(*) FILTER (cleaned) AS silver_rows
FROM (
    SELECT {_LINE_TEXT}, false AS cleaned FROM typed_order_lines
    UNION ALL SELECT {_LINE_TEXT}, true FROM silver_order_lines
)
GROUP BY ALL HAVING warehouse_rows <> silver_rows"""
