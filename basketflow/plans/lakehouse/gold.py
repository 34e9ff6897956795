"""Gold layer: business tables rebuilt entirely from silver and then reconciled against it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketflow.operators import checks, kpis
from basketflow.plans.lakehouse import gate, silver
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.runtime import run_concurrently, materialize
from basketflow.sources.tables import Table

DAILY_DEMAND = Table(
    "department_daily_demand",
    "Items, orders and reorders by estimated day and department.",
)
DEPARTMENT_KPIS = Table(
    "department_kpis",
    "Each department's share of the volume, reorder rate and order interval.",
)
OVERVIEW_KPIS = Table("overview_kpis", "The headline numbers of the shop, in one row.")
PEAK_ORDER_HOURS = Table(
    "peak_order_hours", "Orders in each hour of the day, and their share."
)
BASKET_SIZE_BY_DOW = Table(
    "basket_size_by_dow", "Items per order on each weekday; 0 is Sunday."
)
DEMAND_BY_HOUR = Table(
    "department_demand_by_hour", "Lines by department and hour of the day."
)
DEMAND_BY_DOW = Table(
    "department_demand_by_dow", "Lines by department and weekday; 0 is Sunday."
)
TOP_PRODUCTS = Table(
    "top_products_by_department",
    "Each department's best-selling product names, with ties.",
)
TABLES = (
    DAILY_DEMAND,
    DEPARTMENT_KPIS,
    OVERVIEW_KPIS,
    PEAK_ORDER_HOURS,
    BASKET_SIZE_BY_DOW,
    DEMAND_BY_HOUR,
    DEMAND_BY_DOW,
    TOP_PRODUCTS,
)


def publish_overview(
    lakehouse: Lakehouse, orders: DataFrame, sales: DataFrame
) -> DataFrame:
    """Overwrite the overview KPIs, which also record the time and run id of the gold refresh."""
    return lakehouse.gold.replace(
        OVERVIEW_KPIS,
        lakehouse.stamped(kpis.overview_kpis(orders, sales), "refreshed_at"),
    )


def build(lakehouse: Lakehouse) -> None:
    """Overwrite the eight gold tables: first those built directly from silver, then those derived from aggregates."""
    gold = lakehouse.gold
    orders = lakehouse.silver.read(silver.ORDERS.name)
    lines = lakehouse.silver.read(silver.ORDER_LINES.name)
    base_tasks = [
        lambda: gold.replace(DAILY_DEMAND, kpis.department_daily_demand(lines)),
        lambda: materialize(kpis.product_sales(lines)),
        lambda: materialize(kpis.department_order_timing(lines)),
        lambda: gold.replace(PEAK_ORDER_HOURS, kpis.peak_order_hours(orders)),
        lambda: gold.replace(BASKET_SIZE_BY_DOW, kpis.basket_size_by_dow(lines)),
    ]
    daily_demand, sales, order_timing, *_ = run_concurrently(
        lakehouse.spark, base_tasks
    )
    derived_tasks = [
        lambda: gold.replace(
            DEPARTMENT_KPIS, kpis.department_kpis(order_timing, daily_demand, sales)
        ),
        lambda: gold.replace(
            DEMAND_BY_HOUR, kpis.department_demand_by_hour(order_timing)
        ),
        lambda: gold.replace(
            DEMAND_BY_DOW, kpis.department_demand_by_dow(order_timing)
        ),
        lambda: gold.replace(TOP_PRODUCTS, kpis.top_products_by_department(sales)),
        lambda: publish_overview(lakehouse, orders, sales),
    ]
    run_concurrently(lakehouse.spark, derived_tasks)


def inspect(lakehouse: Lakehouse) -> gate.CheckReport:
    """Check the stored gold tables against silver and record the results, without raising on failed checks."""
    lines = lakehouse.silver.read(silver.ORDER_LINES.name)
    return gate.record_check_results(
        lakehouse, "gold", checks.gold_checks(lines, lakehouse.gold.read)
    )


def run(lakehouse: Lakehouse, enforce: bool = True) -> dict[str, int]:
    """Build and validate gold and return row counts. With ``enforce``, raise after recording any blocking failures."""
    build(lakehouse)
    table_names = [table.name for table in TABLES]
    report, row_counts = run_concurrently(
        lakehouse.spark,
        [
            lambda: inspect(lakehouse),
            lambda: lakehouse.gold.report_row_counts(table_names),
        ],
    )
    if enforce:
        report.enforce()
    return row_counts
