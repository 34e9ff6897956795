"""Warehouse demand aggregated by day, department, aisle, product and customer.

Order lines are not deduplicated. No join uses a broadcast hint: the product catalogue grows over time, so Spark
broadcasts it only while it is small enough and otherwise splits the skewed partitions of best-selling products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import percent, round_for_report, total
from basketflow.operators.order_dates import with_estimated_dates
from basketflow.operators.skew import skew_aware_join, profile_keys
from basketflow.operators.summaries import (
    GROUPING_ID_COLUMN,
    aggregate_with_median,
    combine_by_key,
    rollup_distinct_ids,
    combine_single_rows,
)
from basketflow.runtime import materialize
from basketflow.sources.inputs import Warehouse

# The two estimated order dates: from order intervals alone, or also aligned with the customer's first order weekday.
PLAIN_DATE = "approx_date"
ALIGNED_DATE = "est_order_date"


def headline_kpis(warehouse: Warehouse) -> DataFrame:
    """Return one row of order, item and department counts and average basket size, which excludes empty orders."""
    basket_size = round_for_report(
        F.try_divide(F.count("product_id"), F.count_distinct("order_id"))
    )
    return combine_single_rows(
        warehouse.orders.agg(F.count("*").alias("total_orders")),
        warehouse.departments.agg(F.count("*").alias("departments")),
        warehouse.items.agg(
            F.count("*").alias("total_items"), basket_size.alias("avg_basket_size")
        ),
    ).select("total_orders", "total_items", "departments", "avg_basket_size")


def select_dated_orders(orders: DataFrame, date_col: str) -> DataFrame:
    """Return the orders whose date can be estimated, with ``date_col`` aliased as ``ds``."""
    return with_estimated_dates(orders).select(
        "order_id", "user_id", "order_hour", F.col(date_col).alias("ds")
    )


def department_lines(warehouse: Warehouse) -> DataFrame:
    """Return the order lines that have a date and a department, using ``PLAIN_DATE`` as ``ds``."""
    department = F.col("department_name").alias("department")
    lines_with_department = warehouse.with_department(warehouse.items).select(
        *warehouse.items.columns, department
    )
    return lines_with_department.join(
        select_dated_orders(warehouse.orders, PLAIN_DATE), "order_id"
    )


def recorded_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Like :func:`department_lines`, for sources where orders have an ``order_date`` and products a ``department``."""
    dated_orders = orders.select(
        "order_id", "order_hour", F.col("order_date").alias("ds")
    ).filter("ds IS NOT NULL")
    # Join products last to avoid shuffling the department name with every line.
    return items.join(dated_orders, "order_id").join(
        products.select("product_id", "department").dropna(), "product_id"
    )


def join_actuals_to_forecasts(lines: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Deduplicate the forecasts and add ``actual``, the line count for that department and day (0 if none)."""
    actuals = lines.groupBy("department", "ds").agg(
        F.count("*").cast("double").alias("actual")
    )
    return (
        forecasts.distinct()
        .join(actuals, ["department", "ds"], "left")
        .fillna(0, ["actual"])
    )


def department_series(warehouse: Warehouse) -> DataFrame:
    """Count order lines as ``y`` per day and department. Days without lines are omitted."""
    return (
        department_lines(warehouse)
        .groupBy("ds", "department")
        .agg(F.count("*").alias("y"))
    )


def aisle_series(warehouse: Warehouse) -> DataFrame:
    """Count order lines as ``y`` per aisle and weekday-aligned date. Days without lines are omitted."""
    product_aisles = warehouse.products.filter("aisle_id IS NOT NULL").select(
        "product_id", "aisle_id"
    )
    dated_lines = warehouse.items.join(product_aisles, "product_id").join(
        select_dated_orders(warehouse.orders, ALIGNED_DATE), "order_id"
    )
    return dated_lines.groupBy("aisle_id", "ds").agg(F.count("*").alias("y"))


def product_weekly_trend(warehouse: Warehouse) -> DataFrame:
    """Count each product's order lines per week, starting Monday, and compute the week-over-week change."""
    order_weeks = select_dated_orders(warehouse.orders, ALIGNED_DATE).select(
        "order_id", F.trunc("ds", "week").alias("week_start")
    )
    items = warehouse.items.filter("product_id IS NOT NULL")
    (order_id_profile,) = profile_keys(items, "order_id")
    # Materialize so that Spark compares the actual sizes of both join sides and never picks the lines as the smaller.
    lines = order_id_profile.deal_unless_hot(items, "order_id").join(
        materialize(order_weeks), "order_id"
    )
    weekly_counts = order_id_profile.deal(
        lines.groupBy("product_id", "week_start").agg(F.count("*").alias("items")),
        "product_id",
    )
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    has_previous_week = (
        F.datediff("week_start", F.lag("week_start").over(product_window)) == 7
    )
    previous_items = F.when(
        has_previous_week, F.lag("items").over(product_window)
    ).otherwise(0)
    change_pct = percent(F.col("items") - F.col("previous_items"), "previous_items")
    return weekly_counts.withColumn("previous_items", previous_items).withColumn(
        "change_pct", change_pct
    )


def department_aisle_breakdown(warehouse: Warehouse) -> DataFrame:
    """Roll up item volume, distinct orders and reorder rate at the ``aisle``, ``department`` and ``all`` levels."""
    keys = ["department_name", "aisle_id"]
    # Each product belongs to one aisle, so every metric except distinct orders rolls up from per-product totals.
    product_sales = warehouse.items.groupBy("product_id").agg(
        F.count("*").alias("items"), total("is_reordered").alias("reorders")
    )
    sales_rollup = warehouse.with_department(product_sales).rollup(*keys)
    volume_metrics = sales_rollup.agg(
        F.grouping_id().alias(GROUPING_ID_COLUMN),
        F.sum("items").alias("item_volume"),
        F.count("*").alias("products_sold"),
        round_for_report(percent(F.sum("reorders"), F.sum("items"))).alias(
            "reorder_rate_pct"
        ),
    )
    (product_id_profile,) = profile_keys(warehouse.items, "product_id")
    enriched_lines = skew_aware_join(
        warehouse.items,
        warehouse.products,
        "product_id",
        product_id_profile,
        "order_id",
    )
    order_counts = rollup_distinct_ids(
        enriched_lines.join(warehouse.departments, "department_id"),
        keys,
        "order_id",
        "orders",
    )
    level = (
        F.when(F.col(GROUPING_ID_COLUMN) == 0, "aisle")
        .when(F.col(GROUPING_ID_COLUMN) == 1, "department")
        .otherwise("all")
    )
    return combine_by_key(
        [GROUPING_ID_COLUMN, *keys], volume_metrics, order_counts
    ).select(
        level.alias("level"),
        *keys,
        "item_volume",
        "orders",
        "products_sold",
        "reorder_rate_pct",
    )


def customer_reorder_profile(warehouse: Warehouse) -> DataFrame:
    """Compute orders, items, distinct products, basket size, reorder rate and median order interval per customer."""
    orders = warehouse.orders.filter("user_id IS NOT NULL")
    baskets = warehouse.items.groupBy("order_id").agg(
        F.lit(1).alias("baskets"),
        F.count("*").alias("items"),
        total("is_reordered").alias("reorders"),
    )
    sum_exprs = [
        total(name).alias(name) for name in ("orders", "baskets", "items", "reorders")
    ]
    order_stats = orders.withColumn("orders", F.lit(1)).join(
        baskets, "order_id", "left"
    )
    interval_stats = order_stats.groupBy("user_id", "days_since_prior").agg(*sum_exprs)
    customer_stats = aggregate_with_median(
        interval_stats,
        "user_id",
        "days_since_prior",
        "orders",
        "median_days_between_orders",
        *sum_exprs,
    )
    lines = warehouse.items.join(orders, "order_id")
    product_counts = lines.groupBy("user_id").agg(
        F.count_distinct("product_id").alias("products")
    )
    return customer_stats.join(product_counts, "user_id", "left").select(
        "user_id",
        "orders",
        "items",
        F.zeroifnull("products").alias("products"),
        F.try_divide("items", "baskets").alias("avg_basket_size"),
        percent("reorders", "items").alias("reorder_rate_pct"),
        "median_days_between_orders",
    )
