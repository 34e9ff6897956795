"""Approximate reports with bounded error, for warehouses where shuffling every order and customer id is too costly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.demand import department_lines
from basketflow.sources.inputs import Warehouse

# A HyperLogLog sketch with 2^14 buckets has a standard error of 0.8 percent and takes at most 16 KB.
HLL_LG_CONFIG_K = 14
# The relative rank error of the approximate median is at most 1 / accuracy.
MEDIAN_ACCURACY = 500
ROLLING_DAYS = 7
DOMINANT_SHARE_PCT = 1.0


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def department_reach(warehouse: Warehouse) -> DataFrame:
    """Compute exact volume and approximate orders, customers, products and median order interval per department."""
    lines_df = warehouse.with_department(
        warehouse.items.join(warehouse.orders, "order_id")
    )
    return lines_df.groupBy("department_name").agg(
        F.count("*").alias("item_volume"),
        F.hll_sketch_estimate(_hll_sketch("order_id")).alias("orders"),
        F.hll_sketch_estimate(_hll_sketch("user_id")).alias("customers"),
        F.hll_sketch_estimate(_hll_sketch("product_id")).alias("products_sold"),
        F.percentile_approx("days_since_prior", 0.5, MEDIAN_ACCURACY).alias(
            "median_days_between_orders"
        ),
    )


def rolling_active_customers(warehouse: Warehouse) -> DataFrame:
    """Compute rolling 7-day exact item counts and approximate distinct customers per department and day with sales.

    Each line is added to one daily sketch, and the weekly estimate is the union of seven daily sketches.
    """
    by_department_day = department_lines(warehouse).groupBy("ds", "department")
    daily_df = by_department_day.agg(
        F.count("*").alias("items"), _hll_sketch("user_id").alias("buyers")
    )
    rolling_window = (
        Window.partitionBy("department")
        .orderBy(F.unix_date("ds"))
        .rangeBetween(1 - ROLLING_DAYS, 0)
    )
    return daily_df.select(
        "ds",
        "department",
        F.sum("items").over(rolling_window).alias("items_7d"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(rolling_window)).alias(
            "customers_7d"
        ),
    )


def dominant_products(
    warehouse: Warehouse, min_share_pct: float = DOMINANT_SHARE_PCT
) -> DataFrame:
    """Return the products that account for at least ``min_share_pct`` of their department's order lines.

    The counts are exact. A frequent-items sketch per department would require joining every line to the catalogue
    first, which for a large catalogue costs more than aggregating by product before the join.
    """
    sales_df = warehouse.with_department(
        warehouse.items.groupBy("product_id").agg(F.count("*").alias("items"))
    )
    totals_df = sales_df.groupBy("department_id").agg(
        F.sum("items").alias("department_items")
    )
    # At most 100 / min_share_pct products can reach the threshold, and Spark applies this limit before the shuffle.
    rank_window = Window.partitionBy("department_id").orderBy(F.desc("items"))
    candidates_df = sales_df.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= math.ceil(100 / min_share_pct))
    is_dominant = 100 * F.col("items") >= min_share_pct * F.col("department_items")
    dominant_df = candidates_df.join(totals_df, "department_id").filter(is_dominant)
    return dominant_df.select(
        "product_id", "department_id", "items", "department_items"
    )
