"""Gold-layer KPI tables, computed from silver orders and order lines.

Most tables derive from three order line aggregates: :func:`department_daily_demand`, :func:`product_sales` and
:func:`department_order_timing`. These are passed in as arguments, so a job scans the lines once per aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import percent, round_for_report, total
from basketflow.functions.weekdays import day_name
from basketflow.operators.summaries import (
    aggregate_with_median,
    combine_by_key,
    combine_single_rows,
)

TOP_PRODUCT_RANKS = 3
DAILY_DEMAND_KEYS = ["ds", "department"]
DAILY_DEMAND_MEASURES = ["items", "orders", "reordered_items"]


def _rename_to_gold_columns(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumnsRenamed(
        {"department_name": "department", "est_order_date": "ds"}
    )


def department_daily_demand(lines_df: DataFrame) -> DataFrame:
    """Aggregate items, orders and reorders per estimated date and department. This is the forecast training data."""
    by_department_day = _rename_to_gold_columns(lines_df).groupBy(*DAILY_DEMAND_KEYS)
    return by_department_day.agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("reordered").alias("reordered_items"),
    )


def product_sales(lines_df: DataFrame) -> DataFrame:
    """Return one row per product sold, with its item count, reorder count, and first and last sale dates."""
    by_product = _rename_to_gold_columns(lines_df).groupBy(
        "department", "product_id", "product_name"
    )
    return by_product.agg(
        F.count("*").alias("items"),
        F.sum("reordered").alias("reordered_items"),
        F.min("ds").alias("first_day"),
        F.max("ds").alias("last_day"),
    )


def department_order_timing(lines_df: DataFrame) -> DataFrame:
    """Count items by department, order weekday, order hour and days since the prior order."""
    by_timing = _rename_to_gold_columns(lines_df).groupBy(
        "department", "order_dow", "order_hour", "days_since_prior"
    )
    return by_timing.agg(F.count("*").alias("items"))


def _median_order_intervals(timing_df: DataFrame) -> DataFrame:
    intervals_df = timing_df.filter("days_since_prior IS NOT NULL")
    weighted_mean = F.sum(F.col("count") * F.col("days_since_prior")) / F.sum("count")
    return aggregate_with_median(
        intervals_df.groupBy("department", "days_since_prior").agg(
            F.sum("items").alias("count")
        ),
        "department",
        "days_since_prior",
        "count",
        "median_days_between_orders",
        round_for_report(weighted_mean).alias("avg_days_between_orders"),
    )


def department_kpis(
    timing_df: DataFrame, daily_demand_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Compute volume share, reorder rate and order interval per department. The interval is weighted by line count."""
    volume_df = sales_df.groupBy("department").agg(
        F.sum("items").alias("item_volume"),
        F.count("*").alias("products_sold"),
        F.sum("reordered_items").alias("reordered_items"),
    )
    # Each order has a single date, so the daily distinct order counts are additive.
    order_counts_df = daily_demand_df.groupBy("department").agg(
        F.sum("orders").alias("orders")
    )
    return combine_by_key(
        ["department"], volume_df, order_counts_df, _median_order_intervals(timing_df)
    ).select(
        "department",
        "item_volume",
        "orders",
        "products_sold",
        "reordered_items",
        "median_days_between_orders",
        round_for_report(
            percent("item_volume", sales_df.agg(F.sum("items")).scalar())
        ).alias("volume_share_pct"),
        round_for_report(percent("reordered_items", "item_volume")).alias(
            "reorder_rate_pct"
        ),
        "avg_days_between_orders",
    )


def overview_kpis(orders_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return one row of headline KPIs. Basket size is averaged over all orders, so orders without lines lower it."""
    order_totals_df = orders_df.agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("user_id").alias("total_customers"),
    )
    line_totals_df = sales_df.agg(
        total("items").alias("total_order_lines"),
        round_for_report(percent(F.sum("reordered_items"), F.sum("items"))).alias(
            "reorder_rate_pct"
        ),
        F.count_distinct("department").alias("departments"),
        F.count("*").alias("products_sold"),
        F.min("first_day").alias("first_est_date"),
        F.max("last_day").alias("last_est_date"),
    )
    basket_size = round_for_report(F.try_divide("total_order_lines", "total_orders"))
    return combine_single_rows(order_totals_df, line_totals_df).withColumn(
        "avg_basket_size", basket_size
    )


def peak_order_hours(orders_df: DataFrame) -> DataFrame:
    """Return the order count and share of the total for each hour of day, including orders without lines."""
    hourly_df = orders_df.groupBy("order_hour").agg(F.count("*").alias("total_orders"))
    return hourly_df.withColumn(
        "pct_of_total",
        round_for_report(
            percent("total_orders", hourly_df.agg(F.sum("total_orders")).scalar())
        ),
    )


def basket_size_by_dow(lines_df: DataFrame) -> DataFrame:
    """Compute average items per order for each recorded weekday, excluding orders without lines."""
    weekday_df = lines_df.groupBy("order_dow").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("total_items"),
    )
    return weekday_df.select(
        "order_dow",
        day_name("order_dow").alias("day_name"),
        "total_orders",
        "total_items",
        round_for_report(F.try_divide("total_items", "total_orders")).alias(
            "avg_basket_size"
        ),
    )


def department_demand_by_hour(timing_df: DataFrame) -> DataFrame:
    """Count order lines per department and hour of day."""
    by_hour = timing_df.groupBy(
        F.col("department").alias("department_name"), "order_hour"
    )
    return by_hour.agg(F.sum("items").alias("hourly_orders"))


def department_demand_by_dow(timing_df: DataFrame) -> DataFrame:
    """Count order lines per department and recorded weekday, in long format for charting."""
    weekday_df = timing_df.groupBy("department", "order_dow").agg(
        F.sum("items").alias("items")
    )
    return weekday_df.withColumn("day_name", day_name("order_dow"))


def top_products_by_department(
    sales_df: DataFrame, max_rank: int = TOP_PRODUCT_RANKS
) -> DataFrame:
    """Return each department's best-selling products, aggregated by product name. Ties share a rank.

    Spark limits each partition to the top ranks before the shuffle, so no task sorts a whole department.
    """
    by_name = sales_df.groupBy(
        F.col("department").alias("department_name"), "product_name"
    )
    counts_df = by_name.agg(F.sum("items").alias("order_count"))
    rank_window = Window.partitionBy("department_name").orderBy(F.desc("order_count"))
    return counts_df.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= max_rank
    )
