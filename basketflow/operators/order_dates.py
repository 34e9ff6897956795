"""Estimate calendar dates for undated orders.

The export only records the days since a customer's previous order. Each customer is therefore assigned a start
date from a hash of their id, and the cumulative sum of their order intervals is added to it. The intervals are
observed; the start date is synthetic.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import percent
from basketflow.functions.weekdays import date_to_dow
from basketflow.functions.windows import unbounded_frame, cumulative_frame
from basketflow.operators.skew import SLICE, has_hot_key, split_into_range_slices

# The earliest start date, the number of days over which customer start dates are spread, and the hash seed.
CALENDAR_START = date(2024, 1, 1)
START_WINDOW_DAYS = 90
START_SEED = 42

_ORDER_SORT_COLUMNS = ("order_number", "order_id")
# The precision is low enough that Spark can add sums of this type without reducing the scale.
_DAYS_DECIMAL_TYPE = "decimal(27, 18)"


def with_estimated_dates(
    orders_df: DataFrame, split_customers: bool | None = None
) -> DataFrame:
    """Add two estimated dates to each order, dropping orders with a null ``user_id`` or ``order_number``.

    ``approx_date`` is the customer's start date plus the days elapsed. ``est_order_date`` is 0 to 6 days later, so
    that the customer's first order falls on its recorded weekday. ``split_customers`` spreads long order
    histories over several tasks; by default it is enabled if ``user_id`` has a hot key.
    """
    valid_df = orders_df.filter("user_id IS NOT NULL AND order_number IS NOT NULL")
    if split_customers is None:
        split_customers = has_hot_key(valid_df, "user_id")
    elapsed_df = (
        _with_elapsed_days_by_slice(valid_df)
        if split_customers
        else _with_elapsed_days(valid_df, "user_id")
    )

    customer_hash = F.xxhash64(F.col("user_id").cast("bigint"), F.lit(START_SEED))
    start_date = F.date_add(
        F.lit(CALENDAR_START), F.pmod(customer_hash, START_WINDOW_DAYS).cast("int")
    )
    approx_date = F.date_add(start_date, F.floor("_elapsed").try_cast("int"))
    weekday_offset = F.zeroifnull(
        F.pmod(F.col("_first.order_dow") - date_to_dow(start_date), 7)
    )
    date_columns = {
        "approx_date": approx_date,
        "est_order_date": F.date_add(approx_date, weekday_offset),
    }
    return elapsed_df.withColumns(date_columns).drop("_elapsed", "_first")


def _sum_elapsed_days() -> Column:
    """Sum order intervals as decimals, so the result does not depend on partitioning."""
    return F.sum(F.zeroifnull("days_since_prior").try_cast(_DAYS_DECIMAL_TYPE))


def _first_order_agg() -> Column:
    """Aggregate to the id and weekday of the lowest-id order with ``order_number`` 1 and a valid weekday."""
    is_valid_first_order = (F.col("order_number") == 1) & F.col("order_dow").between(
        0, 6
    )
    return F.min(F.when(is_valid_first_order, F.struct("order_id", "order_dow")))


def _with_elapsed_days(orders_df: DataFrame, *partition_keys: str) -> DataFrame:
    """Add ``_elapsed`` (cumulative days) and ``_first`` (the first order), both computed per ``partition_keys``."""
    order_window = Window.partitionBy(*partition_keys).orderBy(*_ORDER_SORT_COLUMNS)
    return orders_df.withColumns(
        {
            "_elapsed": _sum_elapsed_days().over(cumulative_frame(order_window)),
            "_first": _first_order_agg().over(unbounded_frame(order_window)),
        }
    )


def _with_elapsed_days_by_slice(orders_df: DataFrame) -> DataFrame:
    """Compute elapsed days within evenly sized range slices, then correct for customers that span several slices."""
    sliced_df = split_into_range_slices(orders_df, "user_id", *_ORDER_SORT_COLUMNS)
    subtotals_df = sliced_df.groupBy("user_id", SLICE).agg(
        _sum_elapsed_days().alias("time"), _first_order_agg().alias("first_order")
    )
    slice_window = Window.partitionBy("user_id").orderBy(SLICE)
    offsets_df = subtotals_df.select(
        "user_id",
        SLICE,
        F.sum("time")
        .over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_time_before"),
        F.min("first_order").over(unbounded_frame(slice_window)).alias("_first_of_all"),
        F.count("*").over(unbounded_frame(slice_window)).alias("_slices"),
    ).filter("_slices > 1")
    # Only a slice's first and last customers can span slices, so the broadcast has at most two rows per slice.
    elapsed_df = _with_elapsed_days(sliced_df, "user_id", SLICE).join(
        F.broadcast(offsets_df), ["user_id", SLICE], "left"
    )
    return elapsed_df.select(
        *orders_df.columns,
        (
            F.zeroifnull("_time_before").try_cast(_DAYS_DECIMAL_TYPE)
            + F.col("_elapsed")
        ).alias("_elapsed"),
        F.coalesce("_first_of_all", "_first").alias("_first"),
    )


def weekday_agreement(dated_orders_df: DataFrame) -> DataFrame:
    """Compute, per order number, how often each of the two estimated dates matches the recorded weekday.

    The match rate falls for later orders, because intervals are capped at 30 days and the error carries forward.
    """

    def match_pct(date_column: str) -> Column:
        return percent(
            F.count_if(date_to_dow(date_column) == F.col("order_dow")), F.count("*")
        )

    return dated_orders_df.groupBy("order_number").agg(
        F.count("*").alias("orders"),
        match_pct("est_order_date").alias("aligned_match_pct"),
        match_pct("approx_date").alias("plain_match_pct"),
    )
