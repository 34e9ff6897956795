"""Root cause analysis of anomalous department-days, based on their order lines.

The input lines come from :func:`basketflow.operators.demand.department_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import grading
from basketflow.functions.measures import percent, total
from basketflow.functions.text import (
    format_business_report,
    render_template,
    lookup_text,
)
from basketflow.operators.anomalies import with_deviation_and_severity
from basketflow.operators.duplicates import deduplicate
from basketflow.runtime import materialize, staged

# The baseline (the ``usual_*`` columns) is the mean of the same weekday over this many preceding weeks.
COMPARISON_WEEKS = 4
# A single product is the cause if it accounts for at least this share of the change from the baseline.
SINGLE_PRODUCT_SHARE = 0.5

# Report text: conclusions by cause, and actions by cause and whether demand was above or below the forecast.
CONCLUSIONS = {
    "forecast": "Demand is not unusual in that direction for the weekday, so the forecast itself is off.",
    "product": "Most of the change comes from one product.",
    "orders": "The change comes mainly from the number of orders.",
    "basket_size": "The change comes mainly from the items per order.",
}
RECOMMENDED_ACTIONS = {
    (
        "forecast",
        "above",
    ): "Refit the model, which runs too low, before changing any orders.",
    (
        "forecast",
        "below",
    ): "Refit the model, which runs too high, before changing any orders.",
    ("product", "above"): "Look for a promotion on that product and secure its supply.",
    (
        "product",
        "below",
    ): "Check whether that product is out of stock or no longer listed.",
    ("orders", "above"): "Add stock and picking capacity across the department.",
    (
        "orders",
        "below",
    ): "Check the department's visibility in the shop and the free delivery slots.",
    ("basket_size", "above"): "Raise the shelf quantities: customers are stocking up.",
    (
        "basket_size",
        "below",
    ): "Check the department's range for gaps and price changes.",
}

_DEPARTMENT_DAY_KEYS = ["department", "ds"]
LINE_COLUMNS = [
    *_DEPARTMENT_DAY_KEYS,
    "order_id",
    "order_hour",
    "product_id",
    "is_reordered",
]


def build_daily_profiles(lines_df: DataFrame) -> DataFrame:
    """Compute items, orders, reorder rate and peak hour (most lines, earliest on ties) per department and day."""
    hourly_df = lines_df.groupBy(*_DEPARTMENT_DAY_KEYS, "order_hour").agg(
        F.count("*").alias("items"),
        F.count_distinct("order_id").alias("orders"),
        total("is_reordered").alias("reorders"),
    )
    peak_hour_sort_key = F.when(
        F.isnotnull("order_hour"), F.struct(-F.col("items"), "order_hour")
    )
    # Each order has a single hour, so the hourly distinct order counts are additive.
    return hourly_df.groupBy(*_DEPARTMENT_DAY_KEYS).agg(
        F.sum("items").alias("items"),
        F.sum("orders").alias("orders"),
        percent(F.sum("reorders"), F.sum("items")).alias("reorder_rate_pct"),
        F.min_by("order_hour", peak_hour_sort_key).alias("peak_hour"),
    )


def _find_high_weekly_deviations(lines_df: DataFrame) -> DataFrame:
    daily_df = lines_df.groupBy(*_DEPARTMENT_DAY_KEYS).agg(F.count("*").alias("actual"))
    week_ago_window = (
        Window.partitionBy("department").orderBy(F.unix_date("ds")).rangeBetween(-7, -7)
    )
    deviations_df = with_deviation_and_severity(
        daily_df.withColumn(
            "forecast", F.zeroifnull(F.max("actual").over(week_ago_window))
        )
    )
    return (
        deviations_df.filter(grading.is_high_severity())
        .drop("severity")
        .withColumnRenamed("forecast", "baseline")
    )


def high_deviation_evidence(lines_df: DataFrame) -> DataFrame:
    """Return the profile and top product of each department-day with a HIGH week-over-week deviation.

    ``baseline`` is the item count seven days earlier. The joins upstream of ``lines_df`` run only once. Days are
    flagged with a simple count, and only their lines are kept and shuffled by order and by product.
    """
    with staged(lines_df.select(LINE_COLUMNS)) as staged_df:
        flagged_df = materialize(_find_high_weekly_deviations(staged_df))
        flagged_lines_df = materialize(
            staged_df.join(flagged_df, _DEPARTMENT_DAY_KEYS, "left_semi")
        )
    profiles_df = build_daily_profiles(flagged_lines_df).drop("items")
    sales_df = flagged_lines_df.groupBy(*_DEPARTMENT_DAY_KEYS, "product_id").count()
    top_products_df = deduplicate(
        sales_df, _DEPARTMENT_DAY_KEYS, [F.desc("count"), "product_id"]
    ).drop("count")
    return flagged_df.join(profiles_df, _DEPARTMENT_DAY_KEYS).join(
        top_products_df.withColumnRenamed("product_id", "top_product_id"),
        _DEPARTMENT_DAY_KEYS,
    )


def _flagged_day_value(column: str) -> Column:
    return F.when(F.col("ds") == F.col("flagged_day"), F.col(column))


def _comparison_day_mean(column: str) -> Column:
    """Average a count over the comparison days, treating days without lines as 0."""
    return (
        total(F.when(F.col("ds") < F.col("flagged_day"), F.col(column)))
        / COMPARISON_WEEKS
    )


def _compare_to_baseline(lines_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return each department's flagged-day profile alongside its baseline item and order counts."""
    by_department = (
        build_daily_profiles(lines_df)
        .join(dates_df, _DEPARTMENT_DAY_KEYS)
        .groupBy("department")
    )
    return by_department.agg(
        total(_flagged_day_value("items")).alias("items"),
        _comparison_day_mean("items").alias("usual_items"),
        total(_flagged_day_value("orders")).alias("orders"),
        _comparison_day_mean("orders").alias("usual_orders"),
        F.max(_flagged_day_value("reorder_rate_pct")).alias("reorder_rate_pct"),
        F.max(_flagged_day_value("peak_hour")).alias("peak_hour"),
    )


def _find_top_contributors(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Find each department's product with the largest change from baseline in the direction of the deviation."""
    change = total(_flagged_day_value("items")) - _comparison_day_mean("items")
    by_product = lines_df.withColumn("items", F.lit(1)).groupBy(
        "department", "sign", "product_id"
    )
    order_by = [(F.col("sign") * F.col("mover_change")).desc(), "product_id"]
    contributors_df = deduplicate(
        by_product.agg(change.alias("mover_change")), ["department"], order_by
    ).drop("sign")
    # The product catalogue is not cleaned on load, so one id can have several names.
    names_df = products_df.groupBy("product_id").agg(
        F.min("product_name").alias("mover_name")
    )
    return contributors_df.join(names_df, "product_id", "left").withColumnRenamed(
        "product_id", "mover_product_id"
    )


def _classify_cause() -> Column:
    sign = F.col("sign")
    items = F.col("items")
    baseline_items = F.col("usual_items")
    change = sign * (items - baseline_items)
    # The part of the change explained by order count, holding basket size at its baseline.
    order_count_delta = F.col("orders") - F.col("usual_orders")
    order_count_effect = sign * F.coalesce(
        order_count_delta * F.try_divide(baseline_items, "usual_orders"), items
    )
    return (
        F.when(
            100 * change <= grading.MEDIUM_THRESHOLD_PCT * baseline_items, "forecast"
        )
        .when(sign * F.col("mover_change") >= SINGLE_PRODUCT_SHARE * change, "product")
        .when(2 * order_count_effect >= change, "orders")
        .otherwise("basket_size")
    )


def _with_report(findings_df: DataFrame) -> DataFrame:
    product_label = F.coalesce(
        render_template('"{mover_name}" (product {mover_product_id})'),
        render_template("product {mover_product_id}"),
    )
    text_columns = {
        "conclusion": lookup_text(CONCLUSIONS, "cause"),
        "action": lookup_text(
            {"/".join(key): text for key, text in RECOMMENDED_ACTIONS.items()},
            render_template("{cause}/{direction}"),
        ),
        "details": F.concat_ws(
            " ",
            render_template(
                "{items} items in {orders} orders, against usually {usual_items:0.0} in {usual_orders:0.0}."
            ),
            render_template("Reorders made up {reorder_rate_pct:0.0}%."),
            render_template("The busiest hour began at {peak_hour}:00."),
            F.concat(
                F.lit("The largest move was "),
                product_label,
                render_template(", by {mover_change:0.0} items."),
            ),
        ),
    }
    report = format_business_report(
        headline="Demand in {department} was {deviation_pct:0.0}% {direction} its forecast on {ds}.",
        findings="It sold {actual:0} items where {forecast:0} were expected. {conclusion}",
        evidence="{details}",
        recommendation="{action}",
    )
    return (
        findings_df.withColumns(text_columns)
        .withColumn("report", report)
        .drop(*text_columns)
    )


def analyze_root_causes(
    flagged_df: DataFrame, lines_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Classify the likely ``cause`` of each flagged department's deviation and add a report with a recommendation.

    ``flagged_df`` has one row per department, with ``ds, actual, forecast, deviation_pct``. Each flagged day is
    compared with the same weekday in the preceding weeks. The cause is ``forecast`` if demand is in line with that
    baseline; otherwise it is a single ``product``, the number of ``orders`` or the ``basket_size``.
    """
    flagged_df = flagged_df.select(
        *_DEPARTMENT_DAY_KEYS, "actual", "forecast", "deviation_pct"
    ).withColumns(
        {
            "direction": grading.direction(),
            "sign": F.signum(F.col("actual") - F.col("forecast")),
        }
    )
    offsets_df = flagged_df.withColumn(
        "days_back",
        F.explode(F.lit([7 * week for week in range(COMPARISON_WEEKS + 1)])),
    )
    dates_df = offsets_df.select(
        "department",
        "sign",
        F.col("ds").alias("flagged_day"),
        F.date_sub("ds", F.col("days_back")).alias("ds"),
    )
    # Materialize so that Spark knows the size and can join these few dates without shuffling all the lines.
    dates_df = materialize(dates_df)
    matched_lines_df = materialize(lines_df.join(dates_df, _DEPARTMENT_DAY_KEYS))
    findings_df = (
        flagged_df.join(
            _compare_to_baseline(matched_lines_df, dates_df), "department", "left"
        )
        .join(
            _find_top_contributors(matched_lines_df, products_df), "department", "left"
        )
        .fillna(0, ["items", "usual_items", "orders", "usual_orders"])
        .withColumn("cause", _classify_cause())
    )
    return _with_report(findings_df).drop("sign", "items")
