"""Seasonal naive baseline for model comparison: the forecast is the demand on the same weekday one week earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import measures
from basketflow.operators import series
from basketflow.operators.anomalies import with_deviation_and_severity

DAYS_PER_WEEK = 7


def select_actual_and_baseline(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``department, ds, actual, baseline`` and any extra columns from feature rows for forecast evaluation."""
    actual = F.col("y").cast("double")
    baseline = F.col("lag_7").cast("double")
    return features.select(
        "department",
        "ds",
        actual.alias("actual"),
        baseline.alias("baseline"),
        *extra_columns,
    )


def _build_weekly_forecasts(
    demand: DataFrame, window: series.DateRange, num_days: int, key: str, value: str
) -> DataFrame:
    """Return ``actual`` and ``forecast`` for the last ``num_days`` days, limited to days that have model features."""
    scored_days = min(num_days, len(window) - series.LOOKBACK_DAYS)
    filled_df = series.fill_missing_days(
        demand, window.last(scored_days + DAYS_PER_WEEK), key, value
    )
    weekly_lag = F.lag("y", DAYS_PER_WEEK).over(Window.partitionBy(key).orderBy("ds"))
    return (
        filled_df.withColumn("forecast", weekly_lag)
        .filter("forecast IS NOT NULL")
        .withColumnRenamed("y", "actual")
    )


def compute_holdout_deviations(
    demand: DataFrame,
    holdout_days: int = series.HOLDOUT_DAYS,
    key: str = "department",
    value: str = "items",
) -> DataFrame:
    """Compute deviation from the baseline and severity per key and holdout day, including keys with no recent sales."""
    return with_deviation_and_severity(
        _build_weekly_forecasts(
            demand, series.find_steady_window(demand, value), holdout_days, key, value
        )
    )


def backtest(history: DataFrame, block_days: int = series.HOLDOUT_DAYS) -> DataFrame:
    """Compute baseline errors per department in blocks counted back from the last steady day (block 0 = holdout)."""
    window = series.find_steady_window(history)
    forecasts = _build_weekly_forecasts(
        history, window, len(window), "department", "items"
    )
    _, last_day = window.ends()
    block = F.floor(F.datediff(last_day, "ds") / block_days).cast("int").alias("block")
    return forecasts.groupBy("department", block).agg(
        F.min("ds").alias("test_start"),
        F.max("ds").alias("test_end"),
        *measures.error_aggregates("forecast"),
    )
