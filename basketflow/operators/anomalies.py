"""Anomaly detection by comparing actual and forecast demand.

An evaluation DataFrame has the columns ``department, ds, actual, forecast, model``. It may contain duplicates, but
all rows for the same department and day must be identical.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions import grading, measures
from basketflow.functions.text import format_business_report, render_template

EVALUATION_COLUMNS = ["department", "ds", "actual", "forecast", "model"]
TOTAL_LABEL = "ALL"

Reporter = Callable[[dict[str, Any]], str | None]


def with_deviation_and_severity(df: DataFrame) -> DataFrame:
    """Add ``deviation_pct`` and ``severity`` to rows with ``actual`` and ``forecast``."""
    return df.withColumn("deviation_pct", grading.deviation_pct()).withColumn(
        "severity", grading.severity()
    )


def _has_actual_and_forecast() -> Column:
    return F.isnotnull("actual") & F.isnotnull("forecast")


def filter_comparable(evaluation: DataFrame) -> DataFrame:
    """Return the rows that have both an actual and a forecast."""
    return evaluation.select(*EVALUATION_COLUMNS).filter(_has_actual_and_forecast())


def scan_anomalies(evaluation: DataFrame) -> DataFrame:
    """Deduplicate the comparable department-days and add their deviation and severity."""
    return with_deviation_and_severity(filter_comparable(evaluation).distinct())


def with_is_latest(scan_results: DataFrame) -> DataFrame:
    """Add an ``is_latest`` flag that marks each department's most recent day."""
    return scan_results.withColumn(
        "is_latest", F.col("ds") == F.max("ds").over(Window.partitionBy("department"))
    )


def latest_day(*columns: str) -> Column:
    """Return an aggregate that selects ``ds`` and ``columns`` from the most recent row as the struct ``latest``."""
    return F.max(F.struct("ds", *columns)).alias("latest")


def latest_status(evaluation: DataFrame) -> DataFrame:
    """Return each department's deviation and severity on its latest comparable day. Also accepts scan results."""
    latest = (
        filter_comparable(evaluation)
        .groupBy("department")
        .agg(latest_day("actual", "forecast", "model"))
    )
    return with_deviation_and_severity(latest.select("department", "latest.*"))


def count_by_severity(scan_results: DataFrame) -> DataFrame:
    """Count the department-days for each severity present in the data."""
    return scan_results.groupBy("severity").agg(F.count("*").alias("department_days"))


def aggregate_by_department_and_total(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per model and department, and per model over all rows.

    ``is_total`` distinguishes the total rows from a department whose name happens to equal ``TOTAL_LABEL``.
    """
    grouped = df.groupingSets(
        [["department", "model"], ["model"]], "department", "model"
    )
    aggregated = grouped.agg(
        (F.grouping("department") == 1).alias("is_total"), *aggregates
    )
    return aggregated.withColumn(
        "department",
        F.when(F.col("is_total"), TOTAL_LABEL).otherwise(F.col("department")),
    )


def compute_error_metrics(evaluation: DataFrame) -> DataFrame:
    """Compute error metrics for the reported forecasts, with MAPE under both conventions for zero-demand days."""
    return aggregate_by_department_and_total(
        filter_comparable(evaluation).distinct(),
        F.count("*").alias("scored_rows"),
        *measures.error_aggregates("forecast"),
        measures.mape_all_days("forecast").alias("mape_all_days"),
    )


def _filter_department(evaluation: DataFrame, department: str | None) -> DataFrame:
    return (
        evaluation
        if department is None
        else evaluation.filter(F.col("department") == department)
    )


def list_departments(evaluation: DataFrame) -> DataFrame:
    """Return the distinct department names in the evaluation, sorted."""
    return evaluation.select("department").distinct().orderBy("department")


def build_chart_series(
    evaluation: DataFrame, department: str | None = None
) -> DataFrame:
    """Unpivot actual and forecast to long format, for one or all departments. Nulls are kept as gaps in the chart."""
    daily_values = (
        _filter_department(evaluation, department)
        .select("department", "ds", "actual", "forecast")
        .distinct()
    )
    points = daily_values.unpivot(
        ["department", "ds"], ["actual", "forecast"], "series", "units"
    )
    return points.orderBy("department", "ds", "series")


def build_status_lines(
    evaluation: DataFrame, department: str | None = None
) -> DataFrame:
    """Format each department's latest status as a sentence, or null if it has no comparable day."""
    latest_comparable = F.max(
        F.when(_has_actual_and_forecast(), F.struct("ds", "actual", "forecast"))
    )
    latest = (
        _filter_department(evaluation, department)
        .groupBy("department")
        .agg(latest_comparable.alias("latest"))
    )
    status_line = render_template(
        "{department} on {ds}: actual={actual:0}, forecast={forecast:0}, "
        "deviation={deviation_pct:0.0}%, severity={severity}."
    )
    return with_deviation_and_severity(latest.select("department", "latest.*")).select(
        "department", "ds", status_line.alias("status_line")
    )


def describe_department(evaluation: DataFrame, department: str) -> str:
    """Return the status line for a department, matched by exact name, or a message explaining why there is none."""
    row = build_status_lines(evaluation, department).first()
    if row is None:
        return f"Department {department!r} was not found in the forecast evaluation."
    return (
        row.status_line
        or f"Department {department!r} has no day with both an actual and a forecast."
    )


def _recommendation_text() -> Column:
    is_high_on_most_days = (F.col("high_days") > 1) & (
        2 * F.col("high_days") > F.col("days_scanned")
    )
    return (
        F.when(is_high_on_most_days, "Refit the forecast: it misses on most days.")
        .when(
            F.col("actual") > F.col("forecast"),
            "Check stock cover, and raise the next order if the demand holds.",
        )
        .otherwise(
            "Look for stock-outs or missing sales data before cutting the next order."
        )
    )


def build_incident_reports(scan_results: DataFrame) -> DataFrame:
    """Build a report for each department whose latest severity is HIGH, using all its scanned days as evidence."""
    department_stats = scan_results.groupBy("department").agg(
        latest_day("actual", "forecast", "model", "deviation_pct", "severity"),
        F.count("*").alias("days_scanned"),
        F.count_if(grading.is_high_severity()).alias("high_days"),
        F.avg("deviation_pct").alias("mean_deviation_pct"),
    )
    report = format_business_report(
        headline="Demand in {department} is at HIGH severity.",
        findings=(
            "On {ds}, demand was {deviation_pct:0.0}% {direction} the {model} forecast: "
            "{actual:0} items against {forecast:0}."
        ),
        evidence=(
            "{high_days} of {days_scanned} scanned days were HIGH; the mean deviation is {mean_deviation_pct:0.0}%."
        ),
        recommendation="{advice}",
    )
    incidents = department_stats.select("*", "latest.*").filter(
        grading.is_high_severity()
    )
    return incidents.withColumns(
        {"direction": grading.direction(), "advice": _recommendation_text()}
    ).select(
        "department",
        "ds",
        "deviation_pct",
        "direction",
        "days_scanned",
        "high_days",
        "mean_deviation_pct",
        report.alias("report"),
    )


def rewrite_reports(incidents: DataFrame, reporter: Reporter) -> DataFrame:
    """Apply ``reporter`` to each row of :func:`build_incident_reports` and return ``department, report``.

    If ``reporter`` fails for a row, the exception is logged and its report is null.
    """

    def try_rewrite(incident: dict[str, Any]) -> pa.Scalar | None:
        try:
            return pa.scalar(reporter(incident), pa.string())
        except Exception:
            logging.getLogger(__name__).exception(
                "The report for %s failed", incident["department"]
            )
            return None

    def rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = pa.array(list(map(try_rewrite, batch.to_pylist())), pa.string())
            yield pa.record_batch(
                {"department": batch["department"], "report": reports}
            )

    return incidents.mapInArrow(rewrite_batches, "department string, report string")


def build_alerts(status: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """Build one alert per department whose latest ``status`` is HIGH.

    The message is a one-line summary, followed by the department's ``report`` if there is one.
    """
    high_severity = status.filter(grading.is_high_severity())
    message = render_template(
        "Demand alert: {department} is at HIGH severity on {ds}, {deviation_pct:0.0}% off its forecast."
    )
    if reports is not None:
        high_severity = high_severity.join(
            reports.select("department", "report"), "department", "left"
        )
        message = F.concat_ws("\n\n", message, "report")
    return high_severity.select(
        "department",
        "ds",
        "actual",
        "forecast",
        "deviation_pct",
        message.alias("message"),
    )
