"""Deviations, alerts and reports for the external forecasts in ``forecast_feed`` and ``store_forecasts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.grading import is_high_severity
from basketflow.operators import anomalies, demand, root_cause
from basketflow.plans import monitor
from basketflow.runtime import materialize, staged
from basketflow.sources.inputs import FORECAST_FEED, ParquetFolder
from basketflow.sources.tables import TableStore


def _read_forecast_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(FORECAST_FEED)


def monitor_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the forecast feed exists and is non-empty, and report its latest date."""
    return monitor.run_preflight_check(ParquetFolder(spark, data_dir), FORECAST_FEED)


def anomaly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly scan and return the deviation and severity for each department and day."""
    return monitor.run_scan(
        TableStore.scratch(spark), _read_forecast_feed(spark, data_dir)
    )


def anomaly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor and return one alert per department whose latest day has HIGH severity."""
    return monitor.run_monitor(
        ParquetFolder(spark, data_dir), TableStore.scratch(spark), FORECAST_FEED
    )


def latest_status_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's latest deviation, largest first."""
    return anomalies.latest_status(_read_forecast_feed(spark, data_dir)).orderBy(
        F.desc("deviation_pct"), "department"
    )


def severity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count department-days by severity, most frequent first."""
    counts_df = anomalies.count_by_severity(
        anomalies.scan_anomalies(_read_forecast_feed(spark, data_dir))
    )
    return counts_df.orderBy(F.desc("department_days"), "severity")


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's forecast error metrics per department and model, plus overall metrics per model."""
    return anomalies.compute_error_metrics(_read_forecast_feed(spark, data_dir))


def forecast_delta_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line text summary of each department's latest forecast deviation."""
    return anomalies.build_status_lines(_read_forecast_feed(spark, data_dir))


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's actuals and forecasts in long format for charting."""
    return anomalies.build_chart_series(_read_forecast_feed(spark, data_dir))


def forecast_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted names of departments with forecasts, for use in a chart selector."""
    return anomalies.list_departments(_read_forecast_feed(spark, data_dir))


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a four-section incident report with evidence for each department currently at HIGH severity."""
    return anomalies.build_incident_reports(
        anomalies.scan_anomalies(_read_forecast_feed(spark, data_dir))
    )


def store_deviation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a likely cause, evidence and report per store department at HIGH severity on its latest forecast day."""
    read_table = ParquetFolder(spark, data_dir).read
    products_df = read_table("store_products")
    recorded_lines_df = demand.recorded_lines(
        read_table("store_order_items"), read_table("store_orders"), products_df
    )
    # The forecast evaluation and root cause analysis both read the lines, and staging is cheaper than rejoining.
    with staged(recorded_lines_df.select(root_cause.LINE_COLUMNS)) as lines_df:
        evaluation_df = demand.join_actuals_to_forecasts(
            lines_df, read_table("store_forecasts")
        ).withColumn("model", F.lit("reported"))
        high_severity_df = materialize(
            anomalies.latest_status(evaluation_df).filter(is_high_severity())
        )
        return materialize(
            root_cause.analyze_root_causes(high_severity_df, lines_df, products_df)
        )
