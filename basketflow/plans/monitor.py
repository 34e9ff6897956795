"""Anomaly scan and scheduled monitoring job. Alerts are written to a table; no notifications are sent."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.errors import EmptyTableError
from basketflow.functions.grading import is_high_severity
from basketflow.operators import anomalies
from basketflow.runtime import run_concurrently
from basketflow.sources.inputs import TableSource
from basketflow.sources.tables import Table, TableStore

log = logging.getLogger(__name__)

EVALUATION = Table(
    "department_forecast_evaluation",
    "Actual demand and the champion's forecast on each test day.",
)
ANOMALY_SCAN = Table(
    "anomaly_scan", "Every comparable department-day with its deviation and severity."
)
LATEST_STATUS = Table(
    "latest_status", "Each department's most recent deviation and severity."
)
ALERTS = Table("alerts", "One message for each department whose latest day is HIGH.")
HIGH_DEPARTMENTS = Table(
    "high_departments", "Every department whose latest day is HIGH, with its deviation."
)
SNAPSHOT_META = "snapshot_meta"


def report_high_departments(store: TableStore, status_df: DataFrame) -> None:
    """Write the HIGH-severity rows of ``status_df`` (one row per department) and log the count and table name."""
    high_df = store.replace(HIGH_DEPARTMENTS, status_df.filter(is_high_severity()))
    log.info(
        "%d departments are at HIGH on their latest day; see the table %s",
        high_df.count(),
        HIGH_DEPARTMENTS.name,
    )


def run_scan(store: TableStore, evaluation_df: DataFrame) -> DataFrame:
    """Overwrite the anomaly scan and status tables, log row counts by severity, and return the scan results."""

    def write_scan() -> DataFrame:
        stored_df = store.replace(ANOMALY_SCAN, anomalies.scan_anomalies(evaluation_df))
        log.info(
            "Department-days per severity: %s",
            dict(anomalies.count_by_severity(stored_df).collect()),
        )
        return stored_df

    def write_status() -> None:
        report_high_departments(
            store, store.replace(LATEST_STATUS, anomalies.latest_status(evaluation_df))
        )

    scan_df, _ = run_concurrently(store.spark, [write_scan, write_status])
    return scan_df


def get_snapshot_build_time(source: TableSource) -> datetime | None:
    """Return the snapshot's build timestamp, or None if the source is not a snapshot."""
    return (
        source.read(SNAPSHOT_META).agg(F.max("built_at")).first()[0]
        if source.exists(SNAPSHOT_META)
        else None
    )


def run_preflight_check(
    source: TableSource, table_name: str = EVALUATION.name
) -> DataFrame:
    """Return one row with the input's row count, department count, latest date and whether it is non-empty.

    The check is read-only. If the table is missing, the error lists the available tables.
    """
    evaluation_df = source.read(table_name)
    if built_at := get_snapshot_build_time(source):
        log.info("The input is a snapshot built at %s", built_at)
    return evaluation_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("department").alias("departments"),
        F.max("ds").alias("latest_day"),
        (F.count("*") > 0).alias("ready"),
    )


def run_monitor(
    source: TableSource,
    store: TableStore,
    table_name: str = EVALUATION.name,
    reporter: anomalies.Reporter | None = None,
) -> DataFrame:
    """Validate the input, rerun the anomaly scan, then overwrite and return the alerts table.

    ``reporter`` generates custom report text for each department in place of the default. If it fails for a
    department, that department falls back to a plain alert and the other reports are unaffected.
    """
    stats = run_preflight_check(source, table_name).first()
    if not stats.ready:
        raise EmptyTableError(table_name)
    log.info(
        "%s has %d rows of %d departments up to %s",
        table_name,
        stats.row_count,
        stats.departments,
        stats.latest_day,
    )
    reports_df = anomalies.build_incident_reports(
        run_scan(store, source.read(table_name))
    )
    if reporter:
        reports_df = anomalies.rewrite_reports(reports_df, reporter)
    return store.replace(
        ALERTS, anomalies.build_alerts(store.read(LATEST_STATUS.name), reports_df)
    )
