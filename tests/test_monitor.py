"""Tests for the anomaly scan, alert monitor and lookups on a forecast evaluation table."""

from collections import Counter

import pytest

from basketflow import cli
from basketflow.operators import anomalies
from basketflow.plans import monitor
from basketflow.sources.tables import TableStore
from tests.support import shop
from tests.support.answers import collect_row_counts
from tests.support.shop import day

ROWS = [
    ("tea", 0, 100, 100),
    ("tea", 1, 150, 100),
    ("tea", 1, 150, 100),
    ("tea", 2, None, 100),
    ("Tea", 0, 0, 100),
    ("Tea", 1, 125, 100),
    ("ALL", 0, 2.5, 0),
    ("silent", 2, 5, None),
]


@pytest.fixture(scope="module")
def source(spark):
    store = TableStore.scratch(spark)
    store.replace(monitor.EVALUATION, shop.evaluation(spark, ROWS))
    return store


def collect_alert_messages(source, reporter):
    alerts_df = monitor.run_monitor(
        source, TableStore.scratch(source.spark), reporter=reporter
    )
    return dict(alerts_df.select("department", "message").collect())


def test_monitor_alerts_once_per_department_on_latest_day_with_actual_and_forecast(
    spark, source
):
    alerts_df = monitor.run_monitor(source, TableStore.scratch(spark))

    assert collect_row_counts(alerts_df.drop("message")) == Counter(
        [("tea", day(1), 150, 100, 50), ("ALL", day(0), 2.5, 0, 100)]
    )


def test_reporter_failure_uses_fallback_message_without_affecting_other_alerts(source):
    def failing_reporter(incident):
        if incident["department"] == "tea":
            raise ConnectionError("no report today")
        return incident["report"]

    messages = collect_alert_messages(source, failing_reporter)

    assert (
        messages["tea"]
        == "Demand alert: tea is at HIGH severity on 2024-01-02, 50.0% off its forecast."
    )
    assert "RECOMMENDATION" in messages["ALL"]


def test_scan_reports_all_high_severity_departments(spark, caplog):
    store = TableStore.scratch(spark)
    departments = {f"d{i}" for i in range(25)}

    with caplog.at_level("INFO", "basketflow"):
        monitor.run_scan(
            store,
            shop.evaluation(
                spark, [("calm", 0, 9, 9), *((name, 0, 20, 10) for name in departments)]
            ),
        )

    assert {
        row.department for row in store.read(monitor.HIGH_DEPARTMENTS.name).collect()
    } == departments
    assert "25 departments are at HIGH" in caplog.text


def test_monitor_fails_without_writing_on_missing_or_empty_input(
    spark, tmp_path, capsys
):
    args = [
        "monitor",
        "--input",
        str(tmp_path / "in"),
        "--store",
        str(tmp_path / "out"),
    ]

    assert cli.main(args, spark) == 1
    assert "There is no table department_forecast_evaluation" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []

    TableStore(spark, str(tmp_path / "in")).replace(
        monitor.EVALUATION, shop.evaluation(spark, [])
    )
    assert cli.main(args, spark) == 1
    assert "is empty" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("department", "answer"),
    [
        (
            "Tea",
            "Tea on 2024-01-02: actual=125, forecast=100, deviation=25.0%, severity=MEDIUM.",
        ),
        (
            "ALL",
            "ALL on 2024-01-01: actual=2, forecast=0, deviation=100.0%, severity=HIGH.",
        ),
        ("silent", "has no day with both"),
        ("TEA", "was not found"),
    ],
)
def test_status_looks_up_department_by_exact_name(
    spark, source, capsys, department, answer
):
    assert cli.main(["status", department, "--input", source.location.path], spark) == 0

    assert answer in capsys.readouterr().out


def test_chart_series_preserves_nulls(spark):
    chart_df = anomalies.build_chart_series(shop.evaluation(spark, ROWS), "silent")

    assert collect_row_counts(chart_df) == Counter(
        [("silent", day(2), "actual", 5), ("silent", day(2), "forecast", None)]
    )


def test_department_named_all_is_distinct_from_total_row(spark):
    metrics_df = anomalies.compute_error_metrics(shop.evaluation(spark, ROWS)).filter(
        "department = 'ALL'"
    )

    assert dict(metrics_df.select("is_total", "scored_rows").collect()) == {
        False: 1,
        True: 5,
    }
