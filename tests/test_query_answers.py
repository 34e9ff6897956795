"""Check that each query with a SQL equivalent returns the same rows as its reference SQL in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketflow.queries import (
    cleaning,
    cleaning_sql,
    forecasts,
    forecasts_sql,
    lakehouse,
    lakehouse_sql,
    monitoring,
    monitoring_sql,
    warehouse,
    warehouse_sql,
)
from tests.support.answers import to_sorted_pandas, assert_same_rows, duckdb_answer
from tests.support.odd_tables import write_edge_case_tables

REFERENCE_SQL_MODULES = {
    cleaning: cleaning_sql,
    lakehouse: lakehouse_sql,
    warehouse: warehouse_sql,
    forecasts: forecasts_sql,
    monitoring: monitoring_sql,
}
EXACT_QUERIES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in REFERENCE_SQL_MODULES.items()
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and hasattr(sql_module, name.upper())
]
SORT_COLUMNS = {
    warehouse.reorder_rate_by_department: ["reorder_rate_pct"],
    warehouse.department_volume_share: ["item_volume"],
    warehouse.reorder_interval_by_department: ["avg_days_between_orders"],
    warehouse.basket_size_by_dow: ["order_dow"],
    warehouse.department_demand_by_hour: ["department_name", "order_hour"],
    warehouse.dow_demand_by_department: ["total_demand"],
    warehouse.peak_order_hours: ["order_hour"],
    warehouse.top_products_by_department: ["department_name", "rank"],
    monitoring.latest_status_per_department: ["deviation_pct"],
    monitoring.severity_breakdown: ["department_days"],
    monitoring.forecast_chart_series: ["department", "ds"],
    monitoring.forecast_departments: ["department"],
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, small_data, tmp_path_factory):
    return (
        small_data
        if request.param == "sample"
        else write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"), seed=1)
    )


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Return a future for each query selected in this test run. Running concurrently is much faster on small tables."""
    test_cases = (
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    )
    queries = dict.fromkeys(item.callspec.params["query"] for item in test_cases)

    def run_query(query):
        return query(spark, tables).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


@pytest.mark.parametrize(("query", "sql"), EXACT_QUERIES)
def test_query_matches_its_sql(tables, results, query, sql):
    result = results[query].result()
    expected = duckdb_answer(tables, sql)

    assert_same_rows(result, expected)
    if query in SORT_COLUMNS:
        assert (
            result.select(SORT_COLUMNS[query]).to_pylist()
            == expected.select(SORT_COLUMNS[query]).to_pylist()
        )


def test_alert_metrics_match_sql_and_appear_in_message(spark, small_data):
    alerts = monitoring.anomaly_monitor(spark, small_data).toArrow()

    assert_same_rows(
        alerts.drop_columns("message"),
        duckdb_answer(small_data, monitoring_sql.ALERT_FIGURES),
    )
    assert len(alerts) > 0
    for alert in alerts.to_pylist():
        assert all(
            part in alert["message"]
            for part in (alert["department"], "HIGH", f"{alert['deviation_pct']:.1f}")
        )


def test_incident_reports_match_sql_and_have_four_sections(spark, small_data):
    reports = monitoring.incident_reports(spark, small_data).toArrow()

    assert_same_rows(
        reports.drop_columns("report"),
        duckdb_answer(small_data, monitoring_sql.INCIDENT_FIGURES),
    )
    for row in reports.to_pylist():
        sections = dict(
            section.split("\n", 1) for section in row["report"].split("\n\n")
        )
        assert list(sections) == [
            "HEADLINE",
            "FINDINGS",
            "DATA EVIDENCE",
            "RECOMMENDATION",
        ]
        assert row["department"] in sections["HEADLINE"]
        assert f"{row['deviation_pct']:.1f}% {row['direction']}" in sections["FINDINGS"]
        assert (
            f"{row['high_days']} of {row['days_scanned']}" in sections["DATA EVIDENCE"]
        )


def test_every_high_severity_store_department_has_a_cause(spark, medium_data):
    causes = monitoring.store_deviation_causes(spark, medium_data).toArrow()

    expected = duckdb_answer(medium_data, monitoring_sql.STORE_DEVIATION_FIGURES)
    assert_same_rows(causes.select(expected.column_names), expected)
    assert (
        len(causes) > 0
        and causes["cause"].null_count == causes["report"].null_count == 0
    )


def test_saved_query_runner_reports_full_row_counts(spark, small_data):
    summaries = warehouse.saved_query_runner(spark, small_data).collect()

    expected = {
        name: len(duckdb_answer(small_data, sql))
        for name, sql in warehouse_sql.ANALYSES.items()
    }
    assert {row.query_name: row.row_count for row in summaries} == expected
    for row in summaries:
        assert (
            row.preview_rows
            == min(10, row.row_count)
            == len(row.preview.splitlines()) - 1
        )


def test_approx_top_products_match_exact_results(spark, medium_data):
    result = warehouse.top_products_approx(spark, medium_data)

    assert_same_rows(
        result, duckdb_answer(medium_data, warehouse_sql.DOMINANT_PRODUCTS)
    )


def test_approx_department_kpis_are_within_tolerance(spark, medium_data):
    approx = to_sorted_pandas(
        warehouse.department_kpis_approx(spark, medium_data), "department_name"
    )
    exact = to_sorted_pandas(
        duckdb_answer(medium_data, warehouse_sql.EXACT_DEPARTMENT_REACH),
        "department_name",
    )

    assert approx[["department_name", "item_volume"]].equals(
        exact[["department_name", "item_volume"]]
    )
    for column in ("orders", "customers", "products_sold"):
        assert list(approx[column]) == pytest.approx(
            list(exact[column]), rel=0.05, abs=2
        )
    assert approx.median_days_between_orders.between(
        exact.lowest_median, exact.highest_median
    ).all()


def test_approx_weekly_active_customers_are_within_tolerance(spark, medium_data):
    approx = to_sorted_pandas(
        warehouse.active_customers_approx(spark, medium_data), "ds", "department"
    )
    exact = to_sorted_pandas(
        duckdb_answer(medium_data, warehouse_sql.EXACT_ACTIVE_CUSTOMERS),
        "ds",
        "department",
    )

    assert approx[["ds", "department", "items_7d"]].equals(
        exact[["ds", "department", "items_7d"]]
    )
    assert list(approx.customers_7d) == pytest.approx(
        list(exact.customers_7d), rel=0.05, abs=2
    )
    assert approx.customers_7d.min() >= 1
