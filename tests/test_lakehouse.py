"""End-to-end tests for the lakehouse pipeline, from CSV files to forecasts, run through the CLI as a scheduler would."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketflow.errors import QualityGateError
from basketflow.operators import checks
from basketflow.operators.checks import GateThresholds
from basketflow.plans.lakehouse import dashboard, gate, gold, parity, silver
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.sources.landing import ORDERS, PRIOR_LINES, TRAIN_LINES
from tests.support import shop
from tests.support.answers import collect_row_counts

EXPORT = shop.make_clean_export()
LINE_COUNT = len(EXPORT[PRIOR_LINES.table]) + len(EXPORT[TRAIN_LINES.table])
LIMITS = GateThresholds(min_orders=1, departments=3, aisles=4)
# Synthetic invalid rows; few enough to pass the quality gate.
INVALID_ROWS = {
    ORDERS.table: [(9001, 1, "prior", 41, 0, 25, "7.0")],
    PRIOR_LINES.table: [(9001, 1, 1, 0), (1, 99, 9, 0)],
}


def get_failed_checks(results_df):
    return dict(
        results_df.filter("NOT passed").select("check_name", "status").collect()
    )


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory):
    """Run the pipeline twice: fail the gate's minimum order count, then restart at the gate with a lower minimum."""
    lakehouse = shop.lakehouse(spark, tmp_path_factory.mktemp("two_runs"))
    export = {
        table: rows + INVALID_ROWS.get(table, []) for table, rows in EXPORT.items()
    }
    landing_dir = shop.write_landing_files(export, tmp_path_factory.mktemp("landing"))
    outcomes = []
    for options in (
        ["--run-id", "strict", "--landing", landing_dir],
        [
            "--run-id",
            "again",
            "--from-stage",
            "gate",
            "--min-orders",
            "1",
            "--holdout-days",
            "14",
            "--trees",
            "5",
        ],
    ):
        exit_code = shop.run_command(lakehouse, "lakehouse", *options)
        outcomes.append(
            (
                exit_code,
                list(dashboard.build_pages(lakehouse.gold)),
                lakehouse.silver.facts("order_lines"),
            )
        )
    return lakehouse, outcomes


@pytest.fixture(scope="module")
def lakehouse(two_runs):
    return two_runs[0]


def test_failed_gate_blocks_gold_and_restart_skips_silver(two_runs):
    (first_exit_code, pages_before, silver_before), (
        second_exit_code,
        pages_after,
        silver_after,
    ) = two_runs[1]

    assert (first_exit_code, pages_before) == (1, ["data_quality"])
    assert (second_exit_code, pages_after) == (
        0,
        ["overview", "shopping_patterns", "forecasts", "data_quality"],
    )
    assert silver_before == silver_after


def test_check_history_records_both_runs_and_warnings_are_non_blocking(lakehouse):
    history_df = lakehouse.gold.read(gate.CHECK_HISTORY.name)
    warnings = {"departments_count": "WARN", "aisles_count": "WARN"}

    assert collect_row_counts(history_df.select("run_id", "stage")) == {
        ("strict", "silver"): 19,
        ("again", "silver"): 19,
        ("again", "gold"): 5,
    }
    assert get_failed_checks(history_df.filter("run_id = 'strict'")) == warnings | {
        "orders_min_volume": "FAIL"
    }
    assert get_failed_checks(history_df.filter("run_id = 'again'")) == warnings


def test_every_row_is_written_to_silver_or_quarantine(lakehouse):
    order_count = len(EXPORT[ORDERS.table])

    counts = collect_row_counts(silver.reconcile_row_counts(lakehouse))

    assert {
        ("orders", order_count + 1, order_count, 1),
        ("order_lines", LINE_COUNT + 2, LINE_COUNT, 2),
        ("aisles", 4, 4, 0),
    } < set(counts)
    assert collect_row_counts(
        lakehouse.silver.read("quarantine").select("reason", "run_id")
    ) == Counter(
        (reason, "strict")
        for reason in ("invalid_order_hour", "orphan:order_id", "orphan:product_id")
    )


def test_overview_kpis_are_queryable_with_sql(spark, lakehouse):
    overview = spark.sql(
        f"SELECT * FROM {lakehouse.schema_prefix}gold.overview_kpis"
    ).first()

    assert (overview.total_customers, overview.total_order_lines, overview.run_id) == (
        60,
        LINE_COUNT,
        "again",
    )


def test_gold_tables_preserve_column_names_of_replaced_analyses(lakehouse):
    assert lakehouse.gold.read(gold.DEMAND_BY_HOUR.name).columns == [
        "department_name",
        "order_hour",
        "hourly_orders",
    ]
    top_products_df = lakehouse.gold.read(gold.TOP_PRODUCTS.name)
    assert top_products_df.columns == [
        "department_name",
        "product_name",
        "order_count",
        "rank",
    ]


def test_parity_check_passes_on_intact_gold_and_detects_missing_row(lakehouse, caplog):
    assert shop.run_command(lakehouse, "parity") == 0
    parity_df = lakehouse.gold.read(parity.PARITY.name)
    assert (
        parity_df.select("analysis").distinct().count() == 8
        and parity_df.filter("NOT agrees").isEmpty()
    )

    peak_hours_df = lakehouse.gold.read(gold.PEAK_ORDER_HOURS.name)
    lakehouse.gold.replace(
        gold.PEAK_ORDER_HOURS, peak_hours_df.filter("order_hour <> 9")
    )
    mismatches_df = parity.reconcile(lakehouse).filter("NOT agrees")
    lakehouse.gold.replace(gold.PEAK_ORDER_HOURS, peak_hours_df)

    assert collect_row_counts(
        mismatches_df.select("analysis", "slot", "gold_value")
    ) == {("peak_order_hours", 9, None): 2}
    assert "Gold disagrees with peak_order_hours" in caplog.text


def test_dashboard_export_writes_rows_for_every_dataset(lakehouse, tmp_path, capsys):
    assert shop.run_command(lakehouse, "dashboard", "--target", str(tmp_path)) == 0

    export_dir = Path(capsys.readouterr().out.strip())
    for page, datasets in dashboard.build_pages(lakehouse.gold).items():
        for name, df in datasets.items():
            first_file = next(export_dir.glob(f"page={page}/dataset={name}/part-*"))
            assert (
                list(json.loads(first_file.read_text().splitlines()[0])) == df.columns
            )


def test_silver_checks_detect_corrupted_tables(lakehouse):
    lines_df = lakehouse.silver.read("order_lines")
    invalid_duplicate_df = lines_df.limit(1).withColumns(
        {"eval_set": F.lit("test"), "order_dow": F.lit(None)}
    )
    corrupted_tables = {
        "order_lines": lines_df.unionByName(invalid_duplicate_df),
        "orders": lakehouse.silver.read("orders").withColumn(
            "order_dow", (F.col("order_dow") + 1) % 7
        ),
    }

    results_df = checks.run_silver_checks(
        lakehouse.raw_tables(),
        lambda name: corrupted_tables.get(name, lakehouse.silver.read(name)),
        LIMITS,
    )

    assert get_failed_checks(results_df) == {
        "order_lines_reconciled_bronze_to_silver": "FAIL",
        "order_lines_key_unique": "FAIL",
        "order_lines_fully_enriched": "FAIL",
        "order_lines_split_matches_order": "FAIL",
        "test_orders_have_no_lines": "WARN",
        "est_date_matches_order_dow_pct": "WARN",
    }


def test_quarantine_threshold_is_configurable(lakehouse):
    thresholds = replace(LIMITS, max_quarantine_pct=0.03)

    results_df = checks.run_silver_checks(
        lakehouse.raw_tables(), lakehouse.silver.read, thresholds
    )

    assert get_failed_checks(results_df) == {"orders_quarantine_rate_pct": "FAIL"}


def test_gate_records_failures_and_raises_when_gold_is_missing_a_department(
    spark, lakehouse
):
    scratch_lakehouse = Lakehouse.scratch(spark)

    def read_gold_without_tea(name):
        return (
            lakehouse.gold.read(name)
            .withColumnRenamed("department_name", "department")
            .filter("department <> 'tea'")
        )

    results_df = checks.gold_checks(
        lakehouse.silver.read("order_lines"), read_gold_without_tea
    )

    with pytest.raises(QualityGateError) as exc_info:
        gate.record_check_results(scratch_lakehouse, "gold", results_df).enforce()

    expected = {
        "daily_demand_reconciled_to_silver",
        "volume_share_sums_to_100",
        "kpis_cover_all_departments",
    }
    assert (
        set(exc_info.value.failed)
        == set(get_failed_checks(scratch_lakehouse.gold.read(gate.CHECK_HISTORY.name)))
        == expected
    )


def test_rerun_on_managed_tables_only_appends_check_history(spark, tmp_path, lakehouse):
    managed_lakehouse = replace(shop.lakehouse(spark, tmp_path), managed=True)
    for table in (silver.ORDERS, silver.ORDER_LINES):
        managed_lakehouse.silver.replace(table, lakehouse.silver.read(table.name))

    def run_gold_and_count_rows():
        assert (
            shop.run_command(
                managed_lakehouse, "lakehouse", "--stage", "gold", "--managed"
            )
            == 0
        )
        return dict(
            managed_lakehouse.gold.inventory()
            .select("table_name", "row_count")
            .collect()
        )

    first_counts = run_gold_and_count_rows()
    second_counts = run_gold_and_count_rows()

    assert len(first_counts) == 9 and second_counts == first_counts | {
        gate.CHECK_HISTORY.name: 10
    }


def test_stage_with_missing_input_fails_with_single_line_error(spark, capsys):
    assert (
        shop.run_command(Lakehouse.scratch(spark), "lakehouse", "--stage", "gold") == 1
    )

    assert (
        "basketflow lakehouse: There is no table orders. Available tables: none.\n"
        in capsys.readouterr().err
    )
