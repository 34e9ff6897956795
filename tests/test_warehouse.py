"""End-to-end tests for the warehouse jobs, from CSV ingestion to investigations, and for snapshot publishing."""

from pathlib import Path

import pytest

from basketflow import cli
from basketflow.errors import BasketflowError, EmptyTableError, MissingTableError
from basketflow.plans import monitor, snapshot, warehouse
from basketflow.sources import versions
from basketflow.sources.inputs import open_tables
from basketflow.sources.landing import (
    CSV_READ_OPTIONS,
    ORDERS,
    PRIOR_LINES,
    TRAIN_LINES,
)
from basketflow.sources.tables import TableStore
from tests.support import shop
from tests.support.answers import assert_same_rows

EXPORT = shop.make_clean_export()
# Synthetic invalid rows.
EXPORT[PRIOR_LINES.table] += [(9001, 1, 1, 0), ("n/a", 1, 1, 0)]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = TableStore.scratch(spark)
    landing_path = shop.write_landing_files(EXPORT, tmp_path_factory.mktemp("landing"))
    assert (
        cli.main(
            ["warehouse", "--store", store.location.path, "--landing", landing_path],
            spark,
        )
        == 0
    )
    return store


@pytest.fixture
def evaluation_only(spark):
    store = TableStore.scratch(spark)
    store.replace(monitor.EVALUATION, shop.evaluation(spark, [("tea", 0, 1, 2)]))
    return store


def test_load_keeps_all_rows_and_failed_checks_are_non_blocking(store):
    expected_line_count = len(EXPORT[PRIOR_LINES.table]) + len(
        EXPORT[TRAIN_LINES.table]
    )

    counts = store.report_row_counts(["fact_orders", "fact_order_items"])

    assert counts == {
        "fact_orders": len(EXPORT[ORDERS.table]),
        "fact_order_items": expected_line_count,
    }
    failed_checks_df = (
        store.read(warehouse.CHECK_RESULTS.name)
        .filter("NOT passed")
        .select("check_name", "observed")
    )
    assert dict(failed_checks_df.collect()) == {"items_without_order": 2}


def test_anomaly_scan_uses_saved_champion_for_each_department(store):
    champions_df = (
        store.read(warehouse.LEADERBOARD.name)
        .select("department", "champion")
        .toDF("department", "model")
    )

    assert champions_df.count() == 3
    assert_same_rows(
        store.read(monitor.ANOMALY_SCAN.name).select("department", "model").distinct(),
        champions_df,
    )
    assert_same_rows(
        store.read(warehouse.CHAMPION_MODELS.name)
        .filter("saved")
        .select(*champions_df.columns),
        champions_df,
    )


def test_investigations_cover_exactly_the_high_severity_departments(store):
    high_severity_df = (
        store.read(monitor.LATEST_STATUS.name)
        .filter("severity = 'HIGH'")
        .select("department", "ds")
    )

    assert_same_rows(
        store.read(warehouse.INVESTIGATIONS.name)
        .filter("report IS NOT NULL")
        .select(*high_severity_df.columns),
        high_severity_df,
    )


@pytest.mark.parametrize("table", [warehouse.FEATURES.name, warehouse.LEADERBOARD.name])
def test_csv_exports_match_stored_tables(spark, store, table):
    stored_df = store.read(table)
    latest_export = versions.latest(store.location / warehouse.EXPORTS_FOLDER / table)

    assert_same_rows(
        spark.read.options(**CSV_READ_OPTIONS).csv(
            latest_export.folder.path, stored_df.schema
        ),
        stored_df,
    )


def test_stage_can_be_rerun_independently(spark, store, capsys):
    original_scan_df = store.read(monitor.ANOMALY_SCAN.name)

    assert (
        cli.main(
            ["warehouse", "--store", store.location.path, "--stage", "scan"], spark
        )
        == 0
    )

    assert_same_rows(store.read(monitor.ANOMALY_SCAN.name), original_scan_df)
    assert cli.main(["tables", "--input", store.location.path], spark) == 0
    assert (
        f"anomaly_scan: {original_scan_df.count()} rows\n  unused: "
        in capsys.readouterr().out
    )


def test_snapshot_excludes_order_level_tables_and_can_be_monitored(
    spark, store, tmp_path, caplog
):
    target_path = str(tmp_path / "snapshot")
    alerts_path = str(tmp_path / "alerts")

    assert (
        cli.main(
            ["snapshot", "--input", store.location.path, "--target", target_path], spark
        )
        == 0
    )

    table_names = open_tables(spark, target_path).names()
    assert len([name for name in table_names if name.startswith("sql_")]) == 8
    assert [name for name in table_names if not name.startswith("sql_")] == [
        "anomaly_scan",
        "daily_department_features",
        "department_forecast_evaluation",
        "dim_departments",
        "snapshot_meta",
    ]
    assert (
        cli.main(["monitor", "--input", target_path, "--store", alerts_path], spark)
        == 0
    )
    assert "snapshot built at" in caplog.text


def test_snapshot_metadata_records_missing_tables_and_failed_queries(
    evaluation_only, tmp_path
):
    (tmp_path / "fine.sql").write_text(
        "SELECT count(*) AS days FROM department_forecast_evaluation"
    )
    (tmp_path / "failing.sql").write_text(
        "SELECT 1 / (actual - 1) AS ratio FROM department_forecast_evaluation"
    )

    published = snapshot.publish_snapshot(
        evaluation_only, str(tmp_path / "out"), queries_folder=str(tmp_path)
    )

    assert published.names() == [
        "department_forecast_evaluation",
        "snapshot_meta",
        "sql_fine",
    ]
    skip_reasons = published.read("snapshot_meta").first().left_out
    assert {reason.split(":")[0] for reason in skip_reasons} == {
        *snapshot.OPTIONAL_TABLES,
        "sql_failing",
    }


def test_interrupted_snapshot_is_not_visible_and_does_not_block_next_publish(
    spark, evaluation_only, tmp_path, monkeypatch
):
    target_path = str(tmp_path / "out")

    def publish():
        return snapshot.publish_snapshot(
            evaluation_only, target_path, queries_folder=str(tmp_path)
        )

    def simulate_crash(*_, **__):
        raise OSError("stopped")

    first_snapshot = publish()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(versions, "publish", simulate_crash)
        publish()

    assert open_tables(spark, target_path).location == first_snapshot.location
    assert (
        publish().location
        == open_tables(spark, target_path).location
        != first_snapshot.location
    )


def test_snapshot_requires_non_empty_evaluation_and_separate_target(
    spark, evaluation_only, tmp_path
):
    target_path = str(tmp_path / "out")
    with pytest.raises(BasketflowError, match="its own source"):
        snapshot.publish_snapshot(evaluation_only, f"{evaluation_only.location.path}/.")
    with pytest.raises(MissingTableError):
        snapshot.publish_snapshot(TableStore.scratch(spark), target_path)
    evaluation_only.replace(monitor.EVALUATION, shop.evaluation(spark, []))
    with pytest.raises(EmptyTableError):
        snapshot.publish_snapshot(evaluation_only, target_path)

    assert not Path(target_path).exists()
