"""Queries for the lakehouse jobs and gold tables, using the six raw tables in the data directory as bronze."""

from __future__ import annotations

import uuid
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.errors import (
    ConstraintViolationError,
    QualityGateError,
    InsufficientHistoryError,
)
from basketflow.functions.measures import total
from basketflow.operators import kpis
from basketflow.operators.checks import GateThresholds
from basketflow.plans.lakehouse import (
    bronze,
    dashboard,
    forecast,
    gate,
    gold,
    incremental,
    parity,
    silver,
)
from basketflow.plans.lakehouse.layout import LAYERS, Lakehouse
from basketflow.plans.lakehouse.stages import run_stages
from basketflow.queries.cleaning import silver_order_lines, silver_orders, silver_view
from basketflow.runtime import run_concurrently, materialize, create_small_df, union_all
from basketflow.sources.inputs import ParquetFolder, RawTables
from basketflow.sources.tables import Table, TableStore, satisfies_constraints

# Thresholds that accept an export of any size and tolerate the few percent of invalid rows typical of a dirty source.
LENIENT_LIMITS = GateThresholds(min_orders=1, max_quarantine_pct=10)

_COUNT_COLUMNS = {
    gold.DAILY_DEMAND.name: "items",
    gold.DEPARTMENT_KPIS.name: "item_volume",
    gold.OVERVIEW_KPIS.name: "total_order_lines",
    gold.PEAK_ORDER_HOURS.name: "total_orders",
    gold.BASKET_SIZE_BY_DOW.name: "total_items",
    gold.DEMAND_BY_HOUR.name: "hourly_orders",
    gold.DEMAND_BY_DOW.name: "items",
    gold.TOP_PRODUCTS.name: "order_count",
}


def _create_scratch_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    return Lakehouse.scratch(
        spark, external_bronze=RawTables.in_folder(spark, data_dir)
    )


def _build_silver_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = _create_scratch_lakehouse(spark, data_dir)
    silver.build(lakehouse)
    return lakehouse


def _get_last_load_cutoffs(raw_tables: RawTables) -> tuple[datetime, datetime]:
    """Return the end of the day before the latest load, and the timestamp of that load."""
    last_load_time = raw_tables.last_load_time() or datetime.now()
    return (
        datetime.combine(last_load_time.date() - timedelta(days=1), time.max),
        last_load_time,
    )


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and reconcile each entity's bronze row count against its silver and quarantined rows."""
    return silver.reconcile_row_counts(_build_silver_lakehouse(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return the recorded quality gate results, even if they would block the gold stage."""
    lakehouse = _build_silver_lakehouse(spark, data_dir)
    gate.run_checks(lakehouse)
    return lakehouse.gold.read(gate.CHECK_HISTORY.name).select(
        "check_name", "severity", "observed", "passed", "status"
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, skipping the quality gate, and return each gold table's row count and control total."""
    lakehouse = _build_silver_lakehouse(spark, data_dir)
    gold.run(lakehouse)
    return union_all(
        lakehouse.gold.read(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(column).alias("total"),
        )
        for name, column in _COUNT_COLUMNS.items()
    )


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, and return the recorded results of their reconciliation checks."""
    lakehouse = _build_silver_lakehouse(spark, data_dir)
    gold.build(lakehouse)
    gold.inspect(lakehouse)
    return lakehouse.gold.read(gate.CHECK_HISTORY.name).select(
        "check_name", "severity", "observed", "passed"
    )


def gold_analysis_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, run the saved analyses on silver, and compare each value with its gold counterpart."""
    lakehouse = _build_silver_lakehouse(spark, data_dir)
    gold.build(lakehouse)
    return parity.reconcile(lakehouse)


def lakehouse_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze, silver and gold as managed tables in three new schemas, and return their catalog metadata."""
    lakehouse = replace(
        Lakehouse.scratch(spark),
        catalog=spark.catalog.currentCatalog(),
        schema_prefix=f"basketflow_{uuid.uuid4().hex[:12]}_",
        table_format=spark.conf.get("spark.sql.sources.default"),
        managed=True,
    )
    bronze.copy_raw_tables(lakehouse, RawTables.in_folder(spark, data_dir))
    silver.build(lakehouse)
    gold.run(lakehouse)
    return union_all(
        lakehouse.layer(name).inventory().select(F.lit(name).alias("layer"), "*")
        for name in LAYERS
    )


def lakehouse_resume_after_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with strict thresholds, resume from the quality gate with lenient ones, and return the check history."""
    lakehouse = _create_scratch_lakehouse(spark, data_dir)
    with suppress(QualityGateError):
        run_stages(lakehouse.for_run("first"), ["silver", "gate", "gold"])
    with suppress(QualityGateError):
        run_stages(lakehouse.for_run("second"), ["gate", "gold"], limits=LENIENT_LIMITS)
    history_df = lakehouse.gold.read(gate.CHECK_HISTORY.name)
    return history_df.select(
        "run_id", "check_name", "stage", "severity", "observed", "passed"
    )


def lakehouse_scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the same silver and gold tables before and after the latest load, and return the row counts."""
    current = _create_scratch_lakehouse(spark, data_dir).for_run("current")
    previous_cutoff, _ = _get_last_load_cutoffs(current.raw_tables())
    previous = replace(
        current,
        run_id="previous",
        external_bronze=current.raw_tables().as_of(previous_cutoff),
    )
    rows = []
    for lakehouse in (previous, current):
        rows += [
            (lakehouse.run_id, "silver", *table_count)
            for table_count in silver.run(lakehouse).items()
        ]
        rows += [
            (lakehouse.run_id, "gold", *table_count)
            for table_count in gold.run(lakehouse, enforce=False).items()
        ]
    return create_small_df(
        spark, rows, "run_id string, layer string, table_name string, row_count bigint"
    )


def incremental_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily demand as of before the latest load, merge that load in, and return the changed rows."""
    raw_tables = RawTables.in_folder(spark, data_dir)
    store = TableStore.scratch(spark)
    before_df, after_df = (
        incremental.refresh_daily_demand(store, raw_tables, cutoff)
        for cutoff in _get_last_load_cutoffs(raw_tables)
    )
    return incremental.diff_daily_demand(before_df, after_df)


def lakehouse_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lakehouse and return its dashboard datasets as ``page, dataset, record`` rows.

    Failed checks do not abort the run, because the data quality page needs to display them.
    """
    lakehouse = _build_silver_lakehouse(spark, data_dir)
    gold.build(lakehouse)

    def run_quality_checks() -> None:
        gate.run_checks(lakehouse, LENIENT_LIMITS)
        gold.inspect(lakehouse)

    def forecast_if_possible() -> None:
        with suppress(InsufficientHistoryError):
            forecast.run(lakehouse, lakehouse.gold.read(gold.DAILY_DEMAND.name))

    run_concurrently(spark, [run_quality_checks, forecast_if_possible])
    return dashboard.to_json_records(dashboard.build_pages(lakehouse.gold))


def gold_department_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items, orders and reorders per estimated order date and department from the silver order lines."""
    return kpis.department_daily_demand(silver_order_lines(spark, data_dir))


def gold_department_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume share, reorder rate and order interval per department from the silver order lines."""
    columns = [
        "order_id",
        "est_order_date",
        "days_since_prior",
        "product_id",
        "product_name",
        "department_name",
    ]
    lines_df = materialize(
        silver_order_lines(spark, data_dir).select(
            *columns, "reordered", "order_dow", "order_hour"
        )
    )
    timing_df = kpis.department_order_timing(lines_df)
    return kpis.department_kpis(
        timing_df, kpis.department_daily_demand(lines_df), kpis.product_sales(lines_df)
    )


def gold_overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs of the silver orders and order lines as a single row."""
    view = silver_view(spark, data_dir)
    sales_df = kpis.product_sales(view.order_lines)
    return gold.publish_overview(Lakehouse.scratch(spark), view.orders, sales_df).drop(
        "run_id", "refreshed_at"
    )


def gold_department_demand_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver order lines per department and recorded day of week."""
    return kpis.department_demand_by_dow(
        kpis.department_order_timing(silver_order_lines(spark, data_dir))
    )


def gold_department_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver order lines per department and hour of day."""
    return kpis.department_demand_by_hour(
        kpis.department_order_timing(silver_order_lines(spark, data_dir))
    )


def gold_basket_size_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of silver order lines per order for each day of week."""
    return kpis.basket_size_by_dow(silver_order_lines(spark, data_dir))


def gold_peak_order_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of silver orders for each hour of day."""
    return kpis.peak_order_hours(silver_orders(spark, data_dir))


def gold_top_products_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's three best-selling product names in the silver order lines, including ties."""
    return kpis.top_products_by_department(
        kpis.product_sales(silver_order_lines(spark, data_dir))
    )


def constraint_guarded_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the warehouse fact tables can be written under the silver constraints.

    Write only the valid rows of each table, then attempt to overwrite it with all rows. For each constraint,
    return the violation count, whether the full write was rejected, and the table's final row count.
    """
    source = ParquetFolder(spark, data_dir)
    store = Lakehouse.scratch(spark).silver
    constrained_tables = [
        Table(
            "fact_orders",
            "Warehouse orders within their ranges.",
            silver.ORDER_CONSTRAINTS,
        ),
        Table(
            "fact_order_items",
            "Warehouse lines within their ranges.",
            silver.line_constraints("is_reordered"),
        ),
    ]

    def attempt_write(table: Table) -> list[tuple]:
        source_df = source.read(table.name)
        store.replace(table, source_df.filter(satisfies_constraints(table.constraints)))
        try:
            store.replace(table, source_df)
            violations = {}
        except ConstraintViolationError as exc:
            violations = exc.violations
        row_count = store.read(table.name).count()
        return [
            (name, table.name, violations.get(name, 0), bool(violations), row_count)
            for name in table.constraints
        ]

    order_results, item_results = run_concurrently(
        spark, (partial(attempt_write, table) for table in constrained_tables)
    )
    schema = "constraint_name string, table_name string, violations bigint, refused boolean, stored_rows bigint"
    return create_small_df(spark, order_results + item_results, schema)
