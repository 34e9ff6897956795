"""Analyses, checks and jobs on the typed warehouse: ``fact_order_items``, ``fact_orders`` and their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.forecasting import baseline
from basketflow.operators import (
    anomalies,
    checks,
    demand,
    order_dates,
    root_cause,
    sketches,
    star_schema,
)
from basketflow.plans import monitor, saved_queries, snapshot
from basketflow.plans import warehouse as jobs
from basketflow.runtime import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    create_small_df,
)
from basketflow.sources.inputs import (
    FORECAST_FEED,
    ParquetFolder,
    Warehouse,
    open_tables,
)
from basketflow.sources.tables import TableStore, count_rows


def _run_analysis(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return saved_queries.run_analysis(ParquetFolder(spark, data_dir), name)


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's reorder rate, highest first."""
    return _run_analysis(spark, data_dir, "reorder_rate_by_department")


def department_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's share of all items sold, largest first."""
    return _run_analysis(spark, data_dir, "department_volume_share")


def reorder_interval_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact median days between orders for each department."""
    return _run_analysis(spark, data_dir, "reorder_interval_by_department")


def basket_size_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of items per order for each day of week."""
    return _run_analysis(spark, data_dir, "basket_size_by_dow")


def department_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per department and hour of day."""
    return _run_analysis(spark, data_dir, "department_demand_by_hour")


def dow_demand_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per department, pivoted by day of week."""
    return _run_analysis(spark, data_dir, "dow_demand_by_department")


def peak_order_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of orders for each hour of day."""
    return _run_analysis(spark, data_dir, "peak_order_hours")


def top_products_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's three best-selling product names, including ties."""
    return _run_analysis(spark, data_dir, "top_products_by_department")


def saved_query_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every saved query and return its row count and a short preview."""
    summaries = saved_queries.summarize_saved_queries(ParquetFolder(spark, data_dir))
    return create_small_df(
        spark,
        summaries,
        "query_name string, row_count bigint, preview_rows int, preview string",
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse-wide order, item and department counts and basket size as a single row."""
    return demand.headline_kpis(Warehouse.in_folder(spark, data_dir))


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four sanity checks: null names, null weekdays, orphaned order lines and orphaned products."""
    return jobs.run_sanity_checks(
        TableStore.scratch(spark), Warehouse.in_folder(spark, data_dir)
    )


def warehouse_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate's key, order interval and split checks against the uncleaned warehouse."""
    results_df = checks.warehouse_key_checks(Warehouse.in_folder(spark, data_dir))
    return results_df.select(
        "check_name", "severity", results_df.observed.cast("bigint"), "passed", "status"
    )


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that the analyses drop because they have no matching order or product."""
    return star_schema.find_orphan_items(Warehouse.in_folder(spark, data_dir))


def estimated_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's estimated date before and after weekday alignment."""
    dated_orders_df = order_dates.with_estimated_dates(
        Warehouse.in_folder(spark, data_dir).orders
    )
    return dated_orders_df.select(
        "order_id", "user_id", "approx_date", "est_order_date"
    )


def weekday_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match rate between estimated dates and the recorded day of week, by order number."""
    return order_dates.weekday_agreement(
        order_dates.with_estimated_dates(Warehouse.in_folder(spark, data_dir).orders)
    )


def warehouse_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per department and estimated order date."""
    return demand.department_series(Warehouse.in_folder(spark, data_dir))


def department_aisle_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, reach and reorder rate by aisle, by department and overall."""
    return demand.department_aisle_breakdown(Warehouse.in_folder(spark, data_dir))


def customer_reorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket size, reorder rate and order interval per customer."""
    return demand.customer_reorder_profile(Warehouse.in_folder(spark, data_dir))


def product_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's demand week over week."""
    return demand.product_weekly_trend(Warehouse.in_folder(spark, data_dir))


def aisle_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each aisle's last three weeks of steady demand against a seasonal naive (7-day lag) baseline."""
    daily_demand_df = materialize(
        demand.aisle_series(Warehouse.in_folder(spark, data_dir))
    )
    return baseline.compute_holdout_deviations(
        daily_demand_df, key="aisle_id", value="y"
    )


def anomaly_root_cause_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, reorder rate, peak hour and top product per department-day with high week-over-week deviation."""
    return root_cause.high_deviation_evidence(
        demand.department_lines(Warehouse.in_folder(spark, data_dir))
    )


def department_kpis_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's reach and median order interval using sketches."""
    return sketches.department_reach(Warehouse.in_folder(spark, data_dir))


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's item count and approximate distinct customer count over a rolling 7-day window."""
    return sketches.rolling_active_customers(Warehouse.in_folder(spark, data_dir))


def top_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 1% of their department's order lines."""
    return sketches.dominant_products(Warehouse.in_folder(spark, data_dir))


def warehouse_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily feature matrix for each department, trimmed to the steady-demand window."""
    return jobs.build_features(
        TableStore.scratch(spark), Warehouse.in_folder(spark, data_dir)
    )


def _run_warehouse_stages(
    spark: SparkSession, data_dir: str, *stages: str
) -> TableStore:
    store = TableStore.scratch(spark)
    jobs.run_stages(
        store, stages, external_warehouse=Warehouse.in_folder(spark, data_dir)
    )
    return store


def warehouse_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run checks, feature build, model selection and anomaly scan, and return the best models' scored test days."""
    store = _run_warehouse_stages(
        spark, data_dir, "checks", "features", "tournament", "scan"
    )
    return anomalies.with_is_latest(store.read(monitor.ANOMALY_SCAN.name))


def agent_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and scan each department, and return a cause, evidence and report for those now at HIGH severity."""
    store = _run_warehouse_stages(
        spark, data_dir, "features", "tournament", "scan", "investigate"
    )
    return store.read(jobs.INVESTIGATIONS.name)


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, scan ``forecast_feed`` for anomalies, publish a snapshot, and return its table row counts."""
    source = ParquetFolder(spark, data_dir)
    derived_store = TableStore.scratch(spark)
    run_concurrently(
        spark,
        [
            lambda: jobs.build_features(derived_store, Warehouse(source.read)),
            lambda: monitor.run_scan(derived_store, source.read(FORECAST_FEED)),
        ],
    )
    snapshot_dir = create_scratch_dir(spark, "snapshot")
    snapshot.publish_snapshot(
        source, snapshot_dir, derived_store, evaluation_table=FORECAST_FEED
    )
    snapshot_tables = open_tables(spark, snapshot_dir)
    row_counts = count_rows(
        {name: snapshot_tables.read(name) for name in snapshot_tables.names()}
    )
    return create_small_df(
        spark, row_counts.items(), "table_name string, row_count bigint"
    )
