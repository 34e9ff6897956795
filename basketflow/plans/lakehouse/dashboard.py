"""Datasets for the four dashboard pages. They read only small gold tables, never orders or order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.errors import MissingTableError
from basketflow.functions.measures import percent, round_for_report
from basketflow.operators import anomalies
from basketflow.plans.lakehouse import forecast, gate, gold
from basketflow.runtime import union_all
from basketflow.sources import versions
from basketflow.sources.files import Location
from basketflow.sources.tables import TableStore

Page = dict[str, DataFrame]


def overview(store: TableStore) -> Page:
    """Return datasets for headline KPIs, daily demand, department share and orders by hour."""
    daily_demand = store.read(gold.DAILY_DEMAND.name)
    kpis = store.read(gold.DEPARTMENT_KPIS.name)
    return {
        "headline_numbers": store.read(gold.OVERVIEW_KPIS.name).drop("refreshed_at"),
        "daily_demand": daily_demand.groupBy("ds").agg(F.sum("items").alias("items")),
        "department_share": kpis.select(
            "department", "item_volume", "volume_share_pct"
        ),
        "orders_by_hour": store.read(gold.PEAK_ORDER_HOURS.name),
    }


def shopping_patterns(store: TableStore) -> Page:
    """Return datasets for reorder behavior, basket size, demand by weekday and hour, and top products."""
    kpis = store.read(gold.DEPARTMENT_KPIS.name)
    weekday_share = round_for_report(
        percent("items", F.sum("items").over(Window.partitionBy("department")))
    )
    return {
        "reorder_rate": kpis.select("department", "reorder_rate_pct"),
        "reorder_interval": kpis.select(
            "department", "avg_days_between_orders", "median_days_between_orders"
        ),
        "basket_size": store.read(gold.BASKET_SIZE_BY_DOW.name),
        "weekday_mix": store.read(gold.DEMAND_BY_DOW.name).withColumn(
            "share_pct", weekday_share
        ),
        "hourly_demand": store.read(gold.DEMAND_BY_HOUR.name),
        "top_products": store.read(gold.TOP_PRODUCTS.name),
    }


def forecasts(store: TableStore) -> Page:
    """Return datasets for the champion model's holdout performance and the latest demand status."""
    anomalies_df = store.read(forecast.ANOMALIES.name)
    return {
        "forecast_and_actual": anomalies.build_chart_series(anomalies_df),
        "latest_status": anomalies_df.filter("is_latest").drop("is_latest"),
        "errors": store.read(forecast.METRICS.name).drop("trained_at"),
    }


def data_quality(store: TableStore) -> Page:
    """Return datasets for the latest check results, check history and quarantine reasons."""
    history = store.read(gate.CHECK_HISTORY.name)
    history_with_latest = history.withColumn(
        "newest", F.max("checked_at").over(Window.partitionBy("check_name"))
    )
    return {
        "latest_checks": history_with_latest.filter("checked_at = newest").drop(
            "newest", "checked_at"
        ),
        "check_history": history.groupBy("run_id", "stage", "status").agg(
            F.count("*").alias("checks")
        ),
        "quarantined_rows": store.read(gate.QUARANTINE_SUMMARY.name).drop("checked_at"),
    }


def build_pages(store: TableStore) -> dict[str, Page]:
    """Build each page whose upstream stage has run. After a quality gate failure, this may be only the data quality page."""
    required_tables = {
        overview: gold.OVERVIEW_KPIS,
        shopping_patterns: gold.DEPARTMENT_KPIS,
        forecasts: forecast.ANOMALIES,
        data_quality: gate.QUARANTINE_SUMMARY,
    }
    return {
        builder.__name__: builder(store)
        for builder, table in required_tables.items()
        if store.exists(table.name)
    }


def to_json_records(pages: dict[str, Page]) -> DataFrame:
    """Union all datasets into ``page, dataset, record`` columns, serializing each row as JSON for a front end."""
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")
    return union_all(
        df.select(F.lit(page).alias("page"), F.lit(name).alias("dataset"), record)
        for page, datasets in pages.items()
        for name, df in datasets.items()
    )


def export(store: TableStore, target: Location) -> Location:
    """Publish the datasets as JSON Lines, partitioned by page and dataset, and return the new version folder."""
    pages = build_pages(store)
    if not pages:
        raise MissingTableError(gold.OVERVIEW_KPIS.name, store.names())
    folder = versions.next_version_folder(target)
    to_json_records(pages).write.partitionBy("page", "dataset").text(folder.path)
    return versions.publish(
        folder, pages={page: list(datasets) for page, datasets in pages.items()}
    ).folder
