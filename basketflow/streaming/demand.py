"""Streaming jobs that maintain daily demand and each department's anomaly status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.grading import is_high_severity
from basketflow.functions.measures import total
from basketflow.operators import anomalies, demand
from basketflow.operators.id_spans import build_id_range_filter
from basketflow.runtime import materialize
from basketflow.sources.inputs import Warehouse
from basketflow.sources.tables import Table, TableStore
from basketflow.streaming import feeds

DAILY_DEMAND = Table(
    "live_daily_demand", "Items and reorders by estimated day and department."
)
STATUS = Table(
    "live_anomaly_status",
    "Each department's latest deviation, and its number of HIGH days.",
)
ALERT_LOG = Table(
    "live_alerts",
    "One alert for each department and day that was HIGH while it was the latest.",
)


def track_daily_demand(
    items_df: DataFrame,
    warehouse: Warehouse,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch of warehouse lines to the totals per department and day, including late-arriving data.

    Order dates are computed once at startup and stored sorted by id, so each batch reads only the id ranges it needs.
    The joins run inside the micro-batch, where adaptive query execution can handle data size and skew.
    """
    dated_orders_df = demand.select_dated_orders(warehouse.orders, demand.ALIGNED_DATE)
    order_dates_df = materialize(
        dated_orders_df.select("order_id", "ds").sort("order_id")
    )

    def process_batch(lines_df: DataFrame, batch: str) -> None:
        sales_df = warehouse.with_department(
            order_dates_df.filter(build_id_range_filter(lines_df)).join(
                lines_df, "order_id"
            )
        ).select(
            "ds",
            F.col("department_name").alias("department"),
            F.lit(1).alias("items"),
            F.col("is_reordered").alias("reordered_items"),
        )
        grouped = (
            feeds.read_table_or_empty(store, DAILY_DEMAND, sales_df)
            .unionByName(sales_df)
            .groupBy("ds", "department")
        )
        totals_df = grouped.agg(
            total("items").alias("items"),
            total("reordered_items").alias("reordered_items"),
        )
        store.replace(DAILY_DEMAND, totals_df, batch)

    return feeds.start(items_df, store, DAILY_DEMAND.name, process_batch, interval)


def track_anomaly_status(
    evaluations_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain the status table, and log an alert whenever a department's latest day has HIGH severity.

    The state per department is its latest row and its set of HIGH days, which is bounded by the number of calendar
    days. Neither is affected by duplicate or out-of-order rows.
    """
    state_df = (
        anomalies.with_deviation_and_severity(
            anomalies.filter_comparable(evaluations_df)
        )
        .groupBy("department")
        .agg(
            anomalies.latest_day("actual", "forecast", "deviation_pct", "severity"),
            F.size(F.collect_set(F.when(is_high_severity(), F.col("ds"))))
            .cast("bigint")
            .alias("high_days"),
        )
    )

    def process_batch(changes_df: DataFrame, batch: str) -> None:
        # A department's latest day never decreases, so any alert for the day in its stored status is already logged.
        stored_status_df = feeds.read_table_or_empty(store, STATUS, changes_df)
        new_alerts_df = anomalies.build_alerts(changes_df).join(
            stored_status_df, ["department", "ds"], "left_anti"
        )
        if not (store.exists(ALERT_LOG.name) and new_alerts_df.isEmpty()):
            store.append(ALERT_LOG, new_alerts_df, batch)
        feeds.upsert_into(store, STATUS, changes_df, ["department"], batch)

    status_df = state_df.select("department", "latest.*", "high_days")
    return feeds.start_aggregation(
        status_df, store, STATUS.name, process_batch, interval
    )
