"""Named streaming jobs, each wired to its input streams and its target lakehouse layer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketflow.errors import BasketflowError
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.sources.inputs import FORECAST_FEED, RawTables, Warehouse
from basketflow.streaming import demand, ingest, merge

JOBS = ("bronze", "orders", "lines", "deliveries", "demand", "status")

_POLL_INTERVAL_SECONDS = 1


def start_job(
    job: str,
    lakehouse: Lakehouse,
    read_stream: Callable[[str], DataFrame],
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start one of ``JOBS``. ``read_stream`` returns the streaming DataFrame for an input table name."""
    raw_tables = RawTables(read_stream)
    run_id = lakehouse.run_id
    match job:
        case "bronze":
            return [
                ingest.append_to_bronze(
                    read_stream(source.table),
                    lakehouse.bronze,
                    source,
                    run_id,
                    interval,
                )
                for source in ingest.STREAMING_SOURCES
            ]
        case "orders":
            return [
                merge.merge_orders(
                    raw_tables.orders, lakehouse.silver, run_id, interval=interval
                )
            ]
        case "lines":
            return [
                merge.merge_lines(
                    raw_tables.order_lines, lakehouse.silver, run_id, interval=interval
                )
            ]
        case "deliveries":
            return [
                ingest.monitor_delivery_quality(
                    raw_tables.orders, lakehouse.gold, interval=interval
                )
            ]
        case "demand" if warehouse is None:
            raise BasketflowError(
                "The demand stream needs the warehouse that holds its orders and products."
            )
        case "demand":
            return [
                demand.track_daily_demand(
                    Warehouse(read_stream).items, warehouse, lakehouse.gold, interval
                )
            ]
        case "status":
            return [
                demand.track_anomaly_status(
                    read_stream(FORECAST_FEED), lakehouse.gold, interval
                )
            ]
        case _:
            raise ValueError(f"Unknown job {job!r}; the jobs are {JOBS}")


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
