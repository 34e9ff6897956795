"""Streaming ingestion of landed files into bronze, and monitoring of their reject rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions import parsing
from basketflow.functions.measures import percent
from basketflow.operators import entities
from basketflow.operators.checks import GateThresholds
from basketflow.plans.lakehouse import bronze
from basketflow.plans.lakehouse.layout import MANUAL_RUN_ID
from basketflow.runtime import union_all
from basketflow.sources.landing import ORDERS, PRIOR_LINES, TRAIN_LINES, CsvSource
from basketflow.sources.tables import Table, TableStore
from basketflow.streaming import feeds

STREAMING_SOURCES = (ORDERS, PRIOR_LINES, TRAIN_LINES)
DELIVERY_QUALITY = Table(
    "delivery_quality",
    "Rows, rejected rows and the verdict for each delivered order file.",
)


def append_to_bronze(
    stream_df: DataFrame,
    store: TableStore,
    source: CsvSource,
    run_id: str = MANUAL_RUN_ID,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every row of the stream, unchanged and exactly once, to the source's bronze table."""
    writer = store.stream_into(
        bronze.table_for_source(source), stream_df.withColumn("run_id", F.lit(run_id))
    )
    return feeds.run(writer, store, source.table, interval)


def get_loaded_file_stats(store: TableStore) -> DataFrame:
    """Count rows and blank order ids per source file in each bronze table of orders or order lines."""
    table_names = (source.table for source in STREAMING_SOURCES)
    bronze_df = union_all(
        store.read(name).withColumn("table_name", F.lit(name)) for name in table_names
    )
    return bronze_df.groupBy("table_name", "source_file").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.expr(parsing.is_blank("order_id"))).alias("blank_order_ids"),
    )


def monitor_delivery_quality(
    raw_orders_df: DataFrame,
    store: TableStore,
    max_rejected_pct: float = GateThresholds.max_quarantine_pct,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the reject rate of each order file, to catch a malformed or changed export before it reaches silver.

    Duplicates do not count as rejects, because a resent row says nothing about the export's format.
    """
    counts_df = (
        entities.ORDERS.typed(raw_orders_df)
        .groupBy("source_file")
        .agg(F.count("*").alias("row_count"), F.count("reason").alias("rejected_rows"))
    )
    reject_rate = percent("rejected_rows", "row_count")
    quality_df = counts_df.withColumns(
        {"quarantine_rate_pct": reject_rate, "passed": reject_rate <= max_rejected_pct}
    )

    def process_batch(changes_df: DataFrame, batch: str) -> None:
        feeds.upsert_into(store, DELIVERY_QUALITY, changes_df, ["source_file"], batch)

    return feeds.start_aggregation(
        quality_df, store, DELIVERY_QUALITY.name, process_batch, interval
    )
