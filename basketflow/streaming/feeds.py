"""Shared streaming helpers for reading a folder as a stream and applying each micro-batch exactly once.

No job sets a watermark, because late rows must still count toward their own day. Each job keeps its checkpoint inside
its table store, so that the two are moved, restored or deleted together.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketflow.operators.duplicates import upsert
from basketflow.runtime import cached
from basketflow.sources import landing
from basketflow.sources.inputs import SCHEMAS
from basketflow.sources.tables import Table, TableStore

FEED_FORMATS = ("parquet", "orc", "csv")

BatchHandler = Callable[[DataFrame, str], None]


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files arriving under ``path`` as a stream, using the declared schema of ``table_name``.

    CSV files get the same header validation as a batch load. CSV files for raw tables also get its lineage columns.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        reader = reader.options(**landing.CSV_READ_OPTIONS)
        if table_name in landing.SOURCES:
            return landing.with_load_lineage(
                reader.schema(landing.SOURCES[table_name].csv_schema).csv(path)
            )
    return reader.schema(SCHEMAS[table_name]).format(file_format).load(path)


def run(
    writer: DataStreamWriter, store: TableStore, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query from its checkpoint. Without a trigger ``interval`` such as "1 minute", it stops once caught up."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", (store.location / "_checkpoints" / name).path
    ).start()


def start(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its batch label.

    After a restart, Spark may replay the last batch with the same label. Writes that pass the label to the store are
    idempotent.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: handler(df, f"{name}/{batch_id}")
    )
    return run(writer, store, name, interval)


def start_aggregation(
    aggregated_df: DataFrame,
    store: TableStore,
    name: str,
    handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start`, for a streaming aggregation: ``handler`` receives the groups updated by each micro-batch."""

    def handle_changes(changes_df: DataFrame, batch: str) -> None:
        # Evaluating the batch commits Spark's state store. That must happen once, even if every write is skipped.
        with cached(changes_df):
            changes_df.write.format("noop").mode("append").save()
            handler(changes_df, batch)

    return start(aggregated_df, store, name, handle_changes, interval)


def read_table_or_empty(
    store: TableStore,
    table: Table,
    template_df: DataFrame,
    partitions: Collection[int] | None = None,
) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
    return (
        store.read(table.name, partitions)
        if store.exists(table.name)
        else template_df.limit(0)
    )


def upsert_into(
    store: TableStore,
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    batch: str,
) -> None:
    """Upsert rows into a summary table that is small enough to be fully rewritten for each batch."""
    store.replace(
        table,
        upsert(read_table_or_empty(store, table, changes_df), changes_df, keys),
        batch,
    )
