"""Publish a small snapshot of derived tables and saved analyses, for sharing without exposing order-level data."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.errors import BasketflowError, EmptyTableError, summarize_error
from basketflow.plans import monitor, warehouse
from basketflow.plans.saved_queries import read_only_query, load_saved_queries
from basketflow.runtime import run_concurrently, create_small_df
from basketflow.sources import versions
from basketflow.sources.files import Location
from basketflow.sources.inputs import ParquetFolder, TableSource

log = logging.getLogger(__name__)

OPTIONAL_TABLES = (
    monitor.ANOMALY_SCAN.name,
    warehouse.FEATURES.name,
    "dim_departments",
)
ANALYSIS_PREFIX = "sql_"
SNAPSHOT_NOTE = "Derived tables and saved analyses only: no orders, order lines or product catalogue."


def _write_optional_table(
    snapshot: ParquetFolder, name: str, compute: Callable[[], DataFrame]
) -> str | None:
    """Write a table to the snapshot, or return why it was skipped. Partial writes stay in a hidden staging folder."""
    staging_location = snapshot.location / f"_{name}"
    try:
        compute().write.parquet(staging_location.path)
    except (BasketflowError, PySparkException, Py4JJavaError) as error:
        reason = f"{name}: {summarize_error(error)}"
        log.warning("Left out of the snapshot: %s", reason)
        return reason
    staging_location.move_to(snapshot.locate(name))
    return None


def publish_snapshot(
    source: TableSource,
    target_path: str,
    derived_source: TableSource | None = None,
    evaluation_table: str = monitor.EVALUATION.name,
    queries_folder: str | None = None,
) -> ParquetFolder:
    """Publish a new snapshot of ``source`` to ``target_path`` and return it.

    Pass ``derived_source`` if the derived tables are stored separately from the star schema. Only the evaluation
    table is required; missing tables and failed analyses are recorded in the snapshot metadata. Readers that open
    ``target_path`` with :func:`basketflow.sources.inputs.open_tables` see the previous snapshot until this one is
    complete.
    """
    spark = source.spark
    derived_source = derived_source or source
    destination = Location(spark, target_path)
    if destination.is_same(source.location) or destination.is_same(
        derived_source.location
    ):
        raise BasketflowError(f"The snapshot's target {target_path} is its own source.")

    def read_table(name: str) -> DataFrame:
        return (derived_source if derived_source.exists(name) else source).read(name)

    evaluation_df = read_table(evaluation_table)
    if evaluation_df.isEmpty():
        raise EmptyTableError(evaluation_table)

    snapshot = ParquetFolder(spark, versions.next_version_folder(destination).path)
    optional_tables = {name: partial(read_table, name) for name in OPTIONAL_TABLES} | {
        ANALYSIS_PREFIX + name: partial(read_only_query, source, text)
        for name, text in load_saved_queries(spark, queries_folder).items()
    }
    skip_reasons = run_concurrently(
        spark,
        [
            partial(
                evaluation_df.write.parquet,
                snapshot.locate(monitor.EVALUATION.name).path,
            ),
            *(
                partial(_write_optional_table, snapshot, *table)
                for table in optional_tables.items()
            ),
        ],
    )
    meta_df = create_small_df(
        spark,
        [
            (
                f"Spark {spark.version}",
                SNAPSHOT_NOTE,
                [reason for reason in skip_reasons if reason],
            )
        ],
        "engine_version string, note string, left_out array<string>",
    )
    meta_df.withColumn("built_at", F.current_timestamp()).write.parquet(
        snapshot.locate(monitor.SNAPSHOT_META).path
    )
    versions.publish(snapshot.location, tables=snapshot.names())
    return snapshot
