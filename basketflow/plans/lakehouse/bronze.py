"""Bronze layer: a raw copy of the landed files with all source columns stored as strings.

No values are cast or dropped here, so silver can quarantine unparseable values with a rejection reason.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.runtime import run_concurrently, union_all
from basketflow.sources.inputs import RawTables
from basketflow.sources.landing import SOURCES, CsvSource, LandingArea
from basketflow.sources.tables import Table


def table_for_source(source: CsvSource) -> Table:
    return Table(
        source.table,
        f"The rows of {source.file_name} as text, with their file, load time and run.",
    )


def load_source(
    lakehouse: Lakehouse, landing: LandingArea, source: CsvSource
) -> DataFrame:
    """Overwrite one bronze table from its landed files and return the stored table."""
    source_df = landing.read(source.table).withColumn("run_id", F.lit(lakehouse.run_id))
    return lakehouse.bronze.replace(table_for_source(source), source_df)


def run(lakehouse: Lakehouse, landing_path: str) -> dict[str, int]:
    """Load all six sources and return the row count per table.

    Nothing is loaded unless all sources are present. A table whose load fails keeps its previous data, so the stage
    is safe to rerun.
    """
    lakehouse.enter_in_catalog()
    landing = LandingArea(lakehouse.spark, landing_path)
    landing.require_complete()
    run_concurrently(
        lakehouse.spark,
        (
            partial(load_source, lakehouse, landing, source)
            for source in SOURCES.values()
        ),
    )
    return lakehouse.bronze.report_row_counts(SOURCES)


def copy_raw_tables(lakehouse: Lakehouse, raw: RawTables) -> None:
    """Overwrite the bronze tables with unmodified copies of externally loaded raw tables."""
    lakehouse.enter_in_catalog()
    tasks = (
        partial(lakehouse.bronze.replace, table_for_source(source), raw.read(name))
        for name, source in SOURCES.items()
    )
    run_concurrently(lakehouse.spark, tasks)


def profile_columns(lakehouse: Lakehouse) -> DataFrame:
    """Return the row count, non-null count and total string length per table and CSV column, for source reconciliation."""

    def profile_source(source: CsvSource) -> DataFrame:
        stats_structs = ", ".join(
            f"struct('{source.table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count({column}) AS filled, coalesce(sum(length({column})), 0) AS characters)"
            for column in source.columns
        )
        return lakehouse.bronze.read(source.table).selectExpr(
            f"inline(array({stats_structs}))"
        )

    return union_all(map(profile_source, SOURCES.values()))
