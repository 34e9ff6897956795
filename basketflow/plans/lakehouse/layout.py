"""Storage layout for lakehouse tables and models, and the id of the current run."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.forecasting.registry import ModelRegistry
from basketflow.runtime import create_scratch_dir
from basketflow.sources.catalog import CatalogSchema
from basketflow.sources.files import Location
from basketflow.sources.inputs import RawTables
from basketflow.sources.managed import ManagedTableStore
from basketflow.sources.tables import TableStore

LAYERS = ("bronze", "silver", "gold")
MANUAL_RUN_ID = "manual"

LayerStore = TableStore | ManagedTableStore


@dataclass(frozen=True)
class Lakehouse:
    """A lakehouse with one folder per layer under ``root`` and, if ``catalog`` is set, a ``<schema_prefix><layer>`` schema.

    Tables are versioned folders exposed as views, or catalog-managed tables if ``managed`` is set. Managed tables
    support any ``table_format`` but work only with the batch stages. ``external_bronze`` replaces the bronze layer
    when another loader already provides the raw tables.
    """

    spark: SparkSession
    root: str
    catalog: str | None = "spark_catalog"
    schema_prefix: str = "basketflow_"
    table_format: str = "parquet"
    run_id: str = MANUAL_RUN_ID
    external_bronze: RawTables | None = None
    managed: bool = False

    @classmethod
    def scratch(
        cls, spark: SparkSession, external_bronze: RawTables | None = None
    ) -> Lakehouse:
        """Create an empty temporary lakehouse. It lasts only until the application ends, so it uses no catalog."""
        return cls(
            spark,
            create_scratch_dir(spark, "lakehouse"),
            catalog=None,
            external_bronze=external_bronze,
        )

    def for_run(self, run_id: str) -> Lakehouse:
        return replace(self, run_id=run_id)

    def layer(self, name: str) -> LayerStore:
        path = (Location(self.spark, self.root) / name).absolute_path()
        schema = (
            CatalogSchema(self.spark, self.catalog, f"{self.schema_prefix}{name}", path)
            if self.catalog
            else None
        )
        if self.managed:
            if schema is None:
                raise ValueError("Managed tables need a catalog.")
            return ManagedTableStore(schema, self.table_format)
        return TableStore(self.spark, path, self.table_format, schema)

    @property
    def bronze(self) -> LayerStore:
        return self.layer("bronze")

    @property
    def silver(self) -> LayerStore:
        return self.layer("silver")

    @property
    def gold(self) -> LayerStore:
        return self.layer("gold")

    @property
    def models(self) -> ModelRegistry:
        return ModelRegistry(
            Location(self.spark, self.root) / "models" / "shared_demand_model"
        )

    def raw_tables(self) -> RawTables:
        """Return the bronze tables. Each is pinned to its snapshot at first read, even while a stream appends to it."""
        return self.external_bronze or RawTables(cache(self.bronze.read))

    def enter_in_catalog(self) -> None:
        """Create any missing layer schemas and register all existing tables in the catalog."""
        for name in LAYERS:
            self.layer(name).enter_in_catalog()

    def stamped(self, df: DataFrame, time_column: str) -> DataFrame:
        """Add run id and current timestamp audit columns, so each row can be traced to the run that wrote it."""
        return df.withColumns(
            {"run_id": F.lit(self.run_id), time_column: F.current_timestamp()}
        )
