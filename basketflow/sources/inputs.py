"""Storage-independent access to the jobs' input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.errors import MissingTableError
from basketflow.runtime import union_all
from basketflow.sources import landing, versions
from basketflow.sources.files import Location
from basketflow.sources.tables import TableStore

DEMAND_HISTORY = "demand_history"
FORECAST_FEED = "forecast_feed"

# Explicit schemas avoid a Parquet footer scan per table and make type changes fail instead of propagating downstream.
SCHEMAS = {
    **{name: source.bronze_schema for name, source in landing.SOURCES.items()},
    "fact_order_items": "order_id bigint, product_id bigint, add_to_cart_order int, is_reordered int",
    "fact_orders": (
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow int, order_hour int, "
        "days_since_prior double"
    ),
    "dim_products": "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    "dim_departments": "department_id bigint, department_name string",
    DEMAND_HISTORY: "ds date, department string, items bigint",
    FORECAST_FEED: "department string, ds date, actual double, forecast double, model string",
    "store_order_items": "order_id bigint, product_id bigint, add_to_cart_order int, is_reordered int",
    "store_orders": "order_id bigint, order_date date, order_hour int",
    "store_products": "product_id bigint, product_name string, department string",
    "store_forecasts": "department string, ds date, forecast double",
}


class TableSource(Protocol):
    """Interface for listing and reading tables by name."""

    spark: SparkSession
    location: Location

    def names(self) -> list[str]: ...

    def exists(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


class ParquetFolder:
    """A directory in which each table is a Parquet file or directory named ``NAME.parquet``."""

    SUFFIX = ".parquet"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def locate(self, name: str) -> Location:
        return self.location / f"{name}{self.SUFFIX}"

    def names(self) -> list[str]:
        return [
            name.removesuffix(self.SUFFIX)
            for name in self.location.children()
            if name.endswith(self.SUFFIX)
        ]

    def exists(self, name: str) -> bool:
        return self.locate(name).exists()

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(name, self.names())
        return self.spark.read.load(
            self.locate(name).path, format="parquet", schema=SCHEMAS.get(name)
        )


def open_tables(spark: SparkSession, path: str) -> TableSource:
    """Open ``path`` for reading as a published snapshot, a directory of Parquet tables or a table store."""
    snapshot = versions.latest(Location(spark, path))
    parquet_source = ParquetFolder(spark, snapshot.folder.path if snapshot else path)
    return parquet_source if parquet_source.names() else TableStore(spark, path)


def union_line_sources(prior_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Union the prior and train order lines, recording each row's origin in ``source_split``."""
    splits = {"prior": prior_df, "train": train_df}
    return union_all(
        df.withColumn("source_split", F.lit(split)) for split, df in splits.items()
    )


def loaded_until(cutoff: datetime) -> Column:
    """Return a predicate for raw rows ingested at or before ``cutoff``, independent of the session time zone."""
    return F.col("ingested_at") <= F.lit(cutoff.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class RawTables:
    """The six string-typed raw tables of the export, each with ``source_file`` and ``ingested_at`` columns."""

    read: Callable[[str], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> RawTables:
        return cls(ParquetFolder(spark, path).read)

    @cached_property
    def departments(self) -> DataFrame:
        return self.read(landing.DEPARTMENTS.table)

    @cached_property
    def aisles(self) -> DataFrame:
        return self.read(landing.AISLES.table)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(landing.PRODUCTS.table)

    @cached_property
    def orders(self) -> DataFrame:
        return self.read(landing.ORDERS.table)

    @cached_property
    def order_lines(self) -> DataFrame:
        return union_line_sources(
            self.read(landing.PRIOR_LINES.table), self.read(landing.TRAIN_LINES.table)
        )

    def _load_times(self) -> DataFrame:
        return union_all(
            self.read(name).select("ingested_at") for name in landing.SOURCES
        )

    def row_count(self) -> int:
        """Return the total row count across all six tables."""
        return self._load_times().count()

    def last_load_time(self) -> datetime | None:
        """Return the latest ``ingested_at`` across all six tables, or None if they are all empty."""
        return self._load_times().agg(F.max("ingested_at")).first()[0]

    def as_of(self, cutoff: datetime) -> RawTables:
        """Return a point-in-time view containing only the rows ingested at or before ``cutoff``."""
        return RawTables(lambda name: self.read(name).filter(loaded_until(cutoff)))


@dataclass(frozen=True)
class Warehouse:
    """The typed star schema. It is not cleaned and may contain nulls, duplicate lines and orphaned foreign keys."""

    read: Callable[[str], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> Warehouse:
        return cls(ParquetFolder(spark, path).read)

    @cached_property
    def items(self) -> DataFrame:
        return self.read("fact_order_items")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("fact_orders")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("dim_products")

    @cached_property
    def departments(self) -> DataFrame:
        return self.read("dim_departments")

    def with_department(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the product and department dimensions, dropping unmatched rows.

        The dimensions are joined one at a time: Spark can check a stored table's size against the broadcast
        threshold, but does not know the size of a join result in advance.
        """
        return df.join(self.products, "product_id").join(
            self.departments, "department_id"
        )
