"""Spark catalog registration, so that published tables can be queried by name in SQL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from basketflow.functions.sql import identifier, literal


@dataclass(frozen=True)
class CatalogSchema:
    """The schema ``name`` in ``catalog``, with its tables stored under ``path``."""

    spark: SparkSession
    catalog: str
    name: str
    path: str

    def qualified(self, *table: str) -> str:
        """Return the quoted, fully qualified name of the schema or one of its tables."""
        return ".".join(map(identifier, (self.catalog, self.name, *table)))

    def create(self) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.qualified()} LOCATION {literal(self.path)}"
        )

    def replace_view(
        self, name: str, query: str, description: str, properties: Mapping[str, str]
    ) -> None:
        self.create()
        properties_sql = ", ".join(
            f"{literal(key)} = {literal(value)}" for key, value in properties.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} "
            f"COMMENT {literal(description)} TBLPROPERTIES ({properties_sql}) AS {query}"
        )
