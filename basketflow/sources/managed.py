"""Managed tables in the Spark catalog, in any format that the session can write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.errors import MissingTableError
from basketflow.functions.sql import literal
from basketflow.runtime import materialize, create_small_df, staged
from basketflow.sources.catalog import CatalogSchema
from basketflow.sources.files import Location
from basketflow.sources.tables import Store, Table, enforce_constraints, count_rows

_INVENTORY_COLUMNS = "table_name string, table_type string, table_format string, described boolean, row_count bigint"


class ManagedTableStore(Store):
    """A store for the managed tables of one catalog schema. Write atomicity depends on the table format.

    Rows are validated before they are written, so a rejected write leaves the table unchanged. Constraints are
    enforced only on writes made through this library; direct SQL writes bypass them.
    """

    def __init__(self, schema: CatalogSchema, table_format: str):
        self.spark = schema.spark
        self.location = Location(schema.spark, schema.path)
        self.schema = schema
        self.table_format = table_format

    def enter_in_catalog(self) -> None:
        self.schema.create()

    def names(self) -> list[str]:
        if not self.spark.catalog.databaseExists(self.schema.qualified()):
            return []
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.schema.qualified()}").filter(
            "NOT isTemporary"
        )
        return sorted(table.tableName for table in tables_df.collect())

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.schema.qualified(name))

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(name, self.names())
        return self.spark.table(self.schema.qualified(name))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        if table.constraints:
            with staged(rows) as staged_df:
                self._save(table, staged_df, "overwrite")
        else:
            self._save(table, rows, "overwrite")
        return self.read(table.name)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        materialized_df = materialize(rows)
        self._save(table, materialized_df, "append")
        return materialized_df

    def replace_setting_aside(
        self, table: Table, rows: DataFrame, quarantine_col: str
    ) -> DataFrame:
        with staged(rows) as staged_df:
            self._save(
                table,
                staged_df.filter(F.isnull(quarantine_col)).drop(quarantine_col),
                "overwrite",
            )
            return materialize(staged_df.select(quarantine_col).dropna())

    def inventory(self) -> DataFrame:
        """Return each table's row count and catalog metadata: type, format and whether it has a description."""
        row_counts = count_rows({name: self.read(name) for name in self.names()})
        entries = []
        for name, row_count in row_counts.items():
            details = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.schema.qualified(name)}"
            ).collect()
            metadata = {key: value for key, value, _ in details}
            table_type, provider, comment = (
                metadata.get(key, "") for key in ("Type", "Provider", "Comment")
            )
            entries.append(
                (name, table_type, provider.lower(), bool(comment), row_count)
            )
        return create_small_df(self.spark, entries, _INVENTORY_COLUMNS)

    def _save(self, table: Table, rows: DataFrame, mode: str) -> None:
        enforce_constraints(table.name, rows, table.constraints)
        self.schema.create()
        qualified_name = self.schema.qualified(table.name)
        rows.write.saveAsTable(qualified_name, format=self.table_format, mode=mode)
        self.spark.sql(
            f"COMMENT ON TABLE {qualified_name} IS {literal(table.description)}"
        )
