"""Tables shared between jobs, written with Spark's file writers using the write-audit-publish pattern.

Every write goes to a new version folder and is validated against the table's constraints before it is published.
A table is resolved from its folder alone, so a job can restart in a session with an empty catalog.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from basketflow.errors import (
    BasketflowError,
    ConstraintViolationError,
    MissingTableError,
)
from basketflow.functions.sql import identifier
from basketflow.runtime import create_scratch_dir, create_small_df, union_all
from basketflow.sources import versions
from basketflow.sources.catalog import CatalogSchema
from basketflow.sources.files import Location

log = logging.getLogger(__name__)

TABLE_FORMATS = ("parquet", "orc")
_PARTITION_COLUMN = "part"
_STREAMED = "streamed"


@dataclass(frozen=True)
class Table:
    """A table's name, description and constraints. As with SQL CHECK, a constraint that evaluates to null passes.

    The files of a partitioned table are sorted on the ``sorted_by`` columns, so filters on them can skip most data.
    """

    name: str
    description: str
    constraints: Mapping[str, str] = field(default_factory=dict)
    sorted_by: tuple[str, ...] = ()


def satisfies_constraints(constraints: Mapping[str, str]) -> Column:
    """Return a predicate that is true for rows that violate none of the constraints."""
    return F.expr(
        " AND ".join(f"({rule}) IS NOT FALSE" for rule in constraints.values())
        or "true"
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several DataFrames in a single Spark query."""
    if not dfs:
        return {}
    tagged_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(tagged_df.groupBy("name").count().collect())


class Store(ABC):
    """The table storage interface used by the batch stages."""

    spark: SparkSession
    location: Location

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the current version of the table."""

    @abstractmethod
    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored table."""

    @abstractmethod
    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return the appended rows as stored."""

    @abstractmethod
    def replace_setting_aside(
        self, table: Table, rows: DataFrame, reject_column: str
    ) -> DataFrame:
        """Overwrite the table with the rows where ``reject_column`` is null, and return that column for the rest."""

    def report_row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Log and return the row count of each named table."""
        counts = count_rows({name: self.read(name) for name in names})
        for name, row_count in counts.items():
            log.info("%s/%s: %d rows", self.location.name, name, row_count)
        return counts


class TableStore(Store):
    """A folder of versioned tables.

    If ``schema`` is set, each table is exposed to SQL users as a view in Spark's catalog. A view switches to new files
    atomically, and is read-only, so inserts cannot bypass the constraints.

    Writes take an optional ``batch`` label, which is published atomically with the rows. A write with the table's
    latest label is skipped, which makes replaying a micro-batch or delivery idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_format: str = "parquet",
        schema: CatalogSchema | None = None,
    ):
        if table_format not in TABLE_FORMATS:
            raise ValueError(
                f"table_format must be one of {TABLE_FORMATS}, not {table_format!r}"
            )
        self.spark = spark
        self.location = Location(spark, path)
        self.table_format = table_format
        self.schema = schema

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty temporary store that lasts until the application ends."""
        return cls(spark, create_scratch_dir(spark, "tables"))

    def names(self) -> list[str]:
        return [name for name in self.location.children() if self.exists(name)]

    def exists(self, name: str) -> bool:
        return bool(self.facts(name))

    def facts(self, name: str) -> dict[str, Any]:
        """Return table metadata (description, constraints, schema, folders, batch label); empty if never published."""
        version = versions.latest(self.location / name)
        return version.facts if version else {}

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only the given partitions. Later writes do not affect the result."""
        metadata = self.facts(name)
        if not metadata:
            raise MissingTableError(name, self.names())
        folders = (
            metadata["folders"]
            if partitions is None
            else _filter_partition_folders(metadata["folders"], partitions)
        )
        table_schema = StructType.fromJson(metadata["columns"])
        df = self._load(name, folders, table_schema, metadata["format"])
        if stream_partition := metadata.get(_STREAMED):
            sink_schema = StructType(list(table_schema)).add(
                _PARTITION_COLUMN, "string"
            )
            streamed_df = self._load(name, [_STREAMED], sink_schema, metadata["format"])
            return df.union(
                streamed_df.filter(F.col(_PARTITION_COLUMN) == stream_partition).drop(
                    _PARTITION_COLUMN
                )
            )
        return df

    def enter_in_catalog(self) -> None:
        """Register the store's catalog schema, if any, and its views. A session without a metastore has neither."""
        if self.schema is None:
            return
        self.schema.create()
        for name in self.names():
            self._point_view_at(name, versions.latest(self.location / name))

    def unused_folders(self, name: str) -> list[str]:
        """Return the paths of earlier versions and failed writes that the current version does not reference.

        The store never deletes files. Its owner may delete these once all jobs reading an earlier version have ended.
        """
        current = versions.latest(self.location / name)
        if current is None:
            return []
        in_use = {folder.partition("/")[0] for folder in current.facts["folders"]}
        older_folders = (
            folder
            for folder in versions.list_version_folders(self.location / name)
            if folder.name < current.folder.name
        )
        return [folder.path for folder in older_folders if folder.name not in in_use]

    def replace(
        self, table: Table, rows: DataFrame, batch: str | None = None
    ) -> DataFrame:
        if not self._has_batch(table, batch):
            self._write(table, rows, kept=[], batch=batch)
        return self.read(table.name)

    def append(
        self, table: Table, rows: DataFrame, batch: str | None = None
    ) -> DataFrame:
        if not self._has_batch(table, batch):
            self._write(table, rows, kept=self._folders_to_keep(table), batch=batch)
        return self._load(
            table.name,
            self.facts(table.name)["folders"][-1:],
            rows.schema,
            self.table_format,
        )

    def stream_into(self, table: Table, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream via Spark's file sink, which commits each batch without an audit.

        The sink folder is registered with the table once. Its rows are tagged with the version that registered it, so
        overwriting the table drops them along with all other rows.
        """
        if not (stream_partition := self.facts(table.name).get(_STREAMED)):
            empty_df = create_small_df(self.spark, [], rows.schema.toNullable().toDDL())
            folder = self._save(table, empty_df)
            stream_partition = folder.name
            sink = self.location / table.name / _STREAMED
            # Creating a view over the sink folder requires a file to infer the schema from.
            empty_df.write.save(
                (sink / f"{_PARTITION_COLUMN}={stream_partition}").path,
                format=self.table_format,
            )
            self._audit_and_publish(
                table,
                folder,
                empty_df.schema,
                [stream_partition],
                self._folders_to_keep(table),
                None,
                stream_partition,
            )
        writer = (
            rows.withColumn(_PARTITION_COLUMN, F.lit(stream_partition))
            .writeStream.format(self.table_format)
            .partitionBy(_PARTITION_COLUMN)
        )
        return writer.option("path", (self.location / table.name / _STREAMED).path)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partition_expr: Column,
        partitions: Collection[int],
        batch: str | None = None,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Truncate the given partitions and append ``rows`` to their own partitions. All other files stay in use.

        ``retained_df`` holds rows read from the truncated partitions. They are already co-located, so they are written
        back without a shuffle.
        """
        if self._has_batch(table, batch):
            return
        existing_folders = self._folders_to_keep(table)
        kept_folders = sorted(
            set(existing_folders)
            - set(_filter_partition_folders(existing_folders, partitions))
        )
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, partition_expr).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if retained_df is not None:
            partitioned_df = partitioned_df.unionByName(
                retained_df.withColumn(_PARTITION_COLUMN, partition_expr)
            )
        folder = self._save(
            table,
            partitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *table.sorted_by),
            _PARTITION_COLUMN,
        )
        new_folders = [f"{folder.name}/{child}" for child in folder.children()]
        self._audit_and_publish(
            table, folder, rows.schema, new_folders, kept_folders, batch
        )

    def replace_setting_aside(
        self, table: Table, rows: DataFrame, reject_column: str
    ) -> DataFrame:
        """Split valid and rejected rows in a single write, so the plan for ``rows`` runs once and needs no cache."""
        folder = self._save(
            table,
            rows.withColumn(
                _PARTITION_COLUMN, F.col(reject_column).isNotNull().cast("int")
            ),
            _PARTITION_COLUMN,
        )
        valid_folder, rejected_folder = (
            f"{folder.name}/{_PARTITION_COLUMN}={is_rejected}" for is_rejected in (0, 1)
        )
        outputs = {
            valid_folder: rows.drop(reject_column),
            rejected_folder: rows.select(reject_column),
        }
        for output_folder, output_df in outputs.items():
            if not (location := self.location / table.name / output_folder).exists():
                output_df.limit(0).write.save(location.path, format=self.table_format)
        self._audit_and_publish(
            table,
            folder,
            outputs[valid_folder].schema,
            [valid_folder],
            kept=[],
            batch=None,
        )
        return self._load(
            table.name,
            [rejected_folder],
            outputs[rejected_folder].schema,
            self.table_format,
        )

    def _has_batch(self, table: Table, batch: str | None) -> bool:
        return batch is not None and self.facts(table.name).get("batch") == batch

    def _folders_to_keep(self, table: Table) -> list[str]:
        metadata = self.facts(table.name)
        if metadata and metadata["format"] != self.table_format:
            raise BasketflowError(
                f"Cannot add {self.table_format} files to the {metadata['format']} table {table.name}."
            )
        return metadata.get("folders", [])

    def _load(
        self, name: str, folders: list[str], table_schema: StructType, table_format: str
    ) -> DataFrame:
        paths = [(self.location / name / folder).path for folder in folders]
        return self.spark.read.load(paths, format=table_format, schema=table_schema)

    def _save(
        self, table: Table, rows: DataFrame, partition_by: str | None = None
    ) -> Location:
        folder = versions.next_version_folder(self.location / table.name)
        rows.write.save(folder.path, format=self.table_format, partitionBy=partition_by)
        return folder

    def _write(
        self, table: Table, rows: DataFrame, kept: list[str], batch: str | None
    ) -> None:
        folder = self._save(table, rows)
        self._audit_and_publish(table, folder, rows.schema, [folder.name], kept, batch)

    def _audit_and_publish(
        self,
        table: Table,
        folder: Location,
        table_schema: StructType,
        new_folders: list[str],
        kept: list[str],
        batch: str | None,
        stream_partition: str | None = None,
    ) -> None:
        previous_metadata = self.facts(table.name)
        # Constraints are persisted by name, so once added they apply to every later write to the table.
        constraints = {**previous_metadata.get("constraints", {}), **table.constraints}
        if constraints:
            enforce_constraints(
                table.name,
                self._load(table.name, new_folders, table_schema, self.table_format),
                constraints,
            )
        version = versions.publish(
            folder,
            description=table.description,
            constraints=constraints,
            format=self.table_format,
            folders=kept + new_folders,
            batch=batch,
            streamed=stream_partition
            or (previous_metadata.get(_STREAMED) if kept else None),
            columns=table_schema.jsonValue(),
        )
        if self.schema:
            self._point_view_at(table.name, version)

    def _point_view_at(self, name: str, version: versions.Version) -> None:
        metadata = version.facts
        folders = version.facts["folders"]
        table_schema = StructType.fromJson(metadata["columns"])
        if folders:
            files = (
                self.location
                / name
                / (folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}")
            )
            source = f"{metadata['format']}.{identifier(files.path)}"
        else:
            source = f"inline(CAST(array() AS array<{table_schema.simpleString()}>))"
        sources = [source]
        if stream_partition := metadata.get(_STREAMED):
            sink = identifier((self.location / name / _STREAMED).path)
            sources.append(
                f"{metadata['format']}.{sink} WHERE {_PARTITION_COLUMN} = '{stream_partition}'"
            )
        select_list = ", ".join(map(identifier, table_schema.names))
        query = " UNION ALL ".join(
            f"SELECT {select_list} FROM {source}" for source in sources
        )
        properties = {
            f"constraint.{constraint}": rule
            for constraint, rule in metadata["constraints"].items()
        }
        self.schema.replace_view(
            name,
            query,
            metadata["description"],
            {"version": version.folder.name, **properties},
        )


def _filter_partition_folders(
    folders: list[str], partitions: Collection[int]
) -> list[str]:
    partition_names = {f"{_PARTITION_COLUMN}={partition}" for partition in partitions}
    return [
        folder for folder in folders if folder.rpartition("/")[2] in partition_names
    ]


def enforce_constraints(
    name: str, rows: DataFrame, constraints: Mapping[str, str]
) -> None:
    """Raise ``ConstraintViolationError`` for the named table if any row violates a constraint."""
    if not constraints:
        return
    counts = rows.selectExpr(
        *(f"count_if(NOT ({rule}))" for rule in constraints.values())
    ).first()
    violations = {
        constraint: count
        for constraint, count in zip(constraints, counts, strict=True)
        if count
    }
    if violations:
        raise ConstraintViolationError(name, violations)
