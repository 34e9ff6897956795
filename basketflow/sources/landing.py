"""Definitions and readers for the six CSV sources of the order export. Values are read verbatim."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.errors import MissingSourcesError
from basketflow.sources import versions
from basketflow.sources.files import Location

LINEAGE_SCHEMA = "source_file string, ingested_at timestamp_ntz"

# RFC 4180: embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Each file's header must match the schema; rows with missing trailing fields are padded with nulls.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "columnPruning": "false",
}


@dataclass(frozen=True)
class CsvSource:
    """A CSV source: its target bronze table, its file or directory in the landing area, and its header columns."""

    table: str
    file_name: str
    columns: tuple[str, ...]

    @property
    def csv_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def bronze_schema(self) -> str:
        return f"{self.csv_schema}, {LINEAGE_SCHEMA}"


# File names and headers of the export.
_LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")
ORDERS = CsvSource(
    "orders_raw",
    "orders.csv",
    (
        "order_id",
        "user_id",
        "eval_set",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
    ),
)
PRIOR_LINES = CsvSource(
    "order_products_prior_raw", "order_products__prior.csv", _LINE_COLUMNS
)
TRAIN_LINES = CsvSource(
    "order_products_train_raw", "order_products__train.csv", _LINE_COLUMNS
)
PRODUCTS = CsvSource(
    "products_raw",
    "products.csv",
    ("product_id", "product_name", "aisle_id", "department_id"),
)
AISLES = CsvSource("aisles_raw", "aisles.csv", ("aisle_id", "aisle"))
DEPARTMENTS = CsvSource(
    "departments_raw", "departments.csv", ("department_id", "department")
)
SOURCES = {
    source.table: source
    for source in (ORDERS, PRIOR_LINES, TRAIN_LINES, PRODUCTS, AISLES, DEPARTMENTS)
}


def with_load_lineage(df: DataFrame) -> DataFrame:
    """Add the source file path and UTC ingestion time to a DataFrame read directly from files."""
    now_in_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return df.withColumns(
        {"source_file": F.col("_metadata.file_path"), "ingested_at": now_in_utc}
    )


class LandingArea:
    """A directory containing each source as a single CSV file or a directory of CSV files.

    Archived batches keep their original lineage: files under ``source_file=.../ingested_at=...`` partition
    directories use those partition values instead of newly generated ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def require_complete(self) -> None:
        """Raise ``MissingSourcesError`` listing every source that is missing or is an empty directory."""
        names = (source.file_name for source in SOURCES.values())
        missing = [name for name in names if not (self.location / name).children()]
        if missing:
            raise MissingSourcesError(self.location.path, missing)

    def read(self, table: str) -> DataFrame:
        """Read the CSV source for ``table`` as string columns, followed by the lineage columns."""
        source = SOURCES[table]
        location = self.location / source.file_name
        reader = self.spark.read.options(**CSV_READ_OPTIONS)
        if any(name.startswith("source_file=") for name in location.children()):
            archived_df = reader.schema(source.bronze_schema).csv(location.path)
            return archived_df.fillna("", "source_file")
        reader = reader.option("recursiveFileLookup", "true")
        return with_load_lineage(reader.schema(source.csv_schema).csv(location.path))


def export_csv(df: DataFrame, parent_dir: Location) -> Location:
    """Publish ``df`` as CSV files with a header in a new version directory, and return that directory."""
    version_dir = versions.next_version_folder(parent_dir)
    df.write.options(**CSV_OPTIONS).csv(version_dir.path)
    return versions.publish(version_dir, columns=df.columns).folder
