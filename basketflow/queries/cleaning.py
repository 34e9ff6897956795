"""Queries on the results of cleaning the raw export: silver rows and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions import parsing
from basketflow.operators import cleaning, entities, star_schema
from basketflow.plans.lakehouse import gate, silver
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.sources.inputs import RawTables


def silver_view(spark: SparkSession, data_dir: str) -> cleaning.SilverView:
    return cleaning.SilverView(RawTables.in_folder(spark, data_dir))


def silver_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid departments and aisles, deduplicated by id."""
    view = silver_view(spark, data_dir)
    departments_df = view.departments.select(F.lit(entities.DEPARTMENTS.name), "*")
    return departments_df.union(
        view.aisles.select(F.lit(entities.AISLES.name), "*")
    ).toDF("entity", "id", "name")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid products, deduplicated by id, with their aisle and department names."""
    return silver_view(spark, data_dir).products


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw order with typed columns and the first validation rule it fails, if any."""
    validated_df = silver_view(spark, data_dir).judged_orders.select(
        *entities.ORDERS.columns, "reason"
    )
    return validated_df.withColumn(
        "days_since_prior", F.expr(parsing.finite_or_null("days_since_prior"))
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders, deduplicated by id, with their estimated order dates."""
    return silver_view(spark, data_dir).orders


def order_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values of each rejected order line and the first validation rule it fails."""
    rejected_df = cleaning.filter_rejected_rows(
        silver_view(spark, data_dir).judged_order_lines
    )
    return rejected_df.select("raw.*", "source_split", "source_file", "reason")


def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order lines joined to their orders and products."""
    return silver_view(spark, data_dir).order_lines


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: rejected rows from all entities, with the reason and raw values as JSON."""
    lakehouse = Lakehouse.scratch(spark)
    quarantine_df = silver_view(spark, data_dir).quarantine(lakehouse.run_id)
    return lakehouse.silver.replace(silver.QUARANTINE, quarantine_df).drop(
        "quarantined_at"
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by entity and validation rule."""
    lakehouse = Lakehouse.scratch(spark)
    quarantine_df = silver_view(spark, data_dir).quarantine(lakehouse.run_id)
    return gate.summarize_quarantine(lakehouse, quarantine_df).drop(
        "run_id", "checked_at"
    )


def warehouse_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prior and train order lines as the warehouse loads them: typed, but not filtered or deduplicated."""
    order_lines_df = RawTables.in_folder(spark, data_dir).order_lines
    return star_schema.cast_raw_columns(
        entities.ORDER_LINES, order_lines_df, "source_split"
    )


def silver_warehouse_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that differ between the uncleaned warehouse load and the silver layer."""
    return star_schema.diff_order_lines(
        warehouse_order_items(spark, data_dir), silver_order_lines(spark, data_dir)
    )
