"""Operators for loading the raw export into the warehouse star schema and auditing the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions import parsing
from basketflow.operators.entities import ORDER_LINES, Entity, Field
from basketflow.operators.skew import profile_keys
from basketflow.sources.inputs import Warehouse


def _parse_column_expr(field: Field) -> str:
    if field.sql_type == "string":
        return field.source
    parsed_expr = field.parse(field.source)
    return (
        parsing.finite_or_null(parsed_expr)
        if field.sql_type == "double"
        else parsed_expr
    )


def cast_raw_columns(
    entity: Entity, raw_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Cast numeric columns, using null for unparseable values. All rows are kept and strings are unchanged."""
    cast_exprs = (
        f"{_parse_column_expr(field)} AS {field.name}" for field in entity.fields
    )
    return raw_df.selectExpr(*cast_exprs, *extra_columns).withColumnRenamed(
        "reordered", "is_reordered"
    )


def find_orphan_items(warehouse: Warehouse) -> DataFrame:
    """Return order lines with no matching order or product, with a flag for each missing parent."""
    orders = warehouse.orders.select("order_id", F.lit(False).alias("missing_order"))
    products = warehouse.products.select(
        "product_id", F.lit(False).alias("missing_product")
    )
    joined_df = warehouse.items.join(orders, "order_id", "left").join(
        products, "product_id", "left"
    )
    flags = ["missing_order", "missing_product"]
    return (
        joined_df.fillna(True, flags)
        .filter(" OR ".join(flags))
        .select(*warehouse.items.columns, *flags)
    )


def diff_order_lines(warehouse_items: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """Return order lines whose occurrence counts differ between the warehouse and silver, with both counts."""
    columns = ORDER_LINES.columns
    warehouse_df = warehouse_items.withColumnRenamed(
        "is_reordered", "reordered"
    ).select(*columns)
    silver_df = silver_lines.select(*columns)
    combined_df = warehouse_df.withColumn("in_silver", F.lit(False)).unionByName(
        silver_df.withColumn("in_silver", F.lit(True))
    )
    # Nearly every line is unique, so partial aggregation before the shuffle would only waste memory.
    (key_profile,) = profile_keys(warehouse_df, F.xxhash64(*columns))
    grouped = key_profile.deal_unless_hot(combined_df, *columns).groupBy(*columns)
    counts = grouped.agg(
        F.count_if(~F.col("in_silver")).alias("warehouse_rows"),
        F.count_if("in_silver").alias("silver_rows"),
    )
    return counts.filter("warehouse_rows <> silver_rows")
