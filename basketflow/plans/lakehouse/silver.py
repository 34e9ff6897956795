"""Silver layer: typed, deduplicated and joined tables, plus a quarantine table for all rejected bronze rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from basketflow.operators import cleaning, entities
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.runtime import run_concurrently, create_small_df, union_all
from basketflow.sources.inputs import RawTables
from basketflow.sources.tables import Table, TableStore, count_rows

# Constraints are a safeguard: if a change to the validation rules lets an invalid row through, the write fails.
ORDER_CONSTRAINTS = {
    "valid_order_dow": "order_dow BETWEEN 0 AND 6",
    "valid_order_hour": "order_hour BETWEEN 0 AND 23",
    "valid_days_since_prior": "days_since_prior BETWEEN 0 AND 30",
    "positive_order_number": "order_number >= 1",
}


def line_constraints(reorder_column: str) -> dict[str, str]:
    """Return the constraints for an order lines table. Silver and the warehouse name the reorder column differently."""
    return {
        "valid_reordered": f"{reorder_column} IN (0, 1)",
        "positive_cart_position": "add_to_cart_order >= 1",
    }


DEPARTMENTS = Table("departments", "Valid departments, one row per id.")
AISLES = Table("aisles", "Valid aisles, one row per id.")
PRODUCTS = Table(
    "products",
    "Valid products, one row per id, with the names of their aisle and department.",
)
ORDERS = Table(
    "orders",
    "Valid orders, one row per id, each with an estimated date.",
    ORDER_CONSTRAINTS,
)
ORDER_LINES = Table(
    "order_lines",
    "Valid lines, one per order and product, with the columns of both.",
    line_constraints("reordered"),
)
QUARANTINE = Table(
    "quarantine",
    "Rejected rows of all entities, with the first rule they break and their raw values.",
)
TABLES = (DEPARTMENTS, AISLES, PRODUCTS, ORDERS, ORDER_LINES, QUARANTINE)

RejectionsByEntity = dict[str, DataFrame]


def _publish_valid_rows(
    silver: TableStore, table: Table, validated_df: DataFrame, columns: list[str]
) -> RejectionsByEntity:
    output_df = validated_df.select(*columns, cleaning.build_rejection_struct())
    return {
        table.name: silver.replace_setting_aside(table, output_df, cleaning.REJECTION)
    }


def _build_product_dimensions(silver: TableStore, raw: RawTables) -> RejectionsByEntity:
    def build_lookup(
        table: Table, entity: entities.Entity, raw_df: DataFrame
    ) -> RejectionsByEntity:
        return _publish_valid_rows(
            silver, table, cleaning.validate_lookup(entity, raw_df), entity.columns
        )

    department_rejections, aisle_rejections = run_concurrently(
        silver.spark,
        [
            partial(build_lookup, DEPARTMENTS, entities.DEPARTMENTS, raw.departments),
            partial(build_lookup, AISLES, entities.AISLES, raw.aisles),
        ],
    )
    validated_df = cleaning.validate_products(
        raw.products, silver.read(DEPARTMENTS.name), silver.read(AISLES.name)
    )
    return (
        department_rejections
        | aisle_rejections
        | _publish_valid_rows(silver, PRODUCTS, validated_df, cleaning.PRODUCT_COLUMNS)
    )


def _build_orders(silver: TableStore, raw: RawTables) -> RejectionsByEntity:
    view = cleaning.SilverView(raw)
    output_df = union_all([view.orders, cleaning.select_rejections(view.judged_orders)])
    return {
        ORDERS.name: silver.replace_setting_aside(ORDERS, output_df, cleaning.REJECTION)
    }


def build_parent_tables(lakehouse: Lakehouse) -> RejectionsByEntity:
    """Overwrite the four parent tables of order lines and return the rejected rows for each."""
    builders = (_build_product_dimensions, _build_orders)
    dimension_rejections, order_rejections = run_concurrently(
        lakehouse.spark,
        (
            partial(builder, lakehouse.silver, lakehouse.raw_tables())
            for builder in builders
        ),
    )
    return dimension_rejections | order_rejections


def build(lakehouse: Lakehouse) -> None:
    """Rebuild all silver tables from bronze, writing parent tables before child tables."""
    silver = lakehouse.silver
    raw = lakehouse.raw_tables()
    rejections, lines = run_concurrently(
        lakehouse.spark,
        [
            lambda: build_parent_tables(lakehouse),
            lambda: cleaning.prevalidate_order_lines(raw.order_lines),
        ],
    )
    validated_df = cleaning.join_parent_tables(
        lines, silver.read(ORDERS.name), silver.read(PRODUCTS.name)
    )
    rejections |= _publish_valid_rows(
        silver, ORDER_LINES, validated_df, cleaning.LINE_COLUMNS
    )
    silver.replace(
        QUARANTINE, cleaning.build_quarantine_rows(rejections, lakehouse.run_id)
    )


def run(lakehouse: Lakehouse) -> dict[str, int]:
    """Build silver, then log and return the row count per table."""
    build(lakehouse)
    return lakehouse.silver.report_row_counts(table.name for table in TABLES)


def reconcile_row_counts(lakehouse: Lakehouse) -> DataFrame:
    """Return bronze, silver and quarantine row counts per entity. Silver plus quarantine should equal bronze."""
    raw = lakehouse.raw_tables()
    silver = lakehouse.silver
    entity_names = [entity.name for entity in entities.ENTITIES]
    bronze_counts, silver_counts, quarantine_counts = run_concurrently(
        lakehouse.spark,
        [
            lambda: count_rows({name: getattr(raw, name) for name in entity_names}),
            lambda: count_rows({name: silver.read(name) for name in entity_names}),
            lambda: dict(
                silver.read(QUARANTINE.name).groupBy("entity").count().collect()
            ),
        ],
    )
    return create_small_df(
        lakehouse.spark,
        [
            (
                name,
                bronze_counts[name],
                silver_counts[name],
                quarantine_counts.get(name, 0),
            )
            for name in entity_names
        ],
        "entity string, bronze_rows bigint, silver_rows bigint, quarantined_rows bigint",
    )
