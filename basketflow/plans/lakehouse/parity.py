"""Value-level reconciliation of the gold tables against the saved analyses they replace, using the same silver data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.plans import saved_queries, warehouse
from basketflow.plans.lakehouse import gold
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.runtime import union_all
from basketflow.sources.tables import Table

log = logging.getLogger(__name__)

PARITY = Table(
    "analysis_parity",
    "Every value of the saved analyses beside that of the matching gold table.",
)
# Values independently rounded to two decimal places may differ by 0.01.
TOLERANCE = 0.011
_KEY_TYPES = {"department_name": "string", "product_name": "string", "slot": "int"}
_WEEKDAY_COLUMNS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


class SilverStarSchema:
    """Adapter that exposes the silver tables under the warehouse names used by the saved analyses."""

    def __init__(self, lakehouse: Lakehouse):
        self.spark = lakehouse.spark
        self._silver = lakehouse.silver
        self.location = self._silver.location
        self._entities = {
            table.name: entity for entity, table in warehouse.STAR_SCHEMA.items()
        }

    def names(self) -> list[str]:
        return list(self._entities)

    def exists(self, name: str) -> bool:
        return name in self._entities

    def read(self, name: str) -> DataFrame:
        df = self._silver.read(self._entities[name])
        if name == "fact_order_items":
            return df.select(
                "order_id",
                "product_id",
                "add_to_cart_order",
                F.col("reordered").alias("is_reordered"),
            )
        return (
            df.drop("aisle_name", "department_name") if name == "dim_products" else df
        )


def _read_gold_results(lakehouse: Lakehouse) -> dict[str, DataFrame]:
    """Return the equivalent gold data for each saved analysis, using that analysis's measure column names."""
    read_gold = lakehouse.gold.read
    kpis = read_gold(gold.DEPARTMENT_KPIS.name)
    weekday_sums = (
        F.expr(f"sum(if(order_dow = {day}, items, 0)) AS {name}")
        for day, name in enumerate(_WEEKDAY_COLUMNS)
    )
    by_department = read_gold(gold.DEMAND_BY_DOW.name).groupBy("department")
    same_name_tables = (
        gold.BASKET_SIZE_BY_DOW,
        gold.DEMAND_BY_HOUR,
        gold.PEAK_ORDER_HOURS,
        gold.TOP_PRODUCTS,
    )
    return {table.name: read_gold(table.name) for table in same_name_tables} | {
        "reorder_rate_by_department": kpis.withColumnsRenamed(
            {"item_volume": "total_item_orders", "reordered_items": "total_reorders"}
        ),
        "department_volume_share": kpis,
        "reorder_interval_by_department": kpis,
        "dow_demand_by_department": by_department.agg(
            *weekday_sums, F.sum("items").alias("total_demand")
        ),
    }


def _normalize_key_columns(df: DataFrame) -> DataFrame:
    renamed_df = df.withColumnsRenamed(
        {"department": "department_name", "order_hour": "slot", "order_dow": "slot"}
    )
    missing_keys = {
        key: F.lit(None).cast(dtype)
        for key, dtype in _KEY_TYPES.items()
        if key not in renamed_df.columns
    }
    return renamed_df.withColumns(missing_keys).drop(
        "department_id", "rank", "day_name"
    )


def _union_sql_and_gold_values(
    analysis: str, sql_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    normalized_dfs = {
        "sql_value": _normalize_key_columns(sql_df),
        "gold_value": _normalize_key_columns(gold_df),
    }
    measures = [
        name for name in normalized_dfs["sql_value"].columns if name not in _KEY_TYPES
    ]
    measure_columns = [F.col(name).cast("double").alias(name) for name in measures]
    unpivoted_dfs = (
        df.unpivot(list(_KEY_TYPES), measure_columns, "measure", value_column)
        for value_column, df in normalized_dfs.items()
    )
    return union_all(unpivoted_dfs).withColumn("analysis", F.lit(analysis))


def reconcile(lakehouse: Lakehouse) -> DataFrame:
    """Run the saved analyses on silver, store and return their comparison with gold, and log mismatch counts."""
    star_schema = SilverStarSchema(lakehouse)
    values_df = union_all(
        _union_sql_and_gold_values(
            analysis, saved_queries.run_analysis(star_schema, analysis), gold_df
        )
        for analysis, gold_df in _read_gold_results(lakehouse).items()
    )
    sums = (F.sum(column).alias(column) for column in ("sql_value", "gold_value"))
    is_match = F.expr(
        f"coalesce(abs(sql_value - gold_value) <= {TOLERANCE}, sql_value <=> gold_value)"
    )
    comparison_df = (
        values_df.groupBy("analysis", *_KEY_TYPES, "measure")
        .agg(*sums)
        .withColumn("agrees", is_match)
    )
    stored_df = lakehouse.gold.replace(PARITY, comparison_df)
    for analysis, mismatch_count in (
        stored_df.filter("NOT agrees").groupBy("analysis").count().collect()
    ):
        log.warning("Gold disagrees with %s on %d values", analysis, mismatch_count)
    return stored_df
