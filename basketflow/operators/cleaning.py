"""Cast, validate and deduplicate raw text rows to build the silver tables.

Each ``validate_`` function returns every input row once, cast to its types, with a ``reason`` column holding the first
rule it failed, or null. Rows with a null reason go to silver and the rest to quarantine, so no row is dropped.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.duplicates import flag_duplicates, flag_skewed_duplicates
from basketflow.operators.entities import (
    AISLES,
    DEPARTMENTS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    Entity,
    first_failed_rule,
)
from basketflow.operators.order_dates import with_estimated_dates
from basketflow.operators.skew import KeyProfile, skew_aware_join, profile_keys
from basketflow.runtime import run_concurrently, union_all
from basketflow.sources.inputs import RawTables

PRODUCT_COLUMNS = [
    "product_id",
    "product_name",
    "aisle_id",
    "aisle_name",
    "department_id",
    "department_name",
]
ORDER_COLUMNS = [*ORDERS.columns, "est_order_date"]
LINE_COLUMNS = [
    *ORDER_LINES.columns,
    "source_split",
    *ORDER_COLUMNS[1:],
    *PRODUCT_COLUMNS[1:],
]

REJECTION = "rejection"
# These columns are never null in the silver parent tables, so a null after a left join means the parent is missing.
LOOKUP_VALIDATION_RULES = {
    "unknown_department": "department_name IS NULL",
    "unknown_aisle": "aisle_name IS NULL",
}
ORPHAN_RULES = {
    "orphan:order_id": "user_id IS NULL",
    "orphan:product_id": "department_id IS NULL",
}

# Shuffle and join keys: the actual id for rows that are still valid, an arbitrary value for rejected rows.
_ORDER_KEY = "_order_key"
_PRODUCT_KEY = "_product_key"


def _apply_rejection_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", first_failed_rule(rules)))


def _flag_duplicate_keys(entity: Entity, typed_df: DataFrame) -> DataFrame:
    """Flag all but the first valid row per key as duplicates. Rejected rows never take precedence over valid ones."""
    return flag_skewed_duplicates(
        typed_df, entity.keys, entity.precedence, entity.duplicate_reason
    )


def _validate_partitioned_by_order(
    entity: Entity, raw_df: DataFrame, order_id_profile: KeyProfile
) -> DataFrame:
    """Cast one of the two large entities (orders or order lines) and flag its duplicates.

    Unless an order id is a hot key, this needs a single shuffle of only the raw text, and a later join on
    ``_ORDER_KEY`` reuses the partitioning. Rows with an unparseable id are keyed by input partition to avoid skew.
    """
    if order_id_profile.is_hot:
        # Give each rejected row a unique key. Rows are fully sorted here, so the ids are stable across task retries.
        join_key = F.when(F.isnull("reason"), F.col("order_id")).otherwise(
            F.monotonically_increasing_id()
        )
        return _flag_duplicate_keys(entity, entity.typed(raw_df)).withColumn(
            _ORDER_KEY, join_key
        )
    join_key = F.coalesce(entity.parsed("order_id"), F.spark_partition_id())
    partitioned_df = order_id_profile.deal(
        raw_df.withColumn(_ORDER_KEY, join_key), _ORDER_KEY
    )
    dedup_keys = [_ORDER_KEY, *entity.keys]
    return flag_duplicates(
        entity.typed(partitioned_df),
        dedup_keys,
        entity.precedence,
        entity.duplicate_reason,
    )


def validate_lookup(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Validate a lookup table (departments or aisles). Each row requires an id and a name."""
    return _flag_duplicate_keys(entity, entity.typed(raw_df))


def validate_products(
    raw_df: DataFrame, departments: DataFrame, aisles: DataFrame
) -> DataFrame:
    """Validate products, rejecting those with an unknown department or aisle before deduplicating by id."""
    enriched_df = (
        PRODUCTS.typed(raw_df)
        .join(departments, "department_id", "left")
        .join(aisles, "aisle_id", "left")
    )
    return _flag_duplicate_keys(
        PRODUCTS, _apply_rejection_rules(enriched_df, LOOKUP_VALIDATION_RULES)
    )


def validate_orders(
    raw_df: DataFrame, order_id_profile: KeyProfile | None = None
) -> DataFrame:
    """Validate orders, rejecting those with unparseable or out-of-range values before deduplicating by id."""
    return _validate_partitioned_by_order(
        ORDERS,
        raw_df,
        order_id_profile or profile_keys(raw_df, ORDERS.parsed("order_id"))[0],
    )


class PrevalidatedLines(NamedTuple):
    """Order lines not yet joined to their parent tables, with the key profile of their product ids."""

    rows: DataFrame
    product_ids: KeyProfile


def prevalidate_order_lines(raw_df: DataFrame, *tie_breakers: str) -> PrevalidatedLines:
    """Apply the order line rules that need no other table. A copy of an orphan is therefore flagged as a duplicate.

    ``tie_breakers`` are extra sort columns that decide between otherwise identical rows.
    """
    entity = replace(ORDER_LINES, precedence=(*ORDER_LINES.precedence, *tie_breakers))
    order_id_profile, product_id_profile = profile_keys(
        raw_df, entity.parsed("order_id"), entity.parsed("product_id")
    )
    return PrevalidatedLines(
        _validate_partitioned_by_order(entity, raw_df, order_id_profile),
        product_id_profile,
    )


def join_parent_tables(
    lines: PrevalidatedLines, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Complete :func:`prevalidate_order_lines` with one join per parent table, adding columns and flagging orphans."""
    lines_with_orders = lines.rows.join(
        orders.withColumnRenamed("order_id", _ORDER_KEY), _ORDER_KEY, "left"
    )
    join_key = F.when(F.isnull("reason"), F.col("product_id")).otherwise(
        F.col(_ORDER_KEY)
    )
    keyed_lines = lines_with_orders.withColumn(_PRODUCT_KEY, join_key)
    keyed_products = products.withColumnRenamed("product_id", _PRODUCT_KEY)
    joined_df = skew_aware_join(
        keyed_lines, keyed_products, _PRODUCT_KEY, lines.product_ids, _ORDER_KEY, "left"
    )
    return _apply_rejection_rules(joined_df, ORPHAN_RULES)


def validate_order_lines(
    raw_df: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Validate order lines against all rules and enrich them with their silver order and product columns."""
    return join_parent_tables(prevalidate_order_lines(raw_df), orders, products)


def select_valid_rows(validated_df: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` from the rows that passed all rules."""
    return validated_df.filter("reason IS NULL").select(*columns)


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL")


def build_rejection_struct() -> Column:
    """Build a struct of the quarantine fields for a rejected row, or null for a valid row.

    Null fields are preserved in the raw record, since a missing value is often the reason for the rejection.
    """
    raw_record = F.to_json("raw", {"ignoreNullFields": "false"}).alias("raw_record")
    return F.when(
        F.isnotnull("reason"), F.struct("reason", raw_record, "source_file")
    ).alias(REJECTION)


def select_rejections(validated_df: DataFrame) -> DataFrame:
    """Select the :func:`build_rejection_struct` column for each rejected row."""
    return filter_rejected_rows(validated_df).select(build_rejection_struct())


def build_quarantine_rows(
    rejections_by_entity: Mapping[str, DataFrame], run_id: str
) -> DataFrame:
    """Union the rejections of several entities into the quarantine table's schema."""
    rejections_df = union_all(
        df.select(F.lit(entity).alias("entity"), f"{REJECTION}.*")
        for entity, df in rejections_by_entity.items()
    )
    return rejections_df.withColumns(
        {"run_id": F.lit(run_id), "quarantined_at": F.current_timestamp()}
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Count rejected rows by entity and reason."""
    return quarantine.groupBy("entity", "reason").agg(
        F.count("*").alias("rejected_rows")
    )


class SilverView:
    """The silver tables as lazy DataFrames over the raw tables, for queries that do not need them persisted."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def judged_departments(self) -> DataFrame:
        return validate_lookup(DEPARTMENTS, self.raw.departments)

    @cached_property
    def judged_aisles(self) -> DataFrame:
        return validate_lookup(AISLES, self.raw.aisles)

    @cached_property
    def judged_products(self) -> DataFrame:
        return validate_products(self.raw.products, self.departments, self.aisles)

    @cached_property
    def _order_and_customer_ids(self) -> list[KeyProfile]:
        return profile_keys(
            self.raw.orders, ORDERS.parsed("order_id"), ORDERS.parsed("user_id")
        )

    @cached_property
    def judged_orders(self) -> DataFrame:
        return validate_orders(self.raw.orders, self._order_and_customer_ids[0])

    @cached_property
    def judged_order_lines(self) -> DataFrame:
        raw_lines = self.raw.order_lines
        # Planning the lines and the orders each requires profiling their keys, so build them concurrently.
        builders = [
            lambda: prevalidate_order_lines(raw_lines),
            lambda: self.orders,
            lambda: self.products,
        ]
        return join_parent_tables(*run_concurrently(raw_lines.sparkSession, builders))

    @cached_property
    def departments(self) -> DataFrame:
        return select_valid_rows(self.judged_departments, DEPARTMENTS.columns)

    @cached_property
    def aisles(self) -> DataFrame:
        return select_valid_rows(self.judged_aisles, AISLES.columns)

    @cached_property
    def products(self) -> DataFrame:
        return select_valid_rows(self.judged_products, PRODUCT_COLUMNS)

    @cached_property
    def orders(self) -> DataFrame:
        has_hot_customer = self._order_and_customer_ids[1].is_hot
        return with_estimated_dates(
            select_valid_rows(self.judged_orders, ORDERS.columns), has_hot_customer
        ).drop("approx_date")

    @cached_property
    def order_lines(self) -> DataFrame:
        return select_valid_rows(self.judged_order_lines, LINE_COLUMNS)

    def quarantine(self, run_id: str) -> DataFrame:
        validated_by_entity = {
            DEPARTMENTS.name: self.judged_departments,
            AISLES.name: self.judged_aisles,
            PRODUCTS.name: self.judged_products,
            ORDERS.name: self.judged_orders,
            ORDER_LINES.name: self.judged_order_lines,
        }
        return build_quarantine_rows(
            {
                entity: select_rejections(df)
                for entity, df in validated_by_entity.items()
            },
            run_id,
        )
