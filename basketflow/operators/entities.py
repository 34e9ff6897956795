"""Schemas, keys and row-level validation rules for the five entities in the export.

Rules are declarative. To add one, map a rejection reason to its SQL failure condition in an entity's ``rules``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions import parsing
from basketflow.functions.sql import identifier


@dataclass(frozen=True)
class Field:
    """Mapping from a source CSV column to a typed column."""

    source: str
    sql_type: str
    rename: str | None = None
    required: bool = True
    lower_case: bool = False

    @property
    def name(self) -> str:
        return self.rename or self.source

    def parse(self, expr: str) -> str:
        """Return SQL that parses this field from the string-valued SQL expression ``expr``."""
        if self.sql_type == "string":
            return f"lower(trim({expr}))" if self.lower_case else f"trim({expr})"
        return (
            parsing.parse_double(expr)
            if self.sql_type == "double"
            else parsing.parse_integer(expr, self.sql_type)
        )

    def rules(self) -> Iterator[tuple[str, str]]:
        """Yield this field's validation rules as (rejection reason, SQL failure condition) pairs."""
        is_blank = parsing.is_blank(f"raw.{self.source}")
        if self.sql_type == "string":
            if self.required:
                yield f"missing:{self.source}", is_blank
            return
        if self.required:
            yield f"missing:{self.source}", f"{self.name} IS NULL AND {is_blank}"
        yield f"invalid_type:{self.source}", f"{self.name} IS NULL AND NOT {is_blank}"


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the rejection reason of the first failed rule, or null if all rules pass."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return F.expr(f"CASE {when_clauses} END")


@dataclass(frozen=True)
class Entity:
    """A source entity: its fields in CSV order, its key, and the rules checked after the field-level rules."""

    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    duplicate_reason: str
    rules: Mapping[str, str] = field(default_factory=dict)
    # Sort order for deduplication. The raw values break ties, so the result never depends on input row order.
    precedence: tuple[str, ...] = ("source_file", "ingested_at", "raw")

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    def parsed(self, name: str) -> Column:
        """Return an expression that parses the typed column ``name`` directly from a raw row."""
        return next(
            F.expr(column.parse(column.source))
            for column in self.fields
            if column.name == name
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse raw rows into typed columns and add ``reason``, the first validation rule that each row fails.

        The original strings move into the ``raw`` struct. All other columns, such as lineage, pass through.
        """
        source_columns = [column.source for column in self.fields]
        typed_df = raw_df.selectExpr(
            *(
                f"{column.parse(column.source)} AS {column.name}"
                for column in self.fields
            ),
            f"struct({', '.join(source_columns)}) AS raw",
            *(
                identifier(name)
                for name in raw_df.columns
                if name not in source_columns
            ),
        )
        rules = dict(rule for column in self.fields for rule in column.rules()) | dict(
            self.rules
        )
        return typed_df.withColumn("reason", first_failed_rule(rules))


DEPARTMENTS = Entity(
    "departments",
    (
        Field("department_id", "bigint"),
        Field("department", "string", rename="department_name"),
    ),
    keys=("department_id",),
    duplicate_reason="duplicate:department_id",
)

AISLES = Entity(
    "aisles",
    (Field("aisle_id", "bigint"), Field("aisle", "string", rename="aisle_name")),
    keys=("aisle_id",),
    duplicate_reason="duplicate:aisle_id",
)

PRODUCTS = Entity(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_name", "string"),
        Field("aisle_id", "bigint"),
        Field("department_id", "bigint"),
    ),
    keys=("product_id",),
    duplicate_reason="duplicate:product_id",
)

ORDERS = Entity(
    "orders",
    (
        Field("order_id", "bigint"),
        Field("user_id", "bigint"),
        Field("eval_set", "string", required=False, lower_case=True),
        Field("order_number", "int"),
        Field("order_dow", "int"),
        Field("order_hour_of_day", "int", rename="order_hour"),
        Field(
            "days_since_prior_order",
            "double",
            rename="days_since_prior",
            required=False,
        ),
    ),
    keys=("order_id",),
    duplicate_reason="duplicate:order_id",
    rules={
        "invalid_eval_set": "eval_set IS NULL OR eval_set NOT IN ('prior', 'train', 'test')",
        "invalid_order_number": "order_number < 1",
        "invalid_order_dow": "order_dow NOT BETWEEN 0 AND 6",
        "invalid_order_hour": "order_hour NOT BETWEEN 0 AND 23",
        # Spark treats NaN as greater than any number, so this also rejects NaN.
        "invalid_days_since_prior": "days_since_prior NOT BETWEEN 0 AND 30",
    },
)

ORDER_LINES = Entity(
    "order_lines",
    (
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("add_to_cart_order", "int"),
        Field("reordered", "int"),
    ),
    keys=("order_id", "product_id"),
    duplicate_reason="duplicate:order_line",
    rules={
        "invalid_reordered": "reordered NOT IN (0, 1)",
        "invalid_add_to_cart_order": "add_to_cart_order < 1",
    },
    precedence=("source_file", "ingested_at", "raw", "source_split"),
)

ENTITIES = (DEPARTMENTS, AISLES, PRODUCTS, ORDERS, ORDER_LINES)
