"""Table-level data quality checks.

A suite computes each table's metrics in one aggregation, combines them into a single row and compares them with their
bounds, so it runs as one Spark query regardless of the number of checks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from basketflow.functions.sql import literal
from basketflow.operators.entities import ENTITIES
from basketflow.operators.kpis import TOP_PRODUCT_RANKS
from basketflow.operators.summaries import combine_single_rows
from basketflow.runtime import union_all
from basketflow.sources.inputs import RawTables, Warehouse

ERROR, WARN = "error", "warn"
SHARE_TOLERANCE_PCT = 0.5

TableReader = Callable[[str], DataFrame]
Bound = str | float | None


@dataclass(frozen=True)
class GateThresholds:
    """Quality gate thresholds for the silver tables of a complete, valid export."""

    min_orders: int = 3_000_000
    max_quarantine_pct: float = 0.1
    departments: int = 21
    aisles: int = 134
    min_weekday_match_pct: float = 50.0


@dataclass(frozen=True)
class Check:
    """A check that passes if ``observed`` is within its inclusive bounds. ``details`` explains a failure.

    By default, it reads the metric with the same name as the check, which counts violating rows and must be 0.
    """

    name: str
    table: str
    severity: str
    details: str
    observed: str | None = None
    at_least: Bound = 0
    at_most: Bound = 0

    def expecting(
        self,
        observed: str,
        at_least: Bound = None,
        at_most: Bound = None,
        exactly: Bound = None,
    ) -> Check:
        """Return a copy with a new observed expression and bounds, each a number or SQL over the metrics."""
        if exactly is not None:
            at_least = at_most = exactly
        return replace(self, observed=observed, at_least=at_least, at_most=at_most)

    def as_struct(self) -> str:
        at_least, at_most = (
            "NULL" if bound is None else bound
            for bound in (self.at_least, self.at_most)
        )
        fields = {
            "check_name": literal(self.name),
            "table_name": literal(self.table),
            "severity": literal(self.severity),
            "details": literal(self.details),
            "observed": f"coalesce(double({self.observed or self.name}), 0D)",
            "at_least": f"double({at_least})",
            "at_most": f"double({at_most})",
        }
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"


def evaluate_checks(checks: Iterable[Check], *metric_dfs: DataFrame) -> DataFrame:
    """Return one row per check: ``check_name, table_name, severity, details, observed, expected, passed, status``."""
    structs = ", ".join(check.as_struct() for check in checks)
    lower_sql, upper_sql = (
        f"format_number({bound}, '0.######')" for bound in ("at_least", "at_most")
    )
    passed_sql = "(observed BETWEEN at_least AND at_most) IS NOT FALSE"
    return (
        combine_single_rows(*metric_dfs)
        .selectExpr(f"inline(array({structs}))")
        .selectExpr(
            "* EXCEPT (at_least, at_most)",
            f"if(at_least = at_most, '= ' || {lower_sql}, concat_ws(' and ', '>= ' || {lower_sql}, '<= ' || {upper_sql})) AS expected",
            f"{passed_sql} AS passed",
            f"CASE WHEN {passed_sql} THEN 'PASS' WHEN severity = '{ERROR}' THEN 'FAIL' ELSE 'WARN' END AS status",
        )
    )


_ORDER_MEASURES = (
    "count(*) - count(DISTINCT order_id) AS orders_order_id_unique",
    "count_if(order_number = 1 AND days_since_prior IS NOT NULL) AS first_orders_have_no_gap",
    "count_if(order_number > 1 AND days_since_prior IS NULL) AS repeat_orders_have_gap",
)
# count(DISTINCT ...) ignores rows with a null key column, so each such row counts as a duplicate.
_LINE_KEY_MEASURE = (
    "count(*) - count(DISTINCT order_id, product_id) AS order_lines_key_unique"
)


def _build_key_checks(orders_table: str, lines_table: str) -> list[Check]:
    return [
        Check("orders_order_id_unique", orders_table, ERROR, "An order id repeats."),
        Check(
            "order_lines_key_unique",
            lines_table,
            ERROR,
            "An order holds a product twice, or a line has no key.",
        ),
        Check(
            "first_orders_have_no_gap",
            orders_table,
            WARN,
            "A first order counts days since an earlier one.",
        ),
        Check(
            "repeat_orders_have_gap",
            orders_table,
            WARN,
            "A later order has no gap, so its date comes out too early.",
        ),
        Check(
            "test_orders_have_no_lines",
            lines_table,
            WARN,
            "The export should hold no lines of test orders.",
        ),
    ]


def _build_completeness_checks(thresholds: GateThresholds) -> Iterator[Check]:
    for name in (entity.name for entity in ENTITIES):
        reconciliation_check = Check(
            f"{name}_reconciled_bronze_to_silver",
            name,
            ERROR,
            "Cleaning lost or multiplied rows.",
        )
        yield reconciliation_check.expecting(
            f"{name} + quarantined_{name}", exactly=f"bronze_{name}"
        )
    for name in ("orders", "order_lines", "products"):
        rate_check = Check(
            f"{name}_quarantine_rate_pct",
            name,
            ERROR,
            "More rejects than stray faults would explain.",
        )
        yield rate_check.expecting(
            f"try_divide(100D * quarantined_{name}, bronze_{name})",
            at_most=thresholds.max_quarantine_pct,
        )
    for name, expected in (
        ("departments", thresholds.departments),
        ("aisles", thresholds.aisles),
    ):
        yield Check(
            f"{name}_count", name, WARN, "The shop's layout has changed."
        ).expecting(name, exactly=expected)
    volume_check = Check(
        "orders_min_volume", "orders", ERROR, "Part of the export seems to be missing."
    )
    yield volume_check.expecting("orders", at_least=thresholds.min_orders)


def _build_consistency_checks(thresholds: GateThresholds) -> list[Check]:
    weekday_check = Check(
        "est_date_matches_order_dow_pct",
        "orders",
        WARN,
        "Estimated dates drift off their weekdays.",
    )
    return [
        Check(
            "order_lines_fully_enriched",
            "order_lines",
            ERROR,
            "A line has no department, date or weekday.",
        ),
        Check(
            "order_lines_split_matches_order",
            "order_lines",
            ERROR,
            "A line came in the other split's file.",
        ),
        weekday_check.expecting(
            "try_divide(100D * on_their_weekday, orders)",
            at_least=thresholds.min_weekday_match_pct,
        ),
    ]


def _count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    tagged = union_all(
        df.selectExpr(f"{position} AS position")
        for position, df in enumerate(tables.values())
    )
    return tagged.selectExpr(
        *(
            f"count_if(position = {position}) AS {name}"
            for position, name in enumerate(tables)
        )
    )


def run_silver_checks(
    bronze: RawTables, read_silver: TableReader, thresholds: GateThresholds
) -> DataFrame:
    """Check the silver tables for completeness, uniqueness and consistency before gold is built from them."""
    names = [entity.name for entity in ENTITIES]
    tables = {name: read_silver(name) for name in names}
    not_enriched = (
        "department_name IS NULL OR est_order_date IS NULL OR order_dow IS NULL"
    )
    return evaluate_checks(
        [
            *_build_completeness_checks(thresholds),
            *_build_key_checks("orders", "order_lines"),
            *_build_consistency_checks(thresholds),
        ],
        _count_table_rows(
            tables | {f"bronze_{name}": getattr(bronze, name) for name in names}
        ),
        read_silver("quarantine").selectExpr(
            *(f"count_if(entity = '{name}') AS quarantined_{name}" for name in names)
        ),
        tables["orders"].selectExpr(
            *_ORDER_MEASURES,
            "count_if(dayofweek(est_order_date) - 1 = order_dow) AS on_their_weekday",
        ),
        tables["order_lines"].selectExpr(
            f"count_if({not_enriched}) AS order_lines_fully_enriched",
            "count_if(source_split IS DISTINCT FROM eval_set) AS order_lines_split_matches_order",
            "count_if(eval_set = 'test') AS test_orders_have_no_lines",
        ),
        # Computed separately from the other line metrics, so the one large shuffle contains only the key columns.
        tables["order_lines"].selectExpr(_LINE_KEY_MEASURE),
    )


def gold_checks(silver_lines: DataFrame, read_gold: TableReader) -> DataFrame:
    """Reconcile the persisted gold tables with the silver order lines they were built from."""
    daily_table = "department_daily_demand"
    kpi_table = "department_kpis"
    top_table = "top_products_by_department"
    items_check = Check(
        "daily_demand_reconciled_to_silver",
        daily_table,
        ERROR,
        "Daily demand does not count each line once.",
    )
    share_check = Check(
        "volume_share_sums_to_100",
        kpi_table,
        ERROR,
        "The shares miss the whole by more than rounding.",
    )
    coverage_check = Check(
        "kpis_cover_all_departments",
        kpi_table,
        ERROR,
        "A department has no row, or more than one.",
    )
    rank_check = Check(
        "top_products_rank_le_3", top_table, ERROR, "The top list reaches too far down."
    )
    return evaluate_checks(
        [
            items_check.expecting("items", exactly="silver_lines"),
            Check(
                "daily_demand_non_negative",
                daily_table,
                ERROR,
                "A day has negative demand.",
            ),
            share_check.expecting(
                "shares",
                at_least=100 - SHARE_TOLERANCE_PCT,
                at_most=100 + SHARE_TOLERANCE_PCT,
            ),
            coverage_check.expecting("kpi_rows", exactly="silver_departments"),
            rank_check.expecting("last_rank", at_most=TOP_PRODUCT_RANKS),
        ],
        silver_lines.selectExpr(
            "count(*) AS silver_lines",
            "count(DISTINCT department_name) AS silver_departments",
        ),
        read_gold(daily_table).selectExpr(
            "sum(items) AS items", "count_if(items < 0) AS daily_demand_non_negative"
        ),
        read_gold(kpi_table).selectExpr(
            "round(sum(volume_share_pct), 2) AS shares", "count(*) AS kpi_rows"
        ),
        read_gold(top_table).selectExpr("max(rank) AS last_rank"),
    )


def warehouse_sanity_checks(warehouse: Warehouse) -> DataFrame:
    """Check for null names, null weekdays and orphaned rows. Duplicate parent rows do not inflate the counts."""
    known_orders = warehouse.orders.select("order_id").distinct()
    orphan_item_counts = (
        warehouse.items.groupBy("order_id")
        .count()
        .join(known_orders, "order_id", "left_anti")
    )
    orphan_products = warehouse.products.join(
        warehouse.departments, "department_id", "left_anti"
    )
    return evaluate_checks(
        [
            Check(
                "products_with_null_name",
                "dim_products",
                WARN,
                "Top lists count these products as one.",
            ),
            Check(
                "orders_with_null_dow",
                "fact_orders",
                WARN,
                "These orders belong to no weekday.",
            ),
            Check(
                "items_without_order",
                "fact_order_items",
                WARN,
                "Analyses by day or hour lose these lines.",
            ),
            Check(
                "products_without_department",
                "dim_products",
                WARN,
                "No department gets these products' sales.",
            ),
        ],
        warehouse.products.selectExpr(
            "count_if(product_name IS NULL) AS products_with_null_name"
        ),
        warehouse.orders.selectExpr(
            "count_if(order_dow IS NULL) AS orders_with_null_dow"
        ),
        orphan_item_counts.selectExpr("sum(count) AS items_without_order"),
        orphan_products.selectExpr("count(*) AS products_without_department"),
    )


def warehouse_key_checks(warehouse: Warehouse) -> DataFrame:
    """Run the quality gate's key uniqueness, order interval and test split checks on the uncleaned warehouse."""
    test_orders = warehouse.orders.filter("eval_set = 'test'")
    test_item_counts = (
        warehouse.items.groupBy("order_id")
        .count()
        .join(test_orders, "order_id", "left_semi")
    )
    return evaluate_checks(
        _build_key_checks("fact_orders", "fact_order_items"),
        warehouse.orders.selectExpr(*_ORDER_MEASURES),
        warehouse.items.selectExpr(_LINE_KEY_MEASURE),
        test_item_counts.selectExpr("sum(count) AS test_orders_have_no_lines"),
    )
