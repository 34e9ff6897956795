"""Incremental refresh of daily demand, without cleaning previously loaded orders and lines again.

Every order belongs to exactly one day, so daily demand is additive over orders. Each batch is applied by finding the
affected orders, subtracting their old contribution and adding their new one. To support this, valid, typed orders and
lines are stored as state alongside the demand table. Only the product catalog is cleaned again on each refresh.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators import cleaning, kpis
from basketflow.operators.duplicates import deduplicate
from basketflow.operators.entities import ORDER_LINES, ORDERS, Entity
from basketflow.operators.id_spans import build_id_range_filter
from basketflow.operators.kpis import DAILY_DEMAND_KEYS, DAILY_DEMAND_MEASURES
from basketflow.operators.order_dates import with_estimated_dates
from basketflow.operators.skew import has_hot_key
from basketflow.operators.summaries import combine_by_key
from basketflow.plans.lakehouse.gold import DAILY_DEMAND
from basketflow.runtime import run_concurrently, materialize, staged, union_all
from basketflow.sources.inputs import RawTables, loaded_until
from basketflow.sources.tables import Table, TableStore

log = logging.getLogger(__name__)

_STATE_FOLDER = "_daily_demand_state"
_TYPED_ORDERS = Table("orders", "Every well-formed version of each order.")
_TYPED_LINES = Table("order_lines", "Every well-formed version of each line.")
_PRODUCTS = Table(
    "products",
    "Each product's department as of the last merge, and as of the one before it.",
)


@dataclass(frozen=True)
class _TypedSnapshot:
    """Typed rows as of a timestamp. Deduplicate by key before use, as rows can repeat, e.g. after an interrupted merge."""

    orders: DataFrame
    lines: DataFrame
    products: DataFrame

    @classmethod
    def extended(
        cls, gold: TableStore, raw: RawTables, since: datetime | None, until: datetime
    ) -> _TypedSnapshot:
        """Append rows of ``raw`` loaded after ``since`` to the state, or rebuild it in full if ``since`` is None."""
        store = TableStore(gold.spark, (gold.location / _STATE_FOLDER).path)

        def write_valid_rows(
            table: Table, entity: Entity, rows: DataFrame
        ) -> DataFrame:
            # Stage the typed rows; otherwise Spark re-parses each value for every rule in the filter.
            with staged(
                entity.typed(rows.filter(~loaded_until(since)) if since else rows)
            ) as typed_df:
                valid_df = cleaning.select_valid_rows(
                    typed_df, [*entity.columns, *entity.precedence]
                )
                (store.append if since else store.replace)(
                    table, valid_df.sortWithinPartitions("order_id")
                )
            return store.read(table.name).filter(loaded_until(until))

        def write_product_snapshots() -> DataFrame:
            products = cleaning.SilverView(raw).products
            current_df = products.select(
                "product_id",
                "department_name",
                _timestamp_literal(until).alias("as_of"),
            )
            previous_dfs = (
                [
                    store.read(_PRODUCTS.name).filter(
                        F.col("as_of") == _timestamp_literal(since)
                    )
                ]
                if since
                else []
            )
            return store.replace(_PRODUCTS, union_all([current_df, *previous_dfs]))

        write_tasks = [
            lambda: write_valid_rows(_TYPED_ORDERS, ORDERS, raw.orders),
            lambda: write_valid_rows(_TYPED_LINES, ORDER_LINES, raw.order_lines),
            write_product_snapshots,
        ]
        return cls(*run_concurrently(gold.spark, write_tasks))

    def products_at(self, timestamp: datetime) -> DataFrame:
        return self.products.filter(
            F.col("as_of") == _timestamp_literal(timestamp)
        ).drop("as_of")


def _timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat())


def _estimate_order_dates(
    order_versions: DataFrame, has_customer_skew: bool
) -> DataFrame:
    orders = deduplicate(order_versions, ORDERS.keys, ORDERS.precedence).select(
        *ORDERS.columns
    )
    return with_estimated_dates(orders, has_customer_skew).select(
        "order_id", "user_id", "est_order_date"
    )


def _compute_daily_demand(
    line_versions: DataFrame, dated_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order lines into daily demand. ``line_versions`` must include every line of the orders it covers."""
    lines = deduplicate(line_versions, ORDER_LINES.keys, ORDER_LINES.precedence)
    return kpis.department_daily_demand(
        lines.join(dated_orders, "order_id").join(products, "product_id")
    )


def _semi_join(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    return rows.join(keys_df.select(key), key, "left_semi")


def _find_changed_orders(state: _TypedSnapshot, since: datetime) -> DataFrame:
    """Return ids of orders that were newly loaded, have new lines, or contain a product whose department changed."""
    changed_products = materialize(
        state.products.groupBy("product_id", "department_name")
        .count()
        .filter("count = 1")
    )
    is_new = ~loaded_until(since)
    change_dfs = [
        state.orders.filter(is_new),
        state.lines.filter(is_new),
        _semi_join(state.lines, "product_id", changed_products),
    ]
    return materialize(union_all(df.select("order_id") for df in change_dfs).distinct())


def _find_affected_orders(state: _TypedSnapshot, since: datetime) -> DataFrame:
    """Return changed orders and orders whose estimated date shifted, with ``before`` and ``after`` dates (null if none).

    Dates are estimated only for the customers of changed orders. Versions of an order can have different customers,
    so all versions of those customers' orders are deduplicated first.
    """
    changed_orders = _find_changed_orders(state, since)
    customers = materialize(
        _semi_join(state.orders, "order_id", changed_orders)
        .select("user_id")
        .distinct()
    )
    order_versions = materialize(
        _semi_join(
            state.orders,
            "order_id",
            materialize(_semi_join(state.orders, "user_id", customers)),
        )
    )
    has_customer_skew = has_hot_key(order_versions, "user_id")
    snapshots = {
        "before": order_versions.filter(loaded_until(since)),
        "after": order_versions,
    }
    dated_snapshots = {
        name: _semi_join(
            _estimate_order_dates(df, has_customer_skew), "user_id", customers
        )
        for name, df in snapshots.items()
    }
    date_dfs = [
        df.select("order_id", F.col("est_order_date").alias(name))
        for name, df in dated_snapshots.items()
    ]
    orders = combine_by_key(
        ["order_id"], *date_dfs, changed_orders.withColumn("touched", F.lit(True))
    )
    return materialize(orders.filter("touched OR before IS DISTINCT FROM after"))


def _apply_demand_delta(
    stored_demand: DataFrame, state: _TypedSnapshot, since: datetime, until: datetime
) -> DataFrame:
    """Return demand as of ``until`` by applying the changes loaded after ``since`` to ``stored_demand``."""
    affected_orders = _find_affected_orders(state, since)
    lines = materialize(
        _semi_join(
            state.lines.filter(build_id_range_filter(affected_orders)),
            "order_id",
            affected_orders,
        )
    )

    def compute_contribution(date_column: str, timestamp: datetime) -> DataFrame:
        dated_orders = affected_orders.select(
            "order_id", F.col(date_column).alias("est_order_date")
        ).dropna()
        return _compute_daily_demand(
            lines.filter(loaded_until(timestamp)),
            dated_orders,
            state.products_at(timestamp),
        )

    retractions = compute_contribution("before", since).withColumns(
        {name: -F.col(name) for name in DAILY_DEMAND_MEASURES}
    )
    totals = (F.sum(name).alias(name) for name in DAILY_DEMAND_MEASURES)
    combined_df = union_all(
        [stored_demand, retractions, compute_contribution("after", until)]
    )
    return combined_df.groupBy(*DAILY_DEMAND_KEYS).agg(*totals).filter("items > 0")


def _format_watermark(raw: RawTables, timestamp: datetime) -> str:
    return f"{timestamp.isoformat()} {raw.as_of(timestamp).row_count()}"


def _read_watermark(gold: TableStore, raw: RawTables) -> datetime | None:
    """Return the stored demand's watermark timestamp, or None if it is missing or its raw row count no longer matches."""
    watermark = gold.facts(DAILY_DEMAND.name).get("batch")
    if watermark is None:
        return None
    timestamp = datetime.fromisoformat(watermark.split()[0])
    return timestamp if _format_watermark(raw, timestamp) == watermark else None


def refresh_daily_demand(
    gold: TableStore, raw: RawTables, until: datetime
) -> DataFrame:
    """Refresh the stored daily demand with the raw rows loaded up to ``until`` and return it.

    The table is published together with a watermark containing that timestamp and the raw row count. Repeated calls
    are therefore idempotent, and an interrupted refresh restarts from the last published table. If the row count no
    longer matches, e.g. after a full reload of bronze, the table is recomputed in full.
    """
    since, new_watermark = run_concurrently(
        gold.spark,
        [lambda: _read_watermark(gold, raw), lambda: _format_watermark(raw, until)],
    )
    if since is not None and since >= until:
        return gold.read(DAILY_DEMAND.name)
    state = _TypedSnapshot.extended(gold, raw.as_of(until), since, until)
    if since is None:
        log.info("Computing %s in full", DAILY_DEMAND.name)
        dated_orders = _estimate_order_dates(
            state.orders, has_hot_key(state.orders, "user_id")
        )
        demand = _compute_daily_demand(
            state.lines, dated_orders, state.products_at(until)
        )
    else:
        log.info("Merging the rows loaded after %s into %s", since, DAILY_DEMAND.name)
        demand = _apply_demand_delta(gold.read(DAILY_DEMAND.name), state, since, until)
    return gold.replace(DAILY_DEMAND, demand, batch=new_watermark)


def diff_daily_demand(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return department-days that differ between two snapshots, labeled ``insert``, ``update`` or ``delete``."""
    old_df = before.select(
        *DAILY_DEMAND_KEYS, F.struct(*DAILY_DEMAND_MEASURES).alias("old")
    )
    new_df = after.select(
        *DAILY_DEMAND_KEYS, F.struct(*DAILY_DEMAND_MEASURES).alias("new")
    )
    changed_df = old_df.join(new_df, DAILY_DEMAND_KEYS, "full").filter(
        "old IS DISTINCT FROM new"
    )
    return changed_df.select(
        *DAILY_DEMAND_KEYS,
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
        .alias("change"),
        F.zeroifnull("old.items").alias("items_before"),
        *(F.zeroifnull(f"new.{name}").alias(name) for name in DAILY_DEMAND_MEASURES),
    )
