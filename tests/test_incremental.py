"""Tests that incrementally merging batches into daily demand matches a full rebuild."""

from datetime import timedelta

import pytest

from basketflow.operators import kpis
from basketflow.operators.cleaning import SilverView
from basketflow.operators.order_dates import with_estimated_dates
from basketflow.plans.lakehouse import bronze, gold, incremental
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.sources.landing import (
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    SOURCES,
)
from basketflow.sources.tables import TableStore
from tests.support import shop
from tests.support.answers import assert_same_rows, collect_row_counts

FIRST_WEEK_EXPORT = shop.make_catalogue() | {
    PRODUCTS.table: [(1, "Apple", 1, 1), (2, "Soap", 1, 4)],
    ORDERS.table: [
        (1, 1, "prior", 1, 0, 9, None),
        (3, 1, "prior", 3, 0, 9, 3),
        (5, 2, "prior", 1, 2, 9, None),
    ],
    PRIOR_LINES.table: [
        (1, 1, 1, 0),
        (1, 2, 2, 0),
        (2, 1, 1, 1),
        (3, 1, 1, 1),
        (5, 1, 1, 0),
        (5, 3, 2, 0),
    ],
}
# Late-arriving data: an order shifts order 3's date; a product and a department resolve orphans; one line is resent.
SECOND_WEEK_EXPORT = {
    ORDERS.table: [(2, 1, "prior", 2, 4, 9, 4)],
    PRODUCTS.table: [(3, "Pear", 1, 1)],
    DEPARTMENTS.table: [(4, "household")],
    PRIOR_LINES.table: [(1, 1, 1, 1)],
}


def test_late_arriving_data_restates_past_days_exactly_once(spark):
    lakehouse = Lakehouse.scratch(spark)
    source_tables = shop.raw_tables(spark, FIRST_WEEK_EXPORT, SECOND_WEEK_EXPORT)
    for source in SOURCES.values():
        lakehouse.bronze.replace(
            bronze.table_for_source(source), source_tables.read(source.table)
        )
    raw = lakehouse.raw_tables()
    store = lakehouse.gold
    before_df = incremental.refresh_daily_demand(store, raw, shop.FIRST_LOAD_TIME)

    exit_code = shop.run_command(lakehouse, "refresh-demand")

    after_df = store.read(gold.DAILY_DEMAND.name)
    assert exit_code == 0
    assert_same_rows(
        after_df, kpis.department_daily_demand(SilverView(raw).order_lines)
    )
    changes_df = incremental.diff_daily_demand(before_df, after_df).select(
        "department", "change", "items_before", "items"
    )
    assert collect_row_counts(changes_df) == {
        ("fruit", "insert", 0, 1): 2,
        ("fruit", "delete", 1, 0): 1,
        ("fruit", "update", 1, 2): 1,
        ("household", "insert", 0, 1): 1,
    }
    rerun_df = incremental.refresh_daily_demand(
        store, raw, shop.FIRST_LOAD_TIME + timedelta(weeks=1)
    )
    assert sorted(rerun_df.inputFiles()) == sorted(after_df.inputFiles())


def test_retry_of_failed_merge_estimates_dates_only_for_affected_customers(
    spark, monkeypatch
):
    late_order_export = {ORDERS.table: SECOND_WEEK_EXPORT[ORDERS.table]}
    store = TableStore.scratch(spark)
    raw = shop.raw_tables(spark, FIRST_WEEK_EXPORT, late_order_export)
    incremental.refresh_daily_demand(store, raw, shop.FIRST_LOAD_TIME)
    user_ids_per_call = []

    def fail_on_first_call(orders_df, split_customers):
        user_ids_per_call.append({row.user_id for row in orders_df.collect()})
        if len(user_ids_per_call) == 1:
            raise OSError("stopped")
        return with_estimated_dates(orders_df, split_customers)

    monkeypatch.setattr(incremental, "with_estimated_dates", fail_on_first_call)
    with pytest.raises(OSError, match="stopped"):
        incremental.refresh_daily_demand(store, raw, raw.last_load_time())
    merged_df = incremental.refresh_daily_demand(store, raw, raw.last_load_time())

    assert set.union(*user_ids_per_call) == {1}
    assert_same_rows(
        merged_df, kpis.department_daily_demand(SilverView(raw).order_lines)
    )


def test_reloaded_rows_are_not_double_counted(spark):
    store = TableStore.scratch(spark)
    before_df = incremental.refresh_daily_demand(
        store, shop.raw_tables(spark, FIRST_WEEK_EXPORT), shop.FIRST_LOAD_TIME
    )
    reloaded = shop.raw_tables(spark, {}, FIRST_WEEK_EXPORT)

    assert_same_rows(
        incremental.refresh_daily_demand(store, reloaded, reloaded.last_load_time()),
        before_df,
    )


def test_refresh_snapshot_is_isolated_from_concurrent_appends(spark):
    lakehouse = Lakehouse.scratch(spark)
    orders_df = shop.raw_tables(spark, FIRST_WEEK_EXPORT).orders
    lakehouse.bronze.append(bronze.table_for_source(ORDERS), orders_df)
    raw = lakehouse.raw_tables()
    assert raw.orders.count() == 3

    lakehouse.bronze.append(bronze.table_for_source(ORDERS), orders_df)

    assert (
        raw.as_of(shop.FIRST_LOAD_TIME).orders.count(),
        lakehouse.raw_tables().orders.count(),
    ) == (3, 6)
