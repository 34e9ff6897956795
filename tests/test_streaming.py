"""Tests for the streaming jobs under restarts, replays and late data. All invalid rows are synthetic."""

import re
from collections import Counter
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from basketflow.operators.anomalies import EVALUATION_COLUMNS
from basketflow.operators.cleaning import SilverView
from basketflow.plans.lakehouse import bronze, silver
from basketflow.sources.inputs import FORECAST_FEED
from basketflow.sources.landing import ORDERS, PRIOR_LINES, TRAIN_LINES
from basketflow.sources.tables import TableStore
from basketflow.streaming import demand, ingest, merge
from basketflow.streaming.feeds import read_feed
from basketflow.streaming.jobs import await_all
from tests.support import shop
from tests.support.answers import assert_same_rows, collect_row_counts
from tests.support.session import NO_BROADCAST_CONF, configured, get_query_plan
from tests.support.shop import day


class StreamingHarness:
    """Input folders and a lakehouse for streaming tests. Each run restarts the job and stops once it has caught up."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.deliveries = count()
        self.lakehouse = shop.lakehouse(spark, folder)

    def deliver(self, table, rows):
        shop.table(self.spark, table, rows).coalesce(1).write.parquet(
            f"{self.folder}/{table}/{next(self.deliveries)}"
        )

    def stream(self, table, *options):
        return read_feed(self.spark, f"{self.folder}/{table}", table, *options)

    def run(self, job, *options):
        assert (
            shop.run_command(
                self.lakehouse, "stream", job, "--feeds", str(self.folder), *options
            )
            == 0
        )

    def forget_last_commit(self):
        """Delete each checkpoint's last commit to simulate a crash after the writes, so Spark replays that batch."""
        for commits_dir in self.folder.glob("lakehouse/*/_checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in [
                *commits_dir.glob(f"{last_batch_id}*"),
                *commits_dir.glob(f".{last_batch_id}.*"),
            ]:
                file.unlink()


@pytest.fixture
def feeds(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def order(order_id, hour):
    return (order_id, 1, "prior", 1, 0, hour, None)


def test_landing_files_are_ingested_into_bronze_exactly_once(feeds):
    def ingest_week(week, orders):
        for source in ingest.STREAMING_SOURCES:
            rows = orders if source is ORDERS else [(1, 1, 1, 0)]
            shop.write_csv(
                feeds.folder / source.table / f"week-{week}.csv", source.columns, rows
            )
        feeds.run("bronze", "--feed-format", "csv", "--run-id", f"run-{week}")

    ingest_week(0, [order(1, 9), order(1, 9)])
    feeds.forget_last_commit()
    ingest_week(1, [order(" ", 9)])

    file_stats = ingest.get_loaded_file_stats(feeds.lakehouse.bronze).collect()
    assert len(file_stats) == 6
    assert {
        Path(row[1]).name: row[2:]
        for row in file_stats
        if row.table_name == ORDERS.table
    } == {
        "week-0.csv": (2, 0),
        "week-1.csv": (1, 1),
    }
    assert collect_row_counts(feeds.lakehouse.raw_tables().orders.select("run_id")) == {
        ("run-0",): 2,
        ("run-1",): 1,
    }


def test_tenth_batch_writes_only_its_own_rows(spark, feeds):
    lakehouse = feeds.lakehouse

    def run_batches(batch_ids):
        for batch_id in batch_ids:
            shop.write_csv(
                feeds.folder / ORDERS.table / f"{batch_id}.csv",
                ORDERS.columns,
                [order(batch_id, 9)] * 2,
            )
            shop.write_csv(
                feeds.folder / FORECAST_FEED / f"{batch_id}.csv",
                EVALUATION_COLUMNS,
                make_high_severity_rows(batch_id),
            )
        ingest_query = ingest.append_to_bronze(
            feeds.stream(ORDERS.table, "csv", 1), lakehouse.bronze, ORDERS
        )
        await_all(
            [
                ingest_query,
                demand.track_anomaly_status(
                    feeds.stream(FORECAST_FEED, "csv", 1), lakehouse.gold
                ),
            ]
        )
        return lakehouse.bronze.read(ORDERS.table), lakehouse.gold.read(
            demand.ALERT_LOG.name
        )

    def make_high_severity_rows(batch_id):
        return shop.make_evaluation_rows(
            [(f"d{batch_id}", 0, 200, 100)] * 2 + [(f"e{batch_id}", 0, 200, 100)]
        )

    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        files_before = [set(df.inputFiles()) for df in run_batches(range(9))]
        metadata_before = lakehouse.bronze.facts(ORDERS.table)
        feeds.forget_last_commit()
        tables_after = run_batches([9])

    for earlier_files, df in zip(files_before, tables_after, strict=True):
        assert df.count() == 20 and earlier_files < set(df.inputFiles())
        assert spark.read.parquet(*set(df.inputFiles()) - earlier_files).count() == 2
    assert lakehouse.bronze.facts(ORDERS.table) == metadata_before


def test_full_reload_replaces_streamed_rows_and_stream_resumes(spark, feeds):
    store = feeds.lakehouse.bronze

    def stream_order(order_id):
        feeds.deliver(ORDERS.table, shop.make_raw_rows([order(order_id, 9)]))
        await_all([ingest.append_to_bronze(feeds.stream(ORDERS.table), store, ORDERS)])

    stream_order(1)
    store.replace(
        bronze.table_for_source(ORDERS),
        store.read(ORDERS.table).replace("1", "2", "order_id"),
    )
    stream_order(3)

    for df in (
        store.read(ORDERS.table),
        spark.table(store.schema.qualified(ORDERS.table)),
    ):
        assert collect_row_counts(df.select("order_id")) == Counter([("2",), ("3",)])


def test_upsert_keeps_latest_valid_order_regardless_of_arrival_time(feeds):
    feeds.deliver(
        ORDERS.table,
        shop.make_raw_rows(
            [order(1, 10), order(2, 10), order(3, 10), order(2**40, 99)], week=1
        ),
    )
    feeds.run("orders")
    feeds.forget_last_commit()
    feeds.deliver(
        ORDERS.table, shop.make_raw_rows([order(1, 9), order(2**40, 9)], week=0)
    )
    feeds.deliver(
        ORDERS.table, shop.make_raw_rows([order("2.0", 11), order(3, 99)], week=2)
    )

    feeds.run("orders", "--files-per-batch", "1")

    store = feeds.lakehouse.silver
    order_hours_df = store.read(merge.LIVE_ORDERS.name).select("order_id", "order_hour")
    assert collect_row_counts(order_hours_df) == Counter(
        [(1, 10), (2, 11), (3, 10), (2**40, 9)]
    )
    assert collect_row_counts(
        store.read(merge.ORDER_QUARANTINE.name).select("reason")
    ) == {("invalid_order_hour",): 2}


def test_merged_lines_match_batch_job_when_delivered_out_of_order(spark, feeds):
    parent_tables = shop.make_catalogue() | {
        ORDERS.table: [order(1, 9), order(5_000_000, 9)]
    }
    first_export = {
        PRIOR_LINES.table: [(1, 1, 1, 0), (7, 1, 1, 0), (1, "x", 2, 0)],
        TRAIN_LINES.table: [(1, 2, 2, 1)],
    }
    second_export = {
        PRIOR_LINES.table: [(1, 1, 9, 1), (7, 1, 9, 1), (5_000_000, 1, 1, 0)],
        TRAIN_LINES.table: [(1, 99, 3, 0)],
    }
    raw = shop.raw_tables(spark, parent_tables | first_export, second_export)
    store = feeds.lakehouse.silver
    silver.build_parent_tables(replace(feeds.lakehouse, external_bronze=raw))

    for week, export in ((1, second_export), (0, first_export)):
        feeds.forget_last_commit()
        for table, rows in export.items():
            feeds.deliver(table, shop.make_raw_rows(rows, week))
        feeds.run("lines")

    batch_view = SilverView(raw)
    assert_same_rows(
        store.read(merge.LIVE_LINES.name).select(*batch_view.order_lines.columns),
        batch_view.order_lines,
    )
    rejected_df = merge.get_rejected_lines(store)
    assert_same_rows(
        rejected_df, batch_view.quarantine("any").select(*rejected_df.columns)
    )


def test_new_keys_and_duplicates_do_not_rewrite_existing_files(spark):
    store = TableStore.scratch(spark)
    silver_view = SilverView(
        shop.raw_tables(
            spark,
            shop.make_catalogue() | {ORDERS.table: [order(n, 9) for n in (1, 2, 3)]},
        )
    )
    store.replace(silver.PRODUCTS, silver_view.products)
    store.replace(silver.ORDERS, silver_view.orders)

    def merge_and_list_files(batch_label, order_ids):
        export = {
            ORDERS.table: [order(n, 9) for n in order_ids],
            PRIOR_LINES.table: [(n, 1, 1, 0) for n in order_ids],
        }
        raw = shop.raw_tables(spark, export)
        merge.merge_orders_batch(store, raw.orders, batch_label)
        merge.merge_lines_batch(store, raw.order_lines, batch_label)
        tables = (merge.LIVE_ORDERS, merge.LIVE_LINES, merge.ORPHAN_QUARANTINE)
        return {
            file for table in tables for file in store.read(table.name).inputFiles()
        }

    assert merge_and_list_files("first", [1, 7]) < merge_and_list_files(
        "second", [1, 2, 3]
    )

    assert collect_row_counts(
        store.read(merge.LIVE_LINES.name).select("order_id")
    ) == Counter([(1,), (2,), (3,)])
    assert store.read(merge.LIVE_ORDERS.name).count() == 4
    next_batch_df = shop.raw_tables(
        spark, {PRIOR_LINES.table: [(5_000_000, 1, 1, 0), (5_000_009, 1, 1, 0)]}
    ).order_lines
    plan = get_query_plan(merge.validate_lines_batch(store, next_batch_df), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_id,5000000\), LessThanOrEqual",
        plan,
    )


def test_partition_rewrite_does_not_shuffle_retained_lines(spark, monkeypatch):
    store, plans = TableStore.scratch(spark), {}
    silver_view = SilverView(
        shop.raw_tables(spark, shop.make_catalogue() | {ORDERS.table: [order(1, 9)]})
    )
    store.replace(silver.PRODUCTS, silver_view.products)
    store.replace(silver.ORDERS, silver_view.orders)
    weekly_exports = {PRIOR_LINES.table: [(1, 1, 7, 0)]}, {
        PRIOR_LINES.table: [(1, 1, 1, 0), (1, 2, 2, 0)]
    }
    lines_df = shop.raw_tables(spark, *weekly_exports).order_lines
    original_save = store._save

    def capture_plan_and_save(table, df, *options):
        plans[table.name] = get_query_plan(df)
        return original_save(table, df, *options)

    monkeypatch.setattr(store, "_save", capture_plan_and_save)
    with configured(spark, NO_BROADCAST_CONF):
        for file in ("week-1.csv", "week-0.csv"):
            merge.merge_lines_batch(
                store, lines_df.filter(lines_df.source_file == file), file
            )

    stored_df = store.read(merge.LIVE_LINES.name).select(
        "product_id", "add_to_cart_order"
    )
    assert collect_row_counts(stored_df) == Counter([(1, 7), (2, 2)])
    # The only shuffle is below the union, in the branch for the new lines.
    assert re.findall(r"\bUnion|\bExchange", plans[merge.LIVE_LINES.name]) == [
        "Union",
        "Exchange",
    ]


def test_orphan_line_is_not_lost_when_order_arrives_between_failure_and_replay(
    spark, monkeypatch
):
    store = TableStore.scratch(spark)
    silver_view = SilverView(
        shop.raw_tables(
            spark,
            shop.make_catalogue() | {ORDERS.table: [order(n, 9) for n in (1, 2, 3)]},
        )
    )
    store.replace(silver.PRODUCTS, silver_view.products)
    orders_df = store.replace(silver.ORDERS, silver_view.orders)

    def merge_batch(batch_label, line_order_ids, known_order_ids):
        store.replace(
            silver.ORDERS, orders_df.filter(orders_df.order_id.isin(known_order_ids))
        )
        lines_df = shop.raw_tables(
            spark,
            {PRIOR_LINES.table: [(order_id, 1, 1, 0) for order_id in line_order_ids]},
        ).order_lines
        merge.merge_lines_batch(store, lines_df, batch_label)

    def fail_on_orphan_write(table, *args):
        if table is merge.ORPHAN_QUARANTINE:
            raise OSError("stopped")
        TableStore.replace_partitions(store, table, *args)

    merge_batch("first", line_order_ids=[1, 2], known_order_ids=[3])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store, "replace_partitions", fail_on_orphan_write)
        merge_batch("second", line_order_ids=[3], known_order_ids=[1, 3])
    merge_batch("second", line_order_ids=[3], known_order_ids=[1, 2, 3])

    assert collect_row_counts(
        store.read(merge.LIVE_LINES.name).select("order_id")
    ) == Counter([(1,), (2,), (3,)])
    assert merge.get_rejected_lines(store).isEmpty()


def test_header_mismatch_in_one_feed_stops_all_job_queries(spark, feeds):
    for source in ingest.STREAMING_SOURCES:
        header = reversed(source.columns) if source is TRAIN_LINES else source.columns
        shop.write_csv(
            feeds.folder / source.table / "week-0.csv", list(header), [(1, 1, 1, 0)]
        )

    with pytest.raises(StreamingQueryException, match=TRAIN_LINES.table):
        feeds.run("bronze", "--feed-format", "csv", "--interval", "1 minute")

    assert spark.streams.active == []


def test_per_file_reject_rate_accumulates_across_batches(feeds):
    feeds.deliver(
        ORDERS.table,
        shop.make_raw_rows([order(1, 99)])
        + shop.make_raw_rows([order(1, 99), order(1, 9)], week=1),
    )
    feeds.run("deliveries")
    feeds.forget_last_commit()
    feeds.deliver(ORDERS.table, shop.make_raw_rows([order(1, 9)] * 999))

    feeds.run("deliveries")

    assert collect_row_counts(
        feeds.lakehouse.gold.read(ingest.DELIVERY_QUALITY.name)
    ) == Counter([("week-0.csv", 1000, 1, 0.1, True), ("week-1.csv", 2, 1, 50, False)])


def test_late_line_is_counted_once_on_its_order_date(spark, feeds):
    star_schema = {
        "fact_orders": [
            (1, 1, "prior", 1, 0, 9, None),
            (2, 1, "prior", 2, 0, 9, 28),
            (3, None, "prior", 1, 0, 9, 0),
        ],
        "dim_products": [(1, "Mint", 1, 1), (2, "Stray", 1, None)],
        "dim_departments": [(1, "tea")],
    }
    for name, rows in star_schema.items():
        shop.table(spark, name, rows).write.parquet(
            f"{feeds.folder}/warehouse/{name}.parquet"
        )

    for lines in (
        [(2, 1, 1, None), (3, 1, 1, 1), (None, 1, 1, 1)],
        [(1, 1, 1, 1), (1, 1, 1, 1), (2, 2, 2, 1)],
    ):
        feeds.forget_last_commit()
        feeds.deliver("fact_order_items", lines)
        feeds.run("demand", "--warehouse", f"{feeds.folder}/warehouse")

    first, second = (
        feeds.lakehouse.gold.read(demand.DAILY_DEMAND.name).orderBy("ds").collect()
    )
    assert (first[1:], second[1:], (second.ds - first.ds).days) == (
        ("tea", 2, 2),
        ("tea", 1, 0),
        28,
    )


def test_late_and_duplicate_days_do_not_overwrite_status_or_repeat_alerts(feeds):
    first_batch = [("tea", 5, 200, 100), ("bread", 5, 100, 100)]
    second_batch = [
        ("tea", 5, 200, 100),
        ("tea", 1, 0, 100),
        ("bread", 2, 0, 100),
        ("bread", 9, None, 100),
    ]

    for rows in (first_batch, second_batch):
        feeds.forget_last_commit()
        feeds.deliver(FORECAST_FEED, shop.make_evaluation_rows(rows))
        feeds.run("status")

    status_df = feeds.lakehouse.gold.read(demand.STATUS.name).select(
        "department", "ds", "severity", "high_days"
    )
    assert collect_row_counts(status_df) == Counter(
        [("tea", day(5), "HIGH", 2), ("bread", day(5), "LOW", 1)]
    )
    alerts_df = feeds.lakehouse.gold.read(demand.ALERT_LOG.name).select(
        "department", "ds"
    )
    assert collect_row_counts(alerts_df) == Counter([("tea", day(5))])
