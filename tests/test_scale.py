"""Scalability tests covering query plans, data skew and the shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from basketflow import runtime
from basketflow.errors import BasketflowError
from basketflow.operators import cleaning
from basketflow.operators.id_spans import build_id_range_filter
from basketflow.operators.order_dates import with_estimated_dates
from basketflow.operators.skew import has_hot_key, detect_hot_keys
from basketflow.queries import forecasts, lakehouse, monitoring, warehouse
from basketflow.queries.cleaning import silver_order_lines, silver_view
from tests.support import shop
from tests.support.session import NO_BROADCAST_CONF, configured, get_query_plan

SKEWED_TABLE_ROWS = 60_000
# Disable AQE partition coalescing so that shuffle partition sizes show how a key was distributed.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_key():
    return F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))


@pytest.mark.parametrize(
    "query",
    [
        silver_order_lines,
        lakehouse.gold_peak_order_hours,
        warehouse.department_volume_share,
        warehouse.headline_kpis,
        warehouse.orphan_order_items,
        warehouse.department_aisle_breakdown,
        warehouse.customer_reorder_profile,
        warehouse.product_weekly_trend,
        warehouse.top_products_approx,
        forecasts.series_zero_fill,
        forecasts.trend_weekly_forecast,
        monitoring.incident_reports,
    ],
)
def test_plan_requires_no_broadcast_cross_join_or_python_udf(spark, small_data, query):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(query(spark, small_data))

    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan)


def test_analysis_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = get_query_plan(
        warehouse.reorder_interval_by_department(spark, small_data), "formatted"
    )

    assert "ReadSchema: struct<order_id:bigint,days_since_prior:double>" in plan
    assert "ReadSchema: struct<product_id:bigint,department_id:bigint>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(days_since_prior\)", plan)


def test_top_products_applies_window_group_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(warehouse.top_products_by_department(spark, small_data)),
    )


def test_join_to_small_product_table_does_not_shuffle_order_lines(spark, small_data):
    assert "hashpartitioning(product_id" not in get_query_plan(
        warehouse.warehouse_daily_demand(spark, small_data)
    )


def test_deduplication_and_order_join_share_one_shuffle(spark, small_data):
    view = silver_view(spark, small_data)
    orders_df = runtime.materialize(view.orders)
    products_df = runtime.materialize(view.products)

    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(
            cleaning.validate_order_lines(view.raw.order_lines, orders_df, products_df)
        )

    # One exchange for each side of the two joins.
    assert plan.count("Exchange hashpartitioning") == 4


def test_only_frequent_non_null_keys_are_detected_as_hot(spark):
    df = spark.range(SKEWED_TABLE_ROWS)
    keys = make_skewed_key(), F.nullifzero(make_skewed_key()), F.col("id") % 100

    assert detect_hot_keys(df, *keys) == [True, False, False]
    assert not has_hot_key(df.limit(0), "id")


@pytest.mark.parametrize("step", [1, 30_011, 2**50 + 7])
def test_id_range_filter_covers_batch_with_bounded_number_of_ranges(spark, step):
    batch_df = spark.range(-50, 50).select(
        F.nullifzero(F.col("id") * step).alias("order_id")
    )

    range_filter = build_id_range_filter(batch_df)

    assert (
        batch_df.where(range_filter).count() == 99
        and str(range_filter).count("BETWEEN") <= 32
    )
    assert batch_df.where(build_id_range_filter(batch_df.limit(0))).isEmpty()


def test_skewed_duplicate_orders_are_distributed_across_partitions_without_row_loss(
    spark,
):
    template = (
        shop.table(
            spark, "orders_raw", shop.make_raw_rows([(0, 1, "prior", 1, 0, 9, 7)])
        )
        .first()
        .asDict()
    )
    columns = {name: F.lit(value) for name, value in template.items()}
    raw_df = spark.range(0, SKEWED_TABLE_ROWS, numPartitions=24).withColumns(
        columns | {"order_id": make_skewed_key().cast("string")}
    )

    with configured(spark, NO_COALESCE_CONF):
        validated_df = runtime.materialize(
            cleaning.validate_orders(raw_df).withColumn("task", F.spark_partition_id())
        )

    assert dict(validated_df.groupBy("reason").count().collect()) == {
        None: 40_001,
        "duplicate:order_id": 19_999,
    }
    assert (
        max(size for _, size in validated_df.groupBy("task").count().collect())
        < SKEWED_TABLE_ROWS / 4
    )


def test_skewed_customer_orders_are_distributed_across_partitions(spark):
    orders_df = spark.range(SKEWED_TABLE_ROWS).select(
        F.col("id").alias("order_id"),
        make_skewed_key().alias("user_id"),
        F.lit(1).alias("order_number"),
        F.lit(0).alias("order_dow"),
        F.lit(1.0).alias("days_since_prior"),
    )

    with configured(spark, NO_COALESCE_CONF):
        dated_df = runtime.materialize(
            with_estimated_dates(orders_df).withColumn("task", F.spark_partition_id())
        )

    num_partitions, num_dates = (
        dated_df.where("user_id = 0")
        .agg(F.count_distinct("task"), F.count_distinct("est_order_date"))
        .first()
    )
    assert num_partitions > 1 and num_dates == SKEWED_TABLE_ROWS / 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = runtime.materialize(spark.range(3)).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_staged_batch_is_cleaned_up_after_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())

    with pytest.raises(OSError, match="3 rows"), runtime.staged(
        spark.range(3)
    ) as staged_df:
        assert set(checkpoint_dir.iterdir()) > paths_before
        raise OSError(f"stopped after {staged_df.count()} rows")

    assert set(checkpoint_dir.iterdir()) == paths_before


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/on/one/machine"},
        sparkContext=stub_context,
    )

    with pytest.raises(BasketflowError, match="spark.checkpoint.dir"):
        runtime.create_scratch_dir(stub_session, "rows")
