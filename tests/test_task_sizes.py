"""Tests that task sizes stay bounded as order lines grow, without changing results. All rows are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from basketflow.operators import cleaning, demand, skew, star_schema
from basketflow.runtime import materialize
from basketflow.sources.inputs import Warehouse
from tests.support import shop
from tests.support.answers import assert_same_rows
from tests.support.session import NO_BROADCAST_CONF, configured, get_query_plan

LINES, TASK_ROWS = 48_000, 3000


@pytest.fixture
def shrink_tasks(monkeypatch):
    def lower_thresholds():
        monkeypatch.setattr(skew, "ROWS_PER_TASK", TASK_ROWS)
        monkeypatch.setattr(skew, "SMALL_LOOKUP_ROWS", 10)

    return lower_thresholds


@pytest.fixture
def warehouse(spark):
    """Build a skewed warehouse where one product has a third of the lines, with duplicates and null or unknown IDs."""
    items_df = spark.range(0, LINES, numPartitions=4).selectExpr(
        "nullif(id DIV 5, 7) AS order_id",
        "nullif(if(id % 3 = 0, 0, id % 499), 11) AS product_id",
        "1 AS add_to_cart_order",
        "int(id % 7 = 0) AS is_reordered",
    )
    orders = [(n, n // 9, "prior", n % 9 + 1, n % 7, 9, 5.0) for n in range(9000)]
    tables = {
        "fact_order_items": items_df,
        "fact_orders": shop.table(spark, "fact_orders", orders),
        "dim_products": shop.table(
            spark,
            "dim_products",
            [(n, "tea", n % 5 or None, n % 3) for n in range(450)],
        ),
        "dim_departments": shop.table(
            spark, "dim_departments", [(0, "fruit"), (1, "bread")]
        ),
    }
    return Warehouse(tables.get)


def get_max_task_size(df):
    task_sizes_df = (
        materialize(df.withColumn("task", F.spark_partition_id()))
        .groupBy("task")
        .count()
    )
    return max(size for _, size in task_sizes_df.collect())


def get_shuffle_partition_count(column, df):
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({column}#[^)]*, (\d+)\)", get_query_plan(df)
            ),
        )
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_spreads_hot_key_and_matches_plain_join(
    warehouse, shrink_tasks, how
):
    items_df = warehouse.items
    lookup_with_duplicates_df = warehouse.products.union(
        warehouse.products.filter("product_id < 2")
    )
    shrink_tasks()
    (profile,) = skew.profile_keys(items_df, "product_id")

    joined_df = skew.skew_aware_join(
        items_df, lookup_with_duplicates_df, "product_id", profile, "order_id", how
    )

    assert_same_rows(
        joined_df, items_df.join(lookup_with_duplicates_df, "product_id", how)
    )
    assert get_max_task_size(joined_df) < LINES / 4


def test_aisle_breakdown_scales_shuffle_partitions_with_line_count(
    warehouse, shrink_tasks
):
    expected_df = demand.department_aisle_breakdown(warehouse)
    shrink_tasks()

    breakdown_df = demand.department_aisle_breakdown(warehouse)

    assert (
        get_shuffle_partition_count("product_id", breakdown_df)
        > 0.8 * LINES / TASK_ROWS
    )
    assert_same_rows(breakdown_df, expected_df)


def to_raw_lines(items_df):
    string_df = items_df.select(
        *(F.col(name).cast("string") for name in items_df.columns)
    )
    lineage_columns = {
        "source_file": F.lit("week-0.csv"),
        "ingested_at": F.lit(0),
        "source_split": F.lit("prior"),
    }
    return materialize(
        string_df.withColumnRenamed("is_reordered", "reordered").withColumns(
            lineage_columns
        )
    )


def test_line_validation_spreads_hot_key_across_join_tasks(
    spark, warehouse, shrink_tasks
):
    tables = to_raw_lines(warehouse.items), warehouse.orders, warehouse.products
    expected_df = cleaning.validate_order_lines(*tables)
    shrink_tasks()

    with configured(spark, NO_BROADCAST_CONF):
        validated_df = cleaning.validate_order_lines(*tables)
        assert get_max_task_size(validated_df) < LINES / 6

    columns = [
        "order_id",
        "product_id",
        "reordered",
        "user_id",
        "department_id",
        "reason",
    ]
    assert_same_rows(validated_df.select(columns), expected_df.select(columns))


def test_duplicate_detection_keeps_task_size_bounded(warehouse, shrink_tasks):
    shrink_tasks()

    assert (
        get_max_task_size(
            cleaning.prevalidate_order_lines(to_raw_lines(warehouse.items)).rows
        )
        < 1.5 * TASK_ROWS
    )


def test_order_line_diff_scales_shuffle_partitions_with_line_count(
    warehouse, shrink_tasks
):
    cleaned_df = warehouse.items.withColumnRenamed("is_reordered", "reordered").dropna()
    expected_df = star_schema.diff_order_lines(warehouse.items, cleaned_df)
    shrink_tasks()

    diff_df = star_schema.diff_order_lines(warehouse.items, cleaned_df)

    assert get_shuffle_partition_count("order_id", diff_df) > 0.8 * LINES / TASK_ROWS
    assert_same_rows(diff_df, expected_df)


def test_weekly_trend_scales_shuffle_partitions_with_line_count(
    warehouse, shrink_tasks
):
    expected_df = demand.product_weekly_trend(warehouse)
    shrink_tasks()

    trend_df = demand.product_weekly_trend(warehouse)

    assert (
        min(
            get_shuffle_partition_count("order_id", trend_df),
            get_shuffle_partition_count("product_id", trend_df),
        )
        > 0.8 * LINES / TASK_ROWS
    )
    assert_same_rows(trend_df, expected_df)
