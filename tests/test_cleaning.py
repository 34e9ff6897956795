"""Tests for type casting, validation rules, deduplication and quarantine. All invalid values are synthetic."""

import json
from collections import Counter

from pyspark.sql import functions as F

from basketflow.operators import cleaning, entities, star_schema
from basketflow.operators.cleaning import SilverView
from basketflow.operators.duplicates import (
    deduplicate,
    flag_duplicates,
    flag_skewed_duplicates,
)
from basketflow.sources.landing import (
    AISLES,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)
from tests.support import shop
from tests.support.answers import assert_same_rows, collect_row_counts

VALID_ORDER = ("1", "1", "prior", "1", "3", "08", None)


def count_rejection_reasons(validated_df):
    return Counter((tuple(row.raw), row.reason) for row in validated_df.collect())


def silver(spark, *exports):
    return SilverView(shop.raw_tables(spark, *exports))


def test_order_rejection_reason_is_first_failed_rule(spark):
    expected = {
        VALID_ORDER: None,
        (" 2.0", "+01", " TRAIN ", "2e0", "6.9", "23", "30.0"): None,
        (None, "x", "prior", "1", "3", "8", None): "missing:order_id",
        ("order_id", None, "prior", "1", "3", "8", None): "invalid_type:order_id",
        ("3", "  ", "prior", "1", "3", "8", None): "missing:user_id",
        ("4", "1", "prior", "3000000000", "3", "8", None): "invalid_type:order_number",
        ("5", "1", "nope", "1", "3", None, None): "missing:order_hour_of_day",
        (
            "6",
            "1",
            "nope",
            "1",
            "3",
            "8",
            "soon",
        ): "invalid_type:days_since_prior_order",
        ("7", "1", None, "0", "3", "8", None): "invalid_eval_set",
        ("8", "1", "prior", "0", "7", "8", None): "invalid_order_number",
        ("9", "1", "prior", "1", "7", "24", None): "invalid_order_dow",
        ("10", "1", "prior", "1", "3", "24", "31"): "invalid_order_hour",
        ("11", "1", "prior", "2", "3", "8", "30.5"): "invalid_days_since_prior",
        ("12", "1", "prior", "2", "3", "8", "NaN"): "invalid_days_since_prior",
        ("1.0", "2", "prior", "1", "3", "8", None): "duplicate:order_id",
    }

    assert count_rejection_reasons(
        silver(spark, {ORDERS.table: list(expected)}).judged_orders
    ) == Counter(expected.items())


def test_deduplication_keeps_earliest_valid_row(spark):
    invalid_export = {DEPARTMENTS.table: [("1", " ")]}
    corrected_export = {DEPARTMENTS.table: [("1", " tea "), ("1", " tea ")]}
    renamed_export = {DEPARTMENTS.table: [("01", "coffee"), ("2", "tea")]}

    view = silver(spark, invalid_export, corrected_export, renamed_export)

    assert collect_row_counts(view.departments) == Counter([(1, "tea"), (2, "tea")])
    assert collect_row_counts(
        cleaning.filter_rejected_rows(view.judged_departments).select(
            "source_file", "reason"
        )
    ) == Counter(
        [
            ("week-0.csv", "missing:department"),
            ("week-1.csv", "duplicate:department_id"),
            ("week-2.csv", "duplicate:department_id"),
        ]
    )


def test_product_foreign_keys_are_checked_before_deduplication(spark):
    expected = {
        ("1", "A", "9", "9"): "unknown_department",
        ("1", "B", "9", "1"): "unknown_aisle",
        ("1", "C\u00a0 ", "1", "1"): None,
        ("1", "c", "1", "1"): "duplicate:product_id",
        ("2", "", "1", "1"): "missing:product_name",
        ("3", "D", "n/a", None): "invalid_type:aisle_id",
    }

    view = silver(spark, shop.make_catalogue() | {PRODUCTS.table: list(expected)})

    assert count_rejection_reasons(view.judged_products) == Counter(expected.items())
    assert collect_row_counts(view.products) == Counter(
        [(1, "C\u00a0", 1, "aisle 1", 1, "fruit")]
    )


def test_order_lines_are_deduplicated_before_orphan_check(spark):
    expected = {
        ("1", "1", "10", "0"): None,
        ("1", "1", "2", "0"): "duplicate:order_line",
        ("1", "2", "0", "7"): "invalid_reordered",
        ("1", "2", "0", "1"): "invalid_add_to_cart_order",
        ("1", "2", "3", "1"): None,
        ("1", "99", "4", "0"): "orphan:product_id",
        ("2", "99", "1", "0"): "orphan:order_id",
        ("2", "99", "2", "0"): "duplicate:order_line",
        ("1", "3", "5", None): "missing:reordered",
        (None, None, None, None): "missing:order_id",
    }
    orders = [VALID_ORDER, ("2", "1", "prior", "2", "3", "no hour", "4")]

    view = silver(
        spark,
        shop.make_catalogue()
        | {ORDERS.table: orders, PRIOR_LINES.table: list(expected)},
    )

    assert count_rejection_reasons(view.judged_order_lines) == Counter(expected.items())


def test_deduplication_prefers_prior_line_over_identical_train_line(spark):
    lines = dict.fromkeys(
        [TRAIN_LINES.table, PRIOR_LINES.table], [("1", "1", "1", "0")]
    )

    view = silver(spark, shop.make_catalogue() | {ORDERS.table: [VALID_ORDER]} | lines)

    assert collect_row_counts(
        view.order_lines.select("source_split", "department_name")
    ) == Counter([("prior", "bread")])


def test_quarantine_preserves_raw_values(spark):
    invalid_rows = [(None, ' "é\\\n😀 '), ("x", None)]

    quarantined_rows = (
        silver(spark, {AISLES.table: invalid_rows}).quarantine("run-7").collect()
    )

    assert Counter(
        tuple(json.loads(row.raw_record).items()) for row in quarantined_rows
    ) == Counter(tuple(zip(AISLES.columns, row, strict=True)) for row in invalid_rows)
    assert {(row.entity, row.source_file, row.run_id) for row in quarantined_rows} == {
        ("aisles", "week-0.csv", "run-7")
    }


def test_standard_and_skew_aware_deduplication_reject_same_rows(spark):
    df = spark.range(0, 600, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("key"),
        F.pmod(F.hash("id"), 40).alias("age"),
        F.when(F.col("id") % 7 == 0, "faulty").alias("reason"),
    )

    flagged_df = flag_duplicates(df, ["key"], ["age"], "copy")

    assert_same_rows(flag_skewed_duplicates(df, ["key"], ["age"], "copy"), flagged_df)
    expected = collect_row_counts(
        df.filter("reason IS NULL").groupBy("key").agg(F.min("age"))
    )
    assert (
        collect_row_counts(cleaning.select_valid_rows(flagged_df, ["key", "age"]))
        == expected
    )
    assert (
        collect_row_counts(
            deduplicate(
                cleaning.select_valid_rows(df, ["key", "age"]), ["key"], ["age"]
            )
        )
        == expected
    )


def test_warehouse_load_casts_without_dropping_rows_or_trimming(spark):
    order = ("8.7", "x", " Prior", "0", "7", "", "NaN")
    raw = shop.raw_tables(spark, {ORDERS.table: [order, order]})

    typed_df = star_schema.cast_raw_columns(entities.ORDERS, raw.orders)

    assert collect_row_counts(typed_df) == {(8, None, " Prior", 0, 7, None, None): 2}
