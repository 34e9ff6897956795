"""Tests for TableStore: atomic writes, constraints and catalog registration."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketflow.errors import (
    BasketflowError,
    ConstraintViolationError,
    MissingTableError,
)
from basketflow.runtime import create_small_df
from basketflow.sources.tables import TABLE_FORMATS, Table, TableStore
from tests.support import shop

NUMBERS_TABLE = Table("numbers", "Some of the shop's numbers.")
DIGITS_TABLE = Table(
    "numbers", "Single digits.", {"not_negative": "n >= 0", "small": "n < 10"}
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def make_numbers_df(spark, *values):
    return create_small_df(spark, [(value,) for value in values], "n int")


def collect_value_counts(df):
    return Counter(value for (value,) in df.collect())


@pytest.mark.parametrize("table_format", TABLE_FORMATS)
def test_table_can_be_overwritten_from_itself_and_reopened(
    spark, tmp_path, table_format
):
    store = TableStore(spark, str(tmp_path), table_format)
    original_df = store.replace(NUMBERS_TABLE, make_numbers_df(spark, 1, 1, None))

    store.replace(NUMBERS_TABLE, original_df.select((F.col("n") + 1).alias("n")))

    assert collect_value_counts(TableStore(spark, str(tmp_path)).read("numbers")) == {
        2: 2,
        None: 1,
    }
    assert collect_value_counts(original_df) == {1: 2, None: 1}


def test_append_rejects_different_file_format(spark, store):
    store.replace(NUMBERS_TABLE, make_numbers_df(spark, 1))

    with pytest.raises(BasketflowError, match="Cannot add orc files"):
        TableStore(spark, store.location.path, "orc").append(
            NUMBERS_TABLE, make_numbers_df(spark, 2)
        )


def test_constraint_violation_rejects_entire_write(spark, store):
    store.replace(DIGITS_TABLE, make_numbers_df(spark, 0, 9, None))

    with pytest.raises(ConstraintViolationError, match="small") as exc_info:
        store.replace(DIGITS_TABLE, make_numbers_df(spark, 1, 10, 11))

    assert exc_info.value.violations == {"small": 2}
    assert collect_value_counts(store.read("numbers")) == {0: 1, 9: 1, None: 1}


def test_stored_constraints_apply_to_writers_that_do_not_declare_them(spark, store):
    store.replace(DIGITS_TABLE, make_numbers_df(spark, 1))

    with pytest.raises(ConstraintViolationError, match="not_negative"):
        store.append(NUMBERS_TABLE, make_numbers_df(spark, -1))


def test_failed_write_leaves_table_unchanged_and_writable(spark, store):
    store.replace(NUMBERS_TABLE, make_numbers_df(spark, 1))
    with pytest.raises(PySparkException):
        store.replace(
            NUMBERS_TABLE,
            spark.range(4).select((1 / F.col("id")).cast("int").alias("n")),
        )
    assert collect_value_counts(store.read("numbers")) == {1: 1}

    store.append(NUMBERS_TABLE, make_numbers_df(spark, 2))

    assert collect_value_counts(store.read("numbers")) == {1: 1, 2: 1}


def test_append_is_idempotent_per_batch(spark, store):
    for batch_label in ("first", "second", "second"):
        store.append(NUMBERS_TABLE, make_numbers_df(spark, 7), batch_label)

    assert store.report_row_counts(["numbers"]) == {"numbers": 2}


def test_replace_partitions_overwrites_only_listed_partitions(spark, store):
    partition_expr = F.floor(F.col("n") / 10)
    store.replace_partitions(
        NUMBERS_TABLE,
        make_numbers_df(spark, 1, 11, 21, 31, 41),
        partition_expr,
        range(5),
    )

    store.replace_partitions(
        NUMBERS_TABLE, make_numbers_df(spark, 12), partition_expr, [1, 2]
    )

    assert sorted(collect_value_counts(store.read("numbers"))) == [1, 12, 31, 41]
    assert sorted(collect_value_counts(store.read("numbers", [1, 3, 7]))) == [12, 31]


def test_only_folders_without_current_rows_are_unused(spark, store):
    store.replace(NUMBERS_TABLE, make_numbers_df(spark, 1))
    store.replace(NUMBERS_TABLE, make_numbers_df(spark, 2))
    store.append(NUMBERS_TABLE, make_numbers_df(spark, 3))

    (unused_folder,) = store.unused_folders("numbers")

    assert Path(unused_folder).exists()
    assert not any(unused_folder in file for file in store.read("numbers").inputFiles())


def test_missing_table_error_lists_available_tables(spark, store):
    store.replace(NUMBERS_TABLE, make_numbers_df(spark))

    with pytest.raises(
        MissingTableError, match="no table letters. Available tables: numbers"
    ):
        store.read("letters")


def test_catalog_view_returns_current_rows_and_is_read_only(spark, tmp_path):
    silver = shop.lakehouse(spark, tmp_path).silver
    qualified_name = silver.schema.qualified("numbers")
    silver.replace(DIGITS_TABLE, make_numbers_df(spark, 1))

    silver.append(NUMBERS_TABLE, make_numbers_df(spark, 2))

    assert collect_value_counts(spark.table(qualified_name)) == {1: 1, 2: 1}
    assert (
        spark.catalog.getTable(qualified_name).description == NUMBERS_TABLE.description
    )
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())[
            "constraint.small"
        ]
        == "n < 10"
    )
    with pytest.raises(PySparkException):
        spark.sql(f"INSERT INTO {qualified_name} VALUES (99)")


def test_catalog_view_is_empty_after_last_partition_is_cleared(spark, tmp_path):
    silver = shop.lakehouse(spark, tmp_path).silver

    for df in (make_numbers_df(spark, 1), make_numbers_df(spark)):
        silver.replace_partitions(NUMBERS_TABLE, df, F.col("n"), [1])

    view_df = spark.table(silver.schema.qualified("numbers"))
    assert view_df.isEmpty() and view_df.dtypes == [("n", "int")]


def test_dropped_catalog_view_is_restored_from_files(spark, tmp_path):
    silver = shop.lakehouse(spark, tmp_path).silver
    silver.replace(NUMBERS_TABLE, make_numbers_df(spark, 1))
    spark.sql(f"DROP VIEW {silver.schema.qualified('numbers')}")

    shop.lakehouse(spark, tmp_path).enter_in_catalog()

    assert collect_value_counts(spark.table(silver.schema.qualified("numbers"))) == {
        1: 1
    }


@pytest.mark.parametrize("table_format", ["orc", "json"])
def test_managed_tables_support_any_format_and_enforce_constraints(
    spark, tmp_path, table_format
):
    store = replace(
        shop.lakehouse(spark, tmp_path), table_format=table_format, managed=True
    ).silver
    with pytest.raises(MissingTableError):
        store.read("numbers")

    store.replace(DIGITS_TABLE, make_numbers_df(spark, 1))
    store.replace(DIGITS_TABLE, make_numbers_df(spark, 2, 2))
    store.append(DIGITS_TABLE, make_numbers_df(spark, 3))
    with pytest.raises(ConstraintViolationError):
        store.replace(DIGITS_TABLE, make_numbers_df(spark, 10))

    assert collect_value_counts(spark.table(store.schema.qualified("numbers"))) == {
        2: 2,
        3: 1,
    }
    assert store.inventory().collect() == [
        ("numbers", "MANAGED", table_format, True, 3)
    ]
