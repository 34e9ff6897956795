"""Tests for ingesting CSV files from the landing area into bronze. The malformed files are synthetic."""

from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from basketflow.errors import MissingSourcesError
from basketflow.plans.lakehouse import bronze
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.sources.landing import AISLES, PRODUCTS, LandingArea
from tests.support import shop
from tests.support.answers import collect_row_counts


def load(lakehouse, landing_dir, source):
    return bronze.load_source(
        lakehouse, LandingArea(lakehouse.spark, str(landing_dir)), source
    )


def test_load_preserves_special_characters(spark, tmp_path):
    edge_case_rows = [
        ("1", ' 12" Pizza, "large" ', "8.0", " "),
        ("2", "back\\slash\\", "#4", "\u00a0茶😀"),
        ("2", "back\\slash\\", "#4", "\u00a0茶😀"),
        ("#3", '\\",', '"', "NULL"),
        (None, None, None, None),
        PRODUCTS.columns,
    ]
    shop.write_landing_files({PRODUCTS.table: [*edge_case_rows, ("4", "")]}, tmp_path)

    bronze_df = load(Lakehouse.scratch(spark).for_run("run-1"), tmp_path, PRODUCTS)

    assert collect_row_counts(bronze_df.select(*PRODUCTS.columns)) == Counter(
        [*edge_case_rows, ("4", None, None, None)]
    )
    ((source_file, ingested_at, run_id),) = collect_row_counts(
        bronze_df.select("source_file", "ingested_at", "run_id")
    )
    assert (
        source_file.endswith("/products.csv")
        and ingested_at is not None
        and run_id == "run-1"
    )


@pytest.mark.parametrize(
    "header", [("aisle", "aisle_id"), ("aisle_id",), ("aisle_id", "aisle", "floor")]
)
def test_header_mismatch_fails_and_preserves_previous_load(spark, tmp_path, header):
    lakehouse = Lakehouse.scratch(spark)
    source_dir = tmp_path / AISLES.file_name
    shop.write_csv(source_dir / "week-1" / "part.csv", AISLES.columns, [("1", "tea")])
    load(lakehouse, tmp_path, AISLES)
    shop.write_csv(source_dir / "week-2" / "part.csv", header, [("coffee", "2")])

    with pytest.raises((PySparkException, Py4JJavaError), match="week-2"):
        load(lakehouse, tmp_path, AISLES)

    assert collect_row_counts(
        lakehouse.bronze.read(AISLES.table).select("aisle")
    ) == Counter([("tea",)])


def test_archived_files_preserve_lineage_columns(spark, tmp_path):
    archive_dir = (
        tmp_path
        / AISLES.file_name
        / "source_file=in%2Fweek-0.csv"
        / "ingested_at=2025-01-06 05%3A00%3A00"
    )
    shop.write_csv(archive_dir / "part.csv", AISLES.columns, [("1", "tea")])

    assert collect_row_counts(
        LandingArea(spark, str(tmp_path)).read(AISLES.table)
    ) == Counter([("1", "tea", "in/week-0.csv", shop.FIRST_LOAD_TIME)])


def test_missing_sources_raise_before_any_table_is_loaded(spark, tmp_path):
    lakehouse = Lakehouse.scratch(spark)
    (tmp_path / "orders.csv").mkdir()

    with pytest.raises(MissingSourcesError) as exc_info:
        bronze.run(lakehouse, shop.write_landing_files(shop.make_catalogue(), tmp_path))

    assert exc_info.value.missing == [
        "orders.csv",
        "order_products__prior.csv",
        "order_products__train.csv",
    ]
    assert lakehouse.bronze.names() == []
