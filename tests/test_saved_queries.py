"""Tests for read-only execution of saved and ad-hoc SQL queries."""

import pytest

from basketflow import cli
from basketflow.errors import MissingTableError, InvalidQueryError
from basketflow.plans.saved_queries import read_only_query, summarize_saved_queries
from basketflow.sources.tables import Table, TableStore


@pytest.fixture(scope="module")
def source(spark):
    store = TableStore.scratch(spark)
    store.replace(Table("numbers", "The numbers below 100."), spark.range(100))
    return store


@pytest.mark.parametrize(
    "text",
    [
        "-- How many; really?\nSELECT count(*) FROM numbers; -- all of them\n",
        "/* nested */ WITH even AS (SELECT * FROM NUMBERS WHERE id % 2 = 0) SELECT 2 * count(*) FROM even;;",
        "SELECT count(*) FROM `numbers` WHERE '{drop; table}' <> ';'",
        "SELECT 98 + length('{}')",
    ],
)
def test_accepts_comments_semicolons_and_braces(source, text):
    assert read_only_query(source, text).first()[0] == 100


@pytest.mark.parametrize(
    "text",
    [
        "DROP TABLE numbers",
        "SELECT 1; DROP TABLE numbers",
        "WITH copy AS (SELECT * FROM numbers) INSERT OVERWRITE DIRECTORY '{folder}' USING csv SELECT * FROM copy",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING csv (SELECT * FROM numbers",
        "CREATE TEMPORARY VIEW left_behind AS SELECT 1",
        "SET spark.sql.shuffle.partitions = 1",
        "",
    ],
)
def test_rejects_anything_but_a_single_read_only_query(spark, source, tmp_path, text):
    with pytest.raises(InvalidQueryError):
        read_only_query(source, text.format(folder=tmp_path / "out"))

    assert not (tmp_path / "out").exists()
    assert not spark.catalog.tableExists(
        "left_behind"
    ) and not spark.catalog.tableExists("numbers")


def test_unknown_table_error_lists_available_tables(source):
    with pytest.raises(MissingTableError, match="letters.*Available tables: numbers"):
        read_only_query(source, "SELECT * FROM letters")


def test_unknown_column_error_is_single_line_and_names_column(source):
    with pytest.raises(InvalidQueryError, match=r"\A.*`letter`.*\Z"):
        read_only_query(source, "SELECT letter FROM numbers")


def test_summarizes_each_sql_file_with_full_count_and_ordered_preview(source, tmp_path):
    (tmp_path / "falling.sql").write_text("SELECT id FROM numbers ORDER BY id DESC;")
    (tmp_path / "none.sql").write_text("SELECT id FROM numbers WHERE id < 0")
    (tmp_path / "notes.txt").write_text("not a query")

    descending_summary, empty_summary = summarize_saved_queries(source, str(tmp_path))

    assert descending_summary[:3] == ("falling", 100, 10)
    assert descending_summary.preview.split() == ["id", *map(str, range(99, 89, -1))]
    assert empty_summary == ("none", 0, 0, "No rows.")


def test_ad_hoc_query_shows_at_most_25_rows(spark, source, capsys):
    assert (
        cli.main(
            [
                "sql",
                "SELECT id FROM numbers ORDER BY id",
                "--input",
                source.location.path,
            ],
            spark,
        )
        == 0
    )

    assert capsys.readouterr().out.split() == ["id", *map(str, range(25))]
