"""Run saved and ad-hoc read-only SQL queries against a table source."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

import pandas as pd
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, Row, SparkSession

from basketflow.errors import MissingTableError, InvalidQueryError, summarize_error
from basketflow.functions.sql import identifier
from basketflow.runtime import cached, run_concurrently
from basketflow.sources.files import Location
from basketflow.sources.inputs import TableSource

SAVED_PREVIEW_ROWS = 10
AD_HOC_ROWS = 25

_SUFFIX = ".sql"
_CLOSING_SEMICOLON = re.compile(r";(?=(?:\s|;|--[^\n]*+|(?>/\*.*?\*/))*+\Z)", re.DOTALL)


class QuerySummary(NamedTuple):
    query_name: str
    row_count: int
    preview_rows: int
    preview: str


def load_saved_queries(
    spark: SparkSession, folder: str | None = None
) -> dict[str, str]:
    """Return the SQL of each ``.sql`` file in ``folder``, keyed by file stem. Defaults to the built-in analyses."""
    if folder is None:
        files = sorted(
            (resources.files("basketflow") / "analyses").iterdir(),
            key=lambda file: file.name,
        )
    else:
        location = Location(spark, folder)
        files = [location / name for name in location.children()]
    sql_files = (file for file in files if file.name.endswith(_SUFFIX))
    return {
        file.name.removesuffix(_SUFFIX): file.read_bytes().decode("utf-8-sig")
        for file in sql_files
    }


def read_only_query(source: TableSource, text: str) -> DataFrame:
    """Return the result of a single SELECT against the tables in ``source``.

    The SQL is wrapped in parentheses, where Spark's grammar only accepts a query, so any write statement is
    rejected at parse time. Tables are bound for this query only and leave no temporary views in the session.
    This prevents accidental writes; it is not a sandbox for untrusted SQL.
    """
    available_tables = source.names()
    tokens = set(re.findall(r"\w+", text.lower()))
    referenced_tables = [name for name in available_tables if name.lower() in tokens]
    ctes = ", ".join(
        f"{identifier(name)} AS (TABLE {{table{index}}})"
        for index, name in enumerate(referenced_tables)
    )
    query_body = _CLOSING_SEMICOLON.sub("", text)
    if referenced_tables:
        query_body = query_body.replace("{", "{{").replace("}", "}}")
    try:
        return source.spark.sql(
            f"{'WITH' if referenced_tables else ''} {ctes} (\n{query_body}\n)",
            **{
                f"table{index}": source.read(name)
                for index, name in enumerate(referenced_tables)
            },
        )
    except ParseException as error:
        raise InvalidQueryError(
            f"Only a single read-only query can be run. {summarize_error(error)}"
        ) from None
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            raise MissingTableError(
                error.getMessageParameters()["relationName"], available_tables
            ) from None
        raise InvalidQueryError(summarize_error(error)) from None


def run_analysis(source: TableSource, name: str) -> DataFrame:
    """Run a built-in analysis by name and return its result."""
    return read_only_query(source, load_saved_queries(source.spark)[name])


def _format_text_table(rows: Sequence[Row], columns: list[str]) -> str:
    return (
        pd.DataFrame(rows, columns=columns, dtype=object).to_string(index=False)
        if rows
        else "No rows."
    )


def run_ad_hoc_query(source: TableSource, text: str) -> str:
    """Run a query and return its first ``AD_HOC_ROWS`` rows as a text table."""
    result_df = read_only_query(source, text)
    return _format_text_table(result_df.take(AD_HOC_ROWS), result_df.columns)


def summarize_saved_queries(
    source: TableSource, folder: str | None = None
) -> list[QuerySummary]:
    """Fully execute each saved query once and return its row count and a preview of its first rows."""

    def summarize_query(name: str, df: DataFrame) -> QuerySummary:
        with cached(df):
            row_count = df.count()
            preview_rows = df.take(SAVED_PREVIEW_ROWS)
        return QuerySummary(
            name,
            row_count,
            len(preview_rows),
            _format_text_table(preview_rows, df.columns),
        )

    # Binding a query drops temporary views, which makes Spark invalidate unmaterialized caches on the same tables.
    # Bind all queries before running any of them, so that none is recomputed for its preview.
    results = {
        name: read_only_query(source, text)
        for name, text in load_saved_queries(source.spark, folder).items()
    }
    return run_concurrently(
        source.spark,
        (partial(summarize_query, name, df) for name, df in results.items()),
    )
