"""Check the corpus queries on the sample tables against reference SQL and ground-truth labels."""

from functools import partial

import pyarrow.compute as pc
import pytest

from basketflow.llm import queries, queries_sql
from basketflow.runtime import run_concurrently
from tests.support.answers import to_sorted_pandas, assert_same_rows, duckdb_answer

QUERIES = [
    queries.exact_duplicates,
    queries.near_duplicate_groups,
    queries.quality_signals,
    queries.url_verdicts,
    queries.language_predictions,
    queries.license_scan,
    queries.perplexity_quality,
]


@pytest.fixture(scope="module")
def results(spark, small_data):
    def run_query(query):
        return query, query(spark, small_data).toArrow()

    return dict(
        run_concurrently(spark, (partial(run_query, query) for query in QUERIES))
    )


@pytest.fixture(scope="module")
def truth(small_data):
    return to_sorted_pandas(
        duckdb_answer(small_data, "FROM documents LEFT JOIN labels USING (doc_id)"),
        "doc_id",
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.quality_signals, queries_sql.BASE_QUALITY_SIGNALS),
    ],
    ids=["exact_duplicates", "near_duplicate_groups", "quality_signals"],
)
def test_exact_columns_match_reference_sql(results, small_data, query, sql):
    expected = duckdb_answer(small_data, sql)

    assert_same_rows(results[query].select(expected.column_names), expected)


def test_url_rules_match_reference_sql(results, small_data):
    result = results[queries.url_verdicts]
    rule_verdicts = pc.if_else(result["rule"].is_valid(), result["verdict"], None)

    actual = result.select(["page_id", "host", "path", "rule"]).append_column(
        "verdict", rule_verdicts
    )

    assert_same_rows(actual, duckdb_answer(small_data, queries_sql.URL_RULE_MATCHES))


def test_language_predictions_are_accurate_on_held_out_documents(results, truth):
    predictions = to_sorted_pandas(results[queries.language_predictions], "doc_id")

    assert (predictions.lang_pred == truth.lang)[predictions.held_out].mean() > 0.95


def test_license_is_detected_exactly_when_document_has_notice(results, truth):
    scan_results = to_sorted_pandas(results[queries.license_scan], "doc_id")

    assert list(scan_results.license.notna()) == list(
        truth.text.str.contains("icense|rights reserved")
    )


@pytest.mark.parametrize("query", [queries.perplexity_quality, queries.quality_signals])
def test_quality_filters_keep_high_quality_and_drop_most_low_quality_documents(
    results, truth, query
):
    is_kept = to_sorted_pandas(results[query], "doc_id").kept

    assert (
        is_kept[truth.quality == 1].mean() > 0.93
        and is_kept[truth.quality == 0].mean() < 0.5
    )
