"""Tests for exact deduplication with a digest index persisted across batches and sessions."""

import re

from basketflow.llm.exact_dedup import DigestIndex, deduplicate
from tests.llm import corpus
from tests.support.session import get_query_plan


def collect_dedup_results(result):
    return {
        doc_id: (row.keep_id, row.group_size, row.kept)
        for doc_id, row in corpus.collect_by_doc_id(result).items()
    }


def test_incremental_dedup_prefers_indexed_documents_and_is_idempotent(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path), buckets=3)
    first_df = deduplicate(
        corpus.documents(spark, corpus.rows(["Été", "été", "ÉTé", "a b"])), index
    )
    index.close()
    reopened_index = DigestIndex.open(spark, str(tmp_path))
    next_batch_df = corpus.documents(spark, corpus.rows(["A B", "a  b"], 10))

    second_df = deduplicate(next_batch_df, reopened_index, commits=1)
    rerun_df = deduplicate(next_batch_df, reopened_index, commits=1)

    assert collect_dedup_results(first_df) == {
        0: (2, 2, False),
        1: (1, 1, True),
        2: (2, 2, True),
        3: (3, 1, True),
    }
    assert (
        collect_dedup_results(second_df)
        == collect_dedup_results(rerun_df)
        == {10: (3, 1, False), 11: (11, 1, True)}
    )
    assert (reopened_index.buckets, reopened_index.entries().count()) == (3, 4)


def test_sort_merge_anti_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path), buckets=3)

    plan = get_query_plan(
        index.unseen(
            spark.range(9).selectExpr("binary(string(id)) AS digest", "id AS keep_id")
        )
    )

    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path))
    different_suffix_rows = corpus.rows([corpus.LONG_TEXT + "!"], -(2**63))

    assert deduplicate(corpus.documents(spark, []), index).isEmpty()
    result = collect_dedup_results(
        deduplicate(
            corpus.documents(spark, corpus.EDGE_CASE_ROWS + different_suffix_rows),
            index,
        )
    )

    expected_unique = {
        doc_id: (doc_id, 1, True) for doc_id in (-(2**63), 902, 903, 904, 905)
    }
    assert result == expected_unique | {900: (901, 2, False), 901: (901, 2, True)}
