"""Tests for the shared join helpers, running totals and connected components.

The skewed fixture puts a third of its rows on a single hot key.
"""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from basketflow.llm import joins
from basketflow.llm.components import connected_components
from basketflow.runtime import create_small_df
from tests.llm import corpus
from tests.support.session import NO_BROADCAST_CONF, configured, get_query_plan


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def test_broadcasts_only_tables_within_row_limit(spark, skewed):
    with configured(spark, NO_BROADCAST_CONF):
        within_limit_df, over_limit_df = (
            skewed.join(joins.broadcast_if_small(spark.range(5), limit), "id")
            for limit in (5, 4)
        )

        assert "Broadcast" in get_query_plan(
            within_limit_df
        ) and "Broadcast" not in get_query_plan(over_limit_df)


@pytest.mark.parametrize("limit", [0, 100])
def test_filter_and_join_by_id_return_matching_rows_with_or_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    matching_ids = [-(2**63), -65, -1, 0, 31, 63, 64, 2**40, 2**63 - 1]
    other_ids = [-64, -2, 1, 32, 127, 2**40 + 32, None]
    docs = corpus.documents(
        spark,
        [(doc_id, "text", "aa", "web") for doc_id in [*matching_ids, *other_ids, 0]],
    )
    ids_df = create_small_df(
        spark, [(doc_id,) for doc_id in [*matching_ids, 63, 5, None]], "doc_id long"
    )

    with configured(spark, NO_BROADCAST_CONF):
        filtered_df = joins.filter_by_ids(docs, ids_df)
        joined_df = joins.join_by_id(docs, ids_df)

        assert filtered_df.columns == docs.columns
        assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
            [*matching_ids, 0]
        )
        assert sorted(row.doc_id for row in joined_df.collect()) == sorted(
            [*matching_ids, 0, 63]
        )
        assert ("Broadcast" in get_query_plan(filtered_df)) == (limit > 0)


def test_dense_ids_are_broadcast_beyond_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    docs = spark.range(1000).select(F.col("id").cast("int").alias("doc_id"))

    with configured(spark, NO_BROADCAST_CONF):
        within_limit_df, over_limit_df = (
            joins.filter_by_ids(docs, docs.filter(F.col("doc_id") < end))
            for end in (640, 641)
        )

        assert "Broadcast" in get_query_plan(
            within_limit_df
        ) and "Broadcast" not in get_query_plan(over_limit_df)
        assert (within_limit_df.count(), over_limit_df.count()) == (640, 641)


def test_skew_join_matches_each_row_exactly_once(skewed):
    groups_df = skewed.groupBy("key").agg(F.count("*").alias("group_size"))

    joined_df = joins.join_skewed_groups(skewed, groups_df, "key")

    assert dict(joined_df.groupBy("group_size").count().collect()) == {
        10_000: 10_000,
        1: 20_000,
    }


def test_running_totals_are_contiguous_for_hot_key(skewed):
    amounts_df = skewed.withColumn("amount", F.col("id") % 7 + 1)

    totals_df = joins.with_preceding_sum(
        amounts_df, "key", ["id"], F.col("amount"), "before"
    )

    starts, amounts = zip(
        *sorted(totals_df.filter("key = 0").select("before", "amount").collect()),
        strict=True,
    )
    assert list(starts) == [0, *accumulate(amounts)][:-1]


@pytest.mark.parametrize(("limit", "floor"), [(0, 128), (36, 128), (37, 64), (99, 2)])
def test_frequency_threshold_respects_row_limit(spark, limit, floor):
    assert joins.find_frequency_threshold(spark.range(1, 101), "id", limit) == floor


def test_deduplicate_by_id_keeps_max_row(spark):
    rows = [
        (1, "a", "aa", "x"),
        (1, "b", None, "x"),
        (1, None, "aa", "x"),
        (None, "c", "aa", "x"),
    ]
    docs = corpus.documents(spark, rows).withColumn(
        "headers", F.create_map("source", "lang")
    )

    assert [row[:3] for row in joins.deduplicate_by_id(docs).collect()] == [
        (1, "b", None)
    ]


def test_connected_components_labels_paths_and_stars_with_min_id(spark):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((leaf, 9) for leaf in range(5, 9)),
        (3, 3),
    ]

    component_by_node = dict(
        connected_components(create_small_df(spark, edges, "a long, b long")).collect()
    )

    assert component_by_node == {node: 100 for node in range(101, 140)} | {
        node: 5 for node in range(6, 10)
    }
