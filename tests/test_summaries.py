"""Tests for the shared aggregation helpers, checked against plain Python results."""

import random
import statistics
from collections import Counter, defaultdict

from basketflow.operators import summaries
from basketflow.operators.skew import with_row_index
from basketflow.runtime import create_small_df
from tests.support.answers import collect_row_counts


def test_histogram_median_is_exact(spark):
    rng = random.Random(5)
    groups = {
        size: rng.choices([None, 0, 1, 2.5, 7, 30], k=size) for size in range(1, 30)
    } | {0: [None, None]}
    df = create_small_df(
        spark,
        [(key, gap) for key, gaps in groups.items() for gap in gaps],
        "key int, gap double",
    )

    medians_df = summaries.aggregate_with_median(
        df.groupBy("key", "gap").count(), "key", "gap", "count", "median"
    )

    non_null_gaps = {
        key: [gap for gap in gaps if gap is not None] for key, gaps in groups.items()
    }
    assert dict(medians_df.collect()) == {
        key: statistics.median(gaps) if gaps else None
        for key, gaps in non_null_gaps.items()
    }


def test_rollup_distinct_counts_are_exact(spark):
    rng = random.Random(6)
    ids = [None, -(2**63), 2**63 - 1, 2**40, *range(-130, 130)]
    rows = [
        (rng.choice("ab"), rng.choice([None, 1, 2]), rng.choice(ids))
        for _ in range(900)
    ]
    rows.append(("only nulls", 1, None))
    expected = defaultdict(set)
    for outer, inner, value in rows:
        for group in ((0, outer, inner), (1, outer, None), (3, None, None)):
            expected[group] |= {value} - {None}

    df = create_small_df(spark, rows, "outer string, inner int, id bigint")
    counts_df = summaries.rollup_distinct_ids(df, ["outer", "inner"], "id", "ids")

    assert collect_row_counts(counts_df) == Counter(
        (*group, len(values)) for group, values in expected.items()
    )


def test_combine_by_key_matches_null_keys_and_keeps_unmatched_rows(spark):
    left_df = create_small_df(spark, [(None, 1), ("a", 2)], "key string, left int")
    right_df = create_small_df(spark, [(None, 3), ("b", 4)], "key string, right int")

    assert collect_row_counts(
        summaries.combine_by_key(["key"], left_df, right_df)
    ) == Counter([(None, 1, 3), ("a", 2, None), ("b", None, 4)])


def test_row_index_follows_code_point_order_across_partitions(spark):
    names = [
        "a",
        "B",
        "é",
        "",
        " ",
        "\uffff",
        "😀",
        *(f"depot {number}" for number in range(90)),
    ]

    indexed_df = with_row_index(
        create_small_df(spark, [(name,) for name in names], "name string"),
        "name",
        "position",
    )

    assert dict(indexed_df.collect()) == {
        name: position for position, name in enumerate(sorted(names))
    }
