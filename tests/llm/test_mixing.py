"""Tests for source mixing: targets, per-shard sampling, permutations and the sampled words."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from basketflow.llm.mixing import (
    MixSettings,
    compute_capped_targets,
    mix_sources,
    permute_indices,
    compute_shard_counts,
)
from tests.llm import corpus

SMALL_MIX_SETTINGS = MixSettings(block_words=16, blocks_per_shard=100)


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([100, 100, 100], [3, 1, 2], [200, 250 / 3, 500 / 3]),
        ([10, 1000, 190], [3, 1, 2], [20, 1400, 380]),
        ([0, 10, 10], [3, 0, 2], [0, 0, 20]),
    ],
)
def test_capped_source_excess_is_redistributed_by_weight(sizes, weights, targets):
    assert compute_capped_targets(sizes, weights, MixSettings()) == pytest.approx(
        targets
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_contains_each_index_once(size):
    assert sorted(permute_indices(np.arange(size), size, [7])) == list(range(size))


def test_shard_counts_are_roughly_proportional_and_sum_to_quotas():
    quotas = np.array([3000, 0, 1000, 37])

    starts, counts = map(
        np.array,
        zip(
            *(
                compute_shard_counts(shard, quotas, SMALL_MIX_SETTINGS)
                for shard in range(41)
            ),
            strict=True,
        ),
    )

    assert np.array_equal(starts + counts, counts.cumsum(axis=0)) and np.array_equal(
        counts.sum(axis=0), quotas
    )
    assert counts.sum(axis=1).tolist() == [100] * 40 + [37]
    assert 1 < counts[:-1, 0].std() < 10


def test_each_source_is_sampled_to_its_target_in_full_blocks(spark):
    texts = [
        " ".join(f"{doc}_{word}" for word in range(doc * 7 % 90)) for doc in range(60)
    ]
    rows = [
        (doc, text, "aa", ["Web", "web", "émail"][doc % 3])
        for doc, text in enumerate(texts)
    ]
    words_by_doc = {
        doc_id: (text or "").split()
        for doc_id, text, *_ in rows + corpus.EDGE_CASE_ROWS_WITH_ID
    }
    docs = corpus.documents(spark, rows + corpus.EDGE_CASE_ROWS)

    mix = mix_sources(docs, (3, 1, 2), SMALL_MIX_SETTINGS)

    usage = corpus.collect_by_doc_id(mix.usage())
    pieces = sorted(mix.pieces.collect())
    assert {doc_id: row.size for doc_id, row in usage.items()} == {
        doc_id: len(words) for doc_id, words in words_by_doc.items()
    }
    sources = [
        [row for row in usage.values() if row.source == name]
        for name in ("Web", "web", "émail", None)
    ]
    targets = compute_capped_targets(
        [sum(row.size for row in source_rows) for source_rows in sources],
        [3, 1, 2, 3],
        SMALL_MIX_SETTINGS,
    )
    assert [sum(row.taken for row in source_rows) for source_rows in sources] == [
        round(target) for target in targets
    ]
    sample_counts = Counter(
        (piece.doc_id, piece.start + step)
        for piece in pieces
        for step in range(piece.length)
    )
    assert max(sample_counts.values()) == 2
    block_lengths = defaultdict(int)
    for piece in pieces:
        assert piece.offset == block_lengths[piece.shard, piece.position]
        block_lengths[piece.shard, piece.position] += piece.length
    assert sum(
        length != SMALL_MIX_SETTINGS.block_words for length in block_lengths.values()
    ) <= 2 * len(sources)
    excerpts_df = mix.excerpts(docs)
    assert excerpts_df.columns == docs.columns
    excerpt_word_counts = Counter(
        word for row in excerpts_df.collect() for word in row.text.split()
    )
    assert excerpt_word_counts == Counter(
        words_by_doc[doc_id][position] for doc_id, position in sample_counts.elements()
    )
    assert (
        sorted(
            mix_sources(
                docs.repartition(3), (3, 1, 2), SMALL_MIX_SETTINGS
            ).pieces.collect()
        )
        == pieces
    )


@pytest.mark.parametrize("rows", [[], corpus.EDGE_CASE_ROWS[:3]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    usage_df = mix_sources(corpus.documents(spark, rows), {"web": 1}).usage()

    assert [(row.target, row.taken) for row in usage_df.collect()] == [(0, 0)] * len(
        rows
    )
