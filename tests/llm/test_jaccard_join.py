"""Tests for the Jaccard shingle join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from basketflow.llm.count_tree import CountTree, count_vector, is_similar
from basketflow.llm.jaccard_join import JaccardJoin, SimilaritySettings
from tests.llm import corpus


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = [
            f"edit{rng.randrange(9)}"
        ] * rng.randrange(3)
    return " ".join(words)


def make_near_duplicate_clusters():
    """Build document rows that form near-duplicate clusters.

    Includes near duplicates on both sides of the similarity threshold, a chain
    of successive edits, two clusters that share a passage, and exact duplicates.
    """
    base = corpus.generate_text(120, 1)
    passage = corpus.generate_text(100, 2)
    chain = [corpus.generate_text(90, 3)]
    for seed in range(12):
        chain.append(apply_random_edits(chain[-1], 1, seed))
    related = [
        f"{passage} {corpus.generate_text(14, cluster_seed)}" for cluster_seed in (4, 5)
    ]
    numbered = " ".join(f"w{number}" for number in range(23))
    texts = [
        *(apply_random_edits(base, seed % 5, seed) for seed in range(70)),
        *(apply_random_edits(related[seed % 2], 1, seed) for seed in range(40)),
        *chain,
        *(f"{passage} {corpus.generate_text(80, seed)}" for seed in range(10, 25)),
        *[
            base.upper(),
            "one two",
            "ONE\ttwo",
            "one",
            "É",
            "é",
            numbered,
            numbered[:-12],
            numbered[:-16],
        ],
        apply_random_edits(corpus.LONG_TEXT, 200, 1),
    ]
    random.Random(0).shuffle(texts)
    return corpus.rows(texts)


def brute_force_jaccard_join(rows, similarity):
    shingles = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + similarity.width]) for start in starts
        }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    unions = {
        (a, b): len(shingles[a]) + len(shingles[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    similar_pairs = (
        pair
        for pair, union in unions.items()
        if 100 * overlaps[pair] >= similarity.percent * union > 0
    )
    edges = {pair: overlaps[pair] / unions[pair] for pair in similar_pairs}
    component = {doc_id: doc_id for doc_id in shingles}
    for pair in edges:
        low, high = sorted(component[doc_id] for doc_id in pair)
        component = {
            doc_id: low if label == high else label
            for doc_id, label in component.items()
        }
    return {
        doc_id: (doc_id, len(shingles[doc_id]), component[doc_id])
        for doc_id in shingles
    }, edges


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(),
        SimilaritySettings(4, 85, cell_shingles=4000, cell_points=3),
    ],
)
def test_components_and_pairs_match_brute_force(spark, similarity):
    expected, edges = brute_force_jaccard_join(
        make_near_duplicate_clusters() + corpus.EDGE_CASE_ROWS_WITH_ID, similarity
    )

    join = JaccardJoin(
        corpus.documents(spark, make_near_duplicate_clusters() + corpus.EDGE_CASE_ROWS),
        similarity,
    )

    assert corpus.collect_by_doc_id(join.components()) == expected
    representatives = {row.representative for row in join.membership.collect()}
    representative_edges = {
        pair: jaccard
        for pair, jaccard in edges.items()
        if representatives.issuperset(pair)
    }
    assert {
        (row.doc_id, row.other_id): row.jaccard for row in join.pairs().collect()
    } == representative_edges


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(corpus.documents(spark, [])).components().isEmpty()


@pytest.mark.parametrize("count", [1, 8, 9, 300])
def test_count_tree_search_matches_linear_scan(count):
    rng = np.random.default_rng(count)
    vectors = np.array(
        [
            count_vector(rng.choice(40 * n, 35 * n, replace=False))
            for n in 1 + np.arange(count) % 5
        ]
    )
    tree = CountTree(vectors)

    for vector in vectors:
        similar_mask = is_similar(
            np.minimum(vectors, vector).sum(axis=1),
            vector.sum(),
            vectors.sum(axis=1),
            80,
        )
        assert sorted(tree.search(vector, 80)) == list(np.flatnonzero(similar_mask))
