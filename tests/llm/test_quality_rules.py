"""Tests for quality signals against a pure-Python reference, and for filtering of synthetic junk."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketflow.llm.quality_rules import jensen_shannon_distance, evaluate_quality
from tests.llm import corpus


def reference_base_signals(doc_id, text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + step
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for step in range(5)
        }
    )
    symbol_count, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_base_signals_match_reference_on_random_and_edge_case_rows(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "😀\t",
        "\xa0",
        "#|",
        "\r\n",
        "\x0b",
    ]
    rows = (
        corpus.rows(
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
        )
        + corpus.EDGE_CASE_ROWS
    )

    result = evaluate_quality(corpus.documents(spark, rows)).collect()

    assert Counter(row[:7] for row in result) == Counter(
        reference_base_signals(row[0], row[1] or "") for row in rows
    )
    assert not any(row.kept and row.base_failed for row in result)
    assert [row[-3:] for row in result if row.doc_id == 905] == [(True, None, None)]


def test_rejects_per_language_outliers_unless_too_short(spark):
    clean_rows = [
        (n, corpus.generate_text(30 + 5 * n, n, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    words = corpus.generate_text(200, 500).split()
    junk_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(map(str, range(200))),
        corpus.generate_text(200, 1, "bb"),
    ]
    short_text = "A B C D E F G H I J"

    result = corpus.collect_by_doc_id(
        evaluate_quality(
            corpus.documents(
                spark, clean_rows + corpus.rows([*junk_texts, short_text], 100)
            )
        )
    )

    assert {doc_id for doc_id, row in result.items() if not row.kept} == {
        100,
        101,
        102,
        103,
    }
    assert not any(row.base_failed for row in result.values())


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [([2, 6], [1, 3]), ([1, 0], [0, 1]), ([1, 1], [1, 0]), ([0, 0], [1, 1])]

    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )

    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(corpus.documents(spark, [])).isEmpty()
