"""Tests for the Kneser-Ney model against the textbook recursion, and for the perplexity filter on synthetic junk."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import groupby
from pathlib import Path

import pytest

from basketflow.llm.kneser_ney import (
    SPELLINGS_PER_SHAPE,
    KneserNey,
    ModelSettings,
    discounts,
)
from basketflow.llm.ngrams import FIRST_COMMON
from basketflow.llm.perplexity_filter import classify
from tests.llm import corpus


def tokens(text):
    return re.findall(r"\w+|[^\w\s]+", text)


class ReferenceNgramLevel:
    def __init__(self, counts):
        self.discounts = (
            0,
            *discounts([list(counts.values()).count(count) for count in (1, 2, 3, 4)]),
        )
        self.after = defaultdict(Counter)
        for (*context, last), count in counts.items():
            self.after[tuple(context)][last] = count

    def probability(self, ngram, lower_order_prob):
        if not (counts := self.after[ngram[:-1]]):
            return lower_order_prob
        ngram_count = counts[ngram[-1]]
        discount_mass = sum(self.discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count
            - self.discounts[min(ngram_count, 3)]
            + discount_mass * lower_order_prob
        ) / counts.total()


class ReferenceLanguageModel:
    def __init__(self, texts, settings):
        self.settings = settings
        counts = Counter(token for text in texts for token in tokens(text))
        self.common = {
            token for token, count in counts.items() if count >= settings.min_count
        }
        ngram_counts = Counter(
            ngram for text in texts for ngram in self.events(text)[0]
        )
        self.spellings = ReferenceNgramLevel(
            Counter(spelling for text in texts for spelling in self.events(text)[1])
        )
        self.levels = []
        for _ in range(settings.order):
            self.levels.insert(0, ReferenceNgramLevel(ngram_counts))
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def events(self, text):
        words = tokens(text)
        order = self.settings.order
        symbols = []
        spellings = []
        for word, run in groupby(words):
            shape = [
                word.isdigit(),
                word.islower(),
                word.istitle(),
                word.isupper(),
                word.isalnum(),
                True,
            ].index(True)
            repeats = range(1, len(list(run)))
            symbols += [word if word in self.common else shape] + ["<repeat>"] * len(
                repeats
            )
            spellings += [(shape, word)] * (word not in self.common) + [
                ("<repeat>", length) for length in repeats
            ]
        padded = ["<s>"] * (order - 1) + symbols + ["<s>"] * (order - 1)
        return [
            tuple(padded[start : start + order])
            for start in range(len(padded) - order + 1)
        ], spellings

    def perplexity(self, text):
        ngrams, spellings = self.events(text)
        log_likelihood = sum(
            math.log(self.spellings.probability(spelling, 1 / SPELLINGS_PER_SHAPE))
            for spelling in spellings
        )
        for ngram in ngrams:
            probability = 1 / (FIRST_COMMON + len(self.common))
            for length, level in enumerate(self.levels, start=1):
                probability = level.probability(ngram[-length:], probability)
            log_likelihood += math.log(probability)
        return math.exp(-log_likelihood / (len(tokens(text)) + 1))


@pytest.mark.parametrize(
    "settings",
    [ModelSettings(), ModelSettings(order=4, min_count=34, broadcast_keys=0)],
)
def test_perplexities_match_reference_model(spark, settings):
    training_texts = {
        lang: [corpus.generate_text(150, seed, lang) for seed in range(20)]
        for lang in ("aa", "bb")
    }
    eval_texts = [
        "",
        "12 AB a1 ?! ta ta ta",
        corpus.generate_text(80, 99),
        corpus.generate_text(80, 99, "bb"),
        training_texts["aa"][0],
    ]
    eval_rows = corpus.rows(eval_texts) + corpus.rows(eval_texts, 10, "bb")
    training_df = corpus.documents(
        spark,
        corpus.rows(training_texts["aa"]) + corpus.rows(training_texts["bb"], 50, "bb"),
    )
    with_unknown_language_df = corpus.documents(
        spark, eval_rows + corpus.rows(["x"], 20, "cc")
    )

    result = KneserNey.fit(training_df, settings).perplexities(with_unknown_language_df)

    reference_models = {
        lang: ReferenceLanguageModel(texts, settings)
        for lang, texts in training_texts.items()
    }
    expected = {
        doc_id: reference_models[lang].perplexity(text)
        for doc_id, text, lang, _ in eval_rows
    }
    assert dict(result.select("doc_id", "perplexity").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("order", "broadcast_keys"), [(2, 0), (3, 0), (4, 0), (3, 10_000)]
)
def test_sharding_with_split_symbols_and_replication_preserves_scores(
    spark, order, broadcast_keys
):
    settings = ModelSettings(
        order=order, broadcast_keys=broadcast_keys, grams_per_shard=150, passes=2
    )
    training_texts = [
        corpus.generate_text(300, 1),
        " of ".join(corpus.generate_text(200, 2).split()),
    ]
    eval_texts = [
        "",
        "12 AB ?! ta ta ta",
        *training_texts,
        *(" of ".join(corpus.generate_text(20, seed).split()) for seed in range(15)),
    ]
    eval_rows = [*corpus.rows(eval_texts), (None, *corpus.rows(["of ta of"])[0][1:])]
    model = KneserNey.fit(
        corpus.documents(spark, corpus.rows(training_texts)), settings
    )

    result = model.perplexities(corpus.documents(spark, eval_rows)).collect()

    assert max(model.layout.value.shardings[0].pieces.values()) > 1
    reference_model = ReferenceLanguageModel(training_texts, settings)
    expected = {
        doc_id: reference_model.perplexity(text) for doc_id, text, *_ in eval_rows
    }
    assert {row.doc_id: row.perplexity for row in result} == pytest.approx(expected)
    assert {row.doc_id: row.n_tokens for row in result} == {
        doc_id: len(tokens(text)) for doc_id, text, *_ in eval_rows
    }


def test_sharded_scoring_emits_one_row_per_document(spark, monkeypatch):
    training_texts = [corpus.generate_text(3000, 1)]
    eval_texts = [corpus.generate_text(60, seed) for seed in range(400)]
    settings = ModelSettings(broadcast_keys=0, grams_per_shard=400, passes=1)
    model = KneserNey.fit(
        corpus.documents(spark, corpus.rows(training_texts + [""] * 99)), settings
    )
    eval_df = corpus.documents(spark, corpus.rows(eval_texts)).coalesce(2)
    intermediate_dfs = []
    map_in_arrow = type(eval_df).mapInArrow

    def spy_map_in_arrow(*args):
        intermediate_dfs.append(map_in_arrow(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(type(eval_df), "mapInArrow", spy_map_in_arrow)
    result = model.perplexities(eval_df)

    assert model.layout.value.shardings[0].shards > 5
    assert (
        max(df.count() for df in intermediate_dfs) == result.count() == len(eval_texts)
    )


def test_sharded_scoring_handles_null_and_extreme_doc_ids(spark):
    training_texts = [corpus.generate_text(600, 1)]
    settings = ModelSettings(broadcast_keys=0, grams_per_shard=150, passes=1)
    ids = [None, 0, -1, 2**32, 2**63 - 1, -(2**63)]
    eval_rows = [
        (doc_id, *corpus.rows([corpus.generate_text(30, seed)])[0][1:])
        for seed, doc_id in enumerate(ids)
    ]
    model = KneserNey.fit(
        corpus.documents(spark, corpus.rows(training_texts)), settings
    )

    result = model.perplexities(corpus.documents(spark, eval_rows))

    reference_model = ReferenceLanguageModel(training_texts, settings)
    expected = {
        doc_id: reference_model.perplexity(text) for doc_id, text, *_ in eval_rows
    }
    assert dict(result.select("doc_id", "perplexity").collect()) == pytest.approx(
        expected
    )


def test_persisted_model_is_smaller_than_training_text(spark):
    rng = random.Random(1)
    words = [f"w{number}" for number in range(3000)]
    texts = [" ".join(rng.choices(words, k=1000)) for _ in range(100)]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))

    KneserNey.fit(corpus.documents(spark, corpus.rows(texts)))

    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
        )
        < sum(map(len, texts))
    )


def test_word_order_affects_perplexity_with_many_equally_rare_words(spark):
    words = [f"w{number}" for number in range(3000)]
    model = KneserNey.fit(corpus.documents(spark, corpus.rows([" ".join(words)] * 5)))

    result = corpus.collect_by_doc_id(
        model.perplexities(
            corpus.documents(spark, corpus.rows(map(" ".join, [words, words[::-1]])))
        )
    )

    assert result[1].perplexity > 100 * result[0].perplexity


def test_estimates_discounts_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))


def test_rejects_junk_and_handles_edge_case_rows(spark):
    clean_rows = corpus.rows(corpus.generate_text(120, seed) for seed in range(120))
    words = corpus.generate_text(100, 500).split()
    junk_rows = corpus.rows(
        [
            "!! ".join(words).upper(),
            " | ".join(words),
            "ta " * 100,
            " ".join(words)[::-1],
        ],
        200,
    )
    docs = corpus.documents(spark, clean_rows + junk_rows + corpus.EDGE_CASE_ROWS)

    result = corpus.collect_by_doc_id(
        classify(docs, corpus.documents(spark, clean_rows[:80]))
    )

    assert {doc_id for doc_id, row in result.items() if not row.kept} == {
        200,
        201,
        202,
        203,
        900,
        901,
        902,
    }
    assert len(result) == 130 and result[905].perplexity is None
    assert result[903].n_tokens == len(tokens(corpus.LONG_TEXT))


def test_every_modeled_language_has_threshold_even_with_few_trusted_documents(spark):
    words = corpus.generate_text(100, 500).split()
    trusted_rows, clean_rows, junk_rows = (
        corpus.rows(["ta", "ta "], 0, "one word"),
        [],
        [],
    )
    for count in (1, 2, 10, 20, 30):
        lang, first_id = f"{count} texts", 1000 * count
        trusted_rows += corpus.rows(
            (corpus.generate_text(400, seed) for seed in range(count)), first_id, lang
        )
        clean_rows += corpus.rows(
            (corpus.generate_text(120, seed) for seed in range(100, 110)),
            first_id + 100,
            lang,
        )
        # Synthetic corrupted text.
        junk_rows += corpus.rows(
            ["!! ".join(words).upper(), " | ".join(words)], first_id + 200, lang
        )

    result = corpus.collect_by_doc_id(
        classify(
            corpus.documents(spark, trusted_rows + clean_rows + junk_rows),
            corpus.documents(spark, trusted_rows),
        )
    )

    assert {doc_id for doc_id, row in result.items() if not row.kept} == {
        row[0] for row in junk_rows
    }
    for column in ("perplexity", "max_perplexity"):
        assert {row.lang for row in result.values() if row[column] is None} == {
            "one word"
        }


def test_keeps_all_non_blank_documents_when_trusted_set_is_empty(spark):
    result = corpus.collect_by_doc_id(
        classify(
            corpus.documents(spark, corpus.EDGE_CASE_ROWS), corpus.documents(spark, [])
        )
    )

    assert {doc_id for doc_id, row in result.items() if row.kept} == {903, 904, 905}
