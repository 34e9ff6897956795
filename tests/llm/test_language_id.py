"""Tests for language identification on held-out text."""

from collections import Counter

from basketflow.llm import language_id
from tests.llm import corpus


def collect_predictions(spark, model, rows):
    predictions_df = corpus.documents(spark, rows).select(
        "doc_id", model.predict().alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*").collect()


def test_classifies_held_out_texts_and_edge_case_rows(spark):
    training_rows = [
        (n, corpus.generate_text(80, n, lang), lang, "web")
        for lang in ("aa", "bb")
        for n in range(40)
    ]
    model = language_id.fit(
        corpus.documents(spark, training_rows + corpus.EDGE_CASE_ROWS)
    )
    mixed_language_text = (
        f"{corpus.generate_text(100, 1)} {corpus.generate_text(3000, 1, 'bb')}"
    )
    held_out_rows = corpus.rows(
        [
            *(corpus.generate_text(12, seed, "bb") for seed in range(100, 120)),
            mixed_language_text,
            "12 + 3 = 15 😀",
        ]
    )

    result = collect_predictions(spark, model, held_out_rows + corpus.EDGE_CASE_ROWS)

    expected = [
        *((n, "bb") for n in range(21)),
        *((n, "und") for n in (21, 900, 901, 902)),
    ]
    assert Counter(row[:2] for row in result) == Counter(
        expected + [(n, "aa") for n in (903, 904, 904, 905, None)]
    )
    assert all(
        (0 < row.score <= 1) == row.confident == (row.lang_pred != "und")
        for row in result
    )
    assert (
        language_id.fit(
            corpus.documents(spark, corpus.EDGE_CASE_ROWS + training_rows[::-1] * 2)
        )
        == model
    )


def test_tie_breaks_alphabetically_and_is_not_confident(spark):
    model = language_id.LanguageModel(
        dict.fromkeys(("bb", "aa"), corpus.generate_text(100, 1).encode())
    )

    assert collect_predictions(
        spark, model, corpus.rows([corpus.generate_text(30, 2)])
    ) == [(0, "aa", 0, False)]


def test_predicts_undetermined_without_training_data(spark):
    model = language_id.fit(corpus.documents(spark, []))

    assert collect_predictions(spark, model, corpus.rows(["some words"])) == [
        (0, "und", 0, False)
    ]
    assert collect_predictions(spark, model, []) == []


def test_fits_language_from_single_letter(spark):
    model = language_id.fit(corpus.documents(spark, corpus.rows(["a\n1234"])))

    assert collect_predictions(spark, model, corpus.rows(["b"]))[0].lang_pred == "aa"
