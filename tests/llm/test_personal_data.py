"""Tests for PII detection. All names, addresses and numbers here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from basketflow.llm import personal_data, queries
from basketflow.llm.pii_labelers import find_candidates
from tests.llm import corpus


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda span: 13 <= len(extract_digits(span)) <= 19
        and passes_luhn(extract_digits(span)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_base_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_PII_RULES[kind][1](match[0])
    ]


def test_base_spans_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"a_.@+- (é😀\n0",
        "1.2.",
        "256",
        "0025.",
        "4111 1111 ",
        "4111111111111111",
        "+49 30",
        "x@y.z",
        "555-01",
    ]

    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert [
            span[:3] for span in find_candidates(text) if span.base
        ] == reference_base_spans(text), text


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a.", "+1", "Aa ", "1 ", "a:", "a dot "]
)
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    assert [
        span.kind for span in find_candidates(f"{unit * 40_000} @ x@y.z") if span.base
    ].count("email") == 1


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.6, 0.9])
    true_labels = np.where(rng.random(50_000) < personal_data.PRIOR_SHARE, 1, -1)[
        :, None
    ]
    is_correct, has_vote = (
        rng.random((len(true_labels), 4)) < probability
        for probability in (accuracies, 0.7)
    )
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote

    estimate = personal_data.estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )

    assert estimate == pytest.approx(accuracies, abs=0.02)


def test_classifier_detects_additional_spans_without_false_positives(spark):
    expected_redactions = {
        "😀 jo@mail.example or +1 (555) 010-0199, 10.0.0.7": "😀 <email> or <phone>, <ip>",
        "write to jo [at] example [dot] com now": "write to <email> now",
        "call (555) 010-0199 today": "call <phone> today",
        "twice 4111111111111111 4111111111111111": "twice <card> <card>",
        "Yesterday Maria Quellen came": "Yesterday <name> came",
        "my name is Zorb Quellen": "my name is <name>",
        "she lives at 12 Maple Street": "she lives at <address>",
        "IBAN DE89 3704 0044 0532 0130 00, SSN 078-05-1120": "IBAN <iban>, SSN <ssn>",
        "from host 2001:db8:0:0:0:0:2:1 again": "from host <ip> again",
    }
    non_pii_texts = [
        "order 4111111111111112",
        "version 1.2.3.456",
        "the General Public License",
        "2024-05-06 at 10:30:15",
    ]
    docs = corpus.documents(
        spark,
        corpus.rows([*expected_redactions, *non_pii_texts]) + corpus.EDGE_CASE_ROWS,
    )

    spans_df = personal_data.find_personal_data(docs, keep=["doc_id", "text"])

    result = spans_df.select("text", personal_data.redact_spans()).collect()
    assert {
        text: redacted for text, redacted in result if text != redacted
    } == expected_redactions
    assert len(result) == docs.count()


@pytest.mark.parametrize(
    "texts", [[], ["+49 30 1234567 x@y.z, call (555) 010-0199", None]]
)
def test_report_lists_spans_by_kind(spark, tmp_path, texts):
    corpus.documents(spark, corpus.rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    report = sorted(queries.personal_data_spans(spark, str(tmp_path)).collect())

    base_spans = "email:15:20,phone:0:14"
    first_row = (
        0,
        1,
        0,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},phone:27:41",
    )
    assert (
        report
        == [first_row, (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "")][: len(texts)]
    )
