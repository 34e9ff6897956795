"""Tests for the license scan against a brute-force comparison with every template."""

import random
import re

import pytest

from basketflow.llm import license_templates
from basketflow.llm.license_templates import TEMPLATES, LicenseTemplate
from basketflow.llm.licenses import find_license_matches, scan_licenses
from tests.llm import corpus
from tests.support.session import NO_BROADCAST_CONF, configured, get_query_plan


def bigrams(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return set(zip(words, words[1:], strict=False))


def test_pruning_preserves_all_full_text_matches(spark):
    rng = random.Random(1)
    template_bigrams = [bigrams(template.text) for template in TEMPLATES]
    # Deliberately corrupt the license texts by replacing random words.
    texts = [
        " ".join(
            word if rng.random() > noise_rate else "x" for word in template.text.split()
        )
        for template in TEMPLATES[::9] + TEMPLATES[-7:]
        for noise_rate in (0.05, 0.12)
    ]
    best_scores = [
        max(
            2 * len(doc_bigrams & candidate) / (len(doc_bigrams) + len(candidate))
            for candidate in template_bigrams
        )
        for doc_bigrams in map(bigrams, texts)
    ]

    matches = (
        find_license_matches(corpus.documents(spark, corpus.rows(texts)))
        .select("doc_id", "dice")
        .collect()
    )

    expected = {
        (doc_id, dice) for doc_id, dice in enumerate(best_scores) if dice >= 0.8
    }
    assert 10 < len(expected) < len(texts) and expected <= set(map(tuple, matches))
    assert min(dice for _, dice in matches) >= 0.8


def test_detects_licenses_at_any_position(spark):
    filler = corpus.generate_text(300, 1)
    bsd = license_templates.BSD_TEXT.format(
        third_clause=license_templates.BSD_THIRD_CLAUSE
    )
    expected = {
        f"{corpus.LONG_TEXT}\nReleased under the MIT License.": ["MIT"],
        f"{filler} and licenced under CC BY-NC 4.0 and {filler}": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        license_templates.APACHE_HEADER.replace("\n", "\n# ") + filler: ["Apache-2.0"],
        f"Copyright 2020 Somebody. All rights reserved.\n{bsd}\n{filler}": [
            "BSD-3-Clause",
            "all-rights-reserved",
        ],
        f"Pilots must be licensed under federal law. {filler}": [],
    }
    docs = corpus.documents(spark, corpus.rows(expected) + corpus.EDGE_CASE_ROWS)

    with configured(spark, NO_BROADCAST_CONF):
        scan_df = scan_licenses(docs)
        assert not re.search(
            "Python|Arrow|Pandas|NestedLoop|Cartesian", get_query_plan(scan_df)
        )

    result = {
        doc_id: (row.license, row.licenses)
        for doc_id, row in corpus.collect_by_doc_id(scan_df).items()
    }
    expected_edge_cases = {row[0]: (None, []) for row in corpus.EDGE_CASE_ROWS_WITH_ID}
    expected_samples = {
        doc_id: (next(iter(names), None), names)
        for doc_id, names in enumerate(expected.values())
    }
    assert result == expected_samples | expected_edge_cases


@pytest.mark.parametrize(
    ("texts", "expected"), [([], []), (["a b c d e"], [(0, "second", 0.8, ["second"])])]
)
def test_threshold_is_inclusive_and_tie_resolves_to_last_name(spark, texts, expected):
    templates = [
        LicenseTemplate("first", "a b c d e f g"),
        LicenseTemplate("second", "a b c d e f h"),
        LicenseTemplate("no bigram", "a"),
    ]

    assert (
        scan_licenses(corpus.documents(spark, corpus.rows(texts)), templates).collect()
        == expected
    )
