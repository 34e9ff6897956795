"""Tests for URL rules and trust propagation over the link graph. All hosts are fictitious."""

import random
from collections import Counter

import pytest

from basketflow.llm.queries import URL_RULES
from basketflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationSettings,
    classify_urls,
    propagate_trust,
)
from basketflow.runtime import create_small_df
from tests.llm import corpus
from tests.support.answers import collect_row_counts


def make_pages_df(spark, rows):
    return corpus.with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def reference_host_scores(links, seeds, settings):
    total_scores = Counter(seeds)
    scores = Counter(seeds)
    out_degree = Counter(source for source, _ in links)
    for _ in range(settings.steps):
        previous_scores, scores = scores, Counter()
        for source, target in links:
            scores[target] += (
                settings.damping * previous_scores[source] / out_degree[source]
            )
        total_scores.update(scores)
    return {host: score for host, score in total_scores.items() if score}


def test_trust_and_distrust_scores_match_reference(spark):
    rng = random.Random(1)
    settings = PropagationSettings(steps=4)
    links = sorted({tuple(rng.sample("abcdefghijkl", 2)) for _ in range(25)})
    seeds_df = create_small_df(
        spark, [("a", ALLOW), ("z", ALLOW), ("b", BLOCK)], "host string, seed string"
    )

    scores = propagate_trust(
        create_small_df(spark, links, "source string, target string"),
        seeds_df,
        settings,
    ).collect()

    assert {row.host: row.trust for row in scores if row.trust} == pytest.approx(
        reference_host_scores(links, "az", settings)
    )
    expected_distrust = reference_host_scores(
        [link[::-1] for link in links], "b", settings
    )
    assert {row.host: row.distrust for row in scores if row.distrust} == pytest.approx(
        expected_distrust
    )


def test_blocks_hosts_linking_to_spam_unless_trust_exceeds_distrust(spark):
    outlinks = {
        "news.com": ["library.org"],
        "library.org": ["CASINO-royal.org", "library.org"],
        "farm.org": ["casino-royal.org"],
        "feeder.org": ["farm.org"],
        "cheap-pills.org": ["victim.org"],
        "victim.org": [],
        "adulthood.org": [],
    }
    format_link = "<a id=x href='https://{}/a'>".format
    rows = [
        (0, f"http://{host}/", "".join(map(format_link, targets)))
        for host, targets in outlinks.items()
    ]

    result = classify_urls(make_pages_df(spark, rows), URL_RULES)

    blocked_hosts = {row.host for row in result.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"farm.org", "feeder.org", "cheap-pills.org"}


def test_applies_longest_matching_rule_and_handles_edge_case_rows(spark):
    expected = {
        "HTTP://M.Example.COM/en/1?x=/#y": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com?next=http://a.net/es/": ("example.com", "", None, ALLOW),
        "http://a.net/ES/": ("a.net", "/ES/", None, ALLOW),
        f"http://{'a.' * 5000}net/fr/": (f"{'a.' * 5000}net", "/fr/", "net/fr/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [
        (None, url, html) for url in expected for html in (None, None, "<a " * 30_000)
    ]

    result = classify_urls(make_pages_df(spark, rows), URL_RULES)

    assert collect_row_counts(
        result.select("host", "path", "rule", "verdict")
    ) == Counter([*expected.values()] * 3)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert classify_urls(make_pages_df(spark, []), []).isEmpty()
