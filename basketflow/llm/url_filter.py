"""URL filtering for web pages: apply explicit rules first, then fall back to link graph scores.

Trust propagates from trusted hosts along outgoing links (personalised PageRank, as in TrustRank by Gyongyi et al.,
2004). Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006).

Each input row produces one output row, including duplicates and rows without a ``page_id``. A URL that is null or has
no ``://`` gets an empty host and path, is excluded from the graph, and is allowed. Null or empty HTML yields no links,
extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.joins import join_skewed_groups
from basketflow.llm.text import ascii_lower, let, sanitize_text
from basketflow.runtime import materialize, create_small_df, union_all

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Words that mark a host name as gambling, pornography or pharmacy spam.
SPAM_WORDS = (
    "adult",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "viagra",
    "warez",
    "xxx",
)


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for trust and distrust propagation.

    Each seed starts with a score of 1. Each iteration multiplies the score by ``damping`` and splits it evenly across
    the host's links. A host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.05


def parse_host_and_path(url: Column) -> list[Column]:
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct ``source, target`` edges of the host link graph, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all(sanitize_text("html"), F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        *parse_host_and_path(sanitize_text("url")), F.explode(targets).alias("target")
    )
    edges = links.select(
        F.col("host").alias("source"), ascii_lower(F.col("target")).alias("target")
    )
    return edges.filter("source != target AND source != ''").distinct()


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``host, trust, distrust`` for the seed hosts and the hosts reached from them.

    ``links`` should be materialized, and ``seeds`` must hold distinct ``host, seed`` rows, where ``seed`` is ``ALLOW``
    or ``BLOCK``. Trust and distrust propagate in the same joins. Each iteration is materialized, and the loop stops
    early once no frontier node has outgoing edges.
    """
    edges = union_all(
        links.select(
            F.lit(label).alias("seed"),
            F.col(src_col).alias("host"),
            F.col(dst_col).alias("next"),
        )
        for label, src_col, dst_col in (
            (ALLOW, "source", "target"),
            (BLOCK, "target", "source"),
        )
    ).select(
        F.struct("seed", "host").alias("node"),
        F.struct("seed", F.col("next").alias("host")).alias("next"),
    )
    out_degrees = materialize(
        edges.groupBy("node").agg(F.count("*").alias("group_size"))
    )

    def materialize_with_degree(scores: DataFrame) -> DataFrame:
        return materialize(scores.join(out_degrees, "node", "left"))

    step_scores = [
        materialize_with_degree(
            seeds.select(
                F.struct("seed", "host").alias("node"), F.lit(1.0).alias("score")
            )
        )
    ]
    for _ in range(settings.steps):
        frontier = step_scores[-1].filter("group_size > 0")
        if frontier.isEmpty():
            break
        incoming_score = F.sum(
            settings.damping * F.col("score") / F.col("group_size")
        ).alias("score")
        next_scores = (
            join_skewed_groups(edges, frontier, "node")
            .groupBy(F.col("next").alias("node"))
            .agg(incoming_score)
        )
        step_scores.append(materialize_with_degree(next_scores))
    totals = (
        F.sum(F.when(F.col("node.seed") == label, F.col("score")).otherwise(0.0)).alias(
            name
        )
        for label, name in ((ALLOW, "trust"), (BLOCK, "distrust"))
    )
    return union_all(step_scores).groupBy("node.host").agg(*totals)


def _with_rules(hosts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add a ``rules`` array for each host and its parent domains, sorted longest first. Block rules win ties."""
    rules_df = create_small_df(
        hosts.sparkSession, set(rules), "verdict string, domain string, prefix string"
    )
    max_depth = max((rule.host.count(".") + 1 for rule in rules), default=1)

    def build_domain_suffixes(labels: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth)))
        return F.transform(
            lengths, lambda length: F.array_join(F.slice(labels, -length, length), ".")
        )

    host_domains = hosts.withColumn(
        "domain", F.explode(let(F.split("host", r"\."), build_domain_suffixes))
    )
    rule_name = F.concat("domain", "prefix")
    rule = F.struct(
        F.length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("name"),
        "prefix",
    )
    sorted_rules = F.sort_array(
        F.collect_list(F.when(F.isnotnull("prefix"), rule)), asc=False
    )
    return (
        host_domains.join(rules_df, "domain", "left")
        .groupBy(*hosts.columns)
        .agg(sorted_rules.alias("rules"))
    )


def _best_matching_rule(path: Column) -> Column:
    return F.get(F.filter("rules", lambda rule: path.startswith(rule["prefix"])), 0)


def _seed_label(spam_words: Sequence[str]) -> Column:
    """Return ``BLOCK`` if the host name contains a spam word, otherwise the verdict of its root path rule, if any."""
    spam_pattern = (
        "|".join(rf"(?<![a-z]){re.escape(word)}(?![a-z])" for word in spam_words)
        or "(?!)"
    )
    return F.when(F.col("host").rlike(spam_pattern), BLOCK).otherwise(
        _best_matching_rule(F.lit("/"))["verdict"]
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    spam_words: Sequence[str] = SPAM_WORDS,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Classify ``page_id, url, html`` rows, returning ``page_id, host, path, rule, verdict, trust, distrust``.

    The longest matching rule determines the verdict. If no rule matches, seed hosts use their seed label and other
    hosts are classified by their trust and distrust scores.
    """
    parsed_urls = pages.select("page_id", *parse_host_and_path(sanitize_text("url")))
    host_rules = _with_rules(
        parsed_urls.groupBy("host").agg(F.count("*").alias("group_size")), rules
    )
    hosts = materialize(host_rules.withColumn("seed", _seed_label(spam_words)))
    links = materialize(extract_host_links(pages))
    target_hosts = _with_rules(
        links.select(F.col("target").alias("host")).distinct(), rules
    )
    seeds = (
        hosts.select("host", "seed")
        .union(target_hosts.select("host", _seed_label(spam_words)))
        .dropna()
        .distinct()
    )

    scored_hosts = hosts.join(
        propagate_trust(links, seeds, settings), "host", "left"
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = (F.col("distrust") >= settings.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    graph_verdict = F.coalesce("seed", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    rule = _best_matching_rule(F.col("path"))
    return join_skewed_groups(parsed_urls, materialize(scored_hosts), "host").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], graph_verdict).alias("verdict"),
        "trust",
        "distrust",
    )
