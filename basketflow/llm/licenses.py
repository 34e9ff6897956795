"""License detection using the Dice coefficient over word bigrams, implemented with built-in DataFrame functions only.

A license may be a whole file, a header or a single sentence, so each text is matched at several granularities: full
text, paragraph, line, sentence, and spans with a high density of template bigrams. A passage is only compared with
templates whose size makes the similarity threshold reachable.

Null, empty and single-word texts match no license, and long texts are not truncated. Rows with a null ``doc_id`` are
dropped and the rest are deduplicated by ``doc_id`` (see ``deduplicate_by_id``). Extra columns are ignored, and empty
input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.sql import literal
from basketflow.llm.joins import MAX_BROADCAST_ROWS, deduplicate_by_id
from basketflow.llm.license_templates import TEMPLATES, LicenseTemplate
from basketflow.llm.text import let, sanitize_text, word_ngrams, split_words
from basketflow.runtime import create_small_df

_TERM_SEPARATOR = r"[^a-z \p{L}\p{N}]"
_PASSAGE_BREAKS = (r"\n[^\S\n]*+\n", r"\n", r"\n|(?<=[.!?|])\s")
# A span of license text ends after this many words without a template bigram hit.
_MAX_HIT_GAP = 4


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words, dropping punctuation and comment markers and normalizing "licence"."""
    return split_words(
        F.regexp_replace(F.lower(text), "licenc", "licens"), _TERM_SEPARATOR
    )


def _bigram_set(terms: Column) -> Column:
    return F.array_distinct(word_ngrams(terms, 2))


def _size_bounds(size: int, min_dice: Fraction) -> range:
    """Return the set sizes that can reach ``min_dice`` against a set of ``size`` elements.

    The lower bound is also the minimum required overlap.
    """
    ratio = min_dice / (2 - min_dice)
    return range(math.ceil(size * ratio), math.floor(size / ratio) + 1)


def _select_anchor_bigrams(bigrams: Sequence[str], min_dice: Fraction) -> list[str]:
    """Select enough of the longest bigrams that any text reaching ``min_dice`` must contain one (prefix filtering)."""
    return sorted(bigrams, key=len, reverse=True)[
        : len(bigrams) - _size_bounds(len(bigrams), min_dice).start + 1
    ]


def _in_set_sql(expr: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate. Using a SQL string avoids the JVM call per value that the Column API makes."""
    return (
        f"{expr} IN ({', '.join(map(literal, sorted(values)))})" if values else "false"
    )


def _extract_hit_spans(terms: Column, hits: Column) -> Column:
    """Group nearby ``hits`` (bigram positions in ascending order) into spans and return the text of each span."""
    span_starts = F.filter(
        hits,
        lambda pos, i: F.coalesce(pos - F.get(hits, i - 1) > _MAX_HIT_GAP, F.lit(True)),
    )
    span_ends = F.filter(
        hits,
        lambda pos, i: F.coalesce(F.get(hits, i + 1) - pos > _MAX_HIT_GAP, F.lit(True)),
    )
    return F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.concat_ws(" ", F.slice(terms, start + 1, end - start + 2)),
    )


def _filter_by_anchor_bigrams(
    texts: DataFrame, anchor_bigrams: Collection[str]
) -> DataFrame:
    is_anchor_start = _in_set_sql(
        "term", {bigram.partition(" ")[0] for bigram in anchor_bigrams}
    )
    is_anchor = _in_set_sql("concat(term, ' ', get(bound, i + 1))", anchor_bigrams)
    has_anchor = f"exists(array(terms), bound -> size(filter(bound, (term, i) -> {is_anchor_start} AND {is_anchor})) > 0)"
    return texts.withColumn("terms", _tokenize(F.col("text"))).filter(has_anchor)


def _extract_candidate_passages(
    docs: DataFrame, anchor_bigrams: Collection[str], template_bigrams: Collection[str]
) -> DataFrame:
    """Return ``doc_id, passage, bigrams, size`` for each passage that contains an anchor bigram."""
    candidate_docs = _filter_by_anchor_bigrams(
        docs.select("doc_id", sanitize_text().alias("text")), anchor_bigrams
    )
    is_hit = _in_set_sql("concat(term, ' ', get(terms, i + 1))", template_bigrams)
    hits = F.expr(
        f"array_compact(transform(terms, (term, i) -> if({is_hit}, i, NULL)))"
    )
    hit_spans = let(
        hits, lambda positions: _extract_hit_spans(F.col("terms"), positions)
    )
    passage_texts = F.concat(
        F.array("text"),
        *(F.split("text", pattern) for pattern in _PASSAGE_BREAKS),
        hit_spans,
    )
    passages = candidate_docs.select(
        "doc_id", F.posexplode(F.array_distinct(passage_texts)).alias("passage", "text")
    )
    candidate_passages = _filter_by_anchor_bigrams(passages, anchor_bigrams).withColumn(
        "bigrams", _bigram_set(F.col("terms"))
    )
    return candidate_passages.select(
        "doc_id", "passage", "bigrams", F.size("bigrams").alias("size")
    )


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return the best-matching template for each passage, provided it scores at least ``min_dice``.

    The output columns are ``doc_id, license, dice, shared``, where ``shared`` is the number of overlapping bigrams.
    """
    spark = docs.sparkSession
    threshold = Fraction(str(min_dice))
    templates_df = create_small_df(spark, templates, "license string, text string")
    tokenized_templates = [
        tuple(row)
        for row in templates_df.select(
            "license", _bigram_set(_tokenize(sanitize_text()))
        ).collect()
        if row[1]
    ]
    size_rows = [
        (size, i)
        for i, (_, bigrams) in enumerate(tokenized_templates)
        for size in _size_bounds(len(bigrams), threshold)
    ]
    size_lookup = create_small_df(spark, size_rows, "size int, template int")
    template_rows = [
        (template_id, *template)
        for template_id, template in enumerate(tokenized_templates)
    ]
    template_lookup = create_small_df(
        spark, template_rows, "template int, license string, wording array<string>"
    )
    if (
        len(size_rows) + sum(len(bigrams) for _, bigrams in tokenized_templates)
        <= MAX_BROADCAST_ROWS
    ):
        size_lookup = F.broadcast(size_lookup)
        template_lookup = F.broadcast(template_lookup)

    anchor_bigrams = {
        bigram
        for _, bigrams in tokenized_templates
        for bigram in _select_anchor_bigrams(bigrams, threshold)
    }
    passages = _extract_candidate_passages(
        docs,
        anchor_bigrams,
        {bigram for _, bigrams in tokenized_templates for bigram in bigrams},
    )
    overlap = F.size(F.array_intersect("bigrams", "wording"))
    total_size = F.col("size") + F.size("wording")
    matches = passages.join(size_lookup, "size").join(template_lookup, "template")
    matches = matches.filter(
        2 * overlap.cast("long") * threshold.denominator
        >= total_size.cast("long") * threshold.numerator
    )
    best_match = F.max(
        F.struct(
            (2 * overlap / total_size).alias("dice"), overlap.alias("shared"), "license"
        )
    )
    return (
        matches.groupBy("doc_id", "passage")
        .agg(best_match.alias("best"))
        .select("doc_id", "best.*")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect licenses and return ``doc_id, license, dice, licenses`` for every document.

    ``licenses`` lists every detected license. ``license`` is the match with the most overlapping bigrams, with ties
    broken by the highest ``dice`` and then by the name that sorts last. ``license`` and ``dice`` are null if nothing
    matches.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    doc_matches = (
        find_license_matches(docs, templates, min_dice)
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("shared", "dice", "license")).alias("main"),
            F.sort_array(F.collect_set("license")).alias("all"),
        )
    )
    licenses = F.coalesce("all", F.array().cast("array<string>")).alias("licenses")
    return (
        docs.select("doc_id")
        .join(doc_matches, "doc_id", "left")
        .select("doc_id", "main.license", "main.dice", licenses)
    )
