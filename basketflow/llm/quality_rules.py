"""Rule-based document quality signals, implemented with built-in DataFrame functions only.

Base rules reject texts that are very short or repetitive. In addition, each text's character-class and common-word
histograms are compared with reference histograms for its language using the Jensen-Shannon distance (base 2, 0 to 1).

Each input row produces one output row, including duplicates and rows with a null ``doc_id``. A null text is treated as
empty and fails the base rules. A distance is null, and never causes a rejection, if the text is too short or its
language is null or has too few documents for a reference. Ties in word frequency are broken by code point. Other
columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from basketflow.llm.text import WORD, let, sanitize_text, split_words
from basketflow.runtime import materialize

REPEAT_WINDOW = 5
_POSITION_BITS = 31
SYMBOL = r"[#*$%&|<>]"
# Uppercase letters, digits and prose punctuation. The remaining classes are lowercase letters, whitespace and "other".
_MINOR_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，]""",
)
_COMMON_ASCII_CHARS = r"[a-z\x20\x09-\x0D]+"
_OTHER_LOWERCASE_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_NUM_CHARACTER_CLASSES = len(_MINOR_CLASSES) + 3
_BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@dataclass(frozen=True)
class QualityThresholds:
    """Base rule thresholds, minimum sample sizes for computing distances, and maximum distances for long texts."""

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 24
    min_reference_docs: int = 10
    min_chars_for_distance: int = 100
    min_words_for_distance: int = 30
    max_char_distance: float = 0.16
    max_word_distance: float = 0.25


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _filter_duplicated_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must also order them by that key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key_fn(entry).isin(
                *(key_fn(F.get(sorted_entries, i + k)) for k in (-1, 1))
            ),
        )

    return let(F.sort_array(entries), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window. Only windows with equal hashes are compared word by word."""

    def window_at(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def resolve_window(key: Column) -> Column:
        start = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.array_join(window_at(start), " ").alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        keys = F.transform(
            hashes,
            lambda window_hash, start: F.shiftleft(window_hash, _POSITION_BITS) + start,
        )
        candidates = F.transform(
            _filter_duplicated_entries(
                keys, lambda key: F.shiftright(key, _POSITION_BITS)
            ),
            resolve_window,
        )
        starts = F.sort_array(
            _filter_duplicated_entries(candidates, lambda candidate: candidate["text"])[
                "start"
            ]
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(starts, count_covered_words),
        ).otherwise(0)

    return let(
        F.transform(words, lambda _, start: F.xxhash64(window_at(start))),
        count_from_hashes,
    )


def _character_histogram(text: Column, word_chars: Column) -> Column:
    """Count characters per class. Lowercase letters and whitespace are stripped first to shorten the other scans."""

    def count_classes(remainder: Column) -> Column:
        minor_counts = F.array(
            *(
                F.length(remainder)
                - F.length(F.regexp_replace(remainder, f"{pattern}+", ""))
                for pattern in _MINOR_CLASSES
            )
        )
        major_counts = F.array(
            word_chars - F.length(remainder), F.length(text) - word_chars
        )
        return let(
            minor_counts,
            lambda counts: F.concat(
                major_counts,
                counts,
                F.array((F.length(remainder) - _array_sum(counts)).cast("int")),
            ),
        )

    return let(
        F.regexp_replace(
            F.regexp_replace(text, _COMMON_ASCII_CHARS, ""),
            _OTHER_LOWERCASE_LETTERS,
            "",
        ),
        count_classes,
    )


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Count the occurrences of each common word. The first bin counts all other words."""
    max_length = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    short_words = let(
        max_length,
        lambda limit: F.filter(words, lambda word: F.octet_length(word) <= limit),
    )
    common_counts = let(
        short_words,
        lambda bound: F.transform(
            common_words,
            lambda word: F.size(bound) - F.size(F.array_remove(bound, word)),
        ),
    )
    return let(
        common_counts,
        lambda counts: F.array_prepend(
            counts, (F.size(words) - _array_sum(counts)).cast("int")
        ),
    )


def _find_common_words(texts: DataFrame, top_k: int) -> DataFrame:
    """Return ``lang, common``: the top words by document frequency. Spark applies the rank limit before its shuffle."""
    occurrences = texts.dropna().select(
        "lang", F.explode(F.array_distinct(split_words(F.col("text")))).alias("word")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        occurrences.groupBy("lang", "word")
        .count()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
    )
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("common")
    )


def _build_document_profiles(
    texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute the base signals and both histograms for ``doc_id, lang, text, common`` rows."""
    text, words = F.col("text"), F.col("words")
    # An array column is decoded on every access, whereas the result of a lambda is not.
    decoded_words = F.transform(words, lambda word: word)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    signals = {
        "n_words": F.size(words),
        "word_chars": F.col("letters"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": let(
            lines, lambda bound: F.size(bound) - F.size(F.array_distinct(bound))
        ),
        "n_repeat_words": let(decoded_words, _count_repeated_words),
    }
    tokenized = texts.withColumn("words", split_words(text)).withColumn(
        "letters", F.length(F.concat_ws("", words))
    )
    profiles = tokenized.select(
        "doc_id",
        "lang",
        *(signal.cast("long").alias(name) for name, signal in signals.items()),
        _character_histogram(text, F.col("letters")).alias("char_counts"),
        _word_histogram(words, F.col("common")).alias("word_counts"),
    )
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    return profiles.withColumn(
        "base_failed", (F.col("n_words") < thresholds.min_words) | is_repetitive
    )


def _build_reference_histograms(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Build per-language histograms from each bin's length-weighted median proportion, which is robust to outliers.

    Proportions are rounded, which bounds the aggregation state of each exact median to 10,001 values.
    """

    def median_proportions(counts_col: str, n_bins: int, total_col: str) -> Column:
        proportion_sql = f"round(try_divide(get({counts_col}, {{}}), {total_col}), 4)"
        medians_sql = ", ".join(
            f"percentile({proportion_sql.format(i)}, 0.5, n_words)"
            for i in range(n_bins)
        )
        return F.expr(f"array_compact(array({medians_sql}))")

    valid_profiles = profiles.filter(F.isnotnull("lang") & ~F.col("base_failed"))
    references = (
        valid_profiles.withColumn("chars", _array_sum(F.col("char_counts")))
        .groupBy("lang")
        .agg(
            F.count("*").alias("documents"),
            median_proportions("char_counts", _NUM_CHARACTER_CLASSES, "chars").alias(
                "char_reference"
            ),
            median_proportions(
                "word_counts", thresholds.common_words + 1, "n_words"
            ).alias("word_reference"),
        )
    )
    return references.filter(F.col("documents") >= thresholds.min_reference_docs)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Normalise two histograms with the same bins and return their distance, or null if either is all zeros."""

    def normalize(histogram: Column) -> Column:
        return let(
            _array_sum(histogram),
            lambda total: F.transform(
                histogram, lambda count: F.try_divide(count, total)
            ),
        )

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)) / 2)

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(
                    normalize(left),
                    normalize(right),
                    lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
                )
            )
        )
    )


def _exceeds_distance_limit(distance_col: str, counts_col: str, limit: float) -> Column:
    """Check the distance against ``limit`` plus three sigmas of sampling noise, since short texts deviate by chance."""
    dof = F.size(counts_col) - 1
    noise_margin = F.try_divide(
        dof + 3 * F.sqrt(2 * dof), 8 * math.log(2) * _array_sum(F.col(counts_col))
    )
    return F.coalesce(F.col(distance_col) ** 2 > limit**2 + noise_margin, F.lit(False))


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the base signals and ``base_failed, kept, char_distance, word_distance`` for ``doc_id, text, lang`` rows.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts the words in five-word windows that occur more than once.
    """

    def prepare_lookup(df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            materialize(df),
            MAX_BROADCAST_ROWS // (thresholds.common_words + _NUM_CHARACTER_CLASSES),
        )

    def distance_to_reference(kind: str, min_count: int) -> Column:
        counts = F.col(f"{kind}_counts")
        return F.when(
            _array_sum(counts) >= min_count,
            jensen_shannon_distance(counts, F.col(f"{kind}_reference")),
        )

    texts = docs.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        sanitize_text().alias("text"),
    )
    common_words = prepare_lookup(
        _find_common_words(texts.drop("doc_id"), thresholds.common_words)
    )
    profiles = materialize(
        _build_document_profiles(texts.join(common_words, "lang", "left"), thresholds)
    )
    distances = {
        "char_distance": distance_to_reference(
            "char", thresholds.min_chars_for_distance
        ),
        "word_distance": distance_to_reference(
            "word", thresholds.min_words_for_distance
        ),
    }
    is_outlier = _exceeds_distance_limit(
        "char_distance", "char_counts", thresholds.max_char_distance
    )
    is_outlier |= _exceeds_distance_limit(
        "word_distance", "word_counts", thresholds.max_word_distance
    )
    with_distances = profiles.join(
        prepare_lookup(_build_reference_histograms(profiles, thresholds)),
        "lang",
        "left",
    ).withColumns(distances)
    return with_distances.select(
        *_BASE_COLUMNS, (~F.col("base_failed") & ~is_outlier).alias("kept"), *distances
    )
