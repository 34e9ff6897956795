"""Column expressions for text processing."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast the column to a non-null string. Invalid UTF-8 bytes become replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separator: str = r"[\x09-\x0D]") -> Column:
    """Split into words on spaces and ``separator`` matches. A plain split is much cheaper than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, separator, " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def word_ngrams(words: Column, width: int) -> Column:
    """Return all space-joined n-grams of ``width`` words, or an empty array if there are fewer words."""

    def build_ngrams(bound: Column) -> Column:
        first_words = F.slice(
            bound, 1, F.greatest(F.size(bound) - (width - 1), F.lit(0))
        )
        return F.transform(
            first_words,
            lambda word, i: F.concat_ws(
                " ", word, *(bound[i + k] for k in range(1, width))
            ),
        )

    return let(words, build_ngrams)
