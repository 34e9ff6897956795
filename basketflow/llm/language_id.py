"""Compression-based language identification: a text compresses best with the dictionary of its own language.

Each dictionary is plain sample text, which zstandard uses as a raw-content dictionary for back-references.

Each row is predicted independently from its full text, so duplicate rows and null ids pass through. Texts that are
null, empty or contain no letters get ``und`` with score 0, as do all texts if there was no usable training data. Ties
go to the language that sorts first and are marked as not confident.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.errors import BasketflowError
from basketflow.llm.text import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# The fastest level that searches for the longest match. Lower levels are much worse at distinguishing languages.
COMPRESSION_LEVEL = 5
PASSAGE_CHARS = 256
# Compress in independent chunks, since a long text would otherwise match mostly itself rather than the dictionary.
_PART_BYTES = 4096
# Digits and punctuation mostly indicate tables, lists and spam rather than the language.
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "confident": pa.bool_()}
)


def _normalise_text(text: str) -> bytes:
    return (
        text.lower()
        .encode()
        .translate(None, _IGNORED_BYTES)
        .replace(b"\n", b" ")
        .replace(b"  ", b" ")
    )


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    chunks = (
        data[start : start + _PART_BYTES] for start in range(0, len(data), _PART_BYTES)
    )
    return sum(len(compressor.compress(chunk)) for chunk in chunks)


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier with one compression dictionary per language."""

    dictionaries: dict[str, bytes]

    def predict(self, text_col: str = "text", min_margin: float = 0.01) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``confident`` for ``text_col``.

        ``score`` is the fraction of bytes the best language saves over the runner-up, or over no dictionary if there is
        only one language. Predictions below ``min_margin`` still report the language, but are not ``confident``.
        """
        dictionaries = self.dictionaries

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = {
                language: _create_compressor(content)
                for language, content in dictionaries.items()
            }
            baseline_compressor = _create_compressor(b"")

            def predict_text(text: str) -> tuple[str, float, bool]:
                data = _normalise_text(text)
                (best_size, language), *rest = sorted(
                    (_compressed_size(c, data), name) for name, c in compressors.items()
                )
                runner_up_size = (
                    rest[0][0] if rest else _compressed_size(baseline_compressor, data)
                )
                margin = max(0.0, 1 - best_size / runner_up_size)
                return language, margin, margin > 0 and margin >= min_margin

            for texts in batches:
                letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
                results = [
                    (
                        predict_text(text.as_py())
                        if has_letter and compressors
                        else (UNDETERMINED, 0.0, False)
                    )
                    for text, has_letter in zip(texts, letter_mask, strict=True)
                ]
                yield pa.array(results, _PREDICTION_TYPE)

        return F.arrow_udf(
            predict_batches, "lang_pred string, score double, confident boolean"
        )(sanitize_text(text_col))


def fit(labelled: DataFrame, passages_per_language: int = 384) -> LanguageModel:
    """Build dictionaries from ``text, lang`` rows, ignoring those with a null language or no letters.

    Each language's texts are hashed into ``passages_per_language`` buckets, which bounds the sample. The text with the
    smallest hash in each bucket contributes a passage from its longest line, which is rarely boilerplate. Duplicate
    texts therefore count once, and the model does not depend on ids or row order.
    """
    texts = labelled.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.struct(F.length(line), line.alias("line"))
    )
    passage = F.substring(F.array_max(lines)["line"], -PASSAGE_CHARS, PASSAGE_CHARS)
    candidates = texts.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select("lang", F.xxhash64("text").alias("draw"), passage.alias("passage"))
    buckets = candidates.groupBy("lang", F.pmod("draw", passages_per_language)).agg(
        F.min_by("passage", "draw")
    )
    sample = sorted(buckets.take(MAX_LANGUAGES * passages_per_language + 1))
    passages_by_language: dict[str, list[str]] = {}
    for language, _, passage in sample:
        passages_by_language.setdefault(language, []).append(passage)
    if len(passages_by_language) > MAX_LANGUAGES:
        raise BasketflowError(f"The labels name more than {MAX_LANGUAGES} languages.")
    return LanguageModel(
        {
            language: _normalise_text(" ".join(passages))
            for language, passages in passages_by_language.items()
        }
    )
