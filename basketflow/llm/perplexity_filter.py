"""Quality classifier that keeps documents whose perplexity is typical of trusted text in the same language.

Each language with a model has an inclusive perplexity threshold. If a document's language is null or has at most one
word of trusted text, there is no model, and the document is kept with a null perplexity. Null and empty texts are
always rejected, and long texts are not truncated. Rows with a null ``doc_id`` are dropped and the rest are deduplicated
by ``doc_id`` (see ``deduplicate_by_id``). Extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.joins import deduplicate_by_id, filter_by_ids
from basketflow.llm.kneser_ney import KneserNey, ModelSettings
from basketflow.llm.ngrams import MAX_LANGUAGES
from basketflow.llm.text import SPACE, WORD, sanitize_text, split_words
from basketflow.runtime import materialize, staged, union_all

_TWO_WORDS_PATTERN = f"^{SPACE}*{WORD}{SPACE}+{WORD}"


@dataclass(frozen=True)
class CalibrationSettings:
    """Settings for calibrating the per-language perplexity thresholds.

    One in ``held_out_of`` trusted texts is held out, because perplexity on training data is biased low. A language's
    threshold is the ``quantile`` of its held-out log-perplexities, multiplied by ``1 + tolerance``. If there are too
    few held-out texts for any to fall above that quantile, the model is trained on all of the language's trusted texts
    and the threshold is estimated by cross-validation.
    """

    held_out_of: int = 5
    quantile: float = 0.99
    tolerance: float = 0.15


def _cross_validate_perplexity(
    texts: DataFrame, num_folds: int, settings: ModelSettings
) -> DataFrame:
    """Return the out-of-fold ``lang, perplexity`` for each distinct non-blank text, using per-language models.

    Texts are assigned to folds round-robin so that they never all land in the same fold. If a language has only one
    text, it is first split into chunks.
    """
    lang_window = Window.partitionBy("lang")
    distinct_texts = (
        texts.filter(F.col("text").rlike(WORD))
        .select("lang", split_words(F.col("text")).alias("words"))
        .distinct()
    )
    num_chunks = F.when(F.count("*").over(lang_window) == 1, num_folds).otherwise(1)
    with_chunk_length = distinct_texts.withColumn(
        "length", F.ceil(F.size("words") / num_chunks).cast("int")
    )
    with_chunk_start = with_chunk_length.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("words"), "length"))
    )
    chunks = with_chunk_start.select(
        "lang", F.array_join(F.slice("words", "start", "length"), " ").alias("text")
    )
    fold = (
        F.row_number().over(lang_window.orderBy(F.xxhash64("text"), "text")) % num_folds
    )
    with staged(
        chunks.withColumns({"fold": fold, "doc_id": F.monotonically_increasing_id()})
    ) as chunks_with_folds:
        model_name = F.concat_ws("/", "fold", "lang")
        other_folds = F.explode(
            F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
        )
        model = KneserNey.fit(
            chunks_with_folds.withColumn("fold", other_folds).withColumn(
                "lang", model_name
            ),
            settings,
        )
        scores = model.perplexities(chunks_with_folds.withColumn("lang", model_name))
        return materialize(
            chunks_with_folds.join(scores, "doc_id").select("lang", "perplexity")
        )


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    settings: ModelSettings = ModelSettings(),
    calibration: CalibrationSettings = CalibrationSettings(),
) -> DataFrame:
    """Classify ``doc_id, text, lang`` rows and return ``doc_id, lang, n_tokens, perplexity, max_perplexity, kept``.

    The models are trained on the documents whose ``doc_id`` is in ``trusted``.
    """
    deduplicated_docs = deduplicate_by_id(
        docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    )
    texts = deduplicated_docs.withColumn("text", sanitize_text())
    has_words = F.col("text").rlike(WORD)
    text_hash = F.xxhash64("text")
    # Split by text hash so that duplicates cannot leak between the training and held-out sets.
    is_held_out = F.pmod(text_hash, calibration.held_out_of) == 0
    trusted_ids = materialize(trusted.select("doc_id").distinct())
    # The trusted texts are read several times, so stage them to avoid rescanning the corpus.
    with staged(
        filter_by_ids(texts, trusted_ids).drop("doc_id").dropna(subset="lang")
    ) as trusted_texts:
        n_held_out = F.count_distinct(F.when(is_held_out, text_hash)).alias(
            "n_held_out"
        )
        first_word = F.regexp_extract("text", WORD, 0)
        is_splittable = F.bool_or(F.col("text").rlike(_TWO_WORDS_PATTERN)) | (
            F.min(first_word) != F.max(first_word)
        )
        lang_stats = (
            trusted_texts.filter(has_words)
            .groupBy("lang")
            .agg(n_held_out, is_splittable.alias("divisible"))
        )
        # Collecting one language over the limit is enough to make the fit reject the input.
        held_out_counts = dict(
            lang_stats.filter("divisible").drop("divisible").take(MAX_LANGUAGES + 1)
        )
        low_resource_langs = sorted(
            lang
            for lang, count in held_out_counts.items()
            if count * (1 - calibration.quantile) < 1
        )
        is_held_out = is_held_out & ~F.col("lang").isin(low_resource_langs)
        model = KneserNey.fit(
            trusted_texts.filter(F.col("lang").isin(*held_out_counts) & ~is_held_out),
            settings,
        )
        calibration_scores = [
            _cross_validate_perplexity(
                trusted_texts.filter(F.col("lang").isin(*lang_batch)),
                calibration.held_out_of,
                settings,
            )
            for lang_batch in batched(
                low_resource_langs, MAX_LANGUAGES // calibration.held_out_of
            )
        ]

    doc_metadata = texts.select(
        "doc_id", "lang", is_held_out.alias("held_out"), has_words.alias("has_words")
    )
    doc_metadata = doc_metadata.join(
        trusted_ids.withColumn("trusted", F.lit(True)), "doc_id", "left"
    )
    scored_docs = materialize(
        doc_metadata.join(model.perplexities(texts), "doc_id", "left")
    )
    calibration_scores.append(
        scored_docs.filter("trusted AND held_out AND n_tokens > 0").select(
            "lang", "perplexity"
        )
    )

    # Round to bound the size of the exact percentile's aggregation buffer.
    max_log_perplexity = F.percentile(
        F.round(F.ln("perplexity"), 3), calibration.quantile
    ) * (1 + calibration.tolerance)
    # Safe to broadcast: there is one row per modeled language, and the number of languages is capped.
    thresholds = F.broadcast(
        union_all(calibration_scores)
        .groupBy("lang")
        .agg(F.exp(max_log_perplexity).alias("max_perplexity"))
    )
    is_kept = F.expr("has_words AND (perplexity <= max_perplexity) IS NOT FALSE").alias(
        "kept"
    )
    docs_with_thresholds = scored_docs.join(thresholds, "lang", "left")
    return docs_with_thresholds.select(
        "doc_id", "lang", "n_tokens", "perplexity", "max_perplexity", is_kept
    )
