"""Queries that run each corpus operator with production settings on ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.errors import BasketflowError
from basketflow.llm import (
    exact_dedup,
    language_id,
    licenses,
    mixing,
    packing,
    perplexity_filter,
    personal_data,
    quality_rules,
    url_filter,
)
from basketflow.llm.jaccard_join import JaccardJoin, SimilaritySettings
from basketflow.llm.url_filter import ALLOW, BLOCK, UrlRule
from basketflow.sources.inputs import ParquetFolder

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ParquetFolder(spark, sf_dir).read("documents")


def load_trusted_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the IDs of documents that are labelled as high quality and not labelled as toxic."""
    labels = ParquetFolder(spark, sf_dir).read("labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def build_token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` into pieces of at most 2,048 tokens, each with its token ``ids`` and their checksum."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise BasketflowError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    settings = packing.TokenizerSettings(
        os.path.join(resolved_dir, TOKENIZER_FILE), END_OF_DOCUMENT_ID, by_word=True
    )
    pieces = packing.tokenize_into_pieces(docs, settings)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences in each document."""
    return licenses.scan_licenses(documents(spark, sf_dir))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII: counts and a digest of the base spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return personal_data.find_personal_data(documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and whether it is typical for its language."""
    return perplexity_filter.classify(
        documents(spark, sf_dir), load_trusted_ids(spark, sf_dir)
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with four-word shingle Jaccard similarity >= 85%."""
    return JaccardJoin(
        documents(spark, sf_dir), SimilaritySettings(width=4, percent=85)
    ).components()


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to the host link graph."""
    return url_filter.classify_urls(
        ParquetFolder(spark, sf_dir).read("pages"), URL_RULES
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate all documents using a new digest index, and return the retained copy for each document."""
    return exact_dedup.deduplicate_standalone(documents(spark, sf_dir))


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token IDs."""
    return packing.pack(build_token_pieces(documents(spark, sf_dir)).drop("ids"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    prediction = language_id.fit(docs.filter(~held_out)).predict()
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def quality_signals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition and symbol counts, and whether it matches its language's reference histograms."""
    return quality_rules.evaluate_quality(documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix 1.5 times the size of the corpus."""
    return mixing.mix_sources(documents(spark, sf_dir), SOURCE_WEIGHTS).usage()
