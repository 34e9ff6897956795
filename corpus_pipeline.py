"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the columns of ``docs``, including any beyond ``doc_id, text, lang, source``.

Empty input gives empty output in every stage. The first four drop rows with a null ``doc_id`` and deduplicate on
``doc_id``. Each stage's docstring describes how it handles empty texts and ties; no text is ever truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import exact_dedup, mixing, packing, perplexity_filter, queries
from basketflow.llm.jaccard_join import JaccardJoin
from basketflow.llm.joins import deduplicate_by_id, filter_by_ids
from basketflow.runtime import materialize
from basketflow.session import get_spark_session


def _filter_docs_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    return filter_by_ids(deduplicate_by_id(docs), ids_df)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and empty texts and perplexity outliers. Texts in a language without a model are kept."""
    return _filter_docs_by_id(
        docs,
        perplexity_filter.classify(
            docs, queries.load_trusted_ids(spark, sf_dir)
        ).filter("kept"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ``doc_id``. Null and empty texts are treated as equal."""
    return _filter_docs_by_id(
        docs, exact_dedup.deduplicate_standalone(docs).filter("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per near-duplicate cluster (80% Jaccard, 5-word shingles) and all wordless texts."""
    return _filter_docs_by_id(
        docs, JaccardJoin(docs).components().filter("doc_id = component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time a document or excerpt is sampled into the mix. Texts without words are never sampled."""
    mixed_df = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).excerpts(docs)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each row's pieces, repeats included. An empty text is one token."""
    return packing.pack(queries.build_token_pieces(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(get_spark_session("corpus pipeline"), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
