"""Tests that Python workers receive text in size-bounded Arrow batches. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from basketflow.llm import packing, word_batches
from basketflow.llm.jaccard_join import JaccardJoin
from basketflow.llm.kneser_ney import KneserNey
from tests.llm import corpus


def pack(docs):
    return packing.pack(docs.withColumn("length", F.length("text").cast("long")))


@pytest.mark.parametrize("operator", [KneserNey.fit, JaccardJoin, pack])
def test_arrow_batch_size_stays_near_slice_limit(spark, monkeypatch, operator):
    slice_bytes = 4000
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(word_batches, "SLICE_BYTES", slice_bytes)
    docs = corpus.documents(
        spark, corpus.rows(corpus.generate_text(100, seed) for seed in range(60))
    ).coalesce(1)
    batch_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)

    def count_batches(batches):
        for batch in batches:
            batch_count.add(1)
            oversized_count.add(batch.nbytes > 2 * slice_bytes)
            yield batch

    texts_df = docs.select("doc_id", "text").mapInArrow(
        count_batches, "doc_id long, text string"
    )
    operator(
        docs.select("doc_id", "lang").join(
            texts_df.dropDuplicates(["doc_id"]), "doc_id", "left"
        )
    )

    assert batch_count.value > 1 and oversized_count.value == 0
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
