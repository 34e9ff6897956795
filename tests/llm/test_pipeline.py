"""Tests for the corpus pipeline stages on synthetic data with known junk and duplicates."""

from collections import Counter

import pytest

import corpus_pipeline
from basketflow.llm import joins
from basketflow.runtime import materialize, create_small_df
from tests.llm import corpus
from tests.support.session import NO_BROADCAST_CONF, configured

CLEAN_ROWS = [
    (n, corpus.generate_text(150, n), "aa", f"source{n % 3}") for n in range(90)
]
JUNK, COPY, NEAR_COPY = corpus.rows(
    [
        CLEAN_ROWS[0][1].replace(" ", "### "),
        CLEAN_ROWS[1][1],
        CLEAN_ROWS[2][1] + " Ta ne ri.",
    ],
    100,
)


def write_tables(spark, data_dir, rows, trusted_ids):
    corpus.documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = create_small_df(
        spark,
        [(doc_id, 1, 0) for doc_id in trusted_ids],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = [*CLEAN_ROWS, JUNK, COPY, NEAR_COPY, *corpus.EDGE_CASE_ROWS]
    data_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, [*range(3, 80), None]
    )
    results = [corpus.documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results


def test_each_filter_stage_drops_only_expected_rows(outputs):
    input_ids, quality_ids, exact_dedup_ids, near_dedup_ids = (
        {row.doc_id for row in docs.collect()} for docs in outputs[:4]
    )

    assert input_ids - quality_ids == {JUNK[0], 900, 901, 902, None}
    assert quality_ids - exact_dedup_ids == {1}
    assert exact_dedup_ids - near_dedup_ids == {NEAR_COPY[0]}
    assert outputs[1].count() == len(quality_ids)
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])


def test_mixing_upsamples_documents_and_all_are_packed(outputs):
    deduped_rows, mixed_rows, packed_rows = (docs.collect() for docs in outputs[3:])

    deduped_word_count, mixed_word_count = (
        sum(len(row.text.split()) for row in rows)
        for rows in (deduped_rows, mixed_rows)
    )
    assert mixed_word_count == pytest.approx(1.5 * deduped_word_count, abs=3)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert Counter(
        piece.doc_id for piece in packed_rows if piece.start == 0
    ) == Counter(row.doc_id for row in mixed_rows)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources]
)
def test_stage_output_is_unchanged_when_ids_exceed_broadcast_limit(
    spark, monkeypatch, outputs, stage
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    stage_index = [stage_fn for _, stage_fn in corpus_pipeline.STAGES].index(stage)

    with configured(spark, NO_BROADCAST_CONF):
        shuffle_join_rows = stage(spark, outputs[stage_index], "unused").collect()

    assert Counter(shuffle_join_rows) == Counter(outputs[stage_index + 1].collect())


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.drop_exact_copies, {901, 902, 903, 904, 905}),
        (corpus_pipeline.drop_near_copies, {900, 901, 902, 903, 904, 905}),
        (corpus_pipeline.mix_sources, {903, 904, 905}),
        (corpus_pipeline.pack_sequences, {900, 901, 902, 903, 904, 905, None}),
    ],
)
def test_downstream_stages_handle_edge_case_rows(spark, stage, ids):
    assert {
        row.doc_id
        for row in stage(
            spark, corpus.documents(spark, corpus.EDGE_CASE_ROWS), "unused"
        ).collect()
    } == ids


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
