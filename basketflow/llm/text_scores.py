"""Aggregation of each text's partial scores across the shards of a language model.

A score table has four fields: ``doc_id``, its null flag, ``n_tokens`` and the raw bits of ``log_probability``.
The number of partial scores per text grows with the shard count, up to one per n-gram and spelling. Like the n-grams,
they are therefore shuffled in compressed blocks, and only each text's total score becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm.count_blocks import (
    serialize_blocks,
    repartition_by_shard,
    split_into_shard_blocks,
    merge_tables,
    read_blocks,
)

SCORE_COLUMNS = "doc_id long, n_tokens long, log_probability double"


def sum_adjacent_scores(
    doc_id: np.ndarray,
    is_null: np.ndarray,
    n_tokens: np.ndarray,
    log_probability: np.ndarray,
) -> np.ndarray:
    """Build a score table, summing consecutive entries that belong to the same text."""
    group_starts = np.flatnonzero(
        np.append(True, (doc_id[1:] != doc_id[:-1]) | (is_null[1:] != is_null[:-1]))
    )
    sums = np.add.reduceat(n_tokens, group_starts, dtype=np.int64), np.add.reduceat(
        log_probability, group_starts
    ).view(np.int64)
    return np.array([doc_id[group_starts], is_null[group_starts], *sums])


def _sum_scores_by_text(scores: np.ndarray) -> np.ndarray:
    *fields, log_probability = scores.take(np.lexsort(scores[:2]), axis=1)
    return sum_adjacent_scores(*fields, log_probability.view(float))


def to_score_batch(scores: np.ndarray) -> pa.RecordBatch:
    """Convert a score table to a record batch with the ``SCORE_COLUMNS`` schema."""
    doc_id, is_null, n_tokens, log_probability = scores
    columns = [
        pa.array(doc_id, mask=is_null > 0),
        n_tokens,
        log_probability.view(float),
    ]
    return pa.record_batch(columns, ["doc_id", "n_tokens", "log_probability"])


def to_score_blocks(
    partial_scores: Iterable[np.ndarray], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Sum a task's scores per text and hash-partition them by ``doc_id`` into at most one block per shard."""
    if (scores := merge_tables(partial_scores, _sum_scores_by_text)) is not None:
        shard_ids = (scores[0].view(np.uint64) * 0x9E3779B97F4A7C15 >> 32) % n_shards
        yield from serialize_blocks(split_into_shard_blocks(0, shard_ids, 0, scores))


def aggregate_scores(blocks: DataFrame, n_partitions: int) -> DataFrame:
    """Aggregate the :func:`to_score_blocks` output of all tasks into one ``SCORE_COLUMNS`` row per text."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_blocks in groupby(read_blocks(batches), lambda block: block.shard):
            yield to_score_batch(
                merge_tables(
                    (block.table for block in shard_blocks), _sum_scores_by_text
                )
            )

    return repartition_by_shard(blocks, n_partitions).mapInArrow(
        aggregate_partition, SCORE_COLUMNS
    )
