"""Compressed block format for shuffling n-grams, so that each costs a few bytes instead of a full Spark row.

A table is an integer matrix of shape ``(fields, entries)``. Counts, if present, are stored in the last field.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

BLOCK_COLUMNS = "language long, shard long, kind long, block binary"


class Block(NamedTuple):
    language: int
    shard: int
    kind: int
    table: np.ndarray


def _get_byte_planes(table: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Return views of each field's byte planes, from the least significant byte up to the field's width."""
    byte_view = table.view(np.uint8).reshape(*table.shape, 8)
    return [
        byte_view[field, :, byte_idx]
        for field, width in enumerate(widths)
        for byte_idx in range(width)
    ]


def _compress_table(table: np.ndarray) -> bytes:
    table = np.ascontiguousarray(table, "<i8")
    widths = [
        (int(max_value).bit_length() + 7) // 8
        for max_value in table.view("<u8").max(axis=1, initial=1)
    ]
    return bytes([len(widths), *widths]) + zstandard.compress(
        np.concatenate(_get_byte_planes(table, widths)), 1
    )


def _decompress_table(block: bytes) -> np.ndarray:
    widths = block[1 : 1 + block[0]]
    payload = block[1 + block[0] :]
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        sum(widths), -1
    )
    table = np.zeros((len(widths), planes.shape[1]), "<i8")
    for target, plane in zip(_get_byte_planes(table, widths), planes, strict=True):
        target[:] = plane
    return table


def serialize_blocks(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """Yield a single record batch with the ``BLOCK_COLUMNS`` schema, or nothing if there are no blocks."""
    if rows := [(*key, _compress_table(table)) for *key, table in blocks]:
        yield pa.record_batch(
            list(zip(*rows, strict=True)), ["language", "shard", "kind", "block"]
        )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for *key, block in zip(*batch.columns, strict=True):
            yield Block(
                *(scalar.as_py() for scalar in key), _decompress_table(block.as_py())
            )


def split_into_shard_blocks(
    language: int, shards: np.ndarray, kind: int, fields: Sequence[np.ndarray]
) -> Iterator[Block]:
    """Yield one block per distinct value in ``shards``, preserving the order of entries within each shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
        if len(indices):
            yield Block(
                language,
                int(shards[indices[0]]),
                kind,
                np.array([field[indices] for field in fields]),
            )


def count_by_key(
    keys: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> np.ndarray:
    """Group by the non-negative ``keys`` and sum their ``counts`` (1 each by default), returning a sorted table."""
    sort_key = keys[0]
    for field in keys[1:]:
        bits = int(field.max(initial=0)).bit_length()
        if int(sort_key.max(initial=0)).bit_length() + bits > 63:
            sort_key = np.unique(sort_key, return_inverse=True)[1]
        sort_key = sort_key << bits | field
    order = (
        np.argsort(sort_key)
        if (sort_key[1:] < sort_key[:-1]).any()
        else np.arange(len(sort_key))
    )
    starts = np.flatnonzero(np.diff(sort_key[order], prepend=-1))
    sums = (
        np.diff(starts, append=len(sort_key))
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    first_indices = order[starts]
    return np.array([*(field[first_indices] for field in keys), sums])


def repartition_by_shard(blocks_df: DataFrame, num_partitions: int) -> DataFrame:
    """Co-locate each shard's blocks in one partition, sorted by kind."""
    return blocks_df.repartition(
        num_partitions, "language", "shard"
    ).sortWithinPartitions("language", "shard", "kind")


def merge_tables(
    tables: Iterable[np.ndarray], merge_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Merge tables incrementally, buffering only a few times the result size. Return None if there are no tables."""
    buffer, buffered_size = [], 0
    for table in tables:
        buffer.append(table)
        if (buffered_size := buffered_size + table.size) > 3 * buffer[0].size:
            buffer = [merge_fn(np.hstack(buffer))]
            buffered_size = buffer[0].size
    return merge_fn(np.hstack(buffer)) if buffer else None


def sum_count_blocks(blocks_df: DataFrame, num_partitions: int) -> DataFrame:
    """Sum counts into one block per shard and kind. Task memory scales with distinct keys, not their frequency."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, group in groupby(read_blocks(batches), lambda block: block[:3]):
            counts = merge_tables(
                (block.table for block in group),
                lambda table: count_by_key(table[:-1], table[-1]),
            )
            yield from serialize_blocks([Block(*key, counts)])

    return repartition_by_shard(blocks_df, num_partitions).mapInArrow(
        sum_partition, BLOCK_COLUMNS
    )
