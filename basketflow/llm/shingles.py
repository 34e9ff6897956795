"""Shingle sets and prefix-filter signatures for the Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.count_tree import count_vector
from basketflow.llm.joins import MAX_BROADCAST_ROWS, find_frequency_threshold
from basketflow.llm.word_batches import (
    WordBatch,
    to_list_array,
    iter_bounded_slices,
    lengths_to_offsets,
    pad_between_texts,
)
from basketflow.runtime import staged

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BITS = 57
_LONGEST = 63


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, after ASCII lowercasing.

    A text with fewer words yields one shingle, and a text with no words yields none. The high bits of each hash encode
    the length so that long shingles sort first, because they are the least likely to recur by chance.
    """
    words = WordBatch.of(pc.ascii_lower(texts))
    index, offsets = pad_between_texts(
        words.index, words.offsets, width - 1, len(words.distinct)
    )
    word_hashes = np.append(words.hashes(), np.uint64(0))[index]
    word_lengths = (
        np.append(pc.binary_length(words.distinct).to_numpy(), 0)
        .clip(max=_LONGEST)
        .astype(np.uint16)[index]
    )
    n_windows = max(len(index) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    lengths = np.zeros(n_windows, np.uint16)
    for shift in range(width):
        hashes += word_hashes[shift : shift + n_windows]
        hashes *= _HASH_MULTIPLIER
        lengths += word_lengths[shift : shift + n_windows]
    hashes >>= 64 - _HASH_BITS
    shingles = (
        hashes.view(np.int64)
        | (_LONGEST - lengths.clip(max=_LONGEST)).astype(np.int64) << _HASH_BITS
    )
    n_words = np.diff(words.offsets)
    ends = offsets[:-1] + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _deduplicate_sorted(np.sort(shingles[start:end]))
        for start, end in zip(offsets[:-1], ends, strict=True)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


def _find_frequent_shingles(
    texts: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bounded, sorted array of the most frequent shingles, and their approximate counts.

    Every text is scanned, but each batch slice emits only the shingles that repeat within it. The counts are used only
    to order the shingles, and any order produces the same similar pairs.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_slices(batches):
            shingles = np.sort(
                np.concatenate(compute_shingle_sets(batch["text"].unique(), width))
            )
            repeated_shingles, n_repeats = np.unique_counts(
                shingles[1:][shingles[1:] == shingles[:-1]]
            )
            yield pa.record_batch(
                {"shingle": repeated_shingles, "count": n_repeats + 1}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "shingle long, count long"
    )
    with staged(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    ) as total_counts:
        top_shingles = total_counts.filter(
            F.col("count")
            >= find_frequency_threshold(total_counts, "count", MAX_BROADCAST_ROWS)
        ).toArrow()
    top_shingles = top_shingles.sort_by("shingle")
    return top_shingles["shingle"].to_numpy(), top_shingles["count"].to_numpy()


def compute_signatures(
    texts: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return ``doc_id, size, digest`` for each text's shingle set, its ``prefix``, the number of ``rare`` shingles at
    the start of that prefix, and its count vector serialized as ``counts`` with NumPy dtype ``count_type``.

    All sets use one global ordering, with frequent shingles last. The prefix length is one more than the number of a
    set's shingles that a similar set can lack, so the first shingle two similar sets share is in both prefixes.
    """
    frequent_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, width)
    )

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_shingles = np.append(
            frequent_broadcast.value[0], np.iinfo(np.int64).max
        )
        counts = np.append(frequent_broadcast.value[1], 0)

        def lookup_counts(shingles: np.ndarray) -> np.ndarray:
            positions = frequent_shingles.searchsorted(shingles)
            return counts[positions] * (frequent_shingles[positions] == shingles)

        def select_prefix(shingles: np.ndarray) -> tuple[np.ndarray, int]:
            length = min(
                len(shingles), len(shingles) * (100 - threshold_percent) // 100 + 1
            )
            if not lookup_counts(shingles[:length]).any():
                return shingles[:length], length
            frequencies = lookup_counts(shingles)
            return shingles[frequencies.argsort(kind="stable")[:length]], min(
                length, len(frequencies) - np.count_nonzero(frequencies)
            )

        for batch in iter_bounded_slices(batches):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            prefixes, rare_counts = zip(*map(select_prefix, shingle_sets), strict=True)
            vectors = list(map(count_vector, shingle_sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "prefix": to_list_array(
                        np.concatenate(prefixes),
                        lengths_to_offsets([len(prefix) for prefix in prefixes]),
                    ),
                    "rare": pa.array(rare_counts, pa.int64()),
                    "counts": [vector.tobytes() for vector in vectors],
                    "count_type": [vector.dtype.str for vector in vectors],
                }
            )

    schema = "doc_id long, size long, digest binary, prefix array<long>, rare long, counts binary, count_type string"
    return texts.mapInArrow(build_signatures, schema)
