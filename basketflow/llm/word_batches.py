"""Split Arrow text batches into dictionary-encoded words inside tasks, so Python handles each distinct word once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

from basketflow.runtime import with_setting

SLICE_BYTES = 3 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python to about ``SLICE_BYTES``.

    The JVM and Python both buffer a whole batch off-heap, and their allocators retain that memory for later tasks.
    """
    return with_setting(spark, BATCH_BYTES_SETTING, str(SLICE_BYTES))


def iter_bounded_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Build a batch by splitting non-null texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def expanded(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map distinct word ``i`` to ``values[offsets[i]:offsets[i + 1]]``; return flat values and per-text offsets."""
        values_per_word = to_list_array(values, offsets).take(self.index)
        return values_per_word.flatten().to_numpy(), values_per_word.offsets.to_numpy()[
            self.offsets
        ].astype(np.int64)


def pad_between_texts(
    values: np.ndarray, offsets: np.ndarray, pad_width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad the end of each text so that no sliding window spans two texts. Return the new values and offsets."""
    return np.insert(
        values, np.repeat(offsets[1:], pad_width), pad_value
    ), offsets + pad_width * np.arange(len(offsets))
