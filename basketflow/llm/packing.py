"""Sequence packing for tokenized documents, using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into pieces no longer than the sequence length. The packing plan is computed from the histogram of
piece lengths alone, so its size is bounded by the sequence length regardless of corpus size. Each piece is then
assigned to a sequence by its rank among pieces of the same length.

Every row is packed: duplicates are not removed and ``doc_id`` may be null. A null or empty text produces only the
end-of-document token. Pieces of equal length are ranked by hash, so the order is deterministic across runs. Extra
document columns are ignored, and empty input produces no sequences.
"""

from __future__ import annotations

import heapq
import re
import string
import struct
from collections.abc import Iterator, Mapping
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketflow.llm.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    with_preceding_sum,
)
from basketflow.llm.text import sanitize_text
from basketflow.llm.word_batches import (
    WordBatch,
    iter_bounded_slices,
    lengths_to_offsets,
    use_small_arrow_batches,
)
from basketflow.runtime import materialize, create_small_df

SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([A-Za-z]++)([{_PUNCTUATION}]*+)")


class TokenizerSettings(NamedTuple):
    """The path to a ``tokenizers`` file, which is only needed on the driver, and the end-of-document token ID.

    Only set ``by_word`` for tokenizers that discard whitespace. A text's token IDs are then the concatenation of its
    words' IDs, and each worker keeps a bounded word cache to avoid re-encoding them.
    """

    path: str
    end_id: int
    by_word: bool = False


class _Encoder:
    def __init__(self, definition: str, end_id: int, by_word: bool):
        self.end_id = end_id
        self.by_word = by_word
        self._known: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._has_shortcut = by_word and self._splits_plainly()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` appended to each text, and the offsets of the texts."""
        if self.by_word:
            words = WordBatch.of(texts)
            ids, offsets = words.expanded(
                *_concat_token_ids(
                    self._word_ids(words.distinct.to_numpy(zero_copy_only=False))
                )
            )
        else:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            ids, offsets = _concat_token_ids(
                [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
            )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _splits_plainly(self) -> bool:
        """Check whether the tokenizer's preprocessing only lowercases plain words and splits off trailing punctuation."""
        tokenizer = self._tokenizer
        probe = string.ascii_letters + _PUNCTUATION
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if None in (tokenizer.normalizer, tokenizer.pre_tokenizer) or any(
            set(t.content) <= set(probe) for t in added_tokens
        ):
            return False
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(probe)
        )
        return [part for part, _ in parts] == [
            string.ascii_letters.lower(),
            _PUNCTUATION,
        ]

    def _encoded(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its token IDs. Plain words take a fast path that calls the tokenizer model directly."""
        tokenize = self._tokenizer.model.tokenize
        fallback_words = []
        for word in words:
            if plain_match := self._has_shortcut and _PLAIN_WORD.fullmatch(word):
                tokens = tokenize(plain_match[1].lower()) + tokenize(plain_match[2])
                yield word, struct.pack(
                    f"<{len(tokens)}I", *[token.id for token in tokens]
                )
            else:
                fallback_words.append(word)
        for batch in batched(fallback_words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                list(batch), is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            byte_offsets = ID_TYPE.itemsize * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from zip(
                batch,
                (ids[start:end] for start, end in pairwise(byte_offsets.tolist())),
                strict=True,
            )

    def _word_ids(self, words: np.ndarray) -> list[bytes]:
        encoded_words = list(map(self._known.get, words))
        cache_misses = {
            words[position]: position
            for position, ids in enumerate(encoded_words)
            if ids is None
        }
        for word, ids in self._encoded(list(cache_misses)):
            encoded_words[cache_misses[word]] = ids
            if (
                len(self._known) < _WORD_CACHE_SIZE
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = ids
        return encoded_words


def _concat_token_ids(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, buffers), np.int64, len(buffers)) // ID_TYPE.itemsize
    return np.frombuffer(b"".join(buffers), ID_TYPE), lengths_to_offsets(lengths)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_settings: TokenizerSettings,
    max_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``max_length`` tokens plus any remainder.

    Returns ``doc_id, start, length, doc_tokens, ids``. ``ids`` holds little-endian unsigned 32-bit integers, and
    ``start`` is the piece's token offset within the document.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder here also preserves its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_settings.path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(
                worker_state["definition"],
                tokenizer_settings.end_id,
                tokenizer_settings.by_word,
            )
        for batch in iter_bounded_slices(batches):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // max_length)
            doc_index = np.repeat(np.arange(len(batch)), piece_counts)
            start = (
                np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
            ) * max_length
            length = np.minimum(doc_tokens[doc_index] - start, max_length)
            piece_bytes = [
                ids[begin:end].astype(ID_TYPE).tobytes()
                for begin, end in pairwise(lengths_to_offsets(length))
            ]
            columns = {
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_index],
                "ids": piece_bytes,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_index), **columns}
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


class PackingPattern(NamedTuple):
    """A layout shared by ``sequences`` sequences: ``runs`` of ``(length, piece count)`` totaling ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(
        self, length: int, num_sequences: int, num_pieces: int = 1
    ) -> PackingPattern:
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + num_pieces
        return PackingPattern(
            self.used + length * num_pieces, tuple(runs.items()), num_sequences
        )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest sequences. New sequences are created only when none has room."""
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        if not 0 < length <= max_length:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {max_length}."
            )
        while remaining:
            if patterns and patterns[0].used + length <= max_length:
                shortest = heapq.heappop(patterns)
                num_sequences = min(remaining, shortest.sequences)
                num_pieces = 1
                if num_sequences < shortest.sequences:
                    heapq.heappush(
                        patterns,
                        shortest._replace(sequences=shortest.sequences - num_sequences),
                    )
            else:
                shortest = PackingPattern(0, (), 0)
                num_pieces = min(remaining, max_length // length)
                num_sequences = remaining // num_pieces
            heapq.heappush(
                patterns, shortest.extended(length, num_sequences, num_pieces)
            )
            remaining -= num_sequences * num_pieces
    return sorted(patterns, reverse=True)


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """For each run in each pattern, yield the rank range of its pieces and the sequence and offset of the first."""
    next_rank_by_length: dict[int, int] = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + num_pieces * pattern.sequences
            yield length, first_rank, next_rank_by_length[
                length
            ], num_pieces, first_sequence, offset
            offset += length * num_pieces
        first_sequence += pattern.sequences


def pack(pieces: DataFrame, max_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`tokenize_into_pieces`.

    Ranking uses only lengths and hashes, not the token data.
    """
    nested_pieces = pieces.drop("sequence_id", "offset").select(
        "length", F.struct("*").alias("piece")
    )
    indexed_pieces = nested_pieces.withColumns(
        {"digest": F.xxhash64("piece"), "number": F.monotonically_increasing_id()}
    )
    with use_small_arrow_batches(pieces.sparkSession):
        materialized_pieces = materialize(indexed_pieces)
    plan = list(
        _iter_placements(
            shortest_pack_first(
                dict(materialized_pieces.groupBy("length").count().collect()),
                max_length,
            )
        )
    )
    schema = "length long, first_rank long, end_rank long, pieces long, first_sequence long, first_offset long"
    placements = create_small_df(pieces.sparkSession, plan, schema)
    ranked_pieces = with_preceding_sum(
        materialized_pieces.drop("piece"),
        "length",
        ["digest", "number"],
        F.lit(1),
        "rank",
    )
    candidate_placements = ranked_pieces.join(
        F.broadcast(placements) if len(plan) <= MAX_BROADCAST_ROWS else placements,
        "length",
    )
    assignments = candidate_placements.filter(
        "rank >= first_rank AND rank < end_rank"
    ).selectExpr(
        "number",
        "first_sequence + (rank - first_rank) DIV pieces AS sequence_id",
        "first_offset + (rank - first_rank) % pieces * length AS offset",
    )
    if "ids" in pieces.columns:
        assignments = broadcast_if_small(materialize(assignments))
    return materialized_pieces.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into sequences and return ``sequence_id, n_tokens, offsets, ids``.

    ``offsets`` holds the start of each piece. A sequence is padded to ``max_length`` unless its length is already a
    power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(max_length)
        .cast("int")
    )
    padded_ids = F.rpad(
        concatenated_ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
