"""Encoding of texts as integer keys for counting and lookup in a word n-gram model.

A token is a run of alphanumeric characters or a run of other characters. A language's common tokens form its
vocabulary, which can be any size, and each has its own symbol in n-grams. An out-of-vocabulary token is replaced by its
word shape, and its spelling is predicted separately given that shape (Brown et al., 1992), making the model
open-vocabulary. A token that repeats the previous one gets a dedicated shape, with the current run length as its
spelling, so that long runs score as unlikely even with a short context.

A spelling key packs the language ID, a flag bit, the shape and a hash of the spelling into one integer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketflow.llm.word_batches import (
    WordBatch,
    iter_bounded_slices,
    lengths_to_offsets,
    pad_between_texts,
)

LANGUAGE_SHIFT = 52
SYMBOL_BITS = 51
SHAPE_SHIFT = 45
MAX_LANGUAGES = 1 << 63 - LANGUAGE_SHIFT
SPELLING_FLAG = 1 << SYMBOL_BITS
BOUNDARY = 1
REPEAT = 2
FIRST_SHAPE = 3
FIRST_COMMON = 1 << SYMBOL_BITS - SHAPE_SHIFT
# Scripts written without spaces are tokenized per character.
_TOKEN_SPLIT_PATTERN = r"[^\pL\pN\pM]+|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_SHAPE_TESTS = (
    "utf8_is_digit",
    "utf8_is_lower",
    "utf8_is_title",
    "utf8_is_upper",
    "utf8_is_alnum",
)


class RaggedKeys(NamedTuple):
    """A ragged array in which the keys of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


def slice_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into size-bounded, single-language slices and yield each with its language ID."""
    language_batches = (
        batch.filter(pc.equal(batch["language"], language))
        for batch in batches
        for language in batch["language"].unique()
    )
    for batch_slice in iter_bounded_slices(language_batches):
        yield batch_slice["language"][0].as_py(), batch_slice


def _encode_spelling_keys(
    language: int, shape: np.ndarray | int, spelling: np.ndarray
) -> np.ndarray:
    return language << LANGUAGE_SHIFT | SPELLING_FLAG | shape << SHAPE_SHIFT | spelling


def tokens(texts: pa.Array, language: int) -> tuple[np.ndarray, RaggedKeys]:
    """Return the spelling keys of the distinct tokens, and each text's tokens as indices into those keys."""
    words = WordBatch.of(texts)
    word_tokens = WordBatch.of(
        pc.replace_substring_regex(words.distinct, _TOKEN_SPLIT_PATTERN, r" \0 ")
    )
    shape_masks = [
        pc.call_function(test, [word_tokens.distinct]).to_numpy(zero_copy_only=False)
        for test in _SHAPE_TESTS
    ]
    shape = FIRST_SHAPE + np.select(
        shape_masks, range(len(shape_masks)), len(shape_masks)
    )
    hashes = (word_tokens.hashes() >> 64 - SHAPE_SHIFT).astype(np.int64)
    return _encode_spelling_keys(language, shape, hashes), RaggedKeys(
        *words.expanded(word_tokens.index, word_tokens.offsets)
    )


def _find_repeated_tokens(
    token_indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of tokens that repeat the previous token in the same text, and the repeat count at each."""
    positions = np.setdiff1d(
        np.flatnonzero(token_indices[1:] == token_indices[:-1]) + 1, offsets
    )
    run_starts = np.maximum.accumulate(positions * (np.diff(positions, prepend=-1) > 1))
    return positions, positions - run_starts + 1


def get_vocabulary(common_keys: np.ndarray, language: int) -> np.ndarray:
    """Return the slice of the sorted spelling keys that belongs to ``language``."""
    min_key = language << LANGUAGE_SHIFT
    return common_keys[
        common_keys.searchsorted(min_key) : common_keys.searchsorted(
            min_key + (1 << LANGUAGE_SHIFT) - 1, "right"
        )
    ]


def encode_text_symbols(
    texts: pa.Array, language: int, common_keys: np.ndarray, order: int
) -> list[RaggedKeys]:
    """Encode texts as spelling keys and n-gram symbols.

    The first result holds the spelling keys of out-of-vocabulary and repeated tokens. The rest hold the symbols at
    each position of the highest-order n-grams, from last position to first.

    ``common_keys`` holds the sorted spelling keys of the common tokens of all languages. Each text is padded at both
    ends with a full context of boundary symbols, so every context is also a lower-order n-gram of the same text.
    """
    distinct_keys, (token_indices, offsets) = tokens(texts, language)
    vocabulary = get_vocabulary(common_keys, language)
    rank = vocabulary.searchsorted(distinct_keys)
    is_common = vocabulary.searchsorted(distinct_keys, "right") > rank
    symbols = np.where(
        is_common, FIRST_COMMON + rank, distinct_keys >> SHAPE_SHIFT & FIRST_COMMON - 1
    )[token_indices]
    needs_spelling = ~is_common[token_indices]
    token_keys = distinct_keys[token_indices]
    repeat_positions, run_lengths = _find_repeated_tokens(token_indices, offsets)
    symbols[repeat_positions], needs_spelling[repeat_positions] = REPEAT, True
    token_keys[repeat_positions] = _encode_spelling_keys(language, REPEAT, run_lengths)
    spelling_keys = RaggedKeys(
        token_keys[needs_spelling], lengths_to_offsets(needs_spelling)[offsets]
    )

    stream, offsets = pad_between_texts(symbols, offsets, order - 1, BOUNDARY)
    padded = np.concatenate([np.full(order - 1, BOUNDARY), stream])
    return [
        spelling_keys,
        *(
            RaggedKeys(padded[order - 1 - lag : len(padded) - lag], offsets)
            for lag in range(order)
        ),
    ]
