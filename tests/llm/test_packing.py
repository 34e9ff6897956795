"""Tests for sequence packing against a piece-by-piece reference and as a text-to-sequence round trip."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketflow.llm import packing
from basketflow.runtime import materialize
from tests.llm import corpus

END, PAD, LENGTH = 1, 0, 64
EDGE_CASE_TEXTS = [
    "It's ΣΑΣ é ́x İ",
    "a\xa0b c \x1c \x85 😀😀",
    "12.5% <|endoftext|>x \x00",
    "x" * 3000,
]


def reference_packing(lengths, max_length):
    pack_lengths = []
    for length in sorted(lengths, reverse=True):
        if pack_lengths and min(pack_lengths) + length <= max_length:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    return Counter(pack_lengths)


@pytest.mark.parametrize("seed", range(30))
def test_histogram_packing_matches_reference(seed):
    rng = random.Random(seed)
    lengths = rng.choices(
        rng.sample(range(1, LENGTH + 1), rng.randint(1, 30)), k=rng.randrange(400)
    )

    patterns = packing.shortest_pack_first(Counter(lengths), LENGTH)

    sequences = [pattern for pattern in patterns for _ in range(pattern.sequences)]
    assert Counter(pattern.used for pattern in sequences) == reference_packing(
        lengths, LENGTH
    )
    assert sum(
        (Counter(dict(pattern.runs)) for pattern in sequences), Counter()
    ) == Counter(lengths)


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_token_exactly_once(spark, file, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    rows = (
        corpus.rows(
            [
                *EDGE_CASE_TEXTS,
                *(corpus.generate_text(n, n) for n in range(60)),
                *["a copy"] * 90,
            ]
        )
        + corpus.EDGE_CASE_ROWS
    )
    tokenizer = Tokenizer.from_file(path)
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for doc_id, text, *_ in rows
    }

    pieces_df = packing.tokenize_into_pieces(
        corpus.documents(spark, rows),
        packing.TokenizerSettings(path, END, by_word),
        LENGTH,
    )
    packed_df = materialize(packing.pack(pieces_df, LENGTH))
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, PAD, LENGTH).collect()
    }

    packed_pieces = packed_df.collect()
    expected_starts = Counter(
        (doc_id, start)
        for doc_id, *_ in rows
        for start in range(0, len(token_ids[doc_id]), LENGTH)
    )
    assert (
        Counter((piece.doc_id, piece.start) for piece in packed_pieces)
        == expected_starts
    )
    for piece in packed_pieces:
        piece_tokens = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        assert (
            piece_tokens.tolist()
            == token_ids[piece.doc_id][piece.start : piece.start + LENGTH]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences.values()) > 0.99 * LENGTH * len(
        sequences
    )


@pytest.mark.parametrize(
    ("texts", "lengths"), [([], []), (["a b c"], [4]), (["a b"], [LENGTH])]
)
def test_pads_sequence_unless_length_is_power_of_two(spark, texts, lengths):
    tokenizer_settings = packing.TokenizerSettings(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END, True
    )

    packed_df = packing.pack(
        packing.tokenize_into_pieces(
            corpus.documents(spark, corpus.rows(texts)), tokenizer_settings, LENGTH
        ),
        LENGTH,
    )

    assert [
        len(row.ids) // 4
        for row in packing.assemble_sequences(packed_df, PAD, LENGTH).collect()
    ] == lengths
