"""Weighted mixing of data sources, in blocks with a fixed number of words.

Each source's documents are concatenated and split into indexed blocks. Every output shard samples the number of blocks
it takes from each source. A source's slots are mapped to block indices by a pseudorandom permutation that differs per
epoch, and the block index is then used as the join key. Only sizes and positions are shuffled; the text is joined back
in the final step.

Null and empty texts have size 0 and are never sampled, and long texts span multiple blocks. A null source is treated as
a separate source that sorts last. Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``
(see ``deduplicate_by_id``). Extra columns are ignored, and empty input produces an empty mix. Sampling is deterministic
for a given seed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.errors import BasketflowError
from basketflow.llm.joins import join_by_id, deduplicate_by_id, with_preceding_sum
from basketflow.llm.text import SPACE, WORD, sanitize_text
from basketflow.runtime import materialize, create_small_df

MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 4
_SLOT_COLUMNS = "shard long, position long, source_index long, epoch long, block long, block_words long"


@dataclass(frozen=True)
class MixSettings:
    """Mixing options. ``budget`` is a multiple of the corpus word count, and ``max_epochs`` caps passes per source."""

    budget: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[Fraction]:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    budget = Fraction(str(settings.budget)) * sum(sizes)
    exact_weights = [Fraction(str(weight)) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(exact_weights)
    for source in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        targets[source] = min(
            budget * exact_weights[source] / remaining_weight,
            Fraction(settings.max_epochs * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - exact_weights[source]
    return targets


def permute_indices(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map ``indices`` through a pseudorandom permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next even power of two, with cycle walking for values that fall out of range.
    """
    half_bits = max(1, math.ceil((size - 1).bit_length() / 2))
    round_keys = np.random.default_rng(seed).integers(
        0, 2**64, (_FEISTEL_ROUNDS, 2), np.uint64
    ) | np.uint64(1)
    values = indices.astype(np.uint64)
    pending = np.ones(len(indices), bool)
    while pending.any():
        left = values[pending] >> half_bits
        right = values[pending] & (2**half_bits - 1)
        for addend, multiplier in round_keys:
            mixed = (right + addend) * multiplier
            left, right = right, left ^ (
                (mixed ^ (mixed >> 32)) * multiplier >> (64 - half_bits)
            )
        values[pending] = left << half_bits | right
        pending = values >= size
    return values.astype(np.int64)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to ``quotas``, resampling any excess over a quota from other sources."""
    counts = np.zeros_like(quotas)
    while num_unassigned := num_slots - counts.sum():
        remaining_quotas = quotas - counts
        counts += np.minimum(
            rng.multinomial(num_unassigned, remaining_quotas / remaining_quotas.sum()),
            remaining_quotas,
        )
    return counts


def compute_shard_counts(
    shard: int, quotas: np.ndarray, settings: MixSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source slot counts in all preceding shards and in this shard.

    The shard range is bisected repeatedly, sampling how the slots are split at each step. The counts therefore sum to
    the quotas, and each task can compute its own shard's counts in a few draws, independently of other tasks.
    """
    preceding_counts = np.zeros_like(quotas)
    start = 0
    end = math.ceil(quotas.sum() / settings.blocks_per_shard)
    while end - start > 1:
        mid = (start + end) // 2
        rng = np.random.default_rng([settings.seed, start, end])
        left_counts = _sample_capped_multinomial(
            rng, (mid - start) * settings.blocks_per_shard, quotas
        )
        if shard < mid:
            quotas, end = left_counts, mid
        else:
            preceding_counts = preceding_counts + left_counts
            quotas = quotas - left_counts
            start = mid
    return preceding_counts, quotas


@dataclass(frozen=True)
class _SourceAllocation:
    """Slot allocation for one source: full epochs of ``size`` words, plus a partial epoch to reach ``words``."""

    index: int
    size: int
    words: int
    settings: MixSettings

    def quota(self) -> int:
        full_epochs, remainder = divmod(self.words, self.size or 1)
        return full_epochs * -(-self.size // self.settings.block_words) - (
            -remainder // self.settings.block_words
        )

    def blocks(self, slots: np.ndarray) -> pa.RecordBatch:
        """Map each slot to a block and the number of words to use. A trailing partial block stays last in its epoch."""
        block_size = self.settings.block_words
        epoch, slot_in_epoch = np.divmod(slots, -(-self.size // block_size))
        block = slot_in_epoch.copy()
        num_full_blocks = self.size // block_size
        for epoch_index in np.unique(epoch).tolist():
            permute_mask = (epoch == epoch_index) & (slot_in_epoch < num_full_blocks)
            block[permute_mask] = permute_indices(
                slot_in_epoch[permute_mask],
                num_full_blocks,
                [self.settings.seed, self.index, epoch_index, 1],
            )
        word_counts = np.minimum(
            np.minimum(self.words - epoch * self.size, self.size)
            - slot_in_epoch * block_size,
            block_size,
        )
        source_index = np.full_like(slots, self.index)
        return pa.record_batch(
            {
                "source_index": source_index,
                "epoch": epoch,
                "block": block,
                "block_words": word_counts,
            }
        )


def _generate_slots(
    spark: SparkSession, allocations: Sequence[_SourceAllocation], settings: MixSettings
) -> DataFrame:
    quotas = np.array([allocation.quota() for allocation in allocations], np.int64)

    def generate_shard_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            preceding_counts, counts = compute_shard_counts(shard, quotas, settings)
            source_batches = [
                allocations[i].blocks(preceding_counts[i] + np.arange(counts[i]))
                for i in np.flatnonzero(counts)
            ]
            position = np.random.default_rng([settings.seed, shard]).permutation(
                counts.sum()
            )
            slots = pa.concat_batches(source_batches).add_column(
                0, "position", pa.array(position)
            )
            yield slots.add_column(0, "shard", pa.array(np.full_like(position, shard)))

    shards = spark.range(math.ceil(quotas.sum() / settings.blocks_per_shard))
    # Spark estimates only one output row per shard, so hint a sort-merge join to stop it broadcasting the slots.
    return shards.mapInArrow(generate_shard_slots, _SLOT_COLUMNS).hint("merge")


def _build_block_pieces(sized_docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Split documents at block boundaries into pieces: ``length`` words from ``start``, at ``offset`` in the block."""
    block_size = settings.block_words
    docs = sized_docs.filter("size > 0").select("doc_id", "source_index", "size")
    docs_with_offsets = with_preceding_sum(
        docs, "source_index", ["doc_id"], F.col("size"), "first", settings.seed
    )
    spanned_blocks = F.expr(
        f"explode(sequence(first DIV {block_size}, (first + size - 1) DIV {block_size}))"
    )
    return docs_with_offsets.withColumn("block", spanned_blocks).selectExpr(
        "source_index",
        "block",
        f"greatest(first - block * {block_size}, 0) AS offset",
        "doc_id",
        f"greatest(block * {block_size} - first, 0) AS start",
        f"least(first + size, (block + 1) * {block_size}) - greatest(first, block * {block_size}) AS length",
    )


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources. ``documents`` has the columns ``doc_id, source, size, source_size, target``.

    ``pieces`` defines the mix and should be read in order of ``shard``, ``position`` (of the block in the shard) and
    ``offset`` (within the block). Each row selects ``length`` words of ``doc_id`` beginning at word ``start``, for one
    ``epoch`` of its source.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with the number of words sampled from it (``taken``), including repeats."""
        sampled_counts = self.pieces.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        usage = self.documents.join(sampled_counts, "doc_id", "left").fillna(
            0, ["taken"]
        )
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def excerpts(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, with one row per epoch and contiguous span of sampled words.

        ``text`` is replaced by the span, preserving its whitespace. Fully sampled documents are returned unchanged.
        """
        doc_epoch_window = Window.partitionBy("doc_id", "epoch").orderBy("start")
        skipped_words = (
            F.col("start") + F.col("length") - F.sum("length").over(doc_epoch_window)
        )
        spans = self.pieces.withColumn("skipped", skipped_words).groupBy(
            "doc_id", "epoch", "skipped"
        )
        spans = spans.agg(
            F.min("start").alias("start"), F.sum("length").alias("length")
        )
        spans = spans.join(self.documents, "doc_id").selectExpr(
            "doc_id", "start", "length", "length = size AS whole"
        )
        doc_rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
        sampled_docs = join_by_id(doc_rows, materialize(spans))
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(
            _slice_words(sanitize_text("row.text"))
        )
        return sampled_docs.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")


def _slice_words(text: Column) -> Column:
    words_with_whitespace = F.regexp_extract_all(text, F.lit(f"{WORD}{SPACE}*"), 0)
    return F.concat_ws(
        "",
        F.slice(
            words_with_whitespace,
            F.col("start").cast("int") + 1,
            F.col("length").cast("int"),
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    settings: MixSettings = MixSettings(),
) -> Mix:
    """Mix ``doc_id, text, source`` rows so that each source contributes its target, rounded to whole words.

    ``weights`` is either a mapping from source name to weight, where missing sources default to 0, or a sequence that
    is cycled over the sources sorted by name in code point order.
    """
    spark = docs.sparkSession
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD)).cast("long").alias("size")
    deduplicated_docs = deduplicate_by_id(
        docs.select("doc_id", "text", F.col("source").cast("string").alias("source"))
    )
    sized_docs = materialize(deduplicated_docs.select("doc_id", "source", word_count))
    size_by_source = dict(
        sized_docs.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(size_by_source) > MAX_SOURCES:
        raise BasketflowError(
            f"There are more than {MAX_SOURCES} sources. Group them before mixing."
        )

    source_names = sorted(size_by_source, key=lambda name: (name is None, name))
    if isinstance(weights, Mapping):
        weights = [weights.get(name, 0) for name in source_names]
    sizes = [size_by_source[name] for name in source_names]
    targets = compute_capped_targets(
        sizes, list(islice(cycle(weights), len(source_names))), settings
    )
    source_rows = [
        (i, name, sizes[i], float(targets[i])) for i, name in enumerate(source_names)
    ]
    sources = create_small_df(
        spark,
        source_rows,
        "source_index long, name string, source_size long, target double",
    )
    documents = sized_docs.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")

    slots = _generate_slots(
        spark,
        [
            _SourceAllocation(i, sizes[i], round(targets[i]), settings)
            for i in range(len(source_names))
        ],
        settings,
    )
    slot_pieces = slots.join(
        _build_block_pieces(documents, settings), ["source_index", "block"]
    ).filter("offset < block_words")
    length = F.least("length", F.col("block_words") - F.col("offset")).alias("length")
    pieces = slot_pieces.select(
        "shard", "position", "offset", "doc_id", "start", length, "epoch"
    )
    return Mix(documents.drop("source_index"), pieces)
