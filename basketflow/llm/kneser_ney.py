"""An interpolated, modified Kneser-Ney language model (Chen and Goodman, 1998) with sharded training and scoring.

N-grams are sharded by their second-to-last symbol. This co-locates every count that a probability depends on, down to
the bigram, so counting all orders takes one shuffle and scoring takes one more. To limit skew, a frequent symbol is
split across several shards by the preceding symbol, and its bigram counts are replicated to each of them.

No n-grams are pruned. A model is collected to the driver only if it is small enough to broadcast, which replaces the
second shuffle. The vocabulary and its unigram probabilities are always broadcast, at 16 bytes per token.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.errors import BasketflowError
from basketflow.llm import ngrams
from basketflow.llm.count_blocks import (
    BLOCK_COLUMNS,
    Block,
    serialize_blocks,
    repartition_by_shard,
    count_by_key,
    split_into_shard_blocks,
    read_blocks,
    sum_count_blocks,
)
from basketflow.llm.joins import MAX_BROADCAST_ROWS
from basketflow.llm.ngrams import (
    BOUNDARY,
    FIRST_COMMON,
    LANGUAGE_SHIFT,
    REPEAT,
    SHAPE_SHIFT,
    SPELLING_FLAG,
)
from basketflow.llm.text_scores import (
    SCORE_COLUMNS,
    to_score_blocks,
    to_score_batch,
    sum_adjacent_scores,
    aggregate_scores,
)
from basketflow.llm.word_batches import use_small_arrow_batches
from basketflow.runtime import materialize, eager_shuffle_cleanup, union_all

# Assumed number of possible spellings per word shape, which sets the base probability of an unseen spelling.
SPELLINGS_PER_SHAPE = 2**24
MIN_COMMON_COUNT = 5
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Block kinds. Query blocks add ``_ASKED`` to their kind so that they sort after their shard's count blocks.
_SPELLINGS, _GRAMS, _SPLIT_PAIRS, _ASKED = range(4)
# A shard is replicated to more tasks once it would score more than this many texts per training text.
_TEXTS_PER_COPY = 4


@dataclass(frozen=True)
class ModelSettings:
    """Tokens seen at least ``min_count`` times in their language are common. Later settings do not affect scores.

    A model with at most ``broadcast_keys`` n-gram occurrences is broadcast. A larger one scores the texts in ``passes``
    sequential passes, so that only one pass's shuffle data is on disk at a time.
    """

    order: int = 3
    min_count: int = MIN_COMMON_COUNT
    broadcast_keys: int = MAX_BROADCAST_ROWS
    grams_per_shard: int = 1_000_000
    passes: int = 4

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError(f"N-grams of order {self.order} have no context.")


def discounts(count_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts 1, 2 and 3+ from the count-of-counts for 1 to 4; use defaults if data is sparse."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    estimates = tuple(
        count
        - (count + 1) * ratio * count_of_counts[count] / count_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _compute_discounts(counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the discounts for counts 0 to 3, where ``keys[i]`` is the number of keys with count ``counts[i]``."""
    return np.array(
        [0, *discounts([int(keys[counts == count].sum()) for count in (1, 2, 3, 4)])]
    )


class _ContextStats:
    """Total count and discounted mass for each context id. Id -1 represents an unseen context."""

    def __init__(
        self,
        discount: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
        keys: np.ndarray | int = 1,
    ):
        size = max(FIRST_COMMON, contexts.max(initial=0) + 2)
        self.discount = discount
        self.total = np.bincount(contexts, counts * keys, size)
        self.freed = np.bincount(
            contexts, discount.take(counts, mode="clip") * keys, size
        )
        is_unseen = self.total == 0
        self.total[is_unseen] = self.freed[is_unseen] = 1

    def probability(
        self,
        context: np.ndarray | int,
        count: np.ndarray,
        lower_order_prob: np.ndarray | float,
    ) -> np.ndarray:
        return (
            count
            - self.discount.take(count, mode="clip")
            + self.freed[context] * lower_order_prob
        ) / self.total[context]


@dataclass(frozen=True)
class _Sharding:
    """A language's number of ``shards``, and the number of ``pieces`` (salt buckets) for each frequent symbol."""

    shards: int
    pieces: Mapping[int, int]

    def shard(self, symbols: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return ((symbols.astype(np.uint32) * 0x9E3779B1 >> 8) + salts) % self.shards

    def pieces_of(self, symbols: np.ndarray) -> np.ndarray:
        pieces_by_symbol = np.ones(max(self.pieces, default=0) + 2, np.uint32)
        pieces_by_symbol[list(self.pieces)] = list(self.pieces.values())
        return pieces_by_symbol.take(symbols, mode="clip")


@dataclass(frozen=True)
class _ModelLayout:
    """Defines how texts are encoded as symbols and how those are assigned to shards."""

    order: int
    common: np.ndarray
    shardings: Mapping[int, _Sharding]

    def blocks(
        self, texts: pa.Array, language: int, *metadata: np.ndarray
    ) -> Iterator[Block]:
        """Yield blocks of the texts' spellings and highest-order n-grams, with each text's ``metadata`` appended."""
        spellings, *positions = ngrams.encode_text_symbols(
            texts, language, self.common, self.order
        )
        sharding = self.shardings[language]
        symbols = [position.values for position in positions]
        # A bigram has no symbol before its context, so its last symbol determines the salt.
        salt = symbols[2 % self.order].astype(np.uint32) % sharding.pieces_of(
            symbols[1]
        )
        for kind, keys, shards, offsets in (
            (
                _SPELLINGS,
                [spellings.values],
                spellings.values % sharding.shards,
                spellings.offsets,
            ),
            (_GRAMS, symbols, sharding.shard(symbols[1], salt), positions[0].offsets),
        ):
            yield from split_into_shard_blocks(
                language,
                shards,
                kind,
                [*keys, *(column.repeat(np.diff(offsets)) for column in metadata)],
            )

    def is_split(self, language: int, ngram_table: np.ndarray) -> np.ndarray:
        return self.shardings[language].pieces_of(ngram_table[1]) > 1


@dataclass(frozen=True)
class _LanguageTotals:
    """Statistics shared by all shards of a language. ``discounts`` has one entry per n-gram order, from bigrams up."""

    spellings: _ContextStats
    unigrams: np.ndarray
    discounts: list[np.ndarray]


def _encode_languages(texts: DataFrame, languages: Sequence[str]) -> DataFrame:
    language_index = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    )
    return (
        texts.withColumn("language", language_index).where("language >= 0").drop("lang")
    )


def _count_symbols(texts: DataFrame, settings: ModelSettings) -> pa.Table:
    """Return ``key, seen`` counts, sorted by key, for common tokens' spellings and each language's other symbols."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in ngrams.slice_by_language(batches):
            spellings, (token_ids, _) = ngrams.tokens(batch["text"], language)
            special_counts = {
                BOUNDARY: len(batch) * (settings.order - 1),
                REPEAT: np.count_nonzero(token_ids[1:] == token_ids[:-1]),
            }
            keys = np.append(
                spellings,
                [language << LANGUAGE_SHIFT | symbol for symbol in special_counts],
            )
            counts = np.append(
                np.bincount(token_ids, minlength=len(spellings)),
                list(special_counts.values()),
            )
            yield pa.record_batch({"key": keys, "seen": counts})

    key = F.col("key")
    total_count = F.sum("seen").alias("seen")
    is_rare = (key.bitwiseAND(SPELLING_FLAG) != 0) & (
        F.col("seen") < settings.min_count
    )
    shape_key = (
        key.bitwiseAND(-1 << LANGUAGE_SHIFT)
        + F.shiftright(key, SHAPE_SHIFT) % FIRST_COMMON
    )
    token_counts = (
        texts.mapInArrow(count_tokens, "key long, seen long")
        .groupBy(key)
        .agg(total_count)
    )
    symbol_counts = token_counts.groupBy(
        F.when(is_rare, shape_key).otherwise(key).alias("key")
    ).agg(total_count)
    return materialize(symbol_counts).toArrow().sort_by("key")


def _plan_layout(texts: DataFrame, settings: ModelSettings) -> tuple[_ModelLayout, int]:
    """Return the layout for the training texts and their total number of n-gram occurrences."""
    symbol_counts = _count_symbols(texts, settings).to_pandas()
    keys = symbol_counts["key"].to_numpy()
    shardings = {}
    n_grams = 0
    for language, rows in symbol_counts.groupby(keys >> LANGUAGE_SHIFT):
        language_keys, counts = rows.to_numpy().T
        is_common = language_keys & SPELLING_FLAG != 0
        symbols = np.where(
            is_common,
            FIRST_COMMON + np.cumsum(is_common) - 1,
            language_keys % FIRST_COMMON,
        )
        # Exclude repeats, which are already counted under their token.
        n_language_grams = int(counts[symbols != REPEAT].sum())
        n_shards = math.ceil(n_language_grams / settings.grams_per_shard)
        n_grams = n_grams + n_language_grams
        n_pieces = np.minimum(1 + 2 * counts // settings.grams_per_shard, n_shards)
        shardings[int(language)] = _Sharding(
            n_shards, dict(np.column_stack([symbols, n_pieces])[n_pieces > 1].tolist())
        )
    return (
        _ModelLayout(settings.order, keys[keys & SPELLING_FLAG != 0], shardings),
        n_grams,
    )


def _derive_lower_order_counts(highest_order: np.ndarray) -> list[np.ndarray]:
    """Return count tables from bigrams up. Lower orders use continuation counts (distinct preceding symbols)."""
    tables = [highest_order]
    while len(tables[0]) > 3:
        tables.insert(0, count_by_key(tables[0][:-2]))
    return tables


def _build_count_blocks(
    texts: DataFrame, layout: Broadcast, n_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized per-shard counts, and one bigram block per split symbol with that symbol as its shard id."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in ngrams.slice_by_language(batches):
            blocks = layout.value.blocks(batch["text"], language)
            yield from serialize_blocks(
                block._replace(table=count_by_key(block.table)) for block in blocks
            )

    def extract_split_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, _, _, table in read_blocks(batches):
            bigrams = _derive_lower_order_counts(
                table[:, layout.value.is_split(language, table)]
            )[0]
            yield from serialize_blocks(
                split_into_shard_blocks(language, bigrams[1], _SPLIT_PAIRS, bigrams)
            )

    shard_counts = materialize(
        sum_count_blocks(texts.mapInArrow(count_ngrams, BLOCK_COLUMNS), n_tasks)
    )
    partial_bigrams = shard_counts.where(F.col("kind") == _GRAMS).mapInArrow(
        extract_split_bigrams, BLOCK_COLUMNS
    )
    return shard_counts, materialize(sum_count_blocks(partial_bigrams, n_tasks))


def _replicate_split_bigrams(split_bigrams: DataFrame, layout: Broadcast) -> DataFrame:
    """Replicate each split symbol's bigram counts to every shard that the symbol is split across."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            sharding = layout.value.shardings[row["language"][0].as_py()]
            symbol = row["shard"][0].as_py()
            for shard in sharding.shard(
                np.array([symbol]), np.arange(sharding.pieces[symbol])
            ).tolist():
                yield row.set_column(1, "shard", pa.array([shard]))

    return split_bigrams.mapInArrow(replicate, BLOCK_COLUMNS)


def _compute_language_totals(
    counts: DataFrame, layout: Broadcast
) -> dict[int, _LanguageTotals]:
    """Aggregate the count-of-counts for each n-gram length across shards. Length 0 represents the spellings."""

    def iter_histogram_keys(
        block: Block,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        language, _, kind, table = block
        if kind == _SPELLINGS:
            yield 0, table[0] >> SHAPE_SHIFT & FIRST_COMMON - 1, table[1]
            return
        bigrams, *higher_orders = _derive_lower_order_counts(table)
        if kind == _GRAMS:
            bigrams = bigrams[:, ~layout.value.is_split(language, bigrams)]
        yield 1, bigrams[0], np.ones_like(bigrams[0])
        for length, ngram_table in enumerate([bigrams, *higher_orders], start=2):
            yield length, np.zeros_like(ngram_table[0]), np.minimum(ngram_table[-1], 5)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            for length, *keys in iter_histogram_keys(block):
                histogram = count_by_key(keys)
                yield pa.record_batch(
                    [
                        *(
                            np.full_like(histogram[0], n)
                            for n in (block.language, length)
                        ),
                        *histogram,
                    ],
                    columns,
                )

    columns = ["language", "length", "symbol", "count", "keys"]
    partial_histograms = counts.mapInArrow(
        build_histograms, ", ".join(f"{name} long" for name in columns)
    )
    histograms = (
        materialize(
            partial_histograms.groupBy(*columns[:-1]).agg(F.sum("keys").alias("keys"))
        )
        .toArrow()
        .to_pandas()
    )
    totals = {}
    for language, rows in histograms.groupby("language"):
        by_length = (
            rows.loc[rows["length"] == n, columns[2:]].to_numpy().T
            for n in range(layout.value.order + 1)
        )
        spellings, (symbols, _, continuation_counts), *ngram_histograms = by_length
        unigram_counts = np.zeros(
            FIRST_COMMON
            + len(ngrams.get_vocabulary(layout.value.common, int(language))),
            np.int64,
        )
        unigram_counts[symbols] = continuation_counts
        unigram_stats = _ContextStats(
            _compute_discounts(unigram_counts, np.ones_like(unigram_counts)),
            np.zeros_like(unigram_counts),
            unigram_counts,
        )
        totals[int(language)] = _LanguageTotals(
            _ContextStats(_compute_discounts(*spellings[1:]), *spellings),
            unigram_stats.probability(0, unigram_counts, 1 / len(unigram_counts)),
            [_compute_discounts(*histogram[1:]) for histogram in ngram_histograms],
        )
    return totals


class _Shard:
    """One shard's counts, indexed for scoring."""

    def __init__(
        self,
        language: int,
        counts: Sequence[Block],
        layout: _ModelLayout,
        totals: Mapping[int, _LanguageTotals],
    ):
        def concat_tables(kind: int, n_fields: int) -> np.ndarray:
            return np.hstack(
                [
                    np.empty((n_fields, 0), np.int64),
                    *(block.table for block in counts if block.kind == kind),
                ]
            )

        spellings, spelling_counts = concat_tables(_SPELLINGS, 2)
        self.totals = totals[language]
        self.spellings = pd.Index(spellings)
        self.seen = np.append(spelling_counts, 0)
        bigrams, *higher_orders = _derive_lower_order_counts(
            concat_tables(_GRAMS, layout.order + 1)
        )
        bigrams = np.hstack(
            [
                bigrams[:, ~layout.is_split(language, bigrams)],
                concat_tables(_SPLIT_PAIRS, 3),
            ]
        )
        # A context key packs the next shorter context's id with its own first symbol. An n-gram key packs its
        # context's id with the predicted symbol.
        self.levels = []
        for (*positions, count), discount in zip(
            [bigrams, *higher_orders], self.totals.discounts, strict=True
        ):
            context_ids = 0
            for (context_index, *_), symbols in zip(
                self.levels, positions[1:-1], strict=True
            ):
                context_ids = context_index.get_indexer(context_ids << 32 | symbols)
            context_ids, context_index = pd.factorize(context_ids << 32 | positions[-1])
            ngram_index = pd.Index(context_ids << 32 | positions[0])
            self.levels.append(
                (
                    pd.Index(context_index),
                    ngram_index,
                    np.append(count, 0),
                    _ContextStats(discount, context_ids, count),
                )
            )

    def _probabilities(self, kind: int, keys: Sequence[np.ndarray]) -> np.ndarray:
        if kind == _SPELLINGS:
            shape = keys[0] >> SHAPE_SHIFT & FIRST_COMMON - 1
            spelling_counts = self.seen[self.spellings.get_indexer(keys[0])]
            return self.totals.spellings.probability(
                shape, spelling_counts, 1 / SPELLINGS_PER_SHAPE
            )
        context_ids = 0
        probability = self.totals.unigrams[keys[0]]
        for (context_index, ngram_index, counts, stats), symbols in zip(
            self.levels, keys[1:], strict=True
        ):
            context_ids = context_index.get_indexer(context_ids << 32 | symbols)
            probability = stats.probability(
                context_ids,
                counts[ngram_index.get_indexer(context_ids << 32 | keys[0])],
                probability,
            )
        return probability

    def scores(self, query: Block) -> np.ndarray:
        """Return a query block's partial scores for each of its texts."""
        kind, (*keys, doc_id, is_null) = query.kind - _ASKED, query.table
        is_token = (keys[0] != BOUNDARY) & (kind == _GRAMS)
        return sum_adjacent_scores(
            doc_id, is_null, is_token, np.log(self._probabilities(kind, keys))
        )


def _build_query_blocks(
    batches: Iterable[pa.RecordBatch], layout: _ModelLayout
) -> Iterator[Iterator[Block]]:
    """Yield the blocks to be scored for each slice of the texts."""
    for language, batch in ngrams.slice_by_language(batches):
        doc_id = batch["doc_id"].fill_null(0)
        is_null = batch["doc_id"].is_null().cast(pa.int8())
        blocks = layout.blocks(
            batch["text"], language, doc_id.to_numpy(), is_null.to_numpy()
        )
        yield (block._replace(kind=block.kind + _ASKED) for block in blocks)


def _get_num_tasks(texts: DataFrame, n_grams: int, settings: ModelSettings) -> int:
    return max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_grams / settings.grams_per_shard),
    )


@dataclass(frozen=True)
class KneserNey:
    """One model for each of ``languages``, trained on a total of ``n_texts`` texts and ``n_grams`` n-gram occurrences."""

    settings: ModelSettings
    languages: list[str]
    n_texts: int
    n_grams: int
    layout: Broadcast
    totals: Broadcast
    counts: DataFrame

    @classmethod
    def fit(
        cls, texts: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> KneserNey:
        """Train on all ``text, lang`` rows. Texts must not be null, and rows with a null language are ignored."""
        texts_per_language = dict(
            texts.select("lang")
            .dropna()
            .groupBy("lang")
            .count()
            .take(ngrams.MAX_LANGUAGES + 1)
        )
        if len(texts_per_language) > ngrams.MAX_LANGUAGES:
            raise BasketflowError(
                f"The trusted documents name more than {ngrams.MAX_LANGUAGES} languages."
            )
        languages = sorted(texts_per_language)
        broadcast = texts.sparkSession.sparkContext.broadcast
        encoded = _encode_languages(texts, languages).select("language", "text")
        with eager_shuffle_cleanup(texts.sparkSession), use_small_arrow_batches(
            texts.sparkSession
        ):
            local_layout, n_grams = _plan_layout(encoded, settings)
            layout = broadcast(local_layout)
            shard_counts, split_bigrams = _build_count_blocks(
                encoded, layout, _get_num_tasks(texts, n_grams, settings)
            )
            totals = broadcast(
                _compute_language_totals(shard_counts.union(split_bigrams), layout)
            )
        counts = shard_counts.union(_replicate_split_bigrams(split_bigrams, layout))
        return cls(
            settings,
            languages,
            sum(texts_per_language.values()),
            n_grams,
            layout,
            totals,
            counts,
        )

    def perplexities(self, texts: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, perplexity`` for the ``doc_id, text, lang`` rows in a known language.

        The end-of-text symbol is also predicted, and counts as one extra token in the perplexity.
        """
        encoded = _encode_languages(texts, self.languages).select(
            F.col("doc_id").cast("long").alias("doc_id"), "language", "text"
        )
        if self.n_grams <= self.settings.broadcast_keys:
            pass_scores = [self._scored_in_place(encoded)]
        else:
            n_passes = self.settings.passes
            n_replicas = max(
                1,
                math.ceil(
                    encoded.count() / (n_passes * self.n_texts * _TEXTS_PER_COPY)
                ),
            )
            pass_id = F.pmod(F.xxhash64("doc_id"), n_passes)
            pass_scores = [
                self._scored_in_shards(encoded.where(pass_id == i), n_replicas)
                for i in range(n_passes)
            ]
        perplexity = F.exp(-F.sum("log_probability") / (F.sum("n_tokens") + 1))
        aggregates = F.sum("n_tokens").alias("n_tokens"), perplexity.alias("perplexity")
        with eager_shuffle_cleanup(texts.sparkSession), use_small_arrow_batches(
            texts.sparkSession
        ):
            return union_all(
                [
                    materialize(scores.groupBy("doc_id").agg(*aggregates))
                    for scores in pass_scores
                ]
            )

    def _scored_in_place(self, texts: DataFrame) -> DataFrame:
        layout, totals = self.layout, self.totals
        broadcast_counts = texts.sparkSession.sparkContext.broadcast(
            self.counts.toArrow()
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks_by_shard = defaultdict(list)
            for block in read_blocks(broadcast_counts.value.to_batches()):
                blocks_by_shard[block[:2]].append(block)
            get_shard = cache(
                lambda shard_key: _Shard(
                    shard_key[0], blocks_by_shard[shard_key], layout.value, totals.value
                )
            )
            for block in chain.from_iterable(
                _build_query_blocks(batches, layout.value)
            ):
                yield to_score_batch(get_shard(block[:2]).scores(block))

        return texts.mapInArrow(score_partition, SCORE_COLUMNS)

    def _scored_in_shards(self, texts: DataFrame, n_replicas: int) -> DataFrame:
        layout = self.layout
        totals = self.totals
        n_tasks = _get_num_tasks(texts, self.n_grams * n_replicas, self.settings)

        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for blocks in _build_query_blocks(batches, layout.value):
                yield from serialize_blocks(blocks)

        def iter_partial_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for (language, _), blocks in groupby(
                read_blocks(batches), lambda block: block[:2]
            ):
                shard = _Shard(language, [], layout.value, totals.value)
                for is_query, group in groupby(
                    blocks, lambda block: block.kind >= _ASKED
                ):
                    if is_query:
                        yield from map(shard.scores, group)
                    else:
                        shard = _Shard(
                            language, list(group), layout.value, totals.value
                        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return to_score_blocks(iter_partial_scores(batches), n_tasks)

        # Give each replica of a shard its own shard id.
        first_replica = F.col("shard") * n_replicas
        counts = self.counts.withColumn(
            "shard",
            F.explode(F.sequence(first_replica, first_replica + (n_replicas - 1))),
        )
        queries = texts.mapInArrow(build_queries, BLOCK_COLUMNS).withColumn(
            "shard", first_replica + F.spark_partition_id() % n_replicas
        )
        return aggregate_scores(
            repartition_by_shard(counts.union(queries), n_tasks).mapInArrow(
                score_partition, BLOCK_COLUMNS
            ),
            n_tasks,
        )
