"""Exact Jaccard similarity self-join of documents on their word shingles, using R-trees over count vectors.

A single tree over the whole corpus would prune almost nothing in so many dimensions, and would not fit in one task.
Spark therefore partitions the documents into bounded-size cells without losing any match, and builds one tree per cell:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Documents that share a prefix shingle (see ``compute_signatures``) form a neighbourhood of candidates. It is keyed by
   one of its members, the pivot, and neighbourhoods with the same pivot are merged.
3. Most neighbours share only a line or a phrase. Trees built on count vectors alone separate them before any text is
   shuffled.
4. The remaining neighbourhoods are split into slices, and each cell holds the texts of one slice or a pair of slices.
   The cell's tree prunes pairs by an upper bound on their overlap, and the rest are verified on their full sets.

Texts that are null or have no words match nothing, and long texts are not truncated. The threshold is inclusive. Rows
with a null ``doc_id`` are dropped and duplicate ids are deduplicated (see ``deduplicate_by_id``). Other columns are
ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketflow.functions.windows import cumulative_frame
from basketflow.llm.components import connected_components
from basketflow.llm.count_tree import (
    NUM_GROUPS,
    Entry,
    find_component_labels,
    count_vector,
    is_similar,
    find_similar_pairs,
)
from basketflow.llm.joins import (
    join_by_id,
    join_skewed_groups,
    deduplicate_by_id,
    filter_by_ids,
)
from basketflow.llm.shingles import compute_shingle_sets, compute_signatures
from basketflow.llm.text import sanitize_text
from basketflow.llm.word_batches import iter_bounded_slices, use_small_arrow_batches
from basketflow.runtime import materialize, staged

# Approximate documents per slice in the first pass, and hubs replicated to every slice along with the pivot.
_FIRST_SLICE_DOCS, _HUBS = 64, 4
_RESULTS_PER_BATCH = 10_000
_CELL_KEYS = ["pivot", "slice", "probe_slice"]
_MEMBER_COLUMNS = ["pivot", "doc_id", "size"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle ``width`` in words and similarity threshold in ``percent``. Cell size limits do not affect results."""

    width: int = 5
    percent: int = 80
    cell_shingles: int = 250_000
    cell_points: int = 20_000


def _apply_per_cell(
    df: DataFrame,
    keys: Sequence[str],
    read_entries: Callable[[pa.RecordBatch], Iterable[Entry]],
    process_cell: Callable[[list[Entry]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group entries by ``keys`` and apply ``process_cell``. Most cells are tiny, so many share one Arrow batch."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keyed_entries = (
            pair
            for batch in batches
            for pair in zip(
                batch.select(keys).to_pylist(), read_entries(batch), strict=True
            )
        )
        cells = (
            [entry for _, entry in cell]
            for _, cell in groupby(keyed_entries, key=lambda pair: pair[0])
        )
        for results in batched(
            (result for cell in cells for result in process_cell(cell)),
            _RESULTS_PER_BATCH,
        ):
            yield pa.record_batch(
                list(map(pa.array, zip(*results, strict=True))), column_names
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "doc_id")
        .mapInArrow(process_partition, schema)
    )


def _read_count_vector_entries(batch: pa.RecordBatch) -> Iterator[Entry]:
    return (
        Entry(row["doc_id"], np.frombuffer(row["counts"], row["count_type"]))
        for row in batch.to_pylist()
    )


def _explode_prefixes(signatures: DataFrame) -> DataFrame:
    """Return one row per prefix shingle. ``reach`` is the maximum overlap if it is two sets' first common shingle."""
    prefixes = signatures.select(
        "doc_id", "size", "rare", F.posexplode("prefix").alias("position", "shingle")
    )
    return prefixes.withColumn("reach", F.col("size") - F.col("position"))


def _find_neighbours_by_frequent_shingles(
    prefixes: DataFrame, percent: int
) -> DataFrame:
    """Find candidates by frequent shingles, which are few but heavily skewed, so are aggregated and broadcast."""
    frequent = prefixes.filter("position >= rare")
    pivot = F.min(F.struct("rare", "doc_id"))["doc_id"].alias("pivot")
    shingle_stats = frequent.groupBy("shingle").agg(pivot, F.min("size").alias("least"))
    can_link = is_similar(F.col("reach"), F.col("size"), F.col("least"), percent)
    return (
        frequent.join(F.broadcast(shingle_stats), "shingle")
        .filter(can_link)
        .select(_MEMBER_COLUMNS)
    )


def _find_neighbours_by_rare_shingles(prefixes: DataFrame, percent: int) -> DataFrame:
    """Find candidates by rare shingles. With each group sorted by size, checking the adjacent sets is sufficient."""
    size_window = Window.partitionBy("shingle").orderBy("size", "doc_id")
    size = F.col("size")
    prev_size = F.lag(size).over(size_window)
    next_size = F.lead(size).over(size_window)
    can_link = is_similar(prev_size, size, prev_size, percent) | is_similar(
        F.col("reach"), size, next_size, percent
    )
    matched = (
        prefixes.filter("position < rare")
        .withColumn("can_link", can_link)
        .filter("can_link")
    )
    return matched.withColumn(
        "pivot", F.first("doc_id").over(cumulative_frame(size_window))
    ).select(_MEMBER_COLUMNS)


def _with_neighbourhood_stats(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate members, drop singleton neighbourhoods, and add each one's ``group_size`` and ``aggregates``."""
    distinct_members = materialize(members.distinct())
    group_stats = distinct_members.groupBy("pivot").agg(
        F.count("*").alias("group_size"), *aggregates
    )
    return join_skewed_groups(
        distinct_members, materialize(group_stats.filter("group_size > 1")), "pivot"
    )


def _split_by_overlap_bound(
    members: DataFrame, signatures: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Split neighbourhoods into connected components under the overlap bound, unless they are too large for a cell."""

    def split_cell(entries: list[Entry]) -> Iterator[tuple[int, int, int]]:
        pivots = find_component_labels(entries, settings.percent)
        component_sizes = Counter(pivots)
        for pivot, entry in zip(pivots, entries, strict=True):
            if component_sizes[pivot] > 1:
                yield pivot, entry.label, int(entry.vector.sum())

    members = materialize(_with_neighbourhood_stats(members))
    fits_in_cell = F.col("group_size") <= settings.cell_points
    vectors = join_by_id(
        signatures.select("doc_id", "counts", "count_type"),
        members.filter(fits_in_cell).select("pivot", "doc_id"),
    )
    split_members = _apply_per_cell(
        vectors,
        ["pivot"],
        _read_count_vector_entries,
        split_cell,
        "pivot long, doc_id long, size long",
    )
    return split_members.union(members.filter(~fits_in_cell).select(_MEMBER_COLUMNS))


def _load() -> Column:
    """Sum the space that documents occupy in a cell: their shingles plus their count vectors."""
    return F.sum(F.col("size") + NUM_GROUPS)


def _hash_slice_id(num_slices_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_slices_col)


def _all_slice_ids(num_slices_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_slices_col) - 1)


def _build_slice_pairs(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    """Build one cell for each combination of the ``slices`` of ``indexed`` and the ``probe_slices`` of ``probes``."""
    index_side = indexed.withColumns(
        {"slice": _hash_slice_id("slices"), "indexed": F.lit(True)}
    )
    probe_side = probes.withColumns(
        {"probe_slice": _hash_slice_id("probe_slices"), "indexed": F.lit(False)}
    )
    index_side = index_side.withColumn(
        "probe_slice", F.explode(_all_slice_ids("probe_slices"))
    )
    probe_side = probe_side.withColumn("slice", F.explode(_all_slice_ids("slices")))
    return index_side.unionByName(probe_side).withColumn("probe", ~F.col("indexed"))


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    label_mapping = components.toDF("label", "merged")
    return (
        df.join(label_mapping, "label", "left")
        .withColumn("label", F.coalesce("merged", "label"))
        .drop("merged")
    )


class JaccardJoin:
    """Similarity self-join of ``doc_id, text`` rows. The constructor computes and materializes the neighbourhoods.

    ``membership`` has ``doc_id, n_shingles`` and the ``representative``: the smallest id with the same non-empty set.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
    ):
        self.similarity = similarity
        unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
        self._texts = unique_docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
        )
        with (
            use_small_arrow_batches(docs.sparkSession),
            staged(
                compute_signatures(self._texts, similarity.width, similarity.percent)
            ) as signatures,
        ):
            first_id = F.min("doc_id").alias("first_id")
            digest_groups = materialize(
                signatures.groupBy("digest").agg(
                    first_id, F.count("*").alias("group_size")
                )
            )
            representative_expr = "if(size = 0, doc_id, first_id) AS representative"
            grouped_docs = join_skewed_groups(signatures, digest_groups, "digest")
            self.membership = materialize(
                grouped_docs.selectExpr(
                    "doc_id", "size AS n_shingles", representative_expr
                )
            )

            prefixes = _explode_prefixes(
                filter_by_ids(
                    signatures, digest_groups.select(F.col("first_id").alias("doc_id"))
                )
            )
            rare_members = _split_by_overlap_bound(
                _find_neighbours_by_rare_shingles(prefixes, similarity.percent),
                signatures,
                similarity,
            )
            frequent_members = _find_neighbours_by_frequent_shingles(
                prefixes, similarity.percent
            )
            members = _with_neighbourhood_stats(
                rare_members.union(frequent_members),
                self._slices_for(_load()).alias("slices"),
            )
            first_slices = F.greatest(
                "slices", F.ceil(F.col("group_size") / _FIRST_SLICE_DOCS)
            )
            self._members = materialize(
                members.withColumns(
                    {"label": F.col("doc_id"), "first_slices": first_slices}
                )
            )

    def pairs(self) -> DataFrame:
        """Return ``doc_id, other_id, jaccard`` for every matching pair of representatives, smaller id first."""
        percent = self.similarity.percent
        members = self._members.withColumn("probe_slices", F.col("slices"))
        cells = _build_slice_pairs(members, members)
        schema = "doc_id long, other_id long, jaccard double"
        return self._search(
            cells, lambda cell: find_similar_pairs(cell, percent), schema
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` per document, using the smallest id in its connected component.

        Large groups of near-duplicates are connected without comparing all pairs. Each slice is self-joined first. Only
        the members still outside their neighbourhood's largest component are then compared against the other slices.
        """
        is_hub = (F.col("doc_id") == F.col("pivot")) | (
            F.pmod(F.hash("doc_id"), "group_size") < _HUBS
        )
        slice_ids = F.when(is_hub, _all_slice_ids("first_slices")).otherwise(
            F.array(_hash_slice_id("first_slices"))
        )
        self_join_cols = {
            "probe_slice": F.col("slice"),
            "indexed": F.lit(True),
            "probe": F.lit(True),
        }
        initial_components = self._connect(
            self._members.withColumn("slice", F.explode(slice_ids)).withColumns(
                self_join_cols
            )
        )
        labelled = _relabel_components(
            self.membership.withColumnRenamed("representative", "label"),
            initial_components,
        )
        if (remaining_cells := self._cells_of_strays(initial_components)) is not None:
            labelled = _relabel_components(labelled, self._connect(remaining_cells))
        return labelled.select(
            "doc_id", "n_shingles", F.col("label").alias("component_id")
        )

    def _slices_for(self, load: Column) -> Column:
        return F.ceil(load / self.similarity.cell_shingles)

    def _cells_of_strays(self, components: DataFrame) -> DataFrame | None:
        sliced_members = self._members.filter("first_slices > 1").drop("group_size")
        if sliced_members.isEmpty():
            return None
        sliced_members = materialize(_relabel_components(sliced_members, components))
        component_stats = sliced_members.groupBy("pivot", "label").agg(
            F.count("*").alias("members"), _load().alias("load")
        )
        split_groups = component_stats.groupBy("pivot").agg(
            F.sum("members").alias("group_size"),
            F.max(F.struct("load", "label"))["label"].alias("main"),
            self._slices_for(F.sum("load") - F.max("load")).alias("probe_slices"),
        )
        split_groups = materialize(split_groups.filter("probe_slices > 0"))
        if split_groups.isEmpty():
            return None
        members = join_skewed_groups(sliced_members, split_groups, "pivot")
        return _build_slice_pairs(members, members.filter("label != main"))

    def _connect(self, cells: DataFrame) -> DataFrame:
        """Find connected components of the labels in ``cells``. A label is a document id or a current component id."""
        percent = self.similarity.percent

        def find_edges(cell: list[Entry]) -> set[tuple[int, int]]:
            return set(
                zip(
                    (entry.label for entry in cell),
                    find_component_labels(cell, percent),
                    strict=True,
                )
            )

        return connected_components(
            self._search(cells, find_edges, "label long, other long")
        )

    def _search(
        self,
        cells: DataFrame,
        process_cell: Callable[[list[Entry]], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        width = self.similarity.width
        entry_cols = ["label", "indexed", "probe"]

        def read_entries(batch: pa.RecordBatch) -> Iterator[Entry]:
            shingle_sets = (
                tokens
                for chunk in iter_bounded_slices([batch])
                for tokens in compute_shingle_sets(chunk["text"], width)
            )
            for row, tokens in zip(
                batch.select(entry_cols).to_pylist(), shingle_sets, strict=True
            ):
                yield Entry(vector=count_vector(tokens), tokens=tokens, **row)

        assignments = materialize(cells.select(*_CELL_KEYS, "doc_id", *entry_cols))
        return _apply_per_cell(
            join_by_id(self._texts, assignments),
            _CELL_KEYS,
            read_entries,
            process_cell,
            schema,
        )
