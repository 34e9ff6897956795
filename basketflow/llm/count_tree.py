"""An R-tree over count vectors that generates candidates for set similarity search.

A set's tokens are hashed into groups, and the per-group counts form a point. The overlap of two sets is at most the
sum of their element-wise minima, and a bounding box's upper corner bounds that sum for every point inside it (Zhang
et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

NUM_GROUPS = 256
FANOUT = 8
_TOKENS_PER_GROUP = 4


def is_similar(overlap, size, other_size, threshold_pct: int):
    """Check whether the overlap and set sizes give a Jaccard similarity >= ``threshold_pct``. Also accepts Columns."""
    return (100 + threshold_pct) * overlap >= threshold_pct * (size + other_size)


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count a set's tokens per group, in the smallest dtype. Larger sets get more groups to keep the bound tight."""
    num_groups = max(NUM_GROUPS, 1 << (len(tokens) // _TOKENS_PER_GROUP).bit_length())
    counts = np.bincount(tokens & num_groups - 1, minlength=num_groups)
    return counts.astype(np.min_scalar_type(counts.max()))


def _fold_vector(vector: np.ndarray, num_groups: int) -> np.ndarray:
    return vector.reshape(-1, num_groups).sum(axis=0, dtype=np.int32)


def overlap_upper_bound(vector: np.ndarray, other: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sets, using the finest grouping common to both vectors."""
    num_groups = min(len(vector), len(other))
    return int(
        np.minimum(
            _fold_vector(vector, num_groups), _fold_vector(other, num_groups)
        ).sum()
    )


def _compute_bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order ``rows`` so each node's rows are contiguous, splitting the widest dimension at a node boundary."""
    if len(rows) <= FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()], kind="stable")
    ]
    mid = 1 << (len(rows) - 1).bit_length() - 1
    return np.concatenate(
        [
            _compute_bulk_load_order(points, rows[:mid]),
            _compute_bulk_load_order(points, rows[mid:]),
        ]
    )


class CountTree:
    """A bulk-loaded R-tree. Each box stores only what the bound needs: its upper corner and minimum set size."""

    def __init__(self, vectors: Sequence[np.ndarray]):
        points = np.array([_fold_vector(vector, NUM_GROUPS) for vector in vectors])
        sizes = points.sum(axis=1)
        self.order = _compute_bulk_load_order(
            np.column_stack([points, sizes]), np.arange(len(points))
        )
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, min_sizes = self.levels[-1]
            starts = np.arange(0, len(min_sizes), FANOUT)
            self.levels.append(
                (
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                )
            )

    def search(self, vector: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return the rows whose similarity upper bound reaches ``threshold_pct``. There are no false negatives."""
        nodes = np.zeros(1, np.intp)
        point = _fold_vector(vector, NUM_GROUPS)
        for corners, min_sizes in reversed(self.levels):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            bound = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                is_similar(
                    bound,
                    point.sum(),
                    np.maximum(min_sizes[nodes], bound),
                    threshold_pct,
                )
            ]
        return self.order[nodes]


class Entry(NamedTuple):
    """A set that is ``indexed`` in the tree, used as a ``probe`` against it, or both. ``tokens`` is optional."""

    label: int
    vector: np.ndarray
    tokens: np.ndarray | None = None
    indexed: bool = True
    probe: bool = True


def _jaccard_if_similar(left: Entry, right: Entry, threshold_pct: int) -> float | None:
    """Return the Jaccard similarity, or None if below ``threshold_pct``. Without tokens, use its upper bound."""
    sizes = (int(left.vector.sum()), int(right.vector.sum()))
    overlap = overlap_upper_bound(left.vector, right.vector)
    if left.tokens is not None and is_similar(overlap, *sizes, threshold_pct):
        overlap = len(np.intersect1d(left.tokens, right.tokens, assume_unique=True))
    return (
        overlap / (sum(sizes) - overlap)
        if is_similar(overlap, *sizes, threshold_pct)
        else None
    )


def _find_candidate_pairs(
    entries: Sequence[Entry],
    threshold_pct: int,
    get_eligible_mask: Callable[[int], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield ``(probe row, indexed row)`` candidates from the tree search, filtered by ``get_eligible_mask``."""
    indexed_rows = np.flatnonzero([entry.indexed for entry in entries])
    tree = (
        CountTree([entries[row].vector for row in indexed_rows])
        if len(indexed_rows)
        else None
    )
    for row, entry in enumerate(entries):
        if entry.probe and (is_eligible := get_eligible_mask(row))[indexed_rows].any():
            candidates = indexed_rows[tree.search(entry.vector, threshold_pct)]
            yield from (
                (row, other) for other in candidates[is_eligible[candidates]].tolist()
            )


def find_similar_pairs(
    entries: Sequence[Entry], threshold_pct: int
) -> Iterator[tuple[int, int, float]]:
    """Yield both labels and the similarity for each probe and each similar indexed entry with a greater label."""
    labels = np.array([entry.label for entry in entries])
    for row, other in _find_candidate_pairs(
        entries, threshold_pct, lambda row: labels > labels[row]
    ):
        if similarity := _jaccard_if_similar(
            entries[row], entries[other], threshold_pct
        ):
            yield entries[row].label, entries[other].label, similarity


def find_component_labels(entries: Sequence[Entry], threshold_pct: int) -> list[int]:
    """Return the minimum label of each entry's component in the similarity graph, skipping already connected pairs."""
    labels = np.array([entry.label for entry in entries])
    for row, other in _find_candidate_pairs(
        entries, threshold_pct, lambda row: labels != labels[row]
    ):
        low, high = sorted((labels[row], labels[other]))
        if low < high and _jaccard_if_similar(
            entries[row], entries[other], threshold_pct
        ):
            labels[labels == high] = low
    return labels.tolist()
