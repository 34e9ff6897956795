"""The array steps of histogram gradient boosting under squared error (Friedman, 2001 and 2002), as tasks run them.

A tree is complete and stored level by level: node ``i`` has the children ``2i + 1`` and ``2i + 2``, and a row goes
right if its feature exceeds the node's threshold. Each step handles a stack of trees at once. Rows that are routed are
shaped ``(sets, features, rows)``, with either one set for all trees of the stack or one set for each.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Added to the row count of every leaf, which pulls the values of small leaves towards zero.
LEAF_PENALTY = 1.0
# A row's position on a level and its bin are kept in one byte each.
MAX_DEPTH, MAX_BINS = 7, 256
# Trees times rows that are routed at once; more would no longer fit the processor's cache.
_STACK_CELLS = 100_000
# The share and the amount by which a cut's single-precision score may trail the best and still be the exact best.
_ROUNDING_SHARE, _UNDERFLOW = 2e-3, 1e-30
# A stored forest starts with this mark, its base, and the numbers of its trees and of their leaves.
_MARK, _HEADER = b"forest/1", "<8sdII"


@dataclass(frozen=True)
class BoostingParams:
    """How a forest is grown. The samplings are shares of rows and features; splits lie between a feature's ``bins``."""

    trees: int
    max_depth: int
    learning_rate: float
    row_sampling: float
    feature_sampling: float
    seed: int
    bins: int = 32

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must be between 1 and {MAX_DEPTH}, not {self.max_depth}"
            )
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(f"bins must be between 2 and {MAX_BINS}, not {self.bins}")

    @property
    def leaves(self) -> int:
        return 2**self.max_depth

    def draw(self, features: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree: the features that it may split on, and the odd multiplier that picks its rows."""
        random = np.random.default_rng(self.seed)
        shuffled = random.random((self.trees, features)).argsort(axis=1)
        usable = np.sort(
            shuffled[:, : max(1, round(features * self.feature_sampling))], axis=1
        )
        return usable, random.integers(0, 2**32, (self.trees, 1), dtype=np.uint32) | 1

    def sampled(self, row_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Which rows a tree learns from. It depends on a row's own hash only, not on where the row lies."""
        return row_hashes * multipliers <= np.uint32(self.row_sampling * (2**32 - 1))


def compute_cut_points(
    values: np.ndarray, weights: np.ndarray, bins: int
) -> np.ndarray:
    """Upper ends of ``bins`` bins of about equal weight over sorted distinct ``values``; spare ones are infinite."""
    last_in_bin = np.arange(len(values) - 1)
    if len(values) > bins:
        reached = np.cumsum(weights)
        bin_ends = np.searchsorted(reached, reached[-1] * np.arange(1, bins) / bins)
        last_in_bin = np.flatnonzero(np.bincount(bin_ends)[: len(values) - 1])
    cuts = np.full(bins, np.inf)
    cuts[: len(last_in_bin)] = (values[last_in_bin] + values[last_in_bin + 1]) / 2
    return cuts


def to_bins(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The bin number of each value, under the :func:`cut_points` of its feature."""
    return np.array(
        [np.searchsorted(edges, column) for edges, column in zip(cuts, x, strict=True)],
        np.uint8,
    )


def take_unchecked(
    values: np.ndarray, index: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """``take`` for indices that are known to be in range, where checking them would take most of the time."""
    return values.take(index, axis, mode="wrap")


def level_nodes(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def descend_one_level(
    x: np.ndarray, position: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Move rows from their ``position`` on one level of each tree to their position on the next."""
    row_set = np.arange(len(feature)) % len(x)
    goes_right = np.zeros(position.shape, bool)
    for node in range(feature.shape[1]):
        goes_right |= (position == node) & (
            x[row_set, feature[:, node]] > threshold[:, node, None]
        )
    return 2 * position + goes_right


def route_to_level(
    x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, levels: int
) -> np.ndarray:
    """The position of each row in each tree, ``levels`` below the root."""
    position = np.zeros((len(feature), x.shape[-1]), np.uint8)
    for nodes in map(level_nodes, range(levels)):
        position = descend_one_level(
            x, position, feature[:, nodes], threshold[:, nodes]
        )
    return position


def _rank_encode(x: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Small whole numbers of which a row's exceeds a threshold's exactly if its value exceeds that threshold."""
    distinct, rank = np.unique_inverse(threshold)
    small = np.min_scalar_type(len(distinct))
    return np.searchsorted(distinct, np.fmax(x, -np.inf)).astype(small), rank.astype(
        small
    )


def sum_leaf_values(
    x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray
) -> np.ndarray:
    """What the given trees add up to for one set of rows."""
    x, threshold = _rank_encode(x, threshold)
    total = np.zeros(x.shape[-1])
    first_leaf = np.arange(len(value))[:, None] * value.shape[1]
    stack_size = 1 + _STACK_CELLS // (1 + len(total))
    for first in range(0, len(value), stack_size):
        stack = slice(first, first + stack_size)
        leaves = route_to_level(
            x, feature[stack], threshold[stack], feature.shape[1].bit_length()
        )
        reached = take_unchecked(value, first_leaf[stack] + leaves)
        reached[0] += total
        total = reached.sum(axis=0)
    return total


def histograms(
    cells: np.ndarray, layer: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Overwrite ``totals`` with the sums of the rows' real or complex ``weights``, added in the order of the rows.

    A row counts in its ``layer`` along the first axis, at the flat index that ``cells`` gives it.
    """
    flat = totals.reshape(-1)
    index = (cells + layer * totals[0].size).reshape(-1)
    flat.real = np.bincount(index, weights.real, len(flat))
    if np.iscomplexobj(totals):
        flat.imag = np.bincount(index, weights.imag, len(flat))
    return totals


def _cumsum_in_place(totals: np.ndarray) -> np.ndarray:
    """Running sums over the first axis, in place. Adding whole layers is several times faster than ``cumsum``."""
    for below, layer in pairwise(totals):
        layer += below
    return totals


def running_counts(
    x: np.ndarray, node: np.ndarray, chosen: np.ndarray, zeros: np.ndarray
) -> np.ndarray:
    """Fill ``zeros``, shaped ``(bins, features, nodes)``, with how many ``chosen`` rows lie in each bin or below it."""
    rows = np.flatnonzero(chosen)
    small = np.min_scalar_type(zeros.size)
    cells = np.multiply(take_unchecked(x, rows, axis=1), zeros[0].size, dtype=small)
    cells += take_unchecked(node, rows).astype(small)
    cells += np.arange(0, zeros[0].size, zeros.shape[2], dtype=small)[:, None]
    np.add.at(zeros.reshape(-1), cells.reshape(-1), zeros.dtype.type(1))
    return _cumsum_in_place(zeros)


def compute_child_counts(
    x: np.ndarray,
    child: np.ndarray,
    sampled: np.ndarray,
    counts: np.ndarray,
    rows_left: np.ndarray,
) -> np.ndarray:
    """The :func:`running_counts` of all left and then all right children, from the ``counts`` of their parents.

    Only the smaller of two children is counted. The other has what remains.
    """
    bins, features, parents = counts.shape
    right_is_smaller = rows_left > counts[-1, 0] - rows_left
    counted = (
        take_unchecked(np.concatenate([~right_is_smaller, right_is_smaller]), child)
        & sampled
    )
    children = running_counts(
        x, child, counted, np.zeros((bins, features, 2 * parents), counts.dtype)
    )
    left = children[..., :parents]
    right = children[..., parents:]
    left += (counts - right) * right_is_smaller.astype(counts.dtype)
    np.subtract(counts, left, out=right)
    return children


def _scores(
    left: np.ndarray,
    whole: np.ndarray,
    rows_left: np.ndarray,
    rows: np.ndarray,
    kind: type,
) -> np.ndarray:
    """The error that the two leaves of each cut remove, computed in floats of the given ``kind``."""
    score = left.astype(kind)
    size = rows_left.astype(kind)
    right = whole.astype(kind) - score
    size += LEAF_PENALTY
    score *= score
    score /= size
    right *= right
    right /= np.subtract(rows.astype(kind) + 2 * LEAF_PENALTY, size, out=size)
    score += right
    return score


def _find_candidate_cuts(
    totals: Iterable[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The flat ``(feature, bin, node)`` indices of all cuts that can be a node's best, and each feature's whole sums.

    Single precision is several times faster, and enough to rule out the others. A cut after an empty bin only
    repeats the one before it.
    """
    scores, wholes = [], []
    for slot, left in enumerate(map(_cumsum_in_place, totals)):
        scores.append(
            _scores(
                left, left[-1], counts[: len(left), slot], counts[-1, 0], np.float32
            )
        )
        wholes.append(left[-1])
    best = np.max([score.max(axis=0) for score in scores], axis=0)
    # After an overflow this is NaN, which rules nothing out.
    too_low = best - best * _ROUNDING_SHARE - _UNDERFLOW
    ruled_out = np.ones(counts.swapaxes(0, 1).shape, bool)
    for slot, score in enumerate(scores):
        np.less(score, too_low, out=ruled_out[slot, : len(score)])
    ruled_out[:, 1:] |= (counts[1:] == counts[:-1]).swapaxes(0, 1)
    return np.flatnonzero(~ruled_out), np.array(wholes)


class Splits(NamedTuple):
    """Per node of one level: where it splits, how many rows go left, and the children's values, all left ones first."""

    feature: np.ndarray
    cut: np.ndarray
    rows_left: np.ndarray
    child_values: np.ndarray


def find_best_splits(
    totals: Iterable[np.ndarray],
    sums: np.ndarray,
    counts: np.ndarray,
    usable: np.ndarray,
) -> Splits:
    """The splits that reduce the error most, ties by bin and then feature. Without a gain, all rows of a node go left.

    ``totals`` yields the residuals' :func:`histograms` for each usable feature: its own bins of ``sums``, which is
    shaped ``(features, bins, nodes)``. Each is turned into running sums in place and scored before the next is asked
    for, while it is still in the processor's cache. ``counts`` are the :func:`running_counts` of the same features.
    """
    (slots, bins, nodes), rows = sums.shape, counts[-1, 0]
    with np.errstate(over="ignore", invalid="ignore"):
        promising, whole = _find_candidate_cuts(totals, counts)
    slot, cut, node = np.unravel_index(promising, sums.shape)
    score = _scores(
        take_unchecked(sums, promising),
        whole[slot, node],
        counts[cut, slot, node],
        rows[node],
        np.float64,
    )
    best = np.zeros(nodes)
    first = np.full(nodes, bins * slots - 1)
    np.maximum.at(best, node, score)
    gains = best > np.square(whole[-1]) / (rows + LEAF_PENALTY)
    winners = np.flatnonzero((score == best[node]) & gains[node])
    np.minimum.at(first, node[winners], (cut * slots + slot)[winners])
    (cut, slot), node = np.divmod(first, slots), np.arange(nodes)
    left = np.where(gains, sums[slot, cut, node], whole[-1])
    rows_left = counts[cut, slot, node]
    values = left / (rows_left + LEAF_PENALTY), (whole[slot, node] - left) / (
        rows - rows_left + LEAF_PENALTY
    )
    return Splits(usable[slot], cut.astype(np.uint8), rows_left, np.concatenate(values))


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted model: ``base`` plus the sum of one leaf ``value`` per tree."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Forecasts for rows shaped ``(features, rows)``. Demand is never negative, so neither are they."""
        rows = np.ascontiguousarray(x)[None]
        return np.maximum(
            self.base + sum_leaf_values(rows, self.feature, self.threshold, self.value),
            0,
        )

    def to_bytes(self) -> bytes:
        arrays = (
            self.value.astype("<f8"),
            self.threshold.astype("<f8"),
            self.feature.astype(np.uint8),
        )
        header = struct.pack(_HEADER, _MARK, self.base, *self.value.shape)
        return b"".join([header, *(array.tobytes() for array in arrays)])

    @classmethod
    def from_bytes(cls, content: bytes) -> Forest:
        """Read :meth:`to_bytes`, or the slower numpy archive in which earlier versions stored a forest."""
        if not content.startswith(_MARK):
            with np.load(io.BytesIO(content), allow_pickle=False) as arrays:
                return cls(
                    float(arrays["base"]),
                    arrays["feature"],
                    arrays["threshold"],
                    arrays["value"],
                )
        _, base, trees, leaves = struct.unpack_from(_HEADER, content)
        nodes = trees, leaves - 1
        layout = [
            ("value", "<f8", (trees, leaves)),
            ("threshold", "<f8", nodes),
            ("feature", np.uint8, nodes),
        ]
        (arrays,) = np.frombuffer(content, layout, offset=struct.calcsize(_HEADER))
        return cls(base, arrays["feature"], arrays["threshold"], arrays["value"])
