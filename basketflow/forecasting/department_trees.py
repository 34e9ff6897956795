"""Per-department gradient-boosted tree models.

Spark distributes departments across the cluster. A single department has too few rows to vectorize efficiently with
numpy, so each task trains many departments as a batch. Each model is still fitted only on its own department's rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.forecasting.matrices import (
    to_daily_batch,
    to_department_matrices,
    read_department_arrays,
    read_matrices,
)
from basketflow.forecasting.trees import (
    BoostingParams,
    Forest,
    find_best_splits,
    compute_child_counts,
    compute_cut_points,
    histograms,
    level_nodes,
    take_unchecked,
    running_counts,
    to_bins,
)
from basketflow.operators.series import FEATURES
from basketflow.runtime import repartition_by_key_count

DEPARTMENT_BOOSTING = BoostingParams(
    trees=200,
    max_depth=4,
    learning_rate=0.05,
    row_sampling=0.9,
    feature_sampling=0.9,
    seed=42,
)
DEPARTMENTS_PER_TASK = 480
_DEPARTMENTS_IN_STEP = 240
_DEPARTMENTS_IN_TURN = 8

DailyArrays = Mapping[str, np.ndarray]


def _build_feature_matrix(days: DailyArrays) -> np.ndarray:
    return np.array([days[name] for name in FEATURES])


def _fit_forest_batch(
    departments: Sequence[DailyArrays], params: BoostingParams
) -> list[Forest]:
    matrices = [_build_feature_matrix(days) for days in departments]
    cut_points = np.array(
        [
            [compute_cut_points(*np.unique_counts(column), params.bins) for column in x]
            for x in matrices
        ]
    )
    # Interleave rows within small groups of departments so consecutive rows update nearby but distinct histogram cells.
    num_depts = len(departments)
    dept_sizes = [len(days["y"]) for days in departments]
    dept_idx = np.repeat(np.arange(num_depts), dept_sizes)
    row_order = np.lexsort(
        [
            np.concatenate([np.arange(size) for size in dept_sizes]),
            dept_idx // _DEPARTMENTS_IN_TURN,
        ]
    )
    x = np.hstack(
        [to_bins(*pair) for pair in zip(matrices, cut_points, strict=True)]
    ).take(row_order, axis=1)
    row_hashes = np.concatenate(
        [days["row_hash"].astype(np.int32).view(np.uint32) for days in departments]
    )[row_order]
    residual = np.concatenate([days["y"] - days["y"].mean() for days in departments])[
        row_order
    ]
    dept_idx = dept_idx[row_order]
    row_idx = np.arange(len(residual))
    features_per_tree, multipliers = params.draw(len(FEATURES))
    # Reuse one histogram buffer for all levels. Low-cardinality features use only the bins they need.
    num_slots = features_per_tree.shape[1]
    bins_per_feature = x.max(axis=1).astype(int) + 1
    hist_buffer = np.zeros(num_slots * params.bins * num_depts * params.leaves // 2)
    bin_idx = x.astype(np.min_scalar_type(len(hist_buffer) // num_slots))
    zero_counts = np.zeros(
        (params.bins, len(x), num_depts), np.min_scalar_type(max(dept_sizes))
    )
    root_counts = running_counts(x, dept_idx, np.ones(len(row_idx), bool), zero_counts)

    split_features = np.zeros((params.trees, params.leaves - 1, num_depts), np.uint8)
    split_bins = np.zeros_like(split_features)
    tree_values = np.zeros((params.trees, params.leaves, num_depts))
    for tree, (feature_subset, multiplier) in enumerate(
        zip(features_per_tree, multipliers, strict=True)
    ):
        sample_mask = params.sampled(row_hashes, multiplier)
        x_subset = x[feature_subset]
        counts = root_counts.take(feature_subset, axis=1)
        counts -= running_counts(
            x_subset, dept_idx, ~sample_mask, np.zeros(counts.shape, counts.dtype)
        )
        # Within a level, node ``i * num_depts + d`` is at position ``positions[i]`` in the tree of department ``d``.
        weights, node_idx, positions = (
            residual * sample_mask,
            dept_idx.copy(),
            np.zeros(1, int),
        )
        for level in range(params.max_depth):
            cell_idx = node_idx.astype(bin_idx.dtype)[None]
            sums = hist_buffer[: num_slots * params.bins * num_depts << level].reshape(
                num_slots, params.bins, -1
            )
            feature_histograms = (
                histograms(
                    cell_idx,
                    bin_idx[feature_idx],
                    weights,
                    sums[slot, : bins_per_feature[feature_idx]],
                )
                for slot, feature_idx in enumerate(feature_subset)
            )
            splits = find_best_splits(feature_histograms, sums, counts, feature_subset)
            split_features[tree, level_nodes(level)][positions] = (
                splits.feature.reshape(-1, num_depts)
            )
            split_bins[tree, level_nodes(level)][positions] = splits.cut.reshape(
                -1, num_depts
            )
            goes_right = take_unchecked(
                x, take_unchecked(splits.feature * len(row_idx), node_idx) + row_idx
            ) > take_unchecked(splits.cut, node_idx)
            node_idx += goes_right * bin_idx.dtype.type(num_depts << level)
            positions = np.concatenate([2 * positions, 2 * positions + 1])
            if level + 1 < params.max_depth:
                counts = compute_child_counts(
                    x_subset, node_idx, sample_mask, counts, splits.rows_left
                )
        leaf_values = params.learning_rate * splits.child_values
        tree_values[tree, positions] = leaf_values.reshape(-1, num_depts)
        residual -= take_unchecked(leaf_values, node_idx)
    split_features, split_bins, tree_values = (
        np.moveaxis(nodes, -1, 0).copy()
        for nodes in (split_features, split_bins, tree_values)
    )
    return [
        Forest(
            days["y"].mean(),
            split_features[i],
            cut_points[i][split_features[i], split_bins[i]],
            tree_values[i],
        )
        for i, days in enumerate(departments)
    ]


def fit_forests(
    train: DataFrame,
    params: BoostingParams = DEPARTMENT_BOOSTING,
    departments_per_task: int = DEPARTMENTS_PER_TASK,
) -> DataFrame:
    """Fit a model per department in ``train`` and return one row each, with the serialized model in ``forest``."""
    columns = ("day", "y", "row_hash", *FEATURES)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, departments = read_department_arrays(batches)
        num_chunks = max(round(len(names) / _DEPARTMENTS_IN_STEP), min(len(names), 1))
        for chunk in range(num_chunks):
            forests = [
                forest.to_bytes()
                for forest in _fit_forest_batch(departments[chunk::num_chunks], params)
            ]
            yield pa.record_batch(
                {"department": names[chunk::num_chunks], "forest": forests}
            )

    hashed_df = train.withColumns({"day": F.unix_date("ds"), "row_hash": F.hash("ds")})
    numeric_df = hashed_df.select(
        "department", *(F.col(name).cast("double") for name in columns)
    )
    return repartition_by_key_count(
        numeric_df, "department", departments_per_task
    ).mapInArrow(fit_partition, "department string, forest binary")


def predict_with_forests(rows: DataFrame, forests: DataFrame) -> DataFrame:
    """Return ``department, ds, actual, baseline, forecast`` for feature rows whose department has a fitted forest."""
    columns = ("y", *FEATURES)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                {
                    "day": days["day"],
                    "actual": days["y"],
                    "baseline": days["lag_7"],
                    "forecast": Forest.from_bytes(forest.as_py()).predict(
                        _build_feature_matrix(days)
                    ),
                }
                for days, forest in zip(
                    read_matrices(batch, columns), batch["forest"], strict=True
                )
            ]
            yield to_daily_batch(batch, results)

    # Force a sort-merge join: Spark cannot estimate the size of the serialized forests and might broadcast them.
    joined_df = to_department_matrices(rows, columns).join(
        forests.select("department", "forest").hint("merge"), "department"
    )
    return joined_df.mapInArrow(
        predict_partition,
        "department string, ds date, actual double, baseline double, forecast double",
    )
