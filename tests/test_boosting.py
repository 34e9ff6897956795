"""Tests for boosted trees, using exhaustive split search and sequential boosting as references."""

import io
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.forecasting import department_trees, trees
from basketflow.forecasting.department_trees import fit_forests, predict_with_forests
from basketflow.forecasting.shared_model import SharedModel, fit_trees
from basketflow.forecasting.trees import (
    LEAF_PENALTY,
    BoostingParams,
    Forest,
    histograms,
    running_counts,
)
from basketflow.operators import series
from basketflow.runtime import materialize, create_small_df
from tests.support import shop
from tests.support.answers import to_sorted_pandas, assert_same_rows
from tests.support.session import get_query_plan
from tests.support.trees import evaluate_trees

FEATURES = ["a", "b", "noise", "constant"]
NO_SAMPLING_PARAMS = BoostingParams(
    trees=3, max_depth=2, learning_rate=0.5, row_sampling=1, feature_sampling=1, seed=1
)


def make_training_data(num_rows, seed, cardinality=12):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.integers(-3, cardinality - 3, (3, num_rows)), np.ones(num_rows)])
    return x, 200 + 9 * x[0] + 40 * (x[0] > 2) * (x[1] > 4) + rng.normal(0, 3, num_rows)


def make_training_df(spark, x, y):
    schema = ", ".join(f"{name} double" for name in ("id", *FEATURES, "y"))
    df = create_small_df(spark, np.vstack([np.arange(len(y)), x, y]).T.tolist(), schema)
    return df.withColumns(
        {"department": F.lit("a"), "ds": F.date_from_unix_date(F.col("id").cast("int"))}
    )


def fit_shared_model(df, params):
    return SharedModel(
        fit_trees(df, FEATURES, params), params, FEATURES, codes=df.select("department")
    )


def reference_tree_predictions(x, residual, depth):
    """Fit a single tree by exhaustive split search and return its prediction for each row."""

    def score(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + LEAF_PENALTY)

    all_rows_mask = np.ones(len(residual), bool)
    splits = (
        [column <= threshold for column in x for threshold in np.unique(column)[:-1]]
        if depth
        else []
    )
    left_mask = max(
        [all_rows_mask, *splits], key=lambda mask: score(mask) + score(~mask)
    )
    predictions = np.full(
        len(residual), residual.sum() / (len(residual) + LEAF_PENALTY)
    )
    if left_mask is not all_rows_mask:
        for child_mask in (left_mask, ~left_mask):
            predictions[child_mask] = reference_tree_predictions(
                x[:, child_mask], residual[child_mask], depth - 1
            )
    return predictions


def reference_boosting_predictions(x, y, params):
    predictions = np.full(len(y), y.mean())
    for _ in range(params.trees):
        predictions += params.learning_rate * reference_tree_predictions(
            x, y - predictions, params.max_depth
        )
    return predictions


def test_feature_importance_matches_squared_error_reduction(spark):
    x, y = make_training_data(300, seed=2)

    model = fit_shared_model(
        make_training_df(spark, x, y),
        replace(NO_SAMPLING_PARAMS, trees=6, learning_rate=0.2),
    )

    forecasts, gains = evaluate_trees(model, x, y)
    assert gains.sum() == pytest.approx(
        np.sum((y - y.mean()) ** 2) - np.sum((y - forecasts) ** 2)
    )
    assert list(model.importance.values()) == pytest.approx(gains / gains.sum())
    ranking = to_sorted_pandas(model.ranked_features(spark), "position")
    assert list(ranking.feature) == [
        name for _, name in sorted(zip(-gains, FEATURES, strict=True))
    ]


def test_shared_model_is_independent_of_row_order(spark):
    x, y = make_training_data(300, seed=3)
    df = make_training_df(spark, x, y)
    params = replace(NO_SAMPLING_PARAMS, row_sampling=0.7, feature_sampling=0.7)

    models = [
        fit_shared_model(df, params),
        fit_shared_model(df.repartition(3, "noise"), params),
    ]

    first, second = (
        list(to_sorted_pandas(model.with_forecast(df), "id").forecast)
        for model in models
    )
    assert first == second == pytest.approx(evaluate_trees(models[0], x, y)[0])


def test_department_forests_match_reference_boosting(spark):
    demand = {
        "a": shop.generate_seasonal_demand(44, 9000, 1),
        "b": shop.generate_seasonal_demand(35, 700, 2),
        "flat": [3] * 15,
    }
    features_df = series.with_features(
        series.aggregate_daily_series(shop.history(spark, demand))
    )

    forecasts = to_sorted_pandas(
        predict_with_forests(features_df, fit_forests(features_df, NO_SAMPLING_PARAMS)),
        "department",
        "ds",
    )

    for department, group in to_sorted_pandas(features_df, "department", "ds").groupby(
        "department"
    ):
        expected = reference_boosting_predictions(
            group[list(series.FEATURES)].to_numpy(float).T,
            group.y.to_numpy(float),
            NO_SAMPLING_PARAMS,
        )
        assert list(
            forecasts[forecasts.department == department].forecast
        ) == pytest.approx(list(expected))


def test_forest_is_independent_of_other_departments(spark):
    demand = {
        f"d{i}": shop.generate_seasonal_demand(40 + 3 * i, 50, i) for i in range(30)
    }
    features_df = series.with_features(
        series.aggregate_daily_series(shop.history(spark, demand))
    )
    params = replace(
        NO_SAMPLING_PARAMS, trees=10, row_sampling=0.8, feature_sampling=0.8
    )
    department_df = features_df.where("department = 'd9'")

    batched_df, isolated_df = (
        predict_with_forests(department_df, fit_forests(df, params))
        for df in (features_df, department_df)
    )

    assert to_sorted_pandas(batched_df, "ds").equals(
        to_sorted_pandas(isolated_df, "ds")
    )


def test_partition_count_scales_with_departments_without_changing_forecasts(spark):
    cores = spark.sparkContext.defaultParallelism
    demand = {
        f"d{i}": shop.generate_seasonal_demand(30, 50, i) for i in range(4 * cores)
    }
    features_df = series.with_features(
        series.aggregate_daily_series(shop.history(spark, demand))
    )

    few_tasks_df, many_tasks_df = (
        fit_forests(features_df, NO_SAMPLING_PARAMS, departments_per_task)
        for departments_per_task in (100, 2)
    )

    assert (
        few_tasks_df.rdd.getNumPartitions(),
        many_tasks_df.rdd.getNumPartitions(),
    ) == (cores, 2 * cores)
    assert_same_rows(
        predict_with_forests(features_df, few_tasks_df),
        predict_with_forests(features_df, many_tasks_df),
    )


def test_histograms_accumulate_residuals_and_counts_in_reused_buffer():
    rng, (num_nodes, num_bins) = np.random.default_rng(4), (2, 5)
    bin_ids = rng.integers(0, num_bins, 90)
    node_ids = rng.integers(0, num_nodes, 90)
    residual = rng.normal(size=90)
    dirty_buffer = np.full((num_nodes, num_bins, 1, 1), 7 + 7j)

    totals = histograms(bin_ids[None], node_ids, residual + 1j, dirty_buffer)

    assert totals is dirty_buffer
    assert list(totals.real.ravel()) == list(
        np.bincount(node_ids * num_bins + bin_ids, residual)
    )
    assert list(totals.imag.ravel()) == list(np.bincount(node_ids * num_bins + bin_ids))


def test_histogram_bin_count_matches_feature_cardinality(monkeypatch):
    rng = np.random.default_rng(5)
    cardinalities = [30, 30, 30, 30, 30, 30, 7, 2, 1, 12]
    histogram_sizes = []
    x = np.array(
        [rng.permutation(300) % cardinality for cardinality in cardinalities], float
    )
    y = rng.normal(200, 20, 300)
    department_data = {
        **dict(zip(series.FEATURES, x, strict=True)),
        "y": y,
        "row_hash": np.arange(300),
    }

    def spy_histograms(*args):
        histogram_sizes.append(args[-1].size)
        return histograms(*args)

    monkeypatch.setattr(department_trees, "histograms", spy_histograms)
    (forest,) = department_trees._fit_forest_batch(
        [department_data], NO_SAMPLING_PARAMS
    )

    assert list(forest.predict(x)) == pytest.approx(
        list(reference_boosting_predictions(x, y, NO_SAMPLING_PARAMS))
    )
    assert sum(histogram_sizes) == NO_SAMPLING_PARAMS.trees * (
        NO_SAMPLING_PARAMS.leaves - 1
    ) * sum(cardinalities)


def make_department_data(seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 20, (len(series.FEATURES), 300)).astype(float)
    y = rng.normal(200, 20, 300)
    return x, {
        **dict(zip(series.FEATURES, x, strict=True)),
        "y": y,
        "row_hash": np.arange(300),
    }


def test_child_counts_scan_only_the_smaller_child(monkeypatch):
    rng = np.random.default_rng(6)
    scanned_row_counts = []
    x = rng.integers(0, 5, (3, 200), np.uint8)
    parent_ids = np.arange(200) % 2
    sample_mask = rng.random(200) < 0.9
    child_ids = parent_ids + 2 * (rng.random(200) < np.where(parent_ids == 0, 0.1, 0.8))
    child_sizes = np.bincount(child_ids[sample_mask])

    def spy_running_counts(x, node_ids, row_mask, zeros):
        scanned_row_counts.append(row_mask.sum())
        return running_counts(x, node_ids, row_mask, zeros)

    def reference_counts(node_ids):
        node_masks = [
            sample_mask & (node_ids == node_id) for node_id in np.unique(node_ids)
        ]
        return [
            [[np.sum(column[mask] <= threshold) for mask in node_masks] for column in x]
            for threshold in range(5)
        ]

    monkeypatch.setattr(trees, "running_counts", spy_running_counts)
    counts = trees.compute_child_counts(
        x,
        child_ids,
        sample_mask,
        np.array(reference_counts(parent_ids), np.uint8),
        child_sizes[:2],
    )

    assert counts.tolist() == reference_counts(child_ids)
    assert scanned_row_counts == [child_sizes[1] + child_sizes[2]]


@pytest.mark.parametrize("scale", [1e-25, 1e-21, 1, 1e25])
def test_splits_tied_in_float32_are_ranked_exactly(scale):
    left_sums = np.random.default_rng(7).uniform(1, 1 + 1e-7, (3, 50))
    sums = scale * np.stack([left_sums, -left_sums], axis=1)
    counts = np.ones((2, 3, 50), np.uint8).cumsum(axis=0)

    splits = trees.find_best_splits(iter(sums), sums, counts, np.arange(3))

    assert list(splits.feature) == list(left_sums.argmax(axis=0)) and set(
        splits.cut
    ) == {0}


def test_few_splits_are_scored_in_float64(monkeypatch):
    (x, department_data), counts_by_dtype, original_scores = (
        make_department_data(seed=8),
        {np.float32: 0, np.float64: 0},
        trees._scores,
    )

    def spy_scores(left_sums, *args):
        counts_by_dtype[args[-1]] += left_sums.size
        return original_scores(left_sums, *args)

    monkeypatch.setattr(trees, "_scores", spy_scores)
    (forest,) = department_trees._fit_forest_batch(
        [department_data], NO_SAMPLING_PARAMS
    )

    assert list(forest.predict(x)) == pytest.approx(
        list(
            reference_boosting_predictions(x, department_data["y"], NO_SAMPLING_PARAMS)
        )
    )
    assert 0 < counts_by_dtype[np.float64] < counts_by_dtype[np.float32] / 20


def test_forest_serializes_compactly_and_loads_legacy_npz():
    (x, department_data), legacy_npz = make_department_data(seed=9), io.BytesIO()
    (forest,) = department_trees._fit_forest_batch(
        [department_data], NO_SAMPLING_PARAMS
    )
    np.savez(legacy_npz, **vars(forest))

    for payload in (forest.to_bytes(), legacy_npz.getvalue()):
        assert list(Forest.from_bytes(payload).predict(x)) == list(forest.predict(x))
    assert len(forest.to_bytes()) < len(legacy_npz.getvalue())


def test_fit_forests_uses_single_shuffle(spark):
    history_df = shop.history(spark, {"a": shop.generate_seasonal_demand(30, 50, 1)})
    features_df = materialize(
        series.with_features(series.aggregate_daily_series(history_df))
    )

    forests_df = fit_forests(features_df, NO_SAMPLING_PARAMS)

    assert get_query_plan(forests_df).count("Exchange") == 1 and set(
        forests_df.inputFiles()
    ) == set(features_df.inputFiles())
    assert (
        forests_df.count(),
        fit_forests(features_df.where("y < 0"), NO_SAMPLING_PARAMS).count(),
    ) == (1, 0)
