"""Tests for the trend model and per-department model selection between it and boosted trees."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.forecasting import tournament, trend
from basketflow.forecasting.department_trees import DEPARTMENT_BOOSTING
from basketflow.operators import series, splits
from basketflow.plans import warehouse
from basketflow.queries import forecasts, forecasts_sql
from basketflow.runtime import materialize
from basketflow.sources.tables import TableStore
from tests.support import shop
from tests.support.answers import to_sorted_pandas, assert_same_rows, duckdb_answer

DAY_KEYS = ("department", "ds")
MODELS = ["trend_weekly", "boosted_trees"]


def rmse(pdf, column):
    return np.sqrt(np.mean((pdf[column] - pdf.actual) ** 2))


def compute_trend_forecasts(spark, demand, forecast_days):
    trends_df = trend.fit_trends(
        series.aggregate_daily_series(shop.history(spark, {"a": demand}))
    )
    future_df = shop.history(
        spark, {"a": [None] * forecast_days.start + [0] * len(forecast_days)}
    )
    return list(
        to_sorted_pandas(trend.with_trend_forecast(future_df, trends_df), "ds").forecast
    )


@pytest.fixture(scope="module")
def split(spark, medium_data):
    return materialize(
        splits.split_each_department(
            forecasts.series_features_unfilled(spark, medium_data)
        )
    )


@pytest.fixture(scope="module")
def played(split):
    return tournament.Tournament.play(split)


def test_trend_matches_penalized_least_squares_fit(spark):
    demand = [
        None if n % 11 == 3 else y + n
        for n, y in enumerate(shop.generate_seasonal_demand(90, 200, seed=1))
    ]
    observed_days = np.array([n for n, y in enumerate(demand) if y is not None])

    def build_design_matrix(day_indices):
        t = day_indices - observed_days.mean()
        return np.column_stack([np.eye(7)[day_indices % 7], t, np.maximum(t, 0)])

    penalty_row = [0] * 8 + [np.sqrt(trend.SLOPE_CHANGE_PENALTY)]
    weights = np.linalg.lstsq(
        np.vstack([build_design_matrix(observed_days), penalty_row]),
        [*(demand[n] for n in observed_days), 0],
    )[0]

    assert compute_trend_forecasts(spark, demand, range(90, 104)) == pytest.approx(
        list(build_design_matrix(np.arange(90, 104)) @ weights)
    )


def test_declining_trend_is_clipped_at_zero(spark):
    assert compute_trend_forecasts(
        spark, range(30, 2, -1), range(28, 33)
    ) == pytest.approx([2, 1, 0, 0, 0], abs=1e-9)


def test_trend_is_flat_with_too_few_days_to_fit_slope(spark):
    assert compute_trend_forecasts(spark, [4, 8], range(7, 10)) == [4, 8, 6]


def test_both_models_forecast_exactly_the_test_days(played, medium_data):
    assert_same_rows(
        played.forecasts.drop(*MODELS),
        duckdb_answer(medium_data, forecasts_sql.DEPARTMENT_TEST_ROWS),
    )


def test_holdout_rmse_is_near_or_below_baseline(played):
    forecasts_pdf = to_sorted_pandas(played.forecasts, *DAY_KEYS)
    champions_pdf = to_sorted_pandas(played.champion_evaluation(), *DAY_KEYS)

    assert (
        np.isfinite(forecasts_pdf[MODELS]).all(axis=None)
        and forecasts_pdf[MODELS].min(axis=None) >= 0
    )
    assert rmse(forecasts_pdf, "boosted_trees") < 1.25 * rmse(forecasts_pdf, "baseline")
    assert rmse(forecasts_pdf, "trend_weekly") < 1.5 * rmse(forecasts_pdf, "baseline")
    assert rmse(champions_pdf, "forecast") < rmse(champions_pdf, "baseline")


def test_lowest_rmse_model_is_champion_per_department(played):
    forecasts_pdf = to_sorted_pandas(played.forecasts, *DAY_KEYS)
    champions_pdf = to_sorted_pandas(played.champion_evaluation(), *DAY_KEYS)
    leaderboard = {row.department: row for row in played.leaderboard().collect()}

    assert set(champions_pdf.model) == set(MODELS)
    for department, department_pdf in forecasts_pdf.groupby("department"):
        rmse_by_model = {model: rmse(department_pdf, model) for model in MODELS}
        best_model = min(rmse_by_model, key=rmse_by_model.get)
        entry = leaderboard[department]
        assert (entry.champion, entry.test_rows) == (best_model, len(department_pdf))
        assert entry.champion_rmse == pytest.approx(
            rmse_by_model[best_model], abs=0.005
        )
        assert list(champions_pdf.forecast[department_pdf.index]) == list(
            department_pdf[best_model]
        )


def test_stored_champions_reproduce_their_forecasts(played, split):
    scored_df = tournament.score_with_champions(
        tournament.get_holdout_rows(split), materialize(played.champion_models())
    )

    assert_same_rows(scored_df, played.champion_evaluation())


def test_champion_selection_reuses_existing_split(spark, played, split, monkeypatch):
    monkeypatch.delattr(splits, "split_each_department")

    leaderboard_df = warehouse.select_champion_models(
        TableStore.scratch(spark), split, is_split=True
    )

    assert_same_rows(leaderboard_df, played.leaderboard())


def test_model_names_are_sanitized_and_invalid_model_does_not_block_others(spark):
    departments = ["a/b", "A b", "茶", "broken"]
    features_df = series.build_reported_day_features(
        shop.history(spark, dict.fromkeys(departments, range(100, 150)))
    )
    result = tournament.Tournament.play(
        splits.split_each_department(features_df), replace(DEPARTMENT_BOOSTING, trees=2)
    )
    slope = F.when(F.col("department") == "broken", float("nan")).otherwise(
        F.col("trend.slope")
    )
    corrupted_result = replace(
        result,
        trends=result.trends.withColumn(
            "trend", F.col("trend").withField("slope", slope)
        ),
    )

    models = corrupted_result.champion_models().collect()

    assert {model.department: model.saved for model in models} == {
        name: name != "broken" for name in departments
    }
    assert len(
        {
            model.model_name
            for model in models
            if re.fullmatch("[a-z0-9_]+", model.model_name)
        }
    ) == len(departments)
