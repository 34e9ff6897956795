"""Tests for training and champion selection of the model shared by all departments."""

from dataclasses import replace

import numpy as np
import pytest

from basketflow.errors import InsufficientHistoryError
from basketflow.forecasting import shared_model
from basketflow.operators.series import SHARED_FEATURES
from basketflow.plans.lakehouse import gold
from basketflow.runtime import create_small_df
from basketflow.sources.inputs import DEMAND_HISTORY, ParquetFolder
from tests.support import shop

DAY_KEYS = ("department", "ds")


def rmse(pdf, column):
    return np.sqrt(np.mean((pdf[column] - pdf.actual) ** 2))


@pytest.fixture(scope="module")
def history(spark, medium_data):
    return ParquetFolder(spark, medium_data).read(DEMAND_HISTORY)


@pytest.mark.parametrize(
    ("boosted", "champion"),
    [(11, "boosted_trees"), (8, "boosted_trees"), (13, "seasonal_naive")],
)
def test_baseline_is_champion_only_if_strictly_better(spark, boosted, champion):
    schema = "department string, ds date, actual double, boosted_trees double, seasonal_naive double"
    evaluation_df = create_small_df(
        spark, [("a", shop.day(0), 10, boosted, 12)], schema
    )

    assert shared_model.select_champion(evaluation_df) == champion


@pytest.mark.parametrize("days", [0, 35])
def test_training_requires_history_before_holdout(spark, days):
    with pytest.raises(InsufficientHistoryError, match="too short"):
        shared_model.train(shop.history(spark, {"a": [5] * days}))


def test_constant_demand_yields_model_without_tree_splits(spark):
    two_tree_params = replace(shared_model.SHARED_BOOSTING, trees=2)

    training_result = shared_model.train(
        shop.history(spark, {"a": [5] * 36}), params=two_tree_params
    )

    assert set(training_result.model.importance.values()) == {0}
    assert {row.boosted_trees for row in training_result.evaluation().collect()} == {5}
