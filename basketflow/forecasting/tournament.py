"""Per-department model selection: compare the trend model and boosted trees on each department's own holdout."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.forecasting import BOOSTED_TREES, TREND_WEEKLY
from basketflow.forecasting.baseline import select_actual_and_baseline
from basketflow.forecasting.department_trees import (
    DEPARTMENT_BOOSTING,
    fit_forests,
    predict_with_forests,
)
from basketflow.forecasting.trees import BoostingParams
from basketflow.forecasting.trend import fit_trends, with_trend_forecast
from basketflow.functions import measures, parsing
from basketflow.functions.text import sanitize_key
from basketflow.runtime import run_concurrently, materialize

_MAX_KEY_LENGTH = 100


def get_training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("NOT skipped AND NOT is_test")


def get_holdout_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("NOT skipped AND is_test")


def predict_with_trends(features: DataFrame, trends: DataFrame) -> DataFrame:
    """Return ``department, ds, actual, baseline, forecast`` for feature rows whose department has a trend model."""
    return with_trend_forecast(select_actual_and_baseline(features), trends)


@dataclass(frozen=True)
class Tournament:
    """Both fitted models for each department and their holdout ``forecasts``, with one column per model."""

    trends: DataFrame
    forests: DataFrame
    forecasts: DataFrame

    @classmethod
    def play(
        cls, split_df: DataFrame, params: BoostingParams = DEPARTMENT_BOOSTING
    ) -> Tournament:
        """Fit both models and score the holdout, given feature rows with ``is_test`` and ``skipped`` flags."""
        train_df = get_training_rows(split_df)
        trends, forests = run_concurrently(
            split_df.sparkSession,
            [
                lambda: materialize(fit_trends(train_df)),
                lambda: materialize(fit_forests(train_df, params)),
            ],
        )
        boosted_forecasts = predict_with_forests(
            get_holdout_rows(split_df), forests
        ).withColumnRenamed("forecast", BOOSTED_TREES)
        return cls(
            trends,
            forests,
            materialize(with_trend_forecast(boosted_forecasts, trends, TREND_WEEKLY)),
        )

    def leaderboard(self) -> DataFrame:
        """Return each department's metrics and champion, chosen by unrounded RMSE. Ties go to the simpler model."""
        trend_rmse = measures.rmse(TREND_WEEKLY)
        boosted_rmse = measures.rmse(BOOSTED_TREES)
        return self.forecasts.groupBy("department").agg(
            F.count("*").alias("test_rows"),
            measures.round_for_report(trend_rmse).alias("trend_rmse"),
            F.round(measures.mape_all_days(TREND_WEEKLY), 1).alias("trend_mape"),
            measures.round_for_report(boosted_rmse).alias("boosted_rmse"),
            F.round(measures.mape_all_days(BOOSTED_TREES), 1).alias("boosted_mape"),
            F.when(trend_rmse <= boosted_rmse, TREND_WEEKLY)
            .otherwise(BOOSTED_TREES)
            .alias("champion"),
            measures.round_for_report(F.least(trend_rmse, boosted_rmse)).alias(
                "champion_rmse"
            ),
        )

    def _champions(self) -> DataFrame:
        return self.leaderboard().select("department", F.col("champion").alias("model"))

    def champion_evaluation(self) -> DataFrame:
        """Return the holdout rows with the ``forecast`` from each department's champion ``model``."""
        forecast = F.when(
            F.col("model") == TREND_WEEKLY, F.col(TREND_WEEKLY)
        ).otherwise(F.col(BOOSTED_TREES))
        joined_df = self.forecasts.join(self._champions(), "department")
        return joined_df.select(
            "department",
            "ds",
            "actual",
            "baseline",
            forecast.alias("forecast"),
            "model",
        )

    def champion_models(self) -> DataFrame:
        """Return one row per department with its champion's parameters and a unique, filename-safe ``model_name``.

        A missing or non-finite model keeps its row, with null parameters and ``saved`` set to false. Other
        departments are not affected.
        """
        model = F.col("model")
        is_finite_trend = F.expr(
            parsing.finite_or_null("trend.slope + trend.bend")
        ).isNotNull()
        name_prefix = sanitize_key("department").substr(1, _MAX_KEY_LENGTH)
        name_hash = F.lower(F.hex(F.xxhash64("department")))
        return (
            self._champions()
            .join(self.trends, "department", "left")
            .join(self.forests.hint("merge"), "department", "left")
            .select(
                "department",
                F.concat_ws("_", name_prefix, name_hash, model).alias("model_name"),
                model,
                F.when((model == TREND_WEEKLY) & is_finite_trend, F.col("trend")).alias(
                    "trend"
                ),
                F.when(model == BOOSTED_TREES, F.col("forest")).alias("forest"),
            )
            .withColumn("saved", F.isnotnull("trend") | F.isnotnull("forest"))
        )


def score_with_champions(features: DataFrame, models: DataFrame) -> DataFrame:
    """Score feature rows with each department's saved champion model, without retraining."""
    trend_forecasts = predict_with_trends(features, models.filter("trend IS NOT NULL"))
    forests = models.filter("forest IS NOT NULL")
    boosted_forecasts = predict_with_forests(
        features.join(forests.select("department"), "department", "semi"), forests
    )
    return trend_forecasts.withColumn("model", F.lit(TREND_WEEKLY)).unionByName(
        boosted_forecasts.withColumn("model", F.lit(BOOSTED_TREES))
    )
