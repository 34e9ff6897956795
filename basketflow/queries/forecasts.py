"""Time series, feature and forecast queries on ``demand_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.forecasting import (
    baseline,
    department_trees,
    recursive,
    shared_model,
    tournament,
    trend,
)
from basketflow.operators import anomalies, series, splits
from basketflow.plans import monitor, warehouse
from basketflow.plans.lakehouse import forecast
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.runtime import materialize
from basketflow.sources.inputs import DEMAND_HISTORY, ParquetFolder
from basketflow.sources.tables import TableStore


def _read_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(DEMAND_HISTORY)


def _split_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.split_each_department(series_features_unfilled(spark, data_dir))


def _train_forecast_run(spark: SparkSession, data_dir: str) -> forecast.ForecastRun:
    return forecast.ForecastRun.train(
        Lakehouse.scratch(spark), _read_demand_history(spark, data_dir)
    )


def series_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand per department over the full date range, with missing days filled with 0."""
    history_df = _read_demand_history(spark, data_dir)
    return series.fill_missing_days(history_df, series.get_date_range(history_df))


def steady_state_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total daily demand, flagging the steady-state days between ramp-up and ramp-down."""
    return series.demand_profile(_read_demand_history(spark, data_dir))


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared model's features over the zero-filled steady-state window.

    The features are lags, rolling means, calendar fields and the department code.
    """
    _, features_df = series.build_encoded_features(
        _read_demand_history(spark, data_dir)
    )
    return features_df


def series_features_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-department models' features over the steady-state window, without filling missing days."""
    return series.build_reported_day_features(_read_demand_history(spark, data_dir))


def holdout_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared model's training and holdout periods, and whether there is enough history for both."""
    features = series.CalendarFeatures.of(_read_demand_history(spark, data_dir))
    return splits.holdout_summary(
        features.rows(), features.window, features.days.last(series.HOLDOUT_DAYS)
    )


def department_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each department's train/test split and flag those with too little history to evaluate."""
    return splits.department_split_summary(
        _split_by_department(spark, data_dir), _read_demand_history(spark, data_dir)
    )


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal naive (7-day lag) forecasts for the holdout period, with deviation and severity."""
    deviations_df = anomalies.with_is_latest(
        baseline.compute_holdout_deviations(_read_demand_history(spark, data_dir))
    )
    return deviations_df.withColumns(
        {name: F.col(name).cast("double") for name in ("actual", "forecast")}
    )


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the seasonal naive baseline per department, in holdout-sized blocks over the steady-state window."""
    return baseline.backtest(_read_demand_history(spark, data_dir))


def global_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout forecasts from the shared boosted-tree model and the seasonal naive baseline."""
    return shared_model.train(_read_demand_history(spark, data_dir)).evaluation()


def forecast_champion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the shared model and baseline, per department and overall, flagging the champion."""
    return (
        _train_forecast_run(spark, data_dir)
        .publish_metrics()
        .drop("run_id", "trained_at")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shared model's features by importance (share of total error reduction)."""
    return shared_model.train(
        _read_demand_history(spark, data_dir)
    ).model.ranked_features(spark)


def forecast_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters and metrics that a training run appends to the run log."""
    run = _train_forecast_run(spark, data_dir)
    run_log_df = run.append_to_run_log(run.publish_metrics())
    return run_log_df.filter("kind IN ('param', 'metric')").drop("run_id", "logged_at")


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the shared model, then score every feature row with it."""
    run = _train_forecast_run(spark, data_dir)
    scored_df = run.lakehouse.models.load(run.save_model()).score(run.training.features)
    split_col = (
        F.when(run.training.holdout.includes(), "test")
        .otherwise("train")
        .alias("split")
    )
    return scored_df.select(
        "department", "ds", split_col, "actual", "baseline", "forecast"
    )


def recursive_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the three-week holdout recursively, feeding each day's prediction into the following days."""
    history_df = _read_demand_history(spark, data_dir)
    return recursive.forecast_holdout(shared_model.train(history_df), history_df)


def forecast_and_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast stage and return the holdout rows with anomaly severity relative to the champion's forecast."""
    return forecast.run(Lakehouse.scratch(spark), _read_demand_history(spark, data_dir))


def stored_champion_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history before the last three steady-state weeks, then score those with the saved champion."""
    lakehouse = Lakehouse.scratch(spark)
    history_df = _read_demand_history(spark, data_dir)
    cutoff_date, _ = (
        series.CalendarFeatures.of(history_df).days.last(series.HOLDOUT_DAYS).ends()
    )
    forecast.run(lakehouse, history_df.filter(F.col("ds") < cutoff_date))
    return forecast.score(lakehouse, history_df, last_days=series.HOLDOUT_DAYS)


def department_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period with a separate boosted-tree model for each department."""
    split_df = materialize(_split_by_department(spark, data_dir))
    forests = department_trees.fit_forests(tournament.get_training_rows(split_df))
    return department_trees.predict_with_forests(
        tournament.get_holdout_rows(split_df), forests
    )


def trend_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period from each department's trend and weekly seasonality."""
    split_df = _split_by_department(spark, data_dir)
    trends = trend.fit_trends(tournament.get_training_rows(split_df))
    return tournament.predict_with_trends(tournament.get_holdout_rows(split_df), trends)


def model_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run per-department model selection and return the leaderboard."""
    history_df = _read_demand_history(spark, data_dir)
    return warehouse.select_champion_models(
        TableStore.scratch(spark),
        series.build_reported_day_features(history_df),
        history_df,
    )


def champion_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's test rows with its champion's forecasts, as stored for the anomaly scan."""
    tournament_result = tournament.Tournament.play(
        materialize(_split_by_department(spark, data_dir))
    )
    return TableStore.scratch(spark).replace(
        monitor.EVALUATION, tournament_result.champion_evaluation()
    )


def saved_champion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all feature rows of each evaluated department with its saved champion model."""
    store = TableStore.scratch(spark)
    features_df = materialize(_split_by_department(spark, data_dir))
    warehouse.select_champion_models(store, features_df, is_split=True)
    return tournament.score_with_champions(
        features_df, store.read(warehouse.CHAMPION_MODELS.name)
    )
