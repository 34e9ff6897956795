"""A gradient-boosted demand model shared by all departments, evaluated on a holdout against the weekly baseline.

MLlib fits the trees sequentially on the full training set. In MLlib, the first tree has weight 1, each later tree
fits twice the residual and is weighted by the learning rate, and features are sampled per node.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.errors import InsufficientHistoryError
from basketflow.forecasting import BOOSTED_TREES, SEASONAL_NAIVE
from basketflow.forecasting.baseline import select_actual_and_baseline
from basketflow.forecasting.trees import BoostingParams
from basketflow.functions import measures
from basketflow.functions.text import sanitize_key
from basketflow.operators import anomalies, series, splits
from basketflow.runtime import (
    ensure_checkpoint_dir,
    materialize,
    create_scratch_dir,
    create_small_df,
    union_all,
)

SHARED_BOOSTING = BoostingParams(
    trees=300,
    max_depth=4,
    learning_rate=0.05,
    row_sampling=0.8,
    feature_sampling=0.8,
    seed=42,
    bins=64,
)
RUN_LOG_COLUMNS = "kind string, name string, department string, text_value string, metric_value double"
# Training runs over a thousand short Spark jobs, so grow the partition count slowly until the per-task row cap is hit.
_ROWS_OF_ONE_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000


def _build_feature_vector(features: list[str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>"))


def fit_trees(
    rows: DataFrame, features: list[str], params: BoostingParams
) -> GBTRegressionModel:
    """Fit a GBT regressor for ``y`` on materialized feature rows, sorted so that sampling depends only on the seed."""
    ensure_checkpoint_dir(rows.sparkSession)
    row_count = rows.count()
    num_partitions = max(
        math.isqrt(row_count // _ROWS_OF_ONE_TASK),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )
    sorted_df = rows.repartition(
        num_partitions, "department", "ds"
    ).sortWithinPartitions("department", "ds")
    regressor = GBTRegressor(
        labelCol="y",
        maxIter=params.trees,
        maxDepth=params.max_depth,
        stepSize=params.learning_rate,
        subsamplingRate=params.row_sampling,
        featureSubsetStrategy=str(float(params.feature_sampling)),
        maxBins=params.bins,
        seed=params.seed,
    )
    return regressor.fit(
        sorted_df.select("y", _build_feature_vector(features).alias("features"))
    )


@dataclass(frozen=True)
class SharedModel:
    """A fitted GBT model and the metadata needed for inference, such as the department ``codes`` used in training.

    The trees predict the offset from ``base``, the mean demand, so a tree fitted on an empty sample is harmless.
    """

    trees: GBTRegressionModel
    params: BoostingParams
    features: list[str]
    codes: DataFrame
    base: float = 0.0

    def nodes(self) -> DataFrame:
        """Return one row per tree node by saving the model and reading back its Parquet data."""
        spark = self.codes.sparkSession
        path = f"{create_scratch_dir(spark, 'model')}/trees"
        self.trees.save(path)
        return spark.read.parquet(f"{path}/data").select(
            F.col("treeID").alias("tree"), "nodeData.*"
        )

    @cached_property
    def importance(self) -> dict[str, float]:
        """Each feature's share of the total squared error reduction, measured on each tree's training sample.

        MLlib's built-in importances ignore tree weights. A tree with weight ``w`` fitted on twice the residual
        reduces the error by ``w * (1 - w)`` times its reported gain.
        """
        learning_rate = self.params.learning_rate
        weighted_gain = (
            F.col("gain")
            * F.col("rawCount")
            * F.when(F.col("tree") == 0, 1).otherwise(
                learning_rate * (1 - learning_rate)
            )
        )
        internal_nodes = self.nodes().filter("leftChild >= 0")
        gain_by_feature = dict(
            internal_nodes.groupBy("split.featureIndex")
            .agg(F.sum(weighted_gain))
            .collect()
        )
        return {
            name: gain_by_feature.get(i, 0) / (sum(gain_by_feature.values()) or 1)
            for i, name in enumerate(self.features)
        }

    def with_forecast(self, rows: DataFrame) -> DataFrame:
        """Add a ``forecast`` column to rows that have all features, clipped at zero since demand cannot be negative."""
        predictions = self.trees.transform(
            rows.withColumn("features", _build_feature_vector(self.features))
        )
        forecast = F.greatest(self.base + F.col("prediction"), F.lit(0.0))
        return predictions.select(*rows.columns, forecast.alias("forecast"))

    def score(self, rows: DataFrame) -> DataFrame:
        """Return ``department, ds, actual, baseline, forecast`` for feature rows. The baseline is the 7-day lag."""
        return select_actual_and_baseline(self.with_forecast(rows), "forecast")

    def ranked_features(self, spark: SparkSession) -> DataFrame:
        """Return ``feature, importance, position``, ranked by descending importance with ties broken by name."""
        ranking = sorted(
            self.importance.items(), key=lambda entry: (-entry[1], entry[0])
        )
        rows = [(*entry, position) for position, entry in enumerate(ranking, start=1)]
        return create_small_df(
            spark, rows, "feature string, importance double, position int"
        )


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and the feature rows for the steady ``window``. Rows in ``holdout`` are excluded from training."""

    model: SharedModel
    features: DataFrame
    window: series.DateRange
    holdout: series.DateRange

    def evaluation(self) -> DataFrame:
        """Return the holdout rows with ``actual`` and one forecast column per model."""
        scored_df = self.model.score(self.features.filter(self.holdout.includes()))
        forecast_cols = F.col("forecast").alias(BOOSTED_TREES), F.col("baseline").alias(
            SEASONAL_NAIVE
        )
        return scored_df.select("department", "ds", "actual", *forecast_cols)


def train(
    history: DataFrame,
    holdout_days: int = series.HOLDOUT_DAYS,
    params: BoostingParams = SHARED_BOOSTING,
) -> TrainingResult:
    """Fit the model on ``department, ds, items`` rows, holding out the last ``holdout_days`` days of steady demand."""
    calendar, rows = series.build_encoded_features(history)
    if not 0 < holdout_days < len(calendar.days):
        raise InsufficientHistoryError(len(calendar.days), holdout_days)
    features = materialize(rows)
    holdout = calendar.days.last(holdout_days)
    feature_names = list(series.SHARED_FEATURES)
    train_df = features.filter(~holdout.includes())
    mean_demand = train_df.agg(F.avg("y")).first()[0]
    trees = fit_trees(
        train_df.withColumn("y", F.col("y") - mean_demand), feature_names, params
    )
    dept_codes = features.select("department", "dept_code").distinct()
    return TrainingResult(
        SharedModel(trees, params, feature_names, dept_codes, mean_demand),
        features,
        calendar.window,
        holdout,
    )


def forecast_and_grade(model: SharedModel, champion: str, rows: DataFrame) -> DataFrame:
    """Score feature rows with the ``champion`` of the run that fitted ``model``, adding deviation and severity.

    Departments seen in training (``known``) keep their original code, even if new names now sort before them.
    Unseen departments fall back to the baseline because the trees were not trained on them.
    """
    encoded_df = rows.join(model.codes, "department", "left").withColumn(
        "known", F.isnotnull("dept_code")
    )
    scored_df = select_actual_and_baseline(
        model.with_forecast(encoded_df.fillna({"dept_code": 0})), "known", "forecast"
    )
    use_trees = F.col("known") & F.lit(champion == BOOSTED_TREES)
    model_name = (
        F.when(use_trees, BOOSTED_TREES).otherwise(SEASONAL_NAIVE).alias("model")
    )
    forecast = (
        F.when(use_trees, F.col("forecast"))
        .otherwise(F.col("baseline"))
        .alias("forecast")
    )
    return anomalies.with_deviation_and_severity(
        scored_df.select(
            "department", "ds", "actual", "baseline", "known", model_name, forecast
        )
    )


def select_champion(evaluation: DataFrame) -> str:
    """Return the name of the model with the lower overall holdout RMSE. Ties go to the boosted trees."""
    model_rmse, baseline_rmse = evaluation.agg(
        measures.rmse(BOOSTED_TREES), measures.rmse(SEASONAL_NAIVE)
    ).first()
    return BOOSTED_TREES if model_rmse <= baseline_rmse else SEASONAL_NAIVE


def compute_holdout_metrics(evaluation: DataFrame, champion: str) -> DataFrame:
    """Compute error metrics for both models, per department and overall."""
    forecasts = evaluation.unpivot(
        ["department", "ds", "actual"],
        [BOOSTED_TREES, SEASONAL_NAIVE],
        "model",
        "forecast",
    )
    metrics = anomalies.aggregate_by_department_and_total(
        forecasts,
        F.count("*").alias("test_rows"),
        F.min("ds").alias("test_start"),
        F.max("ds").alias("test_end"),
        *measures.error_aggregates("forecast"),
    )
    return metrics.withColumn("is_champion", F.col("model") == champion)


def detect_champion_anomalies(evaluation: DataFrame, champion: str) -> DataFrame:
    """Return the holdout rows with deviation and severity relative to the champion's forecast."""
    champion_df = evaluation.withColumns(
        {"forecast": F.col(champion), "model": F.lit(champion)}
    )
    return anomalies.with_is_latest(
        anomalies.with_deviation_and_severity(
            champion_df.select(*anomalies.EVALUATION_COLUMNS)
        )
    )


def build_run_log_entries(
    training: TrainingResult, metrics: DataFrame, champion: str
) -> DataFrame:
    """Build the ``param``, ``metric``, ``tag`` and ``importance`` rows used to compare training runs."""
    model = training.model
    run_params = {**asdict(model.params), "holdout_days": len(training.holdout)}
    bins = run_params.pop("bins")
    entries = [
        *(
            ("param", name, None, str(value), None)
            for name, value in run_params.items()
        ),
        ("tag", "bins", None, str(bins), None),
        ("tag", "champion", None, champion, None),
        ("tag", "features", None, ",".join(model.features), None),
        *(
            ("importance", name, None, None, importance)
            for name, importance in model.importance.items()
        ),
    ]
    summary = splits.holdout_summary(
        training.features, training.window, training.holdout
    )
    logged_columns = summary.drop("test_rows", "enough_history").columns
    summary_strings = summary.select(
        *(F.col(name).cast("string") for name in logged_columns)
    )
    return union_all(
        [
            create_small_df(metrics.sparkSession, entries, RUN_LOG_COLUMNS),
            summary_strings.unpivot(
                [], logged_columns, "name", "text_value"
            ).withColumn("kind", F.lit("param")),
            _flatten_metrics(metrics).withColumn("kind", F.lit("metric")),
        ]
    )


def _flatten_metrics(metrics: DataFrame) -> DataFrame:
    """Return name/value rows for both models' overall errors and the boosted model's MAPE per department."""
    totals = metrics.filter("is_total").unpivot(
        "model", ["mae", "rmse", "mape"], "measure", "metric_value"
    )
    department_metrics = metrics.filter(
        ~F.col("is_total") & (F.col("model") == BOOSTED_TREES) & F.isnotnull("mape")
    )
    metric_name = F.concat(F.lit("mape_"), sanitize_key("department"))
    return union_all(
        [
            totals.select(
                F.concat_ws("_", "model", "measure").alias("name"), "metric_value"
            ),
            department_metrics.select(
                metric_name.alias("name"),
                "department",
                F.col("mape").alias("metric_value"),
            ),
        ]
    )
