"""Train/test splits for feature rows. Both splits are chronological to prevent leakage of future data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.windows import unbounded_frame
from basketflow.operators.series import DateRange
from basketflow.runtime import union_all

# Each department trains on TRAIN_PCT percent of its rows and is evaluated only if at least MIN_TEST_ROWS remain.
TRAIN_PCT = 80
MIN_TEST_ROWS = 5


def _train_test_aggregates() -> list[Column]:
    """Return aggregates for the start date, end date and row count of the train and test sets, based on ``is_test``."""
    train_date = F.when(~F.col("is_test"), F.col("ds"))
    test_date = F.when(F.col("is_test"), F.col("ds"))
    return [
        F.min(train_date).alias("train_start"),
        F.max(train_date).alias("train_end"),
        F.min(test_date).alias("test_start"),
        F.max(test_date).alias("test_end"),
        F.count(train_date).alias("train_rows"),
        F.count(test_date).alias("test_rows"),
    ]


def holdout_summary(
    features: DataFrame, window: DateRange, holdout: DateRange
) -> DataFrame:
    """Return one row with the window bounds, train/test dates and row counts, and whether both sets are non-empty."""
    start, end = window.ends()
    split_stats = features.withColumn("is_test", holdout.includes()).agg(
        *_train_test_aggregates()
    )
    has_history = F.least("train_rows", "test_rows") > 0
    return split_stats.select(
        start.alias("window_start"),
        end.alias("window_end"),
        "*",
        has_history.alias("enough_history"),
    )


def split_each_department(features: DataFrame) -> DataFrame:
    """Flag each department's latest rows as ``is_test``, and set ``skipped`` if its test set is too small."""
    department_window = Window.partitionBy("department").orderBy("ds")
    total_rows = F.count("*").over(unbounded_frame(department_window))
    train_rows = F.floor(total_rows * TRAIN_PCT / 100)
    return features.withColumns(
        {
            "is_test": F.row_number().over(department_window) > train_rows,
            "skipped": total_rows - train_rows < MIN_TEST_ROWS,
        }
    )


def department_split_summary(split_df: DataFrame, departments: DataFrame) -> DataFrame:
    """Return train/test row counts and dates per department, including ``departments`` with no feature rows."""
    combined_df = union_all(
        [
            split_df.select("department", "ds", "is_test"),
            departments.select("department"),
        ]
    )
    split_stats = combined_df.groupBy("department").agg(*_train_test_aggregates())
    skipped = (F.col("test_rows") < MIN_TEST_ROWS).alias("skipped")
    return split_stats.select(
        "department",
        "train_rows",
        "test_rows",
        "train_end",
        "test_start",
        "test_end",
        skipped,
    )
