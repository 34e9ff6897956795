"""Tests for zero-filling, steady window detection, features, train/test splits and the weekly baseline."""

import statistics
from collections import Counter

import pytest

from basketflow.forecasting import baseline
from basketflow.operators import series, splits
from basketflow.operators.series import DateRange
from basketflow.sources.inputs import DEMAND_HISTORY
from tests.support import shop
from tests.support.answers import to_sorted_pandas, collect_row_counts
from tests.support.shop import day


def test_fills_missing_days_for_every_department(spark):
    rows = [
        (day(1), "a", 2),
        (day(1), "a", 2),
        (day(3), "a", None),
        (day(2), "A", 5),
        (day(9), "closed", 1),
    ]

    filled_df = series.fill_missing_days(
        shop.table(spark, DEMAND_HISTORY, rows), DateRange(day(0), day(4))
    )

    expected = {"a": [0, 4, 0, 0, 0], "A": [0, 0, 5, 0, 0], "closed": [0, 0, 0, 0, 0]}
    assert collect_row_counts(filled_df) == Counter(
        (name, day(n), y) for name, ys in expected.items() for n, y in enumerate(ys)
    )


def test_steady_window_trims_ramps_but_keeps_interior_gap(spark):
    history_df = shop.history(
        spark, {"a": [1] * 10 + [100] * 10 + [None] * 10 + [100] * 10 + [1] * 10}
    )

    assert series.find_steady_window(history_df) == DateRange(day(10), day(39))


def test_steady_window_treats_missing_days_as_zero_unless_disabled(spark):
    history_df = shop.history(spark, {"a": [100] + [None] * 10 + [100] * 10})

    assert series.find_steady_window(history_df).start == day(11)
    assert series.find_steady_window(history_df, every_day=False).start == day(0)


def test_features_use_only_past_demand(spark):
    demand = shop.generate_seasonal_demand(45, 100, seed=1)

    _, features_df = series.build_encoded_features(
        shop.history(spark, {"tea": demand, "Tea": [0]})
    )

    def compute_expected_features(n):
        last_7_days = demand[n - 7 : n]
        last_14_days = demand[n - 14 : n]
        ds = day(n)
        rolling_stats = (
            statistics.mean(last_7_days),
            statistics.stdev(last_7_days),
            statistics.mean(last_14_days),
        )
        return [
            demand[n - 1],
            last_7_days[0],
            last_14_days[0],
            *rolling_stats,
            n % 7,
            int(n % 7 >= 5),
            ds.month,
            ds.day,
            1,
        ]

    tea_pdf = to_sorted_pandas(features_df.where("department = 'tea'"), "ds")
    assert list(tea_pdf.ds) == [day(n) for n in range(14, 45)]
    assert tea_pdf[list(series.SHARED_FEATURES)].values.tolist() == [
        pytest.approx(compute_expected_features(n)) for n in range(14, 45)
    ]


def test_reported_day_lags_are_row_based(spark):
    every_other_day = [None if n % 2 else 100 + n for n in range(29)]

    features_df = series.build_reported_day_features(
        shop.history(spark, {"a": every_other_day})
    )

    assert collect_row_counts(
        features_df.select("ds", "y", "lag_1", "lag_14")
    ) == Counter([(day(28), 128, 126, 100)])


def test_each_department_is_split_chronologically_or_skipped(spark):
    history_df = shop.history(
        spark, {"long": [50] * 35, "short": [1] * 34, "new": [1] * 3}
    )
    split_df = splits.split_each_department(
        series.build_reported_day_features(history_df)
    )

    assert collect_row_counts(
        splits.department_split_summary(split_df, history_df)
    ) == Counter(
        [
            ("long", 16, 5, day(29), day(30), day(34), False),
            ("short", 16, 4, day(29), day(30), day(33), True),
            ("new", 0, 0, None, None, None, True),
        ]
    )


def test_short_history_is_entirely_holdout(spark):
    history_df = shop.history(spark, {"a": range(100, 116)})
    features = series.CalendarFeatures.of(history_df)

    summary_df = splits.holdout_summary(
        features.rows(), features.window, features.days.last(21)
    )

    assert tuple(summary_df.first()) == (
        day(0),
        day(15),
        None,
        None,
        day(14),
        day(15),
        0,
        2,
        False,
    )
    deviations_df = baseline.compute_holdout_deviations(history_df).select(
        "ds", "actual", "forecast"
    )
    assert collect_row_counts(deviations_df) == Counter(
        [(day(14), 114, 107), (day(15), 115, 108)]
    )


@pytest.mark.parametrize("days", [0, 3, 14])
def test_two_weeks_or_less_yield_no_features_or_forecasts(spark, days):
    history_df = shop.history(spark, {"a": [5] * days})

    assert series.build_encoded_features(history_df)[1].isEmpty()
    assert baseline.compute_holdout_deviations(history_df).isEmpty()
    assert baseline.backtest(history_df).isEmpty()
