"""Daily demand time series and feature engineering for the forecasting models.

A series DataFrame has one row per key and date ``ds``, with the demand in ``y``. Rows are aggregated to that grain
before any window function runs, so a window partition never holds more than one row per calendar day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.measures import total
from basketflow.functions.windows import unbounded_frame
from basketflow.operators.skew import with_row_index
from basketflow.runtime import run_concurrently

# A day is steady-state if the centred moving average of daily totals is at least this share of its peak.
STEADY_STATE_MIN_SHARE = 0.5
SMOOTHING_RADIUS = 3
LOOKBACK_DAYS = 14
HOLDOUT_DAYS = 21

# Feature columns, in the order the models expect.
DEMAND_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_14",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_14",
)
FEATURES = (*DEMAND_FEATURES, "day_of_week", "is_weekend", "month", "day_of_month")
SHARED_FEATURES = (*FEATURES, "dept_code")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``. The range is empty if the bounds are unset."""

    start: date | None = None
    end: date | None = None

    def __len__(self) -> int:
        return (self.end - self.start).days + 1 if self.start else 0

    def last(self, num_days: int) -> DateRange:
        """Return the last ``num_days`` days, or the whole range if it is shorter."""
        num_days = min(num_days, len(self))
        return (
            DateRange(self.end - timedelta(num_days - 1), self.end)
            if num_days > 0
            else DateRange()
        )

    def ends(self) -> tuple[Column, Column]:
        """Return ``start`` and ``end`` as date literals, which are null for an empty range."""
        return F.lit(self.start).cast("date"), F.lit(self.end).cast("date")

    def includes(self, date_column: str = "ds") -> Column:
        return (
            F.col(date_column).between(self.start, self.end) if self else F.lit(False)
        )


def aggregate_daily_series(history_df: DataFrame) -> DataFrame:
    """Sum ``department, ds, items`` rows to one row per department and day. Null items count as 0."""
    return history_df.groupBy("department", "ds").agg(total("items").alias("y"))


def get_date_range(df: DataFrame) -> DateRange:
    """Return the range from the earliest to the latest ``ds`` in ``df``."""
    return DateRange(*df.agg(F.min("ds"), F.max("ds")).first())


def _expand_with_zero_days(
    df: DataFrame, first_day: Column, last_day: Column, value_column: str
) -> DataFrame:
    """Explode each row to the days from ``first_day`` to ``last_day``, with ``value_column`` 0 on the added days."""
    # Use integer offsets, because a sequence of dates involves time zone arithmetic.
    offsets_df = df.withColumn(
        "_offsets", F.sequence(F.datediff(first_day, "ds"), F.datediff(last_day, "ds"))
    )
    offset = F.col("_offset")
    return (
        offsets_df.withColumn("_offset", F.explode("_offsets"))
        .withColumns(
            {
                "ds": F.date_add("ds", offset),
                value_column: F.when(offset == 0, F.col(value_column)).otherwise(0),
            }
        )
        .drop("_offsets", "_offset")
    )


def fill_missing_days(
    demand_df: DataFrame,
    date_range: DateRange,
    key: str = "department",
    value_column: str = "items",
) -> DataFrame:
    """Return a series with exactly one row per key and day in ``date_range``, zero-filling days without sales.

    Each reported day generates the missing days that follow it, which avoids a cross join with a calendar table.
    """
    start, end = date_range.ends()
    # Clamp out-of-range rows to the nearest bound with a value of 0, so keys with no rows in range are retained.
    clamped_date = F.greatest(start, F.least("ds", end)).alias("ds")
    daily_df = demand_df.groupBy(key, clamped_date).agg(
        total(F.when(date_range.includes(), F.col(value_column))).alias("y")
    )
    if not date_range:
        return daily_df.limit(0)
    series_window = Window.partitionBy(key).orderBy("ds")
    first_day = F.when(F.lag("ds").over(series_window).isNull(), start).otherwise(
        F.col("ds")
    )
    last_day = F.coalesce(F.date_sub(F.lead("ds").over(series_window), 1), end)
    return _expand_with_zero_days(daily_df, first_day, last_day, "y")


def demand_profile(
    demand_df: DataFrame,
    value_column: str = "items",
    every_day: bool = True,
    min_share: float = STEADY_STATE_MIN_SHARE,
) -> DataFrame:
    """Return each day's ``total`` over all keys, its centred moving average ``smoothed``, and an ``in_window`` flag.

    With estimated dates, demand ramps up as customers start ordering and ramps down as their histories end. The
    steady-state window excludes both ramps: it runs from the first to the last steady-state day, including any dips
    in between. With ``every_day``, missing days are zero-filled; otherwise they are omitted.
    """
    totals_df = demand_df.groupBy("ds").agg(total(value_column).alias("total"))
    # There is only one row per day from here on, so an unpartitioned window is safe.
    date_window = Window.orderBy("ds")
    day = F.col("ds")
    if every_day:
        totals_df = _expand_with_zero_days(
            totals_df,
            day,
            F.coalesce(F.date_sub(F.lead("ds").over(date_window), 1), day),
            "total",
        )
    smoothing_window = date_window.rowsBetween(-SMOOTHING_RADIUS, SMOOTHING_RADIUS)
    full_window = unbounded_frame(date_window)
    is_steady = F.col("smoothed") >= min_share * F.max("smoothed").over(full_window)
    return (
        totals_df.withColumn("smoothed", F.avg("total").over(smoothing_window))
        .withColumn("steady_day", F.when(is_steady, day))
        .withColumn(
            "in_window",
            day.between(
                F.min("steady_day").over(full_window),
                F.max("steady_day").over(full_window),
            ),
        )
        .drop("steady_day")
    )


def find_steady_window(
    demand_df: DataFrame, value_column: str = "items", every_day: bool = True
) -> DateRange:
    """Return the date range of the steady-state window found by :func:`demand_profile`."""
    return get_date_range(
        demand_profile(demand_df, value_column, every_day).filter("in_window")
    )


def calendar_features(day: Column) -> dict[str, Column]:
    """Return the date-derived features, which are known in advance. Monday is weekday 0."""
    return {
        "day_of_week": F.weekday(day),
        "is_weekend": (F.weekday(day) >= 5).cast("int"),
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
    }


def with_features(series_df: DataFrame, key: str = "department") -> DataFrame:
    """Add ``FEATURES`` and drop each key's first rows, which lack a full lookback period.

    Features exclude the current day's demand to prevent target leakage. Lags are row-based, so they count calendar
    days on a zero-filled series and reported days otherwise.
    """
    series_window = Window.partitionBy(key).orderBy("ds")
    trailing_7_window = series_window.rowsBetween(-7, -1)
    trailing_14_window = series_window.rowsBetween(-14, -1)
    return series_df.select(
        key,
        "ds",
        "y",
        F.lag("y", 1).over(series_window).alias("lag_1"),
        F.lag("y", 7).over(series_window).alias("lag_7"),
        F.lag("y", 14).over(series_window).alias("lag_14"),
        F.avg("y").over(trailing_7_window).alias("rolling_mean_7"),
        F.stddev_samp("y").over(trailing_7_window).alias("rolling_std_7"),
        F.avg("y").over(trailing_14_window).alias("rolling_mean_14"),
        *(
            feature.alias(name)
            for name, feature in calendar_features(F.col("ds")).items()
        ),
    ).filter("lag_14 IS NOT NULL")


@dataclass(frozen=True)
class CalendarFeatures:
    """``FEATURES`` for the zero-filled department series within the steady-state ``window``."""

    history: DataFrame
    window: DateRange

    @classmethod
    def of(cls, history_df: DataFrame) -> CalendarFeatures:
        return cls(history_df, find_steady_window(history_df))

    @property
    def days(self) -> DateRange:
        """The date range that has features: the window minus the initial two-week lookback period."""
        return self.window.last(len(self.window) - LOOKBACK_DAYS)

    def rows(self) -> DataFrame:
        return with_features(fill_missing_days(self.history, self.window))


def build_encoded_features(history_df: DataFrame) -> tuple[CalendarFeatures, DataFrame]:
    """Return the calendar features and their rows with ``dept_code``, the department's index in sorted name order."""
    departments_df = history_df.select("department").distinct()
    features, indexed_df = run_concurrently(
        history_df.sparkSession,
        [
            lambda: CalendarFeatures.of(history_df),
            lambda: with_row_index(departments_df, "department", "position"),
        ],
    )
    codes_df = indexed_df.select(
        "department", F.col("position").cast("int").alias("dept_code")
    )
    return features, features.rows().join(codes_df, "department")


def build_reported_day_features(
    history_df: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Build ``FEATURES`` for the per-department models from each department's reported steady-state days."""
    if date_range is None:
        date_range = find_steady_window(history_df, every_day=False)
    return with_features(
        aggregate_daily_series(history_df.filter(date_range.includes()))
    )
