"""Per-department piecewise linear trend with weekday intercepts, fitted by least squares.

The trend has a single knot in the middle of the training period, so that older history does not determine the
extrapolated slope. The fit is computed in closed form from grouped moments and runs entirely in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ridge penalty on the slope change. It keeps the trend nearly linear with less than about six weeks of history.
SLOPE_CHANGE_PENALTY = 500.0

_MOMENTS = {
    "tt": ("t", "t"),
    "tu": ("t", "u"),
    "uu": ("u", "u"),
    "ty": ("t", "y"),
    "uy": ("u", "y"),
}


def _build_time_terms(knot_col: str) -> tuple[Column, Column]:
    t = F.unix_date("ds") - F.col(knot_col)
    return t, F.greatest(t, F.lit(0.0))


def _compute_moments(train_df: DataFrame) -> DataFrame:
    """Compute each department's ``knot``, weekday means, and sums of cross-products centred on those means."""
    t, u = _build_time_terms("knot")
    with_knot_df = train_df.withColumn(
        "knot", F.avg(F.unix_date("ds")).over(Window.partitionBy("department"))
    )
    features_df = with_knot_df.withColumns({"t": t, "u": u, "weekday": F.weekday("ds")})
    weekday_stats_df = features_df.groupBy("department", "knot", "weekday").agg(
        F.struct(
            "weekday", *(F.avg(name).alias(name) for name in ("t", "u", "y"))
        ).alias("means"),
        *(
            (F.count("*") * F.covar_pop(*pair)).alias(name)
            for name, pair in _MOMENTS.items()
        ),
    )
    return weekday_stats_df.groupBy("department", "knot").agg(
        F.collect_list("means").alias("weekday_means"),
        *(F.sum(name).alias(name) for name in _MOMENTS),
    )


def fit_trends(train_df: DataFrame) -> DataFrame:
    """Fit the model to ``department, ds, y`` rows and return one row per department with a ``trend`` struct.

    The model is ``levels[weekday] + slope * t + bend * u``, where ``t`` is the number of days since ``knot`` and ``u``
    is ``max(t, 0)``. Centring the moments on each weekday's means eliminates the seven intercepts, leaving two normal
    equations for ``slope`` and ``bend``.
    """
    tt, tu, uu, ty, uy = map(F.col, _MOMENTS)
    uu += SLOPE_CHANGE_PENALTY
    determinant = tt * uu - tu * tu
    coefficients_df = _compute_moments(train_df).withColumns(
        {
            "slope": F.zeroifnull(F.try_divide(ty * uu - uy * tu, determinant)),
            "bend": F.zeroifnull(F.try_divide(uy * tt - ty * tu, determinant)),
        }
    )

    def weekday_level(means: Column) -> Column:
        return F.struct(
            means.weekday, means.y - F.col("slope") * means.t - F.col("bend") * means.u
        )

    levels = F.map_from_entries(F.transform("weekday_means", weekday_level)).alias(
        "levels"
    )
    return coefficients_df.select(
        "department", F.struct("knot", "slope", "bend", levels).alias("trend")
    )


def with_trend_forecast(
    df: DataFrame, trends_df: DataFrame, name: str = "forecast"
) -> DataFrame:
    """Add the forecast for each row's department and ``ds``. Weekdays unseen in training use the mean level."""
    t, u = _build_time_terms("trend.knot")
    levels = F.col("trend.levels")
    mean_level = F.aggregate(
        F.map_values(levels), F.lit(0.0), lambda acc, x: acc + x
    ) / F.size(levels)
    level = F.coalesce(F.try_element_at(levels, F.weekday("ds")), mean_level)
    forecast = F.greatest(
        level + F.col("trend.slope") * t + F.col("trend.bend") * u, F.lit(0.0)
    )
    return df.join(trends_df.select("department", "trend"), "department").select(
        *df.columns, forecast.alias(name)
    )
