"""Ratios and forecast error metrics. Undefined results are null rather than NaN or an exception."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DECIMALS = 2


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator. Multiplying first leaves one inexact step, so exact halves round up."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def round_for_report(value: Column | str) -> Column:
    """Round half up to the precision used in the business tables."""
    return F.round(value, REPORT_DECIMALS)


def total(value: Column | str) -> Column:
    """Aggregate: sum that returns 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(value))


def _absolute_error(forecast: str, actual: str) -> Column:
    return F.abs(F.col(forecast) - F.col(actual))


def mae(forecast: str, actual: str = "actual") -> Column:
    """Aggregate: mean absolute error."""
    return F.avg(_absolute_error(forecast, actual))


def rmse(forecast: str, actual: str = "actual") -> Column:
    """Aggregate: root mean squared error."""
    return F.sqrt(F.avg(_absolute_error(forecast, actual) ** 2))


def mape(forecast: str, actual: str = "actual") -> Column:
    """Aggregate: mean absolute percentage error over days with non-zero demand."""
    return F.avg(percent(_absolute_error(forecast, actual), actual))


def mape_all_days(forecast: str, actual: str = "actual") -> Column:
    """Aggregate: mean absolute percentage error over all days, using a denominator of 1 for zero-demand days."""
    return F.avg(
        percent(
            _absolute_error(forecast, actual),
            F.coalesce(F.nullifzero(actual), F.lit(1)),
        )
    )


def error_aggregates(forecast: str, actual: str = "actual") -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``mape`` aggregates, aliased to those names."""
    return [
        metric(forecast, actual).alias(metric.__name__) for metric in (mae, rmse, mape)
    ]
