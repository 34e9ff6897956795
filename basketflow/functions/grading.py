"""Column expressions for the deviation of demand from its forecast and the severity of that deviation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels, and the percentage deviations that a day must exceed to be rated MEDIUM or HIGH.
LOW, MEDIUM, HIGH = "LOW", "MEDIUM", "HIGH"
MEDIUM_THRESHOLD_PCT = 15.0
HIGH_THRESHOLD_PCT = 25.0


def deviation_pct(actual: str = "actual", forecast: str = "forecast") -> Column:
    """Return the absolute error as a percentage of the forecast. Any demand against a zero forecast counts as 100."""
    abs_error = F.abs(F.col(actual) - F.col(forecast))
    return F.coalesce(F.try_divide(abs_error, forecast), F.signum(abs_error)) * 100


def severity(deviation: str = "deviation_pct") -> Column:
    """Classify a deviation by severity. A value exactly on a threshold gets the lower level."""
    pct = F.col(deviation)
    return (
        F.when(pct > HIGH_THRESHOLD_PCT, HIGH)
        .when(pct > MEDIUM_THRESHOLD_PCT, MEDIUM)
        .when(pct.isNotNull(), LOW)
    )


def is_high_severity() -> Column:
    return F.col("severity") == HIGH


def direction(actual: str = "actual", forecast: str = "forecast") -> Column:
    """Return "above" if demand exceeded the forecast, otherwise "below"."""
    return F.when(F.col(actual) > F.col(forecast), "above").otherwise("below")
