"""Day-of-week helpers that follow the order export's numbering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names for order_dow 0 to 6.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def day_name(order_dow: str) -> Column:
    """Map a day-of-week number to its name, or to null if it is outside 0 to 6."""
    return F.get(F.lit(list(DAY_NAMES)), F.col(order_dow))


def date_to_dow(date_col: Column | str) -> Column:
    """Convert a date to the export's day-of-week number (0 is Sunday)."""
    return F.dayofweek(date_col) - 1
