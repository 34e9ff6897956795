"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from basketflow.functions.weekdays import DAY_NAMES

DAY_NAME_SQL = (
    f"CASE WHEN order_dow BETWEEN 0 AND 6 THEN {list(DAY_NAMES)}[order_dow + 1] END"
)

DEVIATION_SEVERITY_SQL = """
    CASE WHEN forecast = 0 THEN if(actual = 0, 0, 100)::DOUBLE
         ELSE abs(actual - forecast)::DOUBLE / forecast * 100 END AS deviation_pct,
    CASE WHEN deviation_pct > 25 THEN 'HIGH' WHEN deviation_pct > 15 THEN 'MEDIUM' ELSE 'LOW' END AS severity"""

ERROR_METRICS_SQL = """
    avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ** 2)) AS rmse,
    avg(100 * abs(forecast - actual) / nullif(actual, 0)) AS mape"""

CHECK_STATUS_SQL = "CASE WHEN passed THEN 'PASS' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status"

# The five XXH64 primes. DuckDB has no built-in XXH64 function, so the hash is implemented in SQL below.
_XXH64_PRIME_1 = 0x9E3779B185EBCA87
_XXH64_PRIME_2 = 0xC2B2AE3D27D4EB4F
_XXH64_PRIME_3 = 0x165667B19E3779F9
_XXH64_PRIME_4 = 0x85EBCA77C2B2AE63
_XXH64_PRIME_5 = 0x27D4EB2F165667C5


def _user_xxhash64_sql(seed: int) -> str:
    def to_uint64(value: int) -> str:
        return f"{value % 2**64}::UHUGEINT"

    def rotate_left(bits: int) -> str:
        return f"(h << {bits}) | (h >> {64 - bits})"

    avalanche_steps = [
        "xor(h, h >> 33)",
        f"h * {to_uint64(_XXH64_PRIME_2)}",
        "xor(h, h >> 29)",
        f"h * {to_uint64(_XXH64_PRIME_3)}",
        "xor(h, h >> 32)",
    ]
    steps = [
        *(
            f"h * {to_uint64(_XXH64_PRIME_2)}",
            rotate_left(31),
            f"h * {to_uint64(_XXH64_PRIME_1)}",
            f"xor(h, {to_uint64(seed + _XXH64_PRIME_5 + 8)})",
        ),
        *(
            rotate_left(27),
            f"h * {to_uint64(_XXH64_PRIME_1)} + {to_uint64(_XXH64_PRIME_4)}",
            *avalanche_steps,
        ),
        *(
            f"h + {to_uint64(_XXH64_PRIME_5 + 4)}",
            f"xor(h, {to_uint64(seed * _XXH64_PRIME_1)})",
            rotate_left(23),
            f"h * {to_uint64(_XXH64_PRIME_2)} + {to_uint64(_XXH64_PRIME_3)}",
            *avalanche_steps,
        ),
    ]
    query = f"SELECT DISTINCT user_id, ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT AS h FROM undated_orders"
    for step in steps:
        query = f"SELECT user_id, ({step}) & {to_uint64(-1)} AS h FROM ({query})"
    return query


# CTEs that derive dated_orders from undated_orders.
DATED_ORDERS_CTES = f"""
start_days AS (
    SELECT user_id, DATE '2024-01-01' + ((signed % 90 + 90) % 90)::INT AS start_day
    FROM (SELECT user_id, h::HUGEINT - (h >> 63)::HUGEINT * {2**64} AS signed FROM ({_user_xxhash64_sql(42)}))
),
first_weekdays AS (
    SELECT user_id, arg_min(order_dow, order_id) AS first_dow
    FROM undated_orders WHERE order_number = 1 AND order_dow BETWEEN 0 AND 6 GROUP BY user_id
),
dated_orders AS (
    SELECT undated_orders.*,
           start_day + floor(sum(coalesce(days_since_prior, 0)::VARCHAR::DECIMAL(38, 18))
                             OVER (PARTITION BY user_id ORDER BY order_number, order_id))::INT AS approx_date,
           approx_date + coalesce((first_dow - dayofweek(start_day) + 7) % 7, 0)::INT AS est_order_date
    FROM undated_orders JOIN start_days USING (user_id) LEFT JOIN first_weekdays USING (user_id)
)"""


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio of integers, rounded half up to two decimal places using exact arithmetic."""
    hundredths = f"(200 * abs({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"(sign({numerator}) * ({hundredths}))::DOUBLE / 100"


def steady_days_sql(series: str) -> str:
    """Return a subquery with each day's ``total``, moving average ``smoothed`` and steady-demand flag ``in_window``."""
    return f"""(
    WITH totals AS (SELECT ds, sum(y)::BIGINT AS total FROM {series} GROUP BY ds),
    means AS (SELECT *, avg(total) OVER (ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smoothed FROM totals),
    steady AS (SELECT ds FROM means WHERE smoothed >= (SELECT max(smoothed) FROM means) / 2)
    SELECT *, ds BETWEEN (SELECT min(ds) FROM steady) AND (SELECT max(ds) FROM steady) AS in_window FROM means
)"""


def fill_missing_days_sql(series: str, key: str) -> str:
    """Return a subquery that zero-fills missing days for every key across the full date range of the series."""
    return f"""(
    SELECT {key}, ds, coalesce(y, 0) AS y
    FROM (
        SELECT {key}, unnest(generate_series(min(min(ds)) OVER (), max(max(ds)) OVER (), INTERVAL 1 DAY))::DATE AS ds
        FROM {series} GROUP BY {key}
    ) LEFT JOIN {series} USING ({key}, ds)
)"""


def features(series: str, key: str = "department") -> str:
    """Return a subquery that computes lag, rolling and calendar features over the steady-demand window of a series."""
    return f"""(
    SELECT {key}, ds, y,
           lag(y, 1) OVER past AS lag_1, lag(y, 7) OVER past AS lag_7, lag(y, 14) OVER past AS lag_14,
           avg(y) OVER (past ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_mean_7,
           stddev_samp(y) OVER (past ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_std_7,
           avg(y) OVER (past ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_mean_14,
           (isodow(ds) - 1)::INT AS day_of_week, (isodow(ds) > 5)::INT AS is_weekend,
           month(ds)::INT AS month, day(ds)::INT AS day_of_month
    FROM {series}
    WHERE ds IN (SELECT ds FROM {steady_days_sql(series)} WHERE in_window)
    WINDOW past AS (PARTITION BY {key} ORDER BY ds)
    QUALIFY row_number() OVER past > 14
)"""
