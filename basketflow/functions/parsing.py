"""Numeric parsing for exported text. Each function takes and returns a SQL expression; invalid input parses to null."""

# A decimal number with optional sign, fraction, exponent and surrounding spaces. Spark's cast alone is more lenient:
# it also accepts "7f", "0x1p3" and surrounding tabs.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NON_FINITE_PATTERN = r"NaN|[+-]?Infinity"
# Spark casts the out-of-range double 2^63 to this value; no in-range double produces it.
_MAX_BIGINT = 2**63 - 1


def _matches(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A *+(?:{pattern}) *+\z'"


def is_blank(expr: str) -> str:
    """Check whether a string is null, empty or contains only spaces."""
    return f"coalesce(trim({expr}), '') = ''"


def parse_integer(expr: str, sql_type: str) -> str:
    """Parse a decimal string as a double and truncate it to ``int`` or ``bigint``, so "8.0" and "8.7" both give 8."""
    value = f"try_cast(try_cast({expr} AS double) AS {sql_type})"
    # Fast path: nearly all values are plain digits, which the first comparison accepts without evaluating the regex.
    well_formed = f"(string({value}) = {expr} OR {_matches(expr, _DECIMAL_PATTERN)})"
    return f"CASE WHEN {value} <> {_MAX_BIGINT} AND {well_formed} THEN {value} END"


def parse_double(expr: str) -> str:
    """Parse a decimal string, "NaN" or "Infinity" as a double."""
    return f"CASE WHEN {_matches(expr, f'{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}')} THEN try_cast({expr} AS double) END"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"CASE WHEN abs({expr}) < double('Infinity') THEN {expr} END"
