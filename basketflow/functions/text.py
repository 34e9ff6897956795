"""String expressions for template rendering, report formatting and key sanitisation."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Section headings of a business report, in order.
REPORT_SECTIONS = ("HEADLINE", "FINDINGS", "DATA EVIDENCE", "RECOMMENDATION")


def _format_decimal(column: str, pattern: str) -> Column:
    # Java pads doubles with zeros after 17 digits, so first convert large values to an exact decimal, in two parts.
    exact = f"CAST(floor({column} / {2**62}) AS decimal(19)) * {2**62} + bigint({column} % {2**62})"
    is_large = f"{column} BETWEEN pow(2, 53) AND pow(2, 124)"
    return F.expr(
        f"if({is_large}, format_number({exact}, '{pattern}'), format_number({column}, '{pattern}'))"
    )


def render_template(template: str) -> Column:
    """Substitute row values for ``{column}`` placeholders. The result is null if any referenced column is null.

    ``{column:0.0}`` formats a number with the given decimal places, rounding half to even.
    """
    parts = []
    for literal_text, column, format_spec, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if format_spec:
            parts.append(_format_decimal(column, format_spec))
        elif column:
            parts.append(F.col(column).cast("string"))
    return F.concat(*parts)


def lookup_text(mapping: Mapping[str, str], key: Column | str) -> Column:
    """Look up each row's key in ``mapping``, returning null for unknown keys."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def format_business_report(
    headline: str, findings: str, evidence: str, recommendation: str
) -> Column:
    """Build a report with four titled sections, each given as a template for :func:`render_template`."""
    sections = zip(
        REPORT_SECTIONS, (headline, findings, evidence, recommendation), strict=True
    )
    return render_template(
        "\n\n".join(f"{heading}\n{body}" for heading, body in sections)
    )


def sanitize_key(column: str) -> Column:
    """Normalise a name to lower-case ASCII letters, digits and inner underscores. Distinct names may collide."""
    return F.lower(F.btrim(F.regexp_replace(column, "[^A-Za-z0-9_]+", "_"), F.lit("_")))
