"""Data quality gate. Check results are persisted before enforcement, so a blocked run can be diagnosed."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from basketflow.errors import QualityGateError
from basketflow.operators import checks, cleaning
from basketflow.operators.checks import GateThresholds
from basketflow.plans.lakehouse import silver
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.runtime import run_concurrently
from basketflow.sources.tables import Table

log = logging.getLogger(__name__)

CHECK_HISTORY = Table(
    "dq_check_results", "The result of every quality check in every run."
)
QUARANTINE_SUMMARY = Table(
    "quarantine_summary", "Rejected rows of the latest run, by entity and reason."
)


@dataclass(frozen=True)
class CheckReport:
    """Recorded quality check results for one stage."""

    stage: str
    results: list[Row]

    @property
    def blocking(self) -> list[str]:
        """Names of the failed checks with error severity. Warnings never block."""
        return [
            result.check_name
            for result in self.results
            if result.severity == checks.ERROR and not result.passed
        ]

    def enforce(self) -> None:
        if self.blocking:
            raise QualityGateError(self.stage, self.blocking)


def record_check_results(
    lakehouse: Lakehouse, stage: str, results: DataFrame
) -> CheckReport:
    """Append check results to the history table and log them."""
    history_df = lakehouse.stamped(
        results.select(F.lit(stage).alias("stage"), "*"), "checked_at"
    )
    report = CheckReport(
        stage, lakehouse.gold.append(CHECK_HISTORY, history_df).collect()
    )
    for result in report.results:
        message = f"{result.status} {result.check_name}: observed {result.observed:.12g}, expected {result.expected}."
        if result.passed:
            log.info("%s", message)
        else:
            log.warning("%s %s", message, result.details)
    return report


def summarize_quarantine(lakehouse: Lakehouse, quarantine: DataFrame) -> DataFrame:
    """Overwrite the quarantine summary and return the stored table."""
    summary = lakehouse.stamped(cleaning.quarantine_summary(quarantine), "checked_at")
    return lakehouse.gold.replace(QUARANTINE_SUMMARY, summary)


def run_checks(
    lakehouse: Lakehouse, thresholds: GateThresholds = GateThresholds()
) -> CheckReport:
    """Check the stored silver tables and summarize the quarantine, without raising on failed checks."""
    read_silver = lakehouse.silver.read
    report, _ = run_concurrently(
        lakehouse.spark,
        [
            lambda: record_check_results(
                lakehouse,
                "silver",
                checks.run_silver_checks(
                    lakehouse.raw_tables(), read_silver, thresholds
                ),
            ),
            lambda: summarize_quarantine(
                lakehouse, read_silver(silver.QUARANTINE.name)
            ),
        ],
    )
    return report


def run(lakehouse: Lakehouse, thresholds: GateThresholds = GateThresholds()) -> None:
    """Validate silver before gold is built. If any error-severity checks fail, raise ``QualityGateError`` listing them."""
    run_checks(lakehouse, thresholds).enforce()
