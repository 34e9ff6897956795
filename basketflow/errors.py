"""Exceptions for actionable job failures. Each has a single-line message."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


class BasketflowError(Exception):
    """Base class for job failures caused by input data or configuration."""


class MissingSourcesError(BasketflowError):
    """Raised when CSV sources are missing from the landing zone."""

    def __init__(self, location: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(
            f"Missing sources in {location}: {', '.join(self.missing)}. Land them and run again."
        )


class MissingTableError(BasketflowError):
    """Raised when an input table does not exist."""

    def __init__(self, name: str, available: Iterable[str]):
        self.available = sorted(available)
        super().__init__(
            f"There is no table {name}. Available tables: {', '.join(self.available) or 'none'}."
        )


class EmptyTableError(BasketflowError):
    """Raised when an input table has no rows."""

    def __init__(self, name: str):
        super().__init__(f"The table {name} is empty. Run the job that fills it first.")


class ConstraintViolationError(BasketflowError):
    """Raised when a write violates table constraints. The table is left unchanged."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{name} ({row_count} rows)" for name, row_count in self.violations.items()
        )
        super().__init__(f"Refused the write to {table}: it breaks {details}.")


class QualityGateError(BasketflowError):
    """Raised when error-level data quality checks fail, after their results have been recorded."""

    def __init__(self, stage: str, failed: Iterable[str]):
        self.failed = list(failed)
        super().__init__(
            f"The {stage} quality gate is closed by: {', '.join(self.failed)}."
        )


class InsufficientHistoryError(BasketflowError):
    """Raised when the training set or the holdout set would be empty."""

    def __init__(self, usable_days: int, holdout_days: int):
        super().__init__(
            f"The history is too short to train: {usable_days} usable days, of which the hold-out needs {holdout_days}."
        )


class InvalidQueryError(BasketflowError):
    """Raised when SQL text is not a single, valid, read-only query."""


def summarize_error(error: Exception) -> str:
    """Return the first line of a Spark error message, without the query plan or stack trace."""
    return str(error).strip().partition("\n")[0]
