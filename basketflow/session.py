"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The silver layer writes accepted and rejected rows in one pass. Concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.ui.enabled": "false",
}


def get_spark_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``DEFAULT_SPARK_CONF``. Set master and resources via ``spark-submit`` or ``overrides``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )
