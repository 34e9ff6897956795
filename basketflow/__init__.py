"""Retail demand analytics on Spark: from raw order exports to KPIs, forecasts and anomaly alerts."""

__version__ = "0.1.0"
