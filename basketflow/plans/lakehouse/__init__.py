"""Lakehouse pipeline: landed CSV files flow through bronze, silver, a quality gate, gold and forecasting."""
