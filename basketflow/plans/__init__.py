"""Batch jobs. Each job reads stored tables, applies operators and publishes tables for downstream jobs."""
