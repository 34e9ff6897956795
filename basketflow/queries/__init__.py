"""Predefined queries. Each takes a SparkSession and a directory of ``NAME.parquet`` tables.

Queries that run a job use a scratch store under ``spark.checkpoint.dir`` and read their results from the job's output
tables; the input is never modified. To persist those tables, run the job from ``basketflow.plans`` instead.

Each ``*_sql`` module contains the DuckDB reference SQL for the matching query module, which the tests compare against.
"""
