"""Data sources and sinks: landing CSV files, Parquet inputs and published tables."""
