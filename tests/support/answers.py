"""Helpers for collecting Spark results and comparing them with DuckDB results over the same Parquet tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_row_counts(df: DataFrame) -> Counter[tuple]:
    """Collect the rows as a multiset for comparison with ``Counter([...])``."""
    return Counter(map(tuple, df.collect()))


def to_sorted_pandas(result: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.to_pandas().sort_values(list(sort_cols), ignore_index=True)


def duckdb_answer(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    # Sort by floating-point columns last so rounding errors cannot reorder rows that differ in other columns.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        _sort_table(t if isinstance(t, pa.Table) else t.toArrow())
        for t in (actual, expected)
    )
    columns, expected_columns = (
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} instead of {expected_columns}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            matches = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(),
                        expected[name].to_pylist(),
                        strict=True,
                    )
                ]
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert (
            matches.all()
        ), f"{name}: {actual.take(mismatches).to_pylist()} instead of {expected.take(mismatches).to_pylist()}"
