"""Conversions between daily rows and per-department numpy matrices, with many departments per Arrow batch.

Each department has one row per day, so its matrix size is bounded by the date range regardless of sales volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_department_matrices(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate to one row per department, with epoch days and ``columns`` flattened into ``matrix`` in date order."""
    day_row = F.array(F.unix_date("ds"), *columns).cast("array<double>")
    return df.groupBy("department").agg(
        F.flatten(F.sort_array(F.collect_list(day_row))).alias("matrix")
    )


def read_matrices(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> list[dict[str, np.ndarray]]:
    """Unpack each department's ``matrix`` into a dict of arrays keyed by ``day`` and ``columns``."""
    names = ("day", *columns)
    matrices = (
        cell.values.to_numpy().reshape(-1, len(names)).T for cell in batch["matrix"]
    )
    return [dict(zip(names, matrix, strict=True)) for matrix in matrices]


def read_department_arrays(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Array, list[dict[str, np.ndarray]]]:
    """Return a partition's department names and each one's other columns as arrays, sorted by those columns."""
    if not (batches := list(batches)):
        return pa.array([], pa.string()), []
    table = pa.Table.from_batches(batches).combine_chunks()
    encoded_names = (
        table["department"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    columns = [name for name in table.column_names if name != "department"]
    encoded_table = table.select(columns).add_column(
        0, "department", encoded_names.indices
    )
    sorted_table = encoded_table.sort_by(
        [(name, "ascending") for name in encoded_table.column_names]
    )
    end_offsets = np.cumsum(np.bincount(encoded_names.indices))
    matrices = np.hsplit(
        np.array([sorted_table[name].to_numpy() for name in columns]), end_offsets[:-1]
    )
    return encoded_names.dictionary, [
        dict(zip(columns, matrix, strict=True)) for matrix in matrices
    ]


def to_daily_batch(
    batch: pa.RecordBatch, results: Sequence[Mapping[str, np.ndarray]]
) -> pa.RecordBatch:
    """Flatten per-department result arrays into one row per department and day, converting ``day`` to ``ds``."""
    dept_idx = np.repeat(
        np.arange(len(results)), [len(result["day"]) for result in results]
    )
    columns = {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
    ds = pa.array(columns.pop("day").astype(np.int32), pa.date32())
    return pa.record_batch(
        {"department": batch["department"].take(dept_idx), "ds": ds, **columns}
    )
