"""Deduplicate and upsert rows by key, with an explicit sort order and support for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnList = Sequence[Column | str]


def _row_number_by_key(keys: ColumnList, order_by: ColumnList) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))


def deduplicate(df: DataFrame, keys: ColumnList, order_by: ColumnList) -> DataFrame:
    """Return the first row for each key, as sorted by ``order_by``.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles only one row per input partition.
    """
    return (
        df.withColumn("_position", _row_number_by_key(keys, order_by))
        .filter("_position = 1")
        .drop("_position")
    )


def flag_duplicates(
    df: DataFrame, keys: ColumnList, order_by: ColumnList, reason: str
) -> DataFrame:
    """Set ``reason`` on all but the first row of each key, considering only rows whose ``reason`` column is null.

    No rows are dropped, so all duplicates of a key are shuffled to one task. If the keys may be skewed, use
    :func:`flag_skewed_duplicates`.
    """
    is_duplicate = _row_number_by_key([*keys, F.isnull("reason")], order_by) > 1
    return df.withColumn("reason", F.coalesce("reason", F.when(is_duplicate, reason)))


def flag_skewed_duplicates(
    df: DataFrame, keys: ColumnList, order_by: ColumnList, reason: str
) -> DataFrame:
    """Flag duplicates like :func:`flag_duplicates`, using salting and a second shuffle to distribute hot keys.

    The first pass flags duplicates within each input partition. The second compares the unflagged rows across
    partitions, while the flagged rows keep their salt and stay distributed.
    """
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    first_pass_df = flag_duplicates(salted_df, [*keys, "_origin"], order_by, reason)
    flagged_row_salt = F.when(F.isnotnull("reason"), F.col("_origin"))
    return flag_duplicates(
        first_pass_df, [*keys, flagged_row_salt], order_by, reason
    ).drop("_origin")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows with the same non-null key and inserting the rest."""
    return (
        target_df.join(updates_df, list(keys), "left_anti")
        .unionByName(updates_df)
        .select(*updates_df.columns)
    )
