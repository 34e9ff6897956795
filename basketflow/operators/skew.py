"""Utilities for windows, sorts and joins on skewed data, where one key may hold a large share of all rows.

Spark applies partial aggregation and splits skewed joins automatically, but a window always sends all rows of a key
to one task. Operators that run windows over large tables therefore profile their key first and split it if it is hot.

Spark also sizes shuffle partitions by compressed bytes, which for order lines are a small fraction of the memory a
task needs to sort or group them. The same profile is therefore used to set the partition count from the row count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.windows import cumulative_frame
from basketflow.runtime import materialize

SLICE = "_slice"
MIN_HOT_KEY_ROWS = 10_000
ROWS_PER_TASK = 500_000
# At about 100 bytes per row in memory, this roughly matches Spark's default broadcast join threshold.
SMALL_LOOKUP_ROWS = 100_000
_PIECES_PER_TASK = 4
_PIECE = "_piece"
_PROBE_FRACTION = 0.01
_PROBE_SEED = 7


@dataclass(frozen=True)
class KeyProfile:
    """Estimated statistics for one key of a table. They affect only the query plan, never the result.

    ``is_hot`` is true if a non-null value has more rows than an average shuffle partition. ``frequent`` holds the row
    count of each value that would fill a substantial part of a task, so it has at most a few entries per task.
    """

    rows: int = 0
    is_hot: bool = False
    frequent: Mapping[Any, int] = field(default_factory=dict)

    @property
    def is_large(self) -> bool:
        return self.rows > ROWS_PER_TASK

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``rows`` by ``keys``, choosing the partition count from the size of the profiled table."""
        if not self.is_large:
            return rows.repartition(*keys)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(
            max(parallelism, math.ceil(self.rows / ROWS_PER_TASK)), *keys
        )

    def deal_unless_hot(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition a large table with :meth:`deal` before a join or aggregation, unless the key is hot.

        Hot keys are left to Spark's skew join handling and partial aggregation.
        """
        return self.deal(rows, *keys) if self.is_large and not self.is_hot else rows

    def pieces(self, key: str) -> Column:
        """Return the number of salt buckets for each key value. Powers of two keep the expression short."""
        values_by_buckets = defaultdict(list)
        for value, row_count in self.frequent.items():
            values_by_buckets[
                2 ** math.ceil(math.log2(row_count * _PIECES_PER_TASK / ROWS_PER_TASK))
            ].append(value)
        return F.coalesce(
            *(
                F.when(F.col(key).isin(values_by_buckets[count]), count)
                for count in sorted(values_by_buckets)
            ),
            F.lit(1),
        )


def profile_keys(rows: DataFrame, *keys: Column | str) -> list[KeyProfile]:
    """Profile each of ``keys`` in a single sampled pass over ``rows``. All keys must have the same type."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = rows.sample(_PROBE_FRACTION, _PROBE_SEED).select(
        F.posexplode(F.array(*keys)).alias("key", "value")
    )
    counts_df = sample_df.groupBy("key", "value").agg(
        (F.count("*") * round(1 / _PROBE_FRACTION)).alias("rows")
    )
    non_null_count = F.when(F.isnotnull("value"), F.col("rows")).otherwise(0)
    is_hot = (F.max(non_null_count) >= MIN_HOT_KEY_ROWS) & (
        F.max(non_null_count) > F.sum(non_null_count) / num_partitions
    )
    frequent_values = F.collect_list(
        F.when(
            non_null_count * _PIECES_PER_TASK > ROWS_PER_TASK, F.struct("value", "rows")
        )
    )
    key_stats = (
        counts_df.groupBy("key").agg(F.sum("rows"), is_hot, frequent_values).collect()
    )
    profiles = {
        index: KeyProfile(row_count, hot, dict(value_counts))
        for index, row_count, hot, value_counts in key_stats
    }
    return [profiles.get(index, KeyProfile()) for index in range(len(keys))]


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    profile: KeyProfile,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join the profiled ``rows`` to ``lookup_df``, which has few rows per ``key``.

    If both sides are large, frequent keys are salted with a hash of ``salt_by`` and their lookup rows are replicated
    for each salt bucket, so task size stays bounded even for a hot key such as a best-selling product.
    """
    if not profile.is_large or (lookup_count := lookup_df.count()) <= SMALL_LOOKUP_ROWS:
        return rows.join(lookup_df, key, how)
    profile = replace(profile, rows=max(profile.rows, lookup_count))
    num_buckets = profile.pieces(key)
    salted_df = rows.withColumn(_PIECE, F.pmod(F.hash(salt_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        _PIECE, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        profile.deal(salted_df, key, _PIECE)
        .join(replicated_df.hint("merge"), [key, _PIECE], how)
        .drop(_PIECE)
    )


def detect_hot_keys(rows: DataFrame, *keys: Column | str) -> list[bool]:
    """Return whether each key has a non-null value with more rows than an average shuffle partition.

    All ``keys`` must have the same type.
    """
    return [profile.is_hot for profile in profile_keys(rows, *keys)]


def has_hot_key(rows: DataFrame, key: Column | str) -> bool:
    return detect_hot_keys(rows, key)[0]


def split_into_range_slices(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition ``rows`` into slices of roughly equal size, with the partition id in the ``SLICE`` column.

    The result is materialized, because Spark resamples the range boundaries each time a plan runs.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(SLICE, F.spark_partition_id())
    )


def with_row_index(rows: DataFrame, order: str, index_column: str) -> DataFrame:
    """Add a zero-based row index sorted by the unique column ``order``, without moving all rows to one partition."""
    sliced_df = split_into_range_slices(rows, order)
    slice_offset = F.sum("count").over(cumulative_frame(Window.orderBy(SLICE))) - F.col(
        "count"
    )
    # One row per shuffle partition, regardless of the input size.
    offsets_df = (
        sliced_df.groupBy(SLICE).count().select(SLICE, slice_offset.alias("_start"))
    )
    local_index = F.row_number().over(Window.partitionBy(SLICE).orderBy(order)) - 1
    return sliced_df.join(F.broadcast(offsets_df), SLICE).select(
        *rows.columns, (F.col("_start") + local_index).alias(index_column)
    )
