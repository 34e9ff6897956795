"""Aggregation helpers shared by several reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.windows import unbounded_frame, cumulative_frame
from basketflow.runtime import union_all

GROUPING_ID_COLUMN = "rolled_up"
_MASK_BITS_LOG2 = 6


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row. The inputs are computed in parallel and no join is needed."""
    return combine_by_key([], *single_row_dfs)


def combine_by_key(keys: Sequence[str], *summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that each have one row per key. Key matching is null-safe."""
    unioned_df = union_all(summary_dfs)
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned_df.columns if name not in keys)
    )


def aggregate_with_median(
    histogram: DataFrame,
    key: str,
    value_column: str,
    weight_column: str,
    median_column: str,
    *aggregates: Column,
) -> DataFrame:
    """Group a histogram by ``key`` and compute ``aggregates`` and the exact median of ``value_column``.

    The histogram has one row per key and value, with the frequency in ``weight_column``. Only those rows are
    sorted, so the cost does not depend on the underlying group size. The median ignores nulls and, for an even
    count, is the mean of the two middle values.
    """
    value_window = Window.partitionBy(key).orderBy(value_column)
    frequency = F.sum(F.when(F.isnotnull(value_column), F.col(weight_column)))
    # Negative while the cumulative frequency is below half of the total, and zero at exactly half.
    midpoint_offset = 2 * frequency.over(
        cumulative_frame(value_window)
    ) - frequency.over(unbounded_frame(value_window))
    lower_median = F.min(F.when(F.col("_past_half") >= 0, F.col(value_column)))
    upper_median = F.min(F.when(F.col("_past_half") > 0, F.col(value_column)))
    offset_df = histogram.withColumn("_past_half", midpoint_offset)
    return offset_df.groupBy(key).agg(
        *aggregates, ((lower_median + upper_median) / 2).alias(median_column)
    )


def rollup_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, count_column: str
) -> DataFrame:
    """Compute the exact distinct count of non-null ids per rollup level, with the grouping id in ``GROUPING_ID_COLUMN``.

    A plain rollup shuffles every row once per level. Instead, each block of 64 consecutive ids shares one bitmask.
    The masks are built once at the finest grain, and only the masks are merged into the coarser levels.
    """
    block = F.shiftright(id_column, _MASK_BITS_LOG2).alias("_block")
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(id_column, 2**_MASK_BITS_LOG2).cast("int"),
    )
    masks_df = df.groupBy(*keys, block).agg(F.bit_or(bit).alias("_mask"))
    grouping_sets = [["_block", *keys[:depth]] for depth in range(len(keys) + 1)]
    block_counts = masks_df.groupingSets(grouping_sets, "_block", *keys).agg(
        F.grouping_id().alias(GROUPING_ID_COLUMN),
        F.bit_count(F.bit_or("_mask")).alias("_ids"),
    )
    return block_counts.groupBy(GROUPING_ID_COLUMN, *keys).agg(
        F.zeroifnull(F.sum("_ids")).alias(count_column)
    )
