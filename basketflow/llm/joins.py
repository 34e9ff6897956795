"""Joins and running totals that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketflow.functions.sql import identifier
from basketflow.functions.windows import cumulative_frame
from basketflow.runtime import materialize

# Assumes rows of a few numeric columns, which keeps a broadcast to about 100 MB at most.
MAX_BROADCAST_ROWS = 1_000_000
MAX_HOT_GROUPS = 10_000
SLICES_PER_GROUP = 512
# Number of low-order id bits that give the id's position in a 64-bit mask.
_PLACE_BITS = 6


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint for at most ``limit`` rows. Runs a count, so ``rows`` should be narrow and materialized."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def _bitmap_block_and_mask(doc_id: Column) -> tuple[Column, Column]:
    long_id = doc_id.cast("long")
    bit_position = long_id.bitwiseAND(2**_PLACE_BITS - 1).cast("int")
    return F.shiftright(long_id, _PLACE_BITS), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_position
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose integer ``doc_id`` is in ``ids``, with the schema unchanged.

    The ids are packed into one bitmask per block of 64. If they are dense, up to 64 times as many fit in a broadcast,
    which avoids shuffling the texts. Null ids never match.
    """
    block, bit = _bitmap_block_and_mask(F.col("doc_id"))
    masks = materialize(
        ids.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("mask"))
    )
    block, bit = _bitmap_block_and_mask(docs["doc_id"])
    join_condition = (block == masks["block"]) & (bit.bitwiseAND(masks["mask"]) != 0)
    return docs.join(
        broadcast_if_small(masks, MAX_BROADCAST_ROWS), join_condition, "left_semi"
    )


def join_by_id(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join wide ``docs`` to a narrow, materialized ``lookup``. If that is large, only matching docs are shuffled."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return docs.join(F.broadcast(lookup), "doc_id")
    return filter_by_ids(docs, lookup).join(lookup, "doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the greatest row per id, comparing column by column.

    The ids are checked for duplicates first, so the texts are shuffled only when necessary.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    sort_key = F.struct(
        *(
            identifier(name)
            for name, dtype in docs.dtypes
            if "map<" not in dtype and dtype != "variant"
        )
    )
    return (
        valid_docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def join_skewed_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to ``groups``, which must be materialized with one row per key and its ``group_size``.

    Hot keys, those above a fixed share of all rows, use a broadcast join so their rows are never shuffled into a single
    task. There can be at most ``MAX_HOT_GROUPS`` of them. Rows without a matching group are dropped.
    """
    total_rows = groups.agg(F.sum("group_size")).first()[0] or 0
    is_hot = F.col("group_size") > total_rows / MAX_HOT_GROUPS
    hot_groups = F.broadcast(groups.filter(is_hot))
    return rows.join(hot_groups, key).unionByName(
        rows.join(hot_groups, key, "left_anti").join(groups.filter(~is_hot), key)
    )


def find_frequency_threshold(frequencies: DataFrame, count: str, limit: int) -> int:
    """Return the smallest power of two (at least 2) that at most ``limit`` rows reach. ``count`` must be positive."""
    rows_by_bit_length = dict(
        frequencies.groupBy(F.length(F.bin(count))).count().collect()
    )
    threshold = 2
    while (
        sum(
            n_rows
            for length, n_rows in rows_by_bit_length.items()
            if length >= threshold.bit_length()
        )
        > limit
    ):
        threshold *= 2
    return threshold


def with_preceding_sum(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    amount: Column,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add an exclusive running total of ``amount`` per group, in a deterministic pseudorandom order.

    ``rows`` must be materialized. The first column of ``order`` is hashed, and any others break ties. The hash also
    splits each group into slices that are summed independently, so only the slice totals end up in a single task.
    """
    order_hash = F.xxhash64(order[0], F.lit(seed))
    sliced = rows.withColumns(
        {"_slice": F.pmod(order_hash, SLICES_PER_GROUP), "_amount": amount}
    )

    def exclusive_sum(window: WindowSpec) -> Column:
        return F.sum("_amount").over(cumulative_frame(window)) - F.col("_amount")

    slice_totals = sliced.groupBy(group_col, "_slice").agg(
        F.sum("_amount").alias("_amount")
    )
    offsets = slice_totals.select(
        group_col,
        "_slice",
        exclusive_sum(Window.partitionBy(group_col).orderBy("_slice")).alias("_start"),
    )
    sum_in_slice = exclusive_sum(
        Window.partitionBy(group_col, "_slice").orderBy(order_hash, *order)
    )
    return sliced.join(offsets, [group_col, "_slice"]).select(
        *rows.columns, (F.col("_start") + sum_in_slice).alias(output_col)
    )
