"""Id range filters that enable data skipping when a sorted table is scanned for the ids in a batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IDS_PER_BUCKET = 10_000
_NUM_BUCKETS = 65_536
_MAX_RANGES = 32


def build_id_range_filter(df: DataFrame, column: str = "order_id") -> Column:
    """Build a filter of a few ``BETWEEN`` ranges that cover every non-null id in ``df`` and skip the widest gaps."""
    bucket = F.pmod(F.floor(F.col(column) / _IDS_PER_BUCKET), _NUM_BUCKETS)
    bucket_bounds = (
        df.filter(F.isnotnull(column))
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    if not bucket_bounds:
        return F.lit(False)
    (min_id, max_id), *remaining_ranges = sorted(
        (start, end) for _, start, end in bucket_bounds
    )
    gaps = []
    for start, end in remaining_ranges:
        if start > max_id + 1:
            gaps.append((max_id, start))
        max_id = max(max_id, end)
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted([min_id, max_id, *(bound for gap in widest_gaps for bound in gap)])
    id_ranges = zip(bounds[::2], bounds[1::2], strict=True)
    return F.expr(
        " OR ".join(f"{column} BETWEEN {start} AND {end}" for start, end in id_ranges)
    )
