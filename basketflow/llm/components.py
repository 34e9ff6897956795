"""Connected components of a graph of document ids, by repeated hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for the two-column edge list ``pairs_df``.

    ``component_id`` is the smallest id in the component; that root node is omitted from the result. In each iteration,
    a node takes its smallest neighbour as its parent, reconnects its other smaller neighbours to that parent, and
    jumps to its grandparent. This repeats until every component is a star. Each iteration is materialised, so the hub
    of a large star is only ever a join key between two materialised tables, where AQE can split the skewed partition.
    """
    id_cols = pairs_df.columns
    edges = pairs_df.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("lower")
    ).filter("node != lower")
    while True:
        edges = materialize(edges.distinct())
        parents = materialize(
            edges.groupBy("node").agg(
                F.min("lower").alias("parent"), F.count("*").alias("edges")
            )
        )
        grandparents = parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        ancestors = parents.join(grandparents, "parent", "left")
        if ancestors.filter("edges > 1 OR grandparent IS NOT NULL").isEmpty():
            return parents.select(
                F.col("node").alias("doc_id"), F.col("parent").alias("component_id")
            )
        rewired_edges = (
            edges.join(parents, "node")
            .filter("lower != parent")
            .select("lower", "parent")
        )
        edges = ancestors.select(
            "node", F.coalesce("grandparent", "parent").alias("lower")
        ).union(rewired_edges)
