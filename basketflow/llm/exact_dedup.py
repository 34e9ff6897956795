"""Exact deduplication against a persistent digest index, using only DataFrame and SQL functions.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to its distinct digests and
anti-joined against the index with a sort-merge join that shuffles only the batch. The new digests are then appended.
Document text is never shuffled.

Texts are duplicates if they are identical after ASCII lower-casing, regardless of length. Null text is treated as an
empty string. Rows with a null ``doc_id`` are dropped, and rows that share one count once (see ``deduplicate_by_id``).
Other columns are ignored, and an empty batch is a no-op.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.sql import literal
from basketflow.llm.joins import join_skewed_groups, deduplicate_by_id
from basketflow.llm.text import ascii_lower, sanitize_text
from basketflow.runtime import materialize, create_scratch_dir, staged
from basketflow.sources.files import Location

_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class DigestIndex:
    """A persistent index mapping the ``digest`` of every text seen so far to the ``keep_id`` of its retained document.

    Concurrent writers are not supported. Appends are idempotent, so an interrupted one can be retried.
    """

    spark: SparkSession
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, buckets: int | None = None
    ) -> DigestIndex:
        """Open or create the index at ``path`` and register it in the session catalog.

        ``buckets`` applies only to a new index and defaults to the session's number of shuffle partitions.
        """
        index_dir = Location(spark, path)
        if not (index_dir / _LAYOUT_FILE).exists():
            layout = {
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions"))
            }
            (index_dir / "digests").make_folder()
            (index_dir / _LAYOUT_FILE).write_bytes(json.dumps(layout).encode())
        buckets = json.loads((index_dir / _LAYOUT_FILE).read_bytes())["buckets"]
        data_path = (index_dir / "digests").absolute_path()
        table = f"digest_index_{hashlib.sha256(data_path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION {literal(data_path)}"
        )
        return cls(spark, table, buckets)

    def close(self) -> None:
        """Drop the index table from the catalog without deleting its data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def unseen(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.join(self.entries(), "digest", "left_anti")

    def add(self, digests_df: DataFrame) -> None:
        """Append each new digest in ``doc_id, digest`` rows with its largest id, writing at most one file per bucket."""
        # Stage the aggregate, or Spark would push the join below it and send all duplicates of a text to one task.
        with staged(
            digests_df.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        ) as distinct_df:
            self.unseen(distinct_df).repartition(
                self.buckets, "digest"
            ).write.insertInto(self.table)


def compute_text_digests(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the SHA-256 ``digest`` of the normalised text."""
    digest = F.unhex(F.sha2(ascii_lower(sanitize_text()), 256))
    return deduplicate_by_id(docs_df.select("doc_id", "text")).select(
        "doc_id", digest.alias("digest")
    )


def _descending_id_ranges(digests_df: DataFrame, num_ranges: int) -> Sequence[Column]:
    min_id, max_id = digests_df.agg(F.min("doc_id"), F.max("doc_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_ranges
            for i in range(num_ranges + 1)
        }
    )
    return [
        F.col("doc_id").between(start, end - 1) for start, end in pairwise(boundaries)
    ][::-1]


def deduplicate(docs_df: DataFrame, index: DigestIndex, commits: int = 2) -> DataFrame:
    """Add a batch to the index and map each of its documents to the document retained for that text.

    Text already in the index keeps its existing document; otherwise the largest ``doc_id`` is retained. Reprocessing
    a batch gives the same result. The batch is appended in ``commits`` steps, in descending id order, so that a failed
    backfill keeps its progress. The number of commits does not affect the result.

    Returns ``doc_id, keep_id, group_size`` (number of equal texts in this batch), ``kept`` and ``text_sha256``.
    """
    digests_df = materialize(compute_text_digests(docs_df))
    for id_range in _descending_id_ranges(digests_df, commits):
        index.add(digests_df.filter(id_range))
    group_sizes_df = digests_df.groupBy("digest").agg(F.count("*").alias("group_size"))
    return join_skewed_groups(
        digests_df,
        materialize(group_sizes_df.join(index.entries(), "digest")),
        "digest",
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_standalone(docs_df: DataFrame) -> DataFrame:
    """Run :func:`deduplicate` on a standalone corpus, using a temporary index in a scratch directory."""
    with closing(
        DigestIndex.open(
            docs_df.sparkSession, create_scratch_dir(docs_df.sparkSession, "digests")
        )
    ) as index:
        return deduplicate(docs_df, index)
