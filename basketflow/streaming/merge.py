"""Streaming merge of orders and order lines into silver.

The target table is the only state: each row keeps its raw values and lineage, so it can be compared with any version
that arrives later. A batch is deduplicated only against stored rows with matching keys, which are read by order id
range. New rows are appended as new files, and a partition is rewritten only if one of its stored rows must be removed.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.operators import cleaning
from basketflow.operators.duplicates import deduplicate
from basketflow.operators.entities import ORDER_LINES, ORDERS, Entity
from basketflow.operators.id_spans import build_id_range_filter
from basketflow.plans.lakehouse import silver
from basketflow.plans.lakehouse.layout import MANUAL_RUN_ID
from basketflow.runtime import run_concurrently, materialize, staged, union_all
from basketflow.sources.tables import Table, TableStore
from basketflow.streaming import feeds

LIVE_ORDERS = Table(
    "live_orders",
    "The latest valid version of each order.",
    silver.ORDER_CONSTRAINTS,
    ORDERS.keys,
)
ORDER_QUARANTINE = Table(
    "live_orders_quarantine", "Rows of the order feed that break a rule."
)
LIVE_LINES = Table(
    "live_order_lines",
    "The first valid line per order and product.",
    silver.ORDER_LINES.constraints,
    ORDER_LINES.keys,
)
LINE_QUARANTINE = Table(
    "live_order_lines_quarantine", "Faulty and duplicate rows of the line feed."
)
ORPHAN_QUARANTINE = Table(
    "live_order_lines_orphans",
    "Lines that wait for their order or product, with the reason.",
)

# Origin of a candidate row. The lowest value breaks ties, so an exact duplicate never replaces a stored row.
_LIVE, _WAITING, _ARRIVED = range(3)
_LINEAGE_COLUMNS = ("source_file", "ingested_at", "raw")
_MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class OrderRangePartitioner:
    """Assigns each range of ``ids_per_range`` consecutive order ids to a partition, modulo ``partitions``.

    These settings must not change once a table has been created with them.
    """

    ids_per_range: int = 1_000_000
    partitions: int = 4096

    @property
    def partition(self) -> Column:
        return F.pmod(F.floor(F.col("order_id") / self.ids_per_range), self.partitions)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct partitions of the rows with a non-null ``order_id``, at most ``partitions`` values."""
        return df.agg(F.collect_set(self.partition)).first()[0]


def _quarantine_rejected_rows(
    store: TableStore,
    table: Table,
    entity: Entity,
    validated_df: DataFrame,
    run_id: str,
    batch: str,
) -> None:
    store.append(
        table,
        cleaning.build_quarantine_rows(
            {entity.name: cleaning.select_rejections(validated_df)}, run_id
        ),
        batch,
    )


def _with_origin(origin: int, df: DataFrame) -> DataFrame:
    return df.withColumn("origin", F.lit(origin))


def _apply_changes(
    store: TableStore,
    table: Table,
    inserts_df: DataFrame,
    delete_keys_df: DataFrame,
    partitioner: OrderRangePartitioner,
) -> None:
    """Insert ``inserts_df`` and delete the stored rows whose key is in ``delete_keys_df``."""
    affected_partitions = partitioner.touched_by(delete_keys_df)
    stored_df = feeds.read_table_or_empty(store, table, inserts_df, affected_partitions)
    if affected_partitions and delete_keys_df.count() <= _MAX_BROADCAST_KEYS:
        retained_df = stored_df.join(
            F.broadcast(delete_keys_df), delete_keys_df.columns, "left_anti"
        )
        store.replace_partitions(
            table,
            inserts_df,
            partitioner.partition,
            affected_partitions,
            None,
            retained_df,
        )
    else:
        retained_df = stored_df.join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        store.replace_partitions(
            table,
            inserts_df.unionByName(retained_df),
            partitioner.partition,
            affected_partitions,
        )


def merge_orders_batch(
    store: TableStore,
    raw_df: DataFrame,
    batch: str,
    run_id: str = MANUAL_RUN_ID,
    partitioner: OrderRangePartitioner = OrderRangePartitioner(),
) -> None:
    """Upsert the latest valid version of each order, and quarantine the rows that fail validation."""

    def upsert_orders(valid_df: DataFrame) -> None:
        stored_df = feeds.read_table_or_empty(
            store, LIVE_ORDERS, valid_df, partitioner.touched_by(valid_df)
        )
        matched_df = stored_df.filter(build_id_range_filter(valid_df)).join(
            valid_df, "order_id", "left_semi"
        )
        latest_first = [
            F.desc("ingested_at"),
            F.desc("source_file"),
            F.desc("raw"),
            "origin",
        ]
        latest_df = deduplicate(
            _with_origin(_LIVE, matched_df).unionByName(
                _with_origin(_ARRIVED, valid_df)
            ),
            ORDERS.keys,
            latest_first,
        )
        with staged(
            latest_df.filter(F.col("origin") == _ARRIVED).drop("origin")
        ) as inserts_df:
            superseded_keys_df = matched_df.select("order_id").join(
                inserts_df, "order_id", "left_semi"
            )
            _apply_changes(
                store, LIVE_ORDERS, inserts_df, superseded_keys_df, partitioner
            )

    # Stage the rows, otherwise Spark re-parses each value for every rule in the filters below.
    with staged(ORDERS.typed(raw_df)) as typed_df:
        writes = [
            lambda: upsert_orders(
                cleaning.select_valid_rows(
                    typed_df, [*ORDERS.columns, *ORDERS.precedence]
                )
            ),
            lambda: _quarantine_rejected_rows(
                store, ORDER_QUARANTINE, ORDERS, typed_df, run_id, batch
            ),
        ]
        run_concurrently(store.spark, writes)


def merge_orders(
    raw_orders_df: DataFrame,
    store: TableStore,
    run_id: str = MANUAL_RUN_ID,
    partitioner: OrderRangePartitioner = OrderRangePartitioner(),
    interval: str | None = None,
) -> StreamingQuery:
    """Apply :func:`merge_orders_batch` to a stream of raw orders."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        merge_orders_batch(store, batch_df, batch, run_id, partitioner)

    return feeds.start(raw_orders_df, store, LIVE_ORDERS.name, process_batch, interval)


def validate_lines_batch(
    store: TableStore,
    raw_df: DataFrame,
    partitioner: OrderRangePartitioner = OrderRangePartitioner(),
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Apply the batch validation rules to new lines, orphans in their partitions and stored lines with matching keys.

    Matching keys are found using only the key columns and materialized with ``materialize_fn``. There are usually few
    of them, which avoids shuffling full stored rows that have no match.
    """
    keys = list(ORDER_LINES.keys)
    lineage_columns = [column for column in ORDER_LINES.precedence if column != "raw"]
    pending_keys_df = raw_df.select(
        *(ORDER_LINES.parsed(key).alias(key) for key in keys)
    )
    affected_partitions = partitioner.touched_by(pending_keys_df)
    candidate_dfs = [
        _with_origin(
            _ARRIVED, raw_df.withColumn("waited_for", F.lit(None).cast("string"))
        )
    ]
    if store.exists(ORPHAN_QUARANTINE.name):
        orphans_df = store.read(ORPHAN_QUARANTINE.name, affected_partitions)
        pending_keys_df = pending_keys_df.union(orphans_df.select(keys))
        candidate_dfs.append(
            _with_origin(
                _WAITING,
                orphans_df.select(
                    "raw.*", *lineage_columns, F.col("reason").alias("waited_for")
                ),
            )
        )
    id_range_filter = build_id_range_filter(pending_keys_df)
    if store.exists(LIVE_LINES.name):
        stored_df = store.read(LIVE_LINES.name, affected_partitions).filter(
            id_range_filter
        )
        matched_keys_df = materialize_fn(
            stored_df.select(keys).join(pending_keys_df.dropna(), keys, "left_semi")
        )
        matched_df = stored_df.join(matched_keys_df, keys, "left_semi")
        candidate_dfs.append(
            _with_origin(_LIVE, matched_df.select("raw.*", *lineage_columns))
        )
    orders_df = store.read(silver.ORDERS.name).filter(id_range_filter)
    products_df = store.read(silver.PRODUCTS.name)
    return cleaning.join_parent_tables(
        cleaning.prevalidate_order_lines(union_all(candidate_dfs), "origin"),
        orders_df,
        products_df,
    )


def merge_lines_batch(
    store: TableStore,
    raw_df: DataFrame,
    batch: str,
    run_id: str = MANUAL_RUN_ID,
    partitioner: OrderRangePartitioner = OrderRangePartitioner(),
) -> None:
    """Merge new lines into the table, checking their foreign keys against the store's silver orders and products.

    A stored line superseded by a late-arriving earlier version is moved to quarantine. An orphan whose parent rows
    have since arrived is moved into the table.
    """
    keys = list(ORDER_LINES.keys)
    origin = F.col("origin")
    is_orphan = F.coalesce(F.col("reason").isin(*cleaning.ORPHAN_RULES), F.lit(False))
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        validated_df = stage(validate_lines_batch(store, raw_df, partitioner, stage))
        non_orphans_df = validated_df.filter(~is_orphan)
        new_lines_df = cleaning.select_valid_rows(
            validated_df.filter(origin != _LIVE),
            [*cleaning.LINE_COLUMNS, *_LINEAGE_COLUMNS],
        )
        changed_df = validated_df.filter(
            (origin != _LIVE)
            & F.expr("waited_for IS NULL OR waited_for IS DISTINCT FROM reason")
        )
        orphans_df = changed_df.filter(is_orphan).select(
            *keys, "reason", *ORDER_LINES.precedence
        )
        # Order matters: a row is written to its new table before it is deleted from the old one, so a crash loses none.
        # A replay skips only the append. The other two writes are idempotent, and the parent tables may have changed.
        _quarantine_rejected_rows(
            store, LINE_QUARANTINE, ORDER_LINES, non_orphans_df, run_id, batch
        )
        _apply_changes(
            store,
            LIVE_LINES,
            new_lines_df,
            cleaning.filter_rejected_rows(non_orphans_df)
            .filter(origin == _LIVE)
            .select(keys),
            partitioner,
        )
        _apply_changes(
            store,
            ORPHAN_QUARANTINE,
            orphans_df,
            changed_df.filter(origin == _WAITING).select(keys),
            partitioner,
        )


def merge_lines(
    raw_lines_df: DataFrame,
    store: TableStore,
    run_id: str = MANUAL_RUN_ID,
    partitioner: OrderRangePartitioner = OrderRangePartitioner(),
    interval: str | None = None,
) -> StreamingQuery:
    """Apply :func:`merge_lines_batch` to a stream of raw lines that includes ``source_split``."""

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        merge_lines_batch(store, batch_df, batch, run_id, partitioner)

    return feeds.start(raw_lines_df, store, LIVE_LINES.name, process_batch, interval)


def get_rejected_lines(store: TableStore) -> DataFrame:
    """Return ``reason, raw_record, source_file`` for every line rejected as invalid, duplicate or orphaned."""
    orphans_df = cleaning.select_rejections(store.read(ORPHAN_QUARANTINE.name)).select(
        f"{cleaning.REJECTION}.*"
    )
    return orphans_df.unionByName(
        store.read(LINE_QUARANTINE.name).select(*orphans_df.columns)
    )
