"""Session-level helpers for shared scratch directories, materialization, caching and concurrent Spark jobs."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketflow.errors import BasketflowError
from basketflow.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 16

T = TypeVar("T")


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="basketflow-")


def _get_shared_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return configured_dir
    if sc.master.partition("[")[0] == "local":
        return _create_local_temp_dir()
    if not (warehouse_dir := spark.conf.get("spark.sql.warehouse.dir")).startswith(
        "file:"
    ):
        return f"{warehouse_dir}/_checkpoints"
    raise BasketflowError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory if unset. MLlib needs it to truncate lineage during long fits."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_shared_checkpoint_dir(spark))


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory under the shared checkpoint directory. It is deleted on application exit."""
    return (
        Location(spark, _get_shared_checkpoint_dir(spark))
        .new_temporary_child(f"basketflow-{purpose}")
        .path
    )


def _materialize_to_parquet(directory: str, rows: DataFrame) -> DataFrame:
    path = f"{directory}/data"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result is durable and never recomputed."""
    return _materialize_to_parquet(create_scratch_dir(rows.sparkSession, "rows"), rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on block exit so that streaming jobs do not accumulate them."""
    spark = rows.sparkSession
    with Location(spark, _get_shared_checkpoint_dir(spark)).temporary_child(
        "basketflow-batch"
    ) as staging_dir:
        yield _materialize_to_parquet(staging_dir.path, rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of a block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files when it finishes rather than on garbage collection."""
    return with_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def repartition_by_key_count(
    rows: DataFrame, key: str, keys_per_task: int
) -> DataFrame:
    """Repartition by distinct key count, for compute-heavy data whose partitions AQE would coalesce by size.

    The partition count is derived from ``keys_per_task``, rounded up to a multiple of the core count to avoid idle
    cores, and capped at the number of keys. ``rows`` is scanned twice, so it should be materialized first.
    """
    num_keys = rows.select(key).distinct().count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_keys, num_cores * math.ceil(num_keys / keys_per_task / num_cores))
    )
    # Hash the key; otherwise Spark could reuse an earlier shuffle on it and still coalesce that shuffle's partitions.
    return rows.repartition(num_partitions, F.xxhash64(key))


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently. A failure is raised only after all jobs have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
