"""Helpers for controlling DataFrame checkpointing, partitioning and parallelism."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, lit

from tallyloom.session import changed_settings, new_scratch_path, ensure_checkpoint_dir

MAX_BROADCAST_ROWS = 100_000
NARROW_ROWS_PER_TASK = 500_000

_SHUFFLED_ROW_BYTES = 16
# Without a lock, threads overriding the same config concurrently could restore the wrong value.
_SESSION_CONF_LOCK = threading.RLock()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, mostly_hashes: bool = False) -> DataFrame:
    """Checkpoint ``df`` as Parquet, which is smaller and lets later scans prune columns."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    writer = df.write.option("parquet.enable.dictionary", not mostly_hashes)
    writer.parquet(path, compression="snappy" if mostly_hashes else "zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and count its rows (or those matching ``condition``) in the same pass."""
    return checkpoint_and_sum(
        df, lit(1) if condition is None else condition.cast("int")
    )


def checkpoint_and_sum(df: DataFrame, column: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and sum ``column`` in the same pass."""
    checkpointed_df, (total,) = checkpoint_and_observe(df, F.sum(column))
    return checkpointed_df, total or 0


def checkpoint_and_observe(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint ``df`` and compute small aggregates as observed metrics in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(f"value_{i}") for i, aggregate in enumerate(aggregates))
    checkpointed_df = checkpoint(df.observe(observation, *metrics))
    return checkpointed_df, [
        observation.get[f"value_{i}"] for i in range(len(aggregates))
    ]


def checkpoint_narrow(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame (a few small columns) and coalesce it by row count."""
    return coalesce_by_row_count(*checkpoint_and_count(df))


def coalesce_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a narrow DataFrame, which inherits its wide source's partitions, by row count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_parallelism = min(num_cores, 1 + 100 * row_count // NARROW_ROWS_PER_TASK)
    return df.coalesce(max(2, min_parallelism, row_count // NARROW_ROWS_PER_TASK))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query ends.

    Useful around a checkpoint, whose shuffle files would otherwise occupy disk until the next GC.
    """
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _SESSION_CONF_LOCK, changed_settings(spark, {cleanup_key: "true"}):
        yield


@contextmanager
def tasks_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to handle ``row_count`` narrow rows.

    Spark sizes tasks by compressed bytes and caps the number of shuffle partitions. Rows of ids
    are 10-20x larger in a hash table, so tasks would grow with the table until they spill. This
    is a no-op when one task per core is enough.
    """
    num_tasks = row_count // NARROW_ROWS_PER_TASK
    overrides = {}
    with _SESSION_CONF_LOCK:
        if num_tasks > spark.sparkContext.defaultParallelism:
            conf_keys = (
                "spark.sql.files.minPartitionNum",
                "spark.sql.shuffle.partitions",
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            )
            overrides = {
                key: str(max(num_tasks, int(spark.conf.get(key, None) or 0)))
                for key in conf_keys
            }
            task_bytes = NARROW_ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
            overrides["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(
                task_bytes
            )
        with changed_settings(spark, overrides):
            yield


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is small. Larger inputs are left to a shuffle join."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prevent_inlining(column: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    Catalyst pushes a filter below the projection it reads from and duplicates the expression for
    each reference. It does not push filters below a generator, here a single-element explode.
    """
    return explode(array(column))


def repartition_if_small(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition a small scan across all cores, hashing on ``cols``, before heavy per-row work.

    All its rows may be in one input split, as with a single Parquet row group. A large table has
    more splits than there are cores, and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *cols)
        if df.rdd.getNumPartitions() <= num_cores
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
        return [future.result() for future in futures]
