"""Exactly-once streaming sink that commits micro-batches to a table store."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, concat_ws, octet_length
from pyspark.sql.streaming import StreamingQuery

from tallyloom.execution import checkpoint_and_observe
from tallyloom.session import changed_settings
from tallyloom.sources.literals import create_empty_df
from tallyloom.sources.store import TableChange, OverwritePartitions, Store

# State grows with the data, so keep it on disk and checkpoint only the changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns subprocesses for every file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

MAX_BROADCAST_KEY_BYTES = 2**26
_BYTES_PER_KEY = 48

# Starting a query temporarily overrides the session config.
_QUERY_START_LOCK = threading.Lock()

logger = logging.getLogger(__name__)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], Sequence[TableChange]],
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start an update-mode query that commits ``build_changes(batch_df)`` to ``store`` per batch.

    With a trigger interval ``every`` (such as ``"1 minute"``) the query runs indefinitely;
    otherwise it stops after processing the available data. It checkpoints to the store under
    ``name`` and resumes from there on restart. Spark replays the last batch after a failure, so the
    batch ID is committed with its changes and already committed batches are not written again.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            logger.info("%s: batch %d was committed before the restart", name, batch_id)
            # The batch must still run, or Spark would not commit its state store updates.
            batch_df.write.format("noop").mode("append").save()
            return
        store.commit(
            *build_changes(_rebind_to_session(store.spark, batch_df)),
            notes={last_batch_key: batch_id},
        )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    on_local_disk = store.folder.path.startswith("file:")
    defaults = STATE_STORE_DEFAULTS | (LOCAL_DISK_DEFAULTS if on_local_disk else {})
    spark = stream_df.sparkSession
    with _QUERY_START_LOCK:
        settings = {
            key: spark.conf.get(key, None) or value for key, value in defaults.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A query copies the session config when it starts.
        with changed_settings(spark, settings):
            return writer.start(
                checkpointLocation=store.folder.child(f"streams/{name}")
            )


def upsert(
    store: Store,
    table: str,
    updates: DataFrame,
    key: Sequence[str],
    partition_expr: Column,
) -> OverwritePartitions:
    """Build the change that upserts ``updates`` into ``table`` by ``key``.

    The table is partitioned by ``partition_expr``, which must be a number derived from the key.
    Only the affected partitions are read and rewritten. The anti join does not shuffle them unless
    the update keys are too large to broadcast.
    """
    key_bytes_expr = F.sum(_BYTES_PER_KEY + octet_length(concat_ws("", *key)))
    updates, (key_bytes, partitions) = checkpoint_and_observe(
        updates, key_bytes_expr, collect_set(partition_expr)
    )
    keys = updates.select(*key)
    keys = broadcast(keys) if (key_bytes or 0) <= MAX_BROADCAST_KEY_BYTES else keys
    unchanged = store.read_parts(table, partitions).join(keys, list(key), "left_anti")
    return OverwritePartitions(table, unchanged.unionByName(updates), partition_expr)


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind the batch to ``spark``, as a stateful stream's session cannot split skewed joins."""
    return create_empty_df(spark, batch_df.schema).union(batch_df)
