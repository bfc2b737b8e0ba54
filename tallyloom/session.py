"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat plans with many stages; avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They also run in any caller's own session."""
    builder = SparkSession.builder.appName("tallyloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local_master(spark):
        # Use one shuffle partition per core, and input splits small enough to keep all cores busy.
        cores = str(spark.sparkContext.defaultParallelism)
        apply_default_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": cores,
                "spark.sql.files.openCostInBytes": "1m",
            },
        )
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory for ``DataFrame.checkpoint``, configuring it if needed.

    The path comes from ``spark.checkpoint.dir`` or the context's existing checkpoint directory, and
    must be accessible to all executors. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    existing_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or existing_dir
    if not checkpoint_dir:
        if not _is_local_master(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyloom-")
    if not existing_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/tallyloom-{uuid.uuid4().hex}"


def _is_local_master(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
