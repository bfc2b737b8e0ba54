"""Build SCD Type 2 history: each run of equal values for a key is a version, valid until the next.

A window partitioned by key would put all of a key's records into one task. Instead the records are
globally sorted and split into chunks (the ``stretch`` column). Runs are detected within each chunk,
then merged across chunk boundaries using one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    struct,
)

from tallyloom.execution import checkpoint

ROWS_PER_CHUNK = 2**18


def build_version_history(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    order: Sequence[str],
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Return one row per run of a key's records with equal ``values``, under a unique ``order``.

    Each row has the key, ``version_no`` (from 1), the values, ``record_count``, and two structs of
    the order columns: ``valid_from``, from its first record, and ``valid_to``, from the next
    version's first record or null. Reverting to earlier values starts a new version. Comparisons
    are null-safe for both keys and values.
    """
    packed = df.orderBy(*key, *order).select(
        struct(*key).alias("key"),
        struct(*values).alias("value"),
        struct(*order).alias("place"),
        expr(f"monotonically_increasing_id() DIV {rows_per_chunk} AS stretch"),
    )
    runs = _runs_within_stretches(checkpoint(packed))
    runs_with_offsets = runs.join(_version_offsets(runs), ["key", "stretch"])
    # Also emit each run for the previous version, since its start may be that version's valid_to.
    versioned_runs = runs_with_offsets.selectExpr(
        "*", "explode(array(true, false)) AS own"
    ).withColumn("version_no", expr("before + run - IF(own, 0, 1)"))
    return (
        versioned_runs.filter("version_no > 0")
        .groupBy("key", "version_no")
        .agg(
            expr("any_value(value) FILTER (WHERE own) AS value"),
            expr("sum(records) FILTER (WHERE own) AS record_count"),
            expr("min(start) FILTER (WHERE own) AS valid_from"),
            expr("min(start) FILTER (WHERE NOT own) AS valid_to"),
        )
        .select(
            "key.*", "version_no", "value.*", "record_count", "valid_from", "valid_to"
        )
    )


def _runs_within_stretches(packed: DataFrame) -> DataFrame:
    """Return each ``run`` per key and chunk, numbered from 1, with its ``start`` and record count."""
    window = Window.partitionBy("key", "stretch").orderBy("place")
    changed = ~col("value").eqNullSafe(lag("value").over(window))
    return checkpoint(
        packed.withColumn("changed", changed)
        .withColumn("run", count_if("changed").over(window))
        .groupBy("key", "stretch", "run", "value")
        .agg(F.min("place").alias("start"), count("*").alias("records"))
    )


def _version_offsets(runs: DataFrame) -> DataFrame:
    """Count the versions of each key that ended ``before`` the first run of each chunk."""
    boundaries = runs.groupBy("key", "stretch").agg(
        min_by("value", "run").alias("opening"),
        max_by("value", "run").alias("closing"),
        count("*").alias("runs"),
    )
    window = Window.partitionBy("key").orderBy("stretch")
    continues_previous = col("opening").eqNullSafe(lag("closing").over(window))
    return boundaries.withColumn(
        "begun", col("runs") - continues_previous.cast("int")
    ).select(
        "key", "stretch", (F.sum("begun").over(window) - col("runs")).alias("before")
    )
