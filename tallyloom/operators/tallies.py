"""Per-group value counts, the first step of every order statistic in this package.

Pre-aggregating reduces a column such as age or salary to its distinct values. Groups that still
have too many for one task are returned separately, so that callers can distribute the work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tallyloom.execution import broadcast_if_small, checkpoint_and_count

MAX_VALUES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ValueCounts:
    """Counts (``copies``) per group and ``value``, split into low- and high-cardinality groups."""

    light: DataFrame
    heavy: DataFrame | None
    row_count: int


def tally(
    df: DataFrame,
    value_column: str,
    by: Sequence[str],
    weight: str | None = None,
    max_values: int = MAX_VALUES_PER_TASK,
) -> ValueCounts:
    """Count each distinct value of ``value_column`` per group, optionally weighted by ``weight``."""
    counts, row_count = checkpoint_and_count(
        df.groupBy(*by, expr(f"CAST(`{value_column}` AS double) AS value")).agg(
            (F.sum(weight) if weight else count("*")).alias("copies")
        )
    )
    if row_count <= max_values:
        return ValueCounts(counts, None, row_count)
    heavy_groups, heavy_count = checkpoint_and_count(
        counts.groupBy(*by).count().filter(col("count") > max_values).drop("count")
    )
    if not heavy_count:
        return ValueCounts(counts, None, row_count)
    heavy_groups = broadcast_if_small(heavy_groups, heavy_count)
    return ValueCounts(
        null_safe_join(counts, heavy_groups, by, "left_anti"),
        null_safe_join(counts, heavy_groups, by, "left_semi"),
        row_count,
    )


def null_safe_join(
    df: DataFrame, groups: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    """Join on the group columns with null-safe equality, matching ``groupBy`` semantics."""
    join_key = struct(*by)
    keyed_groups = groups.withColumn("_group", join_key).drop(*by)
    return df.join(keyed_groups, join_key == col("_group"), how).drop("_group")
