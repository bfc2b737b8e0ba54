"""Joins for skewed data, where one join key (or null) may account for a large share of the rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from tallyloom.execution import (
    MAX_BROADCAST_ROWS,
    checkpoint_and_count,
    coalesce_by_row_count,
)

MIN_HOT_KEY_ROWS = 100

_MARKS = 256


def hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would overload a task to its number of salt buckets.

    A single scan estimates evenly spaced quantiles of the key hash. A hash that appears at k of the
    256 quantiles accounts for about k / 256 of the rows, so at most 128 hashes are returned.
    """
    probabilities = ", ".join(f"{(index + 0.5) / _MARKS}D" for index in range(_MARKS))
    quantiles, row_count = (
        rows.select(F.hash(*key).alias("hashed"))
        .selectExpr(
            f"percentile_approx(hashed, array({probabilities}), {4 * _MARKS})",
            "count(*)",
        )
        .first()
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return {
        key_hash: math.ceil(4 * num_partitions * count / _MARKS)
        for key_hash, count in Counter(quantiles or ()).items()
        if count > max(1, _MARKS / (4 * num_partitions))
        and row_count * count >= MIN_HOT_KEY_ROWS * _MARKS
    }


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Broadcast join a narrow ``lookup_df`` if it has few rows; otherwise use ``salted_join``."""
    lookup_df, lookup_count = checkpoint_and_count(lookup_df)
    lookup_df = coalesce_by_row_count(lookup_df, lookup_count)
    if lookup_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(key), how)
    return salted_join(rows, lookup_df, key, salt_columns, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting hot keys to spread their rows across tasks.

    Rows are assigned to salt buckets by the hash of ``salt_columns``, and the key's lookup row is
    replicated to each bucket. ``how`` may be any join type that drops unmatched lookup rows. If
    omitted, ``hot`` is computed in an extra pass over ``rows``; it affects only partition balance,
    never the result.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    key_hash = F.hash(*key).cast("bigint")
    row_salt, lookup_salt = key_hash, key_hash
    if hot:
        buckets_by_hash = create_map(*map(lit, chain(*hot.items())))
        num_buckets = coalesce(try_element_at(buckets_by_hash, F.hash(*key)), lit(1))
        row_salt = key_hash + pmod(xxhash64(*salt_columns), num_buckets)
        lookup_salt = explode(sequence(key_hash, key_hash + num_buckets - 1))
    return (
        rows.withColumn("_part", row_salt)
        .join(lookup_df.withColumn("_part", lookup_salt), ["_part", *key], how)
        .drop("_part")
    )
