"""Row lookups by value and id lookups by natural key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from tallyloom.operators import bloom

# Limits the broadcast table of 64-bit hashes to a few tens of megabytes.
MAX_BROADCAST_HASHES = 1_000_000

_WIDE_RANGE_THRESHOLD = 2**22
_RANGE_BUCKETS = 4096
_MAX_GAPS = 31


def where_equal(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Filter to rows equal to ``values``. Values are never parsed as SQL; None matches nothing."""
    for column, value in values.items():
        df = df.filter(col(column) == lit(value))
    return df


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a DataFrame already aggregated by ``key``, splitting skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A side just grouped by the join key is not reshuffled, which would leave all rows of a hot key
    in one task. Adding the key's hash to the join key forces that shuffle. A small
    ``aggregated_df`` is still broadcast, at no extra cost. Rows with a null in their key never
    match, so they are salted by their first two non-map columns, which should distinguish them.
    """
    key_hash = F.hash(*key)
    hashable_columns = [
        name for name, data_type in df.dtypes if "map<" not in data_type
    ]
    has_null_key = reduce(or_, map(isnull, key))
    return (
        df.withColumn(
            "_hash",
            when(has_null_key, F.hash(*hashable_columns[:2])).otherwise(key_hash),
        )
        .join(aggregated_df.withColumn("_hash", key_hash), ["_hash", *key], how)
        .drop("_hash")
    )


def prefilter_by_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Apply ``prefilter_by_keys`` with range predicates that let the scan skip irrelevant ids.

    New rows mostly reference recent ids, so a batch reads only a small part of a long history. If
    a few late-arriving rows reference distant ids, the widest gaps in the range are skipped too.
    """
    id_expr = col(id_column)
    id_count, min_id, max_id = ids_df.agg(
        count("*"), F.min(id_expr), F.max(id_expr)
    ).first()
    bounds = [min_id, max_id]
    if min_id is not None and max_id - min_id > _WIDE_RANGE_THRESHOLD:
        bucket = shiftright(id_expr, ((max_id - min_id) // _RANGE_BUCKETS).bit_length())
        bucket_ranges = sorted(
            ids_df.groupBy(bucket)
            .agg(F.min(id_expr), F.max(id_expr))
            .dropna()
            .collect()
        )
        gaps = [
            (previous[2], current[1]) for previous, current in pairwise(bucket_ranges)
        ]
        bounds[1:1] = chain(
            *sorted(nlargest(_MAX_GAPS, gaps, lambda gap: gap[1] - gap[0]))
        )
    in_range = reduce(
        or_, (id_expr.between(*map(lit, id_range)) for id_range in batched(bounds, 2))
    )
    return prefilter_by_keys(df.filter(in_range), ids_df, id_count, [id_column])


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_count: int, key: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` occurs in ``keys_df``, allowing false positives.

    ``key_count`` is the row count of ``keys_df``. The key hashes, or a Bloom filter for many keys,
    are broadcast to filter ``df`` during the scan, so that a batch does not shuffle a huge table.
    ``df`` is returned unfiltered only if the keys exceed the largest Bloom filter's capacity.
    """
    if key_count > bloom.MAX_KEYS:
        return df
    if key_count > MAX_BROADCAST_HASHES:
        return bloom.bloom_prefilter(df, keys_df, key_count, key)
    key_hash = xxhash64(*key)
    hashes_df = broadcast(keys_df.select(key_hash.alias("_wanted")))
    return df.join(hashes_df, key_hash == col("_wanted"), "left_semi")


def resolve_id(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str],
    id_column: str,
    match_count_column: str | None = None,
) -> DataFrame:
    """Add the smallest ``id_column`` in ``lookup_df`` matching each row's natural key, or null.

    ``on`` maps the columns of ``df`` to those of ``lookup_df``. Null keys never match. If given,
    ``match_count_column`` is added with the number of matching lookup rows.
    """
    grouped = lookup_df.groupBy(
        *(col(lookup_column).alias(column) for column, lookup_column in on.items())
    )
    min_id = F.min(id_column).alias(id_column)
    if match_count_column is None:
        return join_aggregated(df, grouped.agg(min_id), list(on))
    matches_df = grouped.agg(min_id, count("*").alias(match_count_column))
    return join_aggregated(df, matches_df, list(on)).fillna(0, match_count_column)
