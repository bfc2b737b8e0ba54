"""Deduplication and aggregation operators that return one row per group.

Each operator uses an aggregation rather than a window function, so rows are combined map-side and
a group of any size shuffles only one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    negative,
    struct,
    when,
)


def deduplicate_keep_first(
    df: DataFrame, order: str, count_column: str = "copies"
) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the smallest ``order`` value.

    Nulls compare equal. The number of rows in each group is added as ``count_column``.
    """
    value_columns = [column for column in df.columns if column != order]
    deduplicated_df = df.groupBy(*value_columns).agg(
        F.min(order).alias(order), count("*").alias(count_column)
    )
    return deduplicated_df.select(*df.columns, count_column)


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    count_column: str = "record_count",
) -> DataFrame:
    """Return each key's latest record by ``order``, including its nulls, and the key's row count."""
    value_columns = [column for column in df.columns if column not in (*key, *order)]
    latest_record = max_by(struct(*value_columns), struct(*order))
    latest_df = df.groupBy(*key).agg(
        latest_record.alias("_last"), count("*").alias(count_column)
    )
    return latest_df.select(*key, "_last.*", count_column)


def best_per_group(
    df: DataFrame, group_by: Sequence[str], score_column: str, order: str
) -> DataFrame:
    """Return the highest-scoring row of each group, breaking ties by the smallest ``order``.

    A group with only null scores is kept, with null in every non-grouping column.
    """
    value_columns = [column for column in df.columns if column not in group_by]
    sort_key = when(isnotnull(score_column), struct(negative(score_column), order))
    best_record = min_by(struct(*value_columns), sort_key)
    return (
        df.groupBy(*group_by)
        .agg(best_record.alias("_best"))
        .select(*group_by, "_best.*")
    )


def aggregate_by_key(
    df: DataFrame, key_column: str, measures: Mapping[str, str], order: str
) -> DataFrame:
    """Aggregate columns per non-null key, preserving their names.

    A measure is ``count`` (of non-null values), ``sum`` (0 if there are none), ``mean``, or
    ``first`` (the non-null value with the smallest ``order``).
    """

    def build_aggregate(column: str, measure: str) -> Column:
        match measure:
            case "count":
                return count(column)
            case "sum":
                return coalesce(F.sum(column), lit(0))
            case "mean":
                return avg(column)
            case "first":
                return min_by(column, when(isnotnull(column), col(order)))
        raise ValueError(f"unknown measure {measure!r} for {column}")

    aggregates = [
        build_aggregate(column, measure).alias(column)
        for column, measure in measures.items()
    ]
    return df.filter(isnotnull(key_column)).groupBy(key_column).agg(*aggregates)
