"""Mergeable column statistics for profiling a growing table incrementally, without rescanning it.

A summary is a single row with a ``row_count`` and a ``columns`` struct. For each column, the struct
holds the ``non_null`` count, the ``lowest`` and ``highest`` values in the column's original type,
and a HyperLogLog ``sketch`` of its distinct values. Only the distinct count is approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8% and use at most 16 kB.
SKETCH_BITS = 14


def summarise_columns(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Summarise ``columns`` for each value of ``group_col`` in a single scan."""

    def summarise_column(name: str) -> Column:
        # Hash first to support every data type and to count empty strings, which the sketch skips.
        hashed = when(isnotnull(name), xxhash64(name))
        sketch = hll_sketch_agg(hashed, SKETCH_BITS)
        return _fields(count(name), F.min(name), F.max(name), sketch).alias(name)

    return df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        struct(*map(summarise_column, columns)).alias("columns"),
    )


def cumulative_summaries(
    summaries: DataFrame, group_col: str, order_col: str
) -> DataFrame:
    """Merge each summary with all earlier ones in its group, by ``order_col`` with nulls first."""
    window = Window.partitionBy(group_col).orderBy(order_col)

    def merge_column_stats(name: str) -> Column:
        stats = col("columns")[name]
        aggs = F.sum(stats["non_null"]), F.min(stats["lowest"]), F.max(stats["highest"])
        aggs += (hll_union_agg(stats["sketch"]),)
        return _fields(*(agg.over(window) for agg in aggs)).alias(name)

    return summaries.withColumns(
        {
            "row_count": F.sum("row_count").over(window),
            "columns": struct(*map(merge_column_stats, _column_names(summaries))),
        }
    )


def summaries_to_statistics(summaries: DataFrame) -> DataFrame:
    """Unpivot each summary into one row per column, with min and max values cast to strings."""

    def build_stats_row(name: str) -> Column:
        stats = col("columns")[name]
        distinct_estimate = least(
            hll_sketch_estimate(stats["sketch"]), stats["non_null"]
        )
        return struct(
            lit(name).alias("column_name"),
            "row_count",
            stats["non_null"].alias("non_null"),
            stats["lowest"].cast("string").alias("min_value"),
            stats["highest"].cast("string").alias("max_value"),
            distinct_estimate.alias("distinct_estimate"),
        )

    other_cols = summaries.drop("row_count", "columns").columns
    return summaries.select(
        *other_cols, inline(array(*map(build_stats_row, _column_names(summaries))))
    )


def _fields(*values: Column) -> Column:
    names = ("non_null", "lowest", "highest", "sketch")
    return struct(
        *(value.alias(name) for value, name in zip(values, names, strict=True))
    )


def _column_names(summaries: DataFrame) -> list[str]:
    return summaries.schema["columns"].dataType.names
