"""Exact means and medians for groups of any size, and null imputation based on them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from tallyloom.execution import broadcast_if_small, checkpoint, checkpoint_and_count
from tallyloom.functions.numbers import overflow_safe_mean, scale_down
from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.tallies import MAX_VALUES_PER_TASK, null_safe_join, tally
from tallyloom.sources.literals import create_df_from_rows

_COLUMN_WEIGHT_SCHEMA = "column_name string, _weight int"


def describe(
    df: DataFrame,
    value_column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute ``value_count``, ``missing_count``, ``total``, ``mean`` and exact ``median`` per group.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. Here a
    task sees at most about ``max_values`` of them, regardless of group size. Nulls count as
    missing. With no non-null values, the total is 0 and the mean and median are null.
    """
    group_columns = by or ["_whole_table"]
    df = df if by else df.withColumn(*group_columns, lit(True))
    value_counts = tally(df, value_column, group_columns, weight, max_values)
    histogram = _with_totals(value_counts.light)
    if value_counts.heavy is not None:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(value_counts.row_count / max_values), 2 * parallelism
        )
        histogram = histogram.unionByName(
            _compress_around_median(value_counts.heavy, group_columns, num_partitions)
        )
    lower_median = "min(value) FILTER (WHERE 2 * so_far >= overall)"
    upper_median = "min(value) FILTER (WHERE 2 * so_far > overall)"
    return (
        _with_cumulative_counts(histogram, group_columns)
        .groupBy(*by)
        .agg(
            expr("coalesce(max(overall), 0) AS value_count"),
            expr(
                "coalesce(sum(copies) FILTER (WHERE value IS NULL), 0) AS missing_count"
            ),
            expr("coalesce(sum(total), 0) AS total"),
            overflow_safe_mean(
                F.sum("total"), F.sum("shrunk_total"), F.max("overall")
            ).alias("mean"),
            expr(f"{lower_median} / 2 + {upper_median} / 2 AS median"),
        )
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """``describe`` several numeric columns in one scan: one row per group and ``column_name``."""
    unpivoted = df.unpivot(list(by), list(columns), "column_name", "_cell")
    unpivoted = unpivoted.selectExpr("*", "1 AS _weight")
    if not by:
        # A zero-weight placeholder keeps each column in the result even if the input is empty.
        placeholders = create_df_from_rows(
            df.sparkSession, [(name, 0) for name in columns], _COLUMN_WEIGHT_SCHEMA
        )
        unpivoted = unpivoted.unionByName(placeholders, allowMissingColumns=True)
    return describe(unpivoted, "_cell", [*by, "column_name"], "_weight")


def fill_missing(df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Impute nulls in each named column with its global ``mean`` or ``median``."""
    column_stats = describe_columns(df, list(strategies)).collect()
    fill_values = {
        stats.column_name: stats[strategies[stats.column_name]]
        for stats in column_stats
    }
    return df.withColumns(
        {column: coalesce(column, lit(fill_values[column])) for column in strategies}
    )


def fill_missing_by_group(
    df: DataFrame, strategies: Mapping[str, str], by: str
) -> DataFrame:
    """Impute nulls like ``fill_missing``, but with per-group statistics.

    Rows with a null group key, or whose group has only nulls, fall back to the global statistic.
    """
    # Include every row in the null group too, so that group holds the global statistics.
    exploded = df.withColumn(by, expr(f"explode(array_distinct(array(`{by}`, NULL)))"))
    pivot_exprs = [
        F.max(when(col("column_name") == column, col(statistic))).alias(f"_{column}")
        for column, statistic in strategies.items()
    ]
    fill_values, group_count = checkpoint_and_count(
        describe_columns(exploded, list(strategies), [by]).groupBy(by).agg(*pivot_exprs)
    )
    global_stats = fill_values.filter(isnull(by))
    imputed_columns = {
        column: coalesce(
            column, f"_{column}", global_stats.select(f"_{column}").scalar()
        )
        for column in strategies
    }
    joined = join_aggregated(df, broadcast_if_small(fill_values, group_count), [by])
    return joined.withColumns(imputed_columns).select(*df.columns)


def _with_totals(counts: DataFrame) -> DataFrame:
    value, weight = col("value"), col("copies")
    return counts.withColumns(
        {"total": value * weight, "shrunk_total": scale_down(value) * weight}
    )


def _with_cumulative_counts(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's cumulative (``so_far``) and total (``overall``) count of non-null values."""
    window = Window.partitionBy(*by).orderBy("value")
    non_null_count = expr("sum(IF(value IS NULL, NULL, copies))")
    start = Window.unboundedPreceding
    return histogram.withColumns(
        {
            "so_far": non_null_count.over(window.rowsBetween(start, Window.currentRow)),
            "overall": non_null_count.over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def _compress_around_median(
    counts: DataFrame, by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Compress each group while preserving its count, total and median.

    The values are range-partitioned. Only the one or two partitions that contain a group's median
    keep their rows; every other partition is aggregated into a single row per group.
    """
    partition_id = when(isnotnull("value"), spark_partition_id())
    partitioned_counts = checkpoint(
        _with_totals(
            counts.repartitionByRange(num_partitions, *by, "value")
        ).withColumn("stretch", partition_id)
    )
    summaries = partitioned_counts.groupBy(*by, "stretch").agg(
        F.min("value").alias("value"),
        F.sum("copies").alias("copies"),
        F.sum("total").alias("total"),
        F.sum("shrunk_total").alias("shrunk_total"),
    )
    contains_median = (
        "stretch IS NOT NULL AND overall BETWEEN 2 * (so_far - copies) AND 2 * so_far"
    )
    summaries, median_partition_count = checkpoint_and_count(
        _with_cumulative_counts(summaries, by).withColumn(
            "middle", expr(contains_median)
        ),
        col("middle"),
    )
    median_partitions = summaries.filter("middle").select(*by, "stretch")
    median_partitions = broadcast_if_small(median_partitions, median_partition_count)
    median_candidates = null_safe_join(
        partitioned_counts, median_partitions, [*by, "stretch"], "left_semi"
    )
    columns = [*by, "value", "copies", "total", "shrunk_total"]
    return median_candidates.select(*columns).union(
        summaries.filter("NOT middle").select(*columns)
    )
