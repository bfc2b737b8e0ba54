"""Checks for the unique-key, foreign-key and not-null constraints that Spark does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.skew import broadcast_or_salted_join
from tallyloom.operators.unions import union_by_name


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose ``key`` has no matching parent. Null keys are valid."""
    return child_df.filter(isnotnull(key)).join(parent_df.select(key), key, "left_anti")


def find_foreign_key_violations(
    child_df: DataFrame,
    id_column: str,
    parent_dfs: Mapping[str, DataFrame],
    has_duplicates: bool,
) -> DataFrame:
    """Return ``child_column``, ``child_id`` and ``missing_id`` for each foreign-key violation.

    If ``has_duplicates`` is set, a single scan first finds the missing ids for all foreign keys, so
    that only orphans are deduplicated and no other duplicate rows are shuffled.
    """
    if not has_duplicates:
        return union_by_name(
            find_orphans(child_df, parent_df, key).selectExpr(
                f"'{key}' AS child_column",
                f"{id_column} AS child_id",
                f"{key} AS missing_id",
            )
            for key, parent_df in parent_dfs.items()
        )
    join_key = ["place", "missing_id"]
    references_df = child_df.select(
        col(id_column).alias("child_id"),
        posexplode(array(*parent_dfs)).alias(*join_key),
    ).filter("missing_id IS NOT NULL")
    parent_keys_df = union_by_name(
        parent_df.select(lit(index), key).toDF(*join_key)
        for index, (key, parent_df) in enumerate(parent_dfs.items())
    )
    missing_df = (
        references_df.select(join_key)
        .distinct()
        .join(parent_keys_df, join_key, "left_anti")
    )
    orphans_df = broadcast_or_salted_join(
        references_df, missing_df, join_key, ["child_id"], "left_semi"
    ).distinct()
    child_column = lit(list(parent_dfs))[col("place")].alias("child_column")
    return orphans_df.select(child_column, "child_id", "missing_id")


def flag_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true for orphaned rows. Parent keys must be unique."""
    parent_keys_df = parent_df.selectExpr(f"`{key}`", f"false AS `{flag_column}`")
    flagged_df = join_aggregated(child_df, parent_keys_df, [key])
    return flagged_df.select(
        *child_df.columns, coalesce(flag_column, isnotnull(key)).alias(flag_column)
    )


def find_unreferenced_parents(
    parent_df: DataFrame, child_df: DataFrame, key: str
) -> DataFrame:
    """Return the parent rows whose ``key`` is not referenced by any child."""
    # Without distinct, all child rows of a hot key would be shuffled to one task.
    return parent_df.join(child_df.select(key).distinct(), key, "left_anti")


def duplicate_key_stats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a single row of uniqueness statistics for ``key``.

    Rows with a null in any key column count only towards ``null_key_rows``.
    """
    key_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in key)
    key_counts_df = (
        df.groupBy(*key)
        .count()
        .selectExpr("count", f"IF({key_not_null}, count, NULL) AS copies")
    )
    return key_counts_df.selectExpr(
        "coalesce(sum(count) FILTER (WHERE copies IS NULL), 0) AS null_key_rows",
        "count(copies) AS distinct_keys",
        "count_if(copies > 1) AS repeated_keys",
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
        "coalesce(max(copies), 0) AS max_copies",
    )


def flag_duplicates(
    df: DataFrame, key: Sequence[str], order: str, output_column: str
) -> DataFrame:
    """Add ``output_column``: the key's first ``order`` value for later duplicates, otherwise null.

    Keys containing a null are never duplicates. Only duplicated keys are joined back to the input.
    """
    key_not_null = " AND ".join(f"`{column}` IS NOT NULL" for column in key)
    grouped = df.filter(key_not_null).groupBy(*key)
    key_stats_df = grouped.agg(
        F.min(order).alias(output_column), count("*").alias("_rows")
    )
    flagged_df = join_aggregated(
        df, key_stats_df.filter("_rows > 1").drop("_rows"), key
    )
    return flagged_df.select(
        *df.columns, nullif(output_column, order).alias(output_column)
    )


def count_missing_values(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Compute ``row_count``, ``null_rows`` and ``first_bad_id`` for each column in a single scan."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count_if({is_missing}) AS null_rows"),
            expr(f"min(IF({is_missing}, `{id_column}`, NULL)) AS first_bad_id"),
        )
        for column, is_missing in missing_value_conditions(df, columns).items()
    ]
    return df.select(inline(array(*column_stats)))


def missing_required_reason(df: DataFrame, required_columns: Sequence[str]) -> Column:
    """Return a reason naming a row's first missing required column, or null if none is missing."""
    reasons = [
        when(expr(is_missing), f"{column} is missing")
        for column, is_missing in missing_value_conditions(df, required_columns).items()
    ]
    return coalesce(*reasons, expr("CAST(NULL AS string)"))


def missing_value_conditions(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Map each column to a SQL predicate for missing values: null, or NaN if floating-point."""
    dtypes = dict(df.dtypes)
    return {
        column: (
            f"(`{column}` IS NULL OR isnan(`{column}`))"
            if dtypes[column] in ("double", "float")
            else f"`{column}` IS NULL"
        )
        for column in columns
    }
