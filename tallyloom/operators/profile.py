"""Data profiling: table shape and column completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.operators.integrity import missing_value_conditions


def shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and column count."""
    return df.count(), len(df.columns)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its index, type, non-null count and the table's shape.

    Uses a single scan. NaN counts as missing.
    """
    names, types = map(list, zip(*df.dtypes))
    counts_sql = ", ".join(
        f"count_if(NOT {is_missing})"
        for is_missing in missing_value_conditions(df, names).values()
    )
    counts = df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS filled")
    index = col("column_index")
    return counts.selectExpr(
        "row_count", "posexplode(filled) AS (column_index, non_null)"
    ).select(
        lit(names)[index].alias("column_name"),
        index,
        lit(types)[index].alias("data_type"),
        "non_null",
        "row_count",
        lit(len(names)).alias("column_count"),
    )
