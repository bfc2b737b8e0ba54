"""Create small DataFrames from literal values, such as seed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def create_df_from_rows(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows, sent to the JVM as Arrow to avoid Python workers."""
    if not rows:
        return create_empty_df(spark, schema)
    struct_type = StructType.fromDDL(schema)
    columns = [list(values) for values in zip(*rows, strict=True)]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )


def create_df_from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence[Any]], index: str | None = None
) -> DataFrame:
    """Create a DataFrame from equal-length lists, with inferred types and an optional row ``index``."""
    table = pa.table(dict(columns))
    if index:
        table = table.add_column(0, index, pa.array(range(table.num_rows), pa.int64()))
    return spark.createDataFrame(table)
