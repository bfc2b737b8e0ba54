"""Convert rows to maps from field name to value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, map_from_arrays


def to_field_map(columns: Sequence[str]) -> Column:
    """Build a map from each column name to its value cast to string. Null values are kept."""
    values = array(*(col(column).cast("string") for column in columns))
    return map_from_arrays(lit(list(columns)), values)


def rows_to_field_maps(df: DataFrame, key: str) -> DataFrame:
    """Return each row's ``key`` and a ``fields`` map of all other columns. See ``to_field_map``."""
    value_columns = [column for column in df.columns if column != key]
    return df.select(key, to_field_map(value_columns).alias("fields"))
