"""Unions of any number of DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position and deduplicate the rows, treating nulls as equal."""
    return reduce(DataFrame.union, dfs).distinct()
