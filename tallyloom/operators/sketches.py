"""Approximate statistics from fixed-size sketches, built per partition without shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(
    df: DataFrame, value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and the ``estimate`` (null if no values) per ``percentile``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.agg(
            count(value_column).alias("value_count"),
            percentile_approx(value_column, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .selectExpr("percentile", "value_count", "get(estimates, place) AS estimate")
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find values in more than a ``support`` fraction of each column's non-null rows, in one scan.

    Returns ``column_name``, ``value`` and ``row_estimate``. False positives are possible for values
    with at least half that frequency. All columns must have the same type.
    """
    # The sketch's count error is a few times row count / max_tracked, far below support / 4 of rows.
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(50 / support)
    summaries = [
        struct(
            lit(column).alias("column_name"),
            count(column).alias("value_count"),
            expr(
                f"approx_top_k(`{column}`, {top_k}, {max_tracked}) "
                f"FILTER (WHERE `{column}` IS NOT NULL) AS top"
            ),
        )
        for column in columns
    ]
    return (
        df.select(inline(array(*summaries)))
        .selectExpr(
            "column_name", "value_count", "inline(top) AS (value, row_estimate)"
        )
        .filter(col("row_estimate") > col("value_count") * (0.75 * support))
        .drop("value_count")
    )
