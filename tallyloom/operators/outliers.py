"""Outlier-robust means using iterative sigma clipping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from tallyloom.execution import broadcast_if_small, checkpoint, checkpoint_and_count
from tallyloom.operators.tallies import MAX_VALUES_PER_TASK, null_safe_join, tally
from tallyloom.operators.unions import union_by_name

# A value exactly on the threshold is kept, e.g. one outlier among nine equal values at three
# sigma. Widen the threshold by this factor so floating-point rounding does not decide such cases.
_TOLERANCE = 1 + 1e-12


def trim_outliers(
    df: DataFrame,
    value_column: str,
    by: str,
    sigma: float = 3.0,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Remove values over ``sigma`` standard deviations from their group's mean until convergence.

    Returns the group, the number of ``passes`` that removed values, ``kept_count``,
    ``removed_count`` and the ``mean`` of the remaining values. Null values are ignored.

    A group with at most ``max_values`` distinct values runs all its passes in a single task.
    Larger groups stay distributed and need two aggregations per pass.
    """
    if sigma < 1:
        raise ValueError("fewer than one deviation could remove every value of a group")
    value_counts = tally(df, value_column, [by], max_values=max_values)
    threshold = sigma * _TOLERANCE
    results = [
        _trim_in_tasks(value_counts.light.filter("value IS NOT NULL"), by, threshold)
    ]
    if value_counts.heavy is not None:
        results += _trim_distributed(
            value_counts.heavy.filter("value IS NOT NULL"), by, threshold
        )
    return union_by_name(results)


def _trim_in_tasks(counts: DataFrame, by: str, threshold: float) -> DataFrame:
    def trim_group(group: pa.Table) -> pa.Table:
        values = group["value"].to_numpy()
        weights = group["copies"].to_numpy()
        total_count, passes = weights.sum(), 0
        while True:
            # Scale by the largest absolute value so that squaring cannot overflow.
            scale = np.abs(values).max() or 1.0
            mean = np.average(values / scale, weights=weights)
            deviations = np.abs(values / scale - mean)
            is_inlier = deviations <= threshold * np.sqrt(
                np.average(deviations**2, weights=weights)
            )
            if is_inlier.all():
                break
            values = values[is_inlier]
            weights = weights[is_inlier]
            passes = passes + 1
        return pa.table(
            {
                by: group[by][:1],
                "passes": pa.array([passes], pa.int32()),
                "kept_count": [weights.sum()],
                "removed_count": [total_count - weights.sum()],
                "mean": [mean * scale],
            }
        )

    stats_schema = "passes int, kept_count bigint, removed_count bigint, mean double"
    return counts.groupBy(by).applyInArrow(
        trim_group, f"`{by}` {dict(counts.dtypes)[by]}, {stats_schema}"
    )


def _trim_distributed(counts: DataFrame, by: str, threshold: float) -> list[DataFrame]:
    """Iteratively narrow each group's bounds and return the groups that converged in each pass."""
    ranges, active_group_count = checkpoint_and_count(
        counts.groupBy(by).agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("copies").alias("all_copies"),
        )
    )
    converged = []
    while active_group_count:
        stats = _with_range_stats(counts, ranges, active_group_count, by)
        margin = col("deviation") * threshold
        narrowed = stats.withColumns(
            {
                "low": greatest("least", (col("mean") - margin) * col("unit")),
                "high": least("greatest", (col("mean") + margin) * col("unit")),
            }
        )
        has_outliers = expr("low > least OR high < greatest")
        narrowed, active_group_count = checkpoint_and_count(narrowed, has_outliers)
        converged.append(
            narrowed.filter(~has_outliers).selectExpr(
                f"`{by}`",
                f"{len(converged)} AS passes",
                "kept_count",
                "all_copies - kept_count AS removed_count",
                "mean * unit AS mean",
            )
        )
        ranges = narrowed.filter(has_outliers).select(by, "low", "high", "all_copies")
    return converged


def _with_range_stats(
    counts: DataFrame, ranges: DataFrame, group_count: int, by: str
) -> DataFrame:
    """Add the ``mean`` and standard ``deviation`` of each range's values, divided by ``unit``.

    The deviation uses a second scan to avoid catastrophic cancellation between sums of squares.
    """

    def aggregate_in_range(bounds: DataFrame, *aggregates: str) -> DataFrame:
        inliers = null_safe_join(
            counts, broadcast_if_small(bounds, group_count), [by], "inner"
        )
        inliers = inliers.filter("value BETWEEN low AND high")
        return inliers.groupBy(*bounds.columns).agg(*map(expr, aggregates))

    ranges = ranges.selectExpr(
        "*", "coalesce(nullif(greatest(abs(low), abs(high)), 0), 1) AS unit"
    )
    stats = aggregate_in_range(
        ranges,
        "sum(copies) AS kept_count",
        "min(value) AS least",
        "max(value) AS greatest",
        "sum(value / unit * copies) / sum(copies) AS mean",
    )
    # The range may be far wider than the remaining values, so rescale to those values.
    scale_sql = "coalesce(nullif(greatest(abs(least), abs(greatest)), 0), 1)"
    stats = stats.withColumns(
        {"mean": expr(f"mean * unit / {scale_sql}"), "unit": expr(scale_sql)}
    )
    return aggregate_in_range(
        checkpoint(stats),
        "sqrt(sum(pow(value / unit - mean, 2) * copies) / sum(copies)) AS deviation",
    )
