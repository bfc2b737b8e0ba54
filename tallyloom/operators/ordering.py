"""Row indexing and positional operators. DataFrames are unordered, so each takes a sort order.

``order`` must uniquely identify every row. This makes positions deterministic and lets the sort
spread a skewed value, such as one in a third of the rows, across many partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from tallyloom.execution import checkpoint, run_concurrently
from tallyloom.operators.unions import union_by_name

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


class IndexedRows(NamedTuple):
    """A DataFrame with a row index column, and its row count."""

    rows: DataFrame
    row_count: int


def number_rows(
    rows: DataFrame, order: Order, name: str = "row_index", start: int = 0
) -> IndexedRows:
    """Number rows consecutively from ``start`` without shuffling them into a single partition.

    The rows are globally sorted and checkpointed, which fixes each row's partition and offset even
    if an executor is lost later. A row's index is its offset plus the sizes of the preceding
    partitions, and only those sizes are collected to the driver.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    start_indices = list(accumulate(ordered_sizes, initial=start))
    # Encode the offsets as JSON so they form a single literal regardless of the partition count.
    offsets = from_json(lit(json.dumps(start_indices)), "array<bigint>")
    row_offset = col(name).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return IndexedRows(
        sorted_df.withColumn(name, offsets[partition_id] + row_offset),
        sum(sizes.values()),
    )


def with_row_index(
    rows: DataFrame, order: Order, name: str = "row_index", start: int = 0
) -> DataFrame:
    """Add each row's position in ``order``. See ``number_rows``."""
    return number_rows(rows, order, name, start).rows


def head(
    rows: DataFrame, order: Order, n: int = 5, name: str = "row_index"
) -> DataFrame:
    """Return the first ``n`` rows with their positions. Each partition emits only its top ``n``."""
    # Spark warns about unpartitioned windows, but this one runs after the limit.
    position = row_number().over(Window.orderBy(*order)).cast("bigint") - 1
    return rows.orderBy(*order).limit(n).withColumn(name, position)


def tail(
    rows: DataFrame, order: Sequence[str], n: int = 5, name: str = "row_index"
) -> DataFrame:
    """Return the last ``n`` rows by the ascending ``order`` columns, with their positions."""
    reversed_df = head(rows, [desc(column) for column in order], n, name)
    last_position = rows.selectExpr("count(*) - 1").scalar()
    return reversed_df.withColumn(name, last_position - col(name)).orderBy(name)


def rows_at(rows: DataFrame, order: Order, positions: Sequence[int]) -> DataFrame:
    """Return the row at each distinct position, with the requested position in ``row_position``.

    Positions are zero-based, or count from the end if negative. Out-of-range ones are ignored.
    """
    indexed_df, row_count = number_rows(rows, order, "_index")
    signed_indices = array("_index", col("_index") - row_count)
    return (
        indexed_df.withColumn("row_position", explode(signed_indices))
        .filter(col("row_position").isin(list(positions)))
        .drop("_index")
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Order, n: int, name: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1 in the column ``name``.

    Spark limits every partition to ``n`` rows per group before the shuffle, so no single task
    receives all the rows of a skewed group.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= n)


def join_by_position(
    left_df: DataFrame, left_order: Order, right_df: DataFrame, right_order: Order
) -> DataFrame:
    """Full outer join two DataFrames on row position.

    ``row_index`` runs to the end of the longer side. ``status`` is ``paired``, ``no_value`` past
    the end of ``right_df``, or ``no_row`` past the end of ``left_df``.
    """
    left, right = run_concurrently(
        left_df.sparkSession,
        partial(number_rows, left_df, left_order),
        partial(number_rows, right_df, right_order),
    )
    unmatched_status = "no_value" if left.row_count > right.row_count else "no_row"
    matched_count = min(left.row_count, right.row_count)
    status = when(col("row_index") < matched_count, "paired").otherwise(
        unmatched_status
    )
    return left.rows.join(right.rows, "row_index", "full").withColumn("status", status)


def concat_with_index(
    dfs: Sequence[DataFrame], order: Order, name: str = "row_index"
) -> DataFrame:
    """Union DataFrames by column name and add a zero-based row index.

    Rows are numbered by their DataFrame's position in ``dfs``, then by ``order``.
    """
    tagged_dfs = [df.withColumn("_part", lit(index)) for index, df in enumerate(dfs)]
    return with_row_index(union_by_name(tagged_dfs), ["_part", *order], name).drop(
        "_part"
    )
