"""Batch insert-if-absent with the same result as applying the requests sequentially."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from tallyloom.execution import NARROW_ROWS_PER_TASK, checkpoint, checkpoint_and_count
from tallyloom.operators.lookups import prefilter_by_keys
from tallyloom.operators.ordering import with_row_index
from tallyloom.operators.skew import hot_keys
from tallyloom.operators.unions import union_by_name

INSERTED = "inserted"
EXISTS = "exists"
REJECTED = "rejected"

# Up to this many groups are numbered in a single task, which avoids a distributed sort.
MAX_GROUPS_PER_TASK = 200_000


def insert_if_absent(
    requests_df: DataFrame,
    existing_df: DataFrame,
    *,
    key: Sequence[str],
    id_column: str,
    highest_id: int,
    invalid: Column,
    refused: Column | None = None,
    order: str = "request_id",
) -> DataFrame:
    """Resolve insert requests as if applied sequentially by the unique ``order`` column.

    ``refused`` and ``invalid`` evaluate to a rejection reason or null. A refused request is always
    rejected. Any other gets status ``exists`` if an existing or previously inserted row has its
    ``key`` (keys containing a null never match). Otherwise it is rejected if invalid, or inserted.

    Adds ``status``, ``reason`` and ``id_column``, which is the smallest id with that key or a new
    id. New ids are assigned consecutively after ``highest_id``, in request order.

    Only the first valid request for a key can insert it, so a single aggregation by key resolves
    the whole batch, and requests with duplicate keys are combined before the shuffle.
    """
    refused = lit(None) if refused is None else refused
    key_not_null = expr(" AND ".join(f"`{column}` IS NOT NULL" for column in key))
    # Refused and null-key requests never match, so each gets its own group.
    singleton_id = when(refused.isNotNull() | ~key_not_null, col(order))
    batch_df, request_count = checkpoint_and_count(
        requests_df.withColumns(
            {"reason": coalesce(refused, invalid), "_apart": singleton_id}
        )
    )
    existing_df = prefilter_by_keys(existing_df, batch_df, request_count, key)
    group_key = struct(*key, "_apart")

    combined_df = union_by_name(
        [
            existing_df.select(*key, col(id_column).alias("_holder")),
            batch_df.select(
                *key,
                "_apart",
                expr(f"IF(reason IS NULL, `{order}`, NULL) AS _first"),
                expr("true AS _asked"),
            ),
        ]
    )
    groups_df = (
        combined_df.groupBy(*key, "_apart")
        .agg(
            expr("min(_holder) AS _holder"),
            expr("IF(min(_holder) IS NULL, min(_first), NULL) AS _first"),
            expr("any(_asked) AS _asked"),
        )
        .filter("_asked")
        .select(group_key.alias("_group"), "_holder", "_first")
    )
    groups_df = _assign_new_ids(groups_df, request_count, highest_id + 1)

    result_columns = {
        id_column: expr(f"coalesce(_holder, IF(`{order}` >= _first, _new_id, NULL))"),
        "status": when(expr(f"`{order}` = _first"), INSERTED)
        .when(expr(f"_holder IS NOT NULL OR `{order}` > _first"), EXISTS)
        .otherwise(REJECTED),
    }
    return checkpoint(
        batch_df.join(groups_df, group_key == col("_group"))
        .withColumns(result_columns)
        .withColumn("reason", when(col("status") == REJECTED, col("reason")))
        .drop("_apart", "_group", "_holder", "_first", "_new_id")
    )


def reject_conflicting_ids(
    df: DataFrame, existing_df: DataFrame, id_column: str, order: str
) -> DataFrame:
    """Add a rejection ``reason`` for missing, existing or duplicate ids, or null for valid ones.

    Among rows with the same new id, the first by the unique ``order`` column is accepted. Rows are
    checked against the existing ids in a single shuffle. Rows with a hot id, which would overload
    one task, skip the shuffle and get that id's first occurrence through a broadcast join.
    """
    df, row_count = checkpoint_and_count(df)
    existing_ids_df = existing_df.select(id_column).dropna()
    # Prefiltering the existing ids costs more than it saves unless they outnumber the new rows.
    if existing_df.count() > row_count:
        existing_ids_df = prefilter_by_keys(existing_ids_df, df, row_count, [id_column])
    combined_df = union_by_name([df, existing_ids_df])
    id_aggs = {"_first": F.min(order), "_stored": bool_or(isnull(order))}

    hot_hashes = list(hot_keys(df, [id_column]))
    is_hot = F.hash(id_column).isin(hot_hashes)
    non_hot_df = combined_df.filter(~is_hot)
    num_partitions = row_count // NARROW_ROWS_PER_TASK
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        non_hot_df = non_hot_df.repartition(num_partitions, id_column)
    id_window = Window.partitionBy(id_column)
    annotated_df = non_hot_df.withColumns(
        {name: agg.over(id_window) for name, agg in id_aggs.items()}
    )
    if hot_hashes:
        aliased_aggs = (agg.alias(name) for name, agg in id_aggs.items())
        hot_stats_df = broadcast(
            combined_df.filter(is_hot).groupBy(id_column).agg(*aliased_aggs)
        )
        annotated_df = annotated_df.unionByName(
            df.filter(is_hot).join(hot_stats_df, id_column, "left")
        )
    reason = (
        when(isnull(id_column), f"{id_column} is missing")
        .when(col("_stored"), f"{id_column} is already stored")
        .when(col(order) > col("_first"), f"{id_column} repeats an earlier row")
    )
    return annotated_df.filter(isnotnull(order)).select(
        *df.columns, reason.alias("reason")
    )


def _assign_new_ids(
    groups_df: DataFrame, max_group_count: int, first_id: int
) -> DataFrame:
    """Assign a ``_new_id`` to each group that inserts a row, ordered by its first valid request."""
    if max_group_count <= MAX_GROUPS_PER_TASK:
        insert_window = Window.partitionBy(isnull("_first")).orderBy("_first")
        offset = row_number().over(insert_window).cast("bigint") - 1
        return groups_df.withColumn("_new_id", first_id + offset)
    groups_df = checkpoint(groups_df)
    numbered_df = with_row_index(
        groups_df.filter("_first IS NOT NULL"), ["_first"], "_new_id", first_id
    )
    return union_by_name([numbered_df, groups_df.filter("_first IS NULL")])
