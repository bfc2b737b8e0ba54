"""Deduplicate the subscription tables on their natural keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tallyloom.execution import checkpoint, shuffles_released
from tallyloom.operators.integrity import flag_duplicates
from tallyloom.operators.skew import broadcast_or_salted_join
from tallyloom.schemas import SUBSCRIBERS, SUBSCRIPTIONS, TableSpec
from tallyloom.sources.store import Append, Replace, Store


def catalog_key_repair(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate subscribers, then reassign and deduplicate their subscriptions.

    The smallest id is kept for each natural key; keys containing a null are never duplicates.
    Returns each removed or moved row with the id and final subscriber of the retained row.

    A single commit writes both repaired tables and three audit tables to the output.
    ``removed_subscribers`` and ``removed_subscriptions`` hold the removed rows with their original
    values and ``kept_id``, and ``moved_subscriptions`` holds the retained rows that were
    reassigned. An in-place repair appends to the audit tables instead of overwriting them.
    """
    source = Store(spark, data_dir)
    target = Store(spark, output_dir)
    subscribers = _with_canonical_id(source.read(SUBSCRIBERS.name), SUBSCRIBERS)
    duplicate_subscribers = subscribers.filter("kept_id IS NOT NULL")
    id_mapping = duplicate_subscribers.selectExpr("subscriber_id", "kept_id AS heir")
    remapped = broadcast_or_salted_join(
        source.read(SUBSCRIPTIONS.name),
        id_mapping,
        ["subscriber_id"],
        [SUBSCRIPTIONS.id_column],
    ).withColumns(
        {
            "former_id": col("subscriber_id"),
            "subscriber_id": coalesce("heir", "subscriber_id"),
        }
    )
    remapped = remapped.select(*SUBSCRIPTIONS.columns, "former_id")
    subscriptions = _with_canonical_id(remapped, SUBSCRIPTIONS)
    retained, removed = (
        subscriptions.filter(f"kept_id IS {null_check}")
        for null_check in ("NULL", "NOT NULL")
    )
    moved = retained.filter("subscriber_id != former_id").drop("kept_id")
    removed_originals = removed.withColumn("subscriber_id", col("former_id")).drop(
        "former_id"
    )

    audit_write = Append if target.folder.path == source.folder.path else Replace
    target.commit(
        Replace(
            SUBSCRIBERS.name, subscribers.filter("kept_id IS NULL").drop("kept_id")
        ),
        Replace(SUBSCRIPTIONS.name, retained.select(*SUBSCRIPTIONS.columns)),
        audit_write("removed_subscribers", duplicate_subscribers),
        audit_write("removed_subscriptions", removed_originals),
        audit_write("moved_subscriptions", moved),
    )
    return (
        _build_repair_report(
            duplicate_subscribers, SUBSCRIBERS, "removed", "kept_id", "kept_id"
        )
        .union(
            _build_repair_report(
                removed, SUBSCRIPTIONS, "removed", "kept_id", "subscriber_id"
            )
        )
        .union(
            _build_repair_report(
                moved, SUBSCRIPTIONS, "moved", SUBSCRIPTIONS.id_column, "subscriber_id"
            )
        )
    )


def _with_canonical_id(df: DataFrame, table: TableSpec) -> DataFrame:
    with shuffles_released(df.sparkSession):
        return checkpoint(
            flag_duplicates(df, table.natural_key, table.id_column, "kept_id")
        )


def _build_repair_report(
    df: DataFrame,
    table: TableSpec,
    action: str,
    kept_id_column: str,
    subscriber_id_column: str,
) -> DataFrame:
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.id_column} AS row_id",
        f"'{action}' AS action",
        f"{kept_id_column} AS kept_id",
        f"{subscriber_id_column} AS subscriber_id",
    )
