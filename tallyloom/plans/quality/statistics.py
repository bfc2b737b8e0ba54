"""Column profiling: incrementally maintained statistics, and key and dependency discovery."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, raise_error

from tallyloom.execution import (
    checkpoint_and_observe,
    run_concurrently,
    shuffles_released,
    tasks_sized_for,
)
from tallyloom.operators.column_sketches import (
    cumulative_summaries,
    summaries_to_statistics,
    summarise_columns,
)
from tallyloom.operators.dependencies import discover_dependencies
from tallyloom.operators.unions import union_by_name
from tallyloom.schemas import SALES_TABLES
from tallyloom.sources.store import Append, TableChange, Replace, Store, align_to_schema

INCREMENTAL_TABLES = ("order_headers", "line_items")

_CURRENT = "{}_statistics"
_HISTORY = "{}_statistics_history"
_APPENDED = "{}_deliveries"


def column_dependency_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = tuple(table.name for table in SALES_TABLES),
    allowed_percents: Sequence[int] = (0, 1),
) -> DataFrame:
    """Find the candidate keys and minimal functional dependencies of each table.

    A dependency holds if removing at most the allowed percentage of the distinct rows makes it
    true. Comparisons are null-safe. The dependent ``*`` stands for the whole row.
    """
    store = Store(spark, data_dir)

    def profile_table(name: str) -> DataFrame:
        dependencies = discover_dependencies(store.read(name), allowed_percents)
        return dependencies.select(lit(name).alias("table_name"), "*")

    row_counts = run_concurrently(spark, *(store.read(name).count for name in tables))
    with shuffles_released(spark), tasks_sized_for(spark, max(row_counts, default=0)):
        return union_by_name(
            run_concurrently(spark, *(partial(profile_table, name) for name in tables))
        )


def append_with_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    delivery: int,
    *,
    tables: Sequence[str] = INCREMENTAL_TABLES,
) -> DataFrame:
    """Append one delivery (a numbered batch) to a store and update the column statistics.

    Returns the statistics as of that delivery. Appending the same delivery again is a no-op.
    """
    source = Store(spark, data_dir)
    store = Store(spark, output_dir)
    delivery_id = lit(delivery)
    incoming = {
        name: source.read(name).withColumn("delivery", delivery_id) for name in tables
    }
    append_deliveries(store, incoming)
    return statistics_history(store, tables).filter(col("delivery") == delivery_id)


def append_deliveries(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Append rows tagged with a ``delivery`` id, skipping deliveries that were already appended.

    Statistics accumulate in ascending delivery order and include duplicate rows. The rows, the
    statistics and the delivery log are committed atomically, so they stay consistent on failure.
    Only the new rows are scanned, twice. Rows that predate a table's first delivery are scanned
    once, during that delivery; after that, all appends must go through this function.
    """
    plans = run_concurrently(
        store.spark, *(partial(_plan_append, store, *item) for item in tables.items())
    )
    if changes := [change for changes, _ in plans for change in changes]:
        notes = {_APPENDED.format(name): ids for name, (_, ids) in zip(tables, plans)}
        store.commit(*changes, notes=notes)


def statistics_history(store: Store, tables: Sequence[str]) -> DataFrame:
    """Return the cumulative statistics for each table, delivery and column."""
    return union_by_name(store.read(_HISTORY.format(name)) for name in tables)


def _plan_append(
    store: Store, name: str, rows: DataFrame
) -> tuple[list[TableChange], list[int]]:
    """Return the changes for one table's new deliveries and its updated list of delivery ids."""
    current_table = _CURRENT.format(name)
    history_table = _HISTORY.format(name)
    appended_ids = store.notes.get(_APPENDED.format(name), [])
    columns = (
        store.locate(name).columns
        if name in store
        else dict(rows.drop("delivery").dtypes)
    )
    delivery_id = coalesce(
        "delivery", raise_error(f"a row of {name} belongs to no delivery")
    )
    rows = align_to_schema(
        rows.withColumn("delivery", delivery_id), {**columns, "delivery": "int"}
    )
    rows = rows.filter(~col("delivery").isin(appended_ids))

    summaries = [summarise_columns(rows, list(columns), "delivery")]
    if name in store:
        summaries.append(_read_stored_summary(store, name))
    labelled = union_by_name(summaries).select(lit(name).alias("table_name"), "*")
    cumulative = cumulative_summaries(labelled, "table_name", "delivery").filter(
        "delivery IS NOT NULL"
    )
    cumulative, (new_ids,) = checkpoint_and_observe(cumulative, collect_set("delivery"))

    changes: list[TableChange] = []
    if new_ids or history_table not in store:
        changes.append(Append(history_table, summaries_to_statistics(cumulative)))
    if new_ids:
        latest = cumulative.filter(col("delivery") == max(new_ids)).select(
            "row_count", "columns"
        )
        changes += [Append(name, rows.drop("delivery")), Replace(current_table, latest)]
    return changes, [*appended_ids, *sorted(new_ids)]


def _read_stored_summary(store: Store, name: str) -> DataFrame:
    if _CURRENT.format(name) in store:
        return store.read(_CURRENT.format(name))
    rows = store.read(name)
    baseline = rows.withColumn("delivery", lit(None).cast("int"))
    return summarise_columns(baseline, rows.columns, "delivery")
