"""Per-product sales summaries, exported in full or updated incrementally by delivery."""

from __future__ import annotations

import math
from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    collect_set,
    expr,
    isnull,
    lead,
    year,
)

from tallyloom.execution import checkpoint
from tallyloom.functions.dates import iso_date
from tallyloom.operators.unions import union_by_name
from tallyloom.plans.sales.tables import Sales
from tallyloom.schemas import TableSpec
from tallyloom.sources.csv_files import export_csv
from tallyloom.sources.store import Append, Replace, Store

SUMMARY = TableSpec(
    "product_summary",
    {
        "product_id": "bigint",
        "line_count": "bigint",
        "units": "bigint",
        "total": "double",
    },
)
HISTORY = TableSpec("product_summary_history", {"delivery": "int", **SUMMARY.columns})
MERGED_DELIVERIES = "merged_deliveries"
UNDATED_DELIVERY = 0


def product_summary_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the line count and sales total of each sold product as CSV, sorted by name.

    The export is written to ``product_summary`` in the output directory.
    """
    sales = Sales.open(spark, data_dir)
    summary = checkpoint(
        aggregate_lines(sales.lines)
        .join(sales.products, "product_id")
        .selectExpr(
            "product_id",
            "line_count",
            "coalesce(units * price, 0) AS total",
            "product_name",
        )
    )
    export_dir = Store(spark, output_dir).folder.child("product_summary")
    export_csv(summary, export_dir, [asc_nulls_last("product_name"), "product_id"])
    return summary


def product_summary_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_commits: int = 16,
) -> DataFrame:
    """Build the stored product summary incrementally, with one delivery per order year.

    Line items without a dated order form delivery 0. Returns a snapshot of each product after
    every delivery that affected it. Reruns skip deliveries that are already merged.

    Mistyped dates can produce thousands of deliveries. Consecutive deliveries are then batched so
    that the summary is rewritten at most ``max_commits`` times. Batching does not affect results.
    """
    sales = Sales.open(spark, data_dir)
    years = sales.orders.select(
        "order_id", year(iso_date("order_date")).alias("delivery")
    )
    lines = sales.lines.join(years, "order_id", "left").fillna(
        UNDATED_DELIVERY, "delivery"
    )
    # Aggregate all deliveries in a single scan. There are at most 10,000, one per year.
    aggregates = checkpoint(aggregate_lines(lines, "delivery"))
    deliveries = sorted(aggregates.agg(collect_set("delivery")).first()[0])

    store = Store(spark, output_dir)
    store.declare(SUMMARY, HISTORY)
    products = sales.products
    for batch in batched(deliveries, math.ceil(len(deliveries) / max_commits) or 1):
        merge_deliveries(store, batch, aggregates, products)
    return store.read(HISTORY.name)


def aggregate_lines(lines: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate deduplicated line items into ``line_count`` and ``units`` per product."""
    return lines.groupBy(*group_by, "product_id").agg(
        expr("count(*) AS line_count"), expr("coalesce(sum(quantity), 0) AS units")
    )


def merge_deliveries(
    store: Store,
    deliveries: Collection[int],
    aggregates: DataFrame,
    products: DataFrame,
) -> list[int]:
    """Merge the ``aggregate_lines`` output for ``deliveries`` into the summary, in ascending order.

    Returns the newly merged deliveries. The summary, its per-delivery history and the list of
    merged deliveries are committed atomically, so an interrupted run cannot lose or double-count
    a delivery. Previously merged line items are not reread.
    """
    merged = store.notes.get(MERGED_DELIVERIES, [])
    pending = sorted(set(deliveries) - set(merged))
    if not pending:
        return pending
    store.declare(SUMMARY, HISTORY)
    # Each product's stored row (null delivery) sorts first, followed by one row per delivery.
    running_window = Window.partitionBy("product_id").orderBy(
        asc_nulls_first("delivery")
    )
    snapshots = checkpoint(
        union_by_name(
            [store.read(SUMMARY.name), aggregates.filter(col("delivery").isin(pending))]
        )
        .select(
            "product_id",
            "delivery",
            F.sum("line_count").over(running_window).alias("line_count"),
            F.sum("units").over(running_window).alias("units"),
            isnull(lead("delivery").over(running_window)).alias("is_latest"),
        )
        .join(products.select("product_id", "price"), "product_id")
        .selectExpr("*", "coalesce(units * price, 0) AS total")
    )
    store.commit(
        Replace(SUMMARY.name, snapshots.filter("is_latest").select(*SUMMARY.columns)),
        Append(HISTORY.name, snapshots.filter("delivery IS NOT NULL")),
        notes={MERGED_DELIVERIES: [*merged, *pending]},
    )
    return pending
