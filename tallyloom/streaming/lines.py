"""Streaming jobs for sales line items. Orders and products are snapshots taken at job start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallyloom.execution import checkpoint
from tallyloom.operators.integrity import flag_orphans
from tallyloom.operators.lookups import prefilter_by_ids
from tallyloom.plans.sales.tables import Sales
from tallyloom.schemas import LINE_ITEMS, TableSpec
from tallyloom.sources.store import Append, TableChange, Store
from tallyloom.streaming.inputs import FILES_PER_BATCH, read_table_stream
from tallyloom.streaming.sink import start_stream, upsert

# Order ID ranges are assigned round-robin to the partitions of the totals table. A late line item
# rewrites one partition, which stays under a megabyte up to four billion orders.
IDS_PER_PARTITION = 2**16
MAX_PARTITIONS = 2**16

LINE_CHECKS = ("unknown_order", "unknown_product", "missing_quantity")

ORDER_TOTALS = TableSpec(
    "order_totals",
    {"order_id": "bigint", "line_count": "bigint", "total_price": "double"},
)
ACCEPTED_LINES = TableSpec("accepted_lines", LINE_ITEMS.columns)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    {**LINE_ITEMS.columns, **dict.fromkeys(LINE_CHECKS, "boolean"), "reason": "string"},
)


def start_order_totals(
    lines: DataFrame,
    sales: Sales,
    store: Store,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the line count and total of each known order that receives new line items.

    The state store holds line item IDs and running sums, so batches never reread earlier lines.
    """

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        updated_totals = checkpoint(batch_df)
        orders = prefilter_by_ids(sales.orders, updated_totals, "order_id")
        matched_totals = updated_totals.join(orders, "order_id", "left_semi")
        partition_expr = expr(f"order_id DIV {IDS_PER_PARTITION} % {MAX_PARTITIONS}")
        return [
            upsert(
                store, ORDER_TOTALS.name, matched_totals, ["order_id"], partition_expr
            )
        ]

    store.declare(ORDER_TOTALS)
    totals = sales.totals(lines.dropDuplicates(["line_item_id"]))
    return start_stream(
        totals, store, "order_totals", build_changes, every, state_partitions
    )


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain per-order totals in ``order_totals``, handling late and duplicate line items."""
    sales = Sales.open(spark, data_dir)
    store = Store(spark, output_dir)
    lines = read_table_stream(sales.store, LINE_ITEMS, incoming_dir, files_per_batch)
    start_order_totals(lines, sales, store, every, state_partitions).awaitTermination()
    return store.read(ORDER_TOTALS.name)


def start_line_validation(
    lines: DataFrame,
    sales: Sales,
    store: Store,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each new line to ``accepted_lines``, or to ``rejected_lines`` with its failed checks."""

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        batch_lines = checkpoint(batch_df)
        orders = prefilter_by_ids(sales.orders, batch_lines, "order_id")
        flagged = flag_orphans(batch_lines, orders, "order_id", "unknown_order")
        flagged = flag_orphans(flagged, sales.products, "product_id", "unknown_product")
        flagged = flagged.selectExpr("*", "quantity IS NULL AS missing_quantity")
        reasons_sql = ", ".join(
            f"IF({check}, '{check}', NULL)" for check in LINE_CHECKS
        )
        flagged = flagged.selectExpr(
            "*", f"nullif(concat_ws(', ', {reasons_sql}), '') AS reason"
        )
        return [Append(ACCEPTED_LINES.name, flagged, REJECTED_LINES.name)]

    store.declare(ACCEPTED_LINES, REJECTED_LINES)
    deduplicated = lines.dropDuplicates(["line_item_id"])
    return start_stream(
        deduplicated, store, "line_validation", build_changes, every, state_partitions
    )


def stream_line_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Validate incoming lines; return those with an unknown order or product or a null quantity."""
    sales = Sales.open(spark, data_dir)
    store = Store(spark, output_dir)
    lines = read_table_stream(sales.store, LINE_ITEMS, incoming_dir, files_per_batch)
    start_line_validation(
        lines, sales, store, every, state_partitions
    ).awaitTermination()
    return store.read(REJECTED_LINES.name).select("line_item_id", *LINE_CHECKS)
