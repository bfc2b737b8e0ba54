"""Enforce referential integrity on the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tallyloom.execution import checkpoint
from tallyloom.operators.integrity import flag_orphans
from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.unions import union_by_name
from tallyloom.plans.sales.tables import Sales
from tallyloom.schemas import CUSTOMERS, EMPLOYEES, LINE_ITEMS, ORDER_HEADERS, PRODUCTS
from tallyloom.sources.store import Replace


def orphan_cascade_purge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Delete orphan orders and line items, cascading order deletes, and list the removed rows.

    The five sales tables are written to the output with no foreign key violations. Removed rows
    are saved in full, with a ``reason``, to ``removed_order_headers`` and ``removed_line_items``.
    """
    sales = Sales.open(spark, data_dir)
    orders = checkpoint(_classify_orders(sales))
    store = Sales.working_copy(
        spark, data_dir, output_dir, (CUSTOMERS, EMPLOYEES, PRODUCTS)
    ).store
    store.commit(
        Replace("order_headers", orders, rejects="removed_order_headers"),
        Replace(
            "line_items", _classify_lines(sales, orders), rejects="removed_line_items"
        ),
    )
    return union_by_name(
        store.read(f"removed_{table.name}").selectExpr(
            f"'{table.name}' AS table_name", f"{table.id_column} AS row_id", "reason"
        )
        for table in (ORDER_HEADERS, LINE_ITEMS)
    )


def _classify_orders(sales: Sales) -> DataFrame:
    orders = sales.orders
    flagged = flag_orphans(orders, sales.customers, "customer_id", "unknown_customer")
    flagged = flag_orphans(flagged, sales.employees, "employee_id", "unknown_employee")
    reason = when(col("unknown_customer"), "unknown_customer").when(
        col("unknown_employee"), "unknown_employee"
    )
    return flagged.select(*orders.columns, reason.alias("reason"))


def _classify_lines(sales: Sales, classified_orders: DataFrame) -> DataFrame:
    removal_flags = classified_orders.selectExpr(
        "order_id", "reason IS NOT NULL AS order_removed"
    )
    lines = join_aggregated(sales.lines, removal_flags, ["order_id"])
    lines = flag_orphans(lines, sales.products, "product_id", "unknown_product")
    reason = (
        when(expr("order_id IS NOT NULL AND order_removed IS NULL"), "unknown_order")
        .when(col("order_removed"), "removed_order")
        .when(col("unknown_product"), "unknown_product")
    )
    return lines.select(*LINE_ITEMS.columns, reason.alias("reason"))
