"""Read-only audits of unique keys, foreign keys, required values and hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, lower, when

from tallyloom.functions.text import strip
from tallyloom.operators.integrity import (
    find_foreign_key_violations,
    find_unreferenced_parents,
    flag_orphans,
    duplicate_key_stats,
    count_missing_values,
)
from tallyloom.operators.profile import profile_columns
from tallyloom.operators.sketches import approx_frequent_values
from tallyloom.operators.unions import union_by_name
from tallyloom.plans.catalog.intake import REQUEST_KINDS
from tallyloom.plans.sales.intake import ORDER_LOG
from tallyloom.plans.sales.tables import Sales
from tallyloom.schemas import CATALOG_TABLES, SALES_TABLES, STAFF_RECORDS, TableSpec
from tallyloom.sources.store import Store, read_table

AUDITED_TABLES = SALES_TABLES + CATALOG_TABLES
PROFILED_TABLES = (*SALES_TABLES, STAFF_RECORDS)

# Join keys where data skew affects other jobs.
JOIN_KEYS = {
    "line_items": ["product_id"],
    "order_headers": ["customer_id", "employee_id"],
    "subscriptions": ["magazine_id"],
}


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every foreign key violation with its child row and missing parent id."""
    store = Store(spark, data_dir)

    def find_violations(table: TableSpec) -> DataFrame:
        parents = {
            key: store.read(parent) for key, parent in table.foreign_keys.items()
        }
        children = store.read(table.name)
        violations = find_foreign_key_violations(
            children, table.id_column, parents, table.repeats_rows
        )
        return violations.select(lit(table.name).alias("child_table"), "*")

    return union_by_name(
        find_violations(table) for table in AUDITED_TABLES if table.foreign_keys
    )


def unreferenced_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreferenced customers, employees, orders and products, which inner joins drop."""
    store = Store(spark, data_dir)
    return union_by_name(
        find_unreferenced_parents(
            store.read(parent), store.read(table.name), key
        ).selectExpr(f"'{parent}' AS table_name", f"{key} AS row_id")
        for table in SALES_TABLES
        for key, parent in table.foreign_keys.items()
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate counts for each table's id and natural key."""
    store = Store(spark, data_dir)
    return union_by_name(
        duplicate_key_stats(store.read(table.name), key).selectExpr(
            f"'{table.name}' AS table_name", f"'{','.join(key)}' AS key_columns", "*"
        )
        for table in AUDITED_TABLES
        for key in ((table.id_column,), table.natural_key)
        if key
    )


def not_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each required column and report the first affected row."""
    store = Store(spark, data_dir)
    return union_by_name(
        count_missing_values(
            store.read(table.name), table.required, table.id_column
        ).selectExpr(f"'{table.name}' AS table_name", "*")
        for table in AUDITED_TABLES
        if table.required
    )


def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and non-null counts of each sales and staff table."""
    store = Store(spark, data_dir)
    return union_by_name(
        profile_columns(store.read(table.name)).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in PROFILED_TABLES
    )


def unhandled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose ``kind`` no intake job handles, which would otherwise go unnoticed.

    ``likely_kind`` is set when the kind differs from a known one only by case or whitespace.
    """
    known_kinds = [ORDER_LOG.kind, *(kind.name for kind in REQUEST_KINDS)]
    normalised = lower(strip("kind"))
    return (
        read_table(spark, data_dir, "intake_requests")
        .filter(isnull("kind") | ~col("kind").isin(known_kinds))
        .select(
            "request_id",
            "kind",
            when(normalised.isin(known_kinds), normalised).alias("likely_kind"),
        )
        .distinct()
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.01
) -> DataFrame:
    """Estimate row counts for join key values whose fraction of the table exceeds ``threshold``."""
    store = Store(spark, data_dir)
    return union_by_name(
        approx_frequent_values(store.read(table), columns, threshold).selectExpr(
            f"'{table}.' || column_name AS key_column",
            "value AS key_value",
            "row_estimate",
        )
        for table, columns in JOIN_KEYS.items()
    )


def join_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise all line items by outcome: counted in an order total, or the exclusion reason."""
    sales = Sales.open(spark, data_dir)
    prices = sales.products.selectExpr("product_id", "price", "true AS known_product")
    lines = flag_orphans(sales.lines, sales.orders, "order_id", "unknown_order")
    outcome = (
        when(isnull("order_id"), "null_order")
        .when(col("unknown_order"), "unknown_order")
        .when(isnull("product_id"), "null_product")
        .when(isnull("known_product"), "unknown_product")
        .when(isnull("price"), "no_price")
        .when(isnull("quantity"), "no_quantity")
        .otherwise("counted")
    )
    return (
        lines.join(prices, "product_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            expr("count(*) AS line_count"),
            expr("coalesce(sum(quantity), 0) AS units"),
            expr("coalesce(sum(price * quantity), 0) AS amount"),
        )
    )
