"""Standard sales reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tallyloom.execution import checkpoint_and_count
from tallyloom.operators.lookups import where_equal
from tallyloom.plans.sales.tables import Sales

# Successive limits on how many of the lowest order ids to scan before falling back to a full scan.
ORDERS_TRIED = (100, 100_000)


def first_order_totals(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the totals of the first ``count`` orders that have a line item for a known product.

    Starts with the lowest order ids and reads only the line items in that id range. The range
    is widened if too few of its orders qualify.
    """
    sales = Sales.open(spark, data_dir)
    for limit in (limit for limit in ORDERS_TRIED if limit > count):
        lowest_ids = sales.orders.select("order_id").orderBy("order_id").limit(limit)
        id_count, *bounds = lowest_ids.selectExpr(
            "count(*)", "min(order_id)", "max(order_id)"
        ).first()
        in_range = col("order_id").between(*map(lit, bounds))
        totals, match_count = checkpoint_and_count(_totals_where(sales, in_range))
        if match_count >= count or id_count < limit:
            break
    else:
        totals = _totals_where(sales, lit(True))
    return totals.orderBy("order_id").limit(count)


def customer_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean order total, or null if they have no order with a total."""
    sales = Sales.open(spark, data_dir)
    averages = (
        sales.orders_with_totals()
        .groupBy("customer_id")
        .agg(avg("total_price").alias("average_total_price"))
    )
    customers = sales.customers.select("customer_id", "customer_name")
    return customers.join(averages, "customer_id", "left")


def busy_employees(
    spark: SparkSession, data_dir: str, *, more_than: int = 5
) -> DataFrame:
    """Return employees whose order count exceeds ``more_than``, along with that count."""
    sales = Sales.open(spark, data_dir)
    counts = sales.orders.groupBy("employee_id").agg(F.count("*").alias("order_count"))
    employees = sales.employees.select("employee_id", "first_name", "last_name")
    return employees.join(counts.filter(col("order_count") > more_than), "employee_id")


def cheapest_products(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the cheapest products with a non-null price, ranked from 1 by price and then id."""
    return Sales.open(spark, data_dir).cheapest_products(count)


def order_line_listing(spark: SparkSession, data_dir: str, order_id: int) -> DataFrame:
    """Return one order's deduplicated line items with their quantities and product names."""
    sales = Sales.open(spark, data_dir)
    lines = where_equal(sales.exported_lines, {"order_id": order_id}).distinct()
    enriched = lines.join(sales.products, "product_id")
    return enriched.select("line_item_id", "quantity", "product_name")


def _totals_where(sales: Sales, chosen: Column) -> DataFrame:
    """Return the ``total_price`` of existing orders whose ids match the ``chosen`` predicate."""
    totals = sales.totals(sales.exported_lines.filter(chosen).distinct()).drop(
        "line_count"
    )
    return totals.join(sales.orders.filter(chosen), "order_id", "left_semi")
