"""Sales broken down by month, country, employee and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, desc, expr, substring, when

from tallyloom.functions.dates import iso_date
from tallyloom.functions.text import normalise
from tallyloom.operators.ordering import top_n_per_group
from tallyloom.operators.skew import hot_keys, salted_join
from tallyloom.operators.statistics import describe
from tallyloom.plans.sales.tables import Sales
from tallyloom.sources.store import Replace, Store


def order_line_facts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a fact table of line items with their order, product, customer, employee and amount.

    Line items without a matching order or product are dropped. An unmatched customer or employee
    only leaves that name null. Each run overwrites the table ``order_line_facts``.
    """
    sales = Sales.open(spark, data_dir)
    employees = sales.employees.selectExpr(
        "employee_id", "last_name AS employee_last_name"
    )
    # Look up names once per order rather than once per line item.
    orders = sales.orders.withColumn("order_date", iso_date("order_date"))
    for dimension in (
        sales.customers.select("customer_id", "customer_name"),
        employees,
    ):
        join_keys = dimension.columns[:1]
        orders = salted_join(
            orders,
            dimension,
            join_keys,
            ["order_id"],
            hot=hot_keys(sales.orders, join_keys),
        )
    facts = (
        sales.lines.join(orders, "order_id")
        .join(sales.products, "product_id")
        .selectExpr(
            "line_item_id",
            "order_id",
            "order_date",
            "customer_id",
            "customer_name",
            "employee_id",
            "employee_last_name",
            "product_name",
            "quantity",
            "price * quantity AS amount",
        )
    )
    store = Store(spark, output_dir)
    store.commit(Replace("order_line_facts", facts))
    return store.read("order_line_facts")


def monthly_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and mean order total per month and customer country.

    Every order with a total is included: unparseable dates are grouped under the month
    ``unknown``, and a missing country or customer under the country ``UNKNOWN``.
    """
    sales = Sales.open(spark, data_dir)
    month = when(iso_date("order_date").isNotNull(), substring("order_date", 1, 7))
    return (
        sales.orders_with_totals()
        .filter("total_price IS NOT NULL")
        .join(_customer_countries(sales), "customer_id", "left")
        .groupBy(
            month.otherwise("unknown").alias("order_month"),
            expr("coalesce(country, 'UNKNOWN') AS country"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_price").alias("revenue"),
            avg("total_price").alias("average_total"),
        )
    )


def employee_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order and customer counts, revenue and exact median order total per employee."""
    sales = Sales.open(spark, data_dir)
    counts = sales.orders.groupBy("employee_id").agg(
        F.count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
    )
    revenue_stats = describe(
        sales.orders_with_totals(), "total_price", ["employee_id"]
    ).selectExpr("employee_id", "total AS revenue", "median AS median_total")
    return (
        sales.employees.select("employee_id")
        .join(counts, "employee_id", "left")
        .join(revenue_stats, "employee_id", "left")
        .fillna(0, ["order_count", "customer_count", "revenue"])
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top products by units sold, net of returns, in each customer country."""
    sales = Sales.open(spark, data_dir)
    order_countries = sales.orders.join(_customer_countries(sales), "customer_id")
    units = (
        sales.lines.filter("quantity IS NOT NULL")
        .join(order_countries.select("order_id", "country"), "order_id")
        .groupBy("country", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(sales.products, "product_id")
    )
    top = top_n_per_group(
        units, ["country"], [desc("units"), "product_id"], count, "sales_rank"
    )
    return top.select("country", "sales_rank", "product_id", "product_name", "units")


def _customer_countries(sales: Sales) -> DataFrame:
    """Return each customer's normalised country, excluding null and empty values."""
    countries = sales.customers.select(
        "customer_id", normalise("country").alias("country")
    )
    return countries.filter("country != ''")
