"""Sketch-based approximate sales metrics, for when exact aggregation is too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from tallyloom.operators.sketches import approx_quantiles
from tallyloom.plans.sales.tables import Sales

PERCENTILES = (10, 25, 50, 75, 90, 99)


def approx_order_total_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of order totals, with a relative rank error of at most 1/10,000."""
    orders = Sales.open(spark, data_dir).orders_with_totals()
    return approx_quantiles(orders, "total_price", percentiles).toDF(
        "percentile", "order_count", "total_price"
    )


def approx_customers_per_product(
    spark: SparkSession, data_dir: str, *, relative_error: float = 0.02
) -> DataFrame:
    """Estimate the number of distinct customers who bought each product.

    Each partition emits one HyperLogLog sketch per product instead of the customer ids. A sketch
    depends only on the set of customers, so duplicates and row order do not affect it.
    """
    sales = Sales.open(spark, data_dir)
    order_customers = sales.orders.select("order_id", "customer_id").filter(
        "customer_id IS NOT NULL"
    )
    return (
        sales.ordered_products()
        .join(order_customers, "order_id")
        .groupBy("product_id")
        .agg(
            approx_count_distinct("customer_id", relative_error).alias(
                "customer_estimate"
            )
        )
    )
