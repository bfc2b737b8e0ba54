"""Customer purchasing behaviour: market basket analysis and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, months_between, substring, trunc

from tallyloom.execution import prevent_inlining
from tallyloom.functions.dates import iso_date
from tallyloom.operators.cooccurrence import build_baskets, top_cooccurring_items
from tallyloom.plans.sales.tables import Sales


def products_bought_together(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top co-occurring products for each product, with confidence and lift.

    A product counts once per order regardless of quantity. Unknown orders and products are
    excluded. Basket size is not capped, and ties are broken by the smaller id.
    """
    sales = Sales.open(spark, data_dir)
    lines = sales.exported_lines.join(sales.products, "product_id", "left_semi")
    order_ids = sales.orders.selectExpr("order_id AS basket")
    baskets = build_baskets(lines, "order_id", "product_id").join(
        order_ids, "basket", "left_semi"
    )
    return top_cooccurring_items(baskets, count).toDF(
        "product_id",
        "companion_rank",
        "companion_id",
        "shared_orders",
        "confidence",
        "lift",
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Only orders with a known customer and a valid yyyy-MM-dd date are included. They are
    pre-aggregated to one row per customer and month, which limits skew from high-volume customers.
    """
    sales = Sales.open(spark, data_dir)
    monthly_orders = (
        sales.orders.withColumn(
            "month", prevent_inlining(trunc(iso_date("order_date"), "month"))
        )
        .filter("month IS NOT NULL")
        .groupBy("customer_id", "month")
        .count()
        .join(sales.customers, "customer_id", "left_semi")
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    activity = monthly_orders.groupBy("cohort", "month").agg(
        F.sum("count").alias("order_count"), F.count("*").alias("active_customers")
    )
    # The whole cohort is active in its first month, so the maximum active count is its size.
    return activity.select(
        substring(col("cohort").cast("string"), 1, 7).alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "order_count",
        "active_customers",
        F.max("active_customers")
        .over(Window.partitionBy("cohort"))
        .alias("cohort_size"),
    ).withColumn("retention", expr("active_customers / cohort_size"))
