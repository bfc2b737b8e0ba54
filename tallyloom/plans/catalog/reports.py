"""Subscription summaries by magazine and publisher, and renewal notices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tallyloom.execution import checkpoint
from tallyloom.functions.dates import iso_date, long_date_text
from tallyloom.functions.text import greeting
from tallyloom.operators.grouping import aggregate_by_key
from tallyloom.sources.csv_files import export_csv
from tallyloom.sources.store import Store

REPORT_DATE = date(2025, 1, 1)


def subscription_summary_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    price: int = 1,
    quantity: int = 1,
) -> DataFrame:
    """Export subscription counts and totals per magazine as CSV, for known subscribers only.

    The catalogue has no prices, so every subscription uses the same ``price`` and ``quantity``.
    The CSV is written to ``subscription_summary`` in the output folder, sorted by magazine name.
    Its count column is named after the counted column, ``subscription_id``.
    """
    store = Store(spark, data_dir)
    subscriptions = (
        store.read("subscriptions")
        .join(store.read("subscribers"), "subscriber_id", "left_semi")
        .withColumns({"price": lit(price), "quantity": lit(quantity)})
        .withColumn("total", expr("price * quantity"))
    )
    aggregations = {"subscription_id": "count", "total": "sum"}
    magazines = store.read("magazines").selectExpr(
        "magazine_id", "name AS magazine_name"
    )
    summary = checkpoint(
        aggregate_by_key(
            subscriptions, "magazine_id", aggregations, order="subscription_id"
        ).join(magazines, "magazine_id")
    )
    folder = Store(spark, output_dir).folder.child("subscription_summary")
    export_csv(summary, folder, ["magazine_name", "magazine_id"])
    return summary.withColumnRenamed("subscription_id", "subscription_count")


def publisher_subscription_summary(
    spark: SparkSession, data_dir: str, *, as_of_date: date = REPORT_DATE
) -> DataFrame:
    """Count magazines, active readers, and active, expired and undated subscriptions per publisher.

    A subscription is active up to and including its expiration date.
    """
    store = Store(spark, data_dir)
    magazines = store.read("magazines").select("magazine_id", "publisher_id")
    magazine_counts = magazines.groupBy("publisher_id").agg(
        count("*").alias("magazine_count")
    )
    status_counts = (
        store.read("subscriptions")
        .withColumn("active", iso_date("expiration_date") >= lit(as_of_date))
        .join(magazines, "magazine_id")
        .groupBy("publisher_id")
        .agg(
            expr("count_if(active) AS active_count"),
            expr("count_if(NOT active) AS expired_count"),
            expr("count_if(active IS NULL) AS undated_count"),
            expr("count(DISTINCT IF(active, subscriber_id, NULL)) AS active_readers"),
        )
    )
    return (
        store.read("publishers")
        .withColumnRenamed("name", "publisher_name")
        .join(magazine_counts, "publisher_id", "left")
        .join(status_counts, "publisher_id", "left")
        .fillna(0)
    )


def renewal_notices(
    spark: SparkSession, data_dir: str, *, month: date = REPORT_DATE
) -> DataFrame:
    """Return a greeting and long-form expiry date for each subscription expiring in ``month``."""
    store = Store(spark, data_dir)
    # A string prefix filter is pushed down to the Parquet scan; a filter on the parsed date is not.
    expires_in_month = col("expiration_date").startswith(
        f"{month.year:04d}-{month.month:02d}-"
    )
    expiring = (
        store.read("subscriptions")
        .filter(expires_in_month)
        .withColumn("expires", iso_date("expiration_date"))
        .filter("expires IS NOT NULL")
    )
    magazines = store.read("magazines").selectExpr(
        "magazine_id", "name AS magazine_name"
    )
    return (
        expiring.join(store.read("subscribers"), "subscriber_id")
        .join(magazines, "magazine_id")
        .select(
            "subscription_id",
            greeting("name").alias("greeting"),
            "address",
            "magazine_name",
            long_date_text("expires").alias("expires_on"),
        )
    )
