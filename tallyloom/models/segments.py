"""Customer segmentation by ordering behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, datediff, expr, floor, lit, when

from tallyloom.execution import checkpoint, checkpoint_and_count
from tallyloom.functions.dates import iso_date
from tallyloom.plans.sales.tables import Sales

AS_OF = date(2025, 1, 1)
FEATURES = ("ln(order_count)", "idle_days", "active_days")
SEED = 7

# Grid cell width in standard deviations. Customers in the same cell form one training point.
GRID_STEP = 0.1


def customer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers by order frequency, recency and length of order history.

    Only orders dated before ``as_of`` are used. The standardised features are pre-aggregated into
    weighted grid cells, so k-means iterations do not rescan every customer.
    """
    features_df = checkpoint(compute_order_features(Sales.open(spark, data_dir), as_of))
    scaled_cols = _standardised_features(features_df)
    centroid = array_to_vector(array(*map(avg, scaled_cols)))
    cells, cell_count = checkpoint_and_count(
        features_df.groupBy(*(floor(col / GRID_STEP) for col in scaled_cols))
        .agg(centroid.alias("features"), count("*").alias("customers"))
        .select("features", "customers")
    )
    if cell_count < 2:
        return features_df.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=segments,
        weightCol="customers",
        predictionCol="segment",
        tol=GRID_STEP / 10,
        seed=SEED,
    )
    vectors = features_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    return kmeans.fit(cells).transform(vectors).drop("features")


def compute_order_features(sales: Sales, as_of: date) -> DataFrame:
    """Compute each customer's order count, days since last order, and first-to-last order span.

    Only known customers with orders dated before ``as_of`` are included.
    """
    order_date = iso_date("order_date")
    return (
        sales.orders.withColumn("day", when(order_date < lit(as_of), order_date))
        .groupBy("customer_id")
        .agg(
            count("day").alias("order_count"),
            datediff(lit(as_of), F.max("day")).alias("idle_days"),
            datediff(F.max("day"), F.min("day")).alias("active_days"),
        )
        .filter("order_count > 0")
        .join(sales.customers.select("customer_id"), "customer_id")
    )


def _standardised_features(features_df: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    moments = features_df.selectExpr(
        *(
            f"struct(avg({feature}), coalesce(stddev_pop({feature}), 0))"
            for feature in FEATURES
        )
    )
    return [
        (expr(feature) - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, moments.first())
    ]
