"""Product recommendations based on the purchases of similar customers."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    lead,
    least,
    lit,
    row_number,
)

from tallyloom.execution import checkpoint, prevent_inlining, tasks_sized_for
from tallyloom.functions.dates import iso_date
from tallyloom.operators.ordering import number_rows
from tallyloom.operators.skew import broadcast_or_salted_join
from tallyloom.plans.sales.tables import Sales
from tallyloom.sources.literals import create_empty_df
from tallyloom.sources.store import Replace, Store

TRAIN_CUTOFF = date(2024, 7, 1)
NUM_CLUSTERS = 32

_ALS_RANK = 16
_MAX_ITER = 5
_SEED = 7
_VECTORS_PER_BLOCK = 200_000
# An extra cluster containing every customer. Its top products are the best-seller baseline.
_GLOBAL_CLUSTER = -1


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 5,
    learn_before: date = TRAIN_CUTOFF,
    taste_groups: int = NUM_CLUSTERS,
) -> DataFrame:
    """Recommend products that each customer has not yet bought, based on their purchase history.

    Alternating least squares (ALS) learns latent factors for each customer from all purchases
    before ``learn_before``. Customers are clustered on these factors and recommended their
    cluster's most popular products. The ``recommendation_hits`` table records how many
    recommendations were later purchased, for both the model and a best-seller baseline.
    """
    sales = Sales.open(spark, data_dir)
    with tasks_sized_for(spark, sales.exported_lines.count()):
        purchases = checkpoint(split_purchases(sales, learn_before))
        recommendations = checkpoint(
            _offers(purchases.filter("earlier"), count, taste_groups)
        )
        hits = (
            recommendations.join(
                purchases.filter("later"), ["customer_id", "product_id"], "left"
            )
            .groupBy("method")
            .agg(F.count("*").alias("offers"), F.count("later").alias("hits"))
        )
        Store(spark, output_dir).commit(Replace("recommendation_hits", hits))
    return recommendations.filter("method = 'model'").drop("method")


def split_purchases(sales: Sales, cutoff: date) -> DataFrame:
    """Return distinct customer-product pairs, flagged by when they were purchased.

    ``earlier`` marks a purchase before ``cutoff``, and ``later`` marks one on or after it.
    """
    orders = (
        sales.orders.join(sales.customers, "customer_id", "left_semi")
        .withColumn("early", prevent_inlining(iso_date("order_date") < lit(cutoff)))
        .filter("early IS NOT NULL")
    )
    return (
        sales.ordered_products()
        .join(orders, "order_id")
        .groupBy("customer_id", "product_id")
        .agg(expr("any(early) AS earlier"), expr("any(NOT early) AS later"))
    )


def _offers(purchases: DataFrame, count: int, taste_groups: int) -> DataFrame:
    """Generate recommendations from both the model and the best-seller baseline.

    The output columns are ``method``, ``customer_id``, ``offer_rank`` and ``product_id``.
    """
    popularity = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products, product_count = number_rows(
        popularity, [desc("buyers"), "product_id"], "item"
    )
    if not product_count:
        schema = "method string, customer_id bigint, offer_rank int, product_id bigint"
        return create_empty_df(purchases.sparkSession, schema)
    basket_sizes = purchases.groupBy("customer_id").agg(
        F.count("*").alias("basket_size")
    )
    customers, customer_count = number_rows(basket_sizes, ["customer_id"], "person")
    purchases = broadcast_or_salted_join(
        purchases, products.drop("buyers"), ["product_id"], ["customer_id"]
    )
    purchases = broadcast_or_salted_join(
        purchases, customers, ["customer_id"], ["item"]
    )
    purchases = checkpoint(purchases.select("person", "item", "basket_size"))

    cluster_members = _cluster_customers(
        purchases, customer_count + product_count, taste_groups
    )
    purchases = checkpoint(
        broadcast_or_salted_join(purchases, cluster_members, ["person"], ["item"])
    )
    ranking = _rank_products_by_cluster(
        purchases, products, product_count, taste_groups
    )
    purchased_ranks = broadcast_or_salted_join(
        purchases, ranking, ["taste", "item"], ["person"]
    )
    top_ranks = checkpoint(
        _top_unpurchased_ranks(purchased_ranks, cluster_members, count)
    )
    return (
        broadcast_or_salted_join(
            top_ranks, ranking, ["taste", "rank"], ["person"], "inner"
        )
        .join(customers, "person")
        .withColumn(
            "method", expr(f"IF(taste = {_GLOBAL_CLUSTER}, 'most_bought', 'model')")
        )
        .select("method", "customer_id", "offer_rank", "product_id")
    )


def _cluster_customers(
    purchases: DataFrame, vector_count: int, num_clusters: int
) -> DataFrame:
    """Assign each ``person`` to two clusters (``taste``): their k-means one and the global one."""
    num_blocks = 2 + vector_count // _VECTORS_PER_BLOCK
    als = ALS(
        rank=_ALS_RANK, maxIter=_MAX_ITER, regParam=0.05, implicitPrefs=True, seed=_SEED
    )
    als = als.setUserCol("person").setNumBlocks(num_blocks)
    factors = als.fit(purchases.withColumn("rating", lit(1.0))).userFactors
    vectors = factors.select(
        col("id").alias("person"), array_to_vector("features").alias("raw")
    )
    unit_vectors = checkpoint(
        Normalizer(inputCol="raw", outputCol="features").transform(vectors)
    )
    # The default solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(k=num_clusters, maxIter=_MAX_ITER, seed=_SEED, solver="row")
    clustered = kmeans.fit(unit_vectors).transform(unit_vectors)
    cluster_expr = f"explode(array(prediction, {_GLOBAL_CLUSTER})) AS taste"
    return checkpoint(
        clustered.selectExpr("CAST(person AS bigint) AS person", cluster_expr)
    )


def _rank_products_by_cluster(
    purchases: DataFrame, products: DataFrame, product_count: int, num_clusters: int
) -> DataFrame:
    """Rank all products in each cluster by buyer count, breaking ties by overall popularity."""
    buyer_counts = purchases.groupBy("taste", "item").count()
    cluster_expr = f"explode(sequence({_GLOBAL_CLUSTER}, {num_clusters - 1})) AS taste"
    candidates = products.selectExpr("product_id", "item", cluster_expr)
    order_by = ["taste", desc_nulls_last("count"), "item"]
    ranked, _ = number_rows(
        candidates.join(buyer_counts, ["taste", "item"], "left"), order_by, "rank"
    )
    return ranked.withColumn("rank", col("rank") % product_count).drop("count")


def _top_unpurchased_ranks(
    purchased_ranks: DataFrame, cluster_members: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` unpurchased ranks for each cluster member.

    These fall in the gaps between purchased ranks, within the first ``basket_size + count``.
    ``offer_rank`` is derived from the number of preceding purchased ranks, so no extra candidates
    are generated. Some returned ranks may exceed that of the last product.
    """
    key_cols = ["person", "taste"]
    purchased_ranks = purchased_ranks.filter(
        col("rank") < col("basket_size") + count
    ).select(*key_cols, "rank")
    window = Window.partitionBy(*key_cols).orderBy("rank")
    purchased_count = row_number().over(window) - 1
    gap_end = least(lead("rank").over(window), purchased_count + count)
    return (
        purchased_ranks.union(cluster_members.select(*key_cols, lit(-1)))
        .withColumns({"passed": purchased_count, "last": gap_end - 1})
        .filter("rank < last")
        .selectExpr(*key_cols, "passed", "explode(sequence(rank + 1, last)) AS rank")
        .selectExpr(*key_cols, "rank", "int(rank - passed + 1) AS offer_rank")
    )
