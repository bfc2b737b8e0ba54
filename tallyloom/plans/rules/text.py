"""Text transformations applied to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyloom.execution import repartition_if_small
from tallyloom.functions.text import in_pig_latin, masked, repeated, title_cased
from tallyloom.sources.store import read_table

UNMASKED_PHONE_CHARS = "+-().9"


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the magazine name of each request to title case."""
    requests = read_table(spark, data_dir, "intake_requests")
    magazines = requests.select("request_id", "magazine_name").filter(
        "magazine_name IS NOT NULL"
    )
    return magazines.distinct().select(
        "request_id", title_cased("magazine_name").alias("title")
    )


def mask_characters(
    spark: SparkSession, data_dir: str, *, visible: str = UNMASKED_PHONE_CHARS
) -> DataFrame:
    """Mask phone characters not in ``visible`` and customer name characters not in ``contact``."""
    return read_table(spark, data_dir, "customers").select(
        "customer_id",
        masked("phone", visible).alias("masked_phone"),
        masked("customer_name", col("contact")).alias("masked_name"),
    )


def pig_latin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate every word of each document into Pig Latin."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")
    return documents.select("doc_id", in_pig_latin("text").alias("rewritten"))


def repeat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each line item's ``tally`` by repeating its product id and a comma once per unit."""
    lines = read_table(spark, data_dir, "line_items").drop("order_id").distinct()
    token = expr("CAST(product_id AS string) || ','")
    return lines.select("line_item_id", repeated(token, "quantity").alias("tally"))
