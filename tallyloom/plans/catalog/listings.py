"""Listing queries for the subscription catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.lookups import where_equal
from tallyloom.operators.ordering import with_row_index
from tallyloom.sources.sql import run_sql
from tallyloom.sources.store import Store, read_table

DEFAULT_PUBLISHER = "Ozmerath Periodicals"

SUBSCRIPTION_DETAILS_SQL = """
    SELECT subscription_id, subscriber_id, subscribers.name AS subscriber_name,
           magazine_id, magazines.name AS magazine_name, expiration_date
    FROM subscriptions
    JOIN subscribers USING (subscriber_id)
    JOIN magazines USING (magazine_id)
"""


def subscriber_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subscribers, in no particular order."""
    return read_table(spark, data_dir, "subscribers")


def magazines_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all magazines with a 1-based ``sort_position`` by name, in code point order."""
    magazines = read_table(spark, data_dir, "magazines")
    return with_row_index(magazines, ["name", "magazine_id"], "sort_position", start=1)


def magazines_of_publisher(
    spark: SparkSession, data_dir: str, *, publisher: str = DEFAULT_PUBLISHER
) -> DataFrame:
    """Return the magazines whose publisher name exactly matches ``publisher``."""
    store = Store(spark, data_dir)
    matching_publishers = where_equal(store.read("publishers"), {"name": publisher})
    return (
        store.read("magazines")
        .join(
            matching_publishers.withColumnRenamed("name", "publisher_name"),
            "publisher_id",
        )
        .select("magazine_id", "name", "publisher_name")
    )


def subscription_details(
    spark: SparkSession, data_dir: str, *, query: str = SUBSCRIPTION_DETAILS_SQL
) -> DataFrame:
    """Return subscriptions with subscriber and magazine names, or run a custom ``query``."""
    return run_sql(spark, data_dir, query)
