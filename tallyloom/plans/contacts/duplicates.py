"""Near-duplicate detection for customers and subscribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    nullif,
    regexp_replace,
    when,
)

from tallyloom.functions.text import normalise
from tallyloom.operators.components import connected_components, build_edges_from_keys
from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.near_matches import closest_earlier_match
from tallyloom.sources.store import read_table

# Shorter numbers are extensions or placeholders shared by many companies.
MIN_PHONE_DIGITS = 7


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customers by matching transitively on phone, or on name and street.

    Returns every customer with its cluster id (the smallest member id) and cluster size.
    """
    customers = read_table(spark, data_dir, "customers")
    phone_digits = regexp_replace("phone", "[^0-9]+", "")
    name = _normalise_match_key("customer_name")
    street = _normalise_match_key("street")
    match_keys = [
        when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
        # The length prefix keeps the composite key unambiguous for any characters in the name.
        concat(length(name).cast("string"), lit(" "), name, street),
    ]
    members = connected_components(
        build_edges_from_keys(customers, "customer_id", match_keys)
    )
    cluster_sizes = members.groupBy("component").agg(
        expr("count(*) + 1 AS cluster_size")
    )
    clustered = join_aggregated(members, cluster_sizes, ["component"]).unionByName(
        cluster_sizes.withColumn("node", col("component"))
    )
    return customers.join(clustered, expr("customer_id = node"), "left").selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def subscriber_near_duplicates(
    spark: SparkSession, data_dir: str, *, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match subscribers by name against earlier subscribers at the same address.

    Matching ignores case and surrounding whitespace. ``duplicate_of`` is the closest match.
    """
    subscribers = read_table(spark, data_dir, "subscribers").withColumns(
        {
            "name": _normalise_match_key("name"),
            "address": _normalise_match_key("address"),
        }
    )
    matches = closest_earlier_match(
        subscribers, "subscriber_id", "name", "address", max_edits
    )
    return matches.withColumnRenamed("match_id", "duplicate_of")


def _normalise_match_key(column: str) -> Column:
    """Normalise a string column, converting blanks to null so that they never match."""
    return nullif(normalise(column), lit(""))
