"""A hot or null key holding a third of the rows must be spread across partitions without AQE."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyloom.operators import components
from tallyloom.operators.integrity import flag_orphans
from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.skew import broadcast_or_salted_join, hot_keys, salted_join
from tests.helpers import get_executed_plan, collect_sorted_rows, settings


@pytest.fixture(autouse=True)
def without_adaptive_execution(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def make_skewed_tables(spark, hot_key):
    df = spark.range(3000).selectExpr("id", f"IF(id % 3 = 0, {hot_key}, id) AS key")
    return df, spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS answer")


def get_max_partition_share(df):
    return (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        / 3000
    )


@pytest.mark.parametrize("hot", ["8", "NULL"])
def test_salted_join_balances_partitions_and_matches_unsalted_join(spark, hot):
    df, lookup = make_skewed_tables(spark, hot)
    salted = salted_join(df, lookup, ["key"], ["id"])
    unsalted = df.join(lookup, "key", "left")
    assert collect_sorted_rows(salted) == collect_sorted_rows(unsalted)
    assert get_max_partition_share(salted) < 0.25 < get_max_partition_share(unsalted)


def test_lookups_and_orphan_checks_spread_null_keys_across_partitions(spark):
    df, lookup = make_skewed_tables(spark, "NULL")
    assert get_max_partition_share(join_aggregated(df, lookup, ["key"])) < 0.2
    assert get_max_partition_share(flag_orphans(df, lookup, "key", "unknown")) < 0.2


def test_high_degree_node_edges_are_spread_across_partitions(spark):
    edges = make_skewed_tables(spark, "-1")[0].toDF("node", "neighbour")
    assert (
        get_max_partition_share(
            components._large_star(edges, hot_keys(edges, ["neighbour"]))
        )
        < 0.25
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    df, lookup = make_skewed_tables(spark, "8")
    assert "Broadcast" in get_executed_plan(
        broadcast_or_salted_join(df, lookup, ["key"], ["id"])
    )
    monkeypatch.setattr("tallyloom.operators.skew.MAX_BROADCAST_ROWS", 1000)
    assert "Broadcast" not in get_executed_plan(
        broadcast_or_salted_join(df, lookup, ["key"], ["id"])
    )
