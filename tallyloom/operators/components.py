"""Connected components for grouping rows linked directly or transitively by shared keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode

from tallyloom.execution import checkpoint, checkpoint_and_count, run_concurrently
from tallyloom.operators.skew import hot_keys, salted_join


def build_edges_from_keys(
    df: DataFrame, id_column: str, keys: Sequence[Column]
) -> DataFrame:
    """Build ``(node, neighbour)`` edges between rows that share a value of any string key.

    Each row is linked only to the smallest id with the same value, so a value shared by n rows
    produces n - 1 edges rather than all pairs. Null values produce no edges.
    """
    node_keys_df = checkpoint(
        df.select(
            col(id_column).alias("node"),
            posexplode(array(*keys)).alias("kind", "value"),
        ).filter("value IS NOT NULL")
    )
    shared_keys_df = (
        node_keys_df.groupBy("kind", "value")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("last"))
        .filter("neighbour < last")
    )
    edges_df = salted_join(
        node_keys_df, shared_keys_df, ["kind", "value"], ["node"], "inner"
    )
    return edges_df.select("node", "neighbour").filter("node > neighbour")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the ``(node, neighbour)`` edges with its ``component``'s smallest id.

    The smallest node of each component is omitted. The algorithm alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
    edge count never grows, and even a long chain converges in roughly logarithmically many
    iterations. Each iteration is checkpointed and salts high-degree nodes across several tasks.
    """
    edges_df, changed_count = checkpoint_and_count(
        edges_df.filter("node != neighbour").selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
    )
    while changed_count:
        hot_neighbours, hot_nodes = run_concurrently(
            edges_df.sparkSession,
            *(
                partial(hot_keys, edges_df, [column])
                for column in ("neighbour", "node")
            ),
        )
        relinked_df = _small_star(_large_star(edges_df, hot_neighbours), hot_nodes)
        edges_df, changed_count = checkpoint_and_count(relinked_df, col("moved"))
    return edges_df.selectExpr("node", "neighbour AS component")


def _large_star(edges_df: DataFrame, hot_neighbours: Mapping[int, int]) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if it has one."""
    next_hop_df = _min_neighbours(edges_df).withColumnRenamed("node", "neighbour")
    return salted_join(
        edges_df, next_hop_df, ["neighbour"], ["node"], hot=hot_neighbours
    ).selectExpr(
        "node",
        "coalesce(smallest, neighbour) AS neighbour",
        "smallest IS NOT NULL AS moved",
    )


def _small_star(edges_df: DataFrame, hot_nodes: Mapping[int, int]) -> DataFrame:
    """Link each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges_df)
    relinked_df = salted_join(
        edges_df, min_neighbours_df, ["node"], ["neighbour"], hot=hot_nodes
    ).selectExpr(
        "IF(neighbour = smallest, node, neighbour) AS node",
        "smallest AS neighbour",
        "moved OR neighbour != smallest AS moved",
    )
    return relinked_df.groupBy("node", "neighbour").agg(expr("any(moved) AS moved"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(expr("min(neighbour) AS smallest"))
