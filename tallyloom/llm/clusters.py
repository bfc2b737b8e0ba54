"""Assign each row to a cluster, given edges between groups of identical rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyloom.execution import checkpoint_narrow
from tallyloom.llm.batches import runs
from tallyloom.operators.components import connected_components
from tallyloom.operators.skew import broadcast_or_salted_join

EDGES_PER_TASK = 1_000_000


def with_cluster_min_key(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``first`` column with the minimum key in each row's cluster.

    ``df`` is a narrow table (key, node, ...) and ``links`` is an edge list (node, neighbour). Rows
    that share a ``node`` are clustered without an edge, so exact duplicates never expand into
    pairs. The joins tolerate skew: one node or cluster may contain any fraction of the rows.
    """
    labelled_df = broadcast_or_salted_join(
        df, find_components(links), ["node"], ["key"]
    )
    labelled_df = checkpoint_narrow(
        labelled_df.withColumn("component", coalesce("component", "node"))
    )
    min_keys_df = (
        labelled_df.groupBy("component")
        .agg(F.min("key").alias("first"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    joined_df = broadcast_or_salted_join(
        labelled_df, min_keys_df, ["component"], ["key"]
    )
    return joined_df.withColumn("first", coalesce("first", "key")).drop(
        "component", "members"
    )


def find_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Run ``connected_components`` after contracting bounded chunks of edges within each task.

    Contraction reduces each local component to a star graph, so fewer global passes are needed.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in map(pa.Table.from_batches, runs(batches, links_per_task)):
            nodes, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
            roots = nodes[label_components(len(nodes), *endpoints)]
            yield pa.record_batch({"node": nodes, "neighbour": roots}).filter(
                nodes != roots
            )

    links = checkpoint_narrow(links.select("node", "neighbour"))
    return connected_components(
        links.mapInArrow(contract_edges, "node bigint, neighbour bigint")
    )


def label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(count)`` with the smallest node in its connected component."""
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
