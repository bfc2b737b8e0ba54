"""Near-duplicate vector detection with random-hyperplane LSH (Charikar, 2002).

Each of several hash tables hashes a vector by the signs of its projections onto random hyperplanes.
Vectors that share a bucket are compared by exact cosine similarity, and the resulting edges are
clustered with connected components. Identical vectors are deduplicated first.

Similar vectors collide in many tables, but are compared roughly once. Small buckets yield candidate
id pairs, which are deduplicated before their vectors are joined in. A member of large buckets is
assigned to a group (the ``crowd`` column), keyed by the smallest node id in any of those buckets.
Pairs are compared within each group, so a large bucket only adds its cross-group pairs. Groups and
large buckets are both split into tiles of bounded size, and each tile emits only link counts and a
spanning forest, never its pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tallyloom.execution import checkpoint, checkpoint_and_count, checkpoint_narrow
from tallyloom.llm.batches import limit_arrow_batch_size
from tallyloom.llm.clusters import label_components, with_cluster_min_key
from tallyloom.llm.documents import id_nulls_last, restore_null_id
from tallyloom.operators.skew import broadcast_or_salted_join

MAX_SMALL_BUCKET_SIZE = 8

_SPARE_BITS = 4
_EDGE_SCHEMA = "node bigint, neighbour bigint, links bigint"


@dataclass(frozen=True)
class LshParams:
    """The number of hash tables and the number of hyperplanes (bits) per table."""

    tables: int
    bits: int

    @classmethod
    def plan(cls, vector_count: int, threshold: float, miss_rate: float) -> LshParams:
        """Choose enough bits to limit false positives and enough tables to meet ``miss_rate``."""
        bits = vector_count.bit_length() + _SPARE_BITS
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        tables = (
            math.log(miss_rate) / math.log1p(-collision_prob)
            if collision_prob < 1
            else 1
        )
        return cls(math.ceil(tables), bits)

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table. A fixed seed gives all tasks the same planes."""
        shape = (vectors.shape[1], self.tables * self.bits)
        sign_bits = vectors @ np.random.default_rng(0).standard_normal(shape) > 0
        return sign_bits.reshape(-1, self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def column(self, name: str) -> Column:
        """Compute ``signatures`` for a column of finite vectors, whose dimensions may differ."""

        @arrow_udf("array<bigint>")
        def compute_signatures(embeddings: pa.Array) -> pa.Array:
            dims = embeddings.value_lengths().to_numpy()
            hashes = np.empty((len(embeddings), self.tables), np.int64)
            for mask in (dims == dim for dim in np.unique(dims)):
                hashes[mask] = self.signatures(
                    _to_scaled_matrix(embeddings.filter(mask))
                )
            offsets = np.arange(len(embeddings) + 1, dtype=np.int32) * self.tables
            return pa.ListArray.from_arrays(offsets, hashes.ravel())

        return compute_signatures(name)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-5,
    tile_side: int = 512,
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per row of ``embeddings`` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and their cosine similarity, in double precision,
    is at least ``threshold``. A pair at the threshold is missed with probability ``miss_rate``
    regardless of input size, and more similar pairs far less often. ``component_id`` is the
    smallest id in the row's connected component.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero, or
    contain a null or non-finite value. Vectors may have any dimension, but only link to vectors of
    the same dimension. Duplicate rows link to each other. Null ids sort last. Empty input produces
    empty output.
    """
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = struct(*(xxhash64(lit(seed), "label", "embedding") for seed in range(2)))
    rows = embeddings.select("vec_id", "embedding", "label").withColumn(
        "digest", when(expr(is_valid), digest)
    )
    ids, row_count = checkpoint_and_count(
        rows.select("vec_id", id_nulls_last("vec_id").alias("key"), "digest")
    )
    limit_arrow_batch_size(embeddings.sparkSession)
    vectors = checkpoint(
        rows.filter("digest IS NOT NULL")
        .withColumn(
            "signs", LshParams.plan(row_count, threshold, miss_rate).column("embedding")
        )
        .groupBy("digest", "label")
        .agg(
            count("*").alias("copies"),
            *(first(c).alias(c) for c in ("embedding", "signs")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    edges = checkpoint_narrow(_find_edges(vectors, threshold, tile_side))
    link_totals = edges.groupBy("node").agg(F.sum("links").alias("links"))
    degrees = vectors.join(link_totals, "node", "left").selectExpr(
        "digest", "node", "copies - 1 + coalesce(links, 0) AS n_links"
    )

    ids = checkpoint_narrow(
        broadcast_or_salted_join(
            ids, degrees.filter("n_links > 0"), ["digest"], ["key"]
        )
    )
    singletons = ids.filter("node IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "key AS first"
    )
    clustered = with_cluster_min_key(
        ids.filter("node IS NOT NULL"), edges.drop("links")
    )
    component_id = coalesce(restore_null_id(col("first")), col("vec_id").cast("bigint"))
    return (
        clustered.select(*singletons.columns)
        .union(singletons)
        .select("vec_id", "n_links", component_id.alias("component_id"))
    )


def _find_edges(vectors: DataFrame, threshold: float, tile_side: int) -> DataFrame:
    """Return ``_EDGE_SCHEMA`` rows: ``node``, a reachable ``neighbour``, a partial ``links`` count.

    Each pair is counted once: in its group if both nodes are in the same one, otherwise in the
    first table where they collide.
    """
    entries = vectors.selectExpr("*", "posexplode(signs) AS (table, sign)").selectExpr(
        "node", "table", "xxhash64(label, size(embedding), table, sign) AS bucket"
    )
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first")
    )
    entries = checkpoint_narrow(
        broadcast_or_salted_join(
            entries, buckets.filter("size > 1"), ["bucket"], ["node"], "inner"
        )
    )
    large_entries = entries.filter(col("size") > MAX_SMALL_BUCKET_SIZE)
    groups = checkpoint(
        large_entries.groupBy("node").agg(F.min("first").alias("crowd"))
    )
    vectors = vectors.select("node", "copies", "embedding", "signs").join(
        groups, "node", "left"
    )

    tiles = _tiles(large_entries, groups, vectors, tile_side).groupBy(
        "bucket", "table", "low", "high"
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold), _EDGE_SCHEMA
    )
    small_entries = entries.filter(col("size") <= MAX_SMALL_BUCKET_SIZE)
    return tile_edges.union(_find_small_bucket_edges(small_entries, vectors, threshold))


def _find_small_bucket_edges(
    entries: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find the edges in small buckets, where each node has only a few candidates per table."""

    @arrow_udf("boolean")
    def is_similar(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        dims = left_vectors.value_lengths().to_numpy()
        similar = np.empty(len(left_vectors), bool)
        for mask in (dims == dim for dim in np.unique(dims)):
            left = _to_scaled_matrix(left_vectors.filter(mask))
            right = _to_scaled_matrix(right_vectors.filter(mask))
            norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            similar[mask] = np.vecdot(left, right) / norms >= threshold
        return pa.array(similar)

    collided_earlier = (
        "array_position(zip_with(signs, other_signs, (a, b) -> a = b), true) <= table"
    )
    return (
        entries.join(entries.selectExpr("bucket", "node AS other_node"), "bucket")
        .filter("node < other_node")
        .groupBy("node", "other_node")
        .agg(F.min("table").alias("table"))
        .join(vectors, "node")
        .join(
            vectors.toDF(*(f"other_{name}" for name in vectors.columns)), "other_node"
        )
        .filter(f"(crowd = other_crowd OR {collided_earlier}) IS NOT TRUE")
        .filter(is_similar("embedding", "other_embedding"))
        .selectExpr(
            "stack(2, node, other_node, other_copies, other_node, other_node, copies)"
        )
    )


def _tiles(
    large: DataFrame, crowds: DataFrame, vectors: DataFrame, tile_side: int
) -> DataFrame:
    """Hash-partition groups and ``large`` buckets by ``part``, and pair the parts into tiles.

    A tile is identified by its two parts (low, high). Members of a bucket's largest group (``main``)
    are already compared within that group, so they are paired only with the bucket's other members.
    Each group is treated as a bucket in table -1 with no main group, so all its pairs are compared.
    ``settled`` and ``strays`` are the numbers of parts for the main group and the other members.
    """
    group_entries = crowds.selectExpr("node", "crowd AS bucket", "-1 AS table", "crowd")
    members = group_entries.union(
        large.join(crowds, "node").select(*group_entries.columns)
    )
    group_sizes = members.groupBy("bucket", "table", "crowd").count()
    part_counts = group_sizes.groupBy("bucket", "table").agg(
        expr("IF(table < 0, NULL, max_by(crowd, count)) AS main"),
        expr(
            f"ceil((sum(count) - IF(table < 0, 0, max(count))) / {tile_side}) AS strays"
        ),
        expr(f"IF(table < 0, 0, ceil(max(count) / {tile_side})) AS settled"),
    )
    node_hash = "xxhash64(node)"
    part = f"IF(crowd <=> main, strays + pmod({node_hash}, settled), pmod({node_hash}, strays))"
    max_other_part = "strays - 1 + IF(part < strays, settled, 0)"
    return (
        broadcast_or_salted_join(
            members,
            part_counts.filter("strays > 0"),
            ["bucket", "table"],
            ["node"],
            "inner",
        )
        .join(vectors.drop("crowd"), "node")
        .selectExpr("*", f"{part} AS part")
        .selectExpr("*", f"explode(sequence(0, {max_other_part})) AS other")
        .selectExpr(
            *("bucket", "table", "node", "crowd", "copies", "embedding", "part"),
            "slice(signs, 1, greatest(table, 0)) AS earlier_signs",
            "least(part, other) AS low",
            "greatest(part, other) AS high",
        )
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked ``node`` in a tile, its ``links`` count and its root as ``neighbour``."""
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    nodes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    vectors = _to_scaled_matrix(tile["embedding"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    left = np.flatnonzero(parts == low)
    right = np.flatnonzero(parts == high)
    similar = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    left_idx, right_idx = np.nonzero(np.triu(similar, 1) if low == high else similar)
    left, right = left[left_idx], right[right_idx]

    signatures = (
        tile["earlier_signs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(nodes), -1)
    )
    for earlier_buckets in (
        [tile["crowd"].to_numpy(), *signatures.T] if table >= 0 else []
    ):
        if not len(left):
            break
        is_new_pair = earlier_buckets[left] != earlier_buckets[right]
        left = left[is_new_pair]
        right = right[is_new_pair]

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[label_components(len(nodes), left, right)]
    return pa.table({"node": nodes, "neighbour": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two to avoid overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)
