"""Merkle manifest of a dataset, stored as a persistent tree that is updated by path copying.

Each group's leaves form a tree, and the groups' subroots form a top-level tree that gives the root.
Trees are stored in aligned blocks of a few levels, and the block roots of one tier are the leaves
of the next. Each block's path to the root is then propagated top-down, so join fan-out is bounded
by the number of leaves per block, regardless of group size.

Updating a leaf creates a new version of the tree, as in Driscoll et al., "Making Data Structures
Persistent" (1989). The version copies the leaf's ancestors, first within its block and then up to
the root, and shares all other nodes. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tallyloom.execution import checkpoint_and_observe, checkpoint_narrow
from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.operators.ordering import number_rows, with_row_index
from tallyloom.operators.skew import broadcast_or_salted_join, salted_join
from tallyloom.operators.unions import union_by_name

# ID of the top-level tree over the group subroots. Per-group trees are numbered from 0.
TOP_TREE_ID = -1


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Hash the fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
    string_cols = (as_column(field).cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text)
        for text in string_cols
    )
    return _hash(concat(*(coalesce(field, lit("-")) for field in length_prefixed)))


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""
    return aggregate(proof, as_column(leaf), _hash_parent)


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all sibling digests in a proof, ordered bottom-up and left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return _hash(array_join(siblings, ""))


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``fanout`` children per node and ``block_levels`` levels per block."""

    fanout: int = 2
    block_levels: int = 8

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs room for two children, and a block for one level"
            )

    @property
    def block_size(self) -> int:
        return self.fanout**self.block_levels


@dataclass(frozen=True)
class Manifest:
    """A built Merkle tree, checkpointed to shared storage.

    ``leaves`` holds each ``entry`` with its global leaf ``index``. ``tiers`` holds the blocks,
    bottom tier first. ``routes`` holds the bottom-tier blocks with their root paths in ``above``.
    """

    shape: TreeShape
    leaves: DataFrame
    tiers: Sequence[DataFrame]
    routes: DataFrame

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if the dataset is empty."""
        root_row = self.tiers[-1].select("top").first()
        return root_row and root_row[0]

    def nodes(self) -> DataFrame:
        """Return each node's ``tree``, ``level`` (0 for a leaf), ``position`` and ``digest``."""
        fanout = self.shape.fanout
        block_levels = self.shape.block_levels
        nodes_per_block = f"bigint(round(power({fanout}, {block_levels} - height)))"
        return (
            union_by_name(tier.drop("members") for tier in self.tiers)
            .selectExpr(
                "tree", "block", "base", "posexplode(levels) AS (height, digests)"
            )
            .filter("height > 0 OR base = 0")
            .selectExpr("* EXCEPT (digests)", "posexplode(digests) AS (slot, digest)")
            .selectExpr(
                "tree",
                "base + height AS level",
                f"block * {nodes_per_block} + slot AS position",
                "digest",
            )
        )

    def proofs(self) -> DataFrame:
        """Return each ``index`` and ``entry`` with its ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per ancestor, holding the siblings ``before`` and ``after`` the path.
        """
        return self.routes.selectExpr("* EXCEPT (members)", "inline(members)").select(
            "index",
            "entry",
            col("digest").alias("leaf"),
            "subroot",
            "root",
            _path_to_root(self.shape).alias("proof"),
        )

    def versions(self, changes: DataFrame) -> DataFrame:
        """Create one version per row of ``changes``, each replacing the ``leaf`` at an ``index``.

        A version has its new ``root`` and its ``copied`` nodes, ordered bottom-up. It shares all
        other nodes with this manifest, which is not modified. Changes with a null leaf or an
        unknown index are dropped.
        """
        non_null_changes = changes.select("index", "leaf").dropna()
        matched_changes = checkpoint_narrow(
            non_null_changes.join(self.leaves.drop("entry", "digest"), "index")
        )
        block_changes = _with_block(matched_changes, self.shape)
        block_paths = self.routes.drop("members")
        proofs = salted_join(
            block_changes, block_paths, ["tree", "block"], ["index", "leaf"], "inner"
        ).select(
            *("index", "leaf", "tree", "position", "subroot_level"),
            _path_to_root(self.shape).alias("proof"),
        )
        digests = aggregate(
            "proof",
            array("leaf"),
            lambda acc, step: array_append(
                acc, _hash_parent(element_at(acc, -1), step)
            ),
        )
        return proofs.withColumn("digests", digests).select(
            "index",
            "leaf",
            element_at("digests", -1).alias("root"),
            _build_path_nodes(self.shape).alias("copied"),
        )

    def nodes_of(self, version: DataFrame) -> DataFrame:
        """Return all ``nodes``, both copied and shared, for a single row of ``versions``."""
        copied_nodes = version.selectExpr("inline(copied)")
        return (
            self.nodes()
            .join(copied_nodes, ["tree", "level", "position"], "left_anti")
            .unionByName(copied_nodes)
        )


def build_manifest(
    entries: DataFrame,
    digest: str = "leaf",
    by: str = "lang",
    order: str = "doc_id",
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a Merkle tree over narrow ``entries`` whose ``digest`` column holds a ``leaf_digest``.

    Groups are sorted ascending by ``by``, nulls first. Their leaves are sorted ascending by
    ``order``, nulls last, with ties broken by digest. Duplicate rows are separate leaves, and a
    null digest is treated as an empty string. Each level is hashed in chunks of ``fanout`` nodes,
    including a trailing chunk of one, until a single node remains. A group's only leaf is also its
    subroot. Empty input has no nodes and no root. Texts of any length are represented only by
    their hashes, and all columns of ``entries`` are kept in the ``entry`` struct.
    """
    entry_rows = checkpoint_narrow(entries.select(struct("*").alias("entry")))
    entry = col("entry")
    indexed = with_row_index(
        entry_rows, [entry[by], entry[order].asc_nulls_last(), entry[digest]], "index"
    ).withColumn("group", leaf_digest(entry[by]))

    group_stats = indexed.groupBy(entry[by].alias("name"), "group").agg(
        F.min("index").alias("first"), count("*").alias("width")
    )
    groups, group_count = number_rows(group_stats, ["name"], "tree")
    leaves = broadcast_or_salted_join(
        indexed, groups.drop("name"), ["group"], ["index"], "inner"
    ).select(
        *("index", "entry", "tree", "width"),
        expr("index - first AS position"),
        coalesce(entry[digest], lit("")).alias("digest"),
    )
    group_tiers = _build_tiers(leaves, shape)
    subroots = group_tiers[-1].selectExpr(
        f"{TOP_TREE_ID}L AS tree",
        f"{group_count}L AS width",
        "tree AS position",
        "top AS digest",
    )
    top_tiers = _build_tiers(subroots, shape)

    empty_path = array().cast("array<struct<before: string, after: string>>")
    root_block = top_tiers[-1].withColumns({"above": empty_path, "root": col("top")})
    subroot_paths = _explode_member_paths(
        _propagate_paths(root_block, top_tiers[:-1], shape), shape
    )
    subroot_blocks = group_tiers[-1].join(
        subroot_paths.selectExpr("block AS tree", "above", "root"), "tree"
    )
    subroot_blocks = subroot_blocks.withColumns(
        {"subroot": col("top"), "top_levels": F.size("above")}
    )
    block_paths = _propagate_paths(subroot_blocks, group_tiers[:-1], shape).selectExpr(
        *("tree", "block", "members", "levels", "above", "subroot", "root"),
        "size(levels) - 1 + size(above) - top_levels AS subroot_level",
    )
    return Manifest(
        shape, leaves.drop("width"), [*group_tiers, *top_tiers], block_paths
    )


def _hash(text: Column) -> Column:
    return sha2(text, 256)


def _hash_parent(node: Column, step: Column) -> Column:
    return _hash(concat(step["before"], node, step["after"]))


def _with_block(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Add the ``block`` that contains each ``position`` and its ``slot`` within that block."""
    size = shape.block_size
    return nodes.selectExpr(
        "*", f"position DIV {size} AS block", f"int(position % {size}) AS slot"
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Hash ``nodes`` bottom-up in blocks, tier by tier, until every tree fits in a single block.

    Each block has its ``members``, the ``levels`` of digests from the members up to the block root
    (``top``), its starting level (``base``), and the ``width`` of its tree at that level.
    """
    fanout = shape.fanout
    block_size = shape.block_size
    tiers = []

    def add_level(levels: Column, node_span: Column) -> Column:
        children = element_at(levels, -1)
        starts = sequence(lit(1), F.size(children), lit(fanout))
        parents = transform(
            starts,
            lambda start: _hash(array_join(F.slice(children, start, fanout), "")),
        )
        return when(col("width") > node_span, array_append(levels, parents)).otherwise(
            levels
        )

    leaves_per_node = lit([fanout**level for level in range(shape.block_levels)])
    levels = aggregate(leaves_per_node, array("members.digest"), add_level)
    while True:
        member = struct("slot", *nodes.drop("tree", "width", "position").columns)
        blocks = (
            _with_block(nodes, shape)
            .groupBy("tree", "block", "width")
            .agg(sort_array(collect_list(member)).alias("members"))
            .withColumn("levels", levels)
            .withColumn("top", element_at("levels", -1)[0])
            .withColumn("base", lit(len(tiers) * shape.block_levels))
        )
        blocks, (max_width,) = checkpoint_and_observe(blocks, F.max("width"))
        tiers.append(blocks)
        if (max_width or 0) <= block_size:
            return tiers
        nodes = blocks.selectExpr(
            "tree",
            f"(width - 1) DIV {block_size} + 1 AS width",
            "block AS position",
            "top AS digest",
        )


def _propagate_paths(
    blocks: DataFrame, lower_tiers: Sequence[DataFrame], shape: TreeShape
) -> DataFrame:
    """Propagate root paths (``above``) down from ``blocks`` and return the bottom tier with them."""
    for tier in reversed(lower_tiers):
        blocks = tier.join(_explode_member_paths(blocks, shape), ["tree", "block"])
    return blocks


def _explode_member_paths(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each member's root path (``above``), keyed by the child ``block`` rooted at it."""
    passthrough_cols = blocks.drop(
        "block", "width", "members", "levels", "top", "base", "above"
    ).columns
    return blocks.withColumn("slot", explode("members.slot")).select(
        *passthrough_cols,
        expr(f"block * {shape.block_size} + slot AS block"),
        _path_to_root(shape).alias("above"),
    )


def _path_to_root(shape: TreeShape) -> Column:
    """Build the proof steps from a ``slot`` to its block root, followed by the steps in ``above``."""

    def build_step_sql(level: int) -> str:
        node = f"int(slot DIV {shape.fanout**level})"
        child_index = f"{node} % {shape.fanout}"
        before = (
            f"slice(get(levels, {level}), {node} - {child_index} + 1, {child_index})"
        )
        after = f"slice(get(levels, {level}), {node} + 2, {shape.fanout - 1} - {child_index})"
        return f"struct(array_join({before}, '') AS before, array_join({after}, '') AS after)"

    steps = ", ".join(map(build_step_sql, range(shape.block_levels)))
    return expr(f"concat(slice(array({steps}), 1, size(levels) - 1), above)")


def _build_path_nodes(shape: TreeShape) -> Column:
    """Convert leaf-to-root ``digests`` to node structs. The subroot appears in both its trees."""

    def build_nodes(tree: str, position: str, digests: str) -> Column:
        node_position = f"{position} DIV bigint(round(power({shape.fanout}, level)))"
        node = f"struct({tree} AS tree, level, {node_position} AS position, digest)"
        return expr(f"transform({digests}, (digest, level) -> {node})")

    return concat(
        build_nodes("tree", "position", "slice(digests, 1, subroot_level + 1)"),
        build_nodes(
            f"{TOP_TREE_ID}L",
            "tree",
            "slice(digests, subroot_level + 1, size(digests))",
        ),
    )
