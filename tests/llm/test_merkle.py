"""Test the manifest against a reference Merkle tree built level by level in pure Python."""

from hashlib import sha256
from itertools import batched
from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm.merkle import (
    TOP_TREE_ID,
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from tallyloom.llm.queries import manifest_audit
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, table

SIZED_DOCUMENT_SCHEMA = DOCUMENT_SCHEMA.append(pa.field("n_chars", pa.int64()))


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_tree_levels(nodes, fanout):
    levels = [list(nodes)]
    while len(levels[-1]) > 1:
        levels.append([digest(*children) for children in batched(levels[-1], fanout)])
    return levels


def build_reference_trees(groups, fanout):
    """Return the levels of each group's tree and of the top-level tree, keyed by tree ID."""
    trees = {
        tree_id: build_tree_levels(leaves, fanout)
        for tree_id, leaves in enumerate(groups)
    }
    return trees | {
        TOP_TREE_ID: build_tree_levels(
            [levels[-1][0] for levels in trees.values()], fanout
        )
    }


def flatten_trees(trees):
    return sorted(
        (tree_id, level, position, node)
        for tree_id, levels in trees.items()
        for level, nodes in enumerate(levels)
        for position, node in enumerate(nodes)
    )


def get_sibling_nodes(levels, position):
    siblings_by_level = (
        nodes[(position >> level) ^ 1 :][:1] for level, nodes in enumerate(levels)
    )
    return [node for siblings in siblings_by_level for node in siblings]


def replace_leaf(groups, tree_id, position, new_leaf):
    updated_groups = [list(leaves) for leaves in groups]
    updated_groups[tree_id][position] = new_leaf
    return updated_groups


def test_audit_matches_full_rebuild_for_each_tampered_row(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}", "en", "web", doc_id) for doc_id in range(513)]
    rows += [
        (n, "x", lang, "web", None) for n, lang in enumerate(["", "é", "Z", "😀"] * 3)
    ]
    rows += [(*row, 2**63 - 1) for row in EDGE_CASE_ROWS] + [
        (1, "alone", "\uffff", None, -1)
    ]
    table(spark, rows, SIZED_DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def hash_row(row, n_chars_delta=0):
        doc_id, text, lang, source, n_chars = row
        return leaf(
            doc_id,
            source,
            lang,
            None if n_chars is None else n_chars + n_chars_delta,
            text,
        )

    languages = sorted(
        {row[2] for row in rows}, key=lambda lang: (lang is not None, lang or "")
    )
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, hash_row(row)))
    rows_by_language = [[row for row in rows if row[2] == lang] for lang in languages]
    groups = [list(map(hash_row, language_rows)) for language_rows in rows_by_language]
    trees = build_reference_trees(groups, 2)
    expected = []
    root = trees[TOP_TREE_ID][-1][0]
    for tree_id, language_rows in enumerate(rows_by_language):
        for position, row in enumerate(language_rows):
            is_tampered = row[0] is not None and crc32(b"%d" % row[0]) % 7 == 0
            rebuilt_trees = build_reference_trees(
                replace_leaf(groups, tree_id, position, hash_row(row, is_tampered)), 2
            )
            proof_digest = digest(
                *get_sibling_nodes(trees[tree_id], position),
                *get_sibling_nodes(trees[TOP_TREE_ID], tree_id),
            )
            rebuilt_root = rebuilt_trees[TOP_TREE_ID][-1][0]
            expected.append(
                (
                    row[0],
                    hash_row(row),
                    trees[tree_id][-1][0],
                    root,
                    proof_digest,
                    rebuilt_root,
                    rebuilt_root == root,
                )
            )
    assert_same_rows(manifest_audit(spark, str(tmp_path)), expected)
    assert 40 < sum(not verified for *_, verified in expected) < 110


def test_version_copies_only_ancestor_nodes_across_tiers(spark):
    sizes = [85, 1, 9, 10, 2, 1, 1, 3, 1, 1, 4]
    groups = [
        [leaf(tree_id, position) for position in range(size)]
        for tree_id, size in enumerate(sizes)
    ]
    leaf_positions = [
        (tree_id, position)
        for tree_id, size in enumerate(sizes)
        for position in range(size)
    ]
    entries_df = create_df_from_rows(spark, leaf_positions[::-1], "tree int, index int")
    entries_df = entries_df.withColumn("digest", leaf_digest("tree", "index"))
    manifest = build_manifest(
        entries_df, "digest", "tree", "index", TreeShape(fanout=3, block_levels=2)
    )
    original_trees = build_reference_trees(groups, 3)
    assert manifest.root() == original_trees[TOP_TREE_ID][-1][0]
    assert collect_sorted_rows(manifest.nodes()) == flatten_trees(original_trees)
    assert all(
        tier.agg(F.max(F.size("members"))).first()[0] <= 9 for tier in manifest.tiers
    )
    proof_roots_df = manifest.proofs().select(compute_root_from_proof("leaf", "proof"))
    assert collect_sorted_rows(proof_roots_df) == [(manifest.root(),)] * len(
        leaf_positions
    )

    updates = [(index, f"new {index}") for index in range(len(leaf_positions))] + [
        (84, "again")
    ]
    invalid_updates = [(5, None), (None, "nowhere"), (10**6, "beyond")]
    versions_df = manifest.versions(
        create_df_from_rows(
            spark, updates + invalid_updates, "index bigint, leaf string"
        )
    )
    version_rows = versions_df.collect()
    assert sorted((row["index"], row.leaf) for row in version_rows) == sorted(updates)
    for version in version_rows:
        rebuilt_trees = build_reference_trees(
            replace_leaf(groups, *leaf_positions[version["index"]], version.leaf), 3
        )
        assert version.root == rebuilt_trees[TOP_TREE_ID][-1][0]
        assert set(map(tuple, version.copied)) == {*flatten_trees(rebuilt_trees)} - {
            *flatten_trees(original_trees)
        }
    expected_trees = build_reference_trees(replace_leaf(groups, 0, 84, "again"), 3)
    assert collect_sorted_rows(
        manifest.nodes_of(versions_df.filter("leaf = 'again'"))
    ) == flatten_trees(expected_trees)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_manifest_has_no_root_and_single_leaf_is_root(spark, rows):
    manifest = build_manifest(
        table(spark, rows).withColumn("leaf", leaf_digest("doc_id", "text"))
    )
    assert manifest.root() == (digest("--") if rows else None)
    assert [row.proof for row in manifest.proofs().collect()] == [[]] * len(rows)
