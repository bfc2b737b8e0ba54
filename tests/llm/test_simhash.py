import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyloom.llm import clusters, golay, simhash
from tallyloom.llm.clusters import find_components
from tallyloom.operators.components import connected_components
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    get_component_ids,
    ascii_lower,
    generate_text,
    split,
    table,
)


def reference_fingerprint(text):
    words = split(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def find_close_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return rows with near-duplicate groups, plus their expected fingerprints and components."""
    rng = random.Random(1)
    rows = [*EDGE_CASE_ROWS, (None, LONG_TEXT), (9100, f"{LONG_TEXT} more")]
    for group in range(6):
        words = generate_text(rng, 500).split()
        for variant in range(12):
            rows.append(
                (100 - 12 * group - variant, "\t".join(words).replace("a", "A"))
            )
            words[rng.randrange(500)] = generate_text(rng, 1)
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    ids = [row[0] for row in rows]
    return rows, list(
        zip(
            ids, fingerprints, get_component_ids(ids, find_close_pairs(fingerprints, 2))
        )
    )


def test_clusters_match_brute_force(spark, corpus):
    rows, expected = corpus
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(simhash.cluster_by_simhash(table(spark, rows)), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark, monkeypatch):
    monkeypatch.setattr("tallyloom.operators.skew.MAX_BROADCAST_ROWS", -1)
    documents = table(
        spark, [*EDGE_CASE_ROWS, *((n, "the  SAME text") for n in range(300))]
    )
    deduped = simhash.drop_near_duplicates(documents)
    assert deduped.dtypes == documents.dtypes
    ids = [None, -9007, 0, 9001, 9004, 9005, 9005, 9006]
    assert collect_sorted_rows(deduped.select("doc_id", "key")) == [
        (doc_id, "key") for doc_id in ids
    ]


def test_golay_decoding_corrects_up_to_three_bit_errors():
    assert set(np.bincount(golay.nearest_codeword_index(np.arange(2**23)))) == {2048}
    corrupted = golay.GENERATOR ^ golay.generate_flip_masks(range(23), 3).astype(
        np.int64
    )
    assert set(golay.nearest_codeword_index(corrupted)) == {1}


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = np.random.default_rng(distance)
    masks = golay.generate_flip_masks(range(64), distance).view(np.int64)
    masks = masks if distance <= 2 else rng.choice(masks, 500)
    hashes = rng.integers(-(2**63), 2**63, len(masks))
    keys, flipped_keys = (
        simhash.golay_keys(x, distance).to_pylist() for x in (hashes, hashes ^ masks)
    )
    assert all(set(a) & set(b) for a, b in zip(keys, flipped_keys))
    assert distance > 2 or max(map(len, keys)) <= 33


@pytest.mark.parametrize("distance", [1, 2])
def test_skewed_buckets_preserve_connectivity(spark, distance):
    rng = random.Random(distance)
    nodes = sorted({-(rng.getrandbits(6 + 5 * distance) << 46) for _ in range(500)})
    df = create_df_from_rows(spark, [(node,) for node in nodes], "node bigint")
    component_by_node = dict(
        find_components(simhash.find_fingerprint_edges(df, distance)).collect()
    )
    expected = get_component_ids(nodes, find_close_pairs(nodes, distance))
    assert [component_by_node.get(node, node) for node in nodes] == expected


def test_small_graph_is_partitioned_and_merged_by_star_contraction(spark, monkeypatch):
    def components_spy(star_edges):
        partition_counts.append(star_edges.rdd.getNumPartitions())
        return connected_components(star_edges)

    partition_counts = []
    monkeypatch.setattr(clusters, "connected_components", components_spy)
    edges = spark.range(1, 40, numPartitions=4).selectExpr(
        "id AS node", "id - 1 AS neighbour"
    )
    assert collect_sorted_rows(find_components(edges)) == [
        (node, 0) for node in range(1, 40)
    ]
    assert len(partition_counts) == 1 and partition_counts[0] > 1


def test_chain_spanning_partitions_forms_one_component(spark):
    edges = spark.range(1, 40, numPartitions=4).selectExpr(
        "id AS node", "id - 1 AS neighbour"
    )
    assert collect_sorted_rows(find_components(edges, links_per_task=10)) == [
        (node, 0) for node in range(1, 40)
    ]
