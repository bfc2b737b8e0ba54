import math
from collections import Counter
from itertools import chain, combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import embedding_dedup
from tallyloom.llm.embedding_dedup import LshParams, cluster_embeddings
from tests.helpers import assert_same_rows
from tests.llm.corpus import get_component_ids, table

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]


def brute_force_dedup(rows):
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (_, vector, label) in enumerate(rows)
        if label is not None and vector not in INVALID_EMBEDDINGS
    }
    edges = [
        (i, j)
        for i, j in combinations(unit_vectors, 2)
        if rows[i][2] == rows[j][2] and len(unit_vectors[i]) == len(unit_vectors[j])
        if unit_vectors[i] @ unit_vectors[j] >= 0.98
    ]
    ids = [row[0] for row in rows]
    degrees = Counter(chain(*edges))
    return [
        (ids[index], degrees[index], cluster_id)
        for index, cluster_id in enumerate(get_component_ids(ids, edges))
    ]


def test_degrees_and_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = np.ones(32)
    dense_cluster = [(centre + rng.normal(0, 0.15, 32), n % 5 // 4) for n in range(160)]
    noise = [(rng.normal(size=32), 0) for _ in range(100)]
    arc = [(np.array([math.cos(n / 6), math.sin(n / 6)]), 0) for n in range(25)]
    duplicates = [(centre, 0)] * 120 + [(centre, None)] * 2
    scaled = [(centre * scale, 0) for scale in (1e300, 1e-300, -1)]
    vectors = [
        (list(vector), label)
        for vector, label in dense_cluster + noise + arc + duplicates + scaled
    ]
    vectors += [(vector, 0) for vector in INVALID_EMBEDDINGS * 2]
    rows = [(1000 - n, *vector) for n, vector in enumerate(vectors)]
    rows += [rows[0], (None, *vectors[1]), (None, [1.0, 2.0, 3.0], 0)]

    expected = brute_force_dedup(rows)
    assert len({degree for _, degree, _ in expected}) > 30
    assert_same_rows(
        cluster_embeddings(table(spark, rows, EMBEDDING_SCHEMA), tile_side=24), expected
    )


def test_dense_cluster_is_compared_once_and_overlapping_clusters_keep_all_edges(
    spark, monkeypatch
):
    tiles_spy = mock.Mock(wraps=embedding_dedup._tiles)
    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    rng = np.random.default_rng(2)
    rows = [(n, list(1 + rng.normal(0, 0.03, 32)), 0) for n in range(200)]
    rows += [(n, [math.cos(n), math.sin(n)], 1) for n in range(200, 500)]
    clusters_df = cluster_embeddings(
        table(spark, rows, EMBEDDING_SCHEMA), tile_side=100
    )
    assert_same_rows(clusters_df, brute_force_dedup(rows))
    tile_members_df = tiles_spy(*tiles_spy.call_args.args)
    assert tile_members_df.filter("size(embedding) = 32").count() == 2 * 200
    assert tile_members_df.filter("size(embedding) = 2 AND table >= 0").count() > 0


@pytest.mark.parametrize("count", [0, 10**3, 10**10])
def test_lsh_false_negative_rate_is_bounded_at_any_size(count):
    lsh_params = LshParams.plan(count, 0.98, 1e-5)
    assert 2**lsh_params.bits > count
    assert (
        1 - (1 - math.acos(0.98) / math.pi) ** lsh_params.bits
    ) ** lsh_params.tables <= 1e-5
