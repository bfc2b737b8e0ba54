"""Near-duplicate detection using SimHash fingerprints and Golay-code bucket keys.

Two fingerprints at Hamming distance d have a midpoint within ceil(d / 2) bits of both. Each
fingerprint probes all values within that radius and decodes them, segment by segment, to Golay
codeword indices, so both fingerprints produce the midpoint's key. Most probes decode to the same
codewords, so there are few distinct keys.

By the pigeonhole principle, d differing bits affect at most d of the three segments. The other
segments match exactly and are included in the key undecoded to make it more selective. At distance
2 this gives at most 33 keys of about 45 bits each, which rarely collide even among billions of
unrelated texts. There are no false negatives.
"""

from __future__ import annotations

import math
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
)

from tallyloom.execution import (
    broadcast_if_small,
    checkpoint_and_observe,
    checkpoint_narrow,
)
from tallyloom.llm.batches import prepare_for_python_udf
from tallyloom.llm.clusters import with_cluster_min_key
from tallyloom.llm.documents import restore_null_id, with_row_key, row_key, text_bytes
from tallyloom.llm.golay import nearest_codeword_index, generate_flip_masks
from tallyloom.operators.skew import broadcast_or_salted_join

SEED = 42
SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
MAX_SUPPORTED_DISTANCE = 4
MAX_PAIRWISE_BUCKET_SIZE = 16

_SHINGLES_PER_BATCH = 2**16
_PROBES_PER_BATCH = 2**17
_KEY_MULTIPLIER = 0x2545F4914F6CDD1D


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null texts and texts without
    words have fingerprint zero and are clustered like any other. Duplicate rows are preserved.
    Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    Texts are never truncated, and empty input produces empty output.
    """
    return _assign_clusters(documents, shingle_words, max_distance).select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce(restore_null_id(col("first.id")), "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_by_simhash``.

    The row with the smallest id is kept, with ties broken by a hash of the text. Among rows with
    the same id and text, an arbitrary one is kept.
    """
    clustered = _assign_clusters(documents, shingle_words, max_distance)
    key_counts = clustered.groupBy("key", expr("key = first AS stays")).count()
    duplicate_keys, (count, has_exact_duplicates) = checkpoint_and_observe(
        key_counts.filter("count > 1 OR NOT stays"), F.count(lit(1)), bool_or("stays")
    )
    keyed_rows = with_row_key(documents, "text")
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_keys, count), "key", "left_anti"
    )
    if has_exact_duplicates:
        exact_duplicates = keyed_rows.join(
            broadcast_if_small(duplicate_keys.filter("stays"), count),
            "key",
            "left_semi",
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["key"]))
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that over half the shingle hashes set.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def golay_keys(fingerprints: np.ndarray, max_distance: int) -> pa.ListArray:
    """Return the distinct bucket keys of each fingerprint.

    Any two fingerprints within ``max_distance`` bits of each other share at least one key.
    """
    tables = []
    for decoded_segments in combinations(SEGMENTS, min(max_distance, len(SEGMENTS))):
        bits = (bit for segment in decoded_segments for bit in segment)
        tables.append(
            (
                decoded_segments,
                generate_flip_masks(bits, _probe_radius(max_distance)).view(np.int64),
            )
        )
    probe_count = len(fingerprints) * sum(len(flip_masks) for _, flip_masks in tables)
    key_batches = []
    for batch in np.array_split(fingerprints, 1 + probe_count // _PROBES_PER_BATCH):
        keys_per_table = [
            _compute_bucket_keys(
                batch[:, None] ^ flip_masks, decoded_segments, table_index
            )
            for table_index, (decoded_segments, flip_masks) in enumerate(tables)
        ]
        keys = np.sort(np.hstack(keys_per_table))
        is_first = np.diff(keys, prepend=~keys[:, :1]) != 0
        key_batches.append(
            pa.ListArray.from_arrays(
                np.append(0, is_first.sum(axis=1).cumsum()), keys[is_first]
            )
        )
    return pa.concat_arrays(key_batches)


def find_fingerprint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (node, neighbour) that connect all close, distinct fingerprints.

    Most buckets are small, and their fingerprints are compared pairwise. Fingerprints in oversized
    buckets skip the self-join and are matched on their undecoded midpoints instead.
    """

    @arrow_udf("array<bigint>")
    def bucket_keys_udf(fingerprints: pa.Array) -> pa.Array:
        return golay_keys(fingerprints.to_numpy(), max_distance)

    bucketed = prepare_for_python_udf(nodes).select(
        "node", explode(bucket_keys_udf("node")).alias("bucket")
    )
    shared_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    members = checkpoint_narrow(
        broadcast_or_salted_join(
            bucketed, shared_buckets, ["bucket"], ["node"], "inner"
        )
    )
    small_buckets = members.filter(col("count") <= MAX_PAIRWISE_BUCKET_SIZE).select(
        "bucket", "node"
    )
    pairs = small_buckets.join(
        small_buckets.withColumnRenamed("node", "neighbour"), "bucket"
    ).drop("bucket")
    large_bucket_nodes = (
        members.filter(col("count") > MAX_PAIRWISE_BUCKET_SIZE)
        .select("node")
        .distinct()
    )
    candidates = pairs.filter("node > neighbour").union(
        _find_midpoint_pairs(large_bucket_nodes, max_distance)
    )
    return candidates.filter(
        _hamming_distance("node", "neighbour").between(1, max_distance)
    )


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance is 0 to {MAX_SUPPORTED_DISTANCE}"
        )

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(fingerprint, texts.to_pylist(), repeat(shingle_words)), pa.int64()
        )

    texts = prepare_for_python_udf(documents.select("doc_id", "text"))
    node = fingerprint_udf(text_bytes()).alias("node")
    fingerprinted = checkpoint_narrow(
        texts.select("doc_id", row_key("text").alias("key"), node)
    )
    nodes = checkpoint_narrow(fingerprinted.select("node").distinct())
    return with_cluster_min_key(
        fingerprinted, find_fingerprint_edges(nodes, max_distance)
    )


def _compute_bucket_keys(
    probes: np.ndarray, decoded_segments: tuple[range, ...], table_index: int
) -> np.ndarray:
    keys = np.full_like(probes, table_index)
    for segment in SEGMENTS:
        bits = probes >> segment.start & (2 ** len(segment) - 1)
        keys = keys * _KEY_MULTIPLIER + (
            nearest_codeword_index(bits) if segment in decoded_segments else bits
        )
    return keys


def _find_midpoint_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Pair each fingerprint near a candidate midpoint with the one nearest to that midpoint.

    If two such fingerprints are within ``max_distance`` of each other, both are also within it of
    the nearest one. Each window partition has at most one row per flip mask: 65 at distance 2.
    """
    flip_masks = generate_flip_masks(range(64), _probe_radius(max_distance)).view(
        np.int64
    )
    probes = nodes.withColumn("flip", explode(lit(flip_masks)))
    midpoint_window = Window.partitionBy(col("node").bitwiseXOR(col("flip")))
    nearest = first("node").over(midpoint_window.orderBy(bit_count("flip"), "node"))
    return probes.select("node", nearest.alias("neighbour"))


def _probe_radius(max_distance: int) -> int:
    return math.ceil(max_distance / 2)


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))
