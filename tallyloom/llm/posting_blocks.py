"""Inverted index shard whose posting lists are split into blocks of similar documents.

The layout follows Bruch et al., "Efficient Inverted Indexes for Approximate Retrieval over Learned
Sparse Representations" (2024), without the pruning that makes their index approximate. Each posting
list is clustered independently, and each block stores the element-wise maximum of its document
vectors as a summary. The summary's score is an upper bound for every document in the block.

A query traverses posting lists from the rarest term to the most frequent, so each document is
scored or pruned in the list of its rarest query term. A block's summary therefore needs only the
terms at least as frequent as its list's term, which keeps the summaries of long lists small and
their bounds tight.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa

MAX_IMPACT = 10**6
BLOCK_DOCUMENTS = 8
SUMMARY_BYTES = 2**24

SHARD_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        **dict.fromkeys(
            ("terms", "vector_starts", "ranks", "impacts"), pa.list_(pa.int32())
        ),
        **dict.fromkeys(
            ("list_starts", "block_starts", "postings"), pa.list_(pa.int32())
        ),
        "width": pa.int32(),
        "summaries": pa.binary(),
    }
)

# Summaries quantize each impact to one byte, rounding up to a multiple of this step.
_QUANTIZATION_STEP = -(-MAX_IMPACT // 255)
_MAX_SUMMARY_WIDTH = 4096
_SKETCH_DIMENSIONS = 64


@dataclass
class TopKCollector:
    """Tracks the top ``size`` documents and the number of candidates ``scored`` so far."""

    size: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scored: int = 0

    @property
    def threshold(self) -> int:
        """Minimum score needed to enter the top k. Ties are broken by the smaller document id."""
        return self.scores[-1] if len(self.scores) == self.size else 1

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        self.scored += len(scores)
        if (meets_threshold := scores >= self.threshold).any():
            scores = np.concatenate([self.scores, scores[meets_threshold]])
            doc_ids = np.concatenate([self.doc_ids, doc_ids[meets_threshold]])
            top_indices = np.lexsort((doc_ids, -scores))[: self.size]
            self.scores, self.doc_ids = scores[top_indices], doc_ids[top_indices]


@dataclass(frozen=True)
class Shard:
    """An index over a few thousand documents.

    A term's rank is its index in ``terms``, which is sorted by descending document frequency.
    Document vectors are concatenated in ``ranks`` and ``impacts``. ``list_starts`` gives each
    rank's first block, and ``block_starts`` each block's offset in ``postings``. A summary has at
    most ``width`` coordinates; ranks wrap modulo ``width``, and colliding ranks share a maximum.
    """

    doc_ids: np.ndarray
    terms: np.ndarray
    vector_starts: np.ndarray
    ranks: np.ndarray
    impacts: np.ndarray
    list_starts: np.ndarray
    block_starts: np.ndarray
    postings: np.ndarray
    width: int
    summaries: bytes

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Shard:
        *arrays, width, summaries = (column[row] for column in batch.columns)
        return cls(
            *(array.values.to_numpy() for array in arrays),
            width.as_py(),
            summaries.as_py(),
        )

    def to_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            [[getattr(self, name)] for name in SHARD_SCHEMA.names], schema=SHARD_SCHEMA
        )

    def summaries_of(self, rank: int) -> np.ndarray:
        """Return the summaries of a posting list, one row per block."""
        start, stop = self._summary_starts[rank : rank + 2]
        flat_summaries = np.frombuffer(self.summaries, np.uint8, stop - start, start)
        return flat_summaries.reshape(-1, min(rank + 1, self.width))

    def search(
        self, terms: np.ndarray, weights: np.ndarray, collector: TopKCollector
    ) -> None:
        """Score documents into ``collector``, skipping blocks whose bound is below its threshold."""
        ranks = self._rank_of_term.take(terms, mode="clip")
        ranks, weights = ranks[ranks >= 0], weights[ranks >= 0]
        weight_by_rank = np.zeros(len(self.terms), np.int64)
        weight_by_rank[ranks] = weights
        remaining_weights = np.zeros(self.width, np.int64)
        np.add.at(remaining_weights, ranks % self.width, weights * _QUANTIZATION_STEP)
        coordinates = np.flatnonzero(remaining_weights)
        unscored = np.ones(len(self.doc_ids), bool)

        for rank in sorted(ranks.tolist(), reverse=True):
            coordinates = coordinates[: coordinates.searchsorted(rank, "right")]
            upper_bounds = (
                self.summaries_of(rank).take(coordinates, axis=1)
                @ remaining_weights[coordinates]
            )
            remaining_weights[rank % self.width] -= (
                weight_by_rank[rank] * _QUANTIZATION_STEP
            )
            (blocks,) = (upper_bounds >= collector.threshold).nonzero()
            if len(blocks):
                posting_indices, _ = _gather_span_indices(
                    self.block_starts, self.list_starts[rank] + blocks
                )
                candidates = self.postings[posting_indices]
                if len(candidates := candidates[unscored[candidates]]):
                    unscored[candidates] = False
                    collector.offer(
                        self._scores(candidates, weight_by_rank),
                        self.doc_ids[candidates],
                    )

    def _scores(
        self, doc_indices: np.ndarray, weight_by_rank: np.ndarray
    ) -> np.ndarray:
        indices, offsets = _gather_span_indices(self.vector_starts, doc_indices)
        return np.add.reduceat(
            weight_by_rank.take(self.ranks[indices]) * self.impacts[indices], offsets
        )

    @cached_property
    def _summary_starts(self) -> list[int]:
        return _sizes_to_offsets(
            _summary_sizes(np.diff(self.list_starts), self.width)
        ).tolist()

    @cached_property
    def _rank_of_term(self) -> np.ndarray:
        """Term-to-rank lookup, with -1 for absent terms and a trailing -1 for out-of-range ones."""
        ranks = np.full(self.terms.max() + 2, -1)
        ranks[self.terms] = np.arange(len(self.terms))
        return ranks


def build_shard(
    doc_ids: np.ndarray,
    vector_sizes: np.ndarray,
    terms: np.ndarray,
    impacts: np.ndarray,
) -> Shard:
    """Build a shard from concatenated, non-empty sparse vectors with impacts up to ``MAX_IMPACT``."""
    doc_freqs = np.bincount(terms)
    ranked_terms = np.argsort(-doc_freqs, kind="stable")
    ranks = np.argsort(ranked_terms)[terms]
    ranked_terms = ranked_terms[: np.count_nonzero(doc_freqs)]
    doc_indices = np.repeat(np.arange(len(doc_ids)), vector_sizes)

    idf = np.log1p(len(doc_ids) / doc_freqs[terms])
    sketches = _compute_sketches(doc_indices, ranks, idf * impacts)
    posting_lists = np.split(
        doc_indices[np.argsort(ranks, kind="stable")],
        doc_freqs[ranked_terms].cumsum()[:-1],
    )
    clustered = [
        _cluster_posting_list(posting_list, sketches) for posting_list in posting_lists
    ]
    block_counts = np.array([len(block_sizes) for _, block_sizes in clustered])

    width = _MAX_SUMMARY_WIDTH
    while width > 1 and _summary_sizes(block_counts, width).sum() > SUMMARY_BYTES:
        width //= 2
    quantized = np.zeros((len(doc_ids), width), np.uint8)
    np.maximum.at(
        quantized.ravel(),
        doc_indices * width + ranks % width,
        np.uint8(-(-impacts // _QUANTIZATION_STEP)),
    )
    summaries = b"".join(
        _block_maxima(quantized[posting_list, : rank + 1], block_sizes).tobytes()
        for rank, (posting_list, block_sizes) in enumerate(clustered)
    )
    postings, block_sizes = map(np.concatenate, zip(*clustered))
    arrays = (
        ranked_terms,
        _sizes_to_offsets(vector_sizes),
        ranks,
        impacts,
        _sizes_to_offsets(block_counts),
        _sizes_to_offsets(block_sizes),
    )
    return Shard(doc_ids, *map(np.int32, (*arrays, postings)), width, summaries)


def _compute_sketches(
    doc_indices: np.ndarray, ranks: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Use signed feature hashing to build unit vectors that approximately preserve cosine similarity."""
    hashes = np.uint32(ranks) * np.uint32(0x9E3779B1) >> 16
    flat_indices = doc_indices * _SKETCH_DIMENSIONS + (hashes >> 1) % _SKETCH_DIMENSIONS
    signed_values = np.where(hashes & 1, values, -values)
    sums = np.bincount(
        flat_indices, signed_values, (doc_indices[-1] + 1) * _SKETCH_DIMENSIONS
    )
    sums = sums.reshape(-1, _SKETCH_DIMENSIONS)
    return np.float32(sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9))


def _cluster_posting_list(
    posting_list: np.ndarray, sketches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster documents by nearest sampled centroid; return postings in block order and block sizes."""
    if len(posting_list) <= BLOCK_DOCUMENTS:
        return posting_list, np.array([len(posting_list)])
    doc_sketches = sketches[posting_list]
    assignments = (doc_sketches @ doc_sketches[::BLOCK_DOCUMENTS].T).argmax(axis=1)
    block_sizes = np.bincount(assignments)
    return (
        posting_list[assignments.argsort(kind="stable")],
        block_sizes[block_sizes > 0],
    )


def _block_maxima(rows: np.ndarray, block_sizes: np.ndarray) -> np.ndarray:
    """Return the element-wise maximum of each block of consecutive rows."""
    maxima = np.empty((len(block_sizes), rows.shape[1]), rows.dtype)
    start = 0
    for block_max, size in zip(maxima, block_sizes.tolist()):
        np.maximum.reduce(rows[start : start + size], out=block_max)
        start += size
    return maxima


def _summary_sizes(block_counts: np.ndarray, width: int) -> np.ndarray:
    return block_counts * np.minimum(np.arange(1, len(block_counts) + 1), width)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, sizes.cumsum())


def _gather_span_indices(
    starts: np.ndarray, span_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of the selected spans and each span's offset in the result."""
    sizes = starts[span_ids + 1] - starts[span_ids]
    ends = sizes.cumsum()
    offsets = ends - sizes
    return (starts[span_ids] - offsets).repeat(sizes) + np.arange(ends[-1]), offsets
