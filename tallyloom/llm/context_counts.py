"""Distributed (context, next byte) counts, in a table that grows with the corpus.

A cell is a 64-bit key made of a 55-bit context hash, a zero flag bit and the next byte, so cells
with the same context sort contiguously. Its value is its ``steps``: the quantized log-odds of the
byte's eight bits, packed as one int8 each. If ``WORD_BIT`` is set, the cell is instead the hash of
a whole word, and its value is the word count.

Counts are range-partitioned into shards by cell. Only the values of the most frequent cells are
broadcast. All other cells, including unseen ones, are looked up in their shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.execution import checkpoint, shuffles_released
from tallyloom.llm.batches import runs

# Sorted cells of one shard, their counts or values, and the text group that requested them, if any.
SHARD_CHUNK_SCHEMA = "shard int, group int, cells binary, values binary"
STEPS_PER_LOGIT = 10
WORD_BIT = 256

_SHARD_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "group": pa.int32(),
        "cells": pa.binary(),
        "values": pa.binary(),
    }
)
_EMPTY_ARRAY = np.zeros(0, np.uint64)
_PRIOR_COUNT = 0.2
_LEVELS_PER_DOUBLING = 16
_CELLS_PER_BATCH = 2**19
_CELLS_PER_PROBE = 2**15
_CELLS_PER_PARTIAL_COUNT = 2**21
_SLOT_MULTIPLIERS = np.uint64(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93]
)


class CellCounts:
    """Sorted cells with cumulative counts. Must contain either all or none of a context's cells."""

    def __init__(self, cells: np.ndarray, counts: np.ndarray) -> None:
        self.cells = cells
        self.before = np.append(0, counts.cumsum(dtype=np.int64))

    def values(self, cells: np.ndarray) -> np.ndarray:
        """Look up a 1-D array of cells, returning counts for words and ``steps`` for the rest."""
        values = np.empty_like(cells)
        is_word = cells & WORD_BIT != 0
        word_cells = cells[is_word]
        start = self.cells.searchsorted(word_cells)
        end = self.cells.searchsorted(word_cells, "right")
        values[is_word] = self.before[end] - self.before[start]
        values[~is_word] = self.steps(cells[~is_word])
        return values

    def steps(self, cells: np.ndarray) -> np.ndarray:
        """Return the quantized log-odds of each bit given the preceding bits, even if unseen."""
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        steps = np.empty((len(unique_cells), 8), np.int8)
        low = self.before[self.cells.searchsorted(unique_cells >> 8 << 8)]
        high = self.before[self.cells.searchsorted(unique_cells | 255, "right")]
        for bit, shift in enumerate(range(7, -1, -1)):
            middle = self.before[
                self.cells.searchsorted((unique_cells >> shift | 1) << shift)
            ]
            odds = (high - middle + _PRIOR_COUNT) / (middle - low + _PRIOR_COUNT)
            logits = np.rint(STEPS_PER_LOGIT * np.log(odds)).clip(-127, 127)
            is_set = (unique_cells >> shift & 1).astype(bool)
            steps[:, bit] = np.where(is_set, logits, -logits)
            low = np.where(is_set, middle, low)
            high = np.where(is_set, high, middle)
        return steps.view(np.uint64).ravel()[inverse].reshape(cells.shape)


@dataclass(frozen=True)
class FrequentCellTable:
    """Open-addressing hash table whose ``entries`` hold at most one (cell, value) pair per slot."""

    entries: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray) -> FrequentCellTable:
        """Build a table from entries sorted by descending frequency.

        A few of the later entries may be dropped because all their candidate slots are occupied.
        """
        table = cls(
            np.zeros((2 << max(len(entries) - 1, 1).bit_length(), 2), np.uint64)
        )
        # An empty slot must hold a cell that never hashes to it. Cell 0 hashes to slot 0, so use 1.
        table.entries[0, 0] = 1
        occupied = np.zeros(len(table.entries), bool)
        for pending in np.array_split(entries, 64):
            for multiplier in _SLOT_MULTIPLIERS:
                slots, indices = np.unique(
                    table._slots(pending[:, 0], multiplier), return_index=True
                )
                slots, indices = slots[~occupied[slots]], indices[~occupied[slots]]
                table.entries[slots], occupied[slots] = pending[indices], True
                pending = np.delete(pending, indices, axis=0)
        return table

    def find(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of 1-D ``cells`` and the indices of misses, which must be fetched."""
        values = np.empty_like(cells)
        is_miss = np.empty(len(cells), bool)
        for start in range(0, len(cells), _CELLS_PER_PROBE):
            batch = slice(start, start + _CELLS_PER_PROBE)
            entries = self.entries.take(
                self._slots(cells[batch], _SLOT_MULTIPLIERS[0]), axis=0
            )
            values[batch], is_miss[batch] = entries[:, 1], entries[:, 0] != cells[batch]
        miss_indices = np.flatnonzero(is_miss)
        for multiplier in _SLOT_MULTIPLIERS[1:]:
            missing_cells = cells[miss_indices]
            entries = self.entries.take(self._slots(missing_cells, multiplier), axis=0)
            values[miss_indices] = entries[:, 1]
            miss_indices = miss_indices[entries[:, 0] != missing_cells]
        return values, miss_indices

    def _slots(self, cells: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        return (cells * multiplier >> 65 - len(self.entries).bit_length()).view(
            np.int64
        )


@dataclass(frozen=True)
class _ShardChunk:
    shard: int
    group: int | None
    cells: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.cells)


def tally(
    cell_counts: Iterable[tuple[np.ndarray, np.ndarray]], shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts as ``SHARD_CHUNK_SCHEMA`` rows, flushing at a size limit."""
    totals = _EMPTY_ARRAY, _EMPTY_ARRAY
    chunks = (_partially_aggregate(*pair) for pair in cell_counts)
    for chunk_batch in runs(chunks, _CELLS_PER_BATCH):
        totals = _merge_into_totals(*totals, chunk_batch)
        if len(totals[0]) >= _CELLS_PER_PARTIAL_COUNT:
            yield _split_by_shard(*totals, shards)
            totals = _EMPTY_ARRAY, _EMPTY_ARRAY
    yield _split_by_shard(*totals, shards)


def merge_partial_counts(partial_counts_df: DataFrame) -> DataFrame:
    """Merge the ``tally`` output of any number of tasks into one checkpointed row per shard."""

    def merge_shard(
        shard: int, chunks: Iterator[_ShardChunk]
    ) -> Iterator[pa.RecordBatch]:
        totals = _EMPTY_ARRAY, _EMPTY_ARRAY
        for chunk_batch in runs(chunks, _CELLS_PER_BATCH):
            totals = _merge_into_totals(*totals, chunk_batch)
        yield _serialize_chunks([_ShardChunk(shard, None, *totals)])

    with shuffles_released(partial_counts_df.sparkSession):
        return checkpoint(_map_shards(partial_counts_df, merge_shard))


def compute_count_histogram(counts: DataFrame) -> list[Row]:
    """Return a histogram of counts, sorted by descending log-scale bucket (``level``).

    Each row has the number of ``cells``, how many are ``words``, and those words' total ``tokens``.
    """

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _deserialize_chunks(batches):
            levels, is_word = (
                _quantize_counts(chunk.values),
                chunk.cells & WORD_BIT != 0,
            )
            sums = [
                np.bincount(levels, weights)
                for weights in (None, is_word, is_word * chunk.values)
            ]
            columns = np.int64([np.arange(len(sums[0])), *sums])[:, sums[0] > 0]
            yield pa.record_batch(list(columns), col_names)

    level_col, *sum_cols = col_names = ["level", "cells", "words", "tokens"]
    partial_df = counts.mapInArrow(
        compute_partial_histograms, ", ".join(f"{name} bigint" for name in col_names)
    )
    histogram_df = partial_df.groupBy(level_col).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return sorted(histogram_df.collect(), reverse=True)


def build_frequent_cell_table(
    counts: DataFrame, histogram: list[Row], max_cells: int
) -> FrequentCellTable:
    """Collect the cells and values of as many top ``histogram`` levels as fit in ``max_cells``."""
    cumulative_cells = accumulate(row.cells for row in histogram)
    cutoff_level = next(
        (
            row.level
            for row, total in zip(histogram, cumulative_cells)
            if total > max_cells
        ),
        -1,
    )

    def select_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _deserialize_chunks(batches):
            if (is_frequent := _quantize_counts(chunk.values) > cutoff_level).any():
                values = CellCounts(chunk.cells, chunk.values).values(
                    chunk.cells[is_frequent]
                )
                entries = np.stack(
                    [chunk.cells[is_frequent], values, chunk.values[is_frequent]],
                    axis=1,
                )
                yield pa.record_batch({"entries": [entries.tobytes()]})

    frequent_entries = _binary_to_uint64(
        counts.mapInArrow(select_frequent, "entries binary").toArrow()["entries"]
    ).reshape(-1, 3)
    frequent_entries = frequent_entries[np.argsort(frequent_entries[:, 2])[::-1], :2]
    return FrequentCellTable.of(frequent_entries)


def build_lookup_request(
    frequent_table: FrequentCellTable,
    cells: Iterable[np.ndarray],
    shards: int,
    group: int,
) -> pa.RecordBatch:
    """Return a group's distinct cells not in ``frequent_table`` as ``SHARD_CHUNK_SCHEMA`` rows."""
    missing_cells = np.concatenate(
        [_unique_cells(batch[frequent_table.find(batch)[1]]) for batch in cells]
    )
    return _split_by_shard(_unique_cells(missing_cells), _EMPTY_ARRAY, shards, group)


def fetch_values(counts: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Fill in ``values`` for the cells of each row produced by ``build_lookup_request``."""

    def lookup_in_shard(
        shard: int, chunks: Iterator[_ShardChunk]
    ) -> Iterator[pa.RecordBatch]:
        first_chunk = next(chunks)
        if first_chunk.group is None:
            shard_counts = CellCounts(first_chunk.cells, first_chunk.values)
        else:
            shard_counts = CellCounts(_EMPTY_ARRAY, _EMPTY_ARRAY)
            chunks = chain([first_chunk], chunks)
        for chunk_batch in runs(chunks, _CELLS_PER_BATCH):
            values = shard_counts.values(
                np.concatenate([chunk.cells for chunk in chunk_batch])
            )
            results = zip(
                chunk_batch,
                np.split(values, np.cumsum([len(chunk) for chunk in chunk_batch])),
            )
            yield _serialize_chunks(
                [
                    _ShardChunk(shard, chunk.group, chunk.cells, chunk_values)
                    for chunk, chunk_values in results
                ]
            )

    return _map_shards(counts.union(requests_df), lookup_in_shard)


def merge_shard_chunks(chunks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``SHARD_CHUNK_SCHEMA`` rows from distinct shards into sorted cells and values."""
    sorted_chunks = chunks.sort_by("shard")
    return _binary_to_uint64(sorted_chunks["cells"]), _binary_to_uint64(
        sorted_chunks["values"]
    )


def sum_sorted_counts(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate sorted ``cells`` and sum the counts for each."""
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    return cells[starts], np.add.reduceat(counts, starts)


def approx_argsort(cells: np.ndarray) -> np.ndarray:
    """Compute a fast approximate ``argsort`` by trading each cell's middle bits for its index.

    Cells that share all the remaining high bits are rare, but may be misordered or interleaved.
    """
    index_bits = len(cells).bit_length()
    low_mask = WORD_BIT | 255
    keys = cells & ~np.uint64((low_mask + 1 << index_bits) - 1)
    keys |= (cells & low_mask) << index_bits
    keys |= np.arange(len(cells), dtype=np.uint64)
    keys.sort()
    keys &= 2**index_bits - 1
    return keys.view(np.int64)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    return (_LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.int64)


def _map_shards(
    df: DataFrame,
    func: Callable[[int, Iterator[_ShardChunk]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Repartition by shard and stream each shard's chunks through ``func``, null groups first."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(_deserialize_chunks(batches), attrgetter("shard")):
            yield from func(shard, chunks)

    return (
        df.repartition("shard")
        .sortWithinPartitions("shard", "group")
        .mapInArrow(process_partition, SHARD_CHUNK_SCHEMA)
    )


def _partially_aggregate(cells: np.ndarray, counts: np.ndarray) -> _ShardChunk:
    order = approx_argsort(cells)
    return _ShardChunk(
        0, None, *sum_sorted_counts(cells.take(order), counts.take(order))
    )


def _merge_into_totals(
    cells: np.ndarray, counts: np.ndarray, chunks: list[_ShardChunk]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge chunks into the large running totals, which are copied once and never re-sorted."""
    chunk_cells, chunk_counts = _aggregate_chunks(chunks)
    positions = cells.searchsorted(chunk_cells)
    is_new = positions == len(cells)
    is_new[~is_new] = cells[positions[~is_new]] != chunk_cells[~is_new]
    counts = np.insert(counts, positions[is_new], 0)
    counts[positions + is_new.cumsum() - is_new] += chunk_counts
    return np.insert(cells, positions[is_new], chunk_cells[is_new]), counts


def _aggregate_chunks(chunks: list[_ShardChunk]) -> tuple[np.ndarray, np.ndarray]:
    cells = np.concatenate([chunk.cells for chunk in chunks])
    counts = np.concatenate([chunk.values.view(np.uint64) for chunk in chunks])
    # Each chunk is already sorted, or nearly so, which makes a stable sort essentially a merge.
    order = np.argsort(cells, kind="stable")
    return sum_sorted_counts(cells.take(order), counts.take(order))


def _unique_cells(cells: np.ndarray) -> np.ndarray:
    # return_counts forces NumPy's sort-based path, which is much faster than its hash-based one.
    return np.unique(cells, return_counts=True)[0]


def _split_by_shard(
    cells: np.ndarray, values: np.ndarray, shards: int, group: int | None = None
) -> pa.RecordBatch:
    shard_ids, starts = np.unique((cells >> 32) * shards >> 32, return_index=True)
    spans = zip(shard_ids.tolist(), pairwise([*starts, len(cells)]))
    return _serialize_chunks(
        [
            _ShardChunk(shard, group, cells[start:end], values[start:end])
            for shard, (start, end) in spans
        ]
    )


def _serialize_chunks(chunks: list[_ShardChunk]) -> pa.RecordBatch:
    rows = [
        vars(chunk) | {"cells": chunk.cells.tobytes(), "values": chunk.values.tobytes()}
        for chunk in chunks
    ]
    return pa.RecordBatch.from_pylist(rows, _SHARD_CHUNK_ARROW_SCHEMA)


def _deserialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShardChunk]:
    for batch in batches:
        for shard, group, *buffers in zip(*batch.to_pydict().values()):
            yield _ShardChunk(
                shard, group, *(np.frombuffer(buffer, np.uint64) for buffer in buffers)
            )


def _binary_to_uint64(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)
