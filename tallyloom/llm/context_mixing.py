"""Byte-level language model based on online logistic context mixing.

Follows Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).
Four predictors, each keyed by the hash of a different context, estimate the log-odds of the next
bit from counts over the full training corpus. A mixer combines them using a weight set selected by
the position within the current word, and an adaptive probability map (APM) refines the result.

The mixer and APM are reset for each text and updated online after every block of bytes. Each bit
is therefore predicted from earlier bits only, probabilities sum to one, and a text's score is
independent of the other texts in its batch. Blocks start small for fast adaptation, then grow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, octet_length, pmod, xxhash64

from tallyloom.llm.batches import prepare_for_python_udf, limit_arrow_batch_size, runs
from tallyloom.llm.context_counts import (
    SHARD_CHUNK_SCHEMA,
    STEPS_PER_LOGIT,
    WORD_BIT,
    FrequentCellTable,
    compute_count_histogram,
    fetch_values,
    build_frequent_cell_table,
    merge_shard_chunks,
    sum_sorted_counts,
    build_lookup_request,
    merge_partial_counts,
    tally,
)
from tallyloom.llm.documents import with_row_key, row_key, text_bytes
from tallyloom.llm.unigrams import UnigramStats, WordSpans
from tallyloom.operators.lookups import join_aggregated

# N-gram context lengths in bytes. One further predictor uses the prefix of the current word.
ORDERS = (1, 3, 5)
END_OF_TEXT = b"\n"
BROADCAST_CELLS = 2**21
BYTES_PER_SHARD = 2**23

_METRICS_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, bits_per_byte double"
_HISTORY_BYTES = 8
_NUM_GATES = _HISTORY_BYTES + 1
_INITIAL_WEIGHTS = (0.1, 0.3, 0.25, 0.45)
_LEARNING_RATE = 0.3
_PRIOR_BYTES = 40
_BLOCK_BYTES = (16, 16, 32, 64, 128, 256, 512, 1024)

_MAP_LOGITS = np.linspace(-12, 12, 49, dtype=np.float32)
_MAP_PRIOR_BITS = 200

_BYTES_PER_BATCH = 2**21
_BYTES_PER_LOOKUP = 2**18
_BYTES_PER_MIX = 2**15
_BYTES_PER_SPELLING = 2**19
_BYTES_PER_SORT = 2**21
_BYTES_PER_VOCABULARY = 2**23
_GOLDEN_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()


@dataclass(frozen=True)
class ContextModel:
    """Sharded context and word ``counts``, plus a lookup table of frequent cells (``head``)."""

    counts: DataFrame
    shards: int
    head: FrequentCellTable
    unigrams: UnigramStats

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score`` (log10 probability) and ``bits_per_byte`` for each full text.

        Both are computed on the ``normalised`` text. Null or blank text is scored as just the
        end-of-text marker. Duplicate rows are all scored, and empty input gives empty output.
        """
        scored_df = join_aggregated(
            with_row_key(documents, "text"), self.scores_by_key(documents), ["key"]
        )
        row = col("row")
        for name in ("score", "bits_per_byte"):
            row = row.withField(name, col(name))
        return scored_df.select(row.alias("row")).select("row.*")

    def scores_by_key(self, documents: DataFrame) -> DataFrame:
        """Return one row per distinct ``row_key("text")``, with its ``doc_id`` and ``copies``.

        Includes ``score``, ``bits_per_byte`` and the columns from ``UnigramStats.measure``. Texts
        are hash-partitioned into groups of a few megabytes. Each group fetches every cell missing
        from ``head`` from the shards once, so scores do not depend on which cells are broadcast.
        """
        spark = documents.sparkSession
        shards = self.shards
        unigrams = self.unigrams
        broadcast_entries = spark.sparkContext.broadcast(self.head.entries)

        def build_group_request(texts: pa.Table) -> pa.Table:
            cell_batches = (
                cells for cells, _ in _count_cells(texts["text"].to_pylist())
            )
            return pa.table(
                build_lookup_request(
                    FrequentCellTable(broadcast_entries.value),
                    cell_batches,
                    shards,
                    texts["group"][0].as_py(),
                )
            )

        def score_group(texts: pa.Table, responses: pa.Table) -> pa.Table:
            frequent_table, (rare_cells, rare_values) = FrequentCellTable(
                broadcast_entries.value
            ), merge_shard_chunks(responses)

            def lookup_values(cells: np.ndarray) -> np.ndarray:
                values, miss_indices = frequent_table.find(cells)
                values[miss_indices] = rare_values[
                    rare_cells.searchsorted(cells[miss_indices])
                ]
                return values

            def score_batch(batch: list[bytes]) -> pa.Table:
                bits = compute_code_lengths(batch, lookup_values)
                lengths = list(map(len, batch))
                scores = {
                    "score": -bits * math.log10(2),
                    "bits_per_byte": bits / lengths,
                }
                return pa.table(unigrams.measure(batch, lookup_values) | scores)

            normalised_texts = map(normalised, texts["text"].to_pylist())
            scores = pa.concat_tables(
                map(score_batch, runs(normalised_texts, _BYTES_PER_BATCH))
            )
            return pa.table(
                [*texts.select(passthrough_cols), *scores],
                [*passthrough_cols, *scores.column_names],
            )

        limit_arrow_batch_size(spark)
        passthrough_cols = ["key", "doc_id", "copies"]
        # Use several groups per task to balance the load across tasks.
        group_id = pmod(
            xxhash64("key"), lit(4 * _estimate_num_partitions(documents))
        ).cast("int")
        deduplicated_df = (
            documents.select(
                row_key("text").alias("key"), "doc_id", text_bytes().alias("text")
            )
            .withColumn("group", group_id)
            .repartition("group")
            .groupBy("group", "key", "doc_id")
            .agg(first("text").alias("text"), count("*").alias("copies"))
        )
        grouped = deduplicated_df.groupBy("group")
        responses_df = fetch_values(
            self.counts, grouped.applyInArrow(build_group_request, SHARD_CHUNK_SCHEMA)
        )
        output_schema = f"{deduplicated_df.select(passthrough_cols).schema.toDDL()}, {_METRICS_SCHEMA}"
        return grouped.cogroup(responses_df.groupBy("group")).applyInArrow(
            score_group, output_schema
        )


def fit_context_model(
    documents: DataFrame, broadcast_cells: int = BROADCAST_CELLS
) -> ContextModel:
    """Fit a model by counting words and (context, next byte) pairs in one pass over ``text``.

    Texts are counted in full, including duplicate rows. Up to ``broadcast_cells`` of the most
    frequent cells are broadcast for local lookup, which affects performance only. With empty
    input, the model gives every bit a probability of 0.5.
    """
    shards = _estimate_num_partitions(documents)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for text in batch["text"].to_pylist())
        return tally(_count_cells(texts), shards)

    partial_counts_df = prepare_for_python_udf(
        documents.select(text_bytes().alias("text"))
    ).mapInArrow(count_partition, SHARD_CHUNK_SCHEMA)
    counts = merge_partial_counts(partial_counts_df)
    histogram = compute_count_histogram(counts)
    unigrams = UnigramStats(
        sum(row.tokens for row in histogram), sum(row.words for row in histogram)
    )
    return ContextModel(
        counts,
        shards,
        build_frequent_cell_table(counts, histogram, broadcast_cells),
        unigrams,
    )


def normalised(text: bytes) -> bytes:
    """Lowercase ASCII letters, collapse and trim whitespace, and append ``END_OF_TEXT``."""
    segments = text.translate(_NORMALIZATION_TABLE).split(b"  ")
    return b" ".join(filter(None, map(bytes.strip, segments))) + END_OF_TEXT


def compute_code_lengths(
    texts: Sequence[bytes], lookup_steps: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the code length of each text in bits, processing all texts in lockstep.

    ``lookup_steps`` maps cells to their quantized log-odds.
    """
    longest_first = np.argsort([-len(text) for text in texts])
    stream = _ByteStream([texts[index] for index in longest_first])
    mixer = _Mixer(len(texts))
    apm = _AdaptiveProbabilityMap(len(texts))
    bits = np.zeros(len(texts))
    blocks = stream.blocks(chain(_BLOCK_BYTES, repeat(_BLOCK_BYTES[-1])))
    for block, steps in _iter_blocks_with_steps(stream, blocks, lookup_steps):
        logits, probs = mixer.predict_and_learn(
            block, steps, stream.depths.take(block.places)
        )
        probs += apm.predict_and_learn(block, logits)
        probs *= 0.5
        bits[longest_first[block.texts]] -= block.sums(
            np.log2(probs, out=probs).sum(axis=0)
        )
    return bits


def _iter_blocks_with_steps(
    stream: _ByteStream,
    blocks: Iterable[_Block],
    lookup_steps: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[_Block, np.ndarray]]:
    """Yield each block with its observed bits' quantized log-odds, as (predictor, bit, byte)."""
    # Batching lookups across blocks keeps the frequent cells in the CPU cache.
    for block_batch in runs(blocks, _BYTES_PER_LOOKUP):
        ends = np.cumsum([len(block) for block in block_batch])
        cells = np.empty((len(_INITIAL_WEIGHTS), ends[-1]), np.uint64)
        for block, block_cells in zip(block_batch, np.hsplit(cells, ends)):
            stream.fill_cells(block.places, block_cells)
        batch_steps = lookup_steps(cells.ravel()).reshape(cells.shape)
        for block, packed_steps in zip(block_batch, np.hsplit(batch_steps, ends)):
            steps = np.empty((len(packed_steps), 8, len(block)), np.float32)
            for predictor_steps, packed_row in zip(steps, packed_steps):
                predictor_steps[:] = packed_row.view(np.int8).reshape(-1, 8).T.copy()
            yield block, steps


def _estimate_num_partitions(documents: DataFrame) -> int:
    """Return a partition count of one per ``BYTES_PER_SHARD`` of text, at least one per core."""
    total_bytes = (
        documents.select(F.sum(octet_length(text_bytes()) + _HISTORY_BYTES)).first()[0]
        or 0
    )
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(total_bytes / BYTES_PER_SHARD))


def _count_cells(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial (cells, counts) for all words and byte contexts in the ``normalised`` texts."""
    for batch in runs(map(normalised, texts), _BYTES_PER_VOCABULARY):
        for sub_batch in runs(batch, _BYTES_PER_SORT):
            yield from _count_ngram_contexts(sub_batch)
        words = WordSpans(b"".join(batch))
        word_indices, counts = words.vocabulary()
        lengths = words.lengths[word_indices]
        yield from _count_word_contexts(
            words.spelled(word_indices), (lengths + 1).cumsum(), counts
        )
        cells = np.append(
            words.cells[word_indices[lengths > 0]], WordSpans(END_OF_TEXT).cells
        )
        yield cells, np.append(counts[lengths > 0], len(batch))


def _count_ngram_contexts(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count cells for all ``ORDERS``, sorting only the longest n-grams and rolling up the rest."""
    joined = (END_OF_TEXT * _HISTORY_BYTES).join([b"", *texts])
    # The latest byte in each window is the most significant, so one sort also orders lower orders.
    windows = np.ndarray(
        len(joined) - _HISTORY_BYTES, "<u8", joined, offset=1, strides=(1,)
    )
    span_lengths = np.array([(len(text), _HISTORY_BYTES) for text in texts]).ravel()[
        :-1
    ]
    in_text = np.resize([True, False], len(span_lengths)).repeat(span_lengths)
    for start in range(0, len(windows), 2 * _BYTES_PER_SORT):
        batch = slice(start, start + 2 * _BYTES_PER_SORT)
        ngrams = windows[batch][in_text[batch]]
        ngrams >>= 8 * (7 - max(ORDERS))
        ngrams, counts = np.unique(ngrams, return_counts=True)
        for predictor, order in enumerate(ORDERS):
            order_ngrams, order_counts = sum_sorted_counts(
                ngrams >> 8 * (max(ORDERS) - order), counts
            )
            yield _compute_cell_keys(
                predictor, order_ngrams & 256**order - 1, order_ngrams >> 8 * order
            ), order_counts


def _count_word_contexts(
    vocab_bytes: bytes, word_ends: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count word-prefix cells, scanning each distinct word once and weighting it by its count."""
    for start in range(0, len(vocab_bytes), _BYTES_PER_SPELLING):
        stop = start + _BYTES_PER_SPELLING
        overlap = min(start, _HISTORY_BYTES)
        stream = _ByteStream([vocab_bytes[start - overlap : stop]])
        word_slice = slice(
            word_ends.searchsorted(start), word_ends.searchsorted(stop) + 1
        )
        lengths = np.diff(np.minimum(word_ends[word_slice], stop), prepend=start)
        contexts = _extract_word_prefixes(
            stream.histories[overlap:], stream.depths[overlap:]
        )
        yield _compute_cell_keys(len(ORDERS), contexts, stream.bytes[overlap:]), counts[
            word_slice
        ].repeat(lengths)


def _extract_word_prefixes(
    histories: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    return histories >> 64 - 8 * prefix_lengths


def _compute_cell_keys(
    predictor: int,
    contexts: np.ndarray,
    next_bytes: np.ndarray,
    out: np.ndarray | None = None,
) -> np.ndarray:
    cells = np.bitwise_xor(contexts, predictor + 1 << 48, out=out)
    cells *= _GOLDEN_MULTIPLIER
    cells &= ~np.uint64(WORD_BIT | 255)
    cells |= next_bytes
    return cells


@dataclass(frozen=True)
class _Block:
    """The next ``sizes`` bytes of a slice of ``texts``, with their stream offsets in ``places``."""

    texts: slice
    sizes: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            per_byte, self.sizes.cumsum() - self.sizes, dtype=np.float64
        )


class _ByteStream:
    """Concatenated texts, each left-padded with a blank history. Expects longest texts first."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = (END_OF_TEXT * _HISTORY_BYTES).join([b"", *texts])
        self.lengths = np.array([len(text) for text in texts])
        self.starts = (
            (self.lengths + _HISTORY_BYTES).cumsum() - self.lengths - _HISTORY_BYTES
        )
        self.bytes = np.frombuffer(joined, np.uint8)[_HISTORY_BYTES:]
        self.histories = np.ndarray(len(self.bytes), "<u8", joined, strides=(1,)).copy()
        in_word = np.frombuffer(joined, np.uint8) > ord(" ")
        self.depths = np.zeros(len(self.bytes), np.uint8)
        for offset in range(_HISTORY_BYTES):
            self.depths = (self.depths + 1) * in_word[offset:][: len(self.bytes)]

    def blocks(self, block_sizes: Iterator[int]) -> Iterator[_Block]:
        """Yield successive blocks of the unfinished texts, about ``_BYTES_PER_MIX`` bytes each."""
        offset = 0
        while num_unfinished := np.count_nonzero(self.lengths > offset):
            block_size = next(block_sizes)
            texts_per_block = math.ceil(_BYTES_PER_MIX / block_size)
            for start in range(0, num_unfinished, texts_per_block):
                text_slice = slice(start, min(start + texts_per_block, num_unfinished))
                sizes = np.minimum(self.lengths[text_slice] - offset, block_size)
                shifts = (
                    self.starts[text_slice] + offset - (sizes.cumsum() - sizes)
                ).repeat(sizes)
                yield _Block(text_slice, sizes, shifts + np.arange(len(shifts)))
            offset += block_size

    def fill_cells(self, places: np.ndarray, out: np.ndarray) -> None:
        """Write the cells at ``places`` to ``out``: one row per order, then one for word prefix."""
        histories = self.histories.take(places)
        next_bytes = self.bytes.take(places).astype(np.uint64)
        for predictor, order in enumerate(ORDERS):
            _compute_cell_keys(
                predictor, histories >> 64 - 8 * order, next_bytes, out[predictor]
            )
        _compute_cell_keys(
            len(ORDERS),
            _extract_word_prefixes(histories, self.depths.take(places)),
            next_bytes,
            out[-1],
        )


class _Mixer:
    """Weights per text and gate, trained by online gradient descent with learning rate decay."""

    def __init__(self, num_texts: int) -> None:
        self.weights = np.tile(
            np.float32(_INITIAL_WEIGHTS)[:, None], num_texts * _NUM_GATES
        )
        self.seen = np.full(num_texts * _NUM_GATES, _PRIOR_BYTES)

    def predict_and_learn(
        self, block: _Block, steps: np.ndarray, prefix_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        gate_slice = slice(
            block.texts.start * _NUM_GATES, block.texts.stop * _NUM_GATES
        )
        weights = self.weights[:, gate_slice]
        bytes_seen = self.seen[gate_slice]
        gates = (
            np.arange(0, len(bytes_seen), _NUM_GATES).repeat(block.sizes)
            + prefix_lengths
        )
        logits = np.einsum(
            "pbn,pn->bn", steps, (weights / STEPS_PER_LOGIT).take(gates, axis=1)
        )
        logits.clip(_MAP_LOGITS[0], _MAP_LOGITS[-1], out=logits)
        probs = _sigmoid(logits)
        bytes_seen += np.bincount(gates, minlength=len(bytes_seen))
        learning_rates = _LEARNING_RATE / STEPS_PER_LOGIT / bytes_seen
        for predictor_weights, gradients in zip(
            weights, np.einsum("pbn,bn->pn", steps, 1 - probs)
        ):
            predictor_weights += learning_rates * np.bincount(
                gates, gradients, len(predictor_weights)
            )
        return logits, probs


class _AdaptiveProbabilityMap:
    """Calibrates the mixer's predictions using each text's hit rate per logit bucket."""

    def __init__(self, num_texts: int) -> None:
        self.hits = np.tile(
            _MAP_PRIOR_BITS * _sigmoid(np.float64(_MAP_LOGITS)), (num_texts, 1)
        )

    def predict_and_learn(self, block: _Block, logits: np.ndarray) -> np.ndarray:
        hits = self.hits[block.texts]
        zero_buckets = np.arange(
            len(_MAP_LOGITS) // 2, hits.size, len(_MAP_LOGITS), np.float32
        )
        buckets = logits * (1 / (_MAP_LOGITS[1] - _MAP_LOGITS[0]))
        np.rint(buckets, out=buckets)
        buckets += zero_buckets.repeat(block.sizes)
        buckets = buckets.astype(np.int64)
        # A hit at logit x is a miss at logit -x, so reversing the buckets gives the miss counts.
        hit_rates = np.float32(hits / (hits + hits[:, ::-1]))
        hits += np.bincount(buckets.ravel(), minlength=hit_rates.size).reshape(
            hit_rates.shape
        )
        # All indices are in range; "wrap" is used because it has the cheapest bounds check.
        return hit_rates.take(buckets, mode="wrap")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    denominator = np.negative(logits)
    np.exp(denominator, out=denominator)
    denominator += 1
    return np.reciprocal(denominator, out=denominator)
