"""Tokenise documents and pack them into fixed-capacity training sequences.

Each task tokenises its partition and packs it on the fly with the minimum bin slack heuristic,
which avoids shuffling the tokens. This leaves at most one underfilled sequence per task. Those are
repartitioned and repacked until at most one remains overall.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, count

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tallyloom.llm.batches import prepare_for_python_udf
from tallyloom.llm.bin_slack import ID_BYTES, DocumentChunk, pack_windows
from tallyloom.llm.documents import text_bytes
from tallyloom.llm.word_memory import WordTokenCache, build_byte_ranks, text_ids
from tallyloom.operators.unions import union_by_name
from tallyloom.session import new_scratch_path

LEFTOVERS_PER_TASK = 1024

_TOKENS_PER_BATCH = 2**19
_SPAN_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "doc_tokens", "start", "length", "offset"), pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "ids": pa.binary(), "pieces": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class Encoder:
    """A tokenizer and its end-of-document token id.

    Set ``by_words`` only if the tokenizer meets the requirements described in ``word_memory``.
    """

    tokenizer: Tokenizer
    end_id: int
    by_words: bool = False


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = 4096,
    max_slack: int = 8,
    folder: str | None = None,
) -> DataFrame:
    """Pack each ``text``, untruncated, into sequences and write them under the new ``folder``.

    Each sequence has a unique ``sequence_id``, ``n_tokens``, ``ids`` (little-endian 32-bit token
    ids) and ``pieces``. A piece is a chunk of ``length`` tokens stored at ``offset``, taken from
    position ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens in total. Every token
    is in exactly one chunk, and at most one sequence is more than ``max_slack`` short of
    ``capacity``. A document is split only to meet that bound or because it exceeds ``capacity``.

    A null or empty text yields only the end-of-document token. Rows are not deduplicated, even if
    they share an id, and chunks of equal length are interchangeable. Empty input gives no
    sequences. Other columns are ignored. Which documents share a sequence depends on the input
    partitioning.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("the capacity must be positive, and the slack not negative")
    spark = documents.sparkSession
    end_token = encoder.end_id.to_bytes(ID_BYTES, "little")
    ranks = build_byte_ranks(encoder.tokenizer) if encoder.by_words else None
    # Workers reuse broadcast values across tasks, so the trailing list holds a per-worker word cache.
    tokenizer_broadcast = spark.sparkContext.broadcast((encoder.tokenizer, ranks, []))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentChunk]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, ranks, caches = tokenizer_broadcast.value
        if ranks and not caches:
            caches.append(WordTokenCache(tokenizer, ranks))
        encode = caches[0].text_ids if ranks else partial(text_ids, tokenizer)
        for doc_id, text in _rows(batches):
            ids = encode(text) + end_token
            yield DocumentChunk(doc_id, len(ids) // ID_BYTES, 0, ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_sequence_batches(tokenise(batches), capacity, max_slack)

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _build_sequence_batches(
            map(DocumentChunk._make, _rows(batches)), capacity, max_slack
        )

    texts = documents.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    packed = prepare_for_python_udf(texts).mapInArrow(
        pack, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    folder = folder or new_scratch_path(spark)
    completed_dfs = []
    next_id = 0
    is_underfilled = col("n_tokens") < capacity - max_slack
    for pass_index in count():
        observation = Observation()
        sequence_id = monotonically_increasing_id() + next_id
        packed = packed.select(sequence_id.alias("sequence_id"), "*")
        metrics = count_if(is_underfilled).alias("open"), F.max("sequence_id").alias(
            "last_id"
        )
        packed.observe(observation, *metrics).write.parquet(
            f"{folder}/pass-{pass_index}"
        )
        written = spark.read.schema(packed.schema).parquet(
            f"{folder}/pass-{pass_index}"
        )
        if observation.get["open"] <= 1:
            return union_by_name([*completed_dfs, written])
        completed_dfs.append(written.where(~is_underfilled))
        next_id = observation.get["last_id"] + 1
        num_tasks = math.ceil(observation.get["open"] / LEFTOVERS_PER_TASK)
        leftovers = (
            explode_chunks(written.where(is_underfilled))
            .select(*DocumentChunk._fields)
            .repartition(num_tasks)
        )
        packed = leftovers.mapInArrow(repack, from_arrow_schema(_SEQUENCE_SCHEMA))


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk, with its ``sequence_id`` and its slice of ``ids``."""
    chunk_ids_sql = (
        f"substring(ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length))"
    )
    chunks = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    return chunks.withColumn("ids", expr(chunk_ids_sql))


def pad_sequences(
    sequences: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Right-pad ``ids`` to ``capacity`` tokens, unless the token count is already a power of two."""
    padded_ids = rpad(
        "ids", ID_BYTES * capacity, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    is_power_of_two = bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded_ids)
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _build_sequence_batches(
    pieces: Iterable[DocumentChunk], capacity: int, max_slack: int
) -> Iterator[pa.RecordBatch]:
    def to_row(chunks: list[DocumentChunk]) -> dict:
        *offsets, n_tokens = accumulate((chunk.length for chunk in chunks), initial=0)
        spans = [
            (*chunk[:3], chunk.length, offset) for chunk, offset in zip(chunks, offsets)
        ]
        return {
            "n_tokens": n_tokens,
            "ids": b"".join(chunk.ids for chunk in chunks),
            "pieces": spans,
        }

    rows = map(to_row, pack_windows(pieces, capacity, max_slack))
    for batch_rows in batched(rows, math.ceil(_TOKENS_PER_BATCH / capacity)):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)
