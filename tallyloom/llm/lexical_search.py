"""Exact top-k document retrieval for many queries, using BM25 in integer arithmetic.

The index is sharded by document, so a term that occurs in every document causes no skew and
postings are never shuffled. Each task searches its own shards and emits only its local top-k
documents per query for the final merge.

Exact summaries over all terms would grow quadratically with document length. Each index is
therefore restricted to the vocabulary of one block of queries; no other term affects their scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.execution import checkpoint, checkpoint_and_observe, checkpoint_and_sum
from tallyloom.llm.batches import prepare_for_python_udf, limit_arrow_batch_size, runs
from tallyloom.llm.documents import id_nulls_last, restore_null_id, text_bytes
from tallyloom.llm.posting_blocks import (
    MAX_IMPACT,
    SHARD_SCHEMA,
    TopKCollector,
    Shard,
    build_shard,
)
from tallyloom.operators.ordering import top_n_per_group
from tallyloom.operators.unions import union_by_name
from tallyloom.sources.literals import create_empty_df

QUERY_BLOCK_BYTES = 2**22
SHARD_POSTINGS = 2**18

RANKING_SCHEMA = "item_id bigint, rank int, doc_id bigint, score bigint"

# Fixed overhead added to each query's byte size and each document's posting count.
_OVERHEAD = 32
_TERM_TRANSLATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()
_INT_LIST_TYPE = pa.list_(pa.int32())
_TERM_VECTOR_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "length": pa.int64(),
        "terms": _INT_LIST_TYPE,
        "counts": _INT_LIST_TYPE,
    }
)
_HIT_SCHEMA = pa.schema(
    dict.fromkeys(("query", "item_id", "doc_id", "score"), pa.int64())
)


def extract_terms(text: bytes) -> list[bytes]:
    """Tokenise text into runs of ASCII alphanumerics and non-ASCII bytes, lowercasing only A-Z."""
    return text.translate(_TERM_TRANSLATION_TABLE).split()


@dataclass(frozen=True)
class Query:
    """A search query. ``len()`` gives its size in a query block, including overhead."""

    item_id: int | None
    text: bytes

    def __len__(self) -> int:
        return len(self.text) + _OVERHEAD


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, doc_freq: int, documents: int) -> int:
        """Return a term's inverse document frequency, scaled by 1000."""
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def damping(self, length: int, documents: int, total_length: int) -> int:
        """Return the length-normalised k1 (the term frequency at half impact), scaled by 1000."""
        length_norm = self.b_percent * length * documents // total_length
        return self.k1_tenths * (100 - self.b_percent + length_norm)


@dataclass(frozen=True)
class LexicalIndex:
    """Checkpointed ``shards``, with the id (``numbers``) and IDF weight of each vocabulary term."""

    shards: DataFrame
    numbers: Mapping[bytes, int]
    weights: np.ndarray

    def search(self, queries: Sequence[Query], top: int = 20) -> DataFrame:
        """Return each query's top documents as ``RANKING_SCHEMA``. Its terms must be indexed."""
        if top < 1:
            raise ValueError("at least one document must be asked for")
        spark = self.shards.sparkSession
        broadcast_queries = spark.sparkContext.broadcast(
            [self._weighted(query) for query in queries]
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searches = [
                (*query, TopKCollector(top)) for query in broadcast_queries.value
            ]
            for batch in batches:
                for shard in map(Shard.from_row, repeat(batch), range(len(batch))):
                    for _, terms, weights, collector in searches:
                        shard.search(terms, weights, collector)
            hits = [
                (query_idx, item_id, doc_id, score)
                for query_idx, (item_id, _, _, collector) in enumerate(searches)
                for doc_id, score in zip(
                    collector.doc_ids.tolist(), collector.scores.tolist()
                )
            ]
            if hits:
                yield pa.record_batch(list(zip(*hits)), schema=_HIT_SCHEMA)

        limit_arrow_batch_size(spark)
        hits = self.shards.mapInArrow(search_partition, from_arrow_schema(_HIT_SCHEMA))
        # Merge in two stages, salted by ``lane``, so no single task receives all hits for a query.
        num_salts = 1 + math.isqrt(self.shards.rdd.getNumPartitions())
        hits = hits.withColumn("lane", pmod(xxhash64("doc_id"), lit(num_salts)))
        order = [desc("score"), "doc_id"]
        candidates = top_n_per_group(hits, ["query", "lane"], order, top, "rank").drop(
            "rank"
        )
        return top_n_per_group(candidates, ["query"], order, top, "rank").select(
            "item_id", "rank", restore_null_id(col("doc_id")).alias("doc_id"), "score"
        )

    def _weighted(self, query: Query) -> tuple[int | None, np.ndarray, np.ndarray]:
        term_counts = Counter(extract_terms(query.text))
        if unknown_terms := [term for term in term_counts if term not in self.numbers]:
            raise ValueError(
                f"the index was not built for the term {unknown_terms[0]!r}"
            )
        terms = np.array([self.numbers[term] for term in term_counts], np.int64)
        weights = self.weights[terms] * np.array(list(term_counts.values()), np.int64)
        return query.item_id, terms[weights > 0], weights[weights > 0]


def search(
    documents: DataFrame, queries: DataFrame, top: int = 20, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Rank all ``documents`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns up to ``top`` documents with a positive ``score`` per query, with a 1-based ``rank``.
    Ties are broken by ``doc_id``, nulls last. Every occurrence of a query term counts. A null or
    empty text has no terms and never matches; long texts are not truncated. Duplicate rows are
    treated as separate documents or queries. If either input is empty, so is the result. Other
    columns are ignored.

    Queries are processed in blocks of ``QUERY_BLOCK_BYTES``, with one document scan per block.
    """
    query_texts = queries.select(
        col("item_id").cast("bigint"), text_bytes().alias("text")
    )
    query_texts, total_bytes = checkpoint_and_sum(
        query_texts, octet_length("text") + _OVERHEAD
    )
    rows = query_texts.repartition(
        1 + total_bytes // QUERY_BLOCK_BYTES
    ).toLocalIterator()
    rankings = [create_empty_df(documents.sparkSession, RANKING_SCHEMA)]
    for block in runs(
        (Query(item_id, bytes(text)) for item_id, text in rows), QUERY_BLOCK_BYTES
    ):
        vocabulary = (term for query in block for term in extract_terms(query.text))
        rankings.append(build_index(documents, vocabulary, scoring).search(block, top))
    return union_by_name(rankings)


def build_index(
    documents: DataFrame, vocabulary: Iterable[bytes], scoring: Bm25 = Bm25()
) -> LexicalIndex:
    """Index documents by the terms in ``vocabulary``. Document lengths still count all terms."""
    term_ids = {term: term_id for term_id, term in enumerate(sorted(set(vocabulary)))}
    vectors, (doc_count, total_length) = checkpoint_and_observe(
        _build_term_vectors(documents, term_ids),
        count_if(col("length") > 0),
        F.sum("length"),
    )
    weights = np.zeros(len(term_ids), np.int64)
    for term, doc_freq in (
        vectors.select(explode("terms")).groupBy("col").count().collect()
    ):
        weights[term] = scoring.weight(doc_freq, doc_count)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_into_shards(batches):
            terms, counts = (
                rows[name].combine_chunks() for name in ("terms", "counts")
            )
            sizes = terms.value_lengths().to_numpy()
            counts = np.int64(counts.flatten())
            damping = [
                scoring.damping(n, doc_count, total_length)
                for n in rows["length"].to_pylist()
            ]
            impacts = (
                1000
                * MAX_IMPACT
                * counts
                // (1000 * counts + np.repeat(damping, sizes))
            )
            doc_ids = rows["doc_id"].to_numpy()
            yield build_shard(
                doc_ids, sizes, terms.flatten().to_numpy(), impacts
            ).to_row()

    shards = vectors.where("size(terms) > 0").mapInArrow(
        build_shards, from_arrow_schema(SHARD_SCHEMA)
    )
    return LexicalIndex(checkpoint(shards), term_ids, weights)


def _build_term_vectors(
    documents: DataFrame, term_ids: Mapping[bytes, int]
) -> DataFrame:
    """Return each document's ``length``, the ids of its vocabulary ``terms`` and their ``counts``."""
    broadcast_term_ids = documents.sparkSession.sparkContext.broadcast(term_ids)

    def vectorise_text(text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
        token_ids = np.fromiter(
            map(broadcast_term_ids.value.get, extract_terms(text), repeat(-1)), np.int32
        )
        terms, counts = np.unique(token_ids[token_ids >= 0], return_counts=True)
        return len(token_ids), terms, counts.astype(np.int32)

    def vectorise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = zip(*map(vectorise_text, batch["text"].to_pylist()))
            yield pa.record_batch(
                [batch["doc_id"], *columns], schema=_TERM_VECTOR_SCHEMA
            )

    texts = documents.select(
        id_nulls_last("doc_id").alias("doc_id"), text_bytes().alias("text")
    )
    return prepare_for_python_udf(texts).mapInArrow(
        vectorise_batches, from_arrow_schema(_TERM_VECTOR_SCHEMA)
    )


def _batch_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows into tables, ending each once it reaches ``SHARD_POSTINGS`` with overhead."""
    buffer = _TERM_VECTOR_SCHEMA.empty_table()
    for batch in batches:
        buffer = pa.concat_tables([buffer, pa.table(batch).cast(_TERM_VECTOR_SCHEMA)])
        while True:
            row_sizes = (
                buffer["terms"].combine_chunks().value_lengths().to_numpy() + _OVERHEAD
            )
            if (last_row := row_sizes.cumsum().searchsorted(SHARD_POSTINGS)) == len(
                buffer
            ):
                break
            yield buffer[: last_row + 1]
            buffer = buffer[last_row + 1 :]
    if len(buffer):
        yield buffer
