"""Test lexical search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import lexical_search, posting_blocks
from tallyloom.llm.lexical_search import Query, build_index, search
from tallyloom.llm.posting_blocks import TopKCollector, build_shard
from tallyloom.llm.queries import ranked_documents
from tallyloom.sql_specs import get_sql_spec
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    ascii_lower,
    generate_text,
    table,
)

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_search(documents, items, top_k):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text, *_ in documents if terms(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    n_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    idf = {
        t: int(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }

    def compute_bm25(term_freqs, query_freqs):
        length_norm = 75 + 25 * term_freqs.total() * n_docs // total_terms
        impacts = {
            term: 10**9 * n // (1000 * n + 12 * length_norm)
            for term, n in term_freqs.items()
        }
        return sum(
            query_freqs[term] * idf[term] * impact for term, impact in impacts.items()
        )

    for item_id, text in items:
        query_freqs = Counter(terms(text))
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_term_freqs
            if (score := compute_bm25(term_freqs, query_freqs))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1))


def generate_topic_vectors(rng, count):
    """Generate dense vectors with ten shared terms and the rest drawn from one of twenty topics."""
    vectors = np.zeros((count, 1010), np.int64)
    for vector in vectors:
        term_ids = [*range(10), *(10 + 50 * rng.integers(20) + rng.choice(50, 15))]
        vector[term_ids] = rng.integers(
            1, posting_blocks.MAX_IMPACT, len(term_ids), endpoint=True
        )
    return vectors


def build_shard_from_vectors(vectors):
    doc_indices, term_ids = vectors.nonzero()
    return build_shard(
        np.arange(len(vectors)),
        np.bincount(doc_indices),
        term_ids,
        vectors[doc_indices, term_ids],
    )


@pytest.mark.parametrize("summary_bytes", [2**24, 2**16])
def test_block_skipping_returns_exact_top_k(monkeypatch, summary_bytes):
    monkeypatch.setattr(posting_blocks, "SUMMARY_BYTES", summary_bytes)
    rng = np.random.default_rng(1)
    vectors = generate_topic_vectors(rng, 2000)
    n_scored = 0
    shard = build_shard_from_vectors(vectors)
    assert len(shard.summaries) <= summary_bytes
    for query in generate_topic_vectors(rng, 50):
        query[:10] //= 20
        collector = TopKCollector(5)
        scores = vectors @ query
        shard.search(query.nonzero()[0], query[query > 0], collector)
        assert (
            collector.doc_ids.tolist()
            == np.argsort(-scores, kind="stable")[:5].tolist()
        )
        assert collector.scores.tolist() == scores[collector.doc_ids].tolist()
        n_scored += collector.scored
    # Every document shares a term with every query.
    assert summary_bytes < 2**24 or n_scored < 0.06 * 50 * len(vectors)


def test_blocks_cluster_similar_documents_and_store_max_impacts():
    vectors = generate_topic_vectors(np.random.default_rng(2), 2000)
    shard = build_shard_from_vectors(vectors)
    topics = vectors[:, 10:].argmax(axis=1) // 50
    for rank in (9, 500):
        block_starts = shard.block_starts[
            shard.list_starts[rank] : shard.list_starts[rank + 1] + 1
        ]
        blocks = np.split(shard.postings, block_starts)[1:-1]
        assert (
            sorted(np.concatenate(blocks))
            == vectors[:, shard.terms[rank]].nonzero()[0].tolist()
        )
        for postings, summary in zip(blocks, shard.summaries_of(rank), strict=True):
            max_impacts = vectors[postings][:, shard.terms[: rank + 1]].max(axis=0)
            assert (
                summary.tolist()
                == np.ceil(max_impacts / posting_blocks._QUANTIZATION_STEP).tolist()
            )
        dominant_topic_count = sum(
            np.bincount(topics[postings]).max() for postings in blocks
        )
        assert dominant_topic_count > 0.4 * sum(map(len, blocks))


def test_ranking_matches_brute_force_with_edge_cases_and_ties(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 1000)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 250_000)
    rng = random.Random(3)
    texts = [
        generate_text(rng, rng.randint(1, 80), WORDS[: rng.choice([9, 400])])
        for _ in range(300)
    ]
    documents = list(enumerate(texts))
    documents += [
        (n, "Tied, tied_COPY!") for n in rng.sample(range(300, 999), 150)
    ] + EDGE_CASE_ROWS
    items = [(n, generate_text(rng, 6, WORDS[:400])) for n in range(20)]
    items += [
        (20, "copy TIED copy"),
        (20, "copy TIED copy"),
        (21, "unheard"),
        (22, "?!"),
    ]
    items += [(23, LONG_TEXT), *(row[:2] for row in EDGE_CASE_ROWS)]
    actual_df = search(table(spark, documents), table(spark, items, ITEM_SCHEMA), top=7)
    assert_same_rows(actual_df, list(brute_force_search(documents, items, 7)))


def test_ranked_documents_matches_sql_spec(spark, medium_dir):
    assert_matches_sql(
        ranked_documents(spark, medium_dir), medium_dir, get_sql_spec(ranked_documents)
    )


def test_index_serves_queries_and_rejects_out_of_vocabulary_terms(spark):
    documents_df = table(spark, [(1, "red fox"), (2, "red hen"), (3, "owl")])
    index = build_index(documents_df, [b"red", b"hen"])
    assert [row.doc_id for row in index.search([Query(0, b"Hen, red")]).collect()] == [
        2,
        1,
    ]
    with pytest.raises(ValueError, match="fox"):
        index.search([Query(0, b"red fox")])


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "a")]), ([(1, "a")], [(1, None)])]
)
def test_returns_no_results_without_documents_or_query_terms(spark, documents, items):
    assert (
        search(table(spark, documents), table(spark, items, ITEM_SCHEMA)).collect()
        == []
    )
