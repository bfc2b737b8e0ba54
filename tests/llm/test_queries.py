"""Tests for the corpus queries and pipeline on empty, sample and edge-case tables."""

import os
import random
import subprocess
import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyloom.llm import queries
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
    table,
)

EXPECTED_COLUMNS = {
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.near_duplicate_texts: "doc_id fingerprint component_id",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words",
    queries.source_mix: "doc_id size source_size target taken",
    queries.archived_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.near_duplicate_vectors: "vec_id n_links component_id kept",
    queries.texts_without_repeated_lines: "doc_id text n_lines n_removed_lines",
    queries.manifest_audit: "doc_id leaf subroot root proof_sha256 folded_root verified",
    queries.packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.ranked_documents: "item_id rank doc_id score",
    corpus_pipeline.run: "doc_id lang source n_chars token_ids n_tokens",
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, small_dir, tmp_path_factory):
    """Map each query to a future of its columns and rows on empty tables.

    Queries run concurrently because a single query leaves most cores idle.
    """
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "pages", "embeddings", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")

    def run_query(query):
        result = query(spark, str(data_dir))
        return " ".join(result.columns), result.collect()

    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_query, query) for query in reversed(EXPECTED_COLUMNS)
        }


@pytest.mark.parametrize("query", EXPECTED_COLUMNS)
def test_empty_tables_return_no_rows(on_empty_tables, query):
    columns, rows = on_empty_tables[query].result()
    assert columns.startswith(EXPECTED_COLUMNS[query]) and rows == []


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_accuracy_on_held_out_documents(spark, medium_dir, query, label):
    labels = queries.corpus_table(spark, medium_dir, "labels")
    rows = query(spark, medium_dir).join(labels, "doc_id").collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    correct = [row.predicted == row[label] for row in rows if row.held_out]
    assert sum(correct) >= 0.95 * len(correct)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    footer = generate_text(rng, 15)
    texts = [generate_text(rng, 60) for _ in range(40)]
    rows = [(n, f"{text}\n{footer}", "en", "books") for n, text in enumerate(texts)]
    rows += [(100, "spam " * 50, "en", "books"), (101, texts[7].title(), "en", "books")]
    table(spark, rows + EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    id_to_token = {rank: token for token, rank in queries.vocabulary().items()}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    doc_counts = Counter(
        (row.doc_id, b"".join(map(id_to_token.get, row.token_ids)).decode())
        for row in result
    )
    assert all(row[name] == name for row in result for name in CONFLICTING_COLUMN_NAMES)
    expected = {(0, rows[0][1]): 3, **dict.fromkeys(enumerate(texts[1:], 1), 3)}
    assert {
        doc: count for doc, count in doc_counts.items() if doc[0] in range(200)
    } == expected
    assert doc_counts[9004, LONG_TEXT] == 1
    assert not {9001, 9002, 9003} & {doc_id for doc_id, _ in doc_counts}


def test_line_dedup_updates_char_counts_and_empties_short_remainders(spark):
    rows = [
        (1, "a b\né"),
        (2, "😀 " * 10 + "\nb a"),
        (3, None),
        (4, "nine " * 9 + "\na b"),
    ]
    cleaned = corpus_pipeline.line_dedup(
        spark, table(spark, rows).selectExpr("*", "0 n_chars"), ""
    )
    assert dict(cleaned.select("doc_id", "n_chars").collect()) == {
        1: 5,
        2: 20,
        3: None,
        4: 0,
    }


SUBPROCESS_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor

sys.path.insert(0, sys.argv[1])
from tallyloom.llm import queries
from tallyloom.session import build_session

spark = build_session("local[4]", {"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"})
with ThreadPoolExecutor(3) as pool:
    assert all(pool.map(lambda job: vars(queries)[job](spark, sys.argv[2]).collect(), sys.argv[3:]))
"""


def test_python_queries_run_without_package_on_workers(small_dir, tmp_path):
    jobs = [
        "toxicity_scores",
        "quality_scores",
        "near_duplicate_texts",
        "language_model_scores",
    ]
    jobs += ["token_digests", "archived_pages", "near_duplicate_vectors"]
    jobs += ["packed_pieces", "ranked_documents"]
    source_dir = str(Path(corpus_pipeline.__file__).parent)
    subprocess.run(
        [sys.executable, "-c", SUBPROCESS_SCRIPT, source_dir, small_dir, *jobs],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        timeout=600,
        check=True,
    )
