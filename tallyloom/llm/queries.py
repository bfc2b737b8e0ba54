"""Queries that apply each corpus operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding, label) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    format_string,
    isnull,
    length,
    lit,
    log2,
    octet_length,
    when,
)
from tokenizers import Tokenizer

from tallyloom.llm import bpe
from tallyloom.llm.context_mixing import fit_context_model
from tallyloom.llm.documents import text_or_empty
from tallyloom.llm.embedding_dedup import cluster_embeddings
from tallyloom.llm.lexical_search import search
from tallyloom.llm.line_dedup import drop_repeated_lines
from tallyloom.llm.merkle import (
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    proof_digest,
)
from tallyloom.llm.mixing import assign_cyclic_weights, plan_mix
from tallyloom.llm.packing import Encoder, pack_documents, explode_chunks
from tallyloom.llm.quality_classifier import fit_quality
from tallyloom.llm.quality_rules import evaluate_quality_rules
from tallyloom.llm.simhash import cluster_by_simhash
from tallyloom.llm.toxicity import fit_toxicity
from tallyloom.llm.warc import read_archives, resolve_revisits, write_archives
from tallyloom.session import new_scratch_path

NUM_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Train a toxicity classifier with fold 0 held out, and score every document."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, _load_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(model.score(documents), threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality classifier with fold 0 held out, and score every document.

    The metadata features are the text's log2 size bucket and whether it is pure ASCII. Language
    and source are excluded so that a text is not scored on its origin.
    """
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    num_bytes = octet_length(text_or_empty())
    metadata = [floor(log2(num_bytes + 1)), num_bytes == length(text_or_empty())]
    model = fit_quality(
        documents, _load_training_labels(spark, data_dir, "quality"), metadata
    )
    return _select_predictions(model.score(documents), threshold)


def near_duplicate_texts(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its cluster."""
    documents = corpus_table(spark, data_dir, "documents")
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded bytes."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_with_digests(documents, vocabulary(ranks_path)).drop(
        "text", "token_ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train context-mixing and unigram models with fold 1 held out, and score every document."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_context_model(documents.filter(~_in_fold(1)))
    scores = model.scores_by_key(documents).selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    return scores.select(
        *("doc_id", _in_fold(1).alias("held_out"), "n_tokens", "n_known"),
        lit(model.unigrams.tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and rule results within its language and source."""
    return evaluate_quality_rules(corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = SOURCE_WEIGHTS,
    max_epochs: int = 3,
) -> DataFrame:
    """Return the number of words sampled per document, cycling ``weights`` over the sources."""
    documents = corpus_table(spark, data_dir, "documents")
    return plan_mix(
        documents, assign_cyclic_weights(documents, weights), max_epochs=max_epochs
    ).taken()


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    min_bytes: int = 0,
) -> DataFrame:
    """Write all pages to deduplicated WARC files in a new directory, and list their records."""
    output_dir = archive_dir or new_scratch_path(spark)
    write_archives(corpus_table(spark, data_dir, "pages"), output_dir, min_bytes)
    records = read_archives(
        spark.read.format("binaryFile").load(output_dir), payloads=False
    )
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_vectors(
    spark: SparkSession, data_dir: str, cosine: float = 0.98
) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster's smallest id."""
    clusters = cluster_embeddings(corpus_table(spark, data_dir, "embeddings"), cosine)
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def texts_without_repeated_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each text."""
    documents = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents, threshold)


def manifest_audit(
    spark: SparkSession, data_dir: str, tamper_one_in: int = 7
) -> DataFrame:
    """Return each document's Merkle proof digest and whether it verifies after simulated tampering.

    The simulation adds 1 to ``n_chars`` in about one of every ``tamper_one_in`` rows. Each
    tampered leaf yields its own version of the tree, whose root differs from the original.
    """
    is_tampered = _id_checksum() % tamper_one_in == 0
    n_chars = col("n_chars").cast("decimal(20, 0)")
    entries = corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        when(
            is_tampered, leaf_digest("doc_id", "source", "lang", n_chars + 1, "text")
        ).alias("altered"),
    )
    manifest = build_manifest(entries)
    versions = manifest.versions(
        manifest.leaves.selectExpr("index", "entry.altered AS leaf")
    )
    proofs = manifest.proofs().select(
        *("index", "entry.doc_id", "leaf", "subroot", "root"),
        proof_digest("proof").alias("proof_sha256"),
        when(isnull("entry.altered"), compute_root_from_proof("leaf", "proof")).alias(
            "folded_root"
        ),
    )
    return (
        proofs.join(
            versions.selectExpr("index", "root AS altered_root"), "index", "left"
        )
        .withColumn("folded_root", coalesce("altered_root", "folded_root"))
        .withColumn("verified", col("folded_root") == col("root"))
        .drop("index", "altered_root")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = 4096,
    end_id: int = 2,
    sequence_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences in a new directory, and list their chunks."""
    tokenizer = Tokenizer.from_file(
        tokenizer_path or str(_get_tokenizer_path(PACKING_TOKENIZER_FILE))
    )
    encoder = Encoder(tokenizer, end_id, by_words=tokenizer_path is None)
    documents = corpus_table(spark, data_dir, "documents")
    sequences = pack_documents(documents, encoder, capacity, folder=sequence_dir)
    return explode_chunks(sequences).select(
        *("doc_id", "start", "length"),
        crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def ranked_documents(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the top documents for each benchmark item by BM25, with their ranks and scores."""
    documents, items = (
        corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(documents, items, top)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(ranks_path: str | None = None) -> bpe.Ranks:
    """Load BPE ranks from a file, by default the multilingual vocabulary in ``TOKENIZER_DIR``."""
    return bpe.read_ranks(ranks_path or _get_tokenizer_path(VOCABULARY_FILE))


def _get_tokenizer_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))


def _in_fold(fold: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``NUM_FOLDS``. Null ids are in no fold."""
    return (_id_checksum() % NUM_FOLDS).eqNullSafe(fold)


def _load_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    labels = corpus_table(spark, data_dir, "labels")
    return labels.filter(~_in_fold(0)).select("doc_id", col(name).alias("label"))


def _select_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _in_fold(0).alias("held_out"), "score", predicted)
