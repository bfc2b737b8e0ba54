"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenised corpus.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve the input columns. See each operator's docstring for how it handles
nulls, ties and duplicate rows; empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyloom.llm.bpe import encode_with_digests
from tallyloom.llm.line_dedup import drop_repeated_lines
from tallyloom.llm.mixing import assign_cyclic_weights, plan_mix
from tallyloom.llm.quality_rules import MIN_WORDS, drop_rejected, evaluate_quality_rules
from tallyloom.llm.queries import SOURCE_WEIGHTS, corpus_table, vocabulary
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.session import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the adaptive quality rules, including null and empty texts."""
    return drop_rejected(docs, evaluate_quality_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and recompute ``n_chars``.

    No rows are dropped. If deduplication leaves a document shorter than the quality rules allow,
    its text is cleared so that source mixing skips it.
    """
    deduped_df = drop_repeated_lines(docs, counts=False, min_words=MIN_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Texts with no words form one."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight, sampling each document zero to three times."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).arrange(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, token count and digests. Null text has no tokens."""
    return encode_with_digests(docs, vocabulary()).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Intermediate results are written to shared storage as Parquet and read back. This truncates
    the lineage, so losing an executor never recomputes more than the current stage.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return final_stage(spark, docs, sf_dir)
