"""Distributed classifier training on shards of labelled documents by iterative parameter mixing.

Each shard trains on its own examples from the same initial parameters, and the results are
averaged (McDonald, Hall and Mann, "Distributed Training Strategies for the Structured
Perceptron", 2010). Shard assignment and example order are derived from hashes rather than the
input partitioning, so training is reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from tallyloom.execution import checkpoint
from tallyloom.llm.batches import BLOCK_SCHEMA, sum_blocks, to_blocks

MAX_EXAMPLES = 30_000
SHARD_BYTES = 6 * 2**20


@dataclass(frozen=True)
class TrainingSet:
    """Labelled documents, hash-partitioned into shards of about ``SHARD_BYTES`` of text each."""

    rows: DataFrame
    shard_count: int

    def total(self, map_fn: Callable[[pa.Table], np.ndarray], size: int) -> np.ndarray:
        """Apply ``map_fn`` to each shard and sum the resulting arrays of length ``size``."""

        def process_shard(shard: pa.Table) -> pa.Table:
            result = map_fn(shard.sort_by("order")).astype(np.float32)
            return pa.Table.from_batches([to_blocks(result)])

        blocks = self.rows.groupBy("shard").applyInArrow(process_shard, BLOCK_SCHEMA)
        return sum_blocks(blocks, np.float32, size)

    def fit(
        self,
        parameters: np.ndarray,
        train_fn: Callable[[np.ndarray, pa.Table], np.ndarray],
        mixings: int,
    ) -> np.ndarray:
        """Run ``mixings`` rounds of per-shard training followed by parameter averaging.

        In each round, ``train_fn`` receives a shard and its own copy of the current parameters.
        """
        for _ in range(mixings):
            broadcast_params = self.rows.sparkSession.sparkContext.broadcast(parameters)

            def compute_delta(
                shard: pa.Table, broadcast_params=broadcast_params
            ) -> np.ndarray:
                return (
                    train_fn(broadcast_params.value.copy(), shard)
                    - broadcast_params.value
                )

            parameters = (
                parameters
                + self.total(compute_delta, len(parameters)) / self.shard_count
            )
            broadcast_params.destroy()
        return parameters


def build_training_set(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> TrainingSet:
    """Join ``documents`` (doc_id, text, any features) to a sample of ``labels`` (doc_id, label).

    The sample consists of the ``max_examples`` labelled ids with the smallest hashes. Labels other
    than 0 and 1, and labels with a null id, are ignored. Conflicting labels for an id resolve to 1,
    and identical document rows are deduplicated.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").try_cast("double").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = checkpoint(
        documents.join(broadcast(sampled_labels), "doc_id").distinct()
    )
    (total_bytes,) = examples.agg(F.sum(octet_length("text"))).first()
    shard_count = math.ceil((total_bytes or 1) / SHARD_BYTES)
    row_hash = xxhash64("text", "doc_id")
    sharded = examples.withColumns(
        {"order": row_hash, "shard": pmod(row_hash, lit(shard_count))}
    )
    return TrainingSet(sharded, shard_count)


def logistic(margin: float) -> float:
    """Convert log-odds to a probability, without overflow for large magnitudes."""
    return 0.5 + 0.5 * math.tanh(margin / 2)
