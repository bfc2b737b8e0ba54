"""Document quality scoring with a factorisation machine (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent factor vector, and the interaction of two features is
the dot product of their vectors. The model can therefore learn, for example, that long words signal
low quality only alongside certain other words, without enumerating feature pairs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, arrow_udf, lit, pmod, xxhash64

from tallyloom.llm.batches import prepare_for_python_udf
from tallyloom.llm.documents import text_bytes
from tallyloom.llm.training import MAX_EXAMPLES, build_training_set, logistic

WORD_FEATURES = 2**17
METADATA_FEATURES = 2**12

_NUM_STATISTICS = 13
_NUM_BINS = 16
_METADATA_OFFSET = WORD_FEATURES
_STATISTICS_OFFSET = _METADATA_OFFSET + METADATA_FEATURES
_BINS_OFFSET = _STATISTICS_OFFSET + _NUM_STATISTICS
_BIAS_INDEX = _BINS_OFFSET + _NUM_STATISTICS * _NUM_BINS
NUM_FEATURES = _BIAS_INDEX + 1

_INDICATOR_VALUE = 0.25
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
_EPOCHS = 4

# Byte masks for uppercase letters, digits, sentence punctuation and other symbols.
_PUNCTUATION = ".,;:!?'\""
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            _PUNCTUATION,
            set(string.punctuation) - set(_PUNCTUATION),
        )
    ],
    np.float64,
)


@dataclass(frozen=True)
class QualityModel:
    """Model parameters (one row per feature: weight, then factors) and the metadata columns used."""

    parameters: np.ndarray
    metadata: Sequence[Column | str] = ()

    def score(self, documents: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace column ``name`` with the probability that the full ``text`` is high quality.

        Rows are scored independently. Null text is treated as empty, and null metadata as its own
        category.
        """
        params_broadcast = documents.sparkSession.sparkContext.broadcast(
            self.parameters
        )

        @arrow_udf("double")
        def predict_probability(texts: pa.Array, tags: pa.Array) -> pa.Array:
            feature_vectors = map(describe, texts.to_pylist(), tags.to_pylist())
            margins = (
                compute_margin(params_broadcast.value[indices], values)
                for indices, values in feature_vectors
            )
            return pa.array(map(logistic, margins), pa.float64())

        scores = predict_probability(text_bytes(), _metadata_features(self.metadata))
        return prepare_for_python_udf(documents).withColumn(name, scores)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    rank: int = 8,
    mixings: int = 3,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, label; 1 is high quality).

    ``metadata`` lists columns or expressions to use as categorical features. At most
    ``max_examples`` labelled ids are used; see ``build_training_set``. With no labelled examples,
    all scores stay close to 0.5.
    """
    inputs = documents.select(
        "doc_id", text_bytes().alias("text"), _metadata_features(metadata).alias("tags")
    )
    initial_params = (
        np.random.default_rng(0)
        .normal(0, 0.01, (NUM_FEATURES, 1 + rank))
        .astype(np.float32)
    )
    initial_params[:, 0] = 0
    training_set = build_training_set(inputs, labels, max_examples)
    fitted_params = training_set.fit(initial_params.ravel(), _run_adagrad, mixings)
    return QualityModel(fitted_params.reshape(initial_params.shape), metadata)


def compute_margin(feature_params: np.ndarray, values: np.ndarray) -> float:
    """Compute the log-odds from the active features' parameters, in time linear in their number.

    The sum of pairwise interactions equals (square of the sum - sum of the squares) / 2.
    """
    sums = values @ feature_params
    squares = np.square(values) @ np.square(feature_params)
    return float(sums[0] + (sums[1:] @ sums[1:] - squares[1:].sum()) / 2)


def describe(text: bytes, tags: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Extract a document's sparse feature vector as (indices, values).

    Words are weighted by the square root of their relative frequency, so the word features have
    unit L2 norm regardless of text length. Each statistic is encoded both as a numeric feature and
    as a bin indicator.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    word_indices, counts = np.unique(hashes % WORD_FEATURES, return_counts=True)
    stat_values = np.sqrt(
        np.minimum(_compute_text_statistics(text, words, hashes, counts), 1)
    )
    stat_indices = np.arange(_NUM_STATISTICS)
    bins = (
        _BINS_OFFSET
        + stat_indices * _NUM_BINS
        + np.minimum(stat_values * _NUM_BINS, _NUM_BINS - 1).astype(int)
    )
    indices = np.concatenate(
        [word_indices, _STATISTICS_OFFSET + stat_indices, bins, [*tags, _BIAS_INDEX]]
    )
    indicators = [_INDICATOR_VALUE] * (_NUM_STATISTICS + len(tags))
    values = np.concatenate(
        [np.sqrt(counts / max(len(words), 1)), stat_values, indicators, [1]]
    )
    return indices, values.astype(np.float32)


def _compute_text_statistics(
    text: bytes, words: list[bytes], hashes: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Compute structural text statistics, each scaled to fall mostly within [0, 1]."""
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        (math.log2(word_count) / 16) ** 2,
        (math.log2(word_count / line_count) / 16) ** 2,
        (lengths.sum() / word_count / 16) ** 2,
        np.count_nonzero(lengths <= 3) / word_count,
        len(counts) / word_count,
        counts.max(initial=0) / word_count,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / word_count,
        (len(lines) - len(set(lines))) / line_count,
        sum(line.endswith((b".", b"!", b"?")) for line in lines) / line_count,
        *_BYTE_CLASSES @ byte_counts / max(len(text), 1),
    ]


def _metadata_features(metadata: Sequence[Column | str]) -> Column:
    hashes = (
        xxhash64(lit(position), column) for position, column in enumerate(metadata)
    )
    indices = (
        _METADATA_OFFSET + pmod(hash_col, lit(METADATA_FEATURES)) for hash_col in hashes
    )
    return array_distinct(array(*indices).cast("array<int>"))


def _run_adagrad(parameters: np.ndarray, shard: pa.Table) -> np.ndarray:
    """Minimise the logistic loss on a shard with AdaGrad, using one step size per feature."""
    param_matrix = parameters.reshape(NUM_FEATURES, -1)
    feature_vectors = list(
        map(describe, shard["text"].to_pylist(), shard["tags"].to_pylist())
    )
    labels = shard["label"].to_pylist()
    squared_grad_sums = np.full(NUM_FEATURES, 0.1, np.float32)
    for _ in range(_EPOCHS):
        for (indices, values), label in zip(feature_vectors, labels):
            feature_params = param_matrix[indices]
            grad_coeffs = values @ feature_params - values[:, None] * feature_params
            grad_coeffs[:, 0] = 1
            error = logistic(compute_margin(feature_params, values)) - label
            gradient = (error * values)[
                :, None
            ] * grad_coeffs + _WEIGHT_DECAY * feature_params
            squared_grad_sums[indices] += np.einsum("ij,ij->i", gradient, gradient)
            step_sizes = _LEARNING_RATE / np.sqrt(squared_grad_sums[indices])
            param_matrix[indices] = feature_params - step_sizes[:, None] * gradient
    return parameters
