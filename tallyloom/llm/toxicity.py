"""Toxicity scoring with a linear classifier over character n-grams.

Each n-gram present in a text is a feature whose value is its naive Bayes log-count ratio (Wang and
Manning, "Baselines and Bigrams", 2012). Features are not normalised by text length, so a few toxic
words contribute as much in a long document as in a single sentence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyloom.llm.batches import prepare_for_python_udf
from tallyloom.llm.documents import text_bytes
from tallyloom.llm.training import MAX_EXAMPLES, build_training_set, logistic

# Long enough to span a multi-syllable stem together with the start of its word.
NGRAM_LENGTHS = range(3, 9)
FEATURE_BITS = 21
NUM_FEATURES = 2**FEATURE_BITS

_PRIOR_COUNT = 4.0
_STANDARD_ERRORS = 1.5
_LEARNING_RATE = 0.05
_BIAS_LEARNING_RATE = 0.3
_EPOCHS = 8
_WINDOW = 2**20
_GOLDEN_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a bias and one weight per hashed n-gram.

    Each weight is premultiplied by its n-gram's log-count ratio.
    """

    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace column ``name`` with the probability that the full ``text`` is toxic.

        Rows are scored independently. A null or empty text is scored from the bias alone.
        """
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias

        @arrow_udf("double")
        def probability_udf(texts: pa.Array) -> pa.Array:
            weight_sums = (
                weights.value[gram_features(text)].sum() for text in texts.to_pylist()
            )
            return pa.array(
                [logistic(float(total) + bias) for total in weight_sums], pa.float64()
            )

        return prepare_for_python_udf(documents).withColumn(
            name, probability_udf(text_bytes())
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, label; 1 is toxic).

    At most ``max_examples`` labelled ids are used; see ``build_training_set``. If either class is
    missing, all n-gram weights are zero. With no examples at all, every text scores 0.5.
    """
    texts = documents.select("doc_id", text_bytes().alias("text"))
    training_set = build_training_set(texts, labels, max_examples)
    ratios = log_count_ratios(
        training_set.total(_count_by_label, 2 * NUM_FEATURES).reshape(2, -1)
    )
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(ratios)
    fitted_parameters = training_set.fit(
        np.zeros(NUM_FEATURES + 1, np.float32),
        lambda parameters, shard: _run_sgd(parameters, shard, broadcast_ratios.value),
        mixings=1,
    )
    return ToxicityModel(fitted_parameters[:-1] * ratios, float(fitted_parameters[-1]))


def gram_features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct hashes of the lowercased text's character n-grams."""
    padded = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    features = np.zeros(0, np.uint32)
    max_length = max(NGRAM_LENGTHS)
    for start in range(0, len(code_points), _WINDOW):
        window = np.maximum(
            code_points[start : start + _WINDOW + max_length - 1], ord(" ")
        )
        hashes = window * _GOLDEN_MULTIPLIER
        parts = [features]
        for length in range(2, max_length + 1):
            hashes = (hashes[:-1] ^ window[length - 1 :]) * _GOLDEN_MULTIPLIER
            if length in NGRAM_LENGTHS:
                parts.append(hashes >> (32 - FEATURE_BITS))
        sorted_ids = np.sort(np.concatenate(parts))
        features = np.concatenate(
            [sorted_ids[:1], sorted_ids[1:][sorted_ids[1:] != sorted_ids[:-1]]]
        )
    return features


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute the natural log of each feature's likelihood ratio of class 1 to class 0.

    Each ratio is shrunk towards zero by a multiple of its standard error. Otherwise the many rare
    n-grams in one long toxic text would all be treated as evidence. Negative ratios are clipped to
    zero so that padding a toxic text with harmless words cannot evade detection.
    """
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1], np.float32)
    smoothed = counts + _PRIOR_COUNT * totals / totals.sum()
    p_clean, p_toxic = smoothed / totals
    ratios = np.log(p_toxic / p_clean)
    shrinkage = _STANDARD_ERRORS * np.sqrt((1 / smoothed).sum(axis=0))
    return np.maximum(ratios - shrinkage, 0)


def _count_by_label(shard: pa.Table) -> np.ndarray:
    counts = np.zeros((2, NUM_FEATURES), np.float32)
    for text, label in zip(shard["text"].to_pylist(), shard["label"].to_pylist()):
        counts[label][gram_features(text)] += 1
    return counts.ravel()


def _run_sgd(parameters: np.ndarray, shard: pa.Table, ratios: np.ndarray) -> np.ndarray:
    """Run stochastic gradient descent on the logistic loss. The last parameter is the bias."""
    all_features = map(gram_features, shard["text"].to_pylist())
    nonzero_features = [features[ratios[features] != 0] for features in all_features]
    labels = shard["label"].to_pylist()
    for _ in range(_EPOCHS):
        for features, label in zip(nonzero_features, labels):
            weights = parameters[features]
            values = ratios[features]
            error = label - logistic(weights @ values + parameters[-1])
            parameters[features] = weights + _LEARNING_RATE * error * values
            parameters[-1] += _BIAS_LEARNING_RATE * error
    return parameters
