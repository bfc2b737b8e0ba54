"""Test both classifier queries against loop-based reference features, training and scoring.

All texts are synthetic, including the placeholder toxic word.
"""

import math
import random
import string
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tallyloom.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, WORDS, generate_text, table

LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

_RNG = random.Random(1)
LABELS_BY_DOC_ID = {n: int(n % 3 == 0) for n in range(90)}
ROWS = [
    (
        n,
        f"{generate_text(_RNG, 8, WORDS[:20])}.\n{'Zworxy $$ ' * LABELS_BY_DOC_ID[n]}{n}",
    )
    for n in LABELS_BY_DOC_ID
]
ROWS += [row[:2] for row in EDGE_CASE_ROWS if row[0] != 9004]
HELD_OUT_IDS = {n for n in LABELS_BY_DOC_ID if crc32(b"%d" % n) % 5 == 0}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write documents and labels, flipping held-out labels so that leakage changes the scores."""
    folder = tmp_path_factory.mktemp("labelled")
    labels = [
        (n, *[label ^ (n in HELD_OUT_IDS)] * 2) for n, label in LABELS_BY_DOC_ID.items()
    ]
    table(spark, ROWS).write.parquet(str(folder / "documents.parquet"))
    table(spark, labels, LABEL_SCHEMA).write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def reference_xxhash64(*encoded_values):
    """Compute Spark's xxhash64 for column values given as bytes."""
    hash_value = 42
    for value in encoded_values:
        hash_value = xxh64_intdigest(value, hash_value)
    return hash_value - 2**64 * (hash_value >= 2**63)


def get_training_examples():
    training_rows = [
        (n, text) for n, text in ROWS if n in LABELS_BY_DOC_ID and n not in HELD_OUT_IDS
    ]
    training_rows.sort(
        key=lambda row: reference_xxhash64(
            row[1].encode(), row[0].to_bytes(8, "little")
        )
    )
    return [(text, LABELS_BY_DOC_ID[n]) for n, text in training_rows]


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def assert_scores(actual, score_fn, threshold):
    actual = actual.select("doc_id", "score", "predicted").collect()
    assert len(actual) == len(ROWS)
    for doc_id, text in ROWS:
        expected = score_fn(text or "")
        assert (
            doc_id,
            pytest.approx(expected, abs=1e-4),
            expected >= threshold,
        ) in actual


def extract_ngrams(text):
    code_points = [max(ord(char), 32) for char in f" {text.lower()} "]
    feature_ids = set()
    for start in range(len(code_points)):
        hash_value = 0
        for length, code_point in enumerate(code_points[start : start + 8], 1):
            hash_value = (hash_value ^ code_point) * 0x9E3779B1 % 2**32
            feature_ids |= {hash_value >> 11} if length >= 3 else set()
    return feature_ids


def test_toxicity_scores_match_reference(spark, data_dir):
    class_counts = [Counter(), Counter()]
    for text, label in get_training_examples():
        class_counts[label].update(extract_ngrams(text))
    totals = [counts.total() for counts in class_counts]
    ratios = defaultdict(float)
    for ngram in class_counts[0] | class_counts[1]:
        clean, toxic = (
            counts[ngram] + 4 * total / sum(totals)
            for counts, total in zip(class_counts, totals)
        )
        log_ratio = math.log(toxic / totals[1] / (clean / totals[0]))
        ratios[ngram] = max(0, log_ratio - 1.5 * math.sqrt(1 / clean + 1 / toxic))
    weights = defaultdict(float)

    def score(text):
        return sigmoid(
            weights["bias"]
            + sum(weights[ngram] * ratios[ngram] for ngram in extract_ngrams(text))
        )

    for text, label in get_training_examples() * 8:
        error = label - score(text)
        weights["bias"] += 0.3 * error
        for ngram in extract_ngrams(text):
            weights[ngram] += 0.05 * error * ratios[ngram]
    assert_scores(queries.toxicity_scores(spark, data_dir), score, 0.5)


def extract_features(text):
    """Return feature values by index: words, metadata, statistics, binned statistics and bias."""
    raw = text.encode()
    words = raw.lower().split()
    lines = [line.strip() for line in raw.split(b"\n") if line.strip()]
    counts = Counter(crc32(word) % 2**17 for word in words)
    num_words = len(words) or 1
    num_lines = len(lines) or 1
    punctuation = ".,;:!?'\""
    char_classes = (
        string.ascii_uppercase,
        string.digits,
        punctuation,
        set(string.punctuation) - set(punctuation),
    )
    statistics = [
        (math.log2(num_words) / 16) ** 2,
        (math.log2(num_words / num_lines) / 16) ** 2,
        (sum(map(len, words)) / num_words / 16) ** 2,
        sum(len(word) <= 3 for word in words) / num_words,
        len(counts) / num_words,
        max(counts.values(), default=0) / num_words,
        sum(word == next_word for word, next_word in pairwise(words)) / num_words,
        (len(lines) - len(set(lines))) / num_lines,
        sum(line[-1] in b".!?" for line in lines) / num_lines,
        *(
            sum(char in char_class for char in text) / (len(raw) or 1)
            for char_class in char_classes
        ),
    ]
    features = {
        word_hash: math.sqrt(count / num_words) for word_hash, count in counts.items()
    }
    size_bucket = int(math.log2(len(raw) + 1))
    metadata = size_bucket.to_bytes(8, "little"), text.isascii().to_bytes(4, "little")
    for index, value in enumerate(metadata):
        features[
            2**17 + reference_xxhash64(index.to_bytes(4, "little"), value) % 2**12
        ] = 0.25
    stats_offset = 2**17 + 2**12
    for index, statistic in enumerate(statistics):
        features[stats_offset + index] = scaled_value = math.sqrt(min(statistic, 1))
        features[stats_offset + 13 + 16 * index + min(int(16 * scaled_value), 15)] = (
            0.25
        )
    return features | {stats_offset + 13 * 17: 1}


def test_quality_scores_match_reference(spark, data_dir):
    weights = np.random.default_rng(0).normal(
        0, 0.01, (max(extract_features("")) + 1, 9)
    )
    weights[:, 0], squared_grad_sums = 0, defaultdict(lambda: 0.1)

    def score(text):
        scaled = np.array(
            [
                value * weights[feature]
                for feature, value in extract_features(text).items()
            ]
        )
        return sigmoid(
            scaled[:, 0].sum() + np.triu(scaled[:, 1:] @ scaled[:, 1:].T, 1).sum()
        )

    for _ in range(3):
        squared_grad_sums.clear()
        for text, label in get_training_examples() * 4:
            features, error = extract_features(text), score(text) - label
            factor_sum = sum(
                value * weights[feature, 1:] for feature, value in features.items()
            )
            for feature, value in features.items():
                partials = np.append(1, factor_sum - value * weights[feature, 1:])
                gradient = error * value * partials + 1e-4 * weights[feature]
                squared_grad_sums[feature] += gradient @ gradient
                weights[feature] -= (
                    0.1 / math.sqrt(squared_grad_sums[feature]) * gradient
                )
    assert_scores(queries.quality_scores(spark, data_dir), score, 0.3)


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_prediction_threshold_is_inclusive(spark, threshold):
    scores = pa.table(
        {"doc_id": [1, 2], "score": [math.nextafter(threshold, 0), threshold]}
    )
    predictions_df = queries._select_predictions(
        spark.createDataFrame(scores), threshold
    )
    assert [row.predicted for row in predictions_df.collect()] == [0, 1]
