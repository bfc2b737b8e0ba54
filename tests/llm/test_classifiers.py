"""Classifier tests. All texts are synthetic, including the placeholder toxic words."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyloom.llm import quality_classifier, toxicity, training
from tallyloom.llm.documents import text_bytes
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    create_labels_df,
    generate_text,
    table,
)

TOXIC_WORDS = ["zworxy", "quuxwad", "vexhwy"]


def collect_scores(model, documents_df):
    return model.score(documents_df).select("doc_id", "score").collect()


def test_detects_toxicity_in_unseen_texts_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(training, "SHARD_BYTES", 60_000)
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(rng, 25)} {rng.choice(TOXIC_WORDS) * (n % 4 == 0)} {generate_text(rng, 9)}",
        )
        for n in range(500)
    ]
    unseen_rows = [(600, f"{LONG_TEXT} ZWORXY"), (604, "quuxwads!")]
    documents_df = table(spark, rows + unseen_rows + EDGE_CASE_ROWS)
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (9001, 0),
        (9004, 0),
        (None, 1),
    ]
    scored_rows = collect_scores(
        toxicity.fit_toxicity(documents_df, create_labels_df(spark, labels)),
        documents_df,
    )

    scores = dict(scored_rows)
    assert len(scored_rows) == 502 + len(EDGE_CASE_ROWS)
    assert all((scores[n] >= 0.5) == (n % 4 == 0) for n in [*range(400, 500), 600, 604])
    assert all(0 <= scores[row[0]] < 0.5 for row in EDGE_CASE_ROWS)
    assert scores[9001] == scores[9002]


def test_ngram_features_are_independent_of_window_size(monkeypatch):
    text = LONG_TEXT[:500].encode()
    expected = toxicity.gram_features(text)
    monkeypatch.setattr(toxicity, "_WINDOW", 17)
    assert np.array_equal(toxicity.gram_features(text), expected)
    assert len(toxicity.gram_features("äb".encode())) == len({" äb", "äb ", " äb "})


def test_log_count_ratio_is_zero_without_strong_evidence_of_toxicity():
    toxic, clean, balanced, rare = toxicity.log_count_ratios(
        np.array([[1, 90, 50, 0], [90, 1, 50, 1]])
    )
    assert toxic > 2 and clean == balanced == rare == 0


def test_quality_model_learns_structure_and_word_metadata_interaction(spark):
    rng = random.Random(2)
    topics = [WORDS[:12], WORDS[12:24]]
    rows, quality_labels = [], {}
    for n in range(900):
        topic = rng.randrange(2)
        site = rng.randrange(2)
        is_spam = n % 9 == 0
        text = generate_text(rng, 40, topics[topic])
        rows.append(
            (n, text.replace(" ", "$$$ ") if is_spam else text, "en", f"site{site}")
        )
        quality_labels[n] = topic == site and not is_spam
    documents_df = table(spark, rows + EDGE_CASE_ROWS)
    labels_df = create_labels_df(
        spark, [(n, int(quality_labels[n])) for n in range(800)] + [(9001, 0)]
    )
    scored_rows = collect_scores(
        quality_classifier.fit_quality(documents_df, labels_df, ["source"]),
        documents_df,
    )

    scores = dict(scored_rows)
    assert sum((scores[n] >= 0.5) == quality_labels[n] for n in range(800, 900)) >= 97
    assert len(scored_rows) == 900 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[9001] == scores[9002]


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(9, 5))
    values = rng.normal(size=9)
    pairwise_sum = sum(
        weights[i, 1:] @ weights[j, 1:] * values[i] * values[j]
        for i, j in combinations(range(9), 2)
    )
    assert quality_classifier.compute_margin(weights, values) == pytest.approx(
        values @ weights[:, 0] + pairwise_sum
    )


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality_classifier.fit_quality])
def test_empty_training_set_gives_neutral_scores(spark, fit):
    model = fit(table(spark, []), create_labels_df(spark, []))
    assert collect_scores(model, table(spark, [])) == []
    assert collect_scores(model, table(spark, [(1, "a b")])) == [
        (1, pytest.approx(0.5, abs=0.01))
    ]


def test_training_set_caps_size_and_handles_conflicting_or_invalid_labels(spark):
    documents_df = table(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    documents_df = documents_df.select("doc_id", text_bytes().alias("text"))
    labels_df = create_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)]
    )
    training_df = training.build_training_set(documents_df, labels_df, 10).rows
    assert collect_sorted_rows(training_df.select("doc_id", "label")) == [
        (1, 1),
        (2, 0),
    ]
    assert training.build_training_set(documents_df, labels_df, 1).rows.count() == 1
