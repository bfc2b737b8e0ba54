import cProfile
import math
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import context_mixing
from tallyloom.llm.context_counts import (
    CellCounts,
    FrequentCellTable,
    merge_shard_chunks,
    merge_partial_counts,
    tally,
)
from tallyloom.llm.context_mixing import (
    compute_code_lengths,
    fit_context_model,
    normalised,
)
from tallyloom.llm.queries import language_model_scores
from tallyloom.llm.unigrams import UnigramStats, WordSpans
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    ascii_lower,
    generate_text,
    split,
    table,
)

TRAINING_VOCABULARY = WORDS[:200]
TRAINING_ROWS = [
    (n, generate_text(random.Random(n), 150, TRAINING_VOCABULARY)) for n in range(80)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(table(spark, TRAINING_ROWS + EDGE_CASE_ROWS[:3]))


def collect_count_steps(model):
    return CellCounts(*merge_shard_chunks(model.counts.toArrow())).steps


def counted(texts):
    return merge_shard_chunks(
        pa.Table.from_batches(tally(context_mixing._count_cells(texts), shards=3))
    )


def bits_per_byte(model, text):
    normalised_text = normalised(text.encode())
    return compute_code_lengths([normalised_text], collect_count_steps(model))[0] / len(
        normalised_text
    )


def get_bit_contexts(text):
    """Yield each bit's context and its byte's prefix through that bit, for each predictor in turn."""
    padded = b"\n" * 8 + " ".join(split(ascii_lower(text))).encode() + b"\n"
    for order in (1, 3, 5, "word"):
        for position in range(8, len(padded)):
            word = re.search(rb"[^\0- ]*\Z", padded[position - 8 : position])[0]
            context = word if order == "word" else padded[position - order : position]
            for shift in range(7, -1, -1):
                yield (order, context, shift), padded[position] >> shift


def reference_log_probability(text, context_counts):
    """Compute a text's log10 probability with simple loops, given counts of ``get_bit_contexts`` events."""

    def sigmoid(logit):
        return 1 / (1 + math.exp(-logit))

    events = list(get_bit_contexts(text))
    n_bits = len(events) // 4
    odds = [
        (context_counts[key, bits] + 0.2) / (context_counts[key, bits ^ 1] + 0.2)
        for key, bits in events
    ]
    inputs = np.round(10 * np.log(odds)).reshape(4, n_bits).T / 10
    gates = [len(word) for (_, word, _), _ in events[-n_bits:]]
    weights = np.tile([0.1, 0.3, 0.25, 0.45], (9, 1))
    gate_counts = np.full(9, 40.0)
    bucket_counts = Counter(
        {bucket: 200 * sigmoid(bucket / 2) for bucket in range(-24, 25)}
    )
    log_prob, start = 0, 0
    while start < n_bits:
        stop = min(n_bits, start + min(max(start, 8 * 16), 8 * 1024))
        gradients, buckets = np.zeros((9, 4)), []
        for features, gate in zip(inputs[start:stop], gates[start:stop]):
            logit = min(max(features @ weights[gate], -12), 12)
            buckets.append(bucket := round(2 * logit))
            log_prob += math.log10(
                (
                    sigmoid(logit)
                    + bucket_counts[bucket]
                    / (bucket_counts[bucket] + bucket_counts[-bucket])
                )
                / 2
            )
            gradients[gate] += features * (1 - sigmoid(logit))
            gate_counts[gate] += 1 / 8
        weights += 0.3 * gradients / gate_counts[:, None]
        bucket_counts.update(buckets)
        start = stop
    return log_prob


def test_scores_match_reference_with_held_out_fold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(context_mixing, "_BYTES_PER_SORT", 300)
    monkeypatch.setattr(context_mixing, "_BYTES_PER_VOCABULARY", 1000)
    rows = [
        (n, generate_text(random.Random(n), 5 + n * n, TRAINING_VOCABULARY))
        for n in range(20)
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 9004]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out_ids = {
        row[0] for row in rows if row[0] is not None and crc32(b"%d" % row[0]) % 5 == 1
    }
    context_counts = Counter(
        event
        for row in rows
        if row[0] not in held_out_ids
        for event in get_bit_contexts(row[1])
    )

    scores_df = language_model_scores(spark, str(tmp_path))
    actual = scores_df.select("doc_id", "held_out", "score").collect()
    assert held_out_ids and len(actual) == len(rows)
    for doc_id, text, *_ in rows:
        expected_score = pytest.approx(
            reference_log_probability(text, context_counts), 5e-3
        )
        assert (doc_id, doc_id in held_out_ids, expected_score) in actual


def test_broadcasts_most_frequent_cells_when_shards_outnumber_broadcast_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(context_mixing, "BYTES_PER_SHARD", 200)
    fitted_model = fit_context_model(table(spark, TRAINING_ROWS), broadcast_cells=40)
    cells, counts = merge_shard_chunks(fitted_model.counts.toArrow())
    assert (
        fitted_model.shards > 400
        and np.count_nonzero(fitted_model.head.entries[:, 1]) <= 40
    )
    assert len(fitted_model.head.find(cells[np.argsort(counts)[-15:]])[1]) == 0


def test_unseen_in_distribution_text_scores_near_entropy(model):
    rng = random.Random(-1)
    text = generate_text(rng, 400, TRAINING_VOCABULARY)
    entropy = 400 * math.log2(len(TRAINING_VOCABULARY)) / len(text.encode())
    assert 0.9 * entropy < bits_per_byte(model, text) < 1.15 * entropy
    assert bits_per_byte(model, "".join(rng.sample(text, len(text)))) > 3 * entropy


@pytest.mark.parametrize("length", [0, 5, 16, 300])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = normalised(TRAINING_ROWS[0][1].encode())[:length]
    texts = [prefix, *(prefix + bytes([b]) for b in range(256))]
    prefix_bits, *extended_bits = compute_code_lengths(
        texts, collect_count_steps(model)
    )
    assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_mixer_adapts_online(model):
    reversed_text = generate_text(random.Random(5), 2000, TRAINING_VOCABULARY)[::-1]
    assert bits_per_byte(model, reversed_text) < 0.9 * bits_per_byte(
        model, reversed_text[:16]
    )


def test_documents_are_scored_independently(spark, model):
    def build_expected_row(doc_id, text, *_):
        normalised_text = normalised((text or "").encode())
        return doc_id, pytest.approx(
            -compute_code_lengths([normalised_text], steps)[0] * math.log10(2), 1e-4
        )

    rows = TRAINING_ROWS[:20] + EDGE_CASE_ROWS
    steps = collect_count_steps(model)
    actual = model.score(table(spark, rows)).select("doc_id", "score").collect()
    assert len(actual) == len(rows) and all(
        build_expected_row(*row) in actual for row in rows
    )
    assert all(score < 0 for _, score in actual)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained_model = fit_context_model(table(spark, []))
    assert bits_per_byte(untrained_model, TRAINING_ROWS[0][1]) == pytest.approx(8)


def test_unrelated_contexts_do_not_affect_score(spark):
    # Synthetic data: random characters that share only a prefix with the scored text.
    cjk_chars = [chr(code) for code in range(0x4E00, 0x9FFF)]
    noise_rows = [
        (n, "x" + "".join(random.Random(n).choices(cjk_chars, k=5000)))
        for n in range(1, 41)
    ]
    target_rows = [(0, "x" + generate_text(random.Random(0), 300).replace("ä", "y"))]

    def fit_and_score(extra_rows):
        return (
            fit_context_model(table(spark, target_rows + extra_rows))
            .score(table(spark, target_rows))
            .first()
            .score
        )

    assert fit_and_score(noise_rows) == pytest.approx(
        fit_and_score([(n, text[:2]) for n, text in noise_rows]), 1e-6
    )


def test_predictor_log_odds_match_reference_counts(model):
    def record_steps(cells):
        step_batches.append(collect_count_steps(model)(cells))
        return step_batches[-1]

    context_counts = Counter(
        event
        for row in TRAINING_ROWS + EDGE_CASE_ROWS[:3]
        for event in get_bit_contexts(row[1])
    )
    text = f"{generate_text(random.Random(-1), 6, TRAINING_VOCABULARY)} {generate_text(random.Random(-2), 6)} z9"
    step_batches = []
    compute_code_lengths([normalised(text.encode())], record_steps)
    steps = np.hstack([batch.reshape(4, -1) for batch in step_batches]).view(np.int8)
    assert steps.ravel().tolist() == [
        round(
            10
            * math.log(
                (context_counts[context, bits] + 0.2)
                / (context_counts[context, bits ^ 1] + 0.2)
            )
        )
        for context, bits in get_bit_contexts(text)
    ]


@pytest.mark.parametrize("learned, broadcast_cells", [(0, 500), (80, 0), (80, 500)])
def test_scores_match_for_broadcast_and_fetched_counts(spark, learned, broadcast_cells):
    fitted_model = fit_context_model(
        table(spark, TRAINING_ROWS[:learned]), broadcast_cells
    )
    assert np.count_nonzero(fitted_model.head.entries[:, 1]) <= broadcast_cells
    documents_df = table(spark, TRAINING_ROWS[:20] + EDGE_CASE_ROWS)
    scored_df = fitted_model.score(documents_df)
    assert scored_df.columns == [*documents_df.columns, "bits_per_byte"]
    texts, actual = zip(*scored_df.select("text", "bits_per_byte").collect())
    normalised_texts = [normalised((text or "").encode()) for text in texts]
    assert len(actual) == documents_df.count()
    assert actual == pytest.approx(
        compute_code_lengths(normalised_texts, collect_count_steps(fitted_model))
        / [*map(len, normalised_texts)],
        1e-5,
    )


def test_merging_partial_counts_preserves_totals(spark):
    cells = np.arange(2_200_000, dtype=np.uint64) << 42
    chunks = [(chunk, np.ones_like(chunk)) for chunk in (cells, cells[::2], cells[::2])]
    batches = list(tally(chunks, shards=5))
    assert len(batches) > 1
    merged_df = merge_partial_counts(
        spark.createDataFrame(pa.Table.from_batches(batches))
    )
    merged_cells, counts = merge_shard_chunks(merged_df.toArrow())
    assert (
        np.array_equal(merged_cells, cells) and (counts.reshape(-1, 2) == [3, 1]).all()
    )


def test_empty_slots_in_frequent_cell_table_never_match():
    assert (
        len(
            FrequentCellTable.of(np.zeros((0, 2), np.uint64)).find(
                np.arange(9, dtype=np.uint64)
            )[1]
        )
        == 9
    )


def test_word_counts_are_exact_whether_broadcast_or_joined(spark):
    rows = TRAINING_ROWS + EDGE_CASE_ROWS
    training_rows = TRAINING_ROWS[:60] + EDGE_CASE_ROWS[4:]
    counts = Counter(
        token for row in training_rows for token in [*split(ascii_lower(row[1])), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, text, *_):
        token_counts = [counts[token] for token in [*split(ascii_lower(text)), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            score,
        )

    fitted_model = fit_context_model(table(spark, training_rows), broadcast_cells=5000)
    actual_df = (
        fitted_model.scores_by_key(table(spark, rows))
        .selectExpr("*", "explode(sequence(1, copies))")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"{fitted_model.unigrams.tokens}",
            "base_score",
        )
    )
    assert_same_rows(actual_df, [build_expected_row(*row) for row in rows])


def test_counting_avoids_per_word_python_calls():
    texts = [
        b" ".join(b"w%d" % n for n in range(start, 50_000, 10)) for start in range(10)
    ]
    counted(texts[:1])
    with cProfile.Profile() as profile:
        _, counts = counted(texts)
    assert counts.sum() == 4 * sum(len(text) + 1 for text in texts) + 50_000 + len(
        texts
    )
    assert sum(entry.callcount for entry in profile.getstats()) < 5_000


def test_distinct_words_hash_to_distinct_cells():
    words = [bytes(size) for size in range(40)]
    words += [
        bytes(prefix_len) + b"a" + bytes(suffix_len)
        for prefix_len in range(30)
        for suffix_len in range(30)
    ]
    words += map(b"".join, permutations([b"a" * 8, b"b" * 8, b"c" * 8, b"d" * 8]))
    cells = WordSpans(b" ".join(words) + b" ").cells
    assert len(set(cells)) == len(words)
    assert np.array_equal(WordSpans(b"\n".join(words[::-1]) + b"\n").cells, cells[::-1])


def test_tally_aggregates_cells_differing_only_in_middle_bits():
    cells = np.tile(np.arange(50, dtype=np.uint64)[::-1] << 9, 3)
    merged_cells, counts = merge_shard_chunks(
        pa.Table.from_batches(tally([(cells, np.ones_like(cells))], 1))
    )
    assert np.array_equal(merged_cells, np.unique(cells)) and (counts == 3).all()


def test_batched_scoring_bounds_lookups_and_matches_individual_scores():
    def record_lookup_size(cells):
        lookup_sizes.append(len(cells) // 4)
        return steps(cells)

    lengths = [n * 37 % 500 for n in range(300)]
    texts = [
        normalised(generate_text(random.Random(n), n, TRAINING_VOCABULARY).encode())
        for n in lengths
    ]
    steps = CellCounts(*counted(texts[:50])).steps
    lookup_sizes = []
    batched_scores = compute_code_lengths(texts, record_lookup_size)
    assert batched_scores == pytest.approx(
        [compute_code_lengths([text], steps)[0] for text in texts], 1e-6
    )
    assert sum(lookup_sizes) == sum(map(len, texts))
    assert len(lookup_sizes) <= 3 and max(lookup_sizes) < 2**18 + 2**15


@pytest.mark.parametrize("size", [1, 7, 64])
def test_counts_words_spanning_chunk_boundaries(monkeypatch, size):
    texts = [TRAINING_ROWS[0][1].encode(), b"", b"a " + b"xyz" * 70 + b" a\0b a", b"a"]
    expected = counted(texts)
    monkeypatch.setattr(context_mixing, "_BYTES_PER_SPELLING", size)
    assert np.array_equal(counted(texts), expected)


def test_whitespace_splitting_and_lowercasing_are_ascii_only():
    # Synthetic data: whitespace-heavy random bytes that may not be valid UTF-8.
    rng = random.Random(0)
    byte_pool = bytes(range(256)) + b"   \t\n\v\f\r" * 40
    for text in (bytes(rng.choices(byte_pool, k=n % 30)) for n in range(3000)):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.lower())
        assert normalised(text) == b" ".join(words) + b"\n"
        assert UnigramStats(1, 1).measure([text], np.ones_like)["n_tokens"] == [
            len(words) + 1
        ]
