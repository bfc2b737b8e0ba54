import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import count

from tallyloom.llm.mixing import assign_cyclic_weights, plan_mix
from tallyloom.sources.literals import create_df_from_rows
from tests.helpers import (
    LARGE_TABLE_CONF,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, split, table

# Sources of 100, 8,000, 3,000 and 4,900 words, with 20 words per document.
SOURCES = ["B"] * 5 + ["a"] * 400 + ["é"] * 150 + [None] * 245
ROWS = [
    (n, generate_text(random.Random(n), 20), "en", source)
    for n, source in enumerate(SOURCES)
]
# Weights are 5, 2, 1 and 5. The first source is capped at 300 words; the others share the remaining 15,700.
TARGETS = {"B": 300, "a": 3925, "é": 1962.5, None: 9812.5}


def build_mix_plan(documents_df):
    return plan_mix(
        documents_df, assign_cyclic_weights(documents_df, (5, 2, 1)), block_words=32
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(table(spark, ROWS))


@pytest.fixture(scope="module")
def pieces(mix):
    return collect_sorted_rows(
        mix.pieces.select("slot", "place", "key.id", "epoch", "first_word", "n_words")
    )


def test_sources_meet_targets_and_sample_documents_evenly(mix):
    rows = mix.taken().collect()
    assert len(rows) == len(ROWS)
    for source, target in TARGETS.items():
        source_rows = [row for row in rows if SOURCES[row.doc_id] == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (20 * len(source_rows), target)
        }
        sampled_word_counts = [row.taken for row in source_rows]
        assert abs(sum(sampled_word_counts) - target) <= 0.5
        assert max(sampled_word_counts) <= min(60, min(sampled_word_counts) + 20)


def test_every_schedule_prefix_preserves_source_proportions(pieces):
    source_by_slot = {slot: SOURCES[doc_id] for slot, _, doc_id, *_ in pieces}
    running_counts = Counter()
    for slot_source in source_by_slot.values():
        running_counts[slot_source] += 1
        for source, target in TARGETS.items():
            assert (
                abs(running_counts[source] - running_counts.total() * target / 16_000)
                < 4
            )


def test_slots_follow_golden_ratio_sequence(mix):
    origin_quotas = (
        mix.members.selectExpr("xxhash64(origin) AS origin", "quota")
        .distinct()
        .collect()
    )
    block_origins = [
        origin
        for origin, quota in sorted(origin_quotas)
        for _ in range(math.ceil(quota / 32))
    ]
    remaining_blocks = Counter(block_origins)
    expected = []
    for slot in range(2 * len(block_origins)):
        origin = block_origins[
            int(slot * (math.sqrt(5) - 1) / 2 % 1 * len(block_origins))
        ]
        if remaining_blocks[origin]:
            expected.append(
                (slot, origin, block_origins.count(origin) - remaining_blocks[origin])
            )
            remaining_blocks[origin] -= 1
    assert remaining_blocks.total() == 0
    slots_df = mix.pieces.selectExpr("slot", "xxhash64(origin)", "block").distinct()
    assert collect_sorted_rows(slots_df) == expected


def test_blocks_are_full_and_words_are_sampled_at_most_once_per_epoch(pieces):
    block_sizes, sample_counts = Counter(), Counter()
    for slot, offset, doc_id, epoch, first_word, n_words in pieces:
        assert offset == block_sizes[slot]
        block_sizes[slot] += n_words
        sample_counts.update(
            (doc_id, epoch, word_index)
            for word_index in range(first_word, first_word + n_words)
        )
    assert sum(n_words != 32 for n_words in block_sizes.values()) <= len(TARGETS)
    assert set(sample_counts.values()) == {1}


def test_arrange_returns_whole_documents_in_schedule_order(spark, mix, pieces):
    words_by_doc_epoch = Counter()
    for _, _, doc_id, epoch, _, n_words in pieces:
        words_by_doc_epoch[doc_id, epoch] += n_words
    expected = [
        ROWS[doc_id]
        for (doc_id, _), n_words in words_by_doc_epoch.items()
        if n_words >= 10
    ]
    assert [row[:4] for row in mix.arrange(table(spark, ROWS)).collect()] == expected


def test_arrange_shuffles_texts_once_for_join_and_once_for_sort(spark, mix):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(mix.arrange(table(spark, ROWS)))
    # The third exchange shuffles the schedule positions.
    assert plan.count("- Exchange") == 3


def test_mix_is_deterministic_across_partitionings(spark, mix):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_rows = collect_sorted_rows(
            build_mix_plan(table(spark, ROWS[::-1])).taken()
        )
    assert rerun_rows == collect_sorted_rows(mix.taken())


def test_handles_edge_case_rows_and_skips_unweighted_sources(spark):
    documents_df = table(spark, EDGE_CASE_ROWS)
    weights_df = create_df_from_rows(
        spark, [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mix = plan_mix(documents_df, weights_df, share=10, max_epochs=2)
    expected = [
        (row[0], 2 * len(split(row[1])) * (row[3] == "web")) for row in EDGE_CASE_ROWS
    ]
    assert Counter(
        collect_sorted_rows(mix.taken().select("doc_id", "taken"))
    ) == Counter(expected)
    doc_counts_df = mix.arrange(documents_df).groupBy("doc_id").agg(count("*"))
    assert collect_sorted_rows(doc_counts_df) == [
        (None, 2),
        (-9007, 2),
        (9004, 2),
        (9005, 4),
        (9006, 2),
    ]
