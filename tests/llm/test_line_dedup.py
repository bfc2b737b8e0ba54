import random

import pytest
from pyspark.sql.functions import lit, transform, xxhash64

from tallyloom.llm import line_dedup, word_rarity
from tests.helpers import (
    LARGE_TABLE_CONF,
    SimulatedCrash,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORDS,
    generate_text,
    split,
    table,
)


def brute_force_dedup(rows, threshold_pct):
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (not row[0], row[0])
    ):
        retained_lines, n_lines = [], 0
        lines = (text or "").split("\n")
        for line in lines:
            words = set(split(line))
            if not any(
                100 * len(words & other) >= threshold_pct * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            if words:
                seen_word_sets.append(words)
                n_lines += 1
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            n_lines,
            len(lines) - len(retained_lines),
        )
    return [results[row[:2]] for row in rows]


@pytest.mark.parametrize(("percent", "frequent_from"), [(80, 256), (55, 4)])
def test_dedup_matches_brute_force(spark, percent, frequent_from):
    rng = random.Random(percent)
    lines = [
        generate_text(rng, rng.randrange(1, 12), WORDS[:14]) for _ in range(250)
    ] + ["", " \r"] * 9
    for length in [5] * 20 + [10] * 20 + [40] * 10 + [400]:
        words = generate_text(rng, length).split()
        for _ in range(5):
            lines.append(" ".join(words))
            words[rng.randrange(len(words)) :] = (
                generate_text(rng, rng.randrange(3)).split() or words[:1]
            )
    template = generate_text(rng, 12)
    lines += [f"{template} {generate_text(rng, rng.randrange(4))}" for _ in range(150)]
    lines += [f"posted by user number {n}" for n in range(80)]
    rng.shuffle(lines)
    rows = [(n + 1, "\n".join(lines[n::150])) for n in range(150)]
    rows += [*EDGE_CASE_ROWS, (9100, f"{LONG_TEXT} more\nv w x y z\nw\tv x y\r\nV w x")]

    documents_df = table(spark, rows)
    deduped_df = line_dedup.drop_repeated_lines(
        documents_df, percent / 100, frequent_from=frequent_from
    )
    assert deduped_df.columns == [*documents_df.columns, "n_lines", "n_removed_lines"]
    actual_df = deduped_df.select("doc_id", "text", "n_lines", "n_removed_lines")
    assert_same_rows(actual_df, brute_force_dedup(rows, percent))


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_later_matches = line_dedup._later_matches

    def record_pair_count(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_later_matches(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_later_matches", record_pair_count)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", -1)
    template = generate_text(random.Random(1), 30)
    rows = [(n, f"{template} variant{n}") for n in range(1000)]
    deduped_df = line_dedup.drop_repeated_lines(table(spark, rows), counts=False)
    assert collect_sorted_rows(deduped_df.filter("text != ''").select("doc_id")) == [
        (0,)
    ]
    assert sum(pair_counts) < 2 * len(rows)


def test_direct_join_shuffles_once(spark, monkeypatch):
    plans = []
    original_direct_pairs = line_dedup._direct_pairs

    def capture_plan_and_abort(*args):
        plans.append(get_executed_plan(original_direct_pairs(*args)))
        raise SimulatedCrash

    monkeypatch.setattr(line_dedup, "_direct_pairs", capture_plan_and_abort)
    rows = [(n, f"a b c d e f g h i j variant{n}") for n in range(300)]
    with settings(spark, LARGE_TABLE_CONF), pytest.raises(SimulatedCrash):
        line_dedup.drop_repeated_lines(table(spark, rows))
    assert (
        plans[0].count("- Exchange hashpartitioning") == 1 and "Python" not in plans[0]
    )


def test_sorts_rare_words_first_without_copying_frequency_table_into_rows(spark):
    corpus_df = spark.range(100).selectExpr(
        "IF(id = 0, 'common rare', 'common') AS text"
    )
    frequencies = word_rarity.compute_word_frequencies(corpus_df)
    tokens_df = frequencies.with_rarest_first(corpus_df.filter("text != 'common'"))
    first_frequent_token = frequencies.first_frequent_token(100)
    is_rare_df = tokens_df.select(
        transform("tokens", lambda token: token < first_frequent_token)
    )
    assert "AS levels" not in get_executed_plan(is_rare_df)
    assert collect_sorted_rows(is_rare_df) == [([True, False],)]


def test_splits_words_on_ascii_whitespace_only(spark):
    rows = list(enumerate(f"a{separator}b\nc" for separator in " \t\v\f\r\x1c\x85\xa0"))
    normalised_df = table(spark, rows).select(
        "doc_id", word_rarity.whitespace_normalised_lines()
    )
    expected = [
        (n, [" ".join(split(line)) for line in text.split("\n")]) for n, text in rows
    ]
    assert_same_rows(normalised_df, expected)


def test_words_beyond_frequency_table_capacity_stay_rare_and_dedup_correctly(
    spark, monkeypatch
):
    monkeypatch.setattr(word_rarity, "MAX_HEAD_WORDS", 8)
    monkeypatch.setattr(word_rarity, "MIN_HEAD_COUNT", 1)
    rows = [
        (n + 1, f"the of a{n // 2} b{n // 2} c{n // 2}{' d' * (n % 3)}")
        for n in range(600)
    ]
    documents_df = table(spark, rows)
    frequencies = word_rarity.compute_word_frequencies(documents_df)
    tokens_df = frequencies.with_rarest_first(documents_df.select("text"))
    assert tokens_df.filter("shiftright(tokens[0], 56) = 0").count() > 0.95 * len(rows)
    assert (
        frequencies.first_frequent_token(2) == 0 < frequencies.first_frequent_token(3)
    )
    deduped_df = line_dedup.drop_repeated_lines(documents_df, frequent_from=2)
    actual_df = deduped_df.select("doc_id", "text", "n_lines", "n_removed_lines")
    assert_same_rows(actual_df, brute_force_dedup(rows, 80))


def test_breaks_doc_id_ties_by_text_hash(spark):
    rows = [(1, "a b c d e\nfirst"), (1, "second\na b c d")]
    min_hash_row = min(rows, key=lambda row: _text_hash(spark, row[1]))
    other_deduped_text = "second" if min_hash_row == rows[0] else "first"
    deduped_df = line_dedup.drop_repeated_lines(table(spark, rows))
    assert {row.text for row in deduped_df.collect()} == {
        min_hash_row[1],
        other_deduped_text,
    }


def _text_hash(spark, text):
    return spark.range(1).select(xxhash64(lit(text), lit(False))).first()[0]


def test_rejects_invalid_similarity_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        line_dedup.drop_repeated_lines(table(spark, []), 0)
