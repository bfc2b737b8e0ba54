import math
import random
from collections import Counter, defaultdict

import pytest

from tallyloom.llm.quality_rules import drop_rejected, evaluate_quality_rules, measure
from tests.helpers import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    generate_text,
    split,
    table,
    vocabulary,
)


def reference_metrics(doc_id, text, *_):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeated_words,
        len(lines),
        len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "b\r\n", "\n", "é😀#\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(300)]
    text_at_threshold = f"a b c d e {generate_text(rng, 40)} a b c d e"
    texts += ["a " * 5, "a " * 6, text_at_threshold, f"{LONG_TEXT} {LONG_TEXT[:900]}"]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metrics_df = measure(table(spark, rows)).drop("key", "group")
    assert_same_rows(metrics_df, [reference_metrics(*row) for row in rows])
    assert "Python" not in get_executed_plan(metrics_df)


@pytest.fixture(scope="module")
def judged(spark):
    """Return documents and their quality verdicts for three text profiles plus a few cross-group outliers."""
    rng = random.Random(2)
    long_words = vocabulary(3000, syllables=8)
    text_generators = {
        ("en", "web"): lambda: generate_text(rng, 80),
        ("en", "markup"): lambda: generate_text(rng, 80).replace("a", "*"),
        ("de", "web"): lambda: generate_text(rng, 80, long_words),
    }
    groups = [("en", "web")] * 240 + [("en", "markup"), ("de", "web")] * 60
    rows = [(n, text_generators[group](), *group) for n, group in enumerate(groups)]
    rows += [
        (1000, text_generators["de", "web"](), "en", "web"),
        (1001, text_generators["en", "web"](), "de", "web"),
        (1002, text_generators["en", "markup"](), "en", "web"),
        (1003, text_generators["de", "web"](), "en", "tiny"),
        (1004, text_generators["de", "web"](), "de", "tiny"),
        (1004, "shares its id with a good text", "de", "tiny"),
    ]
    documents_df = table(spark, rows + EDGE_CASE_ROWS)
    return documents_df, evaluate_quality_rules(documents_df)


def test_thresholds_are_computed_per_language_and_source(judged):
    assert collect_sorted_rows(
        judged[1].filter("NOT kept").select("doc_id", "failed_rules")
    ) == [
        (-9007, None),
        (1000, ["word_length"]),
        (1001, ["word_length"]),
        (1002, ["symbols"]),
        *((doc_id, None) for doc_id in (1004, 9001, 9002, 9003, 9006)),
    ]


def test_drop_rejected_returns_accepted_rows_and_preserves_schema(judged):
    documents_df, verdicts_df = judged
    accepted_df = drop_rejected(documents_df, verdicts_df)
    assert accepted_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(accepted_df.select("doc_id")) == collect_sorted_rows(
        verdicts_df.filter("kept").select("doc_id")
    )


def reference_failed_rules(rows):
    """Return failed rules for documents that pass the hard filters, using exact quartiles per language and source."""
    groups = defaultdict(list)
    for row in rows:
        (
            doc_id,
            n_words,
            n_chars,
            n_symbols,
            n_duplicate_lines,
            n_repeated_words,
            n_lines,
            fails_hard_filter,
        ) = reference_metrics(*row)
        sizes, burst_sizes = [n_words, n_words, n_lines, n_words], [1, 1, 1, 10]
        counts = list(
            zip(
                [n_chars, n_symbols, n_duplicate_lines, n_repeated_words],
                sizes,
                burst_sizes,
            )
        )
        groups[row[2:]] += [] if fails_hard_filter else [(doc_id, counts)]

    def quantile(values, q):
        return sorted(values)[math.ceil(q * len(values)) - 1]

    failed_rules = {
        doc_id: [] for group_docs in groups.values() for doc_id, _ in group_docs
    }
    for group_docs in filter(None, groups.values()):
        for rule_index, rule in enumerate(
            "word_length symbols repeated_lines repeated_words".split()
        ):
            counts, sizes, (burst_size, *_) = zip(
                *(metrics[rule_index] for _, metrics in group_docs)
            )
            rates = [count / size for count, size in zip(counts, sizes)]
            q1 = quantile(rates, 0.25)
            q3 = quantile(rates, 0.75)
            size_q1 = quantile(sizes, 0.25)
            spread = max(
                q3 - q1, math.sqrt(burst_size * (q3 * size_q1 + burst_size)) / size_q1
            )
            for (doc_id, _), rate, size in zip(group_docs, rates, sizes):
                margin = (
                    3
                    * spread
                    * math.sqrt(1 + size_q1 / size)
                    * (1 + 2 / math.sqrt(len(group_docs)))
                )
                if rate > q3 + margin or (rule_index == 0 and rate < q1 - margin):
                    failed_rules[doc_id].append(rule)
    return failed_rules


def test_rules_match_exact_quantiles_and_small_sources_use_own_thresholds(spark):
    rng = random.Random(3)

    def build_text(n_symbols=0, n_boilerplate_lines=0, n_near_duplicates=0):
        words = generate_text(rng, rng.randint(600, 900)).split()
        lines = [" ".join(words[start::30]) for start in range(30)]
        near_duplicates = [f"{line} again" for line in lines[:n_near_duplicates]]
        return "\n".join(
            [
                *lines,
                "# " * n_symbols,
                *["menu"] * n_boilerplate_lines,
                *near_duplicates,
            ]
        )

    texts = [build_text() for _ in range(150)] + [
        build_text(n_symbols=n) for n in range(12)
    ]
    texts += [build_text(n_boilerplate_lines=n) for n in range(12)] + [
        build_text(n_near_duplicates=n) for n in range(4)
    ]
    texts += [generate_text(rng, 700, vocabulary(3000, syllables=n)) for n in (2, 4)]
    rows = [(n, text, "en", "web") for n, text in enumerate(texts)]
    for group_size in (1, 49, 50):
        doc_ids = range(1000 * group_size, 1001 * group_size)
        rows += [
            (n, build_text().replace("a", "*"), "en", f"code {group_size}")
            for n in doc_ids
        ]

    expected = reference_failed_rules(rows)
    assert (
        dict(
            evaluate_quality_rules(table(spark, rows))
            .select("doc_id", "failed_rules")
            .collect()
        )
        == expected
    )
    assert len({rule for rules in expected.values() for rule in rules}) == 4
    assert not any(
        rules for doc_id, rules in expected.items() if not 150 <= doc_id < 1000
    )


def test_rate_equal_to_threshold_passes(spark):
    rng = random.Random(4)
    rows = [(n, generate_text(rng, 20)) for n in range(9)] + [
        (9, f"{generate_text(rng, 20)}s")
    ]
    assert collect_sorted_rows(
        evaluate_quality_rules(table(spark, rows), reach=0)
        .filter("NOT kept")
        .select("doc_id")
    ) == [(9,)]
