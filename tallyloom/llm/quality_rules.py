"""Quality filtering with adaptive thresholds per language and source.

No fixed threshold suits both long German words and short English ones, or both prose and markup.
Instead, each task builds a quantile sketch of each metric per language and source, the sketches
are merged, and a document fails if it lies far outside its group's quartiles. Unlike percentile
trimming, this removes nothing from a clean group. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    octet_length,
    percentile_approx,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.execution import (
    broadcast_if_small,
    checkpoint_and_count,
    checkpoint_narrow,
)
from tallyloom.llm.documents import (
    WORD_PATTERN,
    with_row_key,
    row_key,
    text_or_empty,
    words,
)
from tallyloom.operators.skew import broadcast_or_salted_join

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SKETCH_ACCURACY = 2_000
# The interquartile range (IQR) of n texts can have a relative error of this value over sqrt(n).
_SAMPLING_ERROR = 2


@dataclass(frozen=True)
class Rule:
    """An outlier check that fails documents whose rate, ``count / size``, is unusually high.

    ``count`` and ``size`` are SQL expressions over the metric columns. ``burst`` is the minimum
    number of counted items that occur together. With ``two_sided``, unusually low rates also fail.
    """

    name: str
    count: str
    size: str
    burst: int = 1
    two_sided: bool = False


RULES = (
    Rule("word_length", "word_chars", "n_words", two_sided=True),
    Rule("symbols", "n_symbols", "n_words"),
    Rule("repeated_lines", "n_dup_lines", "n_lines"),
    Rule("repeated_words", "n_repeat_words", "n_words", burst=2 * WINDOW_WORDS),
)


def evaluate_quality_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, reach: float = 3.0
) -> DataFrame:
    """Return one row per document with its metrics, ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base checks if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or more than ``MAX_REPEAT_PERCENT`` percent repetition. The remaining texts determine
    the quartiles of their ``lang`` and ``source`` group, however small it is, and fail a rule if
    they lie more than ``reach`` times the adjusted IQR outside those quartiles. A rate exactly at
    the threshold passes.

    Null is treated as a regular language or source, and duplicate rows are each counted and
    evaluated. Texts are never truncated, and empty input produces empty output.
    """
    metrics = checkpoint_narrow(measure(documents))
    rule_failures = (when(_is_outlier(rule, reach), rule.name) for rule in rules)
    failed_rules = when(~col("base_failed"), array_compact(array(*rule_failures)))
    return (
        broadcast_or_salted_join(
            metrics, _compute_group_quartiles(metrics, rules), ["group"], ["key"]
        )
        .select(*metrics.drop("group").columns, failed_rules.alias("failed_rules"))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
    )


def drop_rejected(documents: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that passed ``evaluate_quality_rules``, with all columns."""
    rejected = checkpoint_and_count(
        rule_results.filter("NOT kept").select("key").distinct()
    )
    keyed_rows = with_row_key(documents, "text", "lang", "source")
    return keyed_rows.join(broadcast_if_small(*rejected), "key", "left_anti").select(
        "row.*"
    )


def measure(documents: DataFrame) -> DataFrame:
    """Compute quality metrics over each full text, without shuffling its words.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters matching ``SYMBOL_PATTERN``.
    - ``n_lines``: the number of lines containing a word.
    - ``n_dup_lines``: the number of those lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in any repeated window of ``WINDOW_WORDS`` words.
    """
    text = text_or_empty()
    tokenized = documents.select(
        "doc_id",
        row_key("text", "lang", "source").alias("key"),
        xxhash64("lang", isnull("lang"), "source").alias("group"),
        (
            octet_length(text) - octet_length(regexp_replace(text, SYMBOL_PATTERN, ""))
        ).alias("marks"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        words(text).alias("words"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("marks"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("starts")),
        "n_lines": F.size("lines"),
    }
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metric_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return (
        _with_repeated_starts(tokenized)
        .select("doc_id", "key", "group", *metric_cols)
        .withColumn("base_failed", expr(base_failed_sql))
    )


def _with_repeated_starts(df: DataFrame) -> DataFrame:
    """Add ``starts``, the sorted start offsets of the ``words`` windows that occur more than once.

    Most texts have no repeats, which the window hashes are enough to prove. Only the remaining
    texts sort their windows, comparing the actual words when adjacent hashes are equal.
    """

    def window_at(start: Column) -> Column:
        return F.slice("words", start + 1, WINDOW_WORDS)

    def is_duplicate(entry: Column, index: Column) -> Column:
        previous, following = (
            get("ordered", index + offset)["window"] for offset in (-1, 1)
        )
        return (previous == entry["window"]) | (following == entry["window"])

    num_windows = greatest(F.size("words") - WINDOW_WORDS + 1, lit(0))
    hashes = transform(
        F.slice("words", 1, num_windows), lambda _, start: xxhash64(window_at(start))
    )
    entries = transform(
        "hashes",
        lambda digest, start: struct(
            digest, window_at(start).alias("window"), start.alias("start")
        ),
    )
    has_duplicate_hash = F.size(array_distinct("hashes")) < F.size("hashes")
    return (
        df.withColumn("hashes", hashes)
        .withColumn(
            "ordered", when(has_duplicate_hash, sort_array(entries)).otherwise(array())
        )
        .withColumn("starts", sort_array(F.filter("ordered", is_duplicate)["start"]))
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(WINDOW_WORDS)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _compute_group_quartiles(metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute each group's text count and, per rule, its rate quartiles and lower size quartile."""

    def approx_quartiles(rule: Rule) -> Column:
        rates = percentile_approx(_rate(rule), [0.25, 0.75], _SKETCH_ACCURACY)
        size = percentile_approx(expr(rule.size), 0.25, _SKETCH_ACCURACY)
        return struct(rates.alias("rates"), size.alias("size")).alias(rule.name)

    groups = metrics.filter("NOT base_failed").groupBy("group")
    return groups.agg(
        F.count("*").alias("texts"),
        struct(*map(approx_quartiles, rules)).alias("usual"),
    )


def _rate(rule: Rule) -> Column:
    return try_divide(expr(rule.count), expr(rule.size))


def _is_outlier(rule: Rule, reach: float) -> Column:
    """Check whether a rate lies outside its group's IQR fences, derived from the quantile sketches.

    The IQR is floored at the counting noise of a text with the group's lower-quartile size and
    upper-quartile rate. For a rate that is mostly zero, this floor corresponds to one burst.
    Shorter texts and smaller groups carry more uncertainty, so both gradually widen the fences.
    """
    stats = col("usual")[rule.name]
    q1 = stats["rates"][0]
    q3 = stats["rates"][1]
    size = greatest(stats["size"], lit(1))
    noise = sqrt(rule.burst * (q3 * size + rule.burst)) / size
    text_size_factor = sqrt(1 + try_divide(size, expr(rule.size)))
    group_size_factor = 1 + _SAMPLING_ERROR / sqrt("texts")
    tolerance = reach * greatest(q3 - q1, noise) * text_size_factor * group_size_factor
    return (_rate(rule) > q3 + tolerance) | (
        (_rate(rule) < q1 - tolerance) & rule.two_sided
    )
