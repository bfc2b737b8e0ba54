"""Line-level near-duplicate removal using an exact set-similarity join.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With
each line's words sorted rarest first, similar lines must share a token in their short prefixes.
Length and positional filters prune most of these candidates, a bitmap filter (Sandes et al., 2017)
prunes nearly all other false positives, and the rest are verified against the actual words. Only
built-in Spark expressions are used.

Lines with identical word sets are deduplicated before the join. Lines that share a hot prefix token
are first compared only with the earliest of them, which resolves a large cluster of near-duplicates
in linear time. These skewed tokens then go through a salted join that excludes resolved lines from
the probe side. Every other token has a bounded number of lines, which are compared directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    get,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.execution import (
    checkpoint,
    checkpoint_and_sum,
    checkpoint_narrow,
    prevent_inlining,
    checkpoint_to_parquet,
    shuffles_released,
)
from tallyloom.llm.documents import WORD_PATTERN, with_row_key, row_key, text_or_empty
from tallyloom.llm.word_rarity import (
    WordFrequencies,
    whitespace_normalised_lines,
    compute_word_frequencies,
)
from tallyloom.operators.skew import broadcast_or_salted_join, salted_join

MAX_BROADCAST_BYTES = 2**25
MAX_DIRECT_LINES = 1024

_HOT_TOKEN_THRESHOLD = 64
_KEY_BITS = 40
_DOCUMENT_BYTES = 80
_NUMBER_BYTES = 64


def drop_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    counts: bool = True,
    frequent_from: int = 256,
    min_words: int = 0,
) -> DataFrame:
    """Remove from each ``text`` the lines that are near-duplicates of an earlier line in the corpus.

    Lines are split on ``\\n``, and are near-duplicates if the Jaccard similarity of their word sets
    is at least ``threshold``. Lines are ordered by ``doc_id`` (nulls last), then by a hash of the
    text for duplicate ids, then by line number. The earlier line counts even if it is also removed.
    ``frequent_from`` is the minimum frequency at which a word is checked for skew; it does not
    affect the result.

    All rows and columns are preserved. A text that loses lines and ends up with fewer than
    ``min_words`` words is emptied. With ``counts``, ``n_lines`` (lines containing a word) and
    ``n_removed_lines`` are added or replaced. Lines without words and null texts are unchanged.
    Rows with the same id and text are treated as one document and get the same result. Texts and
    lines are never truncated for comparison. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    jaccard = _JaccardThreshold(
        *Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )
    with shuffles_released(documents.sparkSession):
        retained_lines = _find_lines_to_keep(
            documents.select("doc_id", "text"), jaccard, frequent_from
        )
        return _rebuild_texts(documents, retained_lines, counts, min_words)


def _find_lines_to_keep(
    texts: DataFrame, jaccard: _JaccardThreshold, frequent_from: int
) -> DataFrame:
    """Return the ``_build_line_signatures`` rows that contain a word and match no earlier line."""
    word_freqs = compute_word_frequencies(texts)
    lines = checkpoint_to_parquet(
        _build_line_signatures(texts, word_freqs, jaccard), mostly_hashes=True
    )
    entries = _explode_prefix_tokens(lines)
    frequent_entries = entries.filter(
        col("token") >= word_freqs.first_frequent_token(frequent_from)
    )
    hot_tokens = checkpoint_narrow(_find_hot_tokens(frequent_entries))
    hot_pairs = _filter_candidate_pairs(
        broadcast_or_salted_join(
            frequent_entries, hot_tokens, ["token"], ["line"], "inner"
        ),
        jaccard,
    )
    resolved_ids = checkpoint_narrow(_later_matches(hot_pairs, lines, texts, jaccard))

    entries = broadcast_or_salted_join(
        entries,
        _select_skewed_tokens(lines, hot_tokens, resolved_ids),
        ["token"],
        ["line"],
    )
    direct_pairs = _direct_pairs(
        entries.filter("crowded IS NULL").drop("crowded"), jaccard
    )
    candidates = direct_pairs.union(
        _find_unresolved_pairs(entries.filter("crowded"), resolved_ids, jaccard)
    )
    duplicate_ids = resolved_ids.union(
        _later_matches(candidates, lines, texts, jaccard)
    )
    return _join_line_ids(lines.filter("size > 0"), duplicate_ids, "left_anti")


@dataclass(frozen=True)
class _JaccardThreshold:
    """The threshold as the fraction ``top / bottom``, so all filters use integer arithmetic."""

    top: int
    bottom: int

    def prefix_length(self, size: str) -> Column:
        """Return the length of the prefix in which any similar set must share a token."""
        return expr(f"int({size} * {self.bottom - self.top}L DIV {self.bottom} + 1)")

    def is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and combined size meet the threshold."""
        required = self.top * total_size.cast("bigint")
        return (self.top + self.bottom) * overlap.cast("bigint") >= required

    def is_early(self) -> Column:
        """Check whether a prefix entry can be the first shared token of a match's shorter line."""
        return self.is_enough(col("remaining"), 2 * col("size"))

    def may_match(self) -> Column:
        """Apply length, positional and bitmap filters to an entry and its ``other_`` candidate."""
        size = col("size")
        other_size = col("other_size")
        total_size = size + other_size
        length_filter = self.is_enough(least(size, other_size), total_size)
        position_filter = self.is_enough(
            least("remaining", "other_remaining"), total_size
        )
        hamming_distance = expr(
            "bit_count(low ^ other_low) + bit_count(high ^ other_high)"
        )
        return (
            length_filter
            & position_filter
            & self.is_enough(shiftright(total_size - hamming_distance, 1), total_size)
        )


def _build_line_signatures(
    texts: DataFrame, word_freqs: WordFrequencies, jaccard: _JaccardThreshold
) -> DataFrame:
    """Return one row per distinct word set, with a ``line`` id, size, prefix and bitmap.

    ``place`` is the set's first occurrence. Each rarer word toggles a bit in ``low``, and each more
    common word a bit in ``high``.
    """

    def build_bitmap(tokens_col: str) -> Column:
        return expr(
            f"aggregate({tokens_col}, 0L, (bits, t) -> bits ^ shiftleft(1L, int(t & 63)))"
        )

    keyed_texts = texts.select(row_key("text").alias("key"), "text")
    lines = keyed_texts.select(
        "key", posexplode(whitespace_normalised_lines()).alias("number", "text")
    )
    pivot = lit(word_freqs.middle_token)
    tokens_with_pivot = sort_array(concat("tokens", array(pivot)))
    return (
        word_freqs.with_rarest_first(lines)
        .withColumn("cut", array_position(tokens_with_pivot, pivot))
        .withColumn("rarer", expr("slice(tokens, 1, cut - 1)"))
        .withColumn("others", expr("slice(tokens, cut, size(tokens))"))
        .select(
            struct("key", "number").alias("place"),
            xxhash64("tokens").alias("identity"),
            (F.size("rarer") + F.size("others")).alias("size"),
            build_bitmap("rarer").alias("low"),
            build_bitmap("others").alias("high"),
            F.slice("tokens", 1, jaccard.prefix_length("size(tokens)")).alias("prefix"),
        )
        .groupBy("identity", "size", "low", "high")
        .agg(F.min("place").alias("place"), first("prefix").alias("prefix"))
        .drop("identity")
        .withColumn("line", monotonically_increasing_id())
    )


def _explode_prefix_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per prefix ``token``. ``remaining`` counts that token and those after it."""
    return lines.selectExpr("*", "posexplode(prefix) AS (position, token)").selectExpr(
        "token",
        "place.key.id",
        "line",
        "size",
        "size - position AS remaining",
        "low",
        "high",
    )


def _add_other_prefix(entries: DataFrame, *join_keys: str) -> DataFrame:
    return entries.toDF(
        *(name if name in join_keys else f"other_{name}" for name in entries.columns)
    )


def _filter_candidate_pairs(joined: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    candidates = joined.filter("line != other_line").filter(jaccard.may_match())
    return candidates.select("line", "other_line")


def _direct_pairs(entries: DataFrame, jaccard: _JaccardThreshold) -> DataFrame:
    """Generate candidate pairs by self-joining tokens with at most ``MAX_DIRECT_LINES`` lines."""
    join_key = col("token").bitwiseAND(2**_KEY_BITS - 1)
    entries = entries.drop("id").withColumn("token", join_key).repartition("token")
    # Filter for early entries after the shuffle so both sides of the join reuse the same exchange.
    early_entries = entries.withColumn(
        "early", prevent_inlining(jaccard.is_early())
    ).filter("early")
    other_cols = _add_other_prefix(entries.drop("token")).columns
    joined = entries.join(early_entries.drop("early"), "token").toDF(
        *entries.columns, *other_cols
    )
    other_is_shorter = "other_size < size OR other_size = size AND other_line < line"
    return _filter_candidate_pairs(joined.filter(other_is_shorter), jaccard)


def _find_hot_tokens(entries: DataFrame) -> DataFrame:
    """Return each hot ``token``, its line count (``members``) and earliest entry (``other_*``)."""
    other_entries = _add_other_prefix(entries, "token")
    earliest_cols = (
        min_by(name, "other_id").alias(name)
        for name in other_entries.drop("token").columns
    )
    token_counts = other_entries.groupBy("token").agg(
        count("*").alias("members"), *earliest_cols
    )
    return token_counts.filter(col("members") >= _HOT_TOKEN_THRESHOLD)


def _select_skewed_tokens(
    lines: DataFrame, hot_tokens: DataFrame, resolved_ids: DataFrame
) -> DataFrame:
    """Return the prefix tokens of resolved lines, and tokens with too many lines to self-join."""
    resolved_entries = _explode_prefix_tokens(
        _join_line_ids(lines, resolved_ids, "left_semi")
    )
    oversized_tokens = hot_tokens.filter(col("members") > MAX_DIRECT_LINES)
    tokens = resolved_entries.select("token").union(oversized_tokens.select("token"))
    return tokens.distinct().withColumn("crowded", lit(True))


def _find_unresolved_pairs(
    entries: DataFrame, resolved_ids: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Generate candidate pairs between unresolved lines and all lines that may precede them.

    The first shared token of a match is always ``early`` in the shorter line, so two late entries
    are never joined. This avoids pairing lines that share only boilerplate.
    """
    entries = checkpoint_narrow(entries.drop("crowded"))
    is_early = jaccard.is_early()
    probe_flags = when(is_early, lit([True, False])).otherwise(lit([True]))
    probes = entries.join(resolved_ids, "line", "left_anti").withColumn(
        "early", explode(probe_flags)
    )
    other_entries = _add_other_prefix(
        entries.withColumn("early", is_early), "token", "early"
    )
    joined = salted_join(
        other_entries, probes, ["token", "early"], ["other_line"], "inner"
    )
    return _filter_candidate_pairs(joined.filter("other_id <= id"), jaccard)


def _later_matches(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame, jaccard: _JaccardThreshold
) -> DataFrame:
    """Verify candidate pairs against the source texts and return each match's later ``line``."""
    pairs = checkpoint_narrow(pairs.distinct())
    line_ids = pairs.select(
        explode(array("line", "other_line")).alias("line")
    ).distinct()
    candidate_lines = _join_line_ids(lines, line_ids, "left_semi")
    candidate_lines = _group_by_document(
        candidate_lines, struct("place.number", "line", "size"), 40
    )
    line_texts = checkpoint(
        texts.select(row_key("text").alias("key"), "text")
        .join(candidate_lines, "key")
        .select("key", "chosen", whitespace_normalised_lines().alias("texts"))
        .select("key", "texts", inline("chosen"))
        .select(
            "line",
            "size",
            struct("key", "number").alias("place"),
            get("texts", col("number")).alias("text"),
        )
        .dropDuplicates(["line"])
    )
    text_pairs = salted_join(
        pairs, _add_other_prefix(line_texts), ["other_line"], ["line"]
    ).join(line_texts, "line")
    total_size = col("size") + col("other_size")
    # The double space guarantees an empty token in the split, so it can always be subtracted.
    union_size = (
        F.size(array_distinct(split(concat_ws("  ", "text", "other_text"), " "))) - 1
    )
    is_similar = jaccard.is_enough(total_size - union_size, total_size)
    later_line = expr("IF(place > other_place, line, other_line) AS line")
    return text_pairs.filter(is_similar).select(later_line).distinct()


def _join_line_ids(lines: DataFrame, line_ids: DataFrame, how: str) -> DataFrame:
    """Join lines to ``line_ids``, broadcasting the ids if they fit in ``MAX_BROADCAST_BYTES``."""
    line_ids, total_bytes = checkpoint_and_sum(line_ids, lit(_NUMBER_BYTES))
    return lines.join(
        broadcast(line_ids) if total_bytes <= MAX_BROADCAST_BYTES else line_ids,
        "line",
        how,
    )


def _group_by_document(lines: DataFrame, value: Column, value_bytes: int) -> DataFrame:
    """Collect ``value`` per document into ``chosen``, with a broadcast hint if small enough."""
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    values = lines.select("place.key", value.alias("value")).repartition("key")
    grouped = values.groupBy("key").agg(collect_list("value").alias("chosen"))
    row_bytes = _DOCUMENT_BYTES + value_bytes * F.size("chosen").cast("bigint")
    grouped, total_bytes = checkpoint_and_sum(grouped, row_bytes)
    return broadcast(grouped) if total_bytes <= MAX_BROADCAST_BYTES else grouped


def _rebuild_texts(
    documents: DataFrame, retained_lines: DataFrame, counts: bool, min_words: int
) -> DataFrame:
    """Rebuild each text that loses a line from its ``retained_lines`` and its blank lines."""
    retained_indices = coalesce("chosen", array())
    other_indices = array_except(
        sequence(lit(0), F.size("texts") - 1), retained_indices
    )
    blank_indices = F.filter(
        other_indices, lambda i: ~get("texts", i).rlike(WORD_PATTERN)
    )
    output_indices = sort_array(concat(retained_indices, "wordless"))
    rebuilt_text = array_join(
        transform(output_indices, lambda i: get("texts", i)), "\n"
    )
    if min_words:
        rebuilt_text = regexp_replace(
            rebuilt_text, rf"\A\s*+(?:\S++\s*+){{0,{min_words - 1}}}+\z", ""
        )
    line_count = (F.size("texts") - F.size("wordless")).cast("bigint")
    removed_count = line_count - F.size(retained_indices)

    row = col("row").withField(
        "text", when(removed_count > 0, rebuilt_text).otherwise(col("row.text"))
    )
    if counts:
        row = row.withField("n_lines", line_count).withField(
            "n_removed_lines", removed_count
        )
    return (
        with_row_key(documents, "text")
        .join(_group_by_document(retained_lines, col("place.number"), 4), "key", "left")
        .withColumn("texts", split(text_or_empty("row.text"), "\n"))
        .withColumn("wordless", blank_indices)
        .select(row.alias("row"))
        .select("row.*")
    )
