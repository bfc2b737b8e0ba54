"""Sort words by corpus frequency within an array expression.

Joining each word to its count and regrouping by line would shuffle the corpus twice. Instead, all
words are counted and a bounded number of the most frequent (the head) are stored in a hash table,
one byte per cell, that every task can index. The table stays sparse regardless of corpus size,
and a word that maps to an empty cell is among the rarest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    least,
    lit,
    log2,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.execution import checkpoint_narrow
from tallyloom.llm.documents import text_or_empty

MAX_HEAD_WORDS = 2**20
# Words below this count appear in too few lines to generate many candidates.
MIN_HEAD_COUNT = 64

_CELLS_PER_WORD = 6
_HASH_BITS = 56
_CELLS_PER_PAGE = 2**11
_LEVELS_PER_DOUBLING = 3
_MAX_LEVEL = 127
_NON_SPACE_WHITESPACE = "\t\v\f\r"


@dataclass(frozen=True)
class WordFrequencies:
    """Log-scaled frequencies of the most common words in a corpus.

    ``head`` holds the hash (``word``) and log-scaled count (``level``) of each word at or above
    ``lowest_level``. ``cells`` is the size of the hash table. Words below ``middle_level`` account
    for a little over a third of the text.
    """

    head: DataFrame
    cells: int
    lowest_level: int
    middle_level: int

    def with_rarest_first(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``tokens``, one per distinct word, sorted rarest first.

        ``text`` must be a line from ``whitespace_normalised_lines``. Each token is a word's hash
        with its frequency level in the most significant byte.
        """

        def to_token(word_hash: Column) -> Column:
            # The table is truncated after its last non-empty cell, so lookups can be out of bounds.
            level = coalesce(get("levels", self._cell(word_hash)), expr("0Y")).cast(
                "bigint"
            )
            truncated_hash = shiftrightunsigned(word_hash, 64 - _HASH_BITS)
            return shiftleft(level, _HASH_BITS).bitwiseOR(truncated_hash)

        # Lambdas are interpreted, so drop duplicates and the empty word in compiled code between
        # the two transforms.
        hashes = array_distinct(transform(split("text", " "), _hashed))
        tokens = sort_array(transform(array_remove(hashes, _hashed(lit(""))), to_token))
        # Lambdas cannot contain subqueries, so add the table as a column. The next projection
        # references it only once, so the optimiser inlines it instead of copying it into every row.
        other_cols = df.drop("text").columns
        return df.withColumn("levels", self._table()).select(
            *other_cols, tokens.alias("tokens")
        )

    def first_frequent_token(self, frequent_from: int) -> int:
        """Return a token threshold below which words occur fewer than ``frequent_from`` times."""
        level = _log_level(frequent_from)
        return level << _HASH_BITS if level >= self.lowest_level else 0

    @property
    def middle_token(self) -> int:
        """The threshold that splits a typical line's tokens in half."""
        return self.middle_level << _HASH_BITS

    def _table(self) -> Column:
        """Build the hash table as a scalar subquery holding the maximum level in each cell."""
        cell = self._cell(col("word")).alias("cell")
        levels = self.head.groupBy(cell).agg(F.max("level").alias("top"))
        offset = col("cell") % _CELLS_PER_PAGE
        pages = levels.groupBy((col("cell") - offset).alias("start")).agg(
            _collect_runs(offset, array("top"))
        )
        return (
            pages.agg(_collect_runs(col("start"), _runs_to_dense_array()))
            .select(_runs_to_dense_array())
            .scalar()
        )

    def _cell(self, word_hash: Column) -> Column:
        return word_hash.bitwiseAND(self.cells - 1).cast("int")


def whitespace_normalised_lines() -> Column:
    """Split ``text`` into lines, normalising whitespace to spaces so word splitting is fast."""
    text = text_or_empty()
    # Unlike a regex, a substring search operates on bytes and avoids decoding the text.
    has_other_whitespace = reduce(or_, map(text.contains, _NON_SPACE_WHITESPACE))
    normalised = when(
        has_other_whitespace, regexp_replace(text, f"[{_NON_SPACE_WHITESPACE}]", " ")
    )
    return split(normalised.otherwise(text), "\n")


def compute_word_frequencies(documents: DataFrame) -> WordFrequencies:
    """Count the words in ``text``. Hash collisions are summed, so no word is undercounted."""
    level = least(floor(_LEVELS_PER_DOUBLING * log2("count")), lit(_MAX_LEVEL))
    frequent_words = checkpoint_narrow(
        documents.select(explode(whitespace_normalised_lines()).alias("line"))
        .select(explode(split("line", " ")).alias("word"))
        .filter("word != ''")
        .groupBy(_hashed(col("word")).bitwiseAND(2**31 - 1).cast("int").alias("word"))
        .count()
        .filter(col("count") >= MIN_HEAD_COUNT)
        .withColumn("level", level.cast("tinyint"))
    )
    histogram = (
        frequent_words.groupBy("level").agg(F.count("*"), F.sum("count")).collect()
    )
    levels, word_counts, occurrences = zip(
        (_MAX_LEVEL + 1, 0, 0), *sorted(histogram, reverse=True)
    )

    def find_cutoff_level(counts: tuple[int, ...], limit: float) -> int:
        return min(
            level for level, total in zip(levels, accumulate(counts)) if total <= limit
        )

    min_level = find_cutoff_level(word_counts, MAX_HEAD_WORDS)
    middle_level = min(
        max(min_level, find_cutoff_level(occurrences, 2 * sum(occurrences) / 3)),
        _MAX_LEVEL,
    )
    max_excluded_level = max(
        (level for level in levels if level < min_level),
        default=_log_level(MIN_HEAD_COUNT),
    )
    cells = (
        1
        << (
            _CELLS_PER_WORD * min(sum(word_counts), MAX_HEAD_WORDS) + _CELLS_PER_PAGE
        ).bit_length()
    )
    return WordFrequencies(
        frequent_words.filter(col("level") >= min_level),
        cells,
        max_excluded_level + 1,
        middle_level,
    )


def _log_level(count: int) -> int:
    return math.floor(_LEVELS_PER_DOUBLING * math.log2(count))


def _hashed(word: Column) -> Column:
    return xxhash64(word)


def _collect_runs(place: Column, cells: Column) -> Column:
    """Aggregate a group's cell arrays into ``runs``, sorted by start offset (``place``)."""
    run = struct(place.alias("place"), cells.alias("cells"))
    return sort_array(collect_list(run)).alias("runs")


def _runs_to_dense_array() -> Column:
    """Flatten ``runs`` into a dense array, filling the gaps between them with zeros."""

    def left_pad_run(run: Column, index: Column) -> Column:
        prev_run = get("runs", index - 1)
        prev_end = coalesce(prev_run["place"] + array_size(prev_run["cells"]), lit(0))
        return concat(array_repeat(expr("0Y"), run["place"] - prev_end), run["cells"])

    return flatten(transform("runs", left_pad_run))
