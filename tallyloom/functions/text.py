"""String functions for trimming, capitalising, masking and rewriting text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    greatest,
    initcap,
    length,
    lit,
    lower,
    regexp_replace,
    repeat,
    rtrim,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tallyloom.functions.columns import ColumnOrName, as_column

# The code points with the Unicode White_Space property, which "(?U)\s" matches in a regex.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
OPTIONAL_WHITESPACE_PATTERN = r"(?U:\s*+)"

# Words that stay lowercase inside a title.
MINOR_WORDS = ("a", "on", "an", "the", "of", "and", "is", "in")

MAX_REPEATS = 100_000

# Matches a word's leading consonants ("qu" counts as one), its remainder and trailing whitespace.
_ONSET_AND_REST_PATTERN = r"(?U)(?=\S)(qu|(?:qu|[^aeiou\s])*+)(\S*+)\s*+"


def strip(text: ColumnOrName) -> Column:
    """Remove Unicode whitespace from both ends. Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def normalise(text: ColumnOrName) -> Column:
    """Strip and uppercase text for comparing names, departments and countries."""
    return upper(strip(text))


def greeting(name: ColumnOrName) -> Column:
    """Return ``Hello, NAME!``, or null if ``name`` is null."""
    return concat(lit("Hello, "), name, lit("!"))


def repeated(
    text: ColumnOrName, times: ColumnOrName, max_times: int = MAX_REPEATS
) -> Column:
    """Repeat ``text`` ``times`` times: empty if ``times <= 0``, null if above ``max_times``."""
    times = as_column(times)
    return when(
        times <= max_times, repeat(text, greatest(times, lit(0)).try_cast("int"))
    )


def capitalised(word: Column) -> Column:
    """Title-case the first character and lowercase the rest."""
    initial = substring(word, 1, 1)
    # Lowercase the whole word because a Greek sigma's form depends on the preceding letter.
    rest = substr(lower(word), length(lower(initial)) + 1)
    return concat(initcap(initial), rest)


def title_cased(text: ColumnOrName) -> Column:
    """Capitalise every word, except lowercase minor words that are neither first nor last."""
    single_spaced = regexp_replace(strip(text), r"(?U)\s+", " ")
    # Each word keeps its trailing space, so the last word never matches a minor word.
    words = split(single_spaced, "(?<= )")
    inner_minor_words = [f"{word} " for word in MINOR_WORDS]

    def format_word(word: Column, index: Column) -> Column:
        return when((index > 0) & word.isin(inner_minor_words), word).otherwise(
            capitalised(word)
        )

    return array_join(transform(words, format_word), "")


def masked(text: ColumnOrName, allowed: Column | str) -> Column:
    """Replace each code point that is not in ``allowed`` with an underscore.

    ``allowed`` is a literal string of characters, or a column of per-row allowed characters.
    """
    if isinstance(allowed, str):
        escaped_chars = "".join(rf"\x{{{ord(character):x}}}" for character in allowed)
        return regexp_replace(text, f"[^_{escaped_chars}]", "_")
    characters = transform(
        split(text, ""),
        lambda character: when(allowed.contains(character), character).otherwise("_"),
    )
    return when(allowed.isNotNull(), array_join(characters, ""))


def in_pig_latin(text: ColumnOrName) -> Column:
    """Move each word's leading consonants to its end and add "ay", in one pass over the text."""
    return rtrim(regexp_replace(strip(text), _ONSET_AND_REST_PATTERN, "$2$1ay "))
