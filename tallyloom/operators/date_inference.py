"""Date parsing without a predefined list of formats.

Each string is reduced to three fields, which are parsed as month-day-year, day-month-year and
year-month-day. A month name or a four-digit year usually leaves one valid candidate. Ambiguous
values such as ``03/04/19`` are resolved by vote: among all strings with the same *shape* (the same
separator, positions of month name and four-digit year, and presence of a one-digit field), the
field order that parses the most rows wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    find_in_set,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
)

from tallyloom.execution import checkpoint, prevent_inlining
from tallyloom.functions.dates import MONTH_NAMES, parse_year_month_day
from tallyloom.functions.text import strip
from tallyloom.operators.lookups import join_aggregated

# Listed in order of preference, which breaks tied votes.
FIELD_ORDERS = ("mdy", "dmy", "ymd")
EARLIEST_YEAR = 1950

_MONTH = "|".join([*MONTH_NAMES, "sept", *(name[:3] for name in MONTH_NAMES)])
_WEEKDAY = r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
_TIME_OF_DAY = (
    r"(?:(?<=\d)t|\bat |\b)\d\d?:\d\d(?::\d\d(?:\.\d++)?)?(?: ?[ap]m\b)?"
    r"(?: ?(?:z|utc|gmt)\b)?(?: ?[+-]\d\d:?\d\d\b)?"
)
_FILLER = r"(?<=\d)(?:st|nd|rd|th)\b|\b(?:the|of)\b"
_NOISE = rf"(?i){_WEEKDAY}|{_TIME_OF_DAY}|{_FILLER}|\p{{IsWhite_Space}}"
_FIELD = rf"(\d{{4}}(?!\d)|\d\d?(?!\d)|{_MONTH})"
_SEPARATOR = r"[-/.,_' ]*+"
_THREE_FIELDS = (
    rf"(?i)\A{_SEPARATOR}{_FIELD}{_SEPARATOR}{_FIELD}{_SEPARATOR}{_FIELD}{_SEPARATOR}\z"
)


def infer_dates(
    df: DataFrame, text_column: str, earliest_year: int = EARLIEST_YEAR
) -> DataFrame:
    """Parse a free-form text column, adding ``date``, ``field_order`` and ``status`` columns.

    The status is ``certain`` if only one date fits, ``inferred`` if resolved from similar rows,
    ``missing`` for blank text and otherwise ``unreadable``. Weekdays and times of day are
    ignored. Two-digit years map to the 100-year window starting at ``earliest_year``.

    Dates repeat often, so each distinct string is parsed once and joined back to the input.
    """
    candidates_df = checkpoint(
        _with_candidate_dates(
            df.groupBy(text_column).count(), text_column, earliest_year
        )
    )
    vote_aggs = [
        F.sum(when(isnotnull(f"_{order}"), col("count"))).alias(f"_votes_{order}")
        for order in FIELD_ORDERS
    ]
    # Safe to broadcast: four separators and three kinds per field give only about 200 shapes.
    votes_df = broadcast(candidates_df.groupBy("_shape").agg(*vote_aggs))

    candidate_columns = [f"_{order}" for order in FIELD_ORDERS]
    is_unambiguous = least(*candidate_columns) == greatest(*candidate_columns)
    parsed_df = (
        candidates_df.filter(coalesce(*candidate_columns).isNotNull())
        .join(votes_df, "_shape")
        .withColumn("_winner", greatest(*map(_ranked_candidate, FIELD_ORDERS)))
        .withColumn("status", when(is_unambiguous, "certain").otherwise("inferred"))
        .select(text_column, "_winner.date", "_winner.field_order", "status")
    )
    fallback_status = when(strip(text_column) != "", "unreadable").otherwise("missing")
    return join_aggregated(df, parsed_df, [text_column]).select(
        *df.columns,
        "date",
        "field_order",
        coalesce("status", fallback_status).alias("status"),
    )


def _with_candidate_dates(
    df: DataFrame, text_column: str, earliest_year: int
) -> DataFrame:
    """Add each string's ``_shape`` and one candidate date per field order (null if invalid)."""
    cleaned = trim(regexp_replace(text_column, _NOISE, " "))
    cleaned = regexp_replace(cleaned, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    extracted = array(
        *(regexp_extract("_cleaned", _THREE_FIELDS, n) for n in (1, 2, 3))
    )
    fields = [col("_fields")[index] for index in range(3)]

    unpadded_marker = when(least(*map(length, fields)) == 1, "u").otherwise("")
    shape = concat(
        regexp_extract("_cleaned", "[-/.]", 0),
        *map(_field_kind, fields),
        unpadded_marker,
    )
    candidates = []
    for order in FIELD_ORDERS:
        year, month, day = (fields[order.index(part)] for part in "ymd")
        date_string = concat_ws(
            "-", _expand_year(year, earliest_year), _normalise_month(month), day
        )
        candidates.append(parse_year_month_day(date_string).alias(f"_{order}"))
    return (
        df.withColumn("_cleaned", prevent_inlining(cleaned))
        .withColumn("_fields", prevent_inlining(extracted))
        .select(*df.columns, shape.alias("_shape"), *candidates)
    )


def _field_kind(field: Column) -> Column:
    return when(_is_month_name(field), "m").when(length(field) == 4, "y").otherwise("n")


def _is_month_name(field: Column) -> Column:
    return field.rlike("[A-Za-z]")


def _normalise_month(field: Column) -> Column:
    abbreviations = lit(",".join(name[:3] for name in MONTH_NAMES))
    month_number = find_in_set(lower(field.substr(1, 3)), abbreviations)
    return when(_is_month_name(field), month_number.cast("string")).otherwise(field)


def _expand_year(field: Column, earliest_year: int) -> Column:
    full_year = pmod(field.try_cast("int") - earliest_year, lit(100)) + earliest_year
    return when(length(field) == 2, full_year.cast("string")).otherwise(field)


def _ranked_candidate(order: str) -> Column:
    """Return a struct that sorts by votes and then preference, or null if the date is invalid."""
    candidate = struct(
        col(f"_votes_{order}").alias("votes"),
        lit(-FIELD_ORDERS.index(order)).alias("preference"),
        col(f"_{order}").alias("date"),
        lit(order).alias("field_order"),
    )
    return when(isnotnull(f"_{order}"), candidate)
