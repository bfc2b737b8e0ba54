"""Date parsing and formatting.

Text is rewritten as year-month-day and cast, so results do not depend on the session time zone
or time parser policy. Anything that is not a valid Gregorian date from year 1 on becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.functions.numbers import cast_if_matches
from tallyloom.functions.text import OPTIONAL_WHITESPACE_PATTERN

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()


class DateFormat(NamedTuple):
    """A date format's regex, and the replacement that reorders its groups as year-month-day."""

    pattern: str
    year_month_day: str


NUMERIC_DATE_FORMATS = {
    "ymd_slash": DateFormat(r"(\d{4})/(\d\d?)/(\d\d?)", "$1-$2-$3"),
    "ymd_dash": DateFormat(r"(\d{4})-(\d\d?)-(\d\d?)", "$1-$2-$3"),
    "mdy_slash": DateFormat(r"(\d\d?)/(\d\d?)/(\d{4})", "$3-$1-$2"),
}

_YEAR_MONTH_DAY_PATTERN = r"(?!0000)\d{4}-(?:0?[1-9]|1[0-2])-(?:0?[1-9]|[12]\d|3[01])"
_LONG_DATE_PATTERN = r"\A([A-Za-z]++) ++(\d\d?), ++(\d{4})\z"


def parse_year_month_day(text: Column) -> Column:
    """Parse a year-month-day string with a one- or two-digit month and day, or return null."""
    return cast_if_matches(text, _YEAR_MONTH_DAY_PATTERN, "date")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, or return null."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def mixed_date(
    text: ColumnOrName, layouts: Sequence[str] = tuple(NUMERIC_DATE_FORMATS)
) -> Column:
    """Parse a date in any of the named formats, ignoring surrounding whitespace, or return null."""
    text = as_column(text)
    candidates = [
        when(
            text.rlike(_anchor_with_whitespace(pattern)),
            regexp_replace(text, _anchor_with_whitespace(pattern), replacement),
        )
        for pattern, replacement in (NUMERIC_DATE_FORMATS[name] for name in layouts)
    ]
    return parse_year_month_day(coalesce(*candidates))


def detect_date_format(text: ColumnOrName, date: Column) -> Column:
    """Return the name of the format that parsed ``text`` into ``date``.

    Null or blank text is labelled ``missing``, and text that failed to parse ``invalid``.
    """
    text = as_column(text)
    is_blank = text.isNull() | text.rlike(_anchor_with_whitespace(""))
    format_name = when(is_blank, "missing").when(date.isNull(), "invalid")
    for name, (pattern, _) in NUMERIC_DATE_FORMATS.items():
        format_name = format_name.when(
            text.rlike(_anchor_with_whitespace(pattern)), name
        )
    return format_name


def long_date(text: ColumnOrName) -> Column:
    """Parse a date like ``April 4, 2016`` (full English month, any case), or return null."""
    month_name, day, year = (
        regexp_extract(text, _LONG_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month = find_in_set(lower(month_name), lit(",".join(MONTH_NAMES)))
    return parse_year_month_day(concat_ws("-", year, month, day))


def long_date_text(date: ColumnOrName) -> Column:
    """Print a date like ``April 04, 2016``."""
    return date_format(date, "MMMM dd, yyyy")


def _anchor_with_whitespace(pattern: str) -> str:
    return rf"\A{OPTIONAL_WHITESPACE_PATTERN}{pattern}{OPTIONAL_WHITESPACE_PATTERN}\z"
