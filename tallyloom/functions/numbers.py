"""Number parsing and formatting.

Spark's cast also accepts ``41f``, ``0x1p3`` and ``NaN``, so text is validated with a regex first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    isnan,
    isnull,
    lit,
    nanvl,
    nullif,
    reflect,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
)

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.functions.text import OPTIONAL_WHITESPACE_PATTERN, strip

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Manually entered strings that stand for a missing value.
PLACEHOLDERS = ("unknown", "n/a")

_OVERFLOW_SCALE_FACTOR = 2.0**64
# Before Java 19, some doubles are formatted with extra digits: 2e23 as 1.9999999999999998E23.
# The Jackson formatter bundled with Spark does not have this bug.
_DOUBLE_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def cast_if_matches(
    text: ColumnOrName, pattern: str, data_type: str, padding: str = ""
) -> Column:
    """Cast text that fully matches ``pattern`` with ``padding`` on both sides, else return null."""
    matched = regexp_extract(text, rf"\A{padding}({pattern}){padding}\z", 1)
    return nullif(matched, lit("")).try_cast(data_type)


def to_number(text: ColumnOrName) -> Column:
    """Parse ``text`` as a finite double, ignoring surrounding whitespace, or return null."""
    return non_finite_to_null(
        cast_if_matches(text, DECIMAL_PATTERN, "double", OPTIONAL_WHITESPACE_PATTERN)
    )


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a CSV cell as a 64-bit integer, ignoring surrounding spaces, or return null."""
    text = as_column(text)
    return when(text.rlike(rf"\A *+{INTEGER_PATTERN} *+\z"), text.try_cast("bigint"))


def format_double(number: ColumnOrName) -> Column:
    """Format a double as the shortest string that round-trips, matching Python's ``repr``.

    Zero and magnitudes in [0.0001, 1e16) use fixed notation, such as ``7.0``. Other values look
    like ``1e+16``, ``1.5e-05``, ``nan``, ``inf`` or ``-inf``.
    """
    number = as_column(number).cast("double")
    digits = reflect(lit(_DOUBLE_FORMATTER_CLASS), lit("toString"), number, lit(True))
    fixed = regexp_replace(
        digits.cast("decimal(38, 21)").cast("string"), r"(?<=\d)0+\z", ""
    )
    # The formatter emits at least two digits, although one is enough for some subnormal values.
    one_digit = format_string("%.0e", number)
    scientific = digits
    for pattern, replacement in (
        (r"E(?=\d)", "E+"),
        (r"E-(?=\d\z)", "E-0"),
        (r"(\.0)?E", "e"),
    ):
        scientific = regexp_replace(scientific, pattern, replacement)
    magnitude = F.abs(number)
    return (
        when((magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)), digits)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed)
        .when(isnan(number), "nan")
        .when(magnitude == math.inf, when(number > 0, "inf").otherwise("-inf"))
        .when(
            (magnitude < 1e-300) & (one_digit.try_cast("double") == number), one_digit
        )
        .when(magnitude.isNotNull(), scientific)
    )


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf maps infinities to NaN and preserves other values. A comparison would compute x twice.
    return nan_to_null(number % math.inf)


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, so that sums skip it instead of propagating it."""
    return nanvl(number, lit(None))


def placeholder_to_null(
    text: ColumnOrName,
    placeholders: Sequence[str] = PLACEHOLDERS,
    *,
    trim: bool = False,
) -> Column:
    """Replace exact matches of ``placeholders`` with null. ``trim`` strips before comparing."""
    text = as_column(text)
    return when(~(strip(text) if trim else text).isin(*placeholders), text)


def get_parse_status(text: ColumnOrName, number: Column) -> Column:
    """Classify the parse of ``text`` into ``number`` as number, null, placeholder or invalid."""
    return (
        when(number.isNotNull(), "number")
        .when(isnull(text), "null")
        .when(placeholder_to_null(text).isNull(), "placeholder")
        .otherwise("invalid")
    )


def scale_down(number: Column) -> Column:
    """Divide by a power of two large enough that summing the results cannot overflow."""
    return number / _OVERFLOW_SCALE_FACTOR


def overflow_safe_mean(total: Column, scaled_total: Column, count: Column) -> Column:
    """Compute the mean, using the sum of ``scale_down`` values if ``total`` has overflowed."""
    mean = try_divide(total, count)
    fallback_mean = try_divide(scaled_total, count) * _OVERFLOW_SCALE_FACTOR
    return when(F.abs(total) < float("inf"), mean).otherwise(fallback_mean)
