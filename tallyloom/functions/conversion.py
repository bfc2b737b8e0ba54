"""Conversion of values to a type selected by name, with errors returned as data.

The result is a struct of ``int_value``, ``float_value``, ``str_value`` and ``error``, of which at
most one is set. ``type_name`` is a literal name or a column of per-row names. Null converts to
null without an error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, struct, typeof, when

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    cast_if_matches,
    format_double,
)
from tallyloom.functions.text import OPTIONAL_WHITESPACE_PATTERN

# Supported target types and error messages.
TYPE_NAMES = ("int", "float", "str")
UNSUPPORTED_TYPE_ERROR = "Unsupported conversion type: %s"
CONVERSION_ERROR = "You can't convert %s into a %s."

_FLOAT_PATTERN = rf"{DECIMAL_PATTERN}|(?i:[+-]?inf(?:inity)?)"
_NAN_PATTERN = (
    rf"(?i)\A{OPTIONAL_WHITESPACE_PATTERN}[+-]?nan{OPTIONAL_WHITESPACE_PATTERN}\z"
)


def convert(text: ColumnOrName, type_name: Column | str) -> Column:
    """Convert a string column. Text with a fractional part or exponent is not a valid ``int``."""
    text = as_column(text)
    int_value = cast_if_matches(
        text, INTEGER_PATTERN, "bigint", OPTIONAL_WHITESPACE_PATTERN
    )
    float_value = coalesce(
        cast_if_matches(text, _FLOAT_PATTERN, "double", OPTIONAL_WHITESPACE_PATTERN),
        when(text.rlike(_NAN_PATTERN), math.nan),
    )
    return _build_conversion_result(lit(type_name), int_value, float_value, text)


def convert_number(number: ColumnOrName, type_name: Column | str) -> Column:
    """Convert a column of any numeric type.

    Conversion to ``int`` truncates, and fails if the value is not finite or overflows 64 bits.
    Conversion to ``str`` uses ``format_double`` for floating-point types, else a plain cast.
    """
    number = as_column(number)
    is_floating = typeof(number).isin("double", "float")
    float_value = number.cast("double")
    # Spark's cast accepts 2^63, because the maximum bigint rounds to the same double.
    int_value = when(~is_floating | (float_value < 2.0**63), number.try_cast("bigint"))
    text = when(is_floating, format_double(float_value)).otherwise(
        number.cast("string")
    )
    return _build_conversion_result(lit(type_name), int_value, float_value, text)


def _build_conversion_result(
    type_name: Column, int_value: Column, float_value: Column, text: Column
) -> Column:
    """Build the result struct for ``type_name`` from each type's value (null if unconvertible)."""
    failed = ((type_name == "int") & int_value.isNull()) | (
        (type_name == "float") & float_value.isNull()
    )
    error = when(
        type_name.isin(*TYPE_NAMES),
        when(
            failed & text.isNotNull(), format_string(CONVERSION_ERROR, text, type_name)
        ),
    ).otherwise(format_string(UNSUPPORTED_TYPE_ERROR, type_name))
    values = [
        when(type_name == name, value).alias(f"{name}_value")
        for name, value in zip(TYPE_NAMES, (int_value, float_value, text))
    ]
    return struct(*values, error.alias("error"))
