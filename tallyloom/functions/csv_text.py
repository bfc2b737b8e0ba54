"""Parsing of CSV text stored in a column, one record per line.

``from_csv`` needs the number of fields up front and silently repairs malformed quoting.
These functions follow RFC 4180 strictly, so that malformed lines can be detected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from tallyloom.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"


def split_lines(content: ColumnOrName) -> Column:
    """Split file content on LF or CRLF. Null or empty content yields one empty line."""
    return split(replace(coalesce(content, lit("")), lit("\r\n"), lit("\n")), "\n")


def split_raw_cells(line: ColumnOrName) -> Column:
    """Split a line into raw cells, keeping quotes. Return null if the quoting is malformed."""
    line = as_column(line)
    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    has_no_quotes = ~line.contains('"')
    return when(has_no_quotes, split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), cells
    )


def unquoted(cell: Column) -> Column:
    """Unquote and unescape a cell from ``split_raw_cells``, without trimming whitespace."""
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def split_cells(line: ColumnOrName) -> Column:
    """Split a line into unquoted cells. Return null if the quoting is malformed.

    Spark interprets higher-order functions. On large inputs it is twice as fast to select cells
    from ``split_raw_cells`` first and apply ``unquoted`` to each, which uses codegen.
    """
    return transform(split_raw_cells(line), unquoted)
