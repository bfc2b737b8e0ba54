"""Parse inbound CSV files, supplied as rows of ``file_id`` and ``content``.

External files are often malformed. Parsing never fails on a bad line or drops it: invalid records
are tagged with a ``reason``, file and line number so that the caller can quarantine them.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from tallyloom.execution import checkpoint, prevent_inlining, repartition_if_small
from tallyloom.functions.csv_text import (
    split_cells,
    split_lines,
    unquoted,
    split_raw_cells,
)

EMPTY_FILE = "empty file"
UNEXPECTED_HEADER = "unexpected header"
BROKEN_QUOTING = "broken quoting"
WRONG_FIELD_COUNT = "wrong number of fields"

LINES_PER_CHUNK = 1_000


class HeaderSpec(Enum):
    """The validation rule for a file's header line."""

    EXACT = "the column names in order, unquoted"
    ANY_ORDER = "the column names in any order, which then places the cells"
    UNCHECKED = "anything"


def parse_csv_records(
    files: DataFrame, columns: Sequence[str], header_spec: HeaderSpec
) -> DataFrame:
    """Return one row per non-empty line after the header, with ``columns`` as untrimmed strings.

    Also includes ``file_id``, ``line_no`` (one-based), the raw ``line``, and ``reason``, which is
    null for valid records. A file that is rejected entirely yields a single row, for line 1.
    """
    is_header_valid, indices = _check_header(col("first_line"), columns, header_spec)
    is_empty = expr("run = 0 AND lines = array('')")
    file_error = when(is_empty, EMPTY_FILE).when(~is_header_valid, UNEXPECTED_HEADER)
    chunks = split_into_line_chunks(files).withColumns(
        {"refusal": file_error, "places": indices}
    )
    lines = parse_csv_lines(chunks).filter(
        "IF(refusal IS NULL, line_no > 1, line_no = 1)"
    )
    cells = (expr(f"get(cells, places[{index}])") for index in range(len(columns)))
    record_error = when(isnull("cells"), BROKEN_QUOTING).when(
        size("cells") != len(columns), WRONG_FIELD_COUNT
    )
    return lines.select(
        "file_id",
        "line_no",
        *(unquoted(cell).alias(name) for cell, name in zip(cells, columns)),
        "line",
        coalesce("refusal", record_error).alias("reason"),
    )


def split_into_line_chunks(files: DataFrame) -> DataFrame:
    """Explode ``content`` into chunks of ``lines``, with a ``run`` index and the file's ``first_line``.

    One file may hold most of the data, so distributing chunks instead of whole files avoids skew.
    """
    chunk_starts = f"sequence(1, size(lines), {LINES_PER_CHUNK})"
    chunks = files.withColumn(
        "lines", prevent_inlining(split_lines("content"))
    ).selectExpr(
        "* EXCEPT (content, lines)",
        "lines[0] AS first_line",
        f"posexplode(transform({chunk_starts}, at -> slice(lines, at, {LINES_PER_CHUNK}))) AS (run, lines)",
    )
    return repartition_if_small(chunks, "file_id", "run")


def parse_csv_lines(chunks: DataFrame) -> DataFrame:
    """Return ``line_no``, ``line`` and raw ``cells`` for line 1 and every non-empty line."""
    return (
        chunks.select("*", posexplode("lines").alias("place", "line"))
        .withColumn("line_no", expr(f"run * {LINES_PER_CHUNK}L + place + 1"))
        .drop("run", "lines", "place")
        .filter("line_no = 1 OR line != ''")
        .withColumn("cells", prevent_inlining(split_raw_cells("line")))
    )


def reject_records(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on records that match ``condition`` and are not already rejected."""
    return records.withColumn("reason", coalesce("reason", when(condition, reason)))


def checkpoint_records(records: DataFrame, suspect: Column | bool = False) -> DataFrame:
    """Checkpoint records for a job that reads both the valid and the rejected ones.

    Only rejected and ``suspect`` records keep their raw line.
    """
    needs_line = isnotnull("reason") | suspect
    return checkpoint(records.withColumn("line", when(needs_line, col("line"))))


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records, with their file ID and line number."""
    return records.filter("reason IS NULL").drop("line", "reason")


def get_rejected_lines(records: DataFrame) -> DataFrame:
    """Return the file ID, line number, raw line and reason of each record to quarantine."""
    return records.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "line", "reason"
    )


def _check_header(
    line: Column, columns: Sequence[str], header_spec: HeaderSpec
) -> tuple[Column, Column]:
    """Return whether the header is valid, and the cell index of each column."""
    if header_spec is not HeaderSpec.ANY_ORDER:
        is_valid = (
            line == ",".join(columns) if header_spec is HeaderSpec.EXACT else lit(True)
        )
        return is_valid, expr(f"sequence(0, {len(columns) - 1})")
    actual = split_cells(line)
    expected = lit(list(columns))
    indices = transform(
        expected, lambda name: array_position(actual, name).cast("int") - 1
    )
    return sort_array(actual).eqNullSafe(sort_array(expected)), indices
