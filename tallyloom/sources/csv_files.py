"""Read and write CSV files with a header row and RFC 4180 quoting.

By default, Spark trims whitespace on write and escapes quotes with a backslash. With the options
used here every string round-trips unchanged, except that empty strings are read back as null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.functions.cell_types import CELL_TYPES, cell_as, infer_cell_type_index
from tallyloom.operators.ordering import with_row_index
from tallyloom.sources.csv_scan import CsvScan, scan_csv
from tallyloom.sources.delivered_csv import WRONG_FIELD_COUNT
from tallyloom.sources.exports import publish_export
from tallyloom.sources.store import Replace, Store

QUARANTINE_TABLE = "rejected_csv_records"

# Most readers cannot split a multiline CSV file across tasks, so cap the rows per exported file.
ROWS_PER_FILE = 1_000_000

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}


class TextTable(NamedTuple):
    """The original header names (``fields``) and ``rows`` with one string column per field."""

    fields: list[str]
    rows: DataFrame


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: Mapping[str, str],
    aliases: Mapping[str, str] | None = None,
    position_col: str | None = None,
) -> DataFrame:
    """Read the declared ``columns`` (name to type), matching them to each file's header by name.

    Extra columns are ignored. ``aliases`` maps a column to an alternative header name. A missing
    column or a value of the wrong type fails the read. ``position_col`` adds a column of
    increasing, non-consecutive record positions, with files ordered by path.
    """
    scan = scan_csv(spark, paths)

    def get_column_indices(name: str) -> list[int]:
        candidates = (name, (aliases or {}).get(name))
        indices = []
        for file, _, header in scan.layouts:
            if not (
                matches := [
                    candidate for candidate in candidates if candidate in header
                ]
            ):
                raise ValueError(f"the header of {file} lacks {name}")
            indices.append(header.index(matches[0]))
        return indices

    def cast_or_raise(cell: Column, name: str) -> Column:
        message = format_string("%s in %s cannot be %.200s", lit(name), "file", cell)
        cast_error = when(cell != "", raise_error(message))
        return coalesce(cell_as(cell, columns[name]), cast_error).alias(name)

    cells = {
        f"_{i}": scan.cell(get_column_indices(name)) for i, name in enumerate(columns)
    }
    typed_cols = [cast_or_raise(col(cell), name) for cell, name in zip(cells, columns)]
    extra_cols = [col("place").alias(position_col)] if position_col else []
    return scan.records.withColumns(cells).select(*typed_cols, *extra_cols)


def read_csv_table(
    spark: SparkSession, paths: str | list[str], quarantine: Store | None = None
) -> TextTable:
    """Read every cell as a verbatim, non-null string.

    Files are unioned by field name, and missing fields are filled with empty strings. Blank or
    duplicate column names are suffixed with their index. A record with the wrong number of fields
    goes to ``QUARANTINE_TABLE`` in ``quarantine`` if given, and otherwise fails the read.
    """
    scan = scan_csv(spark, paths)
    if quarantine is not None:
        scan, malformed_df = scan.apart()
        reason = lit(WRONG_FIELD_COUNT)
        quarantine.commit(
            Replace(QUARANTINE_TABLE, malformed_df.withColumn("reason", reason))
        )
    fields = _fields(scan, paths)
    string_cols = (
        coalesce(cell, lit("")).alias(name) for name, (_, cell) in fields.items()
    )
    return TextTable(
        [header_name for header_name, _ in fields.values()],
        scan.records.select(*string_cols),
    )


def read_csv_text(
    spark: SparkSession,
    paths: str | list[str],
    *,
    source: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Read every cell as an untrimmed string, or null if empty, matching columns by name.

    ``source`` names an extra column for each row's file name. ``index`` names one for its
    zero-based row index, with files ordered by path.
    """
    scan = scan_csv(spark, paths)
    columns = {
        name: cell_as(cell, "string")
        for name, (_, cell) in _fields(scan, paths).items()
    }
    if source:
        encoded_name = substring_index("file", "/", -1)
        columns[source] = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    if index:
        columns[index] = col("place")
    df = scan.records.select(*(column.alias(name) for name, column in columns.items()))
    return with_row_index(df, [index], index) if index else df


def read_csv_inferred(
    spark: SparkSession, paths: str | list[str], quarantine: Store | None = None
) -> DataFrame:
    """Read files, casting each column to the narrowest of ``CELL_TYPES`` that fits all its values.

    Inference takes an extra pass. Empty cells are null, and codes like ``04586`` lose leading zeros.
    """
    df = read_csv_table(spark, paths, quarantine).rows
    cells = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    type_indices = cells.select(
        *(F.max(infer_cell_type_index(col(cell))) for cell in cells.columns)
    ).first()
    types = (
        "string" if type_index is None else CELL_TYPES[type_index]
        for type_index in type_indices
    )
    return cells.select(*map(cell_as, map(col, cells.columns), types)).toDF(*df.columns)


def export_csv(rows: DataFrame, folder: str, order: Sequence[Column | str] = ()) -> str:
    """Replace the export in ``folder`` with ``rows`` and return the output path.

    If ``order`` is given, rows are globally sorted when the files are read in name order.
    """
    rows = rows.orderBy(*order) if order else rows
    return publish_export(
        rows.sparkSession, rows.write.format("csv").options(**_WRITE_OPTIONS), folder
    )


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read files written by ``export_csv``."""
    return spark.read.schema(schema).options(**_READ_OPTIONS, lineSep="\n").csv(path)


def _fields(scan: CsvScan, paths: str | list[str]) -> dict[str, tuple[str, Column]]:
    """Map each unique column name across all files to its header name and cell expression."""
    if not scan.layouts:
        raise FileNotFoundError(f"{paths} holds no CSV with a header")
    layout_indices = [_column_indices_by_name(layout.header) for layout in scan.layouts]
    header_names = {
        name: layout.header[index]
        for layout, indices in zip(scan.layouts, layout_indices)
        for name, index in indices.items()
    }
    return {
        name: (
            header_name,
            scan.cell([indices.get(name) for indices in layout_indices]),
        )
        for name, header_name in header_names.items()
    }


def _column_indices_by_name(header: Sequence[str]) -> dict[str, int]:
    """Map names to indices, suffixing blanks and duplicates (case-insensitive, as in Spark)."""
    indices, seen = {}, {""}
    for index, name in enumerate(header):
        while name.lower() in seen:
            name = f"{name}_{index}"
        seen.add(name.lower())
        indices[name] = index
    return indices
