"""Profile and read inbound CSV files without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyloom.execution import checkpoint
from tallyloom.functions.cell_types import CELL_TYPES, cell_as, infer_cell_type_index
from tallyloom.functions.csv_text import split_cells, unquoted
from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.skew import broadcast_or_salted_join
from tallyloom.sources.delivered_csv import parse_csv_lines, split_into_line_chunks
from tallyloom.sources.store import read_table

_MATCHES_HEADER_WIDTH = "array_size(cells) <=> column_count"


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each inbound CSV file's header, valid and malformed line counts, and first copy's id.

    The files are read once. Duplicates are then detected by the SHA-256 digest of their content.
    """
    files = _csv_files(spark, data_dir).selectExpr(
        "*",
        "content != '' AS has_content",
        "coalesce(sha2(content, 256), 'none') AS digest",
    )
    header_line = expr("IF(has_content, first_line, NULL) AS header_line")
    manifest = checkpoint(
        _lines_with_headers(split_into_line_chunks(files))
        .groupBy("file_id", "feed", header_line, "column_count", "digest")
        .agg(
            expr(f"count_if(line_no > 1 AND {_MATCHES_HEADER_WIDTH}) AS good_rows"),
            expr(f"count_if(line_no > 1 AND NOT {_MATCHES_HEADER_WIDTH}) AS bad_rows"),
        )
    )
    first_copies = manifest.groupBy("feed", "digest").agg(
        F.min("file_id").alias("first_copy_id")
    )
    return join_aggregated(manifest, first_copies, ["feed", "digest"]).select(
        *manifest.drop("digest").columns, "first_copy_id"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in each inbound CSV file.

    ``lossy_cells`` counts values that would lose leading zeros when cast. Integer columns with an
    empty cell are inferred as ``double``. In a file with no valid data lines, all are ``string``.
    """
    cell = col("cell")
    # Keep the header line so that every column gets an output row, but exclude it from inference.
    is_data_row = col("line_no") > 1
    widest_type = get(
        lit(list(CELL_TYPES)), F.max(when(is_data_row, infer_cell_type_index(cell)))
    )
    return (
        _explode_cells(split_into_line_chunks(_csv_files(spark, data_dir)))
        .groupBy("file_id", "column_index", expr("header[column_index] AS column_name"))
        .agg(
            coalesce(widest_type, lit("string")).alias("inferred_type"),
            count_if(is_data_row & cell.rlike(r"\A *+0[0-9]")).alias("lossy_cells"),
        )
        .withColumn("lossy_cells", expr("IF(inferred_type = 'string', 0, lossy_cells)"))
    )


def csv_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per inbound CSV cell, cast to the type inferred for its column in that file.

    Lines with invalid quoting or the wrong field count are skipped. Each value goes in the output
    column for its type; empty cells are null in all of them. One pass infers each file's schema
    and a second applies it, so cells are never shuffled and both passes split large files across
    tasks. ``csv_with_inferred_types`` reads files on disk into a regular table by the same rules.
    """
    chunks = split_into_line_chunks(_csv_files(spark, data_dir).drop("feed"))
    cell = col("cell")
    schemas = (
        _explode_cells(chunks)
        .filter("line_no > 1")
        .groupBy("file_id", "column_index")
        .agg(F.max(infer_cell_type_index(cell)).cast("tinyint").alias("type"))
        .groupBy("file_id")
        .agg(
            sort_array(collect_list(struct("column_index", "type")))["type"].alias(
                "types"
            )
        )
    )
    inferred_type = lit(list(CELL_TYPES))[expr("types[column_index]")]
    value_columns = (
        when(col("inferred_type") == name, cell_as(cell, name)).alias(f"{name}_value")
        for name in CELL_TYPES
    )
    return (
        _explode_cells(
            broadcast_or_salted_join(chunks, schemas, ["file_id"], ["run"], "inner")
        )
        .filter("line_no > 1")
        .withColumns(
            {
                "column_name": expr("header[column_index]"),
                "inferred_type": inferred_type,
            }
        )
        .select(
            "file_id",
            "line_no",
            "column_index",
            "column_name",
            "inferred_type",
            *value_columns,
        )
    )


def _csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "inbound_files").filter(
        col("file_name").endswith(".csv")
    )
    return files.select("file_id", "feed", "content")


def _explode_cells(chunks: DataFrame) -> DataFrame:
    """Explode the header and lines of the same width into ``column_index`` and ``cell`` rows."""
    return (
        _lines_with_headers(chunks)
        .filter(_MATCHES_HEADER_WIDTH)
        .select("*", posexplode("cells").alias("column_index", "cell"))
        .withColumn("cell", unquoted(col("cell")))
    )


def _lines_with_headers(chunks: DataFrame) -> DataFrame:
    """Return each line with its file's ``header`` and ``column_count`` (0 if no valid header)."""
    with_header = chunks.withColumn(
        "header", split_cells(expr("nullif(first_line, '')"))
    )
    return parse_csv_lines(
        with_header.withColumn("column_count", expr("coalesce(array_size(header), 0)"))
    )
