"""Read and write JSON exports, as JSON Lines or as columnar documents of parallel arrays."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct
from pyspark.sql.types import StructType

from tallyloom.operators.ordering import with_row_index
from tallyloom.schemas import to_ddl
from tallyloom.sources.exports import publish_export

ROWS_PER_DOCUMENT = 1_000
DOCUMENTS_PER_FILE = 1_000


def export_json_lines(df: DataFrame, folder: str) -> str:
    """Replace the export in ``folder`` with one JSON object per row and return the output path."""
    writer = df.write.format("json").option("ignoreNullFields", False)
    return publish_export(df.sparkSession, writer, folder)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines with an explicit schema. A malformed line fails the read."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def export_columnar_json(
    df: DataFrame,
    folder: str,
    order: Sequence[str],
    rows_per_document: int = ROWS_PER_DOCUMENT,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> str:
    """Replace the export in ``folder`` with columnar documents and return the output path.

    A single document for the whole table would have to be built by one task, so each batch of
    ``rows_per_document`` rows becomes one object with an array per column. Each file holds multiple
    documents, one per line, since a large table would otherwise produce millions of small files.
    """
    if rows_per_document < 1:
        raise ValueError("a document must hold at least one row")
    # Collect rows as structs, because collect_list on a single column would drop nulls.
    batch_rows = sort_array(collect_list(struct("_index", *df.columns)))
    documents = (
        with_row_index(df, order, "_index")
        .groupBy(expr(f"_index DIV {rows_per_document:d}"))
        .agg(batch_rows.alias("members"))
        .select(*(col("members")[name].alias(name) for name in df.columns))
    )
    writer = documents.write.format("json").option(
        "maxRecordsPerFile", documents_per_file
    )
    return publish_export(df.sparkSession, writer, folder)


def read_columnar_json(
    spark: SparkSession, path: str, columns: Mapping[str, str], order: Sequence[str]
) -> DataFrame:
    """Read files written by ``export_columnar_json`` as ``batch_no`` and one array per column.

    Documents are numbered from 0, sorted by the ``order`` columns of their first row.
    """
    array_types = {name: f"array<{data_type}>" for name, data_type in columns.items()}
    documents = read_json_lines(spark, path, to_ddl(array_types))
    sort_keys = [col(name)[0] for name in order]
    return with_row_index(documents, sort_keys, "batch_no").select("batch_no", *columns)
