"""Read CSV files with a header row from disk, without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.csv_files import read_csv_inferred, read_csv_table
from tallyloom.sources.literals import create_df_from_rows
from tallyloom.sources.store import Store


def csv_as_text(
    spark: SparkSession, csv_path: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read CSV files with all values as raw strings, keeping empty cells as empty strings.

    A record with the wrong field count fails the read unless ``output_dir`` is set, in which case
    it is quarantined in ``rejected_csv_records``.
    """
    return read_csv_table(spark, csv_path, _quarantine(spark, output_dir)).rows


def csv_fields(spark: SparkSession, csv_path: str) -> DataFrame:
    """Return the header field names of CSV files, in column order."""
    fields = read_csv_table(spark, csv_path).fields
    return create_df_from_rows(
        spark, list(enumerate(fields)), "column_index int, field string"
    )


def csv_with_inferred_types(
    spark: SparkSession, csv_path: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read CSV files with an inferred schema. Codes such as 04586 lose their leading zeros.

    Records with the wrong field count are handled as in ``csv_as_text``.
    """
    return read_csv_inferred(spark, csv_path, _quarantine(spark, output_dir))


def _quarantine(spark: SparkSession, output_dir: str | None) -> Store | None:
    return Store(spark, output_dir) if output_dir else None
