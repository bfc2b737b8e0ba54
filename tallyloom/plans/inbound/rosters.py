"""Ingest inbound rosters: column-oriented JSON files of person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tallyloom.execution import checkpoint
from tallyloom.sources.delivered_json import (
    get_rejected_documents,
    parse_columnar_documents,
    explode_columnar_documents,
)
from tallyloom.sources.landing import read_feed
from tallyloom.sources.store import Replace, Store

ROSTER_ARRAY_TYPES = {
    "Name": "string",
    "Age": "double",
    "City": "string",
    "Salary": "double",
}
QUARANTINE_TABLE = "rejected_roster_files"


def columnar_json_read(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read the inbound rosters as typed rows, one per file and array position."""
    return read_rosters(read_feed(spark, data_dir, "roster"), Store(spark, output_dir))


def read_rosters(files: DataFrame, store: Store) -> DataFrame:
    """Return rows from valid files; quarantine invalid files whole in ``rejected_roster_files``."""
    rejected_content = when(isnotnull("reason"), col("content"))
    parsed = parse_columnar_documents(files, ROSTER_ARRAY_TYPES)
    documents = checkpoint(parsed.withColumn("content", rejected_content))
    store.commit(Replace(QUARANTINE_TABLE, get_rejected_documents(documents)))
    return explode_columnar_documents(documents).toDF(
        "file_id", "row_index", *map(str.lower, ROSTER_ARRAY_TYPES)
    )
