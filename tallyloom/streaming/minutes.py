"""Incrementally merge meeting minutes from incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyloom.execution import checkpoint_and_observe
from tallyloom.operators.lookups import prefilter_by_keys
from tallyloom.plans.inbound.minutes import (
    FEED,
    QUARANTINE_TABLE,
    parse_minutes_records,
)
from tallyloom.schemas import INBOUND_FILES, TableSpec
from tallyloom.sources.delivered_csv import get_rejected_lines, get_valid_records
from tallyloom.sources.store import Append, TableChange, Store
from tallyloom.streaming.inputs import FILES_PER_BATCH, read_table_stream
from tallyloom.streaming.sink import start_stream, upsert

MINUTES = TableSpec(
    "minutes",
    {
        "name": "string",
        "raw_date": "string",
        "meeting_date": "date",
        "first_file_id": "bigint",
    },
)
_RECORD_KEY = ["name", "raw_date"]
_LINE_KEY = ["file_id", "line_no"]


def start_minutes_merge(
    files: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert records from incoming minutes files and quarantine each invalid line once.

    Each record keeps the minimum ``file_id`` it appears in, even if that file arrives last. The
    table is partitioned by decade, and a batch reads only the partitions it touches.
    """

    def build_changes(batch_df: DataFrame) -> list[TableChange]:
        decade = expr("year(meeting_date) DIV 10")
        records, (count, decades) = checkpoint_and_observe(
            parse_minutes_records(batch_df), F.count(lit(1)), collect_set(decade)
        )
        valid_records = get_valid_records(records).withColumnRenamed(
            "file_id", "first_file_id"
        )
        existing = prefilter_by_keys(
            store.read_parts(MINUTES.name, decades), records, count, _RECORD_KEY
        )
        updates = (
            valid_records.groupBy(*_RECORD_KEY, "meeting_date")
            .agg(F.min("first_file_id").alias("first_file_id"))
            .join(
                existing.selectExpr(*_RECORD_KEY, "first_file_id AS known_from"),
                _RECORD_KEY,
                "left",
            )
            .filter("known_from IS NULL OR first_file_id < known_from")
            .drop("known_from")
        )
        rejected = get_rejected_lines(records)
        if QUARANTINE_TABLE in store:
            quarantined = prefilter_by_keys(
                store.read(QUARANTINE_TABLE), rejected, count, _LINE_KEY
            )
            rejected = rejected.join(quarantined, _LINE_KEY, "left_anti")
        return [
            upsert(store, MINUTES.name, updates, _RECORD_KEY, decade),
            Append(QUARANTINE_TABLE, rejected),
        ]

    store.declare(MINUTES)
    minutes = files.filter(col("feed") == FEED).select("file_id", "content")
    return start_stream(minutes, store, "minutes_merge", build_changes, every)


def stream_minutes_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    incoming_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain deduplicated attendance records in ``minutes`` as CSV files arrive."""
    store = Store(spark, output_dir)
    files = read_table_stream(
        Store(spark, data_dir), INBOUND_FILES, incoming_dir, files_per_batch
    )
    start_minutes_merge(files, store, every).awaitTermination()
    return store.read(MINUTES.name)
