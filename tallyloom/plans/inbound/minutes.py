"""Ingest meeting minutes: attendee names and dates from files with overlapping records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, isnull

from tallyloom.execution import checkpoint, prevent_inlining, run_concurrently
from tallyloom.functions.dates import long_date, long_date_text
from tallyloom.sources.csv_files import export_csv
from tallyloom.sources.delivered_csv import (
    HeaderSpec,
    get_rejected_lines,
    parse_csv_records,
    get_valid_records,
    checkpoint_records,
    reject_records,
)
from tallyloom.sources.landing import read_feed
from tallyloom.sources.store import Replace, Store

FEED = "minutes"
QUARANTINE_TABLE = "rejected_minutes_lines"
UNREADABLE_DATE = "unreadable date"


def minutes_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge all minutes files, deduplicate the rows and export them as CSV sorted by date.

    Deduplication compares the raw strings, not the parsed dates. The CSV is written to ``minutes``
    in the output folder, and invalid lines are quarantined in ``rejected_minutes_lines``.
    """
    records = checkpoint_records(
        parse_minutes_records(read_feed(spark, data_dir, FEED))
    )
    store = Store(spark, output_dir)
    merged, _ = run_concurrently(
        spark,
        partial(
            _merge_and_export, get_valid_records(records), store.folder.child(FEED)
        ),
        partial(store.commit, Replace(QUARANTINE_TABLE, get_rejected_lines(records))),
    )
    return merged


def meeting_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attendee's count of distinct meeting dates, and their first and last date."""
    return (
        get_valid_records(parse_minutes_records(read_feed(spark, data_dir, FEED)))
        .groupBy("name")
        .agg(
            count_distinct("meeting_date").alias("meeting_count"),
            F.min("meeting_date").alias("first_meeting"),
            F.max("meeting_date").alias("last_meeting"),
        )
    )


def parse_minutes_records(files: DataFrame) -> DataFrame:
    """Parse minutes CSV files into records with ``name``, ``raw_date`` and ``meeting_date``."""
    records = parse_csv_records(files, ["name", "raw_date"], HeaderSpec.UNCHECKED)
    records = records.withColumn(
        "meeting_date", prevent_inlining(long_date("raw_date"))
    )
    return reject_records(records, isnull("meeting_date"), UNREADABLE_DATE)


def _merge_and_export(records: DataFrame, folder: str) -> DataFrame:
    deduplicated = (
        records.select("name", "raw_date", "meeting_date").distinct().drop("raw_date")
    )
    merged = checkpoint(deduplicated).withColumn(
        "date_text", long_date_text("meeting_date")
    )
    ordered = merged.orderBy("meeting_date", "name")
    export_csv(ordered.selectExpr("name AS Name", "date_text AS Date"), folder)
    return merged
