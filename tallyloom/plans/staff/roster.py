"""Building, exporting and inspecting the staff roster."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.execution import run_concurrently
from tallyloom.functions.numbers import to_number
from tallyloom.operators.ordering import join_by_position, head, concat_with_index, tail
from tallyloom.operators.profile import profile_columns
from tallyloom.plans.inbound.rosters import read_rosters
from tallyloom.sources.csv_files import export_csv, read_csv_export
from tallyloom.sources.json_files import export_json_lines, read_json_lines
from tallyloom.sources.landing import read_feed
from tallyloom.sources.store import Replace, Store, read_table

FIRST_ROWS, LAST_ROWS = 3, 2


def roster_combine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Add one year to staff ages, round-trip the records through CSV, and append inbound rosters.

    Writes the CSV export ``aged_staff`` and two reports on the combined data: ``roster_ends``
    (first and last rows) and ``roster_profile`` (shape and column profile).
    """
    store = Store(spark, output_dir)
    aged_staff = read_table(spark, data_dir, "staff_records").select(
        col("record_id").alias("source_id"),
        "name",
        (to_number("age") + 1).alias("age"),
        "city",
        to_number("salary").alias("salary"),
    )
    export_path, inbound_rosters = run_concurrently(
        spark,
        partial(export_csv, aged_staff, store.folder.child("aged_staff")),
        partial(read_rosters, read_feed(spark, data_dir, "roster"), store),
    )
    rosters = [
        read_csv_export(spark, export_path, aged_staff.schema),
        inbound_rosters.withColumnsRenamed(
            {"file_id": "source_id", "row_index": "position"}
        ),
    ]
    combined = concat_with_index(rosters, ["source_id", "position"])
    staff = combined.select("name", "age", "city", "salary")
    combined = combined.select("row_index", *staff.columns)
    store.commit(
        Replace(
            "roster_ends", _head_and_tail(combined, "row_index", FIRST_ROWS, LAST_ROWS)
        ),
        Replace("roster_profile", profile_columns(staff)),
    )
    return combined


def staff_head_and_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    first: int = FIRST_ROWS,
    last: int = LAST_ROWS,
) -> DataFrame:
    """Return the first and last staff records with their row indexes, without a full sort."""
    return _head_and_tail(
        read_table(spark, data_dir, "staff_records"), "record_id", first, last
    ).select("side", "record_id", "row_index", "name", "age", "city", "salary")


def attach_column_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join employees to staff record salaries by row position, keeping unmatched rows."""
    store = Store(spark, data_dir)
    employees = store.read("employees").select("employee_id", "last_name")
    salaries = store.read("staff_records").select("record_id", "salary")
    return join_by_position(employees, ["employee_id"], salaries, ["record_id"]).drop(
        "record_id"
    )


def staff_json_lines_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export staff records as JSON Lines to ``staff_records``, and read them back."""
    records = read_table(spark, data_dir, "staff_records")
    path = export_json_lines(
        records, Store(spark, output_dir).folder.child("staff_records")
    )
    return read_json_lines(spark, path, records.schema)


def _head_and_tail(df: DataFrame, order_by: str, first: int, last: int) -> DataFrame:
    head_rows = head(df, [order_by], first).withColumn("side", lit("head"))
    return head_rows.unionByName(
        tail(df, [order_by], last).withColumn("side", lit("tail"))
    )
