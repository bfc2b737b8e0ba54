"""Cleaning jobs for staff records, whose values arrive as raw strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyloom.execution import checkpoint, run_concurrently
from tallyloom.functions.dates import detect_date_format, mixed_date
from tallyloom.functions.numbers import get_parse_status, to_number
from tallyloom.functions.text import normalise, strip
from tallyloom.operators.date_inference import EARLIEST_YEAR, infer_dates
from tallyloom.operators.grouping import deduplicate_keep_first
from tallyloom.operators.statistics import fill_missing
from tallyloom.sources.csv_files import read_csv_text
from tallyloom.sources.store import Replace, Store, read_table

# Deduplication key: records with the same raw values in these columns are the same person.
SHEET_COLUMNS = ("name", "age", "salary", "hire_date", "department")
FILL_STATISTICS = {"age": "mean", "salary": "median"}


def staff_cleanup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate staff records, parse their numbers and dates, and impute missing values."""
    return clean_staff(
        read_table(spark, data_dir, "staff_records"), Store(spark, output_dir)
    )


def staff_csv_cleanup(
    spark: SparkSession, csv_path: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean staff records from CSV, normalising headers such as ``Hire Date`` to ``hire_date``."""
    records = read_csv_text(spark, csv_path, index="record_id")
    records = records.toDF(
        *("_".join(header.lower().split()) for header in records.columns)
    )
    return clean_staff(records, Store(spark, output_dir))


def clean_staff(records: DataFrame, store: Store) -> DataFrame:
    """Deduplicate raw records, keeping the first occurrence, then parse and normalise them.

    Missing ages are imputed with the mean and missing salaries with the median, both computed
    after deduplication. Non-blank hire dates that fail to parse become null and are reported in
    the store's ``unreadable_hire_dates`` table.
    """
    hire_date = mixed_date("hire_date")
    staff = checkpoint(
        deduplicate_keep_first(
            records.select("record_id", *SHEET_COLUMNS), "record_id"
        ).select(
            "record_id",
            normalise("name").alias("name"),
            to_number("age").alias("age"),
            to_number("salary").alias("salary"),
            hire_date.alias("hire_date"),
            normalise("department").alias("department"),
            when(hire_date.isNull(), col("hire_date")).alias("unread"),
        )
    )
    unparseable = staff.filter(strip("unread") != "").selectExpr(
        "record_id", "unread AS hire_date"
    )
    cleaned, _ = run_concurrently(
        store.spark,
        lambda: fill_missing(staff.drop("unread"), FILL_STATISTICS),
        lambda: store.commit(Replace("unreadable_hire_dates", unparseable)),
    )
    return cleaned


def staff_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staff records, keeping the first of each with its occurrence count."""
    return deduplicate_keep_first(
        read_table(spark, data_dir, "staff_records"), "record_id"
    )


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ages and salaries as numbers, distinguishing nulls, placeholders and invalid text."""
    columns = []
    for name in ("age", "salary"):
        parsed = to_number(name)
        columns += [
            parsed.alias(name),
            get_parse_status(name, parsed).alias(f"{name}_status"),
        ]
    return read_table(spark, data_dir, "staff_records").select("record_id", *columns)


def mixed_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hire dates in the three common numeric formats, recording which format matched."""
    hire_date = mixed_date("hire_date")
    date_format = detect_date_format("hire_date", hire_date)
    records = read_table(spark, data_dir, "staff_records")
    return records.select(
        "record_id", hire_date.alias("hire_date"), date_format.alias("layout")
    )


def free_form_date_parse(
    spark: SparkSession, data_dir: str, *, earliest_year: int = EARLIEST_YEAR
) -> DataFrame:
    """Parse free-form hire dates, inferring the field order from the data.

    Each output row has the raw string, the parsed date, the ``field_order`` used and a
    ``status``: certain, inferred, missing or unreadable.
    """
    records = read_table(spark, data_dir, "staff_records")
    raw_dates = records.selectExpr("record_id", "hire_date AS raw_date")
    return infer_dates(raw_dates, "raw_date", earliest_year).withColumnRenamed(
        "date", "hire_date"
    )
