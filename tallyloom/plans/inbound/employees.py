"""Ingest inbound employee CSV files, reading all columns as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tallyloom.functions.numbers import parse_integer
from tallyloom.operators.grouping import latest_per_key
from tallyloom.operators.records import to_field_map
from tallyloom.operators.versions import build_version_history
from tallyloom.schemas import EMPLOYEES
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

QUARANTINE_TABLE = "rejected_employee_lines"
MALFORMED_ID = "employee_id is not a whole number"
_ID, *_FIELDS = EMPLOYEES.columns


def employee_directory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build an employee directory from the latest inbound record for each id.

    Ids remain strings, so ``7`` and ``007`` are different keys. ``employee_directory`` stores a
    map of fields per key, and unparseable lines are quarantined in ``rejected_employee_lines``.
    """
    records = checkpoint_records(
        employee_records(read_feed(spark, data_dir, "employees"))
    )
    latest = latest_per_key(get_valid_records(records), [_ID], ["file_id", "line_no"])
    directory = latest.select(
        _ID, to_field_map(_FIELDS).alias("fields"), "record_count"
    )
    store = Store(spark, output_dir)
    store.commit(
        Replace("employee_directory", directory),
        Replace(QUARANTINE_TABLE, get_rejected_lines(records)),
    )
    field_exprs = (f"fields['{name}'] AS {name}" for name in _FIELDS)
    return store.read("employee_directory").selectExpr(
        _ID, *field_exprs, "record_count"
    )


def employee_change_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of employee names and phones, with one version per change.

    Ids are compared numerically, so 7 and 007 are the same employee; other fields are compared
    exactly. A version is valid from the file where it first appears to the file where the next one
    does. Each run overwrites ``employee_history`` and ``rejected_employee_lines``, so late-arriving
    files are applied in the correct order.
    """
    records = employee_records(read_feed(spark, data_dir, "employees"))
    records = records.withColumn(_ID, parse_integer(_ID))
    records = checkpoint_records(reject_records(records, isnull(_ID), MALFORMED_ID))
    history = build_version_history(
        get_valid_records(records), [_ID], _FIELDS, ["file_id", "line_no"]
    )
    history = history.selectExpr(
        "* EXCEPT (valid_from, valid_to)",
        "valid_from.file_id AS from_file_id",
        "valid_to.file_id AS to_file_id",
    )
    store = Store(spark, output_dir)
    store.commit(
        Replace("employee_history", history),
        Replace(QUARANTINE_TABLE, get_rejected_lines(records)),
    )
    return store.read("employee_history")


def employee_find_by_text_id(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    employee_id: int = 1,
) -> DataFrame:
    """Return all inbound records for an employee, comparing ids numerically so that 001 equals 1.

    Records with a non-integer id are quarantined in ``rejected_employee_lines``.
    """
    files = read_feed(spark, data_dir, "employees")
    parsed_id = parse_integer(_ID)
    records = checkpoint_records(employee_records(files), suspect=parsed_id.isNull())
    rejected = get_rejected_lines(
        reject_records(records, parsed_id.isNull(), MALFORMED_ID)
    )
    Store(spark, output_dir).commit(Replace(QUARANTINE_TABLE, rejected))
    return get_valid_records(records).filter(parsed_id == employee_id)


def employee_find_where(
    spark: SparkSession, data_dir: str, condition: Column | str
) -> DataFrame:
    """Return the valid inbound employee records whose string columns satisfy ``condition``."""
    return get_valid_records(
        employee_records(read_feed(spark, data_dir, "employees"))
    ).filter(condition)


def employee_records(files: DataFrame) -> DataFrame:
    """Parse employee CSV files into records, requiring an exact header match."""
    return parse_csv_records(files, list(EMPLOYEES.columns), HeaderSpec.EXACT)
