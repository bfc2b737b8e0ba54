"""Jobs for the employees table: sorting, positional lookup, field maps and columnar JSON export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tallyloom.execution import run_concurrently
from tallyloom.operators.ordering import rows_at, with_row_index
from tallyloom.operators.records import rows_to_field_maps
from tallyloom.operators.unions import union_by_name
from tallyloom.sources.json_files import (
    DOCUMENTS_PER_FILE,
    ROWS_PER_DOCUMENT,
    export_columnar_json,
    read_columnar_json,
)
from tallyloom.sources.store import Store, read_table

ORDERINGS = {"original": ["employee_id"], "last_name": ["last_name", "employee_id"]}


def employees_by_last_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with a row index ordered by last name (nulls first), then by id."""
    return with_row_index(
        read_table(spark, data_dir, "employees"), ORDERINGS["last_name"]
    )


def employee_at_position(
    spark: SparkSession, data_dir: str, *, positions: Sequence[int] = ()
) -> DataFrame:
    """Return the first names at the given row positions, in both id order and last name order.

    Negative positions count from the end. Defaults to the first, third, middle and last rows.
    """
    employees = read_table(spark, data_dir, "employees").drop("phone")
    positions = positions or (0, 2, employees.count() // 2, -1)
    results = run_concurrently(
        spark,
        *(
            partial(rows_at, employees, order_by, positions)
            for order_by in ORDERINGS.values()
        ),
    )
    return union_by_name(
        df.selectExpr(
            f"'{ordering}' AS ordering", "row_position", "employee_id", "first_name"
        )
        for ordering, df in zip(ORDERINGS, results)
    )


def employee_field_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each employee to a map of field names to values, exploded to one row per entry."""
    field_maps = rows_to_field_maps(
        read_table(spark, data_dir, "employees"), "employee_id"
    )
    return field_maps.select(
        "employee_id", explode("fields").alias("field_name", "field_value")
    )


def columnar_json_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    rows_per_document: int = ROWS_PER_DOCUMENT,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> DataFrame:
    """Export employees as column-oriented JSON documents to ``employees``, and read them back."""
    employees = read_table(spark, data_dir, "employees")
    export_dir = Store(spark, output_dir).folder.child("employees")
    order_by = ORDERINGS["original"]
    path = export_columnar_json(
        employees, export_dir, order_by, rows_per_document, documents_per_file
    )
    return read_columnar_json(spark, path, dict(employees.dtypes), order_by)
