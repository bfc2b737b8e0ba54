"""Validate inbound line-item files and append them to the ``line_items`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, struct, when

from tallyloom.execution import checkpoint, checkpoint_and_count
from tallyloom.functions.numbers import parse_integer
from tallyloom.operators.integrity import flag_orphans
from tallyloom.operators.lookups import join_aggregated, prefilter_by_keys
from tallyloom.plans.sales.tables import Sales
from tallyloom.schemas import LINE_ITEMS, ORDER_HEADERS, PRODUCTS
from tallyloom.sources.delivered_csv import (
    HeaderSpec,
    get_rejected_lines,
    parse_csv_records,
    get_valid_records,
)
from tallyloom.sources.landing import read_feed
from tallyloom.sources.store import Append, Replace

QUARANTINE_TABLE = "rejected_line_item_lines"
_ID_COLUMN = LINE_ITEMS.id_column


def line_item_csv_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate inbound line-item files and append new, valid rows to the output ``line_items``.

    Returns each line's ``status``: malformed, bad_value, orphan, duplicate or appended. Rejected
    lines and files with an unexpected header are quarantined in ``rejected_line_item_lines``. The
    append is idempotent: on a rerun, previously appended lines are classified as duplicates.
    """
    sales = Sales.working_copy(
        spark, data_dir, output_dir, [PRODUCTS, ORDER_HEADERS, LINE_ITEMS]
    )
    lines = classify_lines(read_feed(spark, data_dir, "line_items"), sales)
    sales.store.commit(
        Append("line_items", get_valid_records(lines)),
        Replace(QUARANTINE_TABLE, get_rejected_lines(lines)),
    )
    return lines.filter("line_no > 1").selectExpr(
        "file_id",
        "line_no",
        "coalesce(substring_index(reason, ':', 1), 'appended') AS status",
        *(
            f"IF(reason IS NULL, {column}, NULL) AS {column}"
            for column in LINE_ITEMS.columns
        ),
    )


def classify_lines(files: DataFrame, sales: Sales) -> DataFrame:
    """Parse line-item files into numeric records, flagging invalid and duplicate lines.

    ``reason`` has the format ``status: detail``. When valid lines share a new id, only the first
    by file and line number is accepted.
    """
    validated, row_count = checkpoint_and_count(_validate_lines(files, sales))
    arrival_order = struct("file_id", "line_no")
    existing_ids = (
        prefilter_by_keys(sales.exported_lines, validated, row_count, [_ID_COLUMN])
        .select(_ID_COLUMN)
        .distinct()
    )
    first_occurrences = (
        validated.filter("reason IS NULL")
        .groupBy(_ID_COLUMN)
        .agg(F.min(arrival_order).alias("first_arrival"))
        .join(existing_ids.withColumn("stored", lit(True)), _ID_COLUMN, "left")
    )
    duplicate_reason = when(col("stored"), "duplicate: already stored").when(
        arrival_order != col("first_arrival"), "duplicate: delivered earlier"
    )
    classified = join_aggregated(validated, first_occurrences, [_ID_COLUMN]).withColumn(
        "reason", coalesce("reason", duplicate_reason)
    )
    return checkpoint(classified.select(*validated.columns))


def _validate_lines(files: DataFrame, sales: Sales) -> DataFrame:
    """Parse each line and set ``reason`` to its first format, value or foreign key error."""
    records = parse_csv_records(files, list(LINE_ITEMS.columns), HeaderSpec.EXACT)
    parsed_columns = {column: parse_integer(column) for column in LINE_ITEMS.columns}
    reason = when(isnotnull("reason"), expr("'malformed: ' || reason"))
    reason = reason.when(col(_ID_COLUMN) == "", f"bad_value: {_ID_COLUMN} is empty")
    for column, parsed_value in parsed_columns.items():
        is_unparseable = parsed_value.isNull() & (col(column) != "")
        reason = reason.when(
            is_unparseable, f"bad_value: {column} is not a whole number"
        )

    lines = records.withColumns({**parsed_columns, "reason": reason})
    lines = flag_orphans(lines, sales.orders, "order_id", "unknown_order")
    lines = flag_orphans(lines, sales.products, "product_id", "unknown_product")
    orphan_reason = when(col("unknown_order"), "orphan: unknown order").when(
        col("unknown_product"), "orphan: unknown product"
    )
    return lines.withColumn("reason", coalesce("reason", orphan_reason)).select(
        *records.columns
    )
