"""Summary of rejected files and lines across the five inbound feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    substring_index,
    when,
)

from tallyloom.execution import prevent_inlining
from tallyloom.operators.unions import union_by_name
from tallyloom.plans.inbound.customers import customer_records
from tallyloom.plans.inbound.employees import employee_records
from tallyloom.plans.inbound.line_items import classify_lines
from tallyloom.plans.inbound.minutes import parse_minutes_records
from tallyloom.plans.inbound.rosters import ROSTER_ARRAY_TYPES
from tallyloom.plans.sales.tables import Sales
from tallyloom.sources.delivered_csv import BROKEN_QUOTING, WRONG_FIELD_COUNT
from tallyloom.sources.delivered_json import parse_columnar_documents
from tallyloom.sources.landing import read_feed


def delivery_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and lines that each feed's job would reject, by reason. Read-only.

    File-level rejections (bad_json, bad_header) do not add to ``line_count``. Line-level reasons
    are malformed, bad_value, orphan and duplicate. Minutes files do not require a header, so empty
    ones are not rejected.
    """
    sales = Sales.open(spark, data_dir)
    status = substring_index("reason", ":", 1)
    is_malformed = col("reason").isin(BROKEN_QUOTING, WRONG_FIELD_COUNT)
    line_error_kind = when(is_malformed, "malformed").otherwise("bad_value")
    validators = {
        "minutes": (
            lambda files: parse_minutes_records(files).filter("line_no > 1"),
            line_error_kind,
        ),
        "employees": (employee_records, _rejection_kind(line_error_kind)),
        "customers": (customer_records, _rejection_kind(line_error_kind)),
        "line_items": (
            lambda files: classify_lines(files, sales),
            _rejection_kind(status),
        ),
        "roster": (
            lambda files: parse_columnar_documents(files, ROSTER_ARRAY_TYPES),
            lit("bad_json"),
        ),
    }
    rejections = union_by_name(
        validate(read_feed(spark, data_dir, feed))
        .withColumn("reason", prevent_inlining(col("reason")))
        .filter("reason IS NOT NULL")
        .select(lit(feed).alias("feed"), kind.alias("reason"), "file_id")
        for feed, (validate, kind) in validators.items()
    )
    return rejections.groupBy("feed", "reason").agg(
        count_distinct("file_id").alias("file_count"),
        count_if(~col("reason").isin("bad_header", "bad_json")).alias("line_count"),
    )


def _rejection_kind(line_error_kind: Column) -> Column:
    return when(col("line_no") == 1, "bad_header").otherwise(line_error_kind)
