"""Ingestion of hire records from branch offices that use different date formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.date_inference import EARLIEST_YEAR, infer_dates
from tallyloom.operators.grouping import deduplicate_keep_first
from tallyloom.operators.unions import union_by_name
from tallyloom.sources.store import Replace, Store, read_table


def branch_hire_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    earliest_year: int = EARLIEST_YEAR,
) -> DataFrame:
    """Deduplicate branch hires, parse their free-form dates and store the results.

    If day and month are ambiguous, their order is inferred from records with the same date pattern
    and the ``status`` is inferred instead of certain. Hires with a parsed date are written to
    ``dated_hires``, and those with a missing or unparseable date to ``undated_hires``. Returns the
    union of both tables.
    """
    hires = deduplicate_keep_first(
        read_table(spark, data_dir, "branch_hires"), "record_id"
    )
    parsed_hires = infer_dates(hires, "hire_date", earliest_year).selectExpr(
        *("record_id", "name", "copies", "hire_date AS raw_date", "date AS hire_date"),
        *(
            "field_order",
            "status",
            "IF(date IS NULL, 'hire_date is ' || status, NULL) AS reason",
        ),
    )
    store = Store(spark, output_dir)
    store.commit(Replace("dated_hires", parsed_hires, rejects="undated_hires"))
    return union_by_name(map(store.read, ("dated_hires", "undated_hires"))).drop(
        "reason"
    )
