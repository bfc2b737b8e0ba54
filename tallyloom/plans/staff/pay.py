"""Age and salary statistics, and imputation of missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull

from tallyloom.execution import checkpoint
from tallyloom.functions.numbers import to_number
from tallyloom.functions.text import normalise
from tallyloom.operators.outliers import trim_outliers
from tallyloom.operators.sketches import approx_quantiles
from tallyloom.operators.statistics import (
    describe,
    describe_columns,
    fill_missing_by_group,
)
from tallyloom.plans.staff.cleaning import FILL_STATISTICS, SHEET_COLUMNS
from tallyloom.sources.store import read_table


def staff_mean_and_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and median of age and salary across all staff records."""
    staff = _parse_staff_columns(read_table(spark, data_dir, "staff_records"))
    stats = describe_columns(staff, ["age", "salary"]).drop("total")
    return stats.withColumnsRenamed({"mean": "mean_value", "median": "median_value"})


def department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount and salary statistics per department from deduplicated records.

    Missing salaries are imputed with the global median, which includes staff with no department.
    """
    records = (
        read_table(spark, data_dir, "staff_records").select(*SHEET_COLUMNS).distinct()
    )
    salary_counts = checkpoint(
        _parse_staff_columns(records).groupBy("department", "salary").count()
    )
    median = describe(salary_counts, "salary", weight="count").select("median").scalar()

    salary_counts = salary_counts.filter("department IS NOT NULL")
    imputed = salary_counts.withColumn("salary", coalesce("salary", median))
    salary_stats = describe(
        imputed, "salary", ["department"], weight="count"
    ).selectExpr("department", "total AS salary_total", "median AS salary_median")
    headcounts = salary_counts.groupBy("department").agg(
        expr("sum(count) AS headcount"),
        expr("sum(IF(salary IS NULL, count, 0)) AS missing_salaries"),
    )
    return headcounts.join(salary_stats, "department")


def fill_missing_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages and salaries per department, falling back to global statistics."""
    staff = _parse_staff_columns(
        read_table(spark, data_dir, "staff_records")
    ).selectExpr(
        "record_id",
        "department",
        "age",
        "salary",
        "age IS NULL AS age_missing",
        "salary IS NULL AS salary_missing",
    )
    return fill_missing_by_group(staff, FILL_STATISTICS, "department")


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing salaries with an approximate median, using two scans and no shuffle."""
    staff = _parse_staff_columns(read_table(spark, data_dir, "staff_records"))
    median = approx_quantiles(staff, "salary", [50]).select("estimate").scalar()
    return staff.select(
        "record_id",
        coalesce("salary", median).alias("salary"),
        isnull("salary").alias("was_missing"),
    )


def salary_outlier_trimming(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute the mean salary per department after iteratively removing outliers."""
    staff = _parse_staff_columns(
        read_table(spark, data_dir, "staff_records").filter("department IS NOT NULL")
    )
    trimmed = trim_outliers(staff, "salary", "department", deviations)
    return trimmed.withColumnsRenamed({"passes": "rounds", "mean": "mean_salary"})


def _parse_staff_columns(records: DataFrame) -> DataFrame:
    numeric_columns = {column: to_number(column) for column in ("age", "salary")}
    return records.withColumns(
        {"department": normalise("department"), **numeric_columns}
    )
