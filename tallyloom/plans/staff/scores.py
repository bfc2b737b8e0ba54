"""Test scores: means, top scorers and letter grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, ifnull, lit, when

from tallyloom.functions.grades import letter_grade, strict_mean
from tallyloom.functions.numbers import overflow_safe_mean, scale_down, to_number
from tallyloom.functions.text import normalise
from tallyloom.operators.grouping import best_per_group
from tallyloom.sources.store import read_table

# Sentinel for a test that was not taken. Only higher scores can qualify as the top score.
NOT_TAKEN_SCORE = -1


def department_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of numeric test scores per department, or 0 if there are none."""
    mean = overflow_safe_mean(
        F.sum("score"), F.sum(scale_down(col("score"))), count("score")
    )
    return (
        _department_scores(spark, data_dir)
        .groupBy("department")
        .agg(
            count("score").alias("score_count"),
            ifnull(mean, lit(0)).alias("mean_score"),
        )
    )


def department_best_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top scorer in each department, breaking ties by lowest record id.

    If nobody in a department took a test, the name is empty and the record id and score are null.
    """
    scores = _department_scores(spark, data_dir)
    masked_scores = scores.withColumn(
        "score", when(col("score") > NOT_TAKEN_SCORE, col("score"))
    )
    return best_per_group(
        masked_scores, ["department"], "score", "record_id"
    ).selectExpr(
        "department",
        "record_id",
        "IF(score IS NULL, '', name) AS best_name",
        "score AS best_score",
    )


def letter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's mean score and letter grade, or a message if any score is invalid."""
    graded = _with_grades(read_table(spark, data_dir, "staff_records"))
    return graded.select("record_id", "mean_score", "grade")


def department_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staff by department and letter grade."""
    return (
        _with_grades(_read_normalised_staff(spark, data_dir))
        .groupBy("department", "grade")
        .agg(count("*").alias("headcount"))
    )


def _with_grades(records: DataFrame) -> DataFrame:
    with_means = records.withColumn("mean_score", strict_mean("scores"))
    return with_means.withColumn("grade", letter_grade("mean_score"))


def _read_normalised_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "staff_records").filter(
        "department IS NOT NULL"
    )
    return records.withColumn("department", normalise("department"))


def _department_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode to one row per score (null if non-numeric). Records without scores keep one row."""
    return (
        _read_normalised_staff(spark, data_dir)
        .select(
            "department", "record_id", "name", explode_outer("scores").alias("score")
        )
        .withColumn("score", to_number("score"))
    )
