"""Impute missing salaries from department, age and hire date."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    expr,
    greatest,
    least,
    lit,
    signum,
    unix_date,
    when,
)

from tallyloom.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    run_concurrently,
)
from tallyloom.functions.dates import mixed_date
from tallyloom.functions.numbers import to_number
from tallyloom.functions.text import normalise
from tallyloom.operators.lookups import join_aggregated
from tallyloom.operators.statistics import describe, describe_columns
from tallyloom.sources.store import Replace, Store, read_table

# Records with a known salary are held out for testing if their id is a multiple of this.
TEST_SPLIT_MODULUS = 5

# Ages and hire years outside these ranges are data entry errors and are treated as missing.
PLAUSIBLE_RANGES = {"age": (14, 100), "hired": (1940, 2100)}

# Log salaries further than this from the department median are outliers, excluded from training.
MAX_LOG_DISTANCE = 1.2

_FEATURES = ("age", "no_age", "hired", "no_hire_date")
_VARIABLES = (*_FEATURES, "log_salary")
_VARIABLE_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))


def salary_imputation_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict each employee's salary from department, age and hire date.

    ``data_role`` marks each record as training data (train), held out (test) or missing a salary
    (fill). The median absolute test errors of the model and of a median imputation baseline are
    written to the ``salary_model_error`` table.
    """
    employees = checkpoint(_with_features(read_table(spark, data_dir, "staff_records")))
    train_df = employees.filter("data_role = 'train'")
    predictions, median_salary = run_concurrently(
        spark,
        lambda: _fit_and_predict(employees, train_df),
        lambda: describe(train_df, "known_salary").first().median,
    )
    errors = predictions.filter("data_role = 'test'").select(
        expr("abs(known_salary - predicted_salary) AS model"),
        F.abs(col("known_salary") - lit(median_salary)).alias("median_fill"),
    )
    report = describe_columns(errors, errors.columns).selectExpr(
        "column_name AS method", "value_count AS test_records", "median AS median_error"
    )
    Store(spark, output_dir).commit(Replace("salary_model_error", report))
    return predictions.select(
        "record_id", "data_role", "known_salary", "predicted_salary"
    )


def _with_features(records: DataFrame) -> DataFrame:
    parsed = records.select(
        "record_id",
        coalesce(normalise("department"), lit("")).alias("department"),
        to_number("age").alias("age"),
        (unix_date(mixed_date("hire_date")) / 365.25 + 1970).alias("hired"),
        to_number("salary").alias("known_salary"),
    )
    centred = {
        name: when(col(name).between(low, high), col(name) - (low + high) / 2)
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    }
    return parsed.withColumns(centred).selectExpr(
        "record_id",
        "department",
        "known_salary",
        "CASE WHEN known_salary IS NULL THEN 'fill' "
        f"WHEN record_id % {TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS data_role",
        "signum(known_salary) * log1p(abs(known_salary)) AS log_salary",
        "coalesce(age, 0) AS age",
        "CAST(age IS NULL AS double) AS no_age",
        "coalesce(hired, 0) AS hired",
        "CAST(hired IS NULL AS double) AS no_hire_date",
    )


def _fit_and_predict(employees: DataFrame, train_df: DataFrame) -> DataFrame:
    """Predict salaries with a fixed-effects model: per-department intercepts and shared slopes.

    The model is fitted on log salary. Slopes are estimated from within-department covariances, so
    it scales to any number of departments without one-hot encoding. Departments with no training
    data fall back to the global intercept.
    """
    department_stats, department_count = checkpoint_and_count(
        _department_moments(_remove_outliers(train_df))
    )
    global_stats = department_stats.selectExpr(
        "min(lowest) AS lowest",
        "max(highest) AS highest",
        *(f"sum(people * {name}) / sum(people) AS {name}" for name in _VARIABLES),
        f"array({', '.join(f'sum(people * {a}_by_{b})' for a, b in _VARIABLE_PAIRS)}) AS scatter",
    ).first()
    if global_stats.lowest is None:
        return employees.withColumn("predicted_salary", lit(None).cast("double"))

    slopes = dict(zip(_FEATURES, _solve_ridge_slopes(global_stats.scatter)))
    feature_effect = sum(col(name) * slope for name, slope in slopes.items())
    intercepts = department_stats.select(
        "department", (col("log_salary") - feature_effect).alias("level")
    )
    global_intercept = global_stats.log_salary - sum(
        global_stats[name] * slopes[name] for name in _FEATURES
    )

    log_estimate = coalesce("level", lit(global_intercept)) + feature_effect
    log_estimate = least(
        greatest(log_estimate, lit(global_stats.lowest)), lit(global_stats.highest)
    )
    salary = signum(log_estimate) * expm1(F.abs(log_estimate))
    with_intercepts = join_aggregated(
        employees, broadcast_if_small(intercepts, department_count), ["department"]
    )
    return with_intercepts.withColumn("predicted_salary", salary)


def _remove_outliers(train_df: DataFrame) -> DataFrame:
    # Rounded log salaries have low cardinality, so an exact median is cheap for any group size.
    median = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY rint(log_salary * 10)) / 10"
    )
    medians, department_count = checkpoint_and_count(
        train_df.groupBy("department").agg(median.alias("middle"))
    )
    with_medians = join_aggregated(
        train_df, broadcast_if_small(medians, department_count), ["department"], "inner"
    )
    return with_medians.filter(expr("abs(log_salary - middle)") <= MAX_LOG_DISTANCE)


def _department_moments(train_df: DataFrame) -> DataFrame:
    moments = [
        "count(*) AS people",
        "min(log_salary) AS lowest",
        "max(log_salary) AS highest",
        *(f"avg({name}) AS {name}" for name in _VARIABLES),
        *(f"covar_pop({a}, {b}) AS {a}_by_{b}" for a, b in _VARIABLE_PAIRS),
    ]
    return train_df.groupBy("department").agg(*map(expr, moments))


def _solve_ridge_slopes(scatter: list[float]) -> list[float]:
    """Solve the ridge normal equations, given the upper triangle of the scatter matrix."""
    upper = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    upper[np.triu_indices_from(upper)] = scatter
    matrix = upper + np.triu(upper, 1).T
    return np.linalg.solve(
        matrix[:-1, :-1] + np.eye(len(_FEATURES)), matrix[:-1, -1]
    ).tolist()
