"""Means and letter grades for arrays of test scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    lit,
    sort_array,
    transform,
    when,
)

from tallyloom.functions.columns import ColumnOrName, as_column
from tallyloom.functions.numbers import overflow_safe_mean, scale_down, to_number

# Minimum mean for each grade, followed by the fallbacks for lower means and invalid scores.
GRADE_THRESHOLDS = {"A": 90, "B": 80, "C": 70, "D": 60}
FAILING_GRADE = "F"
INVALID_SCORES_ERROR = "Invalid data was provided."


def strict_mean(scores: ColumnOrName) -> Column:
    """Return the mean of an array of raw scores, or null if it is empty or any is non-numeric."""

    def add_score(acc: Column, score: Column) -> Column:
        return array(acc[0] + score, acc[1] + scale_down(score))

    # Sum in sorted order so that floating-point rounding does not depend on the input order.
    sorted_scores = sort_array(transform(scores, to_number))
    count = array_size(scores)
    zeros = lit([0.0, 0.0])
    return aggregate(
        sorted_scores,
        zeros,
        add_score,
        lambda acc: overflow_safe_mean(acc[0], acc[1], count),
    )


def letter_grade(mean: ColumnOrName) -> Column:
    """Map a mean score to a letter grade, or to an error message if the mean is null."""
    mean = as_column(mean)
    grade = when(mean.isNull(), INVALID_SCORES_ERROR)
    for letter, threshold in GRADE_THRESHOLDS.items():
        grade = grade.when(mean >= threshold, letter)
    return grade.otherwise(FAILING_GRADE)
