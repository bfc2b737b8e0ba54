import math
from statistics import median

import pytest

from tallyloom.models.salaries import salary_imputation_model
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


def test_model_outperforms_median_baseline_on_held_out_records(
    spark, medium_dir, output_dir
):
    rows = salary_imputation_model(spark, medium_dir, output_dir=output_dir).collect()
    held_out = [row for row in rows if row.data_role == "test"]
    baseline = median(row.known_salary for row in rows if row.data_role == "train")
    baseline_error = median(abs(row.known_salary - baseline) for row in held_out)
    model_error = median(
        abs(row.known_salary - row.predicted_salary) for row in held_out
    )

    assert model_error <= 0.3 * baseline_error
    assert read_stored_rows(spark, output_dir, "salary_model_error") == [
        ("median_fill", len(held_out), pytest.approx(baseline_error)),
        ("model", len(held_out), pytest.approx(model_error)),
    ]


def test_predictions_are_finite_and_independent_of_held_out_salaries(
    spark, awkward_dir, tmp_path
):
    def predict_salaries(data_dir):
        return salary_imputation_model(spark, data_dir).select(
            "record_id", "predicted_salary"
        )

    original = collect_sorted_rows(predict_salaries(awkward_dir))
    assert all(math.isfinite(salary) for _, salary in original)
    altered = [
        (*record[:3], "123456", *record[4:]) if record[0] % 5 == 0 else record
        for record in read_stored_rows(spark, awkward_dir, "staff_records")
    ]
    assert_same_rows(
        predict_salaries(write_tables(tmp_path, staff_records=altered)), original
    )


@pytest.mark.parametrize(("salary", "predicted"), [("n/a", None), ("-3", -3.0)])
def test_handles_zero_or_one_training_record(spark, tmp_path, salary, predicted):
    records = [(1, "Jo", "30", salary), (2, "Al"), (5, "Vi", "40", "100")]
    result = salary_imputation_model(
        spark, write_tables(tmp_path, staff_records=records)
    )
    assert_same_rows(result.select("predicted_salary"), [(predicted,)] * 3)
