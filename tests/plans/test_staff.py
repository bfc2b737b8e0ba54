from datetime import date

import pytest

from tallyloom.plans.rules.values import convert_with_rejects
from tallyloom.plans.staff.cleaning import (
    free_form_date_parse,
    mixed_date_parse,
    staff_csv_cleanup,
)
from tallyloom.plans.staff.pay import (
    fill_missing_by_department,
    salary_outlier_trimming,
)
from tallyloom.plans.staff.roster import roster_combine
from tallyloom.sources.store import Store
from tallyloom.sql_specs import get_sql_spec
from tests.brute_force import reference_sigma_trim
from tests.helpers import (
    assert_same_rows,
    query_tables,
    collect_sorted_rows,
    read_stored_rows,
)

# Synthetic CSV with common data quality issues.
STAFF_CSV = """Name,Age,Salary,Hire Date,Department
Ida, 30,40000,2021/01/15, sales
 Al , NaN, unknown,2020-03-18,Straßenbau
Jo,41,70000,3/25/2019,
 Al , NaN, unknown,2020-03-18,Straßenbau
Vi,22, n/a,soon,IT
"""


def test_cleans_staff_csv_and_reports_unparseable_dates(spark, tmp_path, output_dir):
    (tmp_path / "sheet.csv").write_text(STAFF_CSV, encoding="utf-8")
    cleaned_df = staff_csv_cleanup(
        spark, str(tmp_path / "sheet.csv"), output_dir=output_dir
    )
    assert collect_sorted_rows(cleaned_df) == [
        (0, "IDA", 30, 40_000, date(2021, 1, 15), "SALES"),
        (1, "AL", 31, 55_000, date(2020, 3, 18), "STRASSENBAU"),
        (2, "JO", 41, 70_000, date(2019, 3, 25), None),
        (4, "VI", 22, 55_000, None, "IT"),
    ]
    assert read_stored_rows(spark, output_dir, "unreadable_hire_dates") == [(4, "soon")]


def test_free_form_parser_handles_known_and_additional_date_formats(spark, medium_dir):
    known_formats_df = mixed_date_parse(spark, medium_dir).withColumnRenamed(
        "hire_date", "listed"
    )
    joined_rows = (
        free_form_date_parse(spark, medium_dir)
        .join(known_formats_df, "record_id")
        .collect()
    )
    assert all(row.hire_date == row.listed for row in joined_rows if row.listed)
    recovered_flags = [
        row.hire_date is not None for row in joined_rows if row.layout == "invalid"
    ]
    assert sum(recovered_flags) > len(recovered_flags) / 2


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_salary_outlier_trimming_matches_exact_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    salaries = query_tables(
        data_dir,
        f"""SELECT department, list(salary) FROM ({get_sql_spec(fill_missing_by_department)})
            WHERE department IS NOT NULL AND NOT salary_missing GROUP BY department""",
    )
    expected = [
        (department, *reference_sigma_trim(values))
        for department, values in salaries.fetchall()
    ]
    assert_same_rows(salary_outlier_trimming(spark, data_dir), expected)


def test_roster_combine_writes_preview_profile_and_rejects(
    spark, awkward_dir, output_dir
):
    combined_df = roster_combine(spark, awkward_dir, output_dir=output_dir)
    row_count = combined_df.count()
    non_null_age_count = combined_df.filter("age IS NOT NULL").count()
    head_and_tail = read_stored_rows(spark, output_dir, "roster_ends", "row_index")
    assert head_and_tail == [(0,), (1,), (2,), (row_count - 2,), (row_count - 1,)]
    profile = read_stored_rows(spark, output_dir, "roster_profile")
    assert profile[0] == ("age", 1, "double", non_null_age_count, row_count, 4)
    assert read_stored_rows(spark, output_dir, "rejected_roster_files")


def test_converted_and_rejected_values_are_written_to_separate_tables(
    spark, awkward_dir, output_dir
):
    result_df = convert_with_rejects(
        spark, awkward_dir, output_dir=output_dir, type_names=["int"]
    )
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read("rejected_salaries")) == collect_sorted_rows(
        result_df.filter("error IS NOT NULL")
    )
    assert (
        store.read("converted_salaries").count()
        == result_df.filter("error IS NULL").count()
        > 0
    )
