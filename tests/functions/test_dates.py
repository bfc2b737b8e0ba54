from datetime import date, timedelta

from tallyloom.functions.dates import iso_date, long_date, long_date_text, mixed_date
from tests.helpers import evaluate_column_function


def test_iso_date_requires_valid_date_in_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01",
        "0000-01-01",
        "",
    ]
    assert evaluate_column_function(spark, iso_date, ["2024-02-29", *invalid]) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]


def test_mixed_date_parses_three_numeric_formats(spark):
    texts = [
        "2019/3/04",
        "\xa02019-03-4 ",
        "3/4/2019",
        "3/4/19",
        "13/4/2019",
        "2019-3/4",
        None,
    ]
    assert (
        evaluate_column_function(spark, mixed_date, texts)
        == [date(2019, 3, 4)] * 3 + [None] * 4
    )


def test_mixed_date_can_be_restricted_to_one_format(spark):
    dates = evaluate_column_function(
        spark, lambda text: mixed_date(text, ["ymd_slash"]), ["2019/3/4", "3/4/2019"]
    )
    assert dates == [date(2019, 3, 4), None]


def test_long_date_requires_full_month_name_and_no_padding(spark):
    valid = ["March 8, 1981", "MARCH  08,  1981"]
    invalid = [
        "Mar 8, 1981",
        " March 8, 1981",
        "March 8,1981",
        "February 30, 1981",
        "March 8, 81",
    ]
    assert (
        evaluate_column_function(spark, long_date, valid + invalid)
        == [date(1981, 3, 8)] * 2 + [None] * 5
    )


def test_long_date_text_zero_pads_day_and_round_trips(spark):
    assert evaluate_column_function(spark, long_date_text, [date(1981, 3, 8)]) == [
        "March 08, 1981"
    ]
    dates = [date.min + timedelta(offset) for offset in range(0, 3_652_000, 997)]
    assert (
        evaluate_column_function(
            spark, lambda day: long_date(long_date_text(day)), dates
        )
        == dates
    )
