from contextlib import suppress
from datetime import date, datetime

from tallyloom.plans.staff.hires import branch_hire_dates
from tests.helpers import (
    query_tables,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)

DATE_FORMATS = [
    *(
        "%d.%m.%Y",
        "%d. %m. %Y",
        "%d.%m.%Y %H:%M",
        "%d/%m/%Y",
        "%m/%d/%Y",
        "%d-%m-%Y",
        "%d.%m.%y",
    ),
    *(
        "%d/%m/%y",
        "%Y-%m-%d",
        "%Y.%m.%d",
        "%Y%m%d",
        "%Y-%m-%dT%H:%M:%S",
        "%d-%b-%y",
        "%d %B %Y",
    ),
    *("%B %d, %Y", "%b. %d, %Y", "%m/%d/%y", "%m-%d-%Y"),
]


def parse_candidate_dates(text):
    for date_format in DATE_FORMATS:
        with suppress(ValueError):
            yield datetime.strptime((text or "").strip(), date_format).date()


def test_sample_hire_dates_match_strptime_reference(spark, medium_dir):
    hires = branch_hire_dates(spark, medium_dir).collect()
    [(source_count,)] = query_tables(
        medium_dir, "SELECT count(*) FROM branch_hires"
    ).fetchall()
    assert sum(hire.copies for hire in hires) == source_count
    parseable = [
        (hire, dates)
        for hire in hires
        if (dates := set(parse_candidate_dates(hire.raw_date)))
    ]
    assert len(parseable) > 0.85 * len(hires)
    assert [hire for hire, dates in parseable if hire.hire_date not in dates] == []


def test_infers_day_month_order_separately_for_padded_and_unpadded_dates(
    spark, tmp_path, output_dir
):
    # Synthetic hires: one branch uses dd/MM/yyyy, and a smaller one uses M/d/yyyy.
    raw_dates = [
        *"25/12/2020 26/12/2020 03/04/2020 1/31/2020 3/4/2020 tbd tbd".split(),
        None,
    ]
    data_dir = write_tables(
        tmp_path, branch_hires=[(n, "Jo", d) for n, d in enumerate(raw_dates)]
    )
    inferred_df = branch_hire_dates(spark, data_dir, output_dir=output_dir).filter(
        "status = 'inferred'"
    )
    expected = [(2, date(2020, 4, 3)), (4, date(2020, 3, 4))]
    assert collect_sorted_rows(inferred_df.select("record_id", "hire_date")) == expected
    assert read_stored_rows(
        spark, output_dir, "undated_hires", "record_id", "copies", "reason"
    ) == [
        (5, 2, "hire_date is unreadable"),
        (7, 1, "hire_date is missing"),
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert branch_hire_dates(spark, empty_dir).collect() == []
