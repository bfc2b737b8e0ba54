import random
from datetime import date, datetime, timedelta

from tallyloom.operators.date_inference import infer_dates
from tallyloom.sources.literals import create_df_from_columns

DATE_FORMATS = [
    *("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y", "%d.%m.%Y", "%Y%m%d", "%m/%d/%y", "%y-%m-%d"),
    *("%d %B %Y", "%B %d, %Y", "%d-%b-%y", "%d%b%Y", "%b. %d '%y", "%Y %b %d"),
    *(
        "%A, %d %B %Y at %I:%M %p",
        "%Y-%m-%dT%H:%M:%S.123+02:00",
        "%a %b %d %H:%M:%S UTC %Y",
    ),
]


def inferred(spark, texts):
    df = infer_dates(create_df_from_columns(spark, {"text": texts}, index="n"), "text")
    return [(row.date, row.status) for row in df.orderBy("n").collect()]


def test_parses_mixed_date_formats(spark):
    rng = random.Random(9)
    timestamps = [
        datetime(1960, 1, 1) + timedelta(rng.uniform(0, 30_000)) for _ in range(3000)
    ]
    parsed = inferred(
        spark, [ts.strftime(rng.choice(DATE_FORMATS)) for ts in timestamps]
    )
    assert [day for day, _ in parsed] == [ts.date() for ts in timestamps]


def test_resolves_ambiguous_date_from_similar_rows(spark):
    assert inferred(spark, ["3/4/2019", "25/4/2019"])[0] == (
        date(2019, 4, 3),
        "inferred",
    )
    assert inferred(spark, ["3/4/2019", "4/25/2019"])[0] == (
        date(2019, 3, 4),
        "inferred",
    )


def test_assigns_certain_missing_and_unreadable_statuses(spark):
    certain = ["4/4/2019", "\xa0the 4th of APRIL, 2019"]
    unreadable = [
        "tbd",
        "2/30/2020",
        "2020-13-01",
        "May 2020",
        "1/2/3/4",
        "123456",
        "May May 2020",
    ]
    assert inferred(spark, [*certain, " ", None, *unreadable]) == [
        *[(date(2019, 4, 4), "certain")] * 2,
        *[(None, "missing")] * 2,
        *[(None, "unreadable")] * len(unreadable),
    ]
