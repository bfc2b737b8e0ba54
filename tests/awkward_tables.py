"""Generate small test tables made up almost entirely of edge cases.

All names, addresses and malformed files are synthetic. Values are sampled from small pools, so key
collisions, orphaned foreign keys and null-to-null comparisons are frequent.
"""

from __future__ import annotations

import json
import random
from datetime import datetime

from tallyloom.schemas import CUSTOMERS, EMPLOYEES, LINE_ITEMS

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

NAMES = [
    *(
        "Ana Reyl",
        "ana reyl",
        " Ana Reyl",
        "Ana Rely",
        "Ann Reil",
        "Bo",
        "B",
        "Zed",
        "",
        " ",
    ),
    *(
        "Strauß",
        "STRAUSS",
        "Émile",
        "霧沢丘",
        "霧沢",
        "😀 Lu",
        "\N{FULLWIDTH TILDE}",
        "NULL",
    ),
    *(
        'Say "hi", Jo',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#5 100%s",
        f"Bo{WIDE_SPACE}",
    ),
]
ADDRESSES = [
    "1 Elm Way",
    "1 ELM WAY ",
    f"{NO_BREAK_SPACE}1 elm way",
    "2 Oak, Flat 3",
    "",
    "\t",
]
PHONES = [
    "+999 (12) 345-67",
    "9991234567",
    "999.765.4321",
    "123456",
    "12-34-56",
    "none",
    "",
    None,
]
COUNTRIES = [
    "Norland",
    " norland",
    f"NORLAND{WIDE_SPACE}",
    "Sudia",
    "unknown",
    "",
    " ",
    None,
]
DEPARTMENTS = [
    "Sales",
    " sales\t",
    "Außendienst",
    "AUSSENDIENST",
    "IT",
    "",
    WIDE_SPACE,
    None,
]
NUMERIC_STRINGS = [
    *(
        "37",
        "+37",
        "037",
        " 41\t",
        f"{NO_BREAK_SPACE}52{WIDE_SPACE}",
        ".5",
        "5.",
        "5.2e4",
        "-7",
    ),
    *(
        "0",
        "-0",
        "-1",
        "-2.5",
        "90",
        "89.9",
        "60",
        "1e30",
        "1e999",
        "9223372036854775808",
        "7\n",
    ),
    *(
        "NaN",
        "-nan",
        "+Inf",
        "infinity",
        "unknown",
        " unknown",
        "n/a",
        "N/A",
        "52,000",
        "41f",
    ),
    *("0x10", "1_000", "٣", ".", "-", "1e", "", " ", None),
]
ISO_DATES = [
    *(
        "2021-03-04",
        "2022-12-31",
        "2024-02-29",
        "2024-08-15",
        "2024-12-31",
        "2025-01-01",
    ),
    *("2025-01-31", "2025-02-01", "0001-01-01", "2023-02-29", "2025-01-32", "2025-1-5"),
    *(
        "2025/01/05",
        " 2025-01-05",
        "2025-01-05\n",
        "2025-01-05T10",
        "0000-01-01",
        "never",
        "",
    ),
]
HIRE_DATES = [
    *(
        "2021/01/15",
        "2020-3-8",
        "3/4/2019",
        f"{WIDE_SPACE}12/31/1999\t",
        "1582-10-10",
        "0001/1/1",
    ),
    *(
        "2/30/2020",
        "13/1/2020",
        "2020-01/02",
        "1/2/20",
        "4 May 2020",
        "2020-01-02 09:00",
    ),
    *("0000-01-01", "tbd", "", " ", None),
]
LONG_DATES = [
    *(
        "April 4, 2016",
        "April 04, 2016",
        "APRIL  4,  2016",
        "may 31, 1999",
        "February 29, 2020",
    ),
    *(
        "February 29, 2021",
        "Apr 4, 2016",
        " April 4, 2016",
        "April 4,2016",
        "May 1, 0000",
        "",
    ),
]
TITLES = [
    *(
        "war and peace",
        "the lord OF the rings",
        "after on",
        " a\tyear-BOOK  of  it ",
        "of",
        "",
    ),
    *(f"ǆungla in{WIDE_SPACE}İZMİR", "ßeta an ΟΔΟΣ", "'tis 2nd", "Zeta", " ", "Vogel"),
]
PUBLISHER_NAMES = [
    "Ozmerath Periodicals",
    "ozmerath periodicals",
    "O'Hara",
    "",
    "New Press",
]
INTEGER_STRINGS = [
    "1",
    "001",
    "+1",
    " 1 ",
    "2",
    "3",
    "7",
    "-1",
    "1.0",
    "E-1",
    "\t1",
    "",
    "9" * 20,
]
REQUEST_KINDS = [
    "publisher",
    "magazine",
    "subscriber",
    "signup",
    "subscription",
    "order",
]
# The last timestamp falls in New York's DST gap.
TIMESTAMPS = [
    datetime(2025, 1, 4, 9, 59, 59),
    datetime(2025, 1, 4, 10),
    datetime(2025, 3, 9, 2, 30),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every declared table. Only the ID constraints are guaranteed to hold."""
    rng = random.Random(seed)
    tables = {
        **_generate_sales_tables(rng),
        **_generate_catalog_tables(rng),
        "intake_requests": _add_duplicates(
            rng, [_generate_request(rng, n) for n in _generate_ids(rng, 500)]
        ),
        "staff_records": _generate_staff_rows(rng),
        "inbound_files": _files(rng),
        "documents": list(
            enumerate([*TITLES, *NAMES, "quiet squall quu qqu Oven dry", None])
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    """Generate ascending IDs with gaps, possibly including zero and negative values."""
    return sorted(rng.sample(range(-2, count * 5 // 4), count))


def _random_foreign_key(rng: random.Random, count: int) -> int | None:
    """Pick a foreign key into ``count`` IDs: usually valid, otherwise null or orphaned."""
    return rng.choice([None, *range(-2, count * 5 // 4 + 3)])


def _random_nullable(rng: random.Random, values: list) -> object:
    return rng.choice([*values, None])


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)


def _generate_sales_tables(rng: random.Random) -> dict[str, list]:
    def sample_values(*pools: list) -> list:
        return [_random_nullable(rng, values) for values in pools]

    prices = [0.0, 0.1, 0.1, 2.5, -1.25, 19.99, 7.0, float("nan"), None]
    quantities = [1, 2, 3, 10, 0, -2, 100_001, -(2**40), None]
    customer_pools = (
        NAMES,
        NAMES,
        ADDRESSES,
        ADDRESSES,
        COUNTRIES,
        ["00501", "A1", ""],
        PHONES,
    )
    lines = [
        (
            n,
            _random_foreign_key(rng, 120),
            _random_foreign_key(rng, 16),
            rng.choice(quantities),
        )
        for n in _generate_ids(rng, 400)
    ]
    return {
        "customers": [
            (n, *sample_values(*customer_pools)) for n in _generate_ids(rng, 40)
        ],
        "employees": [
            (n, *sample_values(NAMES[:3], NAMES[11:17], PHONES))
            for n in _generate_ids(rng, 16)
        ],
        "products": [
            (n, _random_nullable(rng, NAMES), rng.choice(prices))
            for n in _generate_ids(rng, 16)
        ],
        "order_headers": [
            (
                n,
                _random_nullable(rng, ISO_DATES),
                _random_foreign_key(rng, 40),
                _random_foreign_key(rng, 16),
            )
            for n in _generate_ids(rng, 120)
        ],
        "line_items": _add_duplicates(rng, lines),
    }


def _generate_catalog_tables(rng: random.Random) -> dict[str, list]:
    return {
        "publishers": list(zip([1, 2, 4], PUBLISHER_NAMES)),
        "magazines": [
            (n, title, rng.choice([1, 1, 2, 5, None]))
            for n, title in zip(_generate_ids(rng, 6), TITLES)
        ],
        "subscribers": [
            (n, rng.choice(NAMES), rng.choice(ADDRESSES))
            for n in _generate_ids(rng, 48)
        ],
        "subscriptions": [
            (
                n,
                _random_foreign_key(rng, 48),
                _random_foreign_key(rng, 6),
                rng.choice(ISO_DATES),
            )
            for n in _generate_ids(rng, 160)
        ],
    }


def _generate_request(rng: random.Random, request_id: int) -> dict:
    kind = rng.choice([*REQUEST_KINDS * 4, "ORDER", "unknown", None])
    names = {"publisher": PUBLISHER_NAMES, "magazine": TITLES}.get(
        kind, [*NAMES, "Nobody"]
    )
    return {
        "request_id": request_id,
        "requested_at": _random_nullable(rng, TIMESTAMPS),
        "kind": kind,
        "name": _random_nullable(rng, names),
        "address": _random_nullable(rng, ADDRESSES),
        "publisher_name": _random_nullable(rng, [*PUBLISHER_NAMES, "Nobody"]),
        "magazine_name": _random_nullable(rng, [*TITLES, "Nothing"]),
        "subscriber_id": rng.choice([None, 1, 2, 3, 4, 99]),
        "magazine_id": _random_foreign_key(rng, 4),
        "expiration_date": _random_nullable(rng, ISO_DATES[:3]),
        "first_name": _random_nullable(rng, NAMES[:3]),
        "last_name": _random_nullable(rng, NAMES[11:17]),
    }


def _generate_staff_rows(rng: random.Random) -> list[tuple]:
    def generate_row() -> tuple:
        score_pool = rng.choice([NUMERIC_STRINGS, NUMERIC_STRINGS[:16]])
        scores = _random_nullable(
            rng, [rng.choices(score_pool, k=size) for size in range(4)]
        )
        pools = (NUMERIC_STRINGS, NUMERIC_STRINGS, HIRE_DATES, DEPARTMENTS)
        return (
            _random_nullable(rng, NAMES),
            *map(rng.choice, pools),
            _random_nullable(rng, ADDRESSES),
            scores,
        )

    rows = _add_duplicates(rng, [generate_row() for _ in range(150)])
    rows.append((*rows[1][:5], "Elsewhere", None))
    rows.append(("Vi", None, "n/a", None, "Unpaid", None, ["-1"]))
    rng.shuffle(rows)
    return [(n, *row) for n, row in zip(_generate_ids(rng, len(rows)), rows)]


def _files(rng: random.Random) -> list[tuple]:
    one_line_names = [name for name in NAMES if "\n" not in name]
    small_numbers = [str(n) for n in range(12)] * 3 + INTEGER_STRINGS
    feed_pools = {
        "minutes": {"Name": one_line_names[5:], "Date": LONG_DATES},
        "employees": {
            **dict.fromkeys(EMPLOYEES.columns, one_line_names),
            "employee_id": INTEGER_STRINGS,
        },
        "customers": {
            **dict.fromkeys(CUSTOMERS.columns, one_line_names),
            "customer_id": [*INTEGER_STRINGS, "90", "91"],
            "postal_code": ["00501", " 0123", "7", "1e3", ""],
        },
        "line_items": {
            **dict.fromkeys(LINE_ITEMS.columns, small_numbers),
            "line_item_id": [*map(str, range(490, 520)), *INTEGER_STRINGS],
        },
    }
    contents = [
        (feed, _generate_csv(rng, pools))
        for feed, pools in feed_pools.items()
        for _ in range(25)
    ]
    contents += [("roster", _generate_roster(rng)) for _ in range(60)]
    contents += [
        (feed, text)
        for feed in (*feed_pools, "roster")
        for text in (None, None, "", "\n")
    ]
    contents += rng.choices(contents, k=15)
    rng.shuffle(contents)
    return [
        (
            n,
            feed,
            f"{n}.{'json' if feed == 'roster' else 'csv'}",
            datetime(2025, 1, 4),
            content,
        )
        for n, (feed, content) in zip(_generate_ids(rng, len(contents)), contents)
    ]


def _generate_csv(rng: random.Random, pools: dict[str, list[str]]) -> str:
    def format_field(value: str) -> str:
        needs_quotes = "," in value or '"' in value or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    def maybe_corrupt(line: str) -> str:
        malformed = [
            "",
            " ",
            f"{line},",
            line[: len(line) // 2],
            f'{line}"',
            f'"a"b{line}',
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else line

    columns = list(pools)
    if "customer_id" in columns or rng.random() < 0.1:
        rng.shuffle(columns)
    lines = [",".join(columns).upper() if rng.random() < 0.1 else ",".join(columns)]
    for _ in range(rng.randrange(12)):
        lines.append(
            ",".join(format_field(rng.choice(pools[column])) for column in columns)
        )
    line_end = rng.choice(["\n", "\r\n"])
    return line_end.join(map(maybe_corrupt, lines)) + rng.choice(["", line_end])


def _generate_roster(rng: random.Random) -> str:
    size = rng.randrange(4)
    numbers = [28, -1, 61100.5, 1e22, 10**25, None]
    pools = {
        "Name": [*NAMES, None],
        "Age": numbers,
        "City": [*ADDRESSES, None],
        "Salary": numbers,
    }
    document = {
        key: rng.choices(pools[key], k=size) for key in rng.sample(list(pools), 4)
    }
    schema_mismatches = [
        {"Desk": [{"x": 1}]},
        {"Name": [7] * size},
        {"Age": ["28"] * size},
        {"Age": [True] * size},
        {"City": [["x"]] * size},
        {"City": "x"},
        {"Salary": None},
        {"Salary": [1] * (size + 1)},
    ]
    document |= rng.choice([{}] * 12 + schema_mismatches)
    text = json.dumps(
        document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    malformed = [
        text[:-1],
        text * 2,
        f"[{text}]",
        f"{text} x",
        text.replace("Age", "age"),
        "null",
    ]
    malformed += [text.replace('"', "'"), text.replace("28", "NaN"), f"{text[:-1]},}}"]
    return rng.choice([text, f" {text}\n"] * 9 + malformed)
