"""Small input tables covering edge cases: nulls, duplicates, ties, wrong types and a hot key with a third of the rows.

All data, including credentials and malformed bodies, is synthetic.
"""

import json
import math
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

HOT = "HOT"
SERIES_IDS = [
    "DAY",
    "WEEK",
    "MONTH",
    "MONTH_2",
    "QUARTER",
    "YEAR",
    "FLAT",
    "ONE",
    "ZERO",
    "ÉTÉ",
    "物価1",
    "𝐀𝐁",
    "OLD",
]

RAW_SERIES_IDS = [
    None,
    "",
    " ",
    "\t\n",
    "\xa0",
    "\x85",
    "--",
    " hot",
    "HOT\n",
    "\ufeffday\u3000",
    "a\u200b",
    "é",
    "e\u0301",
]
RAW_SERIES_IDS += ["hot", "été", "A" * 100, "A" * 101, " " * 101, "HOT@1", "NONE"]
RAW_SERIES_IDS += ["HO", "HOOT", "OHT", "HAT", "MONTH_", "𝐁𝐀"]

EDGE_CASE_DATES = [
    None,
    "",
    "2024-3-7",
    "2024-10",
    " 2024-01-01",
    "2024-01-01\n",
    "2023-02-29",
    "0000-01-01",
    "2024-13-01",
]
EDGE_CASE_DATES += ["2024-01-01T00:00:00", "２０２４-01-01", "😀", "￮"]
EDGE_CASE_VALUES = [
    None,
    ".",
    " .",
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "1,204.5",
    "12d",
    "0x1p3",
    "1_0",
    "١٢",
    "−2",
]
EDGE_CASE_VALUES += ["5.", ".5", "+7", "-0", "\t3.5\n", "1E3", "1e-999", "0"]
EDGE_CASE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    0.0625,
    2.0005,
    999.9995,
    -1234.5,
    -0.0004,
    -0.0005,
    5e-05,
]
EDGE_CASE_DOUBLES += [
    0.0001,
    1e7,
    31415926.5,
    9999999999999998.0,
    1e16,
    2.5e16,
    2e23,
    -1.5e300,
    5e-324,
    0.1 + 0.2,
]

MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"seriess": [',
    '{"data": {}} x',
    "{'data': {}}",
    "[]",
    '"text"',
    "null",
    "7",
]
ERRORS = [
    None,
    "",
    "reset",
    "GET /series?API_KEY=made-up_1&x=1 api_key=madeup2",
    "api_key=",
]
ERRORS += ["api key", "Invalid", "API key"]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    at_least_once_tables = {
        "fetch_requests": _generate_requests(rng),
        "source_payloads": _generate_payloads(rng),
        "raw_observations": _history(rng),
        "summary_requests": _generate_summary_requests(rng),
        "api_responses": _generate_responses(rng),
    }
    unique_tables = {
        "series_catalog": _generate_catalog(),
        "series_documents": _generate_documents(rng),
        "model_calls": _generate_model_calls(rng),
    }
    all_tables = {
        name: rows + rng.sample(rows, len(rows) // 8)
        for name, rows in at_least_once_tables.items()
    } | unique_tables
    return {name: rng.sample(rows, len(rows)) for name, rows in all_tables.items()}


def _add_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start=-3)]


def _random_timestamp(rng: Random) -> datetime:
    """Return a timestamp near a year boundary, a DST transition or a fetch cutoff. Ties are common."""
    start = rng.choice(
        [
            datetime(2024, 12, 31, 23, 55),
            datetime(2025, 3, 9, 1, 55),
            datetime(2025, 6, 7, 23, 55),
        ]
    )
    return start + timedelta(
        seconds=rng.choice([0, 0.000001, 0.5, 30, 299, 300, 300.000001, 600, 901, 4000])
    )


def _random_series_id(rng: Random) -> str:
    return HOT if rng.random() < 1 / 3 else rng.choice(SERIES_IDS)


def _generate_requests(rng: Random) -> list[tuple]:
    requested_ids = (
        RAW_SERIES_IDS
        + [f"p{index}" for index in range(80)]
        + [_random_series_id(rng) for _ in range(150)]
    )
    return _add_row_ids(
        (series_id, rng.choice([1, 1, 2, 3]), _random_timestamp(rng))
        for series_id in requested_ids
    )


def _generate_payloads(rng: Random) -> list[tuple]:
    valid_entries = [
        {},
        {"id": ""},
        {"id": "X", "title": 'A "b"\n\\é', "units": None},
        {"units": "", "more": [1]},
    ]
    invalid_entries = [
        {"title": None},
        {"id": 1},
        {"units": 3},
        {"frequency": []},
        None,
        "x",
        [],
    ]
    valid_metadata = [
        json.dumps({"seriess": [entry, {"title": None}]}, indent=1)
        for entry in valid_entries
    ]
    metadata = valid_metadata + [
        json.dumps({"seriess": [entry]}) for entry in invalid_entries
    ]
    metadata += [
        json.dumps({"seriess": entries}) for entries in (None, [], {}, "", "[]", 0)
    ] + ['{"Seriess": [{}]}']

    def generate_valid_records() -> list[dict]:
        days = [f"2024-{month:02d}-01" for month in range(1, 13)] + EDGE_CASE_DATES[1:]
        values = [*EDGE_CASE_VALUES, 1, 2.5, 12345678.9, 1e22, True, [1], {"a": 1}]
        length = rng.choice([3, 130])
        records = [
            {"date": rng.choice(days), "value": rng.choice(values)}
            for _ in range(length)
        ]
        return [*records, {"value": "1"}]

    invalid_records = [
        [{"date": "x"}],
        [{"date": None, "value": "1"}, {}],
        [{"date": 5, "value": 1}],
        [None],
        ["x"],
        [[]],
    ]
    observation_cases = [
        [],
        None,
        {},
        "x",
        3,
        *invalid_records,
        *(generate_valid_records() + invalid for invalid in invalid_records),
    ]
    observation_cases += [generate_valid_records() for _ in range(12)]
    observations = [
        json.dumps({"observations": records}) for records in observation_cases
    ] + ["{}"]

    calls = [
        (f"P{index}", "metadata", 200, body)
        for index, body in enumerate(metadata + MALFORMED_BODIES)
    ]
    for index, body in enumerate(observations + MALFORMED_BODIES, start=len(calls)):
        calls += [
            (f"P{index}", "metadata", 299, valid_metadata[2]),
            (f"P{index}", "observations", 200, body),
        ]
    for _ in range(200):
        kind = rng.choice(["metadata"] * 5 + ["observations"] * 5 + ["other"])
        body = rng.choice(
            valid_metadata * 6 + metadata if kind == "metadata" else observations
        )
        calls.append(
            (
                _random_series_id(rng),
                kind,
                rng.choice([200] * 10 + [None, 199, 300, 404, 429]),
                body,
            )
        )
    return _add_row_ids(
        (
            series_id,
            kind,
            rng.choice([1, 1, 2]),
            _random_timestamp(rng),
            http_status,
            body,
            rng.choice(ERRORS),
        )
        for series_id, kind, http_status, body in calls
    )


def _history(rng: Random) -> list[tuple]:
    months = [
        date(year, month, 1) for year in range(2021, 2025) for month in range(1, 13)
    ]
    seasonal_values = [100 + 10 * math.sin(day.month) + rng.random() for day in months]

    def generate_random_walk(days: list[date]) -> list[tuple]:
        steps = [rng.gauss(0, 1) * rng.choice([1] * 30 + [12, 400]) for _ in days]
        return [
            (day, 50 + sum(steps[:index]))
            for index, day in enumerate(days)
            if rng.random() < 0.9
        ]

    series = {
        HOT: generate_random_walk(
            [date(2021, 1, 1) + timedelta(days=5 * index) for index in range(300)]
        ),
        "DAY": generate_random_walk(
            [
                date(year, 2, 18) + timedelta(days=index)
                for year in (2023, 2024, 2025)
                for index in range(20)
            ]
        ),
        "WEEK": generate_random_walk(
            [date(1969, 6, 1) + timedelta(weeks=index) for index in range(70)]
        ),
        "MONTH": list(zip(months, seasonal_values)) + [(date(2022, 5, 15), 1.0)],
        "MONTH_2": [(day, 3 * value) for day, value in zip(months, seasonal_values)],
        "ÉTÉ": generate_random_walk(months),
        "QUARTER": generate_random_walk(months[::3]),
        "YEAR": generate_random_walk([date(year, 1, 1) for year in range(1990, 2025)]),
        "FLAT": [(day, 7.0) for day in months],
        "ONE": [(months[0], 1.0)],
        "ZERO": list(zip(months, [0.0, -2.0, 0.0, 3.0])),
        "OLD": [
            (date(1, 1, 1), 1.0),
            (date(1582, 10, 10), 3.0),
            (date(9999, 12, 31), 2.0),
        ],
        "UNLISTED": generate_random_walk(months[:5]),
    }
    rows = [
        (series_id, day.isoformat(), f"{value:.3f}")
        for series_id, points in series.items()
        for day, value in points
    ]
    revision_candidates = [row for row in rows if row[0] in (HOT, "DAY", "WEEK")]
    rows += [
        (*row[:2], rng.choice([row[2], ".", "1.5"]))
        for row in rng.sample(revision_candidates, 90)
    ]
    rows += [
        (HOT, "2024-03-19", rng.choice(["1", "1.0", "2", ".", "junk"]))
        for _ in range(60)
    ]
    rows += [
        ("物価1", day, rng.choice(EDGE_CASE_VALUES)) for day in EDGE_CASE_DATES * 2
    ] + [("𝐀𝐁", "2024-01-01", ".")]
    rows += [
        ("VALUES", day.isoformat(), value)
        for day, value in zip(months, EDGE_CASE_VALUES)
    ]
    return _add_row_ids(
        (*row, _random_timestamp(rng)) for row in rng.sample(rows, len(rows))
    )


def _generate_catalog() -> list[tuple]:
    frequencies = [
        "Daily",
        "weekly, at close",
        "Monthly",
        "Monthly",
        "Quarterly",
        "Annual",
        "Monthly",
        "Annual",
    ]
    frequencies += ["", "Monthly", None, "ALL", "Annual"]
    rows = [
        (
            series_id,
            series_id,
            f"Title of {series_id}",
            [None, "", "Tonnes"][index % 3],
            frequency,
            "Unadjusted",
        )
        for index, (series_id, frequency) in enumerate(
            zip(SERIES_IDS, frequencies, strict=True)
        )
    ]
    rows += [
        (HOT, "", "", "100%s", "DAILY", None),
        ("EMPTY", HOT, "", None, None, None),
    ]
    rename_chain = [f"C{index * 7 % 23}" for index in range(23)]
    renames = [
        *pairwise([*rename_chain, HOT]),
        *pairwise(["L0", "L1", "L2", "L3", "L1"]),
        *pairwise(["M1", "M2", "M1"]),
    ]
    renames += [("D1", "D2"), ("D2", "AWAY"), ("D3", "AWAY")]
    rows += [
        (old_id, new_id, " ", "Ratio", None, "Adjusted") for old_id, new_id in renames
    ]
    duplicate_candidates = [
        ("T1", "T1", "Twin", None),
        ("T2", "L0", "\ufeffTWIN\xa0", ""),
        ("T3", "", "twin ", " "),
    ]
    duplicate_candidates.append(("T4", "", "Twin", "other units"))
    rows += [(*candidate, None, None) for candidate in duplicate_candidates]
    return [(*row, datetime(2025, 6, 8)) for row in rows]


def _generate_documents(rng: Random) -> list[tuple]:
    def random_observation() -> tuple | None:
        day = rng.choice(
            [None, "", *(f"2023-{month:02d}-01" for month in range(1, 13))]
        )
        return None if rng.random() < 0.03 else (day, rng.choice(EDGE_CASE_DOUBLES))

    series_info_cases = [
        None,
        (None,) * 5,
        ("",) * 5,
        ("ID", 'Café "50%s"\n\\ 📈', " ", "Monthly", None),
    ]
    observation_cases = [
        None,
        [],
        [None],
        *(
            [random_observation() for _ in range(length)]
            for length in (1, 9, 10, 11, 20, 21, 60, 1200)
        ),
    ]
    observation_cases.append([("2023-01-01", value) for value in EDGE_CASE_DOUBLES])
    return _add_row_ids(
        (
            _random_series_id(rng),
            rng.choice(series_info_cases),
            observations,
            rng.choice([None, 0, 7]),
            _random_timestamp(rng),
        )
        for observations in observation_cases * 5
    )


def _generate_summary_requests(rng: Random) -> list[tuple]:
    series_info = {"id": "A", "title": "Café 📈 50%s", "units": None, "frequency": 4}
    entries = [
        {"date": f"2023-{month:02d}-01", "value": 1000.5 * month}
        for month in range(1, 14)
    ]
    edge_case_entries = [
        {},
        {"date": None, "value": None},
        {"date": "", "value": "."},
        {"date": "x", "value": 3},
    ]
    observation_cases = [
        [],
        entries,
        edge_case_entries,
        [*entries[:10], None],
        [*entries[:9], None],
        [1.5],
        None,
        {},
        "x",
    ]
    data = [
        {"series_info": series_info, "observations": observations}
        for observations in observation_cases
    ]
    data += [{"series_info": info, "observations": []} for info in ({}, None, [], "x")]
    data += [
        {},
        {"series_info": {}},
        {"observations": None},
        {"Series_Info": {}, "observations": []},
    ]
    data += [None, [], "{}", 1]
    data += [
        {
            "inner": data[0],
            "text": 'a "}" \n 📈 %s',
            "none": None,
            "numbers": [25000.0, 1e-7, 10**30],
        }
    ]
    bodies = [
        json.dumps({"data": item}, indent=rng.choice([None, 1]), ensure_ascii=False)
        for item in data
    ]
    bodies += [json.dumps({"data": item, "also": {"a": 1}}) for item in data] + [
        '{"Data": {}}',
        *MALFORMED_BODIES,
    ]
    return _add_row_ids(
        (_random_timestamp(rng), body) for body in bodies + [bodies[1]] * 28
    )


def _generate_model_calls(rng: Random) -> list[tuple]:
    responses = [
        None,
        "",
        " ",
        "short data",
        "x" * 50,
        'hot "économie"\n' * 4,
        "1" * 60 + " 3.1.4 1,2,3.50",
    ]
    responses += [
        "The economic figures are 0.06, 0.063, -1,234.5, 1,234.5, 2.00 and 999.9995, not 7.7 or 12."
    ]

    def random_foreign_key() -> int | None:
        return rng.choice([None, 2, rng.randrange(-3, 100)])

    return _add_row_ids(
        (
            random_foreign_key(),
            random_foreign_key(),
            "model",
            _random_timestamp(rng),
            rng.choice(responses),
            rng.choice([None] * 12 + ERRORS),
        )
        for _ in range(400)
    )


def _generate_responses(rng: Random) -> list[tuple]:
    values = [None, "", " a\n", 0, [], [{"msg": "x"}], {}, False]
    bodies = [
        json.dumps({key: value}) for key in ("summary", "detail") for value in values
    ] + ['""', *MALFORMED_BODIES]
    return _add_row_ids(
        (endpoint, _random_timestamp(rng), http_status, body)
        for endpoint in ("fetch", "summarize")
        for http_status in (200, 404)
        for body in bodies
    )
