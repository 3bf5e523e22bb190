"""Query tests on small inputs with hand-computed expected rows. All summaries are synthetic."""

import json
from datetime import date, datetime

import pytest

from seriesmill.queries.listing import all_queries
from tests.support import assert_same_rows, timestamp_at, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (f"2024-0{month}-01" for month in (1, 2, 3, 4))
NEW_YEAR = datetime(2025, 1, 1)


def history(*rows):
    """Build raw observation rows from ``(series_id, date, value, fetched_at)``, with record IDs starting at 1."""
    return [(record_id, *row) for record_id, row in enumerate(rows, start=1)]


def month(offset: int) -> date:
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def make_monthly_observations(series_id, values):
    return [
        (series_id, str(month(offset)), str(value), timestamp_at(0))
        for offset, value in enumerate(values)
    ]


def make_catalog_row(series_id, units=None, frequency=None, adjustment=None):
    return (
        series_id,
        series_id,
        f"About {series_id}",
        units,
        frequency,
        adjustment,
        timestamp_at(0),
    )


def make_document(document_id, *values):
    return (
        document_id,
        "GDP",
        ("GDP", "Output", None, None, None),
        [(JANUARY, value) for value in values],
        9,
        timestamp_at(0),
    )


def make_model_call(call_id, seconds, response, summary_id=None, document_id=None):
    return (
        call_id,
        summary_id,
        document_id,
        "small",
        timestamp_at(seconds),
        response,
        None,
    )


def make_metadata_payload(payload_id, seconds, **fields):
    return (
        payload_id,
        "A",
        "metadata",
        1,
        timestamp_at(seconds),
        200,
        json.dumps({"seriess": [fields]}),
        None,
    )


CASES = {
    "check_summaries": (
        {
            "series_documents": [make_document(1, 1204.46, -3.0)],
            "model_calls": [
                make_model_call(
                    1,
                    0,
                    "In 2024 gdp stood at 1,204.5 crowns, after a reading of -3.00 before.",
                    document_id=1,
                ),
                make_model_call(2, 0, "It was 1204.4, then 3.0.", document_id=1),
                make_model_call(3, 0, "", document_id=1),
                make_model_call(4, 0, "No such document.", document_id=2),
            ],
        },
        [(1, 1, True, True, 2, 0, True), (2, 1, False, False, 2, 2, False)],
    ),
    "request_time_values": (
        {
            "fetch_requests": [
                (1, "a", 1, timestamp_at(9)),
                (2, "a", 1, timestamp_at(10)),
                (3, "A", 1, timestamp_at(25)),
                (4, " A", 1, timestamp_at(25)),
            ],
            "raw_observations": history(
                ("A", FEBRUARY, "2", timestamp_at(10)),
                ("A", JANUARY, "1", timestamp_at(20)),
                ("A", FEBRUARY, ".", timestamp_at(20)),
                ("A", "2024-13-01", "9", timestamp_at(0)),
                ("A", MARCH, "3", timestamp_at(30)),
            ),
        },
        [
            (1, "A", None, None, None, None),
            (2, "A", 1, month(49), timestamp_at(10), 2.0),
            (3, "A", 3, month(49), timestamp_at(20), None),
        ],
    ),
    "metadata_history": (
        {
            "source_payloads": [
                make_metadata_payload(1, 0),
                make_metadata_payload(2, 1, id="A", title=""),
                make_metadata_payload(3, 2, title="Overruled"),
                make_metadata_payload(4, 2, units=""),
                make_metadata_payload(5, 3, title=None),
                make_metadata_payload(6, 4),
            ]
        },
        [
            ("A", 1, "A", "", None, None, None, timestamp_at(0), timestamp_at(2)),
            ("A", 2, "A", "", "", None, None, timestamp_at(2), timestamp_at(4)),
            ("A", 3, "A", "", None, None, None, timestamp_at(4), None),
        ],
    ),
    # A baseline of 100 with a seasonal spike of 12 each January has a trend of 101.
    "seasonal_patterns": (
        {
            "series_catalog": [
                make_catalog_row("A", None, "Monthly", "Unadjusted"),
                make_catalog_row("B", None, "Monthly", "Adjusted"),
            ],
            "raw_observations": history(
                *make_monthly_observations("A", ([112] + [100] * 11) * 2),
                *make_monthly_observations("B", [1]),
            ),
        },
        [
            (
                "A",
                month(offset),
                value,
                101.0 if 6 <= offset < 18 else None,
                effect,
                101.0,
            )
            for offset, (value, effect) in enumerate(
                ([(112.0, 11.0)] + [(100.0, -1.0)] * 11) * 2
            )
        ],
    ),
    "headline_correlations": (
        {
            "raw_observations": history(
                *make_monthly_observations("A", [0, 1] * 13),
                *make_monthly_observations("B", [5, 0] * 13),
                *make_monthly_observations("C", range(25)),
            )
        },
        [("B", 0, "A", 25, -1.0), ("B", 1, "A", 24, 1.0), ("C", 0, "A", 24, None)],
    ),
    "series_quality": (
        {
            "series_catalog": [make_catalog_row("BARE")],
            "raw_observations": 2
            * history(
                ("A", JANUARY, "junk", timestamp_at(0)),
                ("A", JANUARY, ".", timestamp_at(1)),
                ("A", "2024-02-30", "1e999", timestamp_at(0)),
                ("A", None, None, timestamp_at(0)),
                ("A", MARCH, "3", timestamp_at(0)),
            ),
        },
        [
            ("A", False, 10, 5, 4, 2, 2, 1, month(48), month(50)),
            ("BARE", True, 0, 0, 0, 0, 0, 0, None, None),
        ],
    ),
    "catalog_coverage": (
        {
            "series_catalog": [
                make_catalog_row(*series, "Monthly")
                for series in [("A", "Tons"), ("B", ""), ("C", None)]
            ],
            "raw_observations": history(
                *make_monthly_observations("A", [1, 2, "."]),
                *make_monthly_observations("B", [".", ".", 3]),
                *make_monthly_observations("D", [1]),
            ),
        },
        [
            ("both", "Monthly", "Tons", 1, 0, 2, month(0), month(1)),
            ("both", "Monthly", "N/A", 2, 1, 1, month(2), month(2)),
            ("frequency", "Monthly", "ALL", 3, 1, 3, month(0), month(2)),
            ("total", "ALL", "ALL", 3, 1, 3, month(0), month(2)),
        ],
    ),
    "stale_series": (
        {
            "raw_observations": history(
                *(
                    ("OLD", f"2025-04-{day}", "1", timestamp_at(-1))
                    for day in (10, 20, 21)
                ),
                *(("EDGE", f"2025-05-0{day}", "1", timestamp_at(-1)) for day in (1, 2)),
                ("EDGE", "someday", "1", timestamp_at(5)),
                ("SINGLE", JANUARY, "1", timestamp_at(0)),
            )
        },
        [
            ("OLD", 5.5, date(2025, 4, 21), 41, True, timestamp_at(-1)),
            ("EDGE", 1.0, date(2025, 5, 2), 30, False, timestamp_at(5)),
        ],
    ),
    "suggest_series_ids": (
        {
            "series_catalog": [make_catalog_row("GDP"), make_catalog_row("GNP")],
            "fetch_requests": [
                (n, raw_id, 1, timestamp_at(0))
                for n, raw_id in enumerate("gp GDDP GDX dgp GDP PDG".split())
            ],
        },
        [
            ("GP", "GDP", "insert", "About GDP"),
            ("GP", "GNP", "insert", "About GNP"),
            ("GDDP", "GDP", "delete", "About GDP"),
            ("GDX", "GDP", "replace", "About GDP"),
            ("DGP", "GDP", "swap", "About GDP"),
        ],
    ),
    "join_reports": (
        {
            "series_documents": [
                make_document(1, 5.0),
                make_document(2, 6.0),
                make_document(3),
            ],
            "model_calls": [
                make_model_call(1, 0, "Fine.", None, 1),
                make_model_call(2, 0, "Outdated.", None, 2),
                make_model_call(3, 0, None, None, 2),
            ],
        },
        [
            (1, False, "GDP", "ok", "Fine.", "Output", 9, JANUARY, 5.0),
            (1, True, "GDP", "ok", "Fine.", "Output", 9, JANUARY, 5.0),
            (2, False, "GDP", "failed", None, None, None, None, None),
            (2, True, "GDP", "failed", None, "Output", 9, JANUARY, 6.0),
            (3, False, "GDP", "unanswered", None, None, None, None, None),
            (3, True, "GDP", "unanswered", None, "Output", 9, None, None),
        ],
    ),
    "observations_as_of": (
        {
            "raw_observations": history(
                ("A", "2024-13-45", "1", NEW_YEAR),
                ("A", None, "2", NEW_YEAR),
                ("A", "2024-13-45", "1.0", timestamp_at(0)),
                ("A", "2024-13-45", ".", timestamp_at(1)),
                ("A", "", "9", timestamp_at(0)),
                ("A", "", "2", timestamp_at(0)),
                ("A", JANUARY, "3", timestamp_at(0)),
            )
        },
        [
            ("A", "2024-13-45", 1.0, 1, NEW_YEAR, timestamp_at(1)),
            ("A", "", 2.0, 2, NEW_YEAR, None),
        ],
    ),
    "rolling_statistics": (
        {"raw_observations": history(*make_monthly_observations("A", [1, 1e200]))},
        [
            ("A", month(0), 1, 1.0, 1.0, 1.0, None, None),
            ("A", month(1), 2, 5e199, 1.0, 1e200, 1e200 / 2**0.5, 1e200),
        ],
    ),
    # At first release, March rises relative to January because February is backfilled later.
    # After revision, March falls. April rises in both the first and final releases.
    "first_release_reliability": (
        {
            "raw_observations": history(
                *(
                    ("A", JANUARY, value, timestamp_at(seconds))
                    for seconds, value in [(0, "."), (1, "10"), (9, "14")]
                ),
                *(
                    ("A", MARCH, value, timestamp_at(seconds))
                    for seconds, value in [(1, "12"), (9, "11")]
                ),
                *(
                    ("A", APRIL, value, timestamp_at(seconds))
                    for seconds, value in [(2, "20"), (9, "20")]
                ),
                ("A", FEBRUARY, "0", timestamp_at(5)),
                ("B", JANUARY, "1", timestamp_at(0)),
            )
        },
        [("A", 3, 2, 1.0, 5 / 3, 1)],
    ),
    "model_usage_report": (
        {
            "summary_requests": [(1, timestamp_at(1), None)] * 2,
            "series_documents": [make_document(1)],
            "model_calls": [
                make_model_call(1, -1, None, summary_id=1),
                make_model_call(2, 3, "First.", summary_id=1, document_id=1),
                make_model_call(3, 3, "", summary_id=1),
                make_model_call(4, 7, "Second.", summary_id=9, document_id=1),
                make_model_call(5, 8, "Nobody's."),
            ],
        },
        [
            (date(2025, 5, 31), "small", 1, 1, 0, 0, 0, 0, None, None),
            (date(2025, 6, 1), "small", 4, 1, 1, 2, 1, 1, 2_000_000, 7_000_000),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, (tables, _) in CASES.items()
    }
    return side_by_side(
        lambda name: all_queries()[name](spark, data_dirs[name]).toArrow()
    )


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(request, results, name):
    assert_same_rows(results[request.node.nodeid].result(), CASES[name][1])
