"""Test that first-release reliability shuffles the history once and returns the same rows with or without hot keys."""

import random

import pytest

from seriesmill.analytics.releases import first_release_reliability
from seriesmill.queries.statements import load_statements
from seriesmill.skew.ordering import OrderedGroups
from seriesmill.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    get_query_plan,
    run_sql,
    write_tables,
)

JANUARY, FEBRUARY = "2024-01-01", "2024-02-01"


@pytest.fixture(params=["ordinary", "hot"])
def either_path(request):
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


def history(spark, rows):
    return make_df(spark, "raw_observations", [(i, *row) for i, row in enumerate(rows)])


def test_reshuffles_only_releases_and_changes(spark, monkeypatch):
    plans = []
    row_counts = []
    df_class = type(spark.range(0))
    original_of = OrderedGroups.of
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        OrderedGroups,
        "of",
        lambda df, *args: row_counts.append(df.count()) or original_of(df, *args),
    )
    single_version_rows = [
        ("A", f"{year}-01-01", "1", timestamp_at(0)) for year in range(1900, 2000)
    ]
    confirmed_rows = [("A", JANUARY, "2", timestamp_at(second)) for second in range(50)]

    assert_same_rows(
        first_release_reliability(history(spark, single_version_rows + confirmed_rows)),
        [("A", 1, 0, 0.0, 0.0, 0)],
    )
    assert "".join(plans).count("Exchange") == 1
    assert row_counts == [2]


def test_revised_withdrawn_and_restored_values_match_sql(spark, either_path, tmp_path):
    choice = random.Random(0).choice
    dates = [f"2024-01-{day}" for day in range(10, 33)]
    rows = [
        (
            i,
            choice("AAAABCD"),
            choice(dates),
            choice("1123."),
            timestamp_at(choice(range(12))),
        )
        for i in range(900)
    ]
    data_dir = write_tables(tmp_path, {"raw_observations": rows + rows[::7]})
    expected = run_sql(data_dir, load_statements()["first_release_reliability"])
    assert_same_rows(
        first_release_reliability(Tables(spark, data_dir).history()), expected
    )


def test_handles_null_series_ids_dates_values_and_timestamps(spark, either_path):
    def make_revised_rows(series_id):
        return [
            (series_id, FEBRUARY, "6", timestamp_at(1)),
            (series_id, FEBRUARY, "4", timestamp_at(2)),
        ]

    rows = [
        *(
            *make_revised_rows(None),
            (None, JANUARY, "5", timestamp_at(0)),
            (None, None, "1", timestamp_at(0)),
        ),
        *(*make_revised_rows("timeless"), ("timeless", JANUARY, "5", None)),
        *(
            *make_revised_rows("withdrawn"),
            ("withdrawn", JANUARY, "5", timestamp_at(0)),
            ("withdrawn", JANUARY, None, timestamp_at(3)),
        ),
        *(
            *make_revised_rows("never released"),
            ("never released", FEBRUARY, "9", None),
        ),
    ]
    assert_same_rows(
        first_release_reliability(history(spark, rows)),
        [
            (None, 1, 1, -2.0, 2.0, 1),
            ("timeless", 1, 1, -2.0, 2.0, 1),
            ("withdrawn", 1, 1, -2.0, 2.0, 0),
        ],
    )


def test_empty_history_returns_no_releases(spark):
    assert first_release_reliability(history(spark, [])).isEmpty()
