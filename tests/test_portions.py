"""Tests that a larger history increases partition count rather than partition size, without changing results."""

import json
import re

import pytest
from pyspark.sql.functions import col, get, input_file_name, spark_partition_id

from seriesmill.models.stand_ins import checksum_model
from seriesmill.operators import observations
from seriesmill.operators.requests import select_series
from seriesmill.plans import refresh
from seriesmill.plans.reports import refresh_reports
from seriesmill.queries.listing import all_queries
from seriesmill.skew.hot_keys import HOT_KEY_ROWS
from seriesmill.skew.portions import ROWS_PER_TASK, KeyPartitioner, get_partition_count
from seriesmill.sources.stored import StoredSource
from seriesmill.sources.tables import Tables
from seriesmill.storage.scratch import checkpointed
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    get_query_plan,
    collect_tuples,
    write_tables,
)

PARTITION_ROWS = 1000
DATES = [f"{year}-01-01" for year in range(2000, 2025)]


@pytest.fixture
def long_tables(setting, tmp_path_factory):
    """Set a small target partition size and return a function that writes yearly series and their requests.

    ``revisions`` adds that many extra records for the first date of the first series.
    """
    setting(ROWS_PER_TASK, PARTITION_ROWS)

    def write(num_series: int, revisions: int = 0) -> str:
        series_ids = [f"S{i}" for i in range(num_series)]
        keys = [
            (series_id, obs_date) for series_id in series_ids for obs_date in DATES
        ] + [(series_ids[0], DATES[0])] * revisions
        tables = {
            "raw_observations": [
                (i, *key, str(i % 17), timestamp_at(0)) for i, key in enumerate(keys)
            ],
            "fetch_requests": [
                (i, series_id, 1, timestamp_at(0))
                for i, series_id in enumerate(series_ids)
            ],
            "series_catalog": [
                (series_id, series_id, series_id, None, None, None, timestamp_at(0))
                for series_id in series_ids
            ],
        }
        return write_tables(tmp_path_factory.mktemp("long"), tables)

    return write


@pytest.fixture
def assert_unchanged_by_dividing(spark, awkward_dir, hot_keys, setting):
    def compare(name: str) -> None:
        expected = collect_tuples(all_queries()[name](spark, awkward_dir))
        setting(ROWS_PER_TASK, Tables(spark, awkward_dir).history().count() // 5)
        assert expected
        assert_same_rows(all_queries()[name](spark, awkward_dir), expected)

    return compare


def partition_sizes(df) -> list[int]:
    return [
        size
        for _, size in checkpointed(df).groupBy(spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("series", [120, 480])
def test_resampling_shuffles_once_with_bounded_partition_size(
    spark, long_tables, series
):
    resampled_df = all_queries()["resample_series"](spark, long_tables(series))
    assert get_query_plan(resampled_df).count("Exchange") == 1
    sizes = partition_sizes(resampled_df.where("grain = 'year'"))
    assert sum(sizes) == series * len(DATES) and max(sizes) < 1.5 * PARTITION_ROWS


def test_heavily_revised_date_is_preaggregated_before_shuffle_by_series(
    spark, long_tables
):
    points_df = observations.points(
        Tables(spark, long_tables(120, revisions=20_000)).history()
    )
    assert get_query_plan(points_df).count("Exchange") == 2
    assert collect_tuples(
        points_df.where(f"series_id = 'S0' AND obs_date = '{DATES[0]}'").select("value")
    ) == [(22_999 % 17,)]
    assert points_df.count() == 120 * len(DATES)


def test_series_exceeding_partition_size_is_preaggregated_despite_small_row_share(
    spark, long_tables, setting
):
    setting(HOT_KEY_ROWS, 50)
    points_df = observations.points(
        Tables(spark, long_tables(480, revisions=1500)).history()
    )
    assert get_query_plan(points_df).count("Exchange") == 2
    assert collect_tuples(
        points_df.where(f"series_id = 'S0' AND obs_date = '{DATES[0]}'").select("value")
    ) == [(13_499 % 17,)]
    assert points_df.count() == 480 * len(DATES)


@pytest.mark.parametrize("settle", [observations.points, observations.current_rows])
def test_high_partition_count_uses_two_stage_shuffle_to_avoid_buffering_file_splits(
    spark, long_tables, setting, settle
):
    history = Tables(spark, long_tables(120, revisions=30)).history()
    expected = collect_tuples(settle(history))
    setting(ROWS_PER_TASK, 15)
    deduplicated_df = settle(history)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(series_id#\d+, (\d+)\)",
        get_query_plan(deduplicated_df),
    )
    assert list(map(int, partition_counts)) == [
        get_partition_count(spark, history.count()),
        200,
    ]
    assert_same_rows(deduplicated_df, expected, tolerance=0)


@pytest.mark.parametrize("name", ["resample_series", "fill_missing_values"])
def test_repartitioning_preserves_points(assert_unchanged_by_dividing, name):
    assert_unchanged_by_dividing(name)


@pytest.mark.parametrize("series", [120, 480])
def test_forecast_has_bounded_partition_size(spark, long_tables, series):
    sizes = partition_sizes(
        all_queries()["forecast_next_values"](spark, long_tables(series))
    )
    assert sum(sizes) == series and max(sizes) * len(DATES) < 1.5 * PARTITION_ROWS


def test_forecast_sorts_once(spark, long_tables, monkeypatch):
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    assert all_queries()["forecast_next_values"](spark, long_tables(120)).count() == 120
    assert [plan.count("Sort [") for plan in plans] == [1]


def test_repartitioning_preserves_forecasts(assert_unchanged_by_dividing):
    assert_unchanged_by_dividing("forecast_next_values")


@pytest.mark.parametrize("series", [120, 480])
def test_select_series_deduplicates_with_bounded_partition_size(
    spark, long_tables, series
):
    selected_df = all_queries()["select_series"](spark, long_tables(series))
    _, pre_shuffle_plan = get_query_plan(selected_df).split(
        "Exchange hashpartitioning(record_id"
    )
    assert "HashAggregate(keys=[record_id" not in pre_shuffle_plan
    sizes = partition_sizes(selected_df)
    assert sum(sizes) == series * len(DATES) and max(sizes) < 1.5 * PARTITION_ROWS


def test_requests_too_large_to_broadcast_are_joined_with_bounded_partition_size(
    spark, long_tables, setting, monkeypatch
):
    monkeypatch.setattr("seriesmill.skew.joins.MAX_BROADCAST_BYTES", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = Tables(spark, long_tables(120, revisions=20_000))
    sizes = partition_sizes(select_series(tables.history(), tables.requests()))
    assert sum(sizes) == 23_000 and max(sizes) < 4 * PARTITION_ROWS


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_repartitioning_preserves_selected_records(
    assert_unchanged_by_dividing, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("seriesmill.skew.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    assert_unchanged_by_dividing("select_series")


@pytest.mark.parametrize("series", [120, 480])
def test_merge_writes_with_bounded_partition_size(spark, long_tables, series):
    merged_df = all_queries()["merge_observations"](spark, long_tables(series))
    sizes = [size for _, size in merged_df.groupBy(input_file_name()).count().collect()]
    assert sum(sizes) == series * len(DATES) and max(sizes) < 1.5 * PARTITION_ROWS


def test_partitioned_incremental_merge_commits_only_changed_rows(
    spark, long_tables, out
):
    for revisions in (0, 20_000):
        tables = Tables(spark, long_tables(120, revisions))
        assert refresh.merge_observations(
            tables.history(), tables.payloads(), out
        ).count() == 120 * len(DATES)
    changes_df = refresh.history_table(spark, out).written_since(1)
    assert collect_tuples(changes_df.select("series_id", "date_raw", "record_id")) == [
        ("S0", DATES[0], 22_999)
    ]


def test_repartitioning_preserves_merge_results(assert_unchanged_by_dividing):
    assert_unchanged_by_dividing("merge_observations")


def test_current_rows_deduplicates_with_bounded_partition_size(spark, long_tables):
    sizes = partition_sizes(
        observations.current_rows(
            Tables(spark, long_tables(480, revisions=20_000)).history()
        )
    )
    assert sum(sizes) == 480 * len(DATES) and max(sizes) < 1.5 * PARTITION_ROWS


def test_initial_refresh_avoids_redundant_checkpoints_and_shuffles(
    spark, long_tables, monkeypatch
):
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    assert all_queries()["refresh_reports"](spark, long_tables(120)).count() == 120

    shuffles = [
        line
        for df in checkpointed_dfs
        for line in get_query_plan(df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any(" date#" in line for line in shuffles)
    assert sum("summary" in df.columns for df in checkpointed_dfs) == 1


def test_initial_refresh_profiles_history_once(spark, long_tables, monkeypatch):
    profiled_inputs = []
    build_partitioner = KeyPartitioner.of
    monkeypatch.setattr(
        KeyPartitioner,
        "of",
        lambda df, key: profiled_inputs.append(df.inputFiles())
        or build_partitioner(df, key),
    )
    assert (
        all_queries()["refresh_reports"](
            spark, long_tables(120, revisions=20_000)
        ).count()
        == 120
    )

    assert (
        sum(
            any("raw_observations" in path for path in files)
            for files in profiled_inputs
        )
        == 1
    )
    assert not any("/history/" in path for files in profiled_inputs for path in files)


def test_partitioner_resizes_for_subset_or_aggregated_table(spark, setting):
    setting(ROWS_PER_TASK, PARTITION_ROWS)
    partitioner = KeyPartitioner("id", 300, col("id") == 0)
    expected_tasks = get_partition_count(spark, 30_000)
    subset = partitioner.for_part(spark.range(30_000))
    skewed, unskewed = (
        partitioner.for_reduced(spark, 30_000, hot_rows) for hot_rows in (20_000, 25)
    )

    assert (subset.tasks, skewed.tasks, unskewed.tasks) == (
        expected_tasks,
        expected_tasks,
        expected_tasks,
    )
    assert (
        subset.is_hot is partitioner.is_hot
        and skewed.is_hot is partitioner.is_hot
        and unskewed.is_hot is None
    )


def test_partitioned_refresh_handles_nulls_duplicates_and_payload_only_hot_key(
    spark, out, hot_keys, setting
):
    setting(ROWS_PER_TASK, 50)
    catalog = make_df(
        spark,
        "series_catalog",
        [
            (series_id, series_id, series_id, None, None, None, timestamp_at(0))
            for series_id in "ABC"
        ],
    )
    rows = [
        (1, "A", None, "1", timestamp_at(0)),
        (2, "A", "2024", None, timestamp_at(0)),
        (3, None, "2024", "3", timestamp_at(0)),
    ]
    body = json.dumps(
        {
            "observations": [
                {"date": str(year), "value": "7"} for year in range(1700, 2000)
            ]
        }
    )
    payloads = make_df(
        spark,
        "source_payloads",
        [(1, "B", "observations", 1, timestamp_at(1), 200, body, None)] * 2,
    )

    source = StoredSource(catalog, make_df(spark, "raw_observations", rows * 2))
    reports = refresh_reports(source, payloads, out, checksum_model())
    assert_same_rows(
        reports.select(
            "series_id", "action", "observation_count", get("basis.window", 0)["date"]
        ),
        [
            ("A", "reused", 2, "2024"),
            ("B", "rewritten", 100, "1999"),
            ("C", "reused", 0, None),
        ],
    )


def test_initial_refresh_without_observations_reports_catalog_series(spark, out):
    catalog = make_df(
        spark, "series_catalog", [("A", "A", "A", None, None, None, timestamp_at(0))]
    )
    source = StoredSource(catalog, make_df(spark, "raw_observations", []))
    reports = refresh_reports(
        source, make_df(spark, "source_payloads", []), out, checksum_model()
    )
    assert collect_tuples(
        reports.select("series_id", "action", "observation_count")
    ) == [("A", "reused", 0)]


@pytest.mark.parametrize("name", ["refresh_reports", "top_observations"])
def test_repartitioning_preserves_reports(assert_unchanged_by_dividing, name):
    assert_unchanged_by_dividing(name)
