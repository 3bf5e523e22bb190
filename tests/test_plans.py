"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

import pytest

from seriesmill.operators.payloads import (
    check_records,
    decode_observations,
    judge_payloads,
    sound_payloads,
)
from seriesmill.operators.requests import get_requested_series, select_series
from seriesmill.plans.fetch import fetch_results
from seriesmill.plans.reports import series_reports
from seriesmill.queries.listing import all_queries
from seriesmill.skew import joins
from seriesmill.skew.joins import semi_join
from seriesmill.sources.tables import Tables
from seriesmill.storage.tables import KeyedTable
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(all_queries()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "clean_observations",
        "series_cards",
        "preview_observations",
        "build_series_prompts",
        "summary_window",
    ],
)
def test_row_level_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "nest_observations",
        "recent_trends",
        "notable_observations",
        "period_changes",
        "rolling_statistics",
        "resample_series",
        "fill_missing_values",
        "outlying_steps",
        "key_observations",
    ],
)
def test_history_is_preaggregated_then_shuffled_exactly_twice(plan, name):
    plan_nodes = re.findall(
        r"Exchange|partial_max\(struct\(fetched_at|FileScan", plan(name)
    )
    assert plan_nodes == [
        "Exchange",
        "Exchange",
        "partial_max(struct(fetched_at",
        "FileScan",
    ]


@pytest.mark.parametrize(
    "name", ["top_observations", "nest_observations", "recent_trends", "top_movers"]
)
def test_limits_apply_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit.*Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "decode_series_metadata",
        "decode_observations",
        "source_failure_report",
        "route_documents",
        "unwrap_responses",
    ],
)
def test_json_is_parsed_once_in_jvm_with_python_fallback_only_on_failure(plan, name):
    plan_text = plan(name)
    assert plan_text.count("parseJson") == 1
    (fallback_node,) = re.findall(".*(?:Python|Arrow|Pandas).*", plan_text)
    assert re.search(r"CASE WHEN \(*isnull\(_parsed", fallback_node)


@pytest.mark.parametrize(
    "operator", [check_records, decode_observations, judge_payloads, sound_payloads]
)
def test_parsed_payload_columns_can_be_selected_individually(
    spark, awkward_dir, operator
):
    result_df = operator(Tables(spark, awkward_dir).payloads())
    assert {
        len(result_df.select(column).collect()) for column in result_df.columns
    } == {result_df.count()}


def test_scans_use_column_pruning_and_predicate_pushdown(plan, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    assert "observations:array" not in plan("series_cards")
    assert "value_raw" not in plan("series_gaps")
    assert "EqualTo(kind,observations)" in plan("decode_observations")


def test_series_id_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "In(series_id, [A,B])" in get_query_plan(
        select_series(Tables(spark, sample_dir).history(), ["A", "B"])
    )


def test_small_semi_join_pushes_key_filter_down_to_every_commit_scan(
    spark, out, setting
):
    setting("spark.sql.maxMetadataStringLength", 1000)
    table = KeyedTable(spark, out, "id bigint", ["id"])
    for start in (0, 10, 20):
        table.commit(spark.range(start, start + 15))
    scans = re.findall(
        "FileScan.*", get_query_plan(semi_join(table.read(), spark.range(12, 14)))
    )
    assert scans and all("GreaterThanOrEqual(id,12)" in scan for scan in scans)


@pytest.fixture
def all_plans(spark, awkward_dir, hot_keys, monkeypatch):
    """Return a function that captures a query's result, checkpoint and commit plans, with hot keys present."""
    plans = []
    df_class = type(spark.range(0))
    commit = KeyedTable.commit
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        KeyedTable,
        "commit",
        lambda table, df: plans.append(get_query_plan(df)) or commit(table, df),
    )
    return lambda name: "".join(
        [get_query_plan(all_queries()[name](spark, awkward_dir)), *plans]
    )


@pytest.mark.parametrize(
    "name", ["order_observations", "count_observations", "merge_observations"]
)
def test_history_is_scanned_and_aggregated_once_even_with_hot_key(all_plans, name):
    plan_text = all_plans(name)
    assert len(re.findall(r"FileScan parquet \[record_id", plan_text)) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(series_id#\d+, date", plan_text))
        == 1
    )


def test_band_join_excludes_vector_columns(all_plans):
    (band_join,) = (
        plan_text
        for plan_text in all_plans("similar_series_pairs").split("== Physical")
        if "Join [bucket" in plan_text
    )
    assert "vector" not in re.sub("Scan ExistingRDD.*", "", band_join)


def test_stored_fetch_status_columns_do_not_rescan_history(spark, sample_dir, out):
    tables = Tables(spark, sample_dir)
    results_df = fetch_results(
        get_requested_series(tables.requests()), tables.stored_source(), out
    )
    assert "value_raw" in get_query_plan(results_df)
    assert "value_raw" not in get_query_plan(
        results_df.select("series_id", "status", "ref_code", "detail")
    )


def test_salted_report_join_matches_broadcast_join(
    spark, awkward_dir, hot_keys, out, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    broadcast_result = series_reports(
        tables.requests(), tables.stored_source(), f"{out}/broadcast"
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        series_reports(tables.requests(), tables.stored_source(), f"{out}/salted"),
        broadcast_result,
    )
