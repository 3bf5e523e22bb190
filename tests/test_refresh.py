"""Test merging landed payloads into the stored tables."""

import hashlib
import json
from collections import defaultdict
from dataclasses import replace
from datetime import date

import pytest

from seriesmill.operators.observations import points
from seriesmill.plans import refresh
from seriesmill.plans.fetch import fetch_series
from seriesmill.plans.reports import (
    find_stale_series,
    refresh_reports,
    reports_table,
    series_reports,
)
from seriesmill.queries import reporting
from seriesmill.queries.statements import load_statements
from seriesmill.schemas import CATALOG_FIELDS
from seriesmill.sources.stored import StoredSource
from seriesmill.sources.tables import Tables
from seriesmill.storage.tables import KeyedTable
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    make_df,
    run_sql,
    sql_rows,
    collect_tuples,
)

JOBS = {
    "observations": lambda tables, store_dir: refresh.merge_observations(
        tables.history(), tables.payloads(), store_dir
    ),
    "metadata": lambda tables, store_dir: refresh.upsert_catalog(
        tables.catalog(), tables.payloads(), store_dir
    ),
}


def test_merge_observations_assigns_each_action(spark, out):
    dates = ["same", "revised", "withdrawn", "stale", "untouched"]
    history = make_df(
        spark,
        "raw_observations",
        [(i, "A", day, "1", timestamp_at(10)) for i, day in enumerate(dates)],
    )

    def make_payload(payload_id, seconds, **values):
        body = json.dumps(
            {
                "observations": [
                    {"date": day, "value": value} for day, value in values.items()
                ]
            }
        )
        return (
            payload_id,
            "A",
            "observations",
            1,
            timestamp_at(seconds),
            200,
            body,
            None,
        )

    payloads = [
        make_payload(1, 11, same="1.0", revised="2", withdrawn=".", new="3"),
        make_payload(2, 10, stale="9", new="9"),
    ]
    assert_same_rows(
        refresh.merge_observations(
            history, make_df(spark, "source_payloads", payloads), out
        ).drop("series_id"),
        [
            ("same", 1.0, timestamp_at(11), "confirmed"),
            ("revised", 2.0, timestamp_at(11), "updated"),
            ("withdrawn", None, timestamp_at(11), "updated"),
            ("new", 3.0, timestamp_at(11), "inserted"),
            ("stale", 1.0, timestamp_at(10), "kept"),
            ("untouched", 1.0, timestamp_at(10), "kept"),
        ],
    )
    assert refresh.history_table(spark, out).read().count() == 6


@pytest.mark.parametrize("kind", JOBS)
def test_merge_and_quarantine_are_idempotent(spark, awkward_dir, out, kind):
    tables = Tables(spark, awkward_dir)
    first, second = (JOBS[kind](tables, out) for _ in range(2))

    assert collect_tuples(second.select("action").distinct()) == [("kept",)]
    assert_same_rows(second.drop("action"), first.drop("action"))
    invalid_payloads_sql = f"SELECT payload_id, body FROM judged_payloads WHERE outcome <> 'sound' AND kind IN ('{kind}', 'other')"
    quarantined = refresh.quarantine_table(spark, out).read()
    expected = [
        row.values()
        for row in sql_rows(awkward_dir, invalid_payloads_sql, uses="judged_payloads")
    ]
    assert_same_rows(quarantined.select("payload_id", "body"), expected)
    assert all(
        row.reason and "made" not in f"{row.error_text}{row.detail}"
        for row in quarantined.collect()
    )


@pytest.mark.parametrize("kind", JOBS)
def test_rerun_completes_interrupted_merge(spark, awkward_dir, out, monkeypatch, kind):
    tables = Tables(spark, awkward_dir)

    def interrupt_after_quarantine(table, df):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "commit", interrupt_after_quarantine)
        JOBS[kind](tables, f"{out}/stopped")
    assert_same_rows(
        JOBS[kind](tables, f"{out}/stopped"), JOBS[kind](tables, f"{out}/straight")
    )


def make_stored_source(spark, *history) -> StoredSource:
    catalog = [
        (series_id, series_id, f"Title {series_id}", None, None, None, timestamp_at(0))
        for series_id in "AB"
    ]
    return StoredSource(
        make_df(spark, "series_catalog", catalog),
        make_df(spark, "raw_observations", history),
    )


def make_observation_payloads(spark, *values):
    """Build observation payloads for 2024-01-01 from ``(payload_id, series_id, value)`` tuples."""
    body = '{"observations": [{"date": "2024-01-01", "value": "%s"}]}'
    rows = [
        (
            payload_id,
            series_id,
            "observations",
            1,
            timestamp_at(10),
            200,
            body % value,
            None,
        )
        for payload_id, series_id, value in values
    ]
    return make_df(spark, "source_payloads", rows)


def test_revisions_and_new_raw_rows_propagate_to_fetches_reports_and_analytics(
    spark, out
):
    refresh.refresh_store(
        make_stored_source(spark, (1, "A", "2024-01-01", "1", timestamp_at(0))),
        make_observation_payloads(spark, (5, "A", "12345678.5")),
        out,
    )
    later_source = make_stored_source(
        spark,
        (2, "A", "2024-02-01", "3", timestamp_at(5)),
        (3, "A", "2024-01-01", "outdated", timestamp_at(5)),
    )
    source = refresh.refresh_store(
        later_source,
        make_observation_payloads(spark, (4, "A", "lesser payload ID")),
        out,
    )

    requests = make_df(spark, "fetch_requests", [(1, "a", 1, timestamp_at(20))])
    documents = fetch_series(requests, source, f"{out}/fetch").documents
    assert collect_tuples(documents.select("observations.value")) == [
        ([3, 12345678.5],)
    ]
    report = series_reports(requests, source, f"{out}/report").first()
    assert report.preview == "2024-02-01: 3\n2024-01-01: 12,345,678.5"
    assert_same_rows(
        points(source.history),
        [("A", date(2024, 1, 1), 12345678.5), ("A", date(2024, 2, 1), 3.0)],
    )


def test_calls_model_only_for_changed_or_failed_reports(spark, out, log):
    source = make_stored_source(
        spark,
        (1, "A", "2024-01-01", "1", timestamp_at(0)),
        (2, "B", "2024-01-01", "0", timestamp_at(0)),
    )

    def run_refresh(response_fn):
        calls_before = len(log.calls())
        actions = refresh_reports(
            source,
            make_observation_payloads(spark, (1, "A", "77"), (2, "B", "-0.0")),
            out,
            log.model(response_fn),
        )
        published = (
            reports_table(spark, out)
            .read()
            .join(actions.select("series_id", "action"), "series_id")
        )
        return len(log.calls()) - calls_before, collect_tuples(
            published.orderBy("series_id").select("action", "status", "preview")
        )

    unchanged = ("reused", "ok", "2024-01-01: 0")
    assert run_refresh(lambda prompt: "" if "77.0" in prompt else "Fine.") == (
        3,
        [("rewritten", "model_error", None), unchanged],
    )
    assert run_refresh(str.upper) == (
        1,
        [("reused", "ok", "2024-01-01: 77"), unchanged],
    )
    assert run_refresh(str.upper) == (
        0,
        [("reused", "ok", "2024-01-01: 77"), unchanged],
    )
    assert spark.read.parquet(f"{out}/reports/0000000003-*").isEmpty()


def test_rebuilds_only_stale_reports_after_standalone_merge(spark, out, log):
    source = make_stored_source(spark, (1, "A", "2024-01-01", "1", timestamp_at(0)))
    model = log.model(str.upper)

    def get_stale_ids(model_name=model.name):
        return sorted(
            row.series_id for row in find_stale_series(spark, out, model_name).collect()
        )

    refresh_reports(source, make_observation_payloads(spark), out, model)
    assert (get_stale_ids(), get_stale_ids("another model")) == ([], ["A", "B"])

    refresh.merge_observations(
        source.history,
        make_observation_payloads(spark, (1, "A", "2"), (2, "C", "3")),
        out,
    )
    assert get_stale_ids() == ["A"]
    updated_source = replace(
        source,
        catalog=make_df(
            spark,
            "series_catalog",
            [("C", "C", "Title C", None, None, None, timestamp_at(1))],
        ),
    )
    assert_same_rows(
        refresh_reports(
            updated_source, make_observation_payloads(spark), out, model
        ).select("series_id", "action", "preview"),
        [
            ("A", "rewritten", "2024-01-01: 2"),
            ("B", "reused", ""),
            ("C", "new", "2024-01-01: 3"),
        ],
    )
    assert (get_stale_ids(), len(log.calls())) == ([], 4)


def test_refreshed_reports_match_merged_tables(spark, data_dir):
    def index_by_series(catalog, history):
        observations = defaultdict(list)
        for row in sorted(history, key=lambda row: row["date"], reverse=True):
            observations[row["series_id"]].append((row["date"], row["value"]))
        return {
            row["series_id"]: (
                [row[name] for name in CATALOG_FIELDS],
                observations[row["series_id"]],
            )
            for row in catalog
        }

    current = sql_rows(data_dir, "FROM current_rows", uses="current_rows")
    merged = (
        run_sql(data_dir, load_statements()[name]).to_pylist()
        for name in ("upsert_catalog", "merge_observations")
    )
    before = index_by_series(sql_rows(data_dir, "FROM series_catalog"), current)
    after = index_by_series(*merged)
    reports = index_by_key(reporting.refresh_reports(spark, data_dir), "series_id")

    assert reports.keys() == after.keys()
    for series_id, (fields, observations) in after.items():
        old, row = before.get(series_id), reports[series_id]
        action = (
            "new"
            if not old
            else (
                "reused"
                if (old[0], old[1][:10]) == (fields, observations[:10])
                else "rewritten"
            )
        )
        assert row[1:6] == (
            action,
            fields[1],
            min(len(observations), 100),
            *(observations or [(None, None)])[0],
        )
        for day, value in observations[:10]:
            assert (
                f"- {day}: {'No data available' if value is None else ''}" in row.prompt
            )
        assert row.summary == hashlib.md5(row.prompt.encode()).hexdigest()
