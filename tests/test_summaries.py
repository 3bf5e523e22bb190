"""Tests for batch model inference and the reports built from its responses. All API keys are dummy values."""

import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from seriesmill.models.hosted import hosted_model
from seriesmill.operators.summaries import generate_summaries
from seriesmill.plans.reports import series_reports
from seriesmill.plans.summarize import (
    resume_summaries,
    summarize_documents,
    summarize_series,
)
from seriesmill.queries import reporting, trends
from seriesmill.sources.stored import StoredSource
from seriesmill.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    make_df,
    sql_rows,
    collect_tuples,
)

PROMPT_SCHEMA = "number int, prompt string"


@pytest.mark.parametrize(
    "settings", [{}, {"concurrency": 3, "tasks": 2, "instalments": 2}]
)
def test_each_distinct_prompt_is_sent_once(spark, out, log, hot_keys, settings):
    prompts = ["same"] * 20 + ["a", "b", "c", None]
    summaries_df = generate_summaries(
        make_df(spark, PROMPT_SCHEMA, enumerate(prompts)),
        "number",
        log.model(**settings),
        out,
    )

    for _ in range(2):
        assert_same_rows(
            summaries_df.select("number", "summary"),
            enumerate(text and text.upper() for text in prompts),
        )
    assert sorted(log.calls()) == ["a", "b", "c", "same"]


def test_failures_are_recorded_as_rows_and_only_failures_are_retried(spark, out, log):
    def fake_response(prompt):
        if prompt.startswith("raise"):
            raise RuntimeError(prompt.removeprefix("raise").strip())
        return {"empty": "", "none": None, "number": 7, "space": " "}[prompt]

    expected = {
        "space": ("ok", " ", None),
        "empty": ("model_error", None, "Empty response"),
        "none": ("model_error", None, "Empty response"),
        "number": ("model_error", None, "The model returned int, not text"),
        "raise": ("model_error", None, "RuntimeError"),
        "raise api key": ("model_error", None, "api key"),
        "raise Invalid region": ("model_auth_error", None, "Invalid region"),
        "raise api_key=madeup": ("model_auth_error", None, "api_key=***"),
    }
    prompts_df = make_df(spark, PROMPT_SCHEMA, enumerate(expected))
    first_run_df = generate_summaries(
        prompts_df, "number", log.model(fake_response), out
    )
    assert {
        row.prompt: (row.status, row.summary, row.detail)
        for row in first_run_df.collect()
    } == expected

    rerun = index_by_key(
        generate_summaries(prompts_df, "number", log.model(), out), "prompt"
    )
    assert (rerun["space"].summary, rerun["empty"].summary, rerun["empty"].detail) == (
        " ",
        "EMPTY",
        None,
    )
    assert len(log.calls()) == 2 * len(expected) - 1


def test_worker_crash_does_not_lose_or_duplicate_responses(spark, tmp_path, out, log):
    crash_marker = tmp_path / "died"

    def crash_once(prompt):
        if prompt == "p7" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return prompt.upper()

    prompts_df = make_df(
        spark, PROMPT_SCHEMA, [(number, f"p{number}") for number in range(20)]
    )
    summaries_df = generate_summaries(prompts_df, "number", log.model(crash_once), out)
    assert crash_marker.exists()
    assert_same_rows(
        summaries_df.select("number", "summary"),
        [(number, f"P{number}") for number in range(20)],
    )


def test_invalid_requests_skip_the_model_and_are_quarantined_with_failures(
    spark, out, log
):
    bodies = ['{"data": {"fine": 1}}', '{"data": {"fails": 1}}', "{"]
    bodies.append('{"data": {"series_info": 1, "observations": []}}')
    requests_df = make_df(
        spark,
        "summary_requests",
        [(summary_id, timestamp_at(0), body) for summary_id, body in enumerate(bodies)],
    )
    summarize_documents(
        requests_df, log.model(lambda prompt: "" if "fails" in prompt else "text"), out
    )

    accepted_df, quarantined_df = (
        spark.read.parquet(f"{out}/outcomes/verdict={name}")
        for name in ("accepted", "quarantined")
    )
    assert collect_tuples(accepted_df.select("summary_id", "summary")) == [(0, "text")]
    assert_same_rows(
        quarantined_df.where("detail <> ''").select("summary_id", "status", "ref_code"),
        [(1, "model_error", 500), (2, "invalid_request", 422), (3, "bad_payload", 500)],
    )
    assert len(log.calls()) == 2


def test_resume_does_not_repeat_successful_model_calls(spark, out, log):
    requests_df = make_df(
        spark,
        "summary_requests",
        [(n, timestamp_at(0), json.dumps({"data": {"n": n}})) for n in (1, 2, 3, 3)],
    )
    calls_df = make_df(
        spark,
        "model_calls",
        [
            (10, 1, None, "m", timestamp_at(1), "paid", None),
            (11, 2, None, "m", timestamp_at(1), "x", ""),
        ],
    )
    first_run_df, rerun_df = (
        resume_summaries(requests_df, calls_df, log.model(lambda prompt: "fresh"), out)
        for _ in range(2)
    )

    expected = [
        (1, "reused", 1, 10, "paid"),
        (2, "retried", 1, None, "fresh"),
        (3, "new", 0, None, "fresh"),
    ]
    assert_same_rows(first_run_df.drop("status", "detail"), expected)
    assert_same_rows(rerun_df, first_run_df)
    assert len(log.calls()) == 2


def test_hosted_model_summarizes_documents_without_leaking_api_key(spark, out, log):
    record_call = log.recorder()

    def fake_exchange(request, timeout):
        payload = json.loads(request.data)
        record_call(
            [request.full_url, request.headers["Authorization"], payload["model"]]
        )
        if "Refused" in payload["messages"][0]["content"]:
            return 401, "invalid key made-up-key"
        return 200, json.dumps({"choices": [{"message": {"content": "A summary."}}]})

    series_infos = [
        ("A", "Fine", None, None, None),
        ("B", "Refused", None, None, None),
        None,
    ]
    documents_df = make_df(
        spark,
        "series_documents",
        [(n, "S", info, [], 0, timestamp_at(0)) for n, info in enumerate(series_infos)],
    )
    model = hosted_model(
        "https://model.invalid/chat",
        "small",
        " made-up-key\r\n",
        exchange=fake_exchange,
    )
    outcomes = index_by_key(summarize_series(documents_df, model, out), "document_id")

    assert (outcomes[0].status, outcomes[0].summary) == ("ok", "A summary.")
    assert (outcomes[1].status, outcomes[1].detail) == (
        "model_auth_error",
        "401 invalid key ***",
    )
    assert outcomes[2].status == "bad_payload" and outcomes[2].detail
    assert (
        log.calls()
        == [["https://model.invalid/chat", "Bearer made-up-key", "small"]] * 2
    )
    assert "made-up" not in str(
        [
            spark.read.parquet(f"{out}/{subdir}").collect()
            for subdir in ("answers/*", "outcomes")
        ]
    )


def test_hosted_model_fails_fast_without_api_key():
    with pytest.raises(ValueError, match="API key"):
        hosted_model("https://model.invalid/chat", "small", "")


def windows(data_dir: str, window_size: int) -> dict[str, list[dict]]:
    rows_by_series = defaultdict(list)
    for row in sorted(
        sql_rows(data_dir, "FROM current_rows", uses="current_rows"),
        key=lambda row: row["pos"],
    ):
        if row["pos"] <= window_size:
            rows_by_series[row["series_id"]].append(row)
    return rows_by_series


def test_series_reports(spark, data_dir):
    def format_value(value) -> str:
        if value is None:
            return "N/A"
        return f"{Decimal(repr(value)).quantize(Decimal('0.001'), ROUND_HALF_UP) + 0:,}".rstrip(
            "0"
        ).rstrip(
            "."
        )

    actual = index_by_key(reporting.series_reports(spark, data_dir), "request_id")
    latest_by_series = windows(data_dir, 100)
    summaries = {}
    requests = sql_rows(
        data_dir,
        "FROM tidied_requests LEFT JOIN series_catalog USING (series_id)",
        "tidied_requests",
    )
    assert len(actual) == len(requests)
    for request in requests:
        series_id, report = request["series_id"], actual[request["request_id"]]
        valid = (
            series_id
            and len(series_id) <= 100
            and all(c.isalnum() or c in "_-" for c in series_id)
        )
        if not (valid and series_id.strip("_-")):
            assert report[1:] == (series_id, "invalid_request", *[None] * 8)
        elif request["title"] is None:
            assert report[1:] == (series_id, "not_found", *[None] * 8)
        else:
            rows = latest_by_series[series_id]
            assert report.summary and report[1:] == (
                series_id,
                "ok",
                request["title"] or series_id,
                *(
                    request[name] or None
                    for name in ("units", "frequency", "seasonal_adjustment")
                ),
                len(rows),
                "\n".join(
                    f"{row['date']}: {format_value(row['value'])}" for row in rows[:20]
                ),
                f"Showing 20 of {len(rows)} observations" if len(rows) > 20 else None,
                summaries.setdefault(series_id, report.summary),
            )


@pytest.mark.parametrize(
    ("keep_partial", "data"),
    [(False, (None, None)), (True, ("Output", "2024-01-01: 25,000.5"))],
)
def test_failed_summary_omits_report_data_unless_keep_partial(
    spark, out, log, keep_partial, data
):
    source = StoredSource(
        make_df(
            spark,
            "series_catalog",
            [("A", "A", "Output", None, None, None, timestamp_at(0))],
        ),
        make_df(
            spark,
            "raw_observations",
            [(1, "A", "2024-01-01", "25000.5", timestamp_at(0))],
        ),
    )
    requests_df = make_df(
        spark,
        "fetch_requests",
        [(1, " a\n", 1, timestamp_at(0)), (2, "unknown", 1, timestamp_at(0))],
    )
    reports = index_by_key(
        series_reports(
            requests_df, source, out, log.model(lambda prompt: ""), keep_partial
        ),
        "request_id",
    )

    failed_report = reports[1]
    assert (failed_report.status, failed_report.ref_code, failed_report.summary) == (
        "model_error",
        500,
        None,
    )
    assert (failed_report.heading, failed_report.preview) == data
    assert (reports[2].status, reports[2].heading) == ("not_found", None)
    assert len(log.calls()) == 1


def test_reports_fall_back_to_narrative_without_model(spark, awkward_dir, out):
    tables = Tables(spark, awkward_dir)
    reports = (
        series_reports(tables.requests(), tables.stored_source(), out)
        .where("status = 'ok'")
        .collect()
    )
    narratives = index_by_key(
        trends.narrative_summaries(spark, awkward_dir), "series_id"
    )
    assert reports and all(
        report.summary == narratives[report.series_id].summary for report in reports
    )


def test_reports_from_recorded_source_propagate_fetch_errors(
    spark, awkward_dir, out, log
):
    tables = Tables(spark, awkward_dir)
    reports = series_reports(
        tables.requests(), tables.recorded_source(), out, log.model()
    ).collect()
    assert {(report.status, report.ref_code) for report in reports} >= {
        ("bad_payload", 404),
        ("source_error", 500),
    }
    for report in reports:
        assert (
            (report.status == "ok")
            == bool(report.summary)
            == bool(report.heading)
            != bool(report.detail)
        )


def test_narratives_include_window_statistics(spark, data_dir):
    actual = index_by_key(trends.narrative_summaries(spark, data_dir), "series_id")
    directions = {
        row.series_id: row.direction
        for row in trends.recent_trends(spark, data_dir).collect()
    }
    latest_by_series = windows(data_dir, 10)
    catalog = sql_rows(data_dir, "FROM series_catalog")
    assert len(actual) == len(catalog)
    for series in catalog:
        row, window = actual[series["series_id"]], latest_by_series[series["series_id"]]
        non_null = [
            (entry["date"], entry["value"])
            for entry in window
            if entry["value"] is not None
        ]
        stats = non_null and [
            non_null[0],
            max(non_null, key=lambda obs: obs[1]),
            min(non_null, key=lambda obs: obs[1]),
        ]
        direction = directions.get(row.series_id, "insufficient_data")
        null_count = len(window) - len(non_null)
        assert row[1:6] == (
            direction,
            *([date for date, _ in stats] or [None] * 3),
            null_count,
        )

        expected_terms = [
            series["title"] or row.series_id,
            series["units"] or "",
            direction.replace("_", " "),
            null_count or "",
        ]
        assert all(
            str(term) in row.summary
            for term in [*expected_terms, *(term for stat in stats for term in stat)]
        )
