"""Tests for fetch jobs using recorded, stored and remote sources. All API keys are dummy values."""

import json
import time
from collections import defaultdict
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from seriesmill.operators.documents import flatten_documents
from seriesmill.operators.observations import current_rows, top_observations
from seriesmill.operators.requests import get_requested_series
from seriesmill.plans.fetch import fetch_series, scan_series_metadata
from seriesmill.plans.landing import land_responses, read_landed_responses, resume_fetch
from seriesmill.sources.json_files import read_payload_files
from seriesmill.sources.remote import HttpTransport, RemoteSource
from seriesmill.sources.replies import RecordedSource
from seriesmill.sources.stored import StoredSource
from seriesmill.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    make_df,
    collect_tuples,
)

API_KEY = "made up/key+1"
INFO = {"id": "OUTPUT", "title": "Total Output", "units": "Crowns"}
RECORDS = [
    {"date": "2024-01-01", "value": "25000.0"},
    {"date": "2024-03-01", "value": "."},
    {"date": "2024-02-01", "value": "junk"},
    {"date": "2024-01-01", "value": 7},
]


def make_requests_df(spark, *raw_ids, accounts=1):
    rows = [
        (i, series_id, i % accounts, timestamp_at(i))
        for i, series_id in enumerate(raw_ids)
    ]
    return make_df(spark, "fetch_requests", rows)


def make_remote_source(log, down=(), **settings) -> RemoteSource:
    """Build a stubbed source that returns metadata for every series except UNKNOWN and times out for IDs in ``down``."""
    record_call = log.recorder()
    info = INFO
    records = RECORDS

    def exchange(request, timeout):
        url = urlsplit(request.full_url)
        query = dict(parse_qsl(url.query))
        record_call(
            {"path": url.path, "timeout": timeout, "time": time.monotonic(), **query}
        )
        if query["series_id"] in down:
            raise TimeoutError(
                f"no reply from {request.full_url} with {query['api_key']}"
            )
        if url.path.endswith("observations"):
            return 200, json.dumps({"observations": records, "echo": request.full_url})
        return 200, json.dumps(
            {"seriess": [] if query["series_id"] == "UNKNOWN" else [info]}
        )

    transport = HttpTransport(
        "https://source.invalid/v1/",
        API_KEY,
        {1: "second-made-up-key"},
        exchange=exchange,
    )
    return RemoteSource(transport, **{"calls_per_minute": 600_000, **settings})


def test_remote_fetch_makes_only_required_calls(spark, out, log):
    requests = make_requests_df(
        spark, "output", "OUTPUT", "unknown", "DOWN", " OUTPUT", None
    )
    fetched = fetch_series(
        requests, make_remote_source(log, down=["DOWN"]), out, limit=3, sort_order="asc"
    )

    assert_same_rows(
        fetched.failures.select("request_id", "status", "ref_code", "stage"),
        [
            (2, "not_found", 404, "metadata"),
            (3, "source_error", 500, "metadata"),
            (4, "invalid_request", 422, "request"),
            (5, "invalid_request", 422, "request"),
        ],
    )
    assert all(failure.detail for failure in fetched.failures.collect())
    assert collect_tuples(
        fetched.documents.select("series_id", "observation_count")
    ) == [("OUTPUT", 3)]
    *metadata_calls, observations_call = sorted(
        log.calls(), key=lambda call: (call["path"], call["series_id"])
    )
    assert [call["series_id"] for call in metadata_calls] == [
        "DOWN",
        "OUTPUT",
        "UNKNOWN",
    ]
    assert observations_call == {
        "path": "/v1/series/observations",
        "series_id": "OUTPUT",
        "limit": "3",
        "sort_order": "asc",
        "api_key": API_KEY,
        "file_type": "json",
        "timeout": 30,
        "time": observations_call["time"],
    }


def test_api_key_is_redacted_from_all_outputs(spark, out, log):
    source = make_remote_source(log, down=["DOWN"])
    fetched = fetch_series(make_requests_df(spark, "OUTPUT", "DOWN"), source, out)
    output_text = str(
        [
            spark.read.parquet(f"{out}/replies/*").collect(),
            fetched.failures.collect(),
            source,
        ]
    )
    assert "api_key=***" in output_text and "made" not in output_text


def test_rate_limit_applies_per_account(spark, out, log):
    requests = make_requests_df(spark, *(f"S{i}" for i in range(60)), accounts=2)
    scan_series_metadata(
        get_requested_series(requests),
        make_remote_source(log, calls_per_minute=600, lanes=2),
        out,
    )

    call_times_by_key = defaultdict(list)
    for call in log.calls():
        call_times_by_key[call["api_key"]].append(call["time"])
    assert [len(call_times) for call_times in call_times_by_key.values()] == [30, 30]
    for call_times in map(sorted, call_times_by_key.values()):
        assert (
            min(later - earlier for earlier, later in zip(call_times, call_times[10:]))
            > 0.9
        )


def test_accounts_with_same_api_key_share_rate_limit(spark, out, log):
    requests = make_requests_df(spark, *(f"S{i}" for i in range(44)), accounts=22)
    scan_series_metadata(
        get_requested_series(requests),
        make_remote_source(log, calls_per_minute=600, lanes=2),
        out,
    )

    call_times = sorted(
        call["time"] for call in log.calls() if call["api_key"] == API_KEY
    )
    assert len(call_times) == 2 * 21
    assert (
        min(later - earlier for earlier, later in zip(call_times, call_times[20:]))
        > 1.8
    )


def test_retries_rate_limited_requests(spark, out, log):
    record_call, log_path = log.recorder(), log.path

    def transport(kind, account_id, parameters):
        record_call(kind)
        return (429, "") if len(log_path.read_text().split()) < 3 else (200, "{}")

    source = RemoteSource(transport, sleep=lambda seconds: None)
    assert (
        scan_series_metadata(
            get_requested_series(make_requests_df(spark, "A")), source, out
        )
        .first()
        .http_status
        == 200
    )
    assert len(log.calls()) == 3


def test_transport_fails_fast_without_api_key():
    with pytest.raises(ValueError, match="API key"):
        HttpTransport("https://source.invalid")


@pytest.mark.parametrize(
    ("sort_order", "expected"),
    [
        ("desc", [("2024-03-01", None), ("2024-02-01", None), ("2024-01-01", 25000.0)]),
        ("asc", [("2024-01-01", 25000.0), ("2024-01-01", 7.0), ("2024-02-01", None)]),
    ],
)
def test_documents_are_ordered_limited_and_keep_null_fields(
    spark, out, sort_order, expected
):
    bodies = {
        "metadata": {"seriess": [INFO]},
        "observations": {"observations": RECORDS},
    }
    payloads = [
        (len(kind), "OUTPUT", kind, 1, timestamp_at(0), 200, json.dumps(body), None)
        for kind, body in bodies.items()
    ]
    source = RecordedSource(make_df(spark, "source_payloads", payloads))
    fetch_series(make_requests_df(spark, "OUTPUT"), source, out, 3, sort_order)

    (line,) = [
        line
        for path in Path(out).glob("documents/*.json")
        for line in path.read_text().splitlines()
    ]
    assert json.loads(line) == {
        "series_id": "OUTPUT",
        "series_info": INFO | {"frequency": None, "seasonal_adjustment": None},
        "observations": [{"date": date, "value": value} for date, value in expected],
        "observation_count": 3,
    }


def test_fetches_from_saved_response_files(spark, tmp_path, out):
    for kind, body in {
        "metadata": {"seriess": [INFO]},
        "observations": {"observations": RECORDS},
    }.items():
        (tmp_path / kind).mkdir()
        (tmp_path / kind / "OUTPUT.json").write_text(json.dumps(body, indent=2))
    source = RecordedSource(read_payload_files(spark, str(tmp_path)))
    fetched = fetch_series(make_requests_df(spark, "output", "unsaved"), source, out)

    assert collect_tuples(
        fetched.documents.select("series_info.title", "observation_count")
    ) == [("Total Output", 4)]
    assert collect_tuples(fetched.failures.select("series_id", "status")) == [
        ("UNSAVED", "source_error")
    ]


def test_stored_fetch_reports_unknown_and_invalid_requests(spark, out):
    catalog = make_df(
        spark,
        "series_catalog",
        [
            (series_id, "ALIAS", "", None, None, None, timestamp_at(0))
            for series_id in ("A", "BARE")
        ],
    )
    history = make_df(
        spark,
        "raw_observations",
        [(day, "A", f"2024-01-0{day}", str(day), timestamp_at(0)) for day in (1, 2, 3)],
    )
    requests = make_requests_df(spark, "a", "bare", "alias", "a!")
    fetched = fetch_series(requests, StoredSource(catalog, history), out, 2, "asc")

    flattened_df = flatten_documents(fetched.documents).select(
        "series_id", "pos", "value", "observation_count"
    )
    assert_same_rows(
        flattened_df, [("A", 1, 1.0, 2), ("A", 2, 2.0, 2), ("BARE", 0, None, 0)]
    )
    assert_same_rows(
        fetched.failures.select("requested_id", "detail"),
        [
            ("ALIAS", "Series 'ALIAS' not found"),
            ("a!", "Invalid series ID: bad characters"),
        ],
    )


@pytest.mark.parametrize("selection", [{"limit": 0}, {"sort_order": "sideways"}])
def test_invalid_limit_or_sort_order_is_rejected_before_any_call(
    spark, out, log, selection
):
    with pytest.raises(ValueError):
        fetch_series(
            make_requests_df(spark, "OUTPUT"), make_remote_source(log), out, **selection
        )
    assert not log.calls()


@pytest.mark.parametrize("sort_order", ["desc", "asc"])
def test_limit_above_pushdown_threshold_returns_same_rows(
    spark, awkward_dir, hot_keys, setting, sort_order
):
    current_df = current_rows(Tables(spark, awkward_dir).history())
    pushdown_rows = collect_tuples(top_observations(current_df, 7, sort_order))
    setting("spark.sql.optimizer.windowGroupLimitThreshold", 5)
    assert_same_rows(top_observations(current_df, 7, sort_order), pushdown_rows)


def test_resume_retries_only_failed_calls(spark, out, log):
    requests = make_requests_df(spark, "A", "B")
    first = index_by_key(
        resume_fetch(requests, make_remote_source(log, down=["B"]), out), "series_id"
    )
    second = index_by_key(
        resume_fetch(requests, make_remote_source(log), out), "series_id"
    )
    third = index_by_key(
        resume_fetch(requests, make_remote_source(log), out), "series_id"
    )

    assert [
        (run["A"].calls, run["B"].calls, run["B"].complete)
        for run in (first, second, third)
    ] == [
        (2, 1, False),
        (0, 2, True),
        (0, 0, True),
    ]
    assert third["A"].metadata_payload_id == first["A"].metadata_payload_id
    assert (
        len(log.calls())
        == len(index_by_key(read_landed_responses(spark, out), "payload_id"))
        == 5
    )


def test_duplicate_invalid_responses_are_landed_once(spark, out):
    responses = [
        (7, "A", "metadata", 1, timestamp_at(0), 500, None, None),
        (8, "B", "metadata", 1, timestamp_at(0), 200, '{"seriess": [{}]}', None),
        (9, "B", "observations", 1, timestamp_at(0), 200, "{", None),
    ]
    source = RecordedSource(make_df(spark, "source_payloads", responses))
    land_responses(make_df(spark, "source_payloads", responses[:1] * 2), out)
    for _ in range(3):
        resume_fetch(make_requests_df(spark, "A", "B"), source, out)
    assert_same_rows(
        read_landed_responses(spark, out).select("payload_id"), [(7,), (8,), (9,)]
    )


def test_interrupted_fetch_preserves_landed_batches(spark, out, log):
    class InterruptOnThirdBatchSource:
        asked = 0

        def ask(self, requested_df, kind, **parameters):
            self.asked += 1
            if self.asked == 3:
                raise KeyboardInterrupt
            return make_remote_source(log).ask(requested_df, kind, **parameters)

    requests = make_requests_df(spark, *(f"S{i}" for i in range(20)))
    with pytest.raises(KeyboardInterrupt):
        resume_fetch(requests, InterruptOnThirdBatchSource(), out, instalments=3)
    assert 0 < len(log.calls()) < 20

    assert all(
        series.complete
        for series in resume_fetch(requests, make_remote_source(log), out).collect()
    )
    assert len(log.calls()) == 40
