"""Test that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seriesmill.queries.statements import load_statements
from seriesmill.sources.tables import Tables
from seriesmill.storage.tables import AppendTable
from seriesmill.streaming import series, source_health, summaries
from seriesmill.streaming.latest_rows import stream_latest_rows
from seriesmill.streaming.runner import StreamOptions
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    run_sql,
    sql_rows,
    collect_tuples,
)

STREAMED_TABLES = (
    "fetch_requests",
    "source_payloads",
    "raw_observations",
    "summary_requests",
    "model_calls",
)


class StreamInputs:
    """Streaming source tables that are populated one Parquet file at a time."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.tables = Tables(spark, str(folder))
        self.deliveries = 0
        for name in STREAMED_TABLES:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def deliver(self, **tables: list[tuple]) -> None:
        self.deliveries += 1
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(name, rows),
                self.folder / f"{name}.parquet" / f"{self.deliveries}.parquet",
            )

    def deliver_awkward(self, slice_index: int) -> None:
        """Write one of three slices of the edge-case tables, whose rows are in random order."""
        self.deliver(
            **{
                name: rows[slice_index::3]
                for name, rows in awkward.tables().items()
                if name in STREAMED_TABLES
            }
        )

    def stream(self, name: str):
        return self.tables.stream(name, files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInputs:
    return StreamInputs(spark, tmp_path / "inbox")


def crash_after_first_commit(monkeypatch, start_job) -> None:
    """Run a job and inject a failure after the first table commit of its next micro-batch."""
    original_commit = AppendTable.commit

    def commit_and_crash(table, df, number=None):
        original_commit(table, df, number)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(AppendTable, "commit", commit_and_crash)
        start_job().finish()


def run_with_restarts(inputs, monkeypatch, start_job):
    """Process four micro-batches over three runs. The second batch fails once and the last contains only duplicates."""
    inputs.deliver_awkward(0)
    start_job().finish()
    inputs.deliver_awkward(1)
    crash_after_first_commit(monkeypatch, start_job)
    inputs.deliver_awkward(2)
    inputs.deliver_awkward(0)
    return start_job().finish()


JOBS = {
    "stream_ingest_payloads": (series.ingest_payloads, "source_payloads"),
    "stream_latest_observations": (
        series.track_latest_observations,
        "raw_observations",
    ),
    "stream_source_rate": (source_health.track_source_rate, "source_payloads"),
    "stream_source_outages": (source_health.track_source_outages, "source_payloads"),
    "stream_summary_waits": (
        summaries.track_summary_waits,
        "summary_requests",
        "model_calls",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_late_data_and_restarts_do_not_change_result(
    inbox, awkward_dir, out, monkeypatch, name
):
    job, *inputs = JOBS[name]
    result = run_with_restarts(
        inbox, monkeypatch, lambda: job(*map(inbox.stream, inputs), StreamOptions(out))
    )
    assert_same_rows(result, run_sql(awkward_dir, load_statements()[name]))


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_requests_are_processed_exactly_once(
    spark, inbox, awkward_dir, out, monkeypatch, horizon
):
    source = Tables(spark, awkward_dir).stored_source()
    options = StreamOptions(out, redelivery_horizon=horizon)
    responses = run_with_restarts(
        inbox,
        monkeypatch,
        lambda: series.answer_requests(inbox.stream("fetch_requests"), source, options),
    )
    assert_same_rows(
        responses, run_sql(awkward_dir, load_statements()["stream_fetch_requests"])
    )


def test_documents_are_summarized_exactly_once(
    inbox, awkward_dir, out, monkeypatch, log
):
    model, options = log.model(), StreamOptions(out)
    outcomes = run_with_restarts(
        inbox,
        monkeypatch,
        lambda: summaries.summarize_requests(
            inbox.stream("summary_requests"), model, options
        ),
    )
    accepted_sql = "SELECT summary_id, class IN ('series', 'generic') FROM posted"
    expected = [
        row.values() for row in sql_rows(awkward_dir, accepted_sql, uses="posted")
    ]
    assert_same_rows(outcomes.selectExpr("summary_id", "summary IS NOT NULL"), expected)
    assert Counter(log.calls()) == Counter(
        {row.prompt for row in outcomes.collect()} - {None}
    )


def test_late_call_merges_two_incidents(inbox, out):
    def process_failed_calls(*seconds: float) -> list[tuple]:
        calls = [
            (int(second), "A", "metadata", 1, timestamp_at(second), 503, None, None)
            for second in seconds
        ]
        inbox.deliver(source_payloads=calls)
        incidents = source_health.track_source_outages(
            inbox.stream("source_payloads"), StreamOptions(out)
        ).finish()
        return sorted(
            collect_tuples(
                incidents.select("first_at", "last_at", "call_count", "series_count")
            )
        )

    assert process_failed_calls(1000, 1600) == [
        (timestamp_at(1000), timestamp_at(1000), 1, 1),
        (timestamp_at(1600), timestamp_at(1600), 1, 1),
    ]
    assert process_failed_calls(1300) == [
        (timestamp_at(1000), timestamp_at(1600), 3, 1)
    ]
    assert process_failed_calls(700, 1900.000001) == [
        (timestamp_at(700), timestamp_at(1600), 4, 1),
        (timestamp_at(1900.000001), timestamp_at(1900.000001), 1, 1),
    ]


def test_document_requires_both_payload_kinds_and_uses_latest_valid_payloads(
    spark, inbox, out
):
    def ingest_payload(
        payload_id: int, seconds: int, kind: str, body: str
    ) -> list[tuple]:
        inbox.deliver(
            source_payloads=[
                (payload_id, "A", kind, 1, timestamp_at(seconds), 200, body, None)
            ]
        )
        series.ingest_payloads(
            inbox.stream("source_payloads"), StreamOptions(out)
        ).finish()
        return collect_tuples(
            series.documents_table(spark, out)
            .read()
            .select("series_info.title", "observations.value")
        )

    body_template = (
        '{"observations": [{"date": "1", "value": "."}, {"date": "2", "value": "%s"}]}'
    )
    assert ingest_payload(1, 10, "observations", body_template % 5) == []
    assert ingest_payload(2, 10, "metadata", '{"seriess": [{"title": "Output"}]}') == [
        ("Output", [5.0, None])
    ]
    assert ingest_payload(3, 30, "observations", "<html>") == [("Output", [5.0, None])]
    assert ingest_payload(4, 20, "observations", body_template % 6) == [
        ("Output", [6.0, None])
    ]
    assert collect_tuples(
        series.quarantine_table(spark, out).read().select("body", "reason")
    ) == [("<html>", "unreadable")]


def test_reads_late_file_with_old_modification_time(inbox, out):
    for i in (1, 2):
        inbox.deliver(
            raw_observations=[(i, "A", f"2024-01-0{i}", "1", timestamp_at(0))]
        )
        if i == 2:
            os.utime(
                inbox.folder / "raw_observations.parquet" / "2.parquet", (1e9, 1e9)
            )
        latest_df = series.track_latest_observations(
            inbox.stream("raw_observations"), StreamOptions(out)
        ).finish()
        assert latest_df.count() == i


def test_stateful_operator_input_is_two_string_columns(inbox, monkeypatch):
    history = inbox.stream("raw_observations")
    captured_dtypes = []
    original_group_by = type(history).groupBy
    monkeypatch.setattr(
        type(history),
        "groupBy",
        lambda df, *keys: captured_dtypes.append(df.dtypes)
        or original_group_by(df, *keys),
    )
    stream_latest_rows(history, 100)
    assert captured_dtypes == [[("series_id", "string"), ("offer", "string")]]


def test_state_preserves_special_characters_and_nulls_and_ignores_duplicates(
    inbox, out
):
    def process_batch(*rows: tuple) -> list[tuple]:
        inbox.deliver(raw_observations=rows)
        job = series.track_latest_observations(
            inbox.stream("raw_observations"), StreamOptions(out), limit=3
        )
        return sorted(collect_tuples(job.finish()))

    # The date is a synthetic value made of characters that JSON escapes.
    special_date = '"\\\n\x00\u2028\U0001f4c8'
    max_id = 2**63 - 1
    first_batch = [
        (max_id - 1, "A", special_date, " 1 ", timestamp_at(0.000001)),
        (1, "A", None, None, timestamp_at(0)),
        (2, "B", "1", "2", None),
    ]
    expected = [
        ("A", 1, special_date, 1.0, max_id - 1, timestamp_at(0.000001)),
        ("A", 2, "", None, 1, timestamp_at(0)),
        ("B", 1, "1", 2.0, 2, None),
    ]
    assert process_batch(*first_batch, *first_batch) == expected
    assert process_batch() == expected
    assert (
        process_batch(*first_batch, (3, "A", special_date, "late", timestamp_at(0)))
        == expected
    )
    assert process_batch(
        (max_id, "A", special_date, ".", timestamp_at(0.000001)),
        (4, "A", "8", "8", timestamp_at(0)),
        (5, "A", "9", "9", timestamp_at(0)),
    ) == [
        ("A", 1, "9", 9.0, 5, timestamp_at(0)),
        ("A", 2, "8", 8.0, 4, timestamp_at(0)),
        ("A", 3, special_date, None, max_id, timestamp_at(0.000001)),
        expected[-1],
    ]


def test_processing_time_trigger_picks_up_new_files(inbox, out):
    job = source_health.track_source_rate(
        inbox.stream("source_payloads"), StreamOptions(out, every="1 second"), 1
    )
    try:
        for i in (1, 2):
            inbox.deliver(
                source_payloads=[
                    (i, "A", "metadata", 1, timestamp_at(30 * i), 200, None, None)
                ]
            )
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    windows = job.result().select("window_start", "call_count", "over_limit")
    assert_same_rows(
        windows,
        [
            (timestamp_at(0), 1, False),
            (timestamp_at(30), 2, True),
            (timestamp_at(60), 1, False),
        ],
    )


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_writes_only_changed_rows_without_reading_existing_output(
    inbox, out, name
):
    job, *inputs = JOBS[name]

    def start_batch(keys: range, id_offset: int):
        inbox.deliver(
            raw_observations=[
                (
                    id_offset + key,
                    str(key),
                    "2024-01-01",
                    str(id_offset),
                    timestamp_at(id_offset),
                )
                for key in keys
            ],
            source_payloads=[
                (
                    id_offset + key,
                    str(key),
                    "metadata",
                    key,
                    timestamp_at(0),
                    503,
                    None,
                    None,
                )
                for key in keys
            ],
            summary_requests=[(key, timestamp_at(0), None) for key in keys],
            model_calls=[
                (id_offset + key, key, None, "model", timestamp_at(1), None, "busy")
                for key in keys
            ],
        )
        return job(*map(inbox.stream, inputs), StreamOptions(out))

    rows_before = set(collect_tuples(start_batch(range(200), 0).finish()))
    original_files = {path: path.read_bytes() for path in Path(out).rglob("*.parquet")}
    # Corrupt all existing output files so that reading any of them would fail the batch.
    for path, content in original_files.items():
        path.write_bytes(b"x" * len(content))
    (resumed_job := start_batch(range(1), 1000)).query.awaitTermination()
    for path, content in original_files.items():
        path.write_bytes(content)

    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(out).rglob("*.parquet")) - original_files.keys()
        )
        <= 2
    )
    assert {
        str(row[0]) for row in set(collect_tuples(resumed_job.result())) ^ rows_before
    } == {"0"}


def test_buffers_unmatched_calls_in_rocksdb_without_changing_session_conf(
    spark, inbox, out
):
    def start_job():
        streams = inbox.stream("summary_requests"), inbox.stream("model_calls")
        return summaries.track_summary_waits(*streams, StreamOptions(out))

    original_conf = spark.conf.getAll
    inbox.deliver(
        model_calls=[
            (i, i, None, "model", timestamp_at(1), "text", None) for i in (1, 2)
        ]
    )
    assert start_job().finish().isEmpty()
    inbox.deliver(summary_requests=[(1, timestamp_at(0), None)])
    assert collect_tuples((job := start_job()).finish()) == [
        (1, "answered", 1, 1, 1_000_000)
    ]
    assert all(
        "rocksdbGetCount" in state.customMetrics
        for state in job.query.lastProgress.stateOperators
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", JOBS)
def test_redelivery_horizon_does_not_drop_rows(spark, awkward_dir, out, name):
    job, *inputs = JOBS[name]
    running_job = job(
        *map(Tables(spark, awkward_dir).stream, inputs),
        StreamOptions(out, redelivery_horizon="1 day"),
    )
    assert_same_rows(
        running_job.finish(), run_sql(awkward_dir, load_statements()[name])
    )
