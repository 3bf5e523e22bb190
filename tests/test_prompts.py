"""Test posted document parsing and prompt building against a row-by-row Python reference implementation."""

import hashlib
import json
import math

import pytest

from seriesmill.operators.payloads import decode_observations, decode_series_metadata
from seriesmill.operators.posted import (
    read_json_documents,
    rows_as_requests,
    unwrap_responses,
)
from seriesmill.operators.prompts import (
    GENERIC_TEMPLATE,
    HEADER_LABELS,
    build_generic_prompts,
)
from seriesmill.queries import streams, summarizing
from seriesmill.sources.json_files import read_request_files
from tests.support import (
    timestamp_at,
    index_by_key,
    make_df,
    sql_rows,
    collect_tuples,
    write_tables,
)


def parse_posted_requests(data_dir: str) -> dict[int, tuple]:
    """Return each request's rejection reason, kind and data, keyed by summary ID."""

    def parse_body(body):
        try:
            parsed = json.loads(body or "")
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return "unreadable", None, None
        if not isinstance(parsed.get("data"), dict):
            return "not_an_object" if "data" in parsed else "missing_data", None, None
        return (
            None,
            (
                "series"
                if {"series_info", "observations"} <= parsed["data"].keys()
                else "generic"
            ),
            parsed["data"],
        )

    return {
        row["summary_id"]: parse_body(row["body"])
        for row in sql_rows(data_dir, "FROM summary_requests")
    }


def is_complete(document: dict) -> bool:
    info = document["series_info"]
    observations = document["observations"]
    return isinstance(observations, list) and all(
        isinstance(part, dict) for part in [info, *observations[:10]]
    )


def assert_series_prompt(prompt: str, document: dict) -> None:
    def format_text(text) -> str:
        return "N/A" if text is None else str(text)

    def format_value(value) -> str:
        return (
            repr(float(value))
            if isinstance(value, int | float) and math.isfinite(value)
            else "No data available"
        )

    info = document["series_info"]
    entries = document["observations"][:10]
    header = "\n".join(
        f"- {label}: {format_text(info.get(name))}"
        for name, label in HEADER_LABELS.items()
    )
    lines = [
        f"- {format_text(entry.get('date'))}: {format_value(entry.get('value'))}"
        for entry in entries
    ]
    prefix, suffix = prompt.split(f"showing {len(entries)} most recent")
    assert header in prefix and "2-3 paragraphs" in suffix
    assert [line for line in suffix.split("\n") if line.startswith("- ")] == lines


def extract_embedded_json(prompt: str):
    prefix, suffix = GENERIC_TEMPLATE.split("%s")
    assert (
        prompt.startswith(prefix)
        and prompt.endswith(suffix)
        and "2-3 paragraphs" in suffix
    )
    return json.loads(prompt[len(prefix) : -len(suffix)])


def test_read_json_documents(spark, data_dir):
    actual = index_by_key(
        summarizing.read_json_documents(spark, data_dir), "summary_id"
    )
    assert {
        summary_id: (
            row.status,
            row.reason,
            row.kind,
            row.key_count,
            row.data_json and json.loads(row.data_json),
        )
        for summary_id, row in actual.items()
    } == {
        summary_id: (
            "invalid_request" if reason else "ok",
            reason,
            kind,
            kind and len(data),
            data,
        )
        for summary_id, (reason, kind, data) in parse_posted_requests(data_dir).items()
    }


def test_series_prompts(spark, data_dir):
    actual = index_by_key(
        summarizing.build_series_prompts(spark, data_dir), "document_id"
    )
    documents = sql_rows(data_dir, "FROM series_documents")
    assert len(actual) == len(documents)
    for document in documents:
        row = actual[document["document_id"]]
        if is_complete(document):
            assert (row.status, row.shown) == (
                "ok",
                min(10, len(document["observations"])),
            )
            assert row.header.startswith("- Title: ") and row.header in row.prompt
            assert_series_prompt(row.prompt, document)
        else:
            assert row[1:] == ("bad_payload", None, None, None)


def test_generic_prompts_embed_full_document(spark, data_dir):
    actual = index_by_key(
        summarizing.build_generic_prompts(spark, data_dir), "summary_id"
    )
    expected = {
        summary_id: data
        for summary_id, (_, kind, data) in parse_posted_requests(data_dir).items()
        if kind == "generic"
    }
    assert {
        summary_id: extract_embedded_json(row.prompt)
        for summary_id, row in actual.items()
    } == expected
    assert all(row.data_json in row.prompt for row in actual.values())


@pytest.mark.parametrize(
    "query", [summarizing.summarize_documents, streams.stream_summaries]
)
def test_returns_one_outcome_per_request(spark, data_dir, query):
    actual = index_by_key(query(spark, data_dir), "summary_id")
    requests = parse_posted_requests(data_dir)
    assert actual.keys() == requests.keys()
    for summary_id, (reason, kind, data) in requests.items():
        row = actual[summary_id].asDict()
        expected = {"kind": kind, "prompt": None, "summary": None, "shown": None}
        if reason:
            expected |= {"status": "invalid_request", "ref_code": 422}
        elif kind == "series" and not is_complete(data):
            expected |= {"status": "bad_payload", "ref_code": 500}
        else:
            checksum = hashlib.md5(row["prompt"].encode()).hexdigest()
            expected |= {
                "status": "ok",
                "ref_code": 200,
                "prompt": row["prompt"],
                "summary": checksum,
            }
            if kind == "series":
                expected["shown"] = min(10, len(data["observations"]))
                assert_series_prompt(row["prompt"], data)
            else:
                assert extract_embedded_json(row["prompt"]) == data
        assert row == {name: expected.get(name, value) for name, value in row.items()}


def test_data_json_is_extracted_verbatim_regardless_of_other_fields(spark):
    numbers = "[1e999, 1e-999, 12345678901234567890.123456789, -0.0]"
    data = (
        '{"z": 1, "z": 1, "numbers": %s, "data": {}, "text": "📈 \\ud800 }\\"{\\\\"}'
        % numbers
    )
    bodies = [
        '{"data":%s}',
        ' {\n"data" : %s , "note": "data", "after": {"data": {"x": 1}}} ',
        '{"before": [{"data": {}}], "a,\\"data": {}, "d\\u0061ta": %s, "b,\\"data": {}}',
        '{"data": {"replaced": 1}, "data": %s}',
    ]
    requests = make_df(
        spark,
        "summary_requests",
        [(i, timestamp_at(0), body % data) for i, body in enumerate(bodies)],
    )
    assert collect_tuples(
        read_json_documents(requests).select("key_count", "data_json")
    ) == [(4, data)] * len(bodies)


def test_series_json_can_be_omitted(spark):
    generic = '{"a": 1}'
    series = '{"series_info": {}, "observations": []}'
    requests = make_df(
        spark,
        "summary_requests",
        [(0, timestamp_at(0), '{"data": %s}' % data) for data in (generic, series)],
    )
    assert collect_tuples(
        read_json_documents(requests, series_json=False).select("data_json")
    ) == [(generic,), (None,)]


def test_parses_large_bodies_and_rejects_malformed_ones(spark):
    long_text = "x" * 20_000_100
    nested_json = "[" * 50_000 + "]" * 50_000
    large = [
        '{"a": "%s"}' % long_text,
        '{"%s": 1}' % ("k" * 60_000),
        '{"a": %s}' % ("7" * 5_000),
        '{"value": %s}' % nested_json,
    ]
    # These values are intentionally malformed.
    invalid_values = (
        nested_json[:-1],
        nested_json.replace("[]", "[1 2]"),
        f"[{'7' * 1100}, NaN]",
        nested_json + "}",
    )
    malformed = ['{"a": %s}' % value for value in invalid_values]
    rows = [
        (i, timestamp_at(0), '{"data": %s, "n": 1}' % data)
        for i, data in enumerate(large + malformed)
    ]
    parsed_df = read_json_documents(make_df(spark, "summary_requests", rows))
    parsed_df = parsed_df.selectExpr("reason", "key_count", "md5(data_json)")
    expected_valid = [
        (None, 1, hashlib.md5(data.encode()).hexdigest()) for data in large
    ]
    assert collect_tuples(parsed_df) == expected_valid + [
        ("unreadable", None, None)
    ] * len(malformed)

    responses = make_df(
        spark,
        "api_responses",
        [(1, "summarize", timestamp_at(0), 200, '{"summary": "%s"}' % long_text)],
    )
    assert collect_tuples(
        unwrap_responses(responses).selectExpr("form", "length(content)")
    ) == [("summary", len(long_text))]
    body = (
        '{"observations": [{"date": "d", "value": 1.%s}, {"value": null}], "deep": %s}'
        % ("0" * 1100, nested_json)
    )
    payloads = make_df(
        spark,
        "source_payloads",
        [(1, "A", "observations", 1, timestamp_at(0), 200, body, None)],
    )
    assert collect_tuples(decode_observations(payloads).select("date", "value")) == [
        ("d", 1.0),
        ("", None),
    ]


@pytest.mark.parametrize(
    "query", [summarizing.summarize_documents, streams.stream_summaries]
)
def test_prompt_renders_wrong_type_fields_verbatim_regardless_of_other_fields(
    spark, tmp_path, query
):
    info = {
        "id": "12345678901234567890",
        "title": '{"fr": 1.50,"en":"Output"}',
        "units": "5",
        "frequency": "1E3",
    }
    fields = ", ".join(f'"{name}": {text}' for name, text in info.items())
    body = (
        '{"data": {"series_info": {%s}, "observations": [{"date": 2024.10, "value": 7}], "unrelated": %%s}}'
        % fields
    )
    extras = "1", "7" * 1100, '"%s"' % ("x" * 17_000_000)
    rows = [(i, timestamp_at(0), body % extra) for i, extra in enumerate(extras)]
    prompts = [
        row.prompt
        for row in query(
            spark, write_tables(tmp_path, {"summary_requests": rows})
        ).collect()
    ]
    assert prompts == prompts[:1] * 3
    assert_series_prompt(
        prompts[0],
        {"series_info": info, "observations": [{"date": "2024.10", "value": 7}]},
    )


def test_value_exceeding_variant_size_limit_is_not_truncated(spark):
    size = 135_000_000

    def make_large_body_df(template: str, *columns: str):
        prefix, suffix = template.split("%s")
        body_expr = f"'{prefix}' || repeat('x', id) || '{suffix}' AS body"
        return spark.range(size, size + 1).selectExpr(body_expr, *columns)

    prompts = build_generic_prompts(
        read_json_documents(make_large_body_df('{"data": {"value": "%s"}}'))
    )
    assert collect_tuples(prompts.selectExpr("length(prompt)")) == [
        (len(GENERIC_TEMPLATE % '{"value": ""}') + size,)
    ]
    responses = make_large_body_df(
        '{"summary": "%s"}',
        "1 AS response_id",
        "'summarize' AS endpoint",
        "200 AS http_status",
    )
    assert collect_tuples(
        unwrap_responses(responses).selectExpr("form", "length(content)")
    ) == [("summary", size)]
    payload_columns = (
        "1 AS payload_id",
        "'A' AS series_id",
        "'metadata' AS kind",
        "0 AS fetched_at",
        "200 AS http_status",
    )
    payloads = make_large_body_df(
        '{"seriess": [{"title": "%s"}]}', *payload_columns, "'' AS error_text"
    )
    assert collect_tuples(
        decode_series_metadata(payloads).selectExpr("length(title)")
    ) == [(size,)]


def test_reads_request_files_from_directory(spark, tmp_path):
    # The last two files are intentionally malformed.
    files = {"7.json": '{\n"data": {"é": 1}\n}'.encode(), "note.json": b"{}"}
    files |= {"8.json": b'{"data": {"\xff": 1}}', "9.json": b"{"}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    documents = index_by_key(
        read_json_documents(read_request_files(spark, str(tmp_path))), "summary_id"
    )

    assert json.loads(documents.pop(7).data_json) == {"é": 1}
    assert [documents.pop(summary_id).reason for summary_id in (8, 9)] == [
        "unreadable"
    ] * 2
    assert [row.reason for row in documents.values()] == ["missing_data"]


def test_converts_arbitrary_rows_to_requests(spark):
    df = make_df(
        spark, "firm int, trade string, takings array<double>", [(4, None, [1.5])]
    )
    row = read_json_documents(rows_as_requests(df, "firm")).first()
    assert (row.summary_id, row.kind) == (4, "generic")
    assert json.loads(row.data_json) == {"firm": 4, "trade": None, "takings": [1.5]}
