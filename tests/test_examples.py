"""Example-based tests for the request, payload and document processing rules."""

import json

from seriesmill.operators import documents, payloads, posted, prompts, reports, requests
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    make_df,
    collect_tuples,
)

INFO = ("OUTPUT", "Total Output", "Crowns", "", None)


def make_payloads_df(spark, kind: str, bodies, http_status=200):
    rows = [
        (i, "ASKED", kind, 1, timestamp_at(0), http_status, body, None)
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, "source_payloads", rows)


def get_validation_results(spark, kind: str, bodies, http_status=200) -> dict:
    validated_df = payloads.judge_payloads(
        make_payloads_df(spark, kind, bodies, http_status)
    )
    return {
        row.body: (row.status, row.reason, row.ref_code)
        for row in validated_df.collect()
    }


def make_documents_df(spark, *observation_lists):
    rows = [
        (i, "OUTPUT", INFO, observations, None, timestamp_at(i))
        for i, observations in enumerate(observation_lists)
    ]
    return make_df(spark, "series_documents", rows)


def test_whitespace_padded_id_is_invalid_until_normalized(spark):
    raw_df = make_df(
        spark,
        "request_id int, series_id string",
        enumerate(["a-b_1", " out\n", "___", "   ", "OUT@1"]),
    )
    normalized_df = requests.normalize_requests(raw_df)

    def get_rejection_reasons(df) -> list:
        return [
            row.reason
            for row in requests.validate_requests(df).orderBy("request_id").collect()
        ]

    assert get_rejection_reasons(raw_df) == [
        None,
        "bad_characters",
        "bad_characters",
        "blank",
        "bad_characters",
    ]
    assert get_rejection_reasons(normalized_df) == [
        None,
        None,
        "bad_characters",
        "empty",
        "bad_characters",
    ]


def test_validates_metadata_payloads(spark):
    expected = {
        '{"seriess": [{}]}': ("ok", None, 200),
        '{"seriess": [{"units": null}, {"title": null}]}': ("ok", None, 200),
        '{"seriess": [{"id": "A", "id": "B"}]}': ("ok", None, 200),
        '{"seriess": []}': ("not_found", "no_series", 404),
        "{}": ("not_found", "no_series", 404),
        '{"seriess": [{"title": null}]}': ("bad_payload", "bad_record", 404),
        '{"seriess": {}}': ("bad_payload", "not_a_list", 404),
        '{"seriess": [{}]} and more': ("bad_payload", "unreadable", 404),
    }
    assert get_validation_results(spark, "metadata", expected) == expected


def test_validates_observation_payloads(spark):
    expected = {
        '{"observations": []}': ("ok", None, 200),
        '{"observations": [{"value": null}]}': ("ok", None, 200),
        "{}": ("bad_payload", "missing_key", 404),
        '{"observations": null}': ("bad_payload", "not_a_list", 500),
        '{"observations": [{"date": "2024-01-01"}]}': (
            "bad_payload",
            "bad_record",
            500,
        ),
        '{"observations": [{"date": null, "value": "1"}, {}]}': (
            "bad_payload",
            "bad_record",
            404,
        ),
    }
    assert get_validation_results(spark, "observations", expected) == expected


def test_upstream_404_is_classified_as_source_error(spark):
    assert get_validation_results(spark, "metadata", ["{}"], http_status=404) == {
        "{}": ("source_error", "http_error", 500)
    }


def test_missing_metadata_fields_use_defaults(spark):
    decoded_df = payloads.decode_series_metadata(
        make_payloads_df(spark, "metadata", ['{"seriess": [{}, {"id": "X"}]}'])
    )
    assert collect_tuples(decoded_df) == [
        (0, "ASKED", timestamp_at(0), "ASKED", "", None, None, None)
    ]


def test_rows_with_missing_or_unparseable_values_are_preserved(spark):
    records = [
        {"date": "2024-25-01", "value": "24800.0"},
        {"value": "."},
        {"value": "junk"},
        {"value": 12345678.9},
    ]
    payloads_df = make_payloads_df(
        spark, "observations", [json.dumps({"observations": records})]
    )
    assert_same_rows(
        payloads.decode_observations(payloads_df).select(
            "src_pos", "date", "value_raw", "value"
        ),
        [
            (1, "2024-25-01", "24800.0", 24800.0),
            (2, "", ".", None),
            (3, "", "junk", None),
            (4, "", None, 12345678.9),
        ],
    )


def test_preview_formats_twenty_rows_and_reports_total_count(spark):
    observations = [
        ("d", value) for value in [25000.0, 25000.5, None, 24800.25, 0.0] * 5
    ]
    preview = index_by_key(
        reports.preview_observations(make_documents_df(spark, observations)), "pos"
    )

    assert [preview[pos].value_text for pos in range(1, 6)] == [
        "25,000",
        "25,000.5",
        "N/A",
        "24,800.25",
        "0",
    ]
    assert [row.note for row in preview.values()] == [
        "Showing 20 of 25 observations"
    ] * 20


def test_prompt_includes_first_ten_observations_in_source_order(spark):
    observations = [
        (f"2024-{month:02d}-01", 1000.0 + month if month > 1 else None)
        for month in range(1, 20)
    ]
    prompt_row = prompts.build_series_prompts(
        make_documents_df(spark, observations)
    ).first()

    assert prompt_row.header.splitlines() == [
        "- Title: Total Output",
        "- Series ID: OUTPUT",
        "- Units: Crowns",
        "- Frequency: ",
        "- Seasonal Adjustment: N/A",
    ]
    assert (
        "showing 10 most recent):\n- 2024-01-01: No data available\n- 2024-02-01: 1002.0\n"
        in prompt_row.prompt
    )
    assert prompt_row.prompt.count("2024-") == 10


def test_unwrap_responses_extracts_client_display_text(spark):
    cases = [
        (200, '{"summary": "Text"}', True, "Text"),
        (200, '"Bare text"', True, "Bare text"),
        (200, '{"other": 1}', True, '{"other": 1}'),
        (404, '{"detail": "No such series"}', False, "No such series"),
        (500, "<html>", False, "HTTP error! status: 500"),
    ]
    responses_df = make_df(
        spark,
        "api_responses",
        [(n, "summarize", timestamp_at(0), *case[:2]) for n, case in enumerate(cases)],
    )
    assert_same_rows(
        posted.unwrap_responses(responses_df).drop("form"),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


def test_only_changes_within_prompt_window_require_new_summary(spark):
    window = [(f"day {i}", 0.0) for i in range(10)]
    negative_zeros = [(date, -0.0) for date, _ in window]
    documents_df = make_documents_df(
        spark,
        [*window, ("old", 1.0)],
        [*negative_zeros, ("old", 2.0)],
        [("new", 1.0), *window],
    )
    assert_same_rows(
        documents.document_changes(documents_df).select(
            "document_id", "added", "revised", "needs_summary"
        ),
        [(0, None, None, True), (1, 0, 1, False), (2, 1, 0, True)],
    )
