"""Tests for the audit of saved documents, using hand-computed expected results."""

import math
from datetime import date

from seriesmill.plans.audit import audit_documents
from tests.support import assert_same_rows, timestamp_at, make_df, collect_tuples

STORED_VALUES = {1: "100", 2: "200", 3: "0", 4: "400", 5: "."}


def make_document(
    document_id: int, entries: list[tuple] | None, series_id: str = "A"
) -> tuple:
    observations = entries and [
        entry and {"date": f"2024-01-{entry[0]:02}", "value": entry[1]}
        for entry in entries
    ]
    return document_id, series_id, None, observations, None, timestamp_at(0)


def test_audit_distinguishes_rebasing_from_value_mismatches(spark, hot_keys, out):
    history = [
        (day, "A", f"2024-01-{day:02}", value, timestamp_at(1))
        for day, value in STORED_VALUES.items()
    ]
    history += [(9, "A", "2024-01-01", "7", timestamp_at(0)), *history]
    documents = [
        make_document(
            1,
            [
                (1, 100.0),
                (2, 202.0),
                (3, 0.0),
                (4, 400.0),
                (5, 1.0),
                (32, 1.0),
                (4, math.nan),
                (4, None),
            ],
        ),
        make_document(2, [(1, 50.0), (2, 100.0), (2, 100.0)]),
        make_document(3, [None, (1, 50.0), (2, 50.0), (3, 1.0)]),
        make_document(4, [(3, 0.0)]),
        make_document(5, None),
        make_document(6, [(1, 100.0)], "B"),
    ]
    documents_df = make_df(spark, "series_documents", documents)
    audit_df = audit_documents(
        documents_df, make_df(spark, "raw_observations", history), out
    )

    expected = [
        (1, "A", "agrees", 4, 2, 1.0, 0, None),
        (2, "A", "rebased", 3, 0, 2.0, 0, None),
        (3, "A", "disagrees", 3, 0, 2.0, 2, 3),
        (4, "A", "agrees", 1, 0, 1.0, 0, None),
        (5, "A", "unverifiable", 0, 0, 1.0, 0, None),
        (6, "B", "unverifiable", 0, 1, 1.0, 0, None),
    ]
    assert_same_rows(audit_df.drop("disagreements"), expected)
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    assert collect_tuples(quarantine_df.select(documents_df.columns)) == [documents[2]]
    expected_mismatches = [
        (3, date(2024, 1, 2), 50.0, 200.0),
        (4, date(2024, 1, 3), 1.0, 0.0),
    ]
    assert (
        collect_tuples(quarantine_df.selectExpr("inline(disagreements)"))
        == expected_mismatches
    )
