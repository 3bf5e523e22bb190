"""Test line deduplication against a brute-force reference implementation."""

import random
from collections import defaultdict

import pytest

from seriesmill.llm import tasks
from seriesmill.llm.line_dedup import dedup_lines, drop_shared_lines, build_keep_bitmaps
from tests.llm.support import (
    TEXT_SCHEMA,
    ascii_lower,
    conflicting_columns_preserved,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_query_plan


def brute_force(texts, min_documents, keep_first):
    lines_by_doc = [text.split("\n") for text in texts]
    occurrences_by_key = defaultdict(list)
    for doc_id, lines in enumerate(lines_by_doc):
        for position, line in enumerate(lines):
            if key := ascii_lower(line).strip(" \t\n\v\f\r"):
                occurrences_by_key[key].append((doc_id, position))
    duplicate_groups = (
        group
        for group in occurrences_by_key.values()
        if len({doc_id for doc_id, _ in group}) >= min_documents
    )
    dropped = {
        occurrence for group in duplicate_groups for occurrence in group[keep_first:]
    }
    for doc_id, lines in enumerate(lines_by_doc):
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (10, True), (1, True)]
)
def test_deduplicates_across_partition_and_batch_boundaries(
    spark, setting, min_documents, keep_first
):
    setting("spark.sql.shuffle.partitions", 13)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    lines = [
        *(f"line {number}" for number in range(30)),
        *[" Menu\r", "menu"] * 10,
        "",
        " \t",
        "É",
        "é",
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(80)]
    texts += ["only here\n" * 150, "\n".join(rng.choices(lines, k=200))]

    actual = dedup_lines(make_texts_df(spark, texts), min_documents, keep_first)
    assert_same_rows(actual, brute_force(texts, min_documents, keep_first))


@pytest.mark.parametrize(
    "limit", [tasks.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_handles_edge_case_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", limit)
    long_text = "\n".join(map(str, range(10, 100_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "a\nx"),
        (4, "A\ny"),
        (4, "z"),
        (5, f"{long_text}\na"),
    ]
    result = dedup_lines(
        add_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows), "n_lines"),
        2,
        keep_first=True,
    ).collect()
    assert conflicting_columns_preserved(result)
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result],
        [
            (1, None, 1, 0),
            (2, "", 1, 0),
            *[(3, "twice", 1, 0)] * 2,
            (None, "x", 2, 1),
            (4, "A\ny", 2, 0),
            (4, "z", 1, 0),
            (5, long_text, 99_991, 1),
        ],
    )
    assert dedup_lines(make_texts_df(spark, [])).collect() == []


@pytest.mark.parametrize(("limit", "shuffles_texts"), [(1 << 20, False), (1000, True)])
def test_shuffles_texts_only_when_bitmaps_exceed_broadcast_limit(
    spark, monkeypatch, limit, shuffles_texts
):
    monkeypatch.setattr(tasks, "MAX_BROADCAST_BYTES", limit)
    texts = [f"menu\npage {number}" for number in range(20)]
    result = dedup_lines(make_texts_df(spark, texts))
    assert ("Exchange hashpartitioning" in get_query_plan(result)) == shuffles_texts
    assert_same_rows(result, brute_force(texts, min_documents=10, keep_first=False))


def test_bitmaps_are_sparse_and_exclude_text(spark):
    bitmaps = build_keep_bitmaps(
        make_texts_df(spark, ["\n" * 127 + "x", "x", "y"]), min_documents=2
    )
    assert "text#" not in get_query_plan(bitmaps)
    assert_same_rows(
        bitmaps.selectExpr("doc_id", "inline(keep_bitmap)"),
        [(0, 1, 2**63 - 1), (1, 0, -2)],
    )


def test_drop_shared_lines_preserves_schema_and_drops_only_emptied_documents(spark):
    rows = [
        (1, "a\nb", 99),
        (2, "a\n\nb", 4),
        (3, "é\nb", 3),
        (4, " ", None),
        (5, None, None),
    ]
    documents = make_df(spark, f"{TEXT_SCHEMA}, n_chars long", rows)
    result = drop_shared_lines(documents, min_documents=2, keep_first=True)
    assert result.dtypes == documents.dtypes
    assert_same_rows(result, [rows[0], (3, "é", 1), *rows[3:]])
