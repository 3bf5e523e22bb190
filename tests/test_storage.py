"""Test file output and table commits."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from seriesmill.storage import tables
from seriesmill.storage.files import (
    FILE_FORMATS,
    JSON,
    write_records,
    write_with_quarantine,
)
from seriesmill.storage.scratch import CHECKPOINT_DIR, get_checkpoint_dir
from seriesmill.storage.tables import AppendTable, KeyedTable
from tests.support import assert_same_rows, timestamp_at, make_df

PAIR_SCHEMA = "key string, item int"


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_records_round_trip(spark, out, file_format):
    rows = [
        ('a "b"\r\n\u2028📈', 5e-324, timestamp_at(0.000001)),
        ("", -0.0, None),
        (None, None, None),
    ]
    written_df = write_records(
        make_df(spark, "text string, number double, time timestamp_ntz", rows),
        out,
        file_format,
    )
    assert_same_rows(written_df, rows, tolerance=0)


def test_json_output_includes_null_fields(spark, out):
    write_records(
        make_df(spark, "outer string, nested struct<inner: string>", [(None, (None,))]),
        out,
        JSON,
    )
    lines = [
        line
        for path in Path(out).glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line) for line in lines] == [
        {"outer": None, "nested": {"inner": None}}
    ]


def test_existing_directory_is_not_overwritten(spark, out):
    original_df = write_records(make_df(spark, PAIR_SCHEMA, [("a", 1)]), out)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_records(make_df(spark, PAIR_SCHEMA, [("b", 2)]), out)
    assert_same_rows(original_df, [("a", 1)])


def test_quarantines_rows_where_condition_is_false_or_null(spark, out):
    rows = [("a", 1), ("b", -1), ("c", None)]
    assert_same_rows(
        write_with_quarantine(make_df(spark, PAIR_SCHEMA, rows), col("item") > 0, out),
        rows,
    )
    assert_same_rows(spark.read.parquet(f"{out}/verdict=quarantined"), rows[1:])


def test_upsert_replaces_all_rows_with_matching_keys(spark, out):
    table = KeyedTable(spark, out, PAIR_SCHEMA, ["key"])
    assert table.is_new() and table.read().isEmpty()
    for rows in (
        [("a", 1), ("a", 2), ("b", 3)],
        [("a", 4), ("c", 5)],
        [],
        [("c", 6), ("c", None)],
    ):
        table.commit(make_df(spark, PAIR_SCHEMA, rows))

    assert_same_rows(table.read(), [("a", 4), ("b", 3), ("c", 6), ("c", None)])
    assert_same_rows(table.read(before=2), [("a", 4), ("b", 3), ("c", 5)])


def test_replayed_commit_is_idempotent(spark, out):
    table = AppendTable(spark, out, PAIR_SCHEMA)
    for version in (0, 1, 1):
        table.commit(make_df(spark, PAIR_SCHEMA, [("a", version)]), version)
    assert_same_rows(table.read(), [("a", 0), ("a", 1)])


def test_write_without_success_marker_is_ignored(spark, out):
    table = AppendTable(spark, out, PAIR_SCHEMA)
    table.commit(make_df(spark, PAIR_SCHEMA, [("lost", 0)]))
    next(Path(out).glob("*/_SUCCESS")).unlink()
    table.commit(make_df(spark, PAIR_SCHEMA, [("a", 1)]))
    assert_same_rows(table.read(), [("a", 1)])


def test_compaction_reduces_input_files_and_preserves_rows(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "_COMMITS_BEFORE_COMPACTING", 2)
    table = KeyedTable(spark, out, PAIR_SCHEMA, ["key"])
    for version in range(7):
        table.commit(
            make_df(
                spark, PAIR_SCHEMA, [("last", version), (f"only{version}", version)]
            ),
            version,
        )

    assert_same_rows(
        table.read(),
        [("last", 6), *((f"only{version}", version) for version in range(7))],
    )
    assert_same_rows(table.read(before=2), [("last", 1), ("only0", 0), ("only1", 1)])
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def test_incremental_read_misses_no_rows_after_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "_COMMITS_BEFORE_COMPACTING", 2)
    table = KeyedTable(spark, out, PAIR_SCHEMA, ["key"])
    rows = list(zip("abcd", range(4)))
    assert table.next_number() == 0
    for row in rows[:3]:
        table.commit(make_df(spark, PAIR_SCHEMA, [row]))
    assert_same_rows(table.written_since(2), rows[2:3])

    table.commit(make_df(spark, PAIR_SCHEMA, rows[3:]))
    assert_same_rows(table.written_since(2), rows)
    assert_same_rows(table.written_since(3), rows[3:])
    assert table.written_since(table.next_number()).isEmpty()


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
