"""Test that splitting hot keys rebalances partitions without changing results."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from seriesmill.operators import requests
from seriesmill.skew import joins
from seriesmill.skew.dividing import split_into_batches
from seriesmill.skew.hot_keys import estimate_salt_buckets
from seriesmill.skew.joins import skew_join
from seriesmill.skew.ordering import (
    OrderedGroups,
    lead,
    lag,
    running_count,
    running_max,
    total_count,
)
from seriesmill.sources.tables import Tables
from seriesmill.storage.scratch import checkpointed
from tests.support import assert_same_rows, make_df, get_query_plan, collect_tuples


@pytest.fixture
def lopsided(spark, setting):
    """Return a skewed DataFrame with a third of its rows on key 0, disabling AQE and automatic broadcast joins."""
    setting("spark.sql.shuffle.partitions", 16)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return spark.range(90_000).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )


def largest_partition_share(df) -> float:
    sizes = [
        size
        for _, size in checkpointed(df).groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_only_hot_keys_are_salted(lopsided):
    salt_buckets = estimate_salt_buckets(lopsided, ["key"], ["id"])
    assert collect_tuples(
        lopsided.where(salt_buckets > 1).select("key").distinct()
    ) == [(0,)]
    assert estimate_salt_buckets(lopsided, ["id"], ["id"]) is None


def test_skew_join_distributes_hot_key_across_partitions(spark, lopsided):
    joined_df = skew_join(
        lopsided,
        spark.range(90_000).toDF("key").withColumn("found", col("key")),
        "key",
        ["id"],
    )
    assert largest_partition_share(joined_df) < 0.15


def test_ordered_scan_distributes_hot_key_across_partitions(lopsided):
    numbered_df = (
        OrderedGroups.of(lopsided, ["key"], ["id"])
        .scan(position=running_count())
        .rows()
    )
    assert largest_partition_share(numbered_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, hot_keys, how):
    keys = ["hot", None, "unmatched"] * 30 + [f"cold{i}" for i in range(30)]
    df = make_df(spark, "id int, key string", enumerate(keys))
    lookup_df = make_df(
        spark,
        "key string, found int",
        [("hot", 1), ("hot", 2), ("cold3", 3), (None, 4), ("unused", 5)],
    )
    assert_same_rows(
        skew_join(df, lookup_df, "key", ["id"], how), df.join(lookup_df, "key", how)
    )


def test_scans_across_blocks_match_python_reference(spark, hot_keys):
    rng = Random(3)
    keys = ["a"] * 80 + ["b"] * 40 + [f"cold{i // 2}" for i in range(60)]
    # Filter out a long contiguous range of rows so that some blocks are empty.
    rows = [
        (key, i, rng.randrange(1000), not 20 < i < 70) for i, key in enumerate(keys)
    ]
    groups = OrderedGroups.of(
        make_df(spark, "key string, place int, item int, kept boolean", rows),
        ["key"],
        ["place"],
    )
    item = col("item")
    scanned = groups.where(col("kept")).scan(
        position=running_count(),
        size=total_count(),
        peak=running_max(item),
        before=lag(item),
        after=lead(item),
    )

    expected = []
    for _, group in groupby((row for row in rows if row[3]), key=lambda row: row[0]):
        group = list(group)
        items = [row[2] for row in group]
        columns = zip(group, accumulate(items, max), [None, *items], [*items[1:], None])
        expected += [
            (*row, position, len(group), *rest)
            for position, (row, *rest) in enumerate(columns, start=1)
        ]
    assert groups.blocks is not None
    assert_same_rows(scanned.rows(), expected)


def test_select_series_returns_same_rows_above_broadcast_threshold(
    spark, awkward_dir, hot_keys, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    requested_series = requests.get_requested_series(tables.requests())
    broadcast_join_df = requests.select_series(tables.history(), requested_series)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    shuffle_join_df = requests.select_series(tables.history(), requested_series)

    assert "Broadcast" in get_query_plan(
        broadcast_join_df
    ) and "Broadcast" not in get_query_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_batches_contain_every_row_exactly_once(spark):
    batches = [
        collect_tuples(batch) for batch in split_into_batches(spark.range(50), "id", 3)
    ]
    assert all(batches) and sorted(sum(batches, [])) == [(i,) for i in range(50)]
