"""Tests comparing the iterative and approximate queries with brute-force reference implementations."""

import bisect
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from seriesmill.analytics import comovement
from seriesmill.analytics.decomposition import SMOOTHING
from seriesmill.operators import identity, traffic
from seriesmill.operators.components import connected_components
from seriesmill.queries import demand, trends
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    make_df,
    points_by_series,
    sql_rows,
    collect_tuples,
)

POINT_SCHEMA = "series_id string, obs_date date, value double"
MONTHS = [
    (2022, 12),
    *((year, month) for year in (2023, 2024) for month in range(1, 13)),
]


def test_trend_and_cycle_matches_dense_solver(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(trends.trend_and_cycle(spark, data_dir))
    }
    points = points_by_series(data_dir)
    num_checked = 0
    for series in sql_rows(data_dir, "FROM series_catalog"):
        if series["frequency"] in SMOOTHING and series["series_id"] in points:
            days, values = zip(*points[series["series_id"]])
            second_diff = np.diff(np.eye(len(values)), 2, axis=0)
            trend = np.linalg.solve(
                np.eye(len(values))
                + SMOOTHING[series["frequency"]] * second_diff.T @ second_diff,
                values,
            )
            decomposition = np.array(
                [actual[series["series_id"], day] for day in days]
            ).T
            np.testing.assert_allclose(
                decomposition,
                [values, trend, values - trend],
                0,
                1e-8 * np.abs(values).max(),
            )
            num_checked += len(days)
    assert num_checked == len(actual) > 0


def test_outlying_steps(spark, data_dir):
    expected = []
    for series_id, points in points_by_series(data_dir).items():
        steps = {
            point: point[1] - prev_point[1] for prev_point, point in pairwise(points)
        }
        tolerance, round_no = 1e-9 * max(abs(value) for _, value in points), 0
        while len(steps) >= 12:
            mean, threshold = (
                statistics.fmean(steps.values()),
                3 * statistics.stdev(steps.values()) + tolerance,
            )
            outliers, round_no = [
                point for point, step in steps.items() if abs(step - mean) > threshold
            ], round_no + 1
            if not outliers:
                break
            expected += [
                (series_id, *point, steps.pop(point), round_no) for point in outliers
            ]
    assert max(row[-1] for row in expected) > 1
    assert_same_rows(trends.outlying_steps(spark, data_dir), expected)


def test_key_observations(spark, data_dir):
    def get_interpolation_error(point, polyline) -> float:
        index = bisect.bisect(polyline, point)
        (start, start_value), (end, end_value) = polyline[index - 1 : index + 1]
        return abs(
            point[1]
            - start_value
            - (end_value - start_value) * ((point[0] - start) / (end - start))
        )

    expected = []
    for series_id, points in points_by_series(data_dir).items():
        selected, tolerance = sorted({points[0], points[-1]}), 1e-9 * max(
            abs(value) for _, value in points
        )
        while len(selected) < min(10, len(points)):
            polyline = sorted(selected)
            errors = {
                point: get_interpolation_error(point, polyline)
                for point in points
                if point not in selected
            }
            max_error = max(errors.values())
            selected.append(
                min(
                    point
                    for point, error in errors.items()
                    if error >= max_error - tolerance
                )
            )
        expected += [
            (series_id, pick_no, *point)
            for pick_no, point in enumerate(selected, start=1)
        ]
    assert_same_rows(trends.key_observations(spark, data_dir), expected)


def assert_finds_similar_pairs(result, points: dict[str, list[tuple]]) -> None:
    changes = {}
    for series_id, series in sorted(points.items()):
        levels = {(day.year, day.month): value for day, value in series}
        if (
            levels.keys() >= set(MONTHS)
            and np.ptp(diffs := np.diff([levels[month] for month in MONTHS])) > 1e-6
        ):
            changes[series_id] = diffs
    matrix = np.corrcoef(list(changes.values()))
    expected = {
        (a, b): matrix[i, j]
        for (i, a), (j, b) in combinations(enumerate(changes), 2)
        if matrix[i, j] >= 0.95
    }

    rows = collect_tuples(result)
    actual = {(a, b): correlation for a, b, correlation in rows}
    assert len(rows) == len(actual) >= 0.98 * len(expected) > 0
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_similar_series_pairs(spark, data_dir):
    assert_finds_similar_pairs(
        trends.similar_series_pairs(spark, data_dir), points_by_series(data_dir)
    )


def test_similar_series_pairs_with_many_duplicates(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(comovement, "_TILE_SIDE", 7)
    rng = np.random.default_rng(4)
    signal = rng.normal(size=25)
    days = [date(*month, 1) for month in MONTHS]
    noise_levels = [0] * 30 + [0.22] * 60 + [5] * 30
    points = {
        f"S{i}": list(zip(days, np.cumsum(signal + noise * rng.normal(size=25))))
        for i, noise in enumerate(noise_levels)
    }
    df = make_df(
        spark,
        POINT_SCHEMA,
        [
            (series_id, *point)
            for series_id, series in points.items()
            for point in series
        ],
    )
    assert_finds_similar_pairs(
        comovement.similar_series_pairs(df, date(2024, 12, 1)), points
    )


def test_change_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    changes_by_frequency = defaultdict(list)
    points = points_by_series(data_dir)
    for series in sql_rows(data_dir, "FROM series_catalog"):
        for (_, prev_value), (_, value) in pairwise(
            points.get(series["series_id"], [])
        ):
            if prev_value:
                changes_by_frequency[series["frequency"] or ""].append(
                    (value - prev_value) / abs(prev_value)
                )

    rows = collect_tuples(trends.approx_change_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        product(changes_by_frequency, (1, 5, 25, 50, 75, 95, 99))
    )
    for frequency, percentile, count, estimate in rows:
        changes = sorted(changes_by_frequency[frequency])
        ranks = range(
            bisect.bisect_left(changes, estimate) + 1,
            bisect.bisect_right(changes, estimate) + 1,
        )
        assert count == len(changes)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.002 * count + 1
        )


def test_distinct_series_estimates(spark, data_dir):
    requests = sql_rows(
        data_dir,
        "SELECT series_id, requested_at::DATE AS day FROM valid_requests",
        "valid_requests",
    )
    periods = defaultdict(list)
    first_day = min(request["day"] for request in requests)
    for series_id, day in (request.values() for request in requests):
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            periods[period].append(series_id)

    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(demand.approx_distinct_series(spark, data_dir))
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.03, abs=1))
        for key, ids in periods.items()
    }


def assert_finds_popular_series(result, counts: Counter) -> None:
    total = counts.total()
    actual = index_by_key(result, "series_id")
    assert (
        actual.keys()
        >= {series_id for series_id, count in counts.items() if count >= 0.005 * total}
        != set()
    )
    for series_id, row in actual.items():
        assert row.total_requests == total and counts[series_id] >= 0.004 * total
        assert abs(row.request_estimate - counts[series_id]) <= 0.001 * total


def test_popular_series(spark, data_dir):
    counts = Counter(
        row["series_id"]
        for row in sql_rows(data_dir, "FROM valid_requests", "valid_requests")
    )
    assert_finds_popular_series(demand.approx_popular_series(spark, data_dir), counts)


def test_popular_series_when_cardinality_exceeds_sketch_capacity(spark):
    ids = [f"RARE{i}" for i in range(99_100)] + ["ABOVE"] * 501 + ["BELOW"] * 399
    requests = make_df(
        spark,
        "fetch_requests",
        [(i, series_id, 1, timestamp_at(0)) for i, series_id in enumerate(ids)],
    )
    assert_finds_popular_series(traffic.approx_popular_series(requests), Counter(ids))


def test_fetch_schedule_matches_per_account_fifo_queue(spark, data_dir):
    requests = sql_rows(
        data_dir,
        "SELECT requested_at, request_id, account_id FROM valid_requests",
        "valid_requests",
    )
    next_available_at, expected = {}, []
    for requested_at, request_id, account_id in sorted(
        tuple(request.values()) for request in requests
    ):
        start = max(requested_at, next_available_at.get(account_id, requested_at))
        next_available_at[account_id] = start + timedelta(seconds=1)
        expected.append((request_id, start))
    assert_same_rows(
        demand.schedule_fetches(spark, data_dir).select("request_id", "start_at"),
        expected,
    )


def test_connected_components_on_path_star_and_random_graphs(spark, hot_keys):
    rng = Random(5)
    nodes = rng.sample(range(900), 900)
    edges = [*pairwise(nodes[:300]), *((nodes[300], leaf) for leaf in nodes[300:600])]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(170)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "one int, other int", edges)), expected
    )


def test_long_alias_chain_is_fully_resolved(spark):
    id_col = col("id")
    successor = (
        when(id_col == 2999, 1500).when(id_col == 999, 999).otherwise(id_col + 1)
    )
    catalog = (
        spark.range(3000)
        .select(id_col.cast("string"), successor.cast("string"))
        .toDF("series_id", "reported_id")
    )
    expected = [
        (
            (str(n), "resolved", "999", 999 - n)
            if n < 1000
            else (str(n), "loop", None, None)
        )
        for n in range(3000)
    ]
    assert_same_rows(identity.resolve_series_aliases(catalog), expected)


@pytest.mark.parametrize(("third", "sizes"), [("C", [1, 1, 1]), ("", [3, 3, 3])])
def test_empty_reported_id_matches_only_empty_series_id(spark, third, sizes):
    catalog = make_df(
        spark,
        "series_catalog",
        [
            (name, "", "", None, None, None, timestamp_at(0))
            for name in ("A", "B", third)
        ],
    )
    assert [
        row.group_size for row in identity.duplicate_series_groups(catalog).collect()
    ] == sizes
