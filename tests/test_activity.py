"""Tests comparing the activity index with a dense singular value decomposition (SVD)."""

from datetime import date

import numpy as np
import pytest

from seriesmill.queries.trends import activity_index
from tests.support import (
    timestamp_at,
    points_by_series,
    sql_rows,
    collect_tuples,
    write_tables,
)


def dense_changes(data_dir: str) -> tuple[list[date], np.ndarray]:
    """Return the months and a matrix of monthly changes with one row per eligible series (NaN where missing)."""
    query = "SELECT series_id FROM series_catalog WHERE frequency = 'Monthly' AND seasonal_adjustment = 'Adjusted'"
    points, rows = points_by_series(data_dir), []
    for series in sql_rows(data_dir, query):
        levels = {
            day.year * 12 + day.month - 1: value
            for day, value in points.get(series["series_id"], [])
        }
        changes = {
            month: level / 2 - levels[month - 1] / 2
            for month, level in levels.items()
            if month - 1 in levels
        }
        if (
            len(changes) >= 24
            and max(changes.values()) - min(changes.values()) > 0.5e-6
        ):
            rows.append(changes)
    months = sorted(set().union(*rows))
    matrix = np.array(
        [[changes.get(month, np.nan) for month in months] for changes in rows]
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months], matrix


def assert_first_component(spark, data_dir: str) -> None:
    months, changes = dense_changes(data_dir)
    scaled = changes / np.nanmax(np.abs(changes), axis=1, keepdims=True)
    z_scores = np.nan_to_num(
        (scaled.T - np.nanmean(scaled, axis=1)) / np.nanstd(scaled, axis=1)
    ).T
    month_starts, *counts, activity, variance_ratios = map(
        np.array, zip(*sorted(collect_tuples(activity_index(spark, data_dir))))
    )
    loadings = z_scores @ activity

    assert month_starts.tolist() == months
    assert np.array_equal(
        counts, np.sum([~np.isnan(changes), changes > 0, changes < 0], axis=1)
    )
    assert activity @ activity == pytest.approx(1) and loadings.sum() >= -1e-9
    assert loadings @ loadings == pytest.approx(
        np.linalg.norm(z_scores, 2) ** 2, rel=1e-5
    )
    assert variance_ratios == pytest.approx(loadings @ loadings / (z_scores**2).sum())


def test_index_matches_first_principal_component_on_sample_data(spark, sample_dir):
    assert_first_component(spark, sample_dir)


@pytest.mark.parametrize("count", [1, 300])
def test_index_handles_uncorrelated_series_with_gaps_and_extreme_values(
    spark, tmp_path, count
):
    rng = np.random.default_rng(0)
    levels = {
        f"S{i}": rng.normal(size=rng.integers(30, 400)).cumsum() for i in range(count)
    }
    levels |= {
        "HUGE": [1.7e308, -1.7e308] * 15,
        "STRAIGHT": range(40),
        "SHORT": rng.normal(size=24),
    }
    catalog = [
        (name, name, "", None, "Monthly", "Adjusted", timestamp_at(0))
        for name in levels
    ]
    catalog.append(("RAW", "RAW", "", None, "Monthly", "Unadjusted", timestamp_at(0)))
    levels["RAW"] = [0, 1] * 20
    history = [
        (
            0,
            name,
            f"{1990 + month // 12}-{month % 12 + 1:02}-{day}",
            "." if month == 50 else str(value),
            timestamp_at(0),
        )
        for name, values in levels.items()
        for month, level in enumerate(values)
        for day, value in (("01", 0), ("28", level))
    ]
    assert_first_component(
        spark,
        write_tables(
            tmp_path, {"series_catalog": catalog, "raw_observations": history}
        ),
    )
