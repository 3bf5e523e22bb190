"""Tests for the ML models: holdout accuracy, no data leakage, and reproducibility."""

import zlib
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from seriesmill.learning import forecast, seasonality, shapes, units
from seriesmill.operators.observations import points
from seriesmill.queries import predicting
from seriesmill.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    make_df,
    points_by_series,
    sql_rows,
    collect_tuples,
)


def is_held_out(series_id: str) -> bool:
    return zlib.crc32(series_id.encode()) % 5 == 0


def held_out_accuracy(rows) -> float:
    return np.mean([row.predicted == row.label for row in rows if row.held_out])


@pytest.mark.parametrize(
    "query",
    [
        predicting.forecast_next_values,
        predicting.cluster_series_shapes,
        predicting.predict_missing_units,
        predicting.predict_seasonal_adjustment,
    ],
)
def test_results_are_independent_of_partitioning(spark, sample_dir, setting, query):
    expected = collect_tuples(query(spark, sample_dir))
    setting("spark.sql.shuffle.partitions", 7)
    setting("spark.sql.adaptive.enabled", "false")
    assert_same_rows(query(spark, sample_dir), expected, tolerance=1e-12)


def test_forecasts_report_latest_observations(spark, data_dir):
    result_df = predicting.forecast_next_values(spark, data_dir)
    expected = [
        (
            series_id,
            *series[-1],
            series[-2][1],
            float(np.abs(np.diff([value for _, value in series[:-1]])).mean()),
        )
        for series_id, series in points_by_series(data_dir).items()
        if len(series) >= 24
    ]
    assert_same_rows(result_df.drop("predicted", "next_value"), expected)
    assert np.isfinite(
        collect_tuples(result_df.select("predicted", "next_value"))
    ).all()


def test_forecasts_beat_naive_baseline(spark, sample_dir):
    rows = (
        predicting.forecast_next_values(spark, sample_dir).where("scale > 0").collect()
    )

    def compute_loss(column: str) -> float:
        return np.mean(
            [min(5, abs(row.actual - row[column]) / row.scale) for row in rows]
        )

    assert compute_loss("predicted") < 0.9 * compute_loss("naive")


def test_backtest_does_not_leak_held_out_values(spark, sample_dir):
    original_df = points(Tables(spark, sample_dir).history())
    is_last = col("obs_date") == F.max("obs_date").over(Window.partitionBy("series_id"))
    altered_df = original_df.withColumn(
        "value", when(is_last, 1e6).otherwise(col("value"))
    )
    original_predictions, altered_predictions = (
        forecast.forecast_next_values(df).select("series_id", "predicted")
        for df in (original_df, altered_df)
    )
    assert_same_rows(original_predictions, altered_predictions, tolerance=0)


@pytest.mark.parametrize("peak", [1, 6, 12])
def test_forecast_captures_annual_seasonality(spark, peak):
    obs_dates = [
        date(year, month, 1) for year in range(2010, 2021) for month in range(1, 13)
    ]
    rows = [
        ("S", obs_date, 10.0 * (obs_date.month == peak))
        for obs_date in obs_dates
        if obs_date <= date(2020, peak, 1)
    ]
    series_df = make_df(spark, "series_id string, obs_date date, value double", rows)
    (row,) = forecast.forecast_next_values(series_df).collect()
    assert (
        row.predicted > row.naive + row.scale
        and row.next_value < row.actual - row.scale
    )


def expected_shapes(data_dir: str) -> dict[str, np.ndarray]:
    series_points = points_by_series(data_dir)
    tails = {
        series_id: np.array([value for _, value in series[-20:]])
        for series_id, series in series_points.items()
    }
    return {
        series_id: (tail - tail.mean()) / tail.std()
        for series_id, tail in tails.items()
        if len(tail) == 20 and np.ptp(tail)
    }


def distances_to_centroids(vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    centroids = [
        vectors[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)
    ]
    return np.linalg.norm(vectors[:, None] - np.array(centroids), axis=2)


def test_series_are_assigned_to_nearest_centroid(spark, data_dir):
    actual = index_by_key(
        predicting.cluster_series_shapes(spark, data_dir), "series_id"
    )
    expected = expected_shapes(data_dir)
    assert actual.keys() == expected.keys()
    cluster_ids, assignments = np.unique(
        [actual[series_id].cluster for series_id in expected], return_inverse=True
    )
    distances = distances_to_centroids(np.array(list(expected.values())), assignments)

    assert set(cluster_ids) <= set(range(8))
    assert [actual[series_id].distance for series_id in expected] == pytest.approx(
        distances[np.arange(len(assignments)), assignments], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98


def test_clustering_cost_is_close_to_best_of_ten_kmeans_runs(spark, sample_dir):
    vectors = np.array(list(expected_shapes(sample_dir).values()))
    costs = []
    for seed in range(10):
        clusters = np.random.default_rng(seed).integers(8, size=len(vectors))
        for _ in range(100):
            distances = distances_to_centroids(vectors, clusters)
            clusters = distances.argmin(axis=1)
        costs.append((distances.min(axis=1) ** 2).sum())
    clustered_rows = predicting.cluster_series_shapes(spark, sample_dir).collect()
    assert sum(row.distance**2 for row in clustered_rows) < 1.05 * min(costs)


def test_identical_shapes_form_single_cluster(spark):
    rows = [
        (series_id, date(2024, 1, day), float(day))
        for series_id in "AB"
        for day in range(1, 21)
    ]
    clustered_df = shapes.cluster_series_shapes(
        make_df(spark, "series_id string, obs_date date, value double", rows)
    )
    assert_same_rows(clustered_df, [("A", 0, 0.0), ("B", 0, 0.0)])


def test_units_are_predicted_for_every_series(spark, data_dir):
    actual = index_by_key(
        predicting.predict_missing_units(spark, data_dir), "series_id"
    )
    catalog = sql_rows(data_dir, "FROM series_catalog")
    prediction_by_title = {}
    training_labels = {
        series["units"]
        for series in catalog
        if series["units"] and not is_held_out(series["series_id"])
    }
    assert len(actual) == len(catalog)
    for series in catalog:
        row = actual[series["series_id"]]
        assert (row.label, row.held_out) == (
            series["units"] or None,
            bool(row.label) and is_held_out(row.series_id),
        )
        assert row.predicted in training_labels
        assert row.predicted == prediction_by_title.setdefault(
            series["title"].lower(), row.predicted
        )


def test_units_held_out_accuracy_meets_threshold(spark, sample_dir):
    assert (
        held_out_accuracy(predicting.predict_missing_units(spark, sample_dir).collect())
        >= 0.85
    )


def test_held_out_labels_are_excluded_from_training(spark):
    series_id = next(
        series_id for series_id in map(str, range(99)) if is_held_out(series_id)
    )
    catalog = make_df(
        spark,
        "series_catalog",
        [(series_id, "", "Output", "Tonnes", None, None, timestamp_at(0))],
    )
    assert collect_tuples(units.predict_missing_units(catalog)) == [
        (series_id, "Tonnes", True, None)
    ]


def test_seasonal_adjustment_is_predicted_for_long_monthly_and_quarterly_series(
    spark, data_dir
):
    result_df = predicting.predict_seasonal_adjustment(spark, data_dir)
    series_points = points_by_series(data_dir)
    expected = []
    for series_id, *_, frequency, adjustment, _ in (
        row.values() for row in sql_rows(data_dir, "FROM series_catalog")
    ):
        if (
            frequency in ("Monthly", "Quarterly")
            and len(series_points.get(series_id, [])) >= 36
        ):
            has_label = adjustment in ("Adjusted", "Unadjusted")
            expected.append(
                (
                    series_id,
                    adjustment if has_label else None,
                    has_label and is_held_out(series_id),
                )
            )

    assert_same_rows(result_df.select("series_id", "label", "held_out"), expected)
    for row in result_df.collect():
        assert 0 <= row.probability <= 1 and (row.predicted == "Adjusted") == (
            row.probability >= 0.5
        )


def test_seasonal_adjustment_held_out_accuracy_meets_threshold(spark, sample_dir):
    assert (
        held_out_accuracy(
            predicting.predict_seasonal_adjustment(spark, sample_dir).collect()
        )
        >= 0.85
    )


def test_single_class_training_data_gives_probability_of_one_half(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    result_df = seasonality.predict_seasonal_adjustment(
        tables.catalog(), points(tables.history())
    )
    assert collect_tuples(result_df.select("label", "probability").distinct()) == [
        ("Unadjusted", 0.5)
    ]
