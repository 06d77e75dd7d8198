"""Test forecasts and clusters computed directly from the zone series against per-zone reference implementations."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from demandcast.columns import FORECAST, ZONE
from demandcast.models.clusters import cluster_by_daily_shape
from demandcast.queries import zones
from tests import brute_force as plain
from tests.compare import run_expected_query, to_pandas, to_spark
from tests.made_up import HOUR, make_trips_from_counts


def _load_series_by_zone(
    data_dir: str,
) -> tuple[list[datetime], dict[int, list[float]]]:
    series = to_pandas(
        run_expected_query("zone_series", data_dir), "zone_id", "pickup_datetime"
    )
    return sorted(set(series.pickup_datetime)), {
        zone: list(rows.pickups) for zone, rows in series.groupby("zone_id")
    }


def _assert_forecasts_match(result_df, expected: list[tuple]) -> None:
    actual = to_pandas(result_df, "zone_id", "step")
    assert list(zip(actual.zone_id, actual.step, actual.target_pickup_datetime)) == [
        row[:3] for row in expected
    ]
    assert_allclose(
        actual[FORECAST], [row[3] for row in expected], rtol=1e-9, atol=1e-9
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_seasonal_smoothing_matches_reference_recurrence(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (times, by_zone), expected = _load_series_by_zone(data_dir), []
    for zone, values in by_zone.items():
        level, seasonal_effects = 0.0, [0.0] * 24
        for time, value in zip(times, values):
            error = value - level - seasonal_effects[time.hour]
            level += 0.1 * error
            seasonal_effects[time.hour] += 0.1 * error
        for step in range(1, 6):
            target_time = times[-1] + step * HOUR
            expected.append(
                (zone, step, target_time, level + seasonal_effects[target_time.hour])
            )
    _assert_forecasts_match(
        zones.seasonal_smoothing_forecast(spark, data_dir), expected
    )


def test_recursive_forecasts_use_previous_predictions_as_lags(spark, sample_dir):
    def build_features(time: datetime, history: list[float]) -> list[float]:
        return [*np.eye(24)[time.hour], *history[-8:]]

    (times, by_zone), expected = _load_series_by_zone(sample_dir), []
    samples = [(values, i) for values in by_zone.values() for i in range(8, len(times))]
    weights = plain.solve_least_squares(
        [build_features(times[i], values[i - 8 : i]) for values, i in samples],
        [values[i] for values, i in samples],
    )
    for zone, values in by_zone.items():
        for step in range(1, 25):
            target_time = times[-1] + step * HOUR
            values.append(weights @ build_features(target_time, values))
            expected.append((zone, step, target_time, values[-1]))
    _assert_forecasts_match(zones.recursive_zone_forecasts(spark, sample_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_clusters_are_a_fixed_point_of_k_means(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    trips = to_pandas(run_expected_query("zoned_trips", data_dir))
    counts = pd.crosstab(trips.zone_id, trips.slot.dt.hour).to_numpy()
    profiles = counts / counts.sum(axis=1, keepdims=True)
    actual = to_pandas(zones.zone_profile_clusters(spark, data_dir), "zone_id")
    assert list(actual.trips) == list(counts.sum(axis=1))
    assert set(actual.cluster_id) == set(range(5))
    centroids = np.array(
        [profiles[actual.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(actual.cluster_id) == list(distances.argmin(axis=1))
    assert_allclose(actual.distance, distances.min(axis=1), atol=1e-12)
    assert np.sum(actual.distance**2) <= 0.8 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_identical_profiles_share_a_cluster_and_reduce_cluster_count(spark):
    morning = datetime(2013, 3, 1, 8)
    evening = datetime(2013, 3, 2, 20)
    counts_by_zone = {
        1: {morning: 1, evening: 2},
        2: {morning: 7, evening: 14},
        3: {evening: 1},
    }
    trips = to_spark(
        spark,
        pa.concat_tables(
            make_trips_from_counts(counts, zone)
            for zone, counts in counts_by_zone.items()
        ),
    )
    actual = to_pandas(cluster_by_daily_shape(trips, ZONE), "zone_id")
    assert list(actual.cluster_id) in ([0, 0, 1], [1, 1, 0])
    assert list(actual.distance) == [0, 0, 0]
    assert cluster_by_daily_shape(trips.limit(0), ZONE).isEmpty()
