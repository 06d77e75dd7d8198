"""Tests that approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from demandcast.columns import LABEL, ZONE
from demandcast.functions.factors import WEEKDAY_NAMES
from demandcast.operators.sketches import (
    compute_arrival_delays,
    count_distinct_trips_and_cabs,
)
from demandcast.queries import profiles
from tests import brute_force as plain
from tests.compare import to_pandas


def _assert_within_rank_error(estimate: int, values, percentile: int) -> None:
    values = np.sort(values)
    min_rank = np.searchsorted(values, estimate, "left") + 1
    max_rank = np.searchsorted(values, estimate, "right")
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= percentile * len(values) / 100
        <= max_rank + tolerance
    )


@pytest.fixture
def many_trips(spark):
    return spark.range(300_000, numPartitions=6).selectExpr(
        "id AS trip_id",
        "if(id % 3 = 2, NULL, id % 50021) AS cab_id",
        "1L AS zone_id",
        "TIMESTAMP_NTZ '2013-03-09 12:00:00' + make_dt_interval(id % 3) AS pickup_datetime",
        "pickup_datetime + make_dt_interval(0, 0, 0, id * 7919 % 300000) AS received_at",
    )


def test_label_quantiles_are_within_rank_error(spark, odd_dir):
    train_pdf = plain.read(odd_dir, "model_train_rows").dropna(subset=LABEL)
    groups = {
        name: train_pdf[train_pdf.target_pickup_dw == day][LABEL]
        for day, name in enumerate(WEEKDAY_NAMES, start=1)
    }
    groups["all"] = train_pdf[LABEL]
    actual = profiles.approx_label_quantiles(spark, odd_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (name, pct) for name in groups for pct in (5, 25, 50, 75, 95, 99)
    )
    for name, percentile, n_rows, estimate in actual:
        assert n_rows == len(groups[name])
        _assert_within_rank_error(estimate, groups[name], percentile)


def test_large_group_quantiles_are_within_rank_error(many_trips):
    (row,) = compute_arrival_delays(many_trips, ZONE).collect()
    for percentile in (50, 95, 99):
        _assert_within_rank_error(
            row[f"p{percentile}_secs"], np.arange(300_000), percentile
        )


def test_high_cardinality_distinct_counts_are_accurate_and_ignore_duplicates(
    many_trips,
):
    baseline, with_duplicates = (
        to_pandas(count_distinct_trips_and_cabs(df), "period_type", "period_start")
        for df in (
            many_trips,
            many_trips.union(many_trips.where("trip_id % 5 > 0")).repartition(7),
        )
    )
    assert list(baseline.trip_rows) == [100_000] * 4 + [200_000]
    assert list(baseline.distinct_trips) == pytest.approx(
        list(baseline.trip_rows), rel=0.05
    )
    assert list(baseline.distinct_cabs) == pytest.approx(
        [50021, 50021, 0, 50021, 50021], rel=0.05
    )
    assert baseline.drop(columns="trip_rows").equals(
        with_duplicates.drop(columns="trip_rows")
    )
