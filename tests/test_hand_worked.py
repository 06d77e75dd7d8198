"""Check queries on small synthetic inputs against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pytest

from demandcast.columns import LAG_COLUMNS
from demandcast.queries.catalog import QUERIES
from demandcast.sources.inputs import (
    ISSUED_FORECASTS,
    SAVED_MODELS,
    TEST_ROWS,
    TRAIN_ROWS,
    ZONES,
)
from tests.made_up import (
    DAY,
    HOUR,
    NAN,
    make_table,
    make_trips_from_counts,
    write_data_dir,
)

FRIDAY = datetime(2013, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables) -> list[tuple]:
        data_dir = write_data_dir(
            tmp_path,
            {table: pa.concat_tables(parts) for table, parts in tables.items()},
        )
        return sorted(QUERIES[name](spark, data_dir).collect())

    return run_query


def _make_hourly_trips(
    counts: list[int], zone: int = 1, start: datetime = FRIDAY, **options
) -> pa.Table:
    return make_trips_from_counts(
        {start + hour * HOUR: count for hour, count in enumerate(counts)},
        zone,
        **options,
    )


def _make_model_tables(spec, *rows: dict) -> list[pa.Table]:
    defaults = {
        "market_id": 1,
        "pickup_datetime": FRIDAY,
        "target_pickup_hour": 5,
        "target_pickup_dw": 6,
    }
    defaults |= dict.fromkeys([*LAG_COLUMNS, "target_pickups"], 1)
    return [
        make_table(
            spec, [{"id": row_id, **defaults, **row} for row_id, row in enumerate(rows)]
        )
    ]


def _make_forecast_tables(*rows: tuple) -> list[pa.Table]:
    """Build zone 1 forecasts from (model name, target time, forecast value, lead time in hours) tuples."""
    columns = ("model_name", "target_pickup_datetime", "issued_pickups")
    forecasts = [
        {**dict(zip(columns, row)), "zone_id": 1, "scored_at": row[1] - row[3] * HOUR}
        for row in rows
    ]
    return [make_table(ISSUED_FORECASTS, forecasts)]


def test_gap_runs_skip_single_hours_and_span_missing_dates(run):
    trips = [
        _make_hourly_trips([2, 0, 1, 0, 0, 3]),
        _make_hourly_trips([4], start=FRIDAY + 2 * DAY),
        _make_hourly_trips([0, 0, 0, 1], zone=2),
    ]
    expected = [(1, FRIDAY + 3 * HOUR, 2, 1, 3), (1, FRIDAY + 6 * HOUR, 42, 3, 4)]
    assert run("zone_gap_runs", taxi_trips=trips) == expected


def test_late_trips_restate_their_hour_and_adjacent_imputed_hour(run):
    trips = [
        _make_hourly_trips([2, 0, 4, 5]),
        _make_hourly_trips([0, 1], 2),
        _make_hourly_trips([0, 0, 4, 0, 9], received_at=datetime(2013, 3, 25)),
    ]
    expected = [(1, FRIDAY + HOUR, 3, 5, 0), (1, FRIDAY + 2 * HOUR, 4, 8, 4)]
    assert run("late_trip_restatements", taxi_trips=trips) == expected


def test_point_in_time_lags_count_only_trips_already_received(run):
    trips = [
        _make_hourly_trips([1, 2, 4]),
        _make_hourly_trips([10], received_at=FRIDAY + HOUR),
        _make_hourly_trips([100], received_at=FRIDAY + DAY),
    ]
    assert [row[2:] for row in run("point_in_time_hour_lags", taxi_trips=trips)] == [
        (1, 0, 0, 0, 0, 0, 0, 0, 111),
        (2, 11, 0, 0, 0, 0, 0, 0, 2),
        (4, 2, 11, 0, 0, 0, 0, 0, 4),
    ]


def test_district_rollup_sums_imputed_zone_counts(run):
    trips = [
        _make_hourly_trips([2, 0, 5]),
        _make_hourly_trips([0, 1], 2),
        _make_hourly_trips([7], 3),
        _make_hourly_trips([4], 2, FRIDAY + 7 * DAY),
    ]
    zones = make_table(
        ZONES,
        [
            {"zone_id": zone, "district": name}
            for zone, name in {1: "N", 2: "N", 9: "S"}.items()
        ],
    )
    # Only three hours of day occur, so zone 2's last 0 lies between its 1 and the next date's 4, and is imputed as 2.
    totals = {"all all": (20, 4), "district N": (13, 4), "district unknown": (7, 0)}
    totals |= {"zone 1": (10, 0), "zone 2": (3, 4), "zone 3": (7, 0)}
    assert run("district_demand_rollup", taxi_trips=trips, pickup_zones=[zones]) == [
        (*area.split(), *daily_values)
        for area, (first_total, second_total) in totals.items()
        for daily_values in (
            (date(2013, 3, 1), first_total, None),
            (date(2013, 3, 8), second_total, first_total),
        )
    ]


def test_drift_is_kolmogorov_smirnov_statistic(run):
    train = _make_model_tables(
        TRAIN_ROWS, *({"target_pickups": value} for value in (1, 2, 2, 7, None))
    )
    test = _make_model_tables(
        TEST_ROWS, {"target_pickups": 2}, {"target_pickups": 9}, {"market_id": 2}
    )
    actual = {
        row[:2]: row[2:]
        for row in run("train_test_drift", model_train_rows=train, model_test_rows=test)
    }
    assert len(actual) == 32
    assert actual[1, "target_pickups"] == (4, 2, 3, 5.5, 0.5)
    assert actual[1, "pickups_hour_lag_0"] == (5, 2, 1, 1, 0)
    assert actual[2, "target_pickups"] == (0, 1, None, 1, None)


def test_scoring_uses_latest_valid_model_as_of_pickup_time(run):
    def make_saved_model(model_id: int, hours: int, intercept: float) -> dict:
        effects = {
            "hour_effects": list(range(24)),
            "weekday_effects": list(range(10, 80, 10)),
            "lag_weights": [2] * 15,
        }
        coefficients = {"intercept": intercept, **effects}
        return {
            "model_id": model_id,
            "market_id": 1,
            "saved_at": FRIDAY + hours * HOUR,
            "coefficients": coefficients,
        }

    models = make_table(
        SAVED_MODELS,
        [
            make_saved_model(9, 0, 100),
            make_saved_model(3, 2, 200),
            make_saved_model(4, 2, 300),
            make_saved_model(5, 3, NAN),
        ],
    )
    time_overrides = [
        {"pickup_datetime": FRIDAY + hours * HOUR} for hours in (-1, 0, 4)
    ]
    test = _make_model_tables(
        TEST_ROWS, *time_overrides, {"target_pickup_dw": 8}, {"market_id": 2}
    )
    scores = run(
        "score_with_market_models", saved_models=[models], model_test_rows=test
    )
    assert [row[3:] for row in scores] == [
        (None, None),
        (9, 195),
        (4, 395),
        (9, None),
        (None, None),
    ]


def test_best_model_is_evaluated_on_hours_common_to_all_models(run):
    first_hour, second_hour, third_hour = (FRIDAY + hours * HOUR for hours in range(3))
    forecasts = _make_forecast_tables(
        *[("a", first_hour, 13, 4), ("a", second_hour, 4, 4)],
        *[
            ("b", first_hour, 50, 4),
            ("b", first_hour, 11, 3),
            ("b", first_hour, 10, 0),
            ("b", second_hour, 1, 4),
            ("b", third_hour, 999, 4),
        ],
    )
    assert run(
        "best_model_per_zone",
        issued_forecasts=forecasts,
        taxi_trips=[_make_hourly_trips([10])],
    ) == [(1, "b", 1, 2, 2)]


def test_blend_weights_models_by_errors_on_earlier_dates(run):
    saturday, sunday = FRIDAY + DAY, FRIDAY + 2 * DAY
    forecasts = _make_forecast_tables(
        *[("a", FRIDAY, 11, 4), ("b", FRIDAY, 8, 4)],
        *[("a", saturday, 10, 4), ("b", saturday, 20, 4)],
        *[("a", sunday, 10, 4), ("new", sunday, 20, 4)],
    )
    blends = run(
        "blend_issued_forecasts",
        issued_forecasts=forecasts,
        taxi_trips=[_make_hourly_trips([10])],
    )
    assert [row[1:] for row in blends] == [
        (FRIDAY, 2, False, 9.5),
        (saturday, 2, True, 12),
        (sunday, 2, False, 15),
    ]


def test_missing_count_is_repaired_only_if_all_observations_agree(run):
    invalid_values = {
        "target_pickup_hour": 24,
        "pickups_hour_lag_0": None,
        "pickups_date_lag_2": -1,
        "target_pickups": None,
    }
    later_row = {
        "pickup_datetime": FRIDAY + 5 * HOUR,
        "target_pickup_hour": 10,
        "pickups_hour_lag_5": 7,
    }
    train = _make_model_tables(
        TRAIN_ROWS, invalid_values, {"market_id": 2, "pickups_hour_lag_0": 99}
    )
    test = _make_model_tables(
        TEST_ROWS,
        {**later_row, "pickups_hour_lag_0": 3},
        {**later_row, "pickups_hour_lag_0": 4},
    )
    *other_rows, repaired_row, _ = run(
        "repair_model_rows", model_train_rows=train, model_test_rows=test
    )
    assert [repaired_row[name] for name in invalid_values] == [5, 7, 1, None]
    assert [row[-2:] for row in (repaired_row, *other_rows)] == [(3, 1), (0, 0), (0, 0)]
