"""Test gap filling, imputation and lag/lead lookups on hourly series small enough to verify by hand."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandcast.columns import ZONE
from demandcast.functions.clock import timestamp_ntz_literal
from demandcast.operators.calendar import Calendar
from demandcast.operators.features import (
    FeatureSettings,
    build_clean_series,
    build_training_rows,
)
from demandcast.operators.gaps import (
    build_interpolated_series,
    get_filled_hours,
    incomplete_days,
    look_up_hour,
)
from demandcast.operators.series import COUNTED, HourlySeries
from tests.compare import to_pandas, to_spark
from tests.made_up import DAY, HOUR, make_trips_from_counts

START = datetime(2013, 1, 1)


def _make_series(spark, counts: dict[datetime, int]) -> HourlySeries:
    return HourlySeries.from_events(to_spark(spark, make_trips_from_counts(counts)))


def _make_hourly_counts(values, start: datetime = START) -> dict[datetime, int]:
    return {start + i * HOUR: value for i, value in enumerate(values)}


def _collect_column(df, name: str) -> list:
    return list(to_pandas(df, "pickup_datetime")[name])


def test_imputes_only_isolated_zeros(spark):
    first_day = [0, 4, 0, 7, 0, 0, 3, 0, 1, 1]
    second_day = [1, 1, 1, 1, 1, 1, 1, 1, 1, 0]
    series = _make_series(
        spark,
        _make_hourly_counts(first_day) | _make_hourly_counts(second_day, START + DAY),
    )
    assert _collect_column(build_clean_series(series), "pickups") == [
        0,
        4,
        5,
        7,
        0,
        0,
        3,
        2,
        1,
        1,
        *second_day,
    ]


def test_calendar_contains_only_observed_dates_and_hours(spark):
    times = [
        "01-01 00:10",
        "01-01 00:50",
        "01-01 02:00",
        "01-03 02:59:59",
        "01-03 05:30",
    ]
    series = _make_series(
        spark, {datetime.fromisoformat(f"2013-{time}"): 1 for time in times} | {None: 1}
    )
    assert _collect_column(get_filled_hours(series), "pickups") == [2, 1, 0, 0, 1, 1]
    assert [tuple(row) for row in incomplete_days(series).collect()] == [
        (date(2013, 1, day), 2, 3) for day in (1, 3)
    ]
    dense_counts = _collect_column(get_filled_hours(series.without_gaps()), "pickups")
    assert (len(dense_counts), sum(dense_counts)) == (72, 5)
    assert Calendar.from_json(series.calendar.to_json()) == series.calendar


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_hour_skipped_by_dst_is_treated_as_regular_row(spark, zone):
    session = spark.newSession()
    skipped_hour = datetime(2013, 3, 10, 2)
    session.conf.set("spark.sql.session.timeZone", zone)
    series = _make_series(
        session,
        _make_hourly_counts([10] * 72, datetime(2013, 3, 9))
        | _make_hourly_counts([9, 0, 4], skipped_hour - HOUR),
    )
    assert tuple(look_up_hour(series, skipped_hour).first()) == (skipped_hour, 0, 6)
    row = to_pandas(build_clean_series(series), "pickup_datetime").iloc[26]
    assert (row.pickup_datetime, row.target_pickup_hour, row.target_pickup_dw) == (
        skipped_hour,
        7,
        1,
    )


def test_lags_use_row_offsets_and_labels_use_time_offsets(spark):
    counts = {
        time: count
        for time, count in _make_hourly_counts(range(1, 241)).items()
        if time.day != 9
    }
    rows = to_pandas(build_training_rows(_make_series(spark, counts)), "id").set_index(
        "id"
    )
    columns = [
        "target_pickup_hour",
        "target_pickup_dw",
        "pickups_hour_lag_0",
        "pickups_hour_lag_7",
    ]
    columns += ["pickups_date_lag_1", "pickups_date_lag_7", "target_pickups"]
    assert list(rows.index) == list(range(1, 49))
    assert list(rows.loc[1, columns]) == [5, 3, 169, 162, 3756, 300, 174]
    assert list(rows.loc[25, columns]) == [5, 5, 217, 186, 4332, 876, 222]
    assert list(rows.index[rows.target_pickups.isna()]) == [
        *range(20, 25),
        *range(44, 49),
    ]


def test_interpolates_only_interior_gaps_up_to_24_hours(spark):
    counts = [0, 0, 10, 0, 0, 0, 1, *[0] * 24, 26, *[0] * 25, 5]
    interpolated_df = build_interpolated_series(
        to_spark(spark, make_trips_from_counts(_make_hourly_counts(counts)))
    )
    assert _collect_column(interpolated_df, "pickups") == [
        0,
        0,
        10,
        7,
        5,
        3,
        *range(1, 27),
        *[0] * 25,
        5,
        *[0] * 14,
    ]
    assert _collect_column(interpolated_df, "gap_hours") == [
        2,
        2,
        0,
        3,
        3,
        3,
        0,
        *[24] * 24,
        0,
        *[25] * 25,
        0,
        *[14] * 14,
    ]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    cells=st.dictionaries(
        st.tuples(st.integers(1, 2), st.integers(0, 6), st.sampled_from([0, 1, 6, 23])),
        st.integers(1, 5),
        min_size=1,
    ),
    offsets=st.lists(st.integers(-50, 50), min_size=6, max_size=6),
    stretch_dates=st.integers(1, 3),
)
def test_lag_and_lead_lookups_match_python_reference(
    spark, cells, offsets, stretch_dates
):
    counts = Counter(
        {
            (zone, START + day * DAY + hour * HOUR): n
            for (zone, day, hour), n in cells.items()
        }
    )
    zones, days, hours = (sorted(set(dimension)) for dimension in zip(*cells))
    times = [START + day * DAY + hour * HOUR for day in days for hour in hours]
    expected = []
    for zone in zones:
        padded = [0, *[counts[zone, time] for time in times], 0]
        values = [
            n or (a and b and (a + b) // 2)
            for a, n, b in zip(padded, padded[1:], padded[2:])
        ]
        by_index, by_time = dict(enumerate(values)), dict(zip(times, values))
        for i, time in enumerate(times):
            lags = [by_index.get(i - offset // 5) for offset in offsets]
            leads = [by_time.get(time + offset * HOUR) for offset in offsets]
            current = (i + 1, counts[zone, time], values[i])
            expected.append(
                (zone, time, time.date(), time.hour, *current, *lags, *leads)
            )

    trips = pa.concat_tables(
        make_trips_from_counts({time: n}, zone) for (zone, time), n in counts.items()
    )
    series = replace(
        HourlySeries.from_events(to_spark(spark, trips), by=ZONE),
        stretch_dates=stretch_dates,
    )
    actual = series.hours(
        row=series.row_number(),
        before=series.value(COUNTED),
        after=series.value(),
        **{
            f"back_{i}": series.rows_back(offset // 5)
            for i, offset in enumerate(offsets)
        },
        **{
            f"later_{i}": series.hours_later(offset) for i, offset in enumerate(offsets)
        },
    )
    assert sorted(map(tuple, actual.collect())) == expected


def test_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="horizon"):
        FeatureSettings(horizon=0)
    with pytest.raises(ValueError, match="no zone"):
        timestamp_ntz_literal(datetime(2013, 1, 1, tzinfo=timezone.utc))
