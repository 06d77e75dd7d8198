"""Synthetic test data, including deliberately corrupted feed lines and models. None of it is real."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from demandcast.columns import LAG_COLUMNS
from demandcast.sources import inputs
from demandcast.sources.inputs import InputSpec

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NAN, INFINITY = float("nan"), float("inf")

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    inputs.COEFFICIENTS_TYPE: pa.struct(
        {
            "intercept": pa.float64(),
            "hour_effects": _DOUBLE_LIST_TYPE,
            "weekday_effects": _DOUBLE_LIST_TYPE,
            "lag_weights": _DOUBLE_LIST_TYPE,
        }
    ),
}


def make_table(spec: InputSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `spec`. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def write_data_dir(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write one Parquet file per table to `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_trips_from_counts(
    counts: Mapping[datetime, int],
    zone: int | None = 1,
    received_at: datetime | None = None,
) -> pa.Table:
    """Build a table with the given number of trips per pickup time. `received_at` defaults to the pickup time."""
    pickup_times = [
        pickup_time for pickup_time, count in counts.items() for _ in range(count)
    ]
    rows = [
        {
            "trip_id": trip_id,
            "zone_id": zone,
            "pickup_datetime": pickup_time,
            "received_at": received_at or pickup_time,
        }
        for trip_id, pickup_time in enumerate(pickup_times)
    ]
    return make_table(inputs.TRIPS, rows)


def _randomly_null(rng: random.Random, value, null_rate: float = 0.03):
    return None if rng.random() < null_rate else value


def _generate_trips(rng: random.Random) -> pa.Table:
    """Generate March 2013 trips, omitting the 7th and 8th and hours 4 and 13, skewed towards one zone and one trip."""
    dates = [datetime(2013, 3, day) for day in range(1, 29) if day not in (7, 8)]
    hours = [hour for hour in range(24) if hour not in (4, 13)]
    zone_weights = {1: 12, 2: 6, 3: 4, 4: 3, 5: 2, 6: 1, -7: 0.5, 2**62: 0.1}
    offsets = [timedelta(0), timedelta(minutes=20), HOUR - timedelta(microseconds=1)]
    delays = [HOUR / 6] * 12 + [
        timedelta(0),
        timedelta(seconds=-1.5),
        HOUR,
        3 * HOUR,
        7 * HOUR,
        DAY,
        6 * DAY,
    ]
    rows = []
    for i in range(4000):
        (zone,) = rng.choices(list(zone_weights), zone_weights.values())
        (hour,) = rng.choices(
            hours, [1.2 + math.sin((h + 3 * (zone % 8)) / 4) for h in hours]
        )
        pickup_time = min(
            rng.choice(dates) + hour * HOUR, datetime(2013, 3, 28, 20)
        ) + rng.choice(offsets)
        rows.append(
            {
                "trip_id": i if rng.random() < 0.9 else rng.randrange(200),
                "cab_id": _randomly_null(rng, rng.randrange(60)),
                "zone_id": _randomly_null(rng, zone),
                "pickup_datetime": _randomly_null(rng, pickup_time),
                "store_and_fwd_flag": rng.choice(
                    ["N", "N", "Y", " y ", "yes", "\tY", "", None]
                ),
                "meter_note": _randomly_null(rng, "metre réglé", 0.9),
                "received_at": pickup_time + rng.choice(delays),
            }
        )
    cutoff = datetime(2013, 3, 25)
    rows += [dict(rows[0]) for _ in range(2000)]
    rows += [{**row, "zone_id": rng.choice([None, 2, 3])} for row in rows[300:340]]
    rows += [
        {
            "trip_id": -1,
            "zone_id": 2,
            "pickup_datetime": datetime(2012, 12, 30, 5),
            "received_at": cutoff - DAY,
        },
        {
            "trip_id": -2,
            "zone_id": None,
            "pickup_datetime": datetime(2013, 3, 29, 13),
            "received_at": cutoff + 9 * DAY,
        },
        {
            "trip_id": -3,
            "zone_id": 99,
            "pickup_datetime": datetime(2013, 3, 24, 23),
            "received_at": cutoff,
        },
    ]
    rng.shuffle(rows)
    return make_table(inputs.TRIPS, rows)


# Edge-case and deliberately corrupted feed lines, mapped to their expected parse status.
FEED_LINE_STATUSES = {
    "7,1,2,2013-03-10 02:30:00,60,1,1.5": "ok",
    " 8 , ,-3, 2013-11-03 01:30:00 ,,,\r": "ok",
    "0009,-0,1,2012-02-29 23:59:59,-2147483648,0,-0.25": "ok",
    "9223372036854775807,1,1,0001-01-01 00:00:00,1,1,7": "ok",
    "TRIP_id,anything": "header",
    " trip_id\r": "header",
    "trıp_id,1,1,2013-03-01 00:00:00,1,1,1": "bad_value",
    "TRİP_ID": "bad_shape",
    None: "bad_shape",
    "": "bad_shape",
    "1,1,1,2013-03-01 00:00:00,1,1": "bad_shape",
    "1,1,1,2013-03-01 00:00:00,1,1,1,": "bad_shape",
    "x," * 5000: "bad_shape",
    '"1",1,1,2013-03-01 00:00:00,1,1,1': "bad_value",
    "+1,1,1,2013-03-01 00:00:00,1,1,1": "bad_value",
    "1\n,1,1,2013-03-01 00:00:00,1,1,1": "bad_value",
    "1,\t1,1,2013-03-01 00:00:00,1,1,1": "bad_value",
    "9223372036854775808,1,1,2013-03-01 00:00:00,1,1,1": "bad_value",
    "1,1,1,2013-03-01 00:00:00,2147483648,1,1": "bad_value",
    "1,1,1,2013-03-01 00:00:00,1.0,1,1": "bad_value",
    "1,1,1,2013-03-01 00:00:00,1,２,1": "bad_value",
    "1,1,1,2013-03-01 00:00:00,1,1,1e3": "bad_value",
    "1,1,1,2013-03-01 00:00:00,1,1,1.": "bad_value",
    "1,1,1,2013-03-01 00:00:00,1,1,.5": "bad_value",
    "1,1,1,2013-03-01 00:00:00,1,1," + "9" * 400: "bad_value",
    "1,1,1,2013-02-29 00:00:00,1,1,1": "bad_value",
    "1,1,1,2013-03-01 24:00:00,1,1,1": "bad_value",
    "1,1,1,2013-03-01 23:59:60,1,1,1": "bad_value",
    "1,1,1,2013-3-1 00:00:00,1,1,1": "bad_value",
    "1,1,1,2013-03-01T00:00:00,1,1,1": "bad_value",
    "1,1,1,0000-01-01 00:00:00,1,1,1": "bad_value",
    ",x,1,2013-03-01 00:00:00,1,1,1": "bad_value",
    ",1,1,2013-03-01 00:00:00,1,1,1": "incomplete",
    "1,1,1,,1,1,1": "incomplete",
    ",,,,,,": "incomplete",
}


def _generate_feed_lines(rng: random.Random, trips: pa.Table) -> pa.Table:
    delivered_at = datetime(2013, 3, 20)
    files = {
        "odd.csv": (delivered_at, list(FEED_LINE_STATUSES)),
        "ODD.csv": (delivered_at, ["trip_id"]),
    }
    for i in range(3):
        lines = [
            f"{rng.randrange(3900, 4100)},1,{n % 5},2013-03-0{n % 3 + 1} 10:00:00,,,"
            for n in range(60)
        ]
        files[f"trips {i}.csv"] = (delivered_at + (i % 2) * DAY, lines)
    for i, trip in enumerate(trips.drop_null().slice(0, 12).to_pylist()):
        tied_line = f"{trip['trip_id']},,{trip['zone_id']},{trip['pickup_datetime']:%Y-%m-%d %H:%M:%S},,,"
        files[f"tie-{i}.csv"] = (trip["received_at"], [tied_line])
    rows = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": line,
            "received_at": received_at,
        }
        for name, (received_at, lines) in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rows += rows[:50] + [rows[0]] * 150
    rng.shuffle(rows)
    return make_table(inputs.FEED_LINES, rows)


def _generate_model_rows(
    rng: random.Random, start: datetime, market_sizes: Mapping[int, tuple[int, int]]
) -> pa.Table:
    """Generate model rows from a (row count, day count) pair per market. Market 1 is heavily skewed towards one hour."""
    rows = []
    for market_id, (n_rows, n_days) in market_sizes.items():
        for i in range(n_rows):
            pickup_time = start + (i % n_days) * DAY + rng.randrange(24) * HOUR
            pickup_time = (
                start + 2 * HOUR if market_id == 1 and i % 6 == 0 else pickup_time
            )
            target_time, scale = pickup_time + 5 * HOUR, 10 * (abs(market_id) % 5 + 1)
            lags = {
                name: rng.randrange(scale * (5 if "date" in name else 1))
                for name in LAG_COLUMNS
            }
            label = (
                0.5 * lags["pickups_hour_lag_3"]
                + 0.2 * lags["pickups_date_lag_7"]
                + 15 * (target_time.hour % 5 == 1)
            )
            row = {
                "market_id": market_id,
                "pickup_datetime": pickup_time,
                "target_pickup_hour": target_time.hour,
                "target_pickup_dw": target_time.isoweekday() % 7 + 1,
                **lags,
                "target_pickups": max(int(label + rng.gauss(3, 2)), 0),
            }
            if rng.random() < 0.1:
                row[rng.choice(list(row)[2:])] = rng.choice([None, None, -1, 0, 8, 24])
            rows.append(row)
    rng.shuffle(rows)
    return make_table(
        inputs.TRAIN_ROWS, [{"id": 2**53 + 3 * i, **row} for i, row in enumerate(rows)]
    )


def _generate_saved_models(rng: random.Random) -> pa.Table:
    def random_weights(count: int) -> list[float]:
        return [rng.uniform(-1, 1) for _ in range(count)]

    keys = [
        "a",
        "A",
        "a ",
        "é",
        "é",
        "",
        None,
        "k" * 1000,
        "🚕" * 999,
        *["frequent"] * 6,
        *map(str, range(9)),
    ]
    invalid_overrides = [
        {"intercept": None},
        {"intercept": INFINITY},
        {"hour_effects": None},
        {"hour_effects": random_weights(25), "weekday_effects": random_weights(6)},
        {"lag_weights": [None, *random_weights(14)]},
        {"lag_weights": [NAN, -0.0, *random_weights(13)]},
        {"lag_weights": []},
    ]
    rows = []
    for i in range(500):
        valid_coefficients = dict(
            intercept=1.5,
            hour_effects=random_weights(24),
            weekday_effects=random_weights(7),
            lag_weights=random_weights(15),
        )
        rows.append(
            {
                "model_id": i * 7919 % 500,
                "model_key": rng.choice(keys),
                "market_id": rng.choice([1] * 12 + [2, 3, 6, 77, None]),
                "saved_at": datetime(2013, 3, 25) + rng.randrange(1, 90) * HOUR,
                "coefficients": _randomly_null(
                    rng,
                    {**valid_coefficients, **rng.choice(invalid_overrides + [{}] * 12)},
                ),
            }
        )
    return make_table(inputs.SAVED_MODELS, rows)


def _generate_forecasts(rng: random.Random) -> pa.Table:
    rows = []
    for _ in range(2500):
        target_time = (
            datetime(2013, 3, 27)
            + rng.randrange(0, 96, 3) * HOUR
            + rng.choice([0, 0, 0, 0.5]) * HOUR
        )
        rows.append(
            {
                "zone_id": rng.choice([1, 1, 2, 3, 500]),
                "target_pickup_datetime": target_time,
                "model_name": rng.choice(["b", "B", "b "]),
                "issued_pickups": rng.choice(
                    [rng.uniform(-1, 6)] * 8 + [None, NAN, INFINITY, -INFINITY]
                ),
                "scored_at": target_time + rng.choice([-4, -4, -3, 0, 1]) * HOUR,
            }
        )
    tied_rows = [
        {**row, "zone_id": 4, "model_name": name}
        for row in rows[:80]
        for name in ("\U0001f695", "Ａ")
    ]
    return make_table(inputs.ISSUED_FORECASTS, rows + tied_rows + [rows[0]] * 1000)


@cache
def odd_tables() -> dict[str, pa.Table]:
    """Return one edge-case table per input, keyed by input name."""
    rng = random.Random(7)
    trips = _generate_trips(rng)
    districts = {
        1: "Nord",
        2: "nord",
        3: "Nord",
        4: None,
        5: "unknown",
        -7: "all",
        800: "Île",
    }
    train_sizes = {
        1: (1200, 26),
        2: (500, 26),
        3: (400, 21),
        -4: (300, 20),
        2**40: (30, 26),
    }
    test_sizes = {1: (400, 4), 2: (100, 4), 3: (100, 4), -4: (40, 2), 6: (40, 4)}
    return {
        inputs.TRIPS.name: trips,
        inputs.FEED_LINES.name: _generate_feed_lines(rng, trips),
        inputs.ZONES.name: make_table(
            inputs.ZONES, [{"zone_id": k, "district": v} for k, v in districts.items()]
        ),
        inputs.TRAIN_ROWS.name: _generate_model_rows(
            rng, datetime(2013, 2, 26), train_sizes
        ),
        inputs.TEST_ROWS.name: _generate_model_rows(
            rng, datetime(2013, 3, 25), test_sizes
        ),
        inputs.SAVED_MODELS.name: _generate_saved_models(rng),
        inputs.ISSUED_FORECASTS.name: _generate_forecasts(rng),
    }
