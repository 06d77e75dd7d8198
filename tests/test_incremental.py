"""Incrementally updated tables match a full rebuild, including after interruptions and retries."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
import pytest

from demandcast.functions.trip_lines import LINE_FIELDS, parse_trip_lines
from demandcast.plans.feeds import CurrentTrips, load_trip_feed, merge_trip_feed
from demandcast.plans.incremental import (
    get_count_table,
    refresh_training_table,
    upsert_hourly_counts,
    upsert_monthly_arrivals,
)
from demandcast.session import create_small_df
from demandcast.sources.inputs import FEED_LINES, TRIPS
from demandcast.sources.table import Table
from tests.compare import assert_tables_equal
from tests.made_up import FEED_LINE_STATUSES, odd_tables, write_data_dir

REFRESHED_TABLE = "zone_pickups_train_by_date"


def test_parser_assigns_first_matching_status(spark):
    parsed_rows = parse_trip_lines(
        create_small_df(
            spark, [(line,) for line in FEED_LINE_STATUSES], "line_text string"
        )
    ).collect()
    assert {row.line_text: row.status for row in parsed_rows} == FEED_LINE_STATUSES
    assert parsed_rows[0][2:] == (7, 1, 2, datetime(2013, 3, 10, 2, 30), 60, 1, 1.5)
    assert parsed_rows[1][2:] == (
        8,
        None,
        -3,
        datetime(2013, 11, 3, 1, 30),
        None,
        None,
        None,
    )


def test_text_file_directory_loads_like_feed_lines_table(spark, tmp_path, output):
    lines = [
        line for line in FEED_LINE_STATUSES if line is not None and "\n" not in line
    ]
    (tmp_path / "delivered").mkdir()
    (tmp_path / "delivered" / "odd.csv").write_bytes("\n".join(lines).encode())
    loaded_df = load_trip_feed(
        spark, str(tmp_path / "delivered"), output, text_files=True
    )
    expected = [
        ("odd.csv", line_no, FEED_LINE_STATUSES[line])
        for line_no, line in enumerate(lines, start=1)
    ]
    assert sorted(row[:3] for row in loaded_df.collect()) == expected


def test_compacting_corrections_preserves_rows(
    spark, odd_dir, output, eager_compaction
):
    trips_df = TRIPS.load(spark, odd_dir).select(*LINE_FIELDS, "received_at")
    current_trips = CurrentTrips(spark, output)
    for batch_id in range(3):
        with current_trips.winners(
            trips_df.filter(f"pmod(xxhash64(*), 3) = {batch_id}")
        ) as updates_df:
            current_trips.put(updates_df.drop("superseded"))
    assert list(current_trips.table.version().writes.values()) == [2]
    assert_tables_equal(current_trips.read(), current_trips.latest(trips_df))


@pytest.mark.parametrize("grouped", [False, True])
def test_trip_upsert_handles_duplicates_stale_records_nulls_and_empty_batches(
    spark, output, grouped
):
    batches = [
        [(1, 5), (1, 5), (2, None), (3, 7), (4, None), (None, 1), (None, 2)],
        [(1, 6), (1, 6), (2, 0), (3, 6), (5, None)],
        [],
        [(1, 8), (2, None), (3, 7), (5, None)],
    ]
    current_trips = CurrentTrips(spark, output, precedence=["zone_id"])
    for batch in batches:
        with current_trips.winners(
            create_small_df(spark, batch, "trip_id bigint, zone_id bigint")
        ) as updates_df:
            current_trips.put(updates_df.drop("superseded"), grouped=grouped)
    expected = [(1, 8), (2, 0), (3, 7), (4, None), (5, None), (None, 2)]
    assert_tables_equal(
        current_trips.read(),
        create_small_df(spark, expected, "trip_id bigint, zone_id bigint"),
    )


@pytest.mark.parametrize(
    "stored", [range(0), range(-50_000, 50_000, 5_000)], ids=["no trips", "stray trips"]
)
def test_bucketed_lookup_works_with_different_shuffle_partitions_and_narrower_key_type(
    spark, output, stored
):
    current_trips = CurrentTrips(spark, output, precedence=["zone_id"])
    stored_df = create_small_df(
        spark, [(trip_id, 1) for trip_id in stored], "trip_id bigint, zone_id bigint"
    )
    current_trips.put(current_trips.latest(stored_df), grouped=True)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", 3)
    lookup_keys_df = new_session.range(-50_000, 50_000, 2_500).selectExpr(
        "int(id) AS trip_id"
    )
    assert_tables_equal(
        CurrentTrips(new_session, output, precedence=["zone_id"]).table.matching(
            lookup_keys_df
        ),
        stored_df,
    )


def test_new_rows_behind_monthly_watermark_are_rejected(spark, odd_dir, output):
    trips_df = TRIPS.load(spark, odd_dir)
    upsert_monthly_arrivals(spark, trips_df.filter("trip_id % 2 = 0"), output)
    version = get_count_table(spark, output).version()
    with pytest.raises(ValueError, match="rows of 201303"):
        upsert_monthly_arrivals(spark, trips_df, output)
    assert get_count_table(spark, output).version() == version


def test_month_ingested_as_named_batch_is_not_double_counted(spark, odd_dir, output):
    march_df = TRIPS.load(spark, odd_dir).filter("month(received_at) = 3")
    upsert_hourly_counts(spark, march_df, output, batch="201303")
    with pytest.raises(ValueError, match="rows of 201303"):
        upsert_monthly_arrivals(spark, march_df, output)
