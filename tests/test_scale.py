"""Test the jobs' scalability properties: scan volume, shuffle count and hot-key skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from demandcast.columns import ZONE
from demandcast.models.linear import fit_linear
from demandcast.operators.counts import count_by_day
from demandcast.operators.features import get_latest_features, build_training_rows
from demandcast.operators.series import HourlySeries
from demandcast.operators.skew import (
    SALT_COL,
    HotKeys,
    add_running_aggregates,
    salted_join,
    get_task_slots,
)
from demandcast.operators.splits import split_train_test
from demandcast.plans.feeds import PRECEDENCE, CurrentTrips, TripFeed, merge_trip_feed
from demandcast.plans.incremental import StoredSeries
from demandcast.plans.modelling import fit_and_score
from demandcast.queries.common import VALIDATION_START
from demandcast.sources.inputs import FEED_LINES, TRAIN_ROWS, TRIPS
from demandcast.sources.table import BatchId
from demandcast.streaming import trips
from tests.compare import assert_tables_equal


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 200 + 1 END AS key"
    )
    return spark.range(6000).selectExpr(
        "id", key_expr, "nullif(pmod(xxhash64(id), 50), 0) AS value"
    )


def test_count_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, odd_dir, plan
):
    plan_text = plan(count_by_day(TRIPS.load(spark, odd_dir), by=ZONE))
    assert (
        "ReadSchema: struct<zone_id:bigint,pickup_datetime:timestamp_ntz>" in plan_text
    )
    assert (
        "partial_sum" in plan_text and len(re.findall(r"\) Exchange", plan_text)) == 1
    )


@pytest.mark.parametrize("by, shuffles", [((), 1), (ZONE, 2)])
def test_training_rows_plan_has_no_join_or_shuffle_after_explode(
    spark, odd_dir, plan, by, shuffles
):
    plan_text = plan(
        build_training_rows(HourlySeries.from_events(TRIPS.load(spark, odd_dir), by=by))
    )
    assert not re.search("Join|Cartesian|SinglePartition|Python|taxi_trips", plan_text)
    assert len(re.findall(r"\) Exchange", plan_text)) == shuffles
    assert plan_text.rindex(") Exchange") < plan_text.index("posexplode")


def test_scoring_pushes_down_split_filter_without_shuffle_or_udf(spark, odd_dir, plan):
    train, _ = split_train_test(TRAIN_ROWS.load(spark, odd_dir), VALIDATION_START)
    plan_text = plan(fit_linear(train).score_table(train))
    assert "LessThan(pickup_datetime,2013-03-17T19:00)" in plan_text
    assert not re.search("Exchange|Python|UDF", plan_text)


def test_latest_features_read_only_recent_date_partitions(spark, odd_dir, output):
    stored_series = StoredSeries(spark, output)
    stored_series.add(TRIPS.load(spark, odd_dir), BatchId("all"))
    scanned_dates = {
        day
        for path in get_latest_features(stored_series.series()).inputFiles()
        for day in re.findall(r"=([\d-]+)/", path)
    }
    assert scanned_dates == {f"2013-03-{day}" for day in range(20, 29)}


def test_linear_job_scans_training_rows_four_times(spark, odd_dir, output, rows_read):
    train = TRAIN_ROWS.load(spark, odd_dir)
    assert (
        rows_read(lambda: fit_and_score(spark, train, train.limit(0), output))
        == 4 * train.count()
    )


@pytest.mark.parametrize(
    "trip_id", ["id", "xxhash64(id)"], ids=["rising ids", "random ids"]
)
def test_sparse_upserts_read_small_fraction_of_stored_trips(
    spark, output, rows_read, trip_id
):
    def make_reports(ids_df, zone: int):
        return ids_df.selectExpr(f"{trip_id} AS trip_id", f"{zone} AS zone_id")

    def upsert_corrections() -> None:
        with current.winners(
            make_reports(
                spark.range(7, 400_000, 20_000).union(spark.range(400_000, 400_005)), 2
            )
        ) as updates_df:
            assert updates_df.agg(F.count("*"), F.count("superseded")).first() == (
                25,
                20,
            )
            current.put(updates_df.drop("superseded"))

    current = CurrentTrips(spark, output, precedence=["zone_id"])
    current.put(make_reports(spark.range(400_000), 1))
    assert 0 < rows_read(upsert_corrections) < 400_000 / 10
    assert dict(current.read().groupBy("zone_id").count().collect()) == {
        1: 400_000 - 20,
        2: 25,
    }


def test_read_after_upsert_scans_stored_trips_once(spark, output, rows_read):
    current = CurrentTrips(spark, output, precedence=["zone_id"])
    current.put(spark.range(10_000).selectExpr("id AS trip_id", "1 AS zone_id"))
    current.put(spark.range(0, 10_000, 100).selectExpr("id AS trip_id", "2 AS zone_id"))
    assert 10_000 < rows_read(current.read().collect) < 11_000


@pytest.fixture
def many_files(spark):
    """Disable AQE partition coalescing so that a small table is written as several files, like a large one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    "trip_id", ["id", "xxhash64(id)"], ids=["rising ids", "random ids"]
)
def test_initial_load_is_single_pass_and_later_upserts_read_few_rows(
    spark, output, rows_read, many_files, trip_id
):
    def upsert(ids_df, zone: int) -> None:
        with current.winners(
            ids_df.selectExpr(f"{trip_id} AS trip_id", f"{zone} AS zone_id")
        ) as updates_df:
            current.put(updates_df.drop("superseded"), grouped=True)

    current = CurrentTrips(spark, output, precedence=["zone_id"])
    # Each row is read once from the source range and once after staging.
    assert rows_read(lambda: upsert(spark.range(200_000), 1)) == 2 * 200_000
    upsert(spark.range(200_000, 400_000), 1)
    assert (
        0 < rows_read(lambda: upsert(spark.range(7, 400_000, 20_000), 2)) < 400_000 / 10
    )
    assert current.read().columns == ["trip_id", "zone_id"]
    assert dict(current.read().groupBy("zone_id").count().collect()) == {
        1: 400_000 - 20,
        2: 20,
    }


def test_stream_backlog_is_reread_only_to_count_and_write(
    spark, odd_dir, output, rows_read, monkeypatch
):
    # rows_read would miss jobs started on the streaming query's thread, so process the batch on the test thread.
    monkeypatch.setattr(
        trips,
        "for_each_batch",
        lambda rows, output, name, handle, every: handle(rows, BatchId(name)),
    )
    reports_df = TRIPS.load(spark, odd_dir)
    current = CurrentTrips(spark, output)
    n_rows_read = rows_read(lambda: trips.stream_corrected_counts(reports_df, output))
    assert n_rows_read == reports_df.count() + 2 * current.read().count()
    assert_tables_equal(
        current.read(), current.latest(reports_df.select("trip_id", *PRECEDENCE))
    )


def test_merge_shuffles_existing_trips_once_on_write(
    spark, odd_dir, output, plan, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def explain_and_write(writer, *args, **options):
        plans.append(plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    merge_trip_feed(spark, TRIPS.path_in(odd_dir), FEED_LINES.path_in(odd_dir), output)
    assert [
        len(re.findall(r"\) Exchange", plan_text))
        for plan_text in plans
        if "taxi_trips" in plan_text
    ] == [1]


def test_redelivered_file_reads_small_fraction_of_journal(spark, output, rows_read):
    def make_feed_lines(start: int, end: int):
        columns = (
            "string(id div 100) AS file_name",
            "id % 100 AS line_no",
            "'trip_id' AS line_text",
        )
        return spark.range(start, end).selectExpr(
            *columns, "TIMESTAMP_NTZ '2013-04-01' AS received_at"
        )

    feed = TripFeed(spark, output)
    feed.load(make_feed_lines(0, 100_050))
    assert (
        0
        < rows_read(lambda: feed.load(make_feed_lines(100_000, 100_100)))
        < 100_000 / 10
    )
    assert dict(feed.files().groupBy("header_lines").count().collect()) == {100: 1001}


def test_salting_splits_hot_keys_into_task_sized_groups(spark, skewed):
    hot_keys = HotKeys.find(skewed, ["key"])
    (max_group_size,) = (
        hot_keys.split(skewed, unique="id")
        .groupBy("key", SALT_COL)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert len(hot_keys.parts) == 2
    assert max_group_size < 1.3 * max(6000 / get_task_slots(spark), 100)


def test_salted_join_matches_left_join(spark, skewed):
    lookup_df = spark.range(150).selectExpr("id AS key", "id * id AS square")
    assert_tables_equal(
        salted_join(skewed, lookup_df, ["key"], unique="id"),
        skewed.join(lookup_df, "key", "left"),
    )


@pytest.mark.parametrize("aggregate", [F.sum, F.max])
def test_skew_aware_running_aggregates_match_window_functions(skewed, aggregate):
    agg_col = aggregate("value")
    window = Window.partitionBy("key")
    expected_cols = {
        "value_so_far": agg_col.over(window.orderBy("id")),
        "value_in_all": agg_col.over(window),
    }
    actual = add_running_aggregates(
        skewed, ["key"], ["id"], ["value"], HotKeys.find(skewed, ["key"]), aggregate
    )
    assert_tables_equal(actual, skewed.withColumns(expected_cols))
