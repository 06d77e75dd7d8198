"""Tests that streaming output matches batch output given out-of-order input, multiple micro-batches and restarts."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from demandcast.models.linear import fit_linear
from demandcast.plans.feeds import TripFeed
from demandcast.queries import streams as stream_queries
from demandcast.sources.inputs import (
    FEED_LINES,
    ISSUED_FORECASTS,
    TEST_ROWS,
    TRAIN_ROWS,
    TRIPS,
    InputSpec,
)
from demandcast.sources.table import Table
from demandcast.streaming import forecasts, trips
from demandcast.streaming.batches import await_caught_up
from tests.compare import assert_tables_equal, run_expected_query
from tests.made_up import odd_tables

NUM_BATCHES = 3


class MicroBatchWriter:
    """Writes the shuffled edge-case tables to streaming source directories, one third per micro-batch."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir

    def deliver(self, spec: InputSpec, batch_index: int) -> str:
        table = odd_tables()[spec.name]
        path = self.folder / spec.name / f"{batch_index}.parquet"
        path.parent.mkdir(exist_ok=True)
        temp_path = path.with_name("_draft")
        pq.write_table(
            table.take(list(range(batch_index, table.num_rows, NUM_BATCHES))), temp_path
        )
        return str(temp_path.rename(path))

    def stream(self, spec: InputSpec):
        (self.folder / spec.name).mkdir(exist_ok=True)
        return spec.stream(self.spark, self.folder / spec.name, files_per_batch=1)


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchWriter(spark, tmp_path)


@pytest.fixture
def run_with_a_stop(feed, stop_before, eager_compaction):
    """Return a runner that processes one batch, injects a failure in the second, then restarts the query to finish."""

    def run(
        spec: InputSpec, start_query: Callable[..., StreamingQuery], stop_at: str
    ) -> None:
        feed.deliver(spec, 0)
        start_query(feed.stream(spec)).awaitTermination()
        feed.deliver(spec, 1)
        stop_before(stop_at)
        with pytest.raises(StreamingQueryException, match="stopped before"):
            start_query(feed.stream(spec)).awaitTermination()
        feed.deliver(spec, 2)
        start_query(feed.stream(spec)).awaitTermination()

    return run


@pytest.mark.parametrize(
    "job, table, stop_at, name",
    [
        (
            trips.stream_hourly_counts,
            trips.LIVE_COUNTS_TABLE,
            trips.LIVE_COUNTS_TABLE,
            "stream_hourly_counts",
        ),
        (
            trips.stream_corrected_counts,
            trips.CORRECTED_COUNTS_TABLE,
            "current_trips",
            "stream_corrected_trip_counts",
        ),
        (
            trips.stream_latest_features,
            trips.LATEST_FEATURES_TABLE,
            trips.LATEST_FEATURES_TABLE,
            "stream_latest_zone_features",
        ),
    ],
)
def test_trip_streams_match_batch_results_after_restart(
    spark, run_with_a_stop, odd_dir, output, job, table, stop_at, name
):
    run_with_a_stop(TRIPS, lambda stream_df: job(stream_df, output), stop_at)
    assert_tables_equal(
        Table(spark, output, table).read(), run_expected_query(name, odd_dir)
    )


def test_late_and_null_timestamp_trips_are_routed_unchanged_exactly_once(
    spark, run_with_a_stop, odd_dir, output
):
    run_with_a_stop(
        TRIPS,
        lambda stream_df: trips.stream_late_routing(stream_df, output),
        trips.BACKFILL_TABLE,
    )
    trips_df = TRIPS.load(spark, odd_dir)
    cutoff_expr = "CAST(date(pickup_datetime) AS timestamp_ntz) + make_dt_interval(0, hour(pickup_datetime) + 3)"
    assert_tables_equal(
        Table(spark, output, trips.CLOSED_COUNTS_TABLE).read(),
        run_expected_query("stream_late_trip_routing", odd_dir),
    )
    assert_tables_equal(
        Table(spark, output, trips.BACKFILL_TABLE).read(),
        trips_df.filter(f"received_at >= {cutoff_expr}"),
    )
    assert_tables_equal(
        Table(spark, output, trips.UNTIMED_TRIPS_TABLE).read(),
        trips_df.filter("pickup_datetime IS NULL"),
    )


def test_feed_lines_are_deduplicated_regardless_of_arrival_delay(
    spark, run_with_a_stop, odd_dir, output
):
    run_with_a_stop(
        FEED_LINES,
        lambda stream_df: trips.stream_trip_feed(stream_df, output),
        "feed_trips",
    )
    trip_feed = TripFeed(spark, output)
    expected_file_stats = run_expected_query("stream_trip_feed", odd_dir)
    assert_tables_equal(trip_feed.files(), expected_file_stats)
    assert trip_feed.trips.read().count() == sum(
        expected_file_stats["ok_lines"].to_pylist()
    )
    assert trip_feed.quarantine.read().count() == sum(
        expected_file_stats["rejected_lines"].to_pylist()
    )


@pytest.mark.parametrize(
    "first, second", [(TRIPS, ISSUED_FORECASTS), (ISSUED_FORECASTS, TRIPS)]
)
def test_forecast_errors_are_independent_of_arrival_order(
    spark, feed, stop_before, odd_dir, output, first, second
):
    def run(*batches: tuple[InputSpec, int]) -> None:
        for batch in batches:
            feed.deliver(*batch)
        forecasts.stream_forecast_errors(
            feed.stream(ISSUED_FORECASTS), feed.stream(TRIPS), output
        ).awaitTermination()

    run((first, 0))
    stop_before(forecasts.FORECAST_ERRORS_TABLE)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        run((first, 1), (second, 0), (first, 2), (second, 1))
    run((second, 2))
    errors_df = Table(spark, output, forecasts.FORECAST_ERRORS_TABLE).read()
    assert_tables_equal(
        errors_df.drop("scored_at"),
        run_expected_query("stream_forecast_errors", odd_dir),
    )


def test_scoring_stream_hot_swaps_to_each_new_model(spark, feed, output):
    train_paths = [feed.deliver(TRAIN_ROWS, 0)]
    streams = feed.stream(TRAIN_ROWS), feed.stream(TEST_ROWS)
    training_query, scoring_query = forecasts.stream_retrain_and_swap(
        *streams, output, every="100 milliseconds"
    )
    try:
        for batch_index in range(NUM_BATCHES):
            train_paths += (
                [feed.deliver(TRAIN_ROWS, batch_index)] if batch_index else []
            )
            await_caught_up(training_query)
            batch_df = spark.read.parquet(feed.deliver(TEST_ROWS, batch_index))
            await_caught_up(scoring_query)
            scores_df = (
                Table(spark, output, forecasts.LIVE_SCORES_TABLE)
                .read()
                .filter(f"model_version = {batch_index + 1}")
            )
            assert_tables_equal(
                scores_df.drop("model_version"),
                fit_linear(spark.read.parquet(*train_paths)).score_table(batch_df),
            )
    finally:
        training_query.stop()
        scoring_query.stop()


def test_training_stops_if_scoring_cannot_start(spark, feed, odd_dir, output):
    feed.deliver(TRAIN_ROWS, 0)
    static_df = TEST_ROWS.load(spark, odd_dir)
    with pytest.raises(AnalysisException, match="writeStream"):
        forecasts.stream_retrain_and_swap(
            feed.stream(TRAIN_ROWS), static_df, output, every="100 milliseconds"
        )
    assert spark.streams.active == []


def test_retraining_query_scores_with_model_fitted_on_all_training_rows(spark, odd_dir):
    expected_df = fit_linear(TRAIN_ROWS.load(spark, odd_dir)).score_table(
        TEST_ROWS.load(spark, odd_dir)
    )
    assert_tables_equal(
        stream_queries.stream_retrain_and_swap(spark, odd_dir),
        expected_df.selectExpr("*", "1L AS model_version"),
    )


def test_stream_reads_files_regardless_of_age(spark, feed, odd_dir, output):
    for batch_index, days_old in enumerate([0, 30, 5000]):
        mtime = time.time() - days_old * 86_400
        os.utime(feed.deliver(TRIPS, batch_index), (mtime, mtime))
        trips.stream_hourly_counts(feed.stream(TRIPS), output).awaitTermination()
    assert_tables_equal(
        Table(spark, output, trips.LIVE_COUNTS_TABLE).read(),
        run_expected_query("stream_hourly_counts", odd_dir),
    )


def test_stream_rejects_versioned_table_as_source(spark, odd_dir, output):
    trips_table = Table(spark, output, "trips").replace(TRIPS.load(spark, odd_dir))
    with pytest.raises(ValueError, match="stored table"):
        TRIPS.stream(spark, trips_table.path)
