"""Queries that run a streaming job until all available input is processed, then return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.models.formula import DEMAND_FORMULA
from demandcast.models.least_squares import LeastSquaresSummary
from demandcast.models.linear import LINEAR, LinearModel
from demandcast.models.store import ModelStore
from demandcast.plans.feeds import TripFeed
from demandcast.plans.modelling import train_and_store
from demandcast.sources.folders import make_temp_path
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
from demandcast.streaming.batches import await_all


def _read_stream(spark: SparkSession, data_dir: str, source: InputSpec) -> DataFrame:
    return source.stream(spark, source.path_in(data_dir))


def stream_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed lines into the trip and quarantine tables, and return the file ingestion log."""
    output_dir = make_temp_path(spark, "live-feed")
    trips.stream_trip_feed(
        _read_stream(spark, data_dir, FEED_LINES), output_dir
    ).awaitTermination()
    return TripFeed(spark, output_dir).files()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trip stream into hourly counts per zone."""
    output_dir = make_temp_path(spark, "live-counts")
    trips.stream_hourly_counts(
        _read_stream(spark, data_dir, TRIPS), output_dir
    ).awaitTermination()
    return Table(spark, output_dir, trips.LIVE_COUNTS_TABLE).read()


def stream_corrected_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trip stream into hourly counts per zone, deduplicating trips and applying corrections."""
    output_dir = make_temp_path(spark, "corrected-counts")
    trips.stream_corrected_counts(
        _read_stream(spark, data_dir, TRIPS), output_dir
    ).awaitTermination()
    return Table(spark, output_dir, trips.CORRECTED_COUNTS_TABLE).read()


def stream_late_trip_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late trips per hour, routing late trips to a separate output for backfill."""
    output_dir = make_temp_path(spark, "late-routing")
    trips.stream_late_routing(
        _read_stream(spark, data_dir, TRIPS), output_dir
    ).awaitTermination()
    return Table(spark, output_dir, trips.CLOSED_COUNTS_TABLE).read()


def stream_latest_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row for each zone, ready for scoring."""
    output_dir = make_temp_path(spark, "latest-features")
    trips.stream_latest_features(
        _read_stream(spark, data_dir, TRIPS), output_dir
    ).awaitTermination()
    return Table(spark, output_dir, trips.LATEST_FEATURES_TABLE).read()


def stream_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model, then use it to score the stream of test rows."""
    output_dir = make_temp_path(spark, "live-scores")
    train_and_store(spark, TRAIN_ROWS.path_in(data_dir), output_dir, LINEAR)
    forecasts.stream_scores(
        _read_stream(spark, data_dir, TEST_ROWS), store=output_dir, output=output_dir
    ).awaitTermination()
    return (
        Table(spark, output_dir, forecasts.LIVE_SCORES_TABLE)
        .read()
        .drop("model_version")
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published forecasts with the actual pickups counted so far."""
    output_dir = make_temp_path(spark, "live-errors")
    forecast_stream = _read_stream(spark, data_dir, ISSUED_FORECASTS)
    trip_stream = _read_stream(spark, data_dir, TRIPS)
    forecasts.stream_forecast_errors(
        forecast_stream, trip_stream, output_dir
    ).awaitTermination()
    return (
        Table(spark, output_dir, forecasts.FORECAST_ERRORS_TABLE)
        .read()
        .drop("scored_at")
    )


def stream_linear_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model incrementally on each micro-batch of labelled rows, and return its coefficients."""
    store = ModelStore(spark, make_temp_path(spark, "live-model"))
    forecasts.stream_training(
        _read_stream(spark, data_dir, TRAIN_ROWS), store.folder
    ).awaitTermination()
    model = (
        store.load().model
        if store.newest_version()
        else LinearModel.from_summary(LeastSquaresSummary.empty(DEMAND_FORMULA))
    )
    return model.estimates(spark)


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test row with the latest model available on arrival, while retraining runs concurrently."""
    output_dir = make_temp_path(spark, "live-swap")
    train_stream = _read_stream(spark, data_dir, TRAIN_ROWS)
    test_stream = _read_stream(spark, data_dir, TEST_ROWS)
    await_all(forecasts.stream_retrain_and_swap(train_stream, test_stream, output_dir))
    return Table(spark, output_dir, forecasts.LIVE_SCORES_TABLE).read()
