"""Queries on the overall hourly series and its training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import date_lag_columns
from demandcast.functions.clock import to_date
from demandcast.operators import features, gaps
from demandcast.operators.counts import count_by_hour
from demandcast.plans import forecasting, preparation
from demandcast.queries.common import TEST_START, load_overall_series
from demandcast.sources.folders import make_temp_path
from demandcast.sources.inputs import TRIPS


def hourly_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour, before any gap filling or repair."""
    counts_df = count_by_hour(TRIPS.load(spark, data_dir))
    return counts_df.select(
        "pickup_datetime", to_date("pickup_datetime").alias("pickup_date"), "pickups"
    )


def incomplete_days_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dates with fewer than 24 hours, before and after gap filling."""
    return gaps.incomplete_days(load_overall_series(spark, data_dir))


def filled_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled count for every observed date and hour of day, with the previous and next counts."""
    return gaps.get_filled_hours(load_overall_series(spark, data_dir))


def zero_hours_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the zero-count hours in the filled series, flagging those that the repair will change."""
    return gaps.zero_hours(load_overall_series(spark, data_dir))


def calendar_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the series over the full calendar, including missing days and interpolating gaps of up to a day."""
    return gaps.build_interpolated_series(TRIPS.load(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's repaired total, with the totals of the previous seven observed dates as lags."""
    series = load_overall_series(spark, data_dir)
    total_columns = {
        name: series.total(lag)
        for lag, name in enumerate(["pickups", *date_lag_columns()])
    }
    return series.days(**total_columns).select("pickup_date", *total_columns)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target calendar features, hourly lags and daily lags for every hour, including the first week."""
    return features.lag_features(load_overall_series(spark, data_dir))


def build_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gap-filled, repaired series with calendar features for the target time five hours ahead."""
    return preparation.build_hourly_series(
        spark, TRIPS.path_in(data_dir), make_temp_path(spark, "series")
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series, its lag table, and the training table with row ids and labels."""
    return preparation.build_training_table(
        spark, make_temp_path(spark, "training"), TRIPS.path_in(data_dir)
    )


def trips_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the restartable pipeline that reads trips and writes linear forecasts for the train and test periods."""
    return forecasting.trips_to_forecasts(
        spark, TRIPS.path_in(data_dir), make_temp_path(spark, "forecasts"), TEST_START
    )
