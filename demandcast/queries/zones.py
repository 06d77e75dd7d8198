"""Queries for per-zone time series, features, demand patterns and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import HORIZON, ZONE
from demandcast.functions.clock import timestamp_ntz_literal
from demandcast.models.clusters import cluster_by_daily_shape
from demandcast.models.series_forecasts import (
    forecast_recursively,
    forecast_exponential_smoothing,
)
from demandcast.operators import accuracy, features, gaps, patterns
from demandcast.operators.counts import count_by_hour
from demandcast.plans import forecasting, incremental, preparation
from demandcast.queries.common import DST_SKIPPED_HOUR, TEST_START, zone_series
from demandcast.sources.folders import make_temp_path
from demandcast.sources.inputs import TRIPS, ZONES

DAY_HOURS = 24
WEEK_HOURS = 168


def zone_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gap-filled, repaired series for each zone."""
    return preparation.build_zone_series(
        spark, TRIPS.path_in(data_dir), make_temp_path(spark, "zone-series")
    )


def zone_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lag features, labels and row ids for each zone."""
    return preparation.build_zone_training_table(
        spark, TRIPS.path_in(data_dir), make_temp_path(spark, "zone-training")
    )


def refresh_zone_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table as of ``TEST_START``, refresh it with trips received since, and return changed rows."""
    trips_df = TRIPS.load(spark, data_dir)
    output_dir = make_temp_path(spark, "zone-refresh")
    is_historical = F.col("received_at") < timestamp_ntz_literal(TEST_START)
    incremental.refresh_training_table(
        spark, trips_df.filter(is_historical), output_dir, batch="history"
    )
    return incremental.refresh_training_table(
        spark, trips_df.filter(~is_historical), output_dir, batch="arrivals"
    )


def lookup_repaired_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's count for the hour skipped by daylight saving time, before and after repair."""
    return gaps.look_up_hour(zone_series(spark, data_dir), DST_SKIPPED_HOUR)


def zone_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's runs of consecutive empty hours that are too long for the single-hour repair."""
    return gaps.find_gap_runs(count_by_hour(TRIPS.load(spark, data_dir), by=ZONE), ZONE)


def late_trip_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hourly zone counts published as of ``TEST_START`` that late-arriving trips have since changed."""
    return gaps.find_restatements(TRIPS.load(spark, data_dir), TEST_START, ZONE)


def multi_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labels for each zone and hour at horizons of 1, 5 and 24 hours."""
    return features.build_horizon_labels(
        zone_series(spark, data_dir), (1, HORIZON, DAY_HOURS)
    )


def point_in_time_hour_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time hourly lags, using only the data available at each forecast time."""
    return features.build_point_in_time_lags(TRIPS.load(spark, data_dir), ZONE)


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's demand by weekday and hour of day."""
    return patterns.compute_weekly_profile(zone_series(spark, data_dir))


def district_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily demand by zone, by district and overall, with a week-over-week comparison."""
    return patterns.compute_area_totals(
        zone_series(spark, data_dir), ZONES.load(spark, data_dir)
    )


def zone_unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with anomalously low or high demand in each zone."""
    return patterns.detect_anomalous_hours(zone_series(spark, data_dir))


def zone_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each zone's demand at lags of 1 to 24 rows and 168 rows (one week)."""
    return patterns.compute_autocorrelation(
        zone_series(spark, data_dir), [*range(1, DAY_HOURS + 1), WEEK_HOURS]
    )


def zone_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's errors for naive baselines that use its demand five hours, a day and a week earlier."""
    return accuracy.compute_baseline_errors(
        zone_series(spark, data_dir), (HORIZON, DAY_HOURS, WEEK_HOURS)
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the zones into five clusters by daily demand profile."""
    return cluster_by_daily_shape(TRIPS.load(spark, data_dir), ZONE)


def zone_next_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish forecasts for each zone's next five hours, using a pooled linear model."""
    return forecasting.forecast_next_hours(
        spark, TRIPS.path_in(data_dir), make_temp_path(spark, "zone-forecasts")
    )


def reconcile_area_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish zone, district and overall forecasts for the next five hours, reconciled so that the levels add up."""
    output_dir = make_temp_path(spark, "area-forecasts")
    return forecasting.forecast_areas(
        spark, TRIPS.path_in(data_dir), ZONES.path_in(data_dir), output_dir
    )


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone series, training rows and scores as catalog tables, and return totals by zone and date."""
    return forecasting.publish_zone_tables(
        spark, TRIPS.path_in(data_dir), make_temp_path(spark, "catalog"), TEST_START
    )


def recursive_zone_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's next 24 hours by applying a one-step-ahead model recursively."""
    return forecast_recursively(zone_series(spark, data_dir))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's next five hours using exponential smoothing with daily seasonality."""
    return forecast_exponential_smoothing(zone_series(spark, data_dir))
