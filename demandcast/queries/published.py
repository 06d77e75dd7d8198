"""Queries on the zone forecasts published by earlier models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import accuracy
from demandcast.plans.forecasting import compact_forecasts
from demandcast.sources.folders import make_temp_path
from demandcast.sources.inputs import ISSUED_FORECASTS, TRIPS


def _load_realised_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.compute_realised_errors(
        ISSUED_FORECASTS.load(spark, data_dir), TRIPS.load(spark, data_dir)
    )


def compact_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reruns in the forecast log and write the current forecast per model, zone and target time."""
    return compact_forecasts(
        spark,
        ISSUED_FORECASTS.path_in(data_dir),
        make_temp_path(spark, "current-forecasts"),
    )


def issued_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of published forecasts against actual pickups, by model and hour of day."""
    return accuracy.compute_accuracy_by_hour(_load_realised_errors(spark, data_dir))


def best_model_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the published model with the lowest error in each zone, comparing models over the same hours."""
    return accuracy.select_best_models(_load_realised_errors(spark, data_dir))


def blend_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend published forecasts into one per zone and hour, weighting each model by its past errors in that zone."""
    return accuracy.blend_forecasts(
        ISSUED_FORECASTS.load(spark, data_dir), TRIPS.load(spark, data_dir)
    )
