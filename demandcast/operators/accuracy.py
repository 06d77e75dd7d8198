"""Forecast accuracy metrics, model selection and blending."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import ZONE
from demandcast.functions.clock import to_date, truncate_to_hour, timestamp_ntz_literal
from demandcast.functions.errors import forecast_error, is_finite, mae, rmse
from demandcast.operators.counts import count_by_hour
from demandcast.operators.series import HourlySeries

FORECAST_KEY = ("model_name", "zone_id", "target_pickup_datetime")


def compute_baseline_errors(
    series: HourlySeries, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute per-series MAE and RMSE for naive baselines that predict the value ``lookbacks`` hours earlier.

    Only hours with a value for every lookback are included, so all baselines are evaluated on the same hours.
    """
    lag_lookups = {f"back_{hours}": series.hours_later(-hours) for hours in lookbacks}
    errors = [forecast_error(name, "pickups") for name in lag_lookups]
    has_all_lags = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in lag_lookups))
    metrics = [
        F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count_if(has_all_lags).alias("n_hours"),
            mae(F.when(has_all_lags, error)).alias("mae"),
            rmse(F.when(has_all_lags, error)).alias("rmse"),
        )
        for hours, error in zip(lookbacks, errors)
    ]
    return (
        series.hours(pickups=series.value(), **lag_lookups)
        .groupBy(*series.by)
        .agg(F.array(*metrics).alias("measures"))
        .select(*series.by, F.inline("measures"))
    )


def current_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Deduplicate to the latest forecast per model, zone and target time, counting the input rows in ``log_rows``.

    Ties on ``scored_at`` are broken by the highest value. NaN and infinite values are treated as null.
    """
    finite_value = F.when(is_finite(F.col("issued_pickups")), F.col("issued_pickups"))
    return (
        forecast_log.groupBy(*FORECAST_KEY)
        .agg(
            F.max(F.struct("scored_at", finite_value.alias("issued_pickups"))).alias(
                "last"
            ),
            F.count("*").alias("log_rows"),
        )
        .select(*FORECAST_KEY, "last.issued_pickups", "last.scored_at", "log_rows")
    )


def get_timely_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest finite forecast scored before its target time, per model, zone and target time."""
    is_valid = is_finite(F.col("issued_pickups")) & F.expr(
        "scored_at < target_pickup_datetime"
    )
    return current_forecasts(forecast_log.filter(is_valid)).drop("log_rows")


def join_actuals(forecasts: DataFrame, zone_counts: DataFrame) -> DataFrame:
    """Add ``actual_pickups`` (the zone's count for the hour containing the target time) and ``forecast_error``."""
    actuals = zone_counts.selectExpr(
        "zone_id", "pickup_datetime AS _hour", "pickups AS actual_pickups"
    )
    return (
        forecasts.withColumn("_hour", truncate_to_hour("target_pickup_datetime"))
        .join(actuals, ["zone_id", "_hour"], "left")
        .select(
            *forecasts.columns, F.zeroifnull("actual_pickups").alias("actual_pickups")
        )
        .withColumn(
            "forecast_error", forecast_error("issued_pickups", "actual_pickups")
        )
    )


def compute_realised_errors(forecast_log: DataFrame, trips: DataFrame) -> DataFrame:
    """Join timely forecasts to actuals, excluding dates with no trips, which indicate missing data, not zero demand.

    Only trips between the first and last target dates are read.
    """
    target_date = to_date("target_pickup_datetime")
    min_date, max_date = forecast_log.agg(
        F.min(target_date), F.max(target_date)
    ).first()
    if min_date is not None:
        bounds = timestamp_ntz_literal(
            datetime.combine(min_date, time.min)
        ), timestamp_ntz_literal(datetime.combine(max_date, time.max))
        trips = trips.filter(F.col("pickup_datetime").between(*bounds))
    # Safe to broadcast: at most one row per calendar date.
    trip_dates = F.broadcast(
        trips.select(to_date("pickup_datetime").alias("busy_date")).distinct()
    )
    forecasts = get_timely_forecasts(forecast_log).join(
        trip_dates, target_date == F.col("busy_date"), "left_semi"
    )
    return join_actuals(forecasts, count_by_hour(trips, by=ZONE))


def compute_accuracy_by_hour(errors: DataFrame) -> DataFrame:
    """Compute bias, MAE, RMSE and WAPE per model and target hour of day."""
    error = F.col("forecast_error")
    return errors.groupBy(
        "model_name", F.hour("target_pickup_datetime").alias("target_pickup_hour")
    ).agg(
        F.count("*").alias("forecasts"),
        F.avg(error).alias("bias"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        F.try_divide(F.sum(F.abs(error)), F.sum("actual_pickups")).alias("wape"),
    )


def select_best_models(errors: DataFrame) -> DataFrame:
    """Select the model with the lowest RMSE per zone, over the target times forecast by all of the zone's models.

    Errors are pre-aggregated by the number of models present at each target time, so the per-zone window processes a
    few rows per model rather than all of a zone's forecasts. Ties are broken by model name, ascending.
    """
    zone_window = Window.partitionBy("zone_id")
    model_metrics = (
        errors.withColumn(
            "present",
            F.count("*").over(Window.partitionBy("zone_id", "target_pickup_datetime")),
        )
        .groupBy("zone_id", "model_name", "present")
        .agg(rmse(F.col("forecast_error")).alias("rmse"), F.count("*").alias("n_hours"))
        .withColumn("rival", F.dense_rank().over(zone_window.orderBy("model_name")))
        .withColumn("n_models", F.max("rival").over(zone_window))
    )
    # Round the RMSE so that floating-point noise from summation order does not break ties.
    rounded_rmse = F.format_string("%.12e", "rmse").try_cast("double")
    return (
        model_metrics.filter("present = n_models")
        .groupBy("zone_id")
        .agg(
            F.min(
                F.struct(rounded_rmse, "model_name", "rmse", "n_models", "n_hours")
            ).alias("best")
        )
        .select(
            "zone_id", "best.model_name", "best.rmse", "best.n_models", "best.n_hours"
        )
    )


def blend_forecasts(forecast_log: DataFrame, trips: DataFrame) -> DataFrame:
    """Blend the timely forecasts of all models into one forecast per zone and target time.

    Each model is weighted by the inverse of its MSE in that zone on earlier dates. If any model lacks a positive MSE,
    ``weighted`` is false and all models are weighted equally. The window runs over daily aggregates rather than
    individual forecasts.
    """
    daily_key = ["model_name", "zone_id", "target_date"]
    target_date = to_date("target_pickup_datetime")
    forecasts = get_timely_forecasts(forecast_log).withColumn(
        "target_date", target_date
    )
    errors = compute_realised_errors(forecast_log, trips).withColumn(
        "target_date", target_date
    )
    history_window = (
        Window.partitionBy(*daily_key[:2])
        .orderBy("target_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weights = (
        errors.unionByName(forecasts, allowMissingColumns=True)
        .groupBy(*daily_key)
        .agg(
            F.expr("sum(forecast_error * forecast_error) AS squares"),
            F.count("forecast_error").alias("n"),
        )
        .select(
            *daily_key,
            F.try_divide(
                F.sum("n").over(history_window), F.sum("squares").over(history_window)
            ).alias("weight"),
        )
    )
    all_weighted_sql = "count(weight) = count(*)"
    mean_sql = f"if({all_weighted_sql}, try_divide(sum(weight * issued_pickups), sum(weight)), avg(issued_pickups))"
    return (
        forecasts.join(weights, daily_key)
        .groupBy("zone_id", "target_pickup_datetime")
        .agg(
            F.expr("int(count(*)) AS n_models"),
            F.expr(f"{all_weighted_sql} AS weighted"),
            F.expr(
                f"greatest(min(issued_pickups), least(max(issued_pickups), {mean_sql})) AS blended_pickups"
            ),
        )
    )
