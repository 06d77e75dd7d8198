"""Forecasts computed directly from hourly series, without a training table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import FORECAST, HORIZON
from demandcast.functions.clock import HOURS_PER_DAY, add_hours, timestamp_ntz_literal
from demandcast.functions.factors import HOURS, TARGET_HOUR, Factor
from demandcast.functions.literals import double
from demandcast.models.formula import Formula
from demandcast.models.linear import fit_linear, split_coefficients
from demandcast.operators.calendar import Calendar
from demandcast.operators.series import REPAIRED, HourlySeries
from demandcast.session import create_small_df

_HOUR_OF_DAY = Factor("pickup_hour", "hour", HOURS, TARGET_HOUR.labels)


def _get_target_hours(calendar: Calendar, steps: int) -> list[int]:
    return [
        (calendar.last_hour.hour + step) % HOURS_PER_DAY for step in range(1, steps + 1)
    ]


def _with_target_times(forecasts_df: DataFrame, series: HourlySeries) -> DataFrame:
    target_time = add_hours(timestamp_ntz_literal(series.calendar.last_hour), "step")
    return forecasts_df.select(
        *series.by, "step", target_time.alias("target_pickup_datetime"), FORECAST
    )


def forecast_recursively(
    series: HourlySeries, steps: int = HOURS_PER_DAY, lags: int = 8
) -> DataFrame:
    """Forecast each series recursively with a pooled one-hour-ahead linear autoregressive model.

    The predictors are the hour of day and the last ``lags`` values. Because the model is linear, the recursion is
    unrolled once into a weighted sum per step, which is then applied to each series' latest values.
    """
    lag_cols = {f"lag_{lag}": series.rows_back(lag) for lag in range(1, lags + 1)}
    formula = Formula("pickups", (_HOUR_OF_DAY,), tuple(lag_cols))
    history_df = series.hours(pickups=series.value(), **lag_cols)
    intercept, (hour_effects,), lag_weights = split_coefficients(
        formula, fit_linear(history_df, formula).coefficients
    )

    # Represent each value as a vector of weights on the constant 1 and the latest observations, newest first.
    constant, *vectors = np.eye(lags + 1)
    for hour in _get_target_hours(series.calendar, steps):
        vectors.insert(
            0,
            (intercept + hour_effects[hour]) * constant
            + np.dot(lag_weights, vectors[:lags]),
        )

    latest_cols = {f"last_{lag}": series.rows_back(lag) for lag in range(lags)}
    step_exprs = [
        " + ".join(
            f"{double(w)} * {name}" for w, name in zip(vector, ["1", *latest_cols])
        )
        for vector in vectors[:steps][::-1]
    ]
    forecasts_df = (
        series.on(series.calendar.dates[-1:])
        .hours(**latest_cols)
        .filter(
            F.col("pickup_datetime") == timestamp_ntz_literal(series.calendar.last_hour)
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(step_exprs)})) AS (place, {FORECAST})"
        )
        .selectExpr("*", "place + 1 AS step")
    )
    return _with_target_times(forecasts_df, series)


def _compute_smoothing_weights(
    calendar: Calendar, steps: int, level_rate: float, hour_rate: float
) -> np.ndarray:
    """Compute the weight of each calendar hour's pickups in each step's forecast, indexed by date, step and hour.

    Iterates backwards in time. ``level_grad`` and ``effect_grad`` hold the gradients of the forecasts with respect to
    the level and the hourly effects at that point.
    """
    level_grad = np.ones(steps)
    effect_grad = np.eye(HOURS_PER_DAY)[_get_target_hours(calendar, steps)]
    weights = np.zeros((len(calendar.dates), steps, len(calendar.hours)))
    for date_weights in weights[::-1]:
        for hour_idx, hour in reversed(list(enumerate(calendar.hours))):
            date_weights[:, hour_idx] = (
                level_rate * level_grad + hour_rate * effect_grad[:, hour]
            )
            level_grad -= date_weights[:, hour_idx]
            effect_grad[:, hour] -= date_weights[:, hour_idx]
    return weights


def forecast_exponential_smoothing(
    series: HourlySeries,
    steps: int = HORIZON,
    level_rate: float = 0.1,
    hour_rate: float = 0.1,
) -> DataFrame:
    """Forecast each series from its full history by exponential smoothing with a level and hour-of-day effects.

    Both components start at 0 and are updated at every row by their smoothing rate times that row's error. The update
    is linear in the values and all series share a calendar, so the forecasts are weighted sums with precomputed
    weights. This avoids having to collect each series and process it sequentially.
    """
    calendar = series.calendar
    daily_df = series.days()
    weight_rows = [
        (day, step, step_weights)
        for day, date_weights in zip(
            calendar.dates,
            _compute_smoothing_weights(calendar, steps, level_rate, hour_rate),
        )
        for step, step_weights in enumerate(date_weights, start=1)
    ]
    # Small enough to broadcast: one row per calendar date and step.
    weights_df = F.broadcast(
        create_small_df(
            daily_df.sparkSession,
            weight_rows,
            "pickup_date date, step int, weights array<double>",
        )
    )
    dot_product_sql = " + ".join(
        f"{REPAIRED}[{hour_idx}] * weights[{hour_idx}]"
        for hour_idx in range(calendar.hours_per_date)
    )
    forecast = F.expr(f"sum({dot_product_sql}) AS {FORECAST}")
    return _with_target_times(
        daily_df.join(weights_df, "pickup_date")
        .groupBy(*series.by, "step")
        .agg(forecast),
        series,
    )
