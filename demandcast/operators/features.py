"""Feature and label generation from hourly series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import (
    DATE_LAGS,
    HORIZON,
    HOUR_LAGS,
    LABEL,
    date_lag_columns,
    hour_lag_columns,
)
from demandcast.functions.clock import (
    HOURS_PER_DAY,
    truncate_to_hour,
    hours_between,
    target_calendar_columns,
    timestamp_ntz_literal,
)
from demandcast.operators.counts import count_by_day
from demandcast.operators.series import COUNTED, HourlySeries, Lookup
from demandcast.sources.folders import stage


@dataclass(frozen=True)
class FeatureSettings:
    """The forecast horizon in hours and the number of hourly and daily lags."""

    horizon: int = HORIZON
    hour_lags: int = HOUR_LAGS
    date_lags: int = DATE_LAGS

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.hour_lags < 0 or self.date_lags < 0:
            raise ValueError(
                f"the horizon must be positive and no lag count negative: {self}"
            )


def _build_lag_lookups(
    series: HourlySeries, settings: FeatureSettings
) -> dict[str, Lookup]:
    hourly = {
        name: series.rows_back(lag)
        for lag, name in enumerate(hour_lag_columns(settings.hour_lags))
    }
    daily = {
        name: series.total(lag)
        for lag, name in enumerate(date_lag_columns(settings.date_lags), start=1)
    }
    return hourly | daily


def _time_columns(horizon: int) -> list:
    return ["pickup_datetime", "pickup_date", *target_calendar_columns(horizon)]


def build_clean_series(series: HourlySeries, horizon: int = HORIZON) -> DataFrame:
    """Return each series hour with target calendar columns, raw ``counted_pickups`` and repaired ``pickups``."""
    hourly_df = series.hours(
        counted_pickups=series.value(COUNTED), pickups=series.value()
    )
    return hourly_df.select(
        *series.by, *_time_columns(horizon), "counted_pickups", "pickups"
    )


def lag_features(
    series: HourlySeries, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return each series hour with target calendar columns, hourly lags and lagged daily totals.

    Lags are row-based, so they skip missing dates, and are null before the series starts. They use repaired values,
    which depend on the following hour; use :func:`build_point_in_time_lags` for lags without look-ahead leakage.
    """
    lags = _build_lag_lookups(series, settings)
    return series.hours(**lags).select(
        *series.by, *_time_columns(settings.horizon), *lags
    )


def build_training_rows(
    series: HourlySeries, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return labelled lag features from the first date with all daily lags, with a 1-based ``id`` per series.

    The label is matched by timestamp, not row offset, so it is null before a missing date and at the end of the series.
    """
    lags = _build_lag_lookups(series, settings)
    hourly_df = series.on(series.calendar.dates[settings.date_lags :]).hours(
        id=series.row_number(skipped_dates=settings.date_lags),
        **lags,
        **{LABEL: series.hours_later(settings.horizon)},
    )
    return hourly_df.select(
        *series.by, "id", *_time_columns(settings.horizon), *lags, LABEL
    )


def get_latest_features(
    series: HourlySeries, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return each series' features for the latest hour in which any series has an event."""
    latest_hour = series.calendar.latest_busy_hour
    features = lag_features(series.on([latest_hour.date()]), settings)
    return features.filter(
        F.col("pickup_datetime") == timestamp_ntz_literal(latest_hour)
    ).drop("pickup_date", "target_pickup_datetime")


def build_horizon_labels(series: HourlySeries, horizons: Sequence[int]) -> DataFrame:
    """Return one row per series hour and horizon, with target calendar columns and the label matched by timestamp."""
    if min(horizons) < 1:
        raise ValueError(f"horizons must be positive: {horizons}")
    labels = {
        f"label_{index}": series.hours_later(horizon)
        for index, horizon in enumerate(horizons)
    }
    structs_sql = ", ".join(
        f"struct({horizon} AS horizon, {name} AS {LABEL})"
        for horizon, name in zip(horizons, labels)
    )
    return (
        series.hours(pickups=series.value(), **labels)
        .selectExpr("*", f"inline(array({structs_sql}))")
        .select(
            *series.by,
            "pickup_datetime",
            "horizon",
            "pickups",
            *target_calendar_columns("horizon"),
            LABEL,
        )
    )


def build_point_in_time_lags(
    trips: DataFrame, by: Sequence[str] = (), hour_lags: int = HOUR_LAGS
) -> DataFrame:
    """Return unrepaired hourly lags counting only trips received before each row's hour ended, plus its final count.

    Training on final counts causes training-serving skew, because the latest trips are still in progress at forecast
    time. A trip received ``n`` whole hours after the start of its pickup hour is counted in lags ``n`` and above.
    """
    lags = range(hour_lags + 1)
    delay_hours = hours_between(truncate_to_hour("pickup_datetime"), "received_at")
    trips_with_delay = trips.withColumn(
        "_wait", F.least(F.greatest(delay_hours, F.lit(0)), F.lit(hour_lags + 1))
    )
    max_delay_by_column = {f"known_{lag}": lag for lag in lags} | {
        COUNTED: hour_lags + 1
    }
    sum_exprs = [
        f"""aggregate(filter(parts, part -> part._wait <= {max_delay}), array_repeat(0L, {HOURS_PER_DAY}),
                      (known, part) -> zip_with(known, part.counted, (a, b) -> a + b)) AS {name}"""
        for name, max_delay in max_delay_by_column.items()
    ]
    day_counts = (
        count_by_day(trips_with_delay, by=[*by, "_wait"])
        .groupBy(*by, "pickup_date")
        .agg(F.collect_list(F.struct("_wait", COUNTED)).alias("parts"))
        .select(*by, "pickup_date", *map(F.expr, sum_exprs))
    )
    series = HourlySeries.from_day_counts(
        stage(day_counts), by, measures=list(max_delay_by_column)
    )
    lag_lookups = {
        f"known_lag_{lag}": series.hours_later(-lag, of=f"known_{lag}") for lag in lags
    }
    hourly_df = series.hours(**lag_lookups, final_pickups=series.value(COUNTED))
    return hourly_df.drop("pickup_date", "pickup_hour").fillna(
        0, subset=list(lag_lookups)
    )
