"""Demand analysis: weekly seasonality, anomaly detection, autocorrelation and totals by area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.clock import timestamp_at_hour
from demandcast.functions.literals import array_literal
from demandcast.operators.areas import explode_area_levels
from demandcast.operators.series import COUNTED, REPAIRED, HourlySeries

DAYS_PER_WEEK = 7


def _group_by_weekday_and_hour(series: HourlySeries, measure: str) -> DataFrame:
    """Return one row per series, weekday and hour of day, with ``values`` and ``dates`` arrays and the ``median``.

    The arrays hold one element per calendar week, regardless of event volume.
    """
    median_sql = "(ranked[(size(ranked) - 1) div 2] + ranked[size(ranked) div 2]) / 2"
    return (
        series.days()
        .groupBy(*series.by, F.dayofweek("pickup_date").alias("pickup_dw"))
        .agg(F.collect_list(F.struct("pickup_date", measure)).alias("days"))
        .select(
            "*",
            F.posexplode(array_literal(series.calendar.hours, "int")).alias(
                "place", "pickup_hour"
            ),
        )
        .selectExpr(
            "* EXCEPT (days)",
            "days.pickup_date AS dates",
            f"transform(days, day -> day.{measure}[place]) AS values",
        )
        .withColumn("ranked", F.sort_array("values"))
        .selectExpr("*", f"{median_sql} AS median")
    )


def compute_weekly_profile(series: HourlySeries) -> DataFrame:
    """Compute the count, mean, exact median and maximum of each series' repaired values by weekday and hour of day."""
    return _group_by_weekday_and_hour(series, REPAIRED).select(
        *series.by,
        "pickup_dw",
        "pickup_hour",
        F.expr("bigint(size(ranked)) AS n_hours"),
        F.expr(
            "aggregate(ranked, 0L, (total, pickups) -> total + pickups) / size(ranked) AS mean_pickups"
        ),
        F.expr("median AS median_pickups"),
        F.expr("array_max(ranked) AS max_pickups"),
    )


def detect_anomalous_hours(series: HourlySeries, num_stddevs: float = 3) -> DataFrame:
    """Find hours whose count deviates from the median for the same weekday and hour, such as outages and demand spikes.

    The standard deviation of a count is roughly the square root of its typical value, so the threshold is
    ``num_stddevs * sqrt(median + 1)``. Adding 1 prevents a single trip from flagging a near-empty zone.
    """
    is_anomaly_sql = f"pow(hour.values - median, 2) > {num_stddevs**2} * (median + 1)"
    return (
        _group_by_weekday_and_hour(series, COUNTED)
        .selectExpr(
            "*",
            f"explode(filter(arrays_zip(dates, values), hour -> {is_anomaly_sql})) AS unusual",
        )
        .select(
            *series.by,
            timestamp_at_hour("unusual.dates", "pickup_hour").alias("pickup_datetime"),
            F.expr("unusual.values AS pickups"),
            F.expr("median AS usual_pickups"),
            F.expr("if(unusual.values > median, 'high', 'low') AS direction"),
        )
    )


def compute_autocorrelation(series: HourlySeries, lags: Sequence[int]) -> DataFrame:
    """Compute each series' Pearson autocorrelation at the given row lags; null if either side is constant.

    Pairs are partially aggregated in the task that produces them, so only one row per series and lag is shuffled.
    """
    lag_lookups = {f"lag_{lag}": series.rows_back(lag) for lag in lags}
    pearson_sql = "try_divide(regr_sxy(pickups, earlier), sqrt(regr_sxx(pickups, earlier) * regr_syy(pickups, earlier)))"
    return (
        series.hours(pickups=series.value(), **lag_lookups)
        .selectExpr(
            "*", f"posexplode(array({', '.join(lag_lookups)})) AS (place, earlier)"
        )
        .groupBy(*series.by, "place")
        .agg(
            F.regr_count("pickups", "earlier").alias("n_pairs"),
            F.expr(pearson_sql).alias("correlation"),
        )
        .select(
            *series.by,
            F.get(array_literal(lags, "int"), "place").alias("lag_rows"),
            "n_pairs",
            "correlation",
        )
    )


def compute_area_totals(series: HourlySeries, zones: DataFrame) -> DataFrame:
    """Roll up repaired zone series to daily totals by zone, district and overall, with the totals a week earlier."""
    daily_totals = series.days(
        pickups=series.total(), week_before=series.total(DAYS_PER_WEEK, by_clock=True)
    )
    return (
        explode_area_levels(daily_totals, zones)
        .groupBy("level", "area", "pickup_date")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("week_before").alias("pickups_week_before"),
        )
    )
