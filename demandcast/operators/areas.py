"""Hierarchical demand aggregation and forecast reconciliation across the zone, district and overall levels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import FORECAST
from demandcast.functions.clock import HOURS_PER_DAY
from demandcast.operators.series import COUNTED, REPAIRED, HourlySeries
from demandcast.operators.skew import salted_join
from demandcast.sources.folders import stage

AREA_LEVELS = ("zone", "district", "all")

_AREA_COLUMNS = ("level", "area", "district", "n_zones")
_TARGET_TIME_COL = "target_pickup_datetime"


def explode_area_levels(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Explode each zone row into one row per ``level``, with its ``area`` at that level and the area's ``district``.

    Zones with no district in the lookup table are assigned to the district ``unknown``.
    """
    stack_sql = """stack(3, 'zone', string(zone_id), listed,
                        'district', listed, listed,
                        'all', 'all', NULL) AS (level, area, district)"""
    with_district = df.join(
        zones.selectExpr("zone_id", "district AS listed"), "zone_id", "left"
    ).fillna("unknown", "listed")
    return with_district.select(F.expr(stack_sql), *df.drop("zone_id").columns)


def build_area_series(
    zone_series: HourlySeries, zones: DataFrame
) -> dict[str, HourlySeries]:
    """Sum the repaired zone series by area and return the series for each level. The sums are not repaired again."""
    sum_sql_by_hour = {
        hour: f"sum({REPAIRED}[{index}])"
        for index, hour in enumerate(zone_series.calendar.hours)
    }
    hourly_counts = F.expr(
        f"array({', '.join(sum_sql_by_hour.get(hour, '0L') for hour in range(HOURS_PER_DAY))}) AS {COUNTED}"
    )
    grouped = explode_area_levels(zone_series.days(), zones).groupBy(
        "level", "area", "district", "pickup_date"
    )
    day_counts = stage(
        grouped.agg(F.count("*").alias("n_zones"), hourly_counts), partition_by="level"
    )
    base_series = replace(zone_series, by=_AREA_COLUMNS, keys=None, repairs_zeros=False)
    return {
        level: replace(base_series, counts=day_counts.filter(F.col("level") == level))
        for level in AREA_LEVELS
    }


def reconcile_forecasts(forecasts: DataFrame) -> DataFrame:
    """Minimally adjust forecasts for :func:`build_area_series` so that zones sum to their districts and the total.

    Uses least squares with each area's squared adjustment divided by its number of zones (structural scaling), which
    has a closed form on a tree. The reconciled total is the mean of the three level totals. Each district starts at the
    midpoint of its own forecast and the sum of its zone forecasts; the residual to the total is split equally by zone.
    """
    total_sql = {
        level: f"sum(if(level = '{level}', {FORECAST}, 0))" for level in AREA_LEVELS
    }
    zone_count_sql = "sum(if(level = 'zone', n_zones, 0))"
    midpoint_sql = f"({total_sql['zone']} + {total_sql['district']}) / 2"
    overall = forecasts.groupBy(_TARGET_TIME_COL).agg(
        F.expr(f"({' + '.join(total_sql.values())}) / 3 AS total"),
        F.expr(
            f"({total_sql['all']} - {midpoint_sql}) / 3 / {zone_count_sql} AS overall_shift"
        ),
    )
    by_district = forecasts.filter("level != 'all'").groupBy(
        _TARGET_TIME_COL, "district"
    )
    shifts = by_district.agg(
        F.expr(f"{midpoint_sql} AS middle"),
        F.expr(f"({midpoint_sql} - {total_sql['zone']}) / {zone_count_sql} AS shift"),
    )
    reconciled_sql = f"""CASE level WHEN 'zone' THEN {FORECAST} + shift + overall_shift
                              WHEN 'district' THEN middle + n_zones * overall_shift ELSE total END AS {FORECAST}"""
    joined = salted_join(
        salted_join(forecasts, shifts, [_TARGET_TIME_COL, "district"], "area"),
        overall,
        [_TARGET_TIME_COL],
        "area",
    )
    return joined.selectExpr(
        "level",
        "area",
        _TARGET_TIME_COL,
        "n_zones",
        f"{FORECAST} AS base_pickups",
        reconciled_sql,
    )
