"""Approximate aggregations using mergeable sketches, whose size per group is bounded regardless of row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.clock import to_date, seconds_between
from demandcast.functions.factors import Factor
from demandcast.functions.literals import array_literal

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# A distinct-count sketch keeps 2**14 hashes: it is exact up to that many values, with about 0.8% error above that.
DISTINCT_SKETCH_BITS = 14

ALL_LEVELS = "all"


def _approx_quantiles(column: Column | str, percents: Sequence[int]) -> Column:
    return F.percentile_approx(
        column, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )


def compute_quantiles_by_level(
    df: DataFrame, column: str, factor: Factor, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate quantiles of a column per factor ``level``, plus an ``all`` level covering every row."""
    return (
        df.select(
            column, F.explode(F.array(F.lit(ALL_LEVELS), factor.label())).alias("level")
        )
        .dropna()
        .groupBy("level")
        .agg(
            F.count("*").alias("n_rows"),
            _approx_quantiles(column, percents).alias("quantiles"),
        )
        .selectExpr("*", "posexplode(quantiles) AS (place, value)")
        .select(
            "level",
            F.get(array_literal(percents, "int"), "place").alias("pct"),
            "n_rows",
            "value",
        )
    )


def compute_arrival_delays(
    trips: DataFrame, by: Sequence[str], percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of the seconds from pickup to receipt of the trip record."""
    return (
        trips.dropna(subset=[*by, "pickup_datetime"])
        .select(*by, seconds_between("pickup_datetime", "received_at").alias("delay"))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            _approx_quantiles("delay", percents).alias("quantiles"),
            F.max("delay").alias("max_secs"),
        )
        .select(
            *by,
            "n_rows",
            *[
                F.expr(f"quantiles[{index}] AS p{percent}_secs")
                for index, percent in enumerate(percents)
            ],
            "max_secs",
        )
    )


def count_distinct_trips_and_cabs(trips: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trips and cabs per day and per week (starting on Sunday) in a single scan.

    Weekly sketches are unions of the daily ones. Theta sketches depend only on the set of values, so duplicate rows and
    row order do not affect the estimates.
    """
    id_cols = {"distinct_trips": "trip_id", "distinct_cabs": "cab_id"}
    sketches = [
        F.theta_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
        for name, column in id_cols.items()
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, DISTINCT_SKETCH_BITS)).alias(
            name
        )
        for name in id_cols
    ]
    periods_expr = "stack(2, 'day', day, 'week', date_sub(day, dayofweek(day) - 1)) AS (period_type, period_start)"
    return (
        trips.dropna(subset=["pickup_datetime"])
        .groupBy(to_date("pickup_datetime").alias("day"))
        .agg(F.count("*").alias("trip_rows"), *sketches)
        .selectExpr("*", periods_expr)
        .groupBy("period_type", "period_start")
        .agg(F.sum("trip_rows").alias("trip_rows"), *estimates)
    )
