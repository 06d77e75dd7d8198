"""Hourly event counts. These aggregations are the only step in building a series that processes individual events.

Spark applies partial aggregation before the shuffle, so a high-volume zone or hour shuffles no more rows than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.clock import HOURS_PER_DAY, timestamp_at_hour, to_date


def build_hourly_array_sql(template: str) -> str:
    """Build SQL for an array with one element per hour of day, from a template with an ``{hour}`` placeholder."""
    return f"array({', '.join(template.format(hour=hour) for hour in range(HOURS_PER_DAY))})"


def add_date_and_hour(
    events: DataFrame, time_col: str = "pickup_datetime", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``pickup_date`` and ``pickup_hour``, dropping events with a null timestamp or series key."""
    return events.dropna(subset=[time_col, *by]).withColumns(
        {"pickup_date": to_date(time_col), "pickup_hour": F.hour(time_col)}
    )


def count_by_hour(
    events: DataFrame,
    time_col: str = "pickup_datetime",
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return ``pickup_datetime``, ``pickups`` and any extra ``aggregates`` for each series and hour with events."""
    return (
        add_date_and_hour(events, time_col, by)
        .groupBy(*by, "pickup_date", "pickup_hour")
        .agg(
            F.count("*").alias("pickups"),
            *[column.alias(name) for name, column in aggregates.items()],
        )
        .select(
            *by,
            timestamp_at_hour("pickup_date", "pickup_hour").alias("pickup_datetime"),
            "pickups",
            *aggregates,
        )
    )


def count_by_day(
    events: DataFrame,
    time_col: str = "pickup_datetime",
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Return one row per series and date with events, with the 24 hourly counts in the ``counted`` array.

    If ``weight_col`` is given, that column is summed instead of counting rows.
    """
    hourly_counts_sql = build_hourly_array_sql(
        "sum(if(pickup_hour = {hour}, _weight, 0))"
    )
    return (
        add_date_and_hour(events, time_col, by)
        .withColumn("_weight", F.zeroifnull(weight_col) if weight_col else F.lit(1))
        .groupBy(*by, "pickup_date")
        .agg(F.expr(f"{hourly_counts_sql} AS counted"))
    )


def merge_day_counts(day_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the hourly count arrays from :func:`count_by_day` element-wise per series and date."""
    return day_counts.groupBy(*by, "pickup_date").agg(
        F.expr(build_hourly_array_sql("sum(counted[{hour}])") + " AS counted")
    )
