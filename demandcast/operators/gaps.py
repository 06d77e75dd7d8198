"""Gap detection and interpolation for hourly series, and restatements caused by late-arriving trips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.clock import (
    HOURS_PER_DAY,
    add_hours,
    timestamp_at_hour,
    hours_between,
    timestamp_ntz_literal,
)
from demandcast.functions.literals import array_literal
from demandcast.operators.calendar import Calendar
from demandcast.operators.counts import merge_day_counts, count_by_day
from demandcast.operators.series import COUNTED, REPAIRED, HourlySeries
from demandcast.sources.folders import stage

MAX_INTERPOLATION_HOURS = 24
_CHUNK_HOURS = 1000


def incomplete_days(series: HourlySeries) -> DataFrame:
    """Return the dates with events in fewer than 24 hours, sorted, with the hour counts before and after filling."""
    return (
        series.days()
        .select(
            *series.by,
            "pickup_date",
            F.expr(f"bigint(size(array_remove({COUNTED}, 0L))) AS hour_count"),
            F.expr(f"bigint(size({COUNTED})) AS filled_hour_count"),
        )
        .filter(f"hour_count < {HOURS_PER_DAY}")
        .orderBy(*series.by, "pickup_date")
    )


def get_filled_hours(series: HourlySeries) -> DataFrame:
    """Return each unrepaired series hour with the previous and next rows' counts, which are null at the boundaries."""
    return series.hours(
        pickups=series.value(COUNTED),
        pickups_hour_lag_1=series.rows_back(1, COUNTED),
        pickups_hour_lead_1=series.rows_back(-1, COUNTED),
    ).drop("pickup_hour")


def zero_hours(series: HourlySeries) -> DataFrame:
    """Return the zero-count hours of the filled series with their adjacent counts and a ``repairable`` flag."""
    repairable_sql = "coalesce(pickups_hour_lag_1 > 0 AND pickups_hour_lead_1 > 0, false) AS repairable"
    return (
        get_filled_hours(series)
        .filter("pickups = 0")
        .selectExpr("* EXCEPT (pickups)", repairable_sql)
    )


def look_up_hour(series: HourlySeries, hour: datetime) -> DataFrame:
    """Return each series' raw and repaired counts for one hour. Only the surrounding dates are filled."""
    hourly_df = series.on([hour.date()]).hours(
        counted_pickups=series.value(COUNTED), pickups=series.value()
    )
    return hourly_df.filter(
        F.col("pickup_datetime") == timestamp_ntz_literal(hour)
    ).drop("pickup_date", "pickup_hour")


def find_gap_runs(
    counts: DataFrame, by: Sequence[str], min_gap_hours: int = 2
) -> DataFrame:
    """Find runs of empty clock hours between consecutive hourly counts of each series, with the counts on either side.

    Each window partition has at most one row per calendar hour, regardless of event volume.
    """
    series_window = Window.partitionBy(*by).orderBy("pickup_datetime")
    return counts.select(
        *by,
        add_hours("pickup_datetime", 1).alias("gap_start"),
        (
            hours_between(
                "pickup_datetime", F.lead("pickup_datetime").over(series_window)
            )
            - 1
        ).alias("gap_hours"),
        F.col("pickups").alias("pickups_before"),
        F.lead("pickups").over(series_window).alias("pickups_after"),
    ).filter(F.col("gap_hours") >= min_gap_hours)


def _get_nonempty_hours(series: HourlySeries) -> DataFrame:
    """Return a single series' non-empty hours, each with the length of the following ``gap`` and the next count."""
    # Every observed date has events, so the previous and next non-empty hours are on the same or an adjacent date.
    adjacent_days_window = Window.partitionBy("seen_from").orderBy("pickup_datetime")
    gap_end = F.coalesce(
        F.lead("pickup_datetime").over(adjacent_days_window),
        timestamp_at_hour("pickup_date", HOURS_PER_DAY),
    )
    return (
        series.hours(pickups=series.value(COUNTED), row=series.row_number())
        .filter("pickups > 0")
        .selectExpr("*", f"(row - 1) div {series.calendar.hours_per_date} AS day")
        .selectExpr("*", "explode(array(day - 1, day, day + 1)) AS seen_from")
        .select(
            "*",
            (F.row_number().over(adjacent_days_window) == 1).alias("is_first"),
            (hours_between("pickup_datetime", gap_end) - 1).alias("gap"),
            F.lead("pickups").over(adjacent_days_window).alias("next_pickups"),
        )
        .filter("seen_from = day")
    )


def build_interpolated_series(
    events: DataFrame,
    time_col: str = "pickup_datetime",
    max_gap_hours: int = MAX_INTERPOLATION_HOURS,
) -> DataFrame:
    """Build a single series over every clock hour from the first date to the last, linearly interpolating short gaps.

    ``gap_hours`` is the length of the gap containing the hour. Gaps longer than ``max_gap_hours``, and leading or
    trailing gaps, remain 0.
    """
    interpolation_sql = (
        "(pickups * (gap + 1 - step) + next_pickups * step) div (gap + 1)"
    )
    pickups_sql = f"CASE WHEN step = 0 THEN pickups WHEN step > 0 AND gap <= {max_gap_hours} THEN {interpolation_sql} END"
    # Explode each non-empty hour into itself (step 0) and the gap after it; the first also covers the leading gap.
    # An outlier date can create a gap of centuries, so generate the steps in chunks repartitioned across all cores.
    return (
        _get_nonempty_hours(HourlySeries.from_events(events, time_col))
        .selectExpr(
            "*",
            f"explode(sequence(if(is_first, -pickup_hour, 0), gap, {_CHUNK_HOURS})) AS piece",
        )
        .repartition(
            events.sparkSession.sparkContext.defaultParallelism,
            "pickup_datetime",
            "piece",
        )
        .selectExpr(
            "*",
            f"explode(sequence(piece, least(piece + {_CHUNK_HOURS} - 1, gap))) AS step",
        )
        .select(
            add_hours("pickup_datetime", "step").alias("pickup_datetime"),
            F.expr("if(step = 0, pickups, 0) AS counted_pickups"),
            F.expr(
                "CASE WHEN step > 0 THEN gap WHEN step < 0 THEN pickup_hour ELSE 0 END AS gap_hours"
            ),
            F.expr(f"coalesce({pickups_sql}, 0) AS pickups"),
        )
    )


def find_restatements(
    trips: DataFrame, published_at: datetime, by: Sequence[str] = ()
) -> DataFrame:
    """Find the hours whose values have changed since the series was built from trips received before ``published_at``.

    ``late_rows`` counts the late-arriving trips in the hour itself. It is 0 if only the repair changed the value.
    """
    flagged_trips = trips.withColumn(
        "_late", F.col("received_at") >= timestamp_ntz_literal(published_at)
    )
    day_counts = stage(count_by_day(flagged_trips, by=[*by, "_late"]))
    old_series = HourlySeries.from_day_counts(day_counts.filter("NOT _late"), by)
    new_series = HourlySeries(
        merge_day_counts(day_counts, by), Calendar.observed(day_counts), tuple(by)
    ).on(old_series.calendar.dates)
    new_daily_df = new_series.days().withColumnsRenamed(
        {COUNTED: "new_counted", REPAIRED: "new_repaired"}
    )
    new_index_sql = new_series.calendar.position_sql("pickup_hour")
    return (
        old_series.days()
        .join(new_daily_df.hint("merge"), [*by, "pickup_date"])
        .filter(f"{REPAIRED} != new_repaired")
        .select(
            "*",
            F.posexplode(array_literal(old_series.calendar.hours, "int")).alias(
                "place", "pickup_hour"
            ),
        )
        .select(
            *by,
            timestamp_at_hour("pickup_date", "pickup_hour").alias("pickup_datetime"),
            F.expr(f"{REPAIRED}[place] AS old_pickups"),
            F.expr(f"new_repaired[{new_index_sql}] AS new_pickups"),
            F.expr(f"new_counted[{new_index_sql}] - {COUNTED}[place] AS late_rows"),
        )
        .filter("old_pickups != new_pickups")
    )
