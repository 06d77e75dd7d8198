"""Data quality checks for trip records and model input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import HORIZON, LABEL, LAG_COLUMNS, MARKET
from demandcast.functions.clock import to_date
from demandcast.operators.skew import HotKeys
from demandcast.sources.folders import stage

LATE_AFTER_HOURS = 24


def compute_arrival_quality(
    trips: DataFrame, zones: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count incomplete, unknown-zone, late, store-and-forward and duplicate trip rows per arrival date.

    The zone lookup is joined after aggregation. Duplicates (``resent_rows``) are a date's row count minus the trips
    first seen on that date, which needs only an aggregation rather than ranking each trip's duplicates.
    """
    checks = {
        "trip_rows": "true",
        "no_time_rows": "pickup_datetime IS NULL",
        "no_zone_rows": "zone_id IS NULL",
        "unknown_zone_rows": "zone_id IS NOT NULL",
        "late_rows": f"received_at > pickup_datetime + INTERVAL {late_after_hours} HOURS",
        "held_rows": "trim(store_and_fwd_flag) IN ('Y', 'y')",
    }
    trips_with_date = trips.withColumn("received_date", to_date("received_at"))
    zone_counts = (
        trips_with_date.groupBy("received_date", "zone_id")
        .agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in checks.items()
            ]
        )
        .join(zones.selectExpr("zone_id", "true AS listed"), "zone_id", "left")
        .withColumn("unknown_zone_rows", F.expr("if(listed, 0, unknown_zone_rows)"))
    )
    first_seen = trips_with_date.groupBy("trip_id").agg(
        F.min("received_date").alias("received_date")
    )
    return (
        zone_counts.select("received_date", *checks)
        .unionByName(
            first_seen.selectExpr("received_date", "true AS is_first"),
            allowMissingColumns=True,
        )
        .groupBy("received_date")
        .agg(
            *[F.expr(f"sum({name}) AS {name}") for name in checks],
            F.expr("sum(trip_rows) - count(is_first) AS resent_rows"),
        )
    )


def split_valid_and_invalid(
    df: DataFrame, needs_label: bool, horizon: int = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Split model input into valid and invalid rows, listing each invalid row's failed checks in ``problems``.

    If several rows share a market and hour, all but the one with the lowest id are flagged as duplicates.
    """
    key_cols = [MARKET, "pickup_datetime"]
    duplicate_keys = stage(
        df.groupBy(*key_cols)
        .agg(F.min("id").alias("_first_id"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    target_time_sql = f"pickup_datetime + INTERVAL {horizon} HOURS"
    checks = {
        "bad_hour": f"target_pickup_hour IS DISTINCT FROM hour({target_time_sql})",
        "bad_weekday": f"target_pickup_dw IS DISTINCT FROM dayofweek({target_time_sql})",
        # The bitwise OR of the lags is null if any is null, and negative if any is negative.
        "bad_lag": f"coalesce({' | '.join(LAG_COLUMNS)}, -1) < 0",
        "bad_label": f"coalesce({LABEL} < 0, {needs_label})",
        "repeated_hour": "id > _first_id",
    }
    failed_checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    joined = HotKeys.find(duplicate_keys, key_cols, weight="_copies").join(
        df, duplicate_keys, unique="id"
    )
    is_invalid = F.expr(f"({' OR '.join(checks.values())}) IS TRUE")
    problems = F.expr(f"array_compact(array({failed_checks_sql})) AS problems")
    return joined.filter(~is_invalid).select(*df.columns), joined.filter(
        is_invalid
    ).select(*df.columns, problems)
