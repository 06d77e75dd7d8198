"""Streaming jobs that ingest raw feed lines and aggregate trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandcast.columns import HORIZON, ZONE
from demandcast.functions.clock import add_hours, truncate_to_hour
from demandcast.operators.counts import count_by_hour
from demandcast.operators.features import FeatureSettings, get_latest_features
from demandcast.plans.feeds import PRECEDENCE, CurrentTrips, TripFeed
from demandcast.plans.incremental import StoredSeries, get_count_table
from demandcast.session import run_concurrently
from demandcast.sources.table import BatchId, Table
from demandcast.streaming.batches import for_each_batch

LIVE_COUNTS_TABLE = "live_hourly_counts"
CORRECTED_COUNTS_TABLE = "corrected_hourly_counts"
CLOSED_COUNTS_TABLE = "closed_hourly_counts"
BACKFILL_TABLE = "backfill_trips"
UNTIMED_TRIPS_TABLE = "untimed_trips"
LATEST_FEATURES_TABLE = "latest_features"


def stream_trip_feed(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest raw feed lines exactly once into the same tables as the batch loader."""
    feed = TripFeed(lines.sparkSession, output)
    return for_each_batch(
        lines, output, "trip_feed", lambda batch_df, _: feed.load(batch_df), every
    )


def stream_hourly_counts(
    trips: DataFrame, output: str, by: Sequence[str] = ZONE, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts per zone, including every row no matter how late it arrives."""
    counts_table = get_count_table(trips.sparkSession, output, LIVE_COUNTS_TABLE)

    def update_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts_table.accumulate(
            count_by_hour(batch_df, by=by), {"pickups": F.sum}, batch_id
        )

    return for_each_batch(
        trips.select(*by, "pickup_datetime"),
        output,
        LIVE_COUNTS_TABLE,
        update_counts,
        every,
    )


def stream_corrected_counts(
    trips: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated hourly counts per zone, counting each trip in the zone and hour of its current record."""
    current_trips = CurrentTrips(trips.sparkSession, output)
    counts_table = get_count_table(trips.sparkSession, output, CORRECTED_COUNTS_TABLE)

    def sum_deltas(deltas_df: DataFrame) -> DataFrame:
        return (
            deltas_df.groupBy(*ZONE, "pickup_datetime")
            .agg(F.sum("pickups").alias("pickups"))
            .filter("pickups != 0")
        )

    def apply_corrections(batch_df: DataFrame, batch_id: BatchId) -> None:
        if current_trips.table.version().has_taken(batch_id):
            return
        with current_trips.winners(batch_df) as upserts_df:
            additions_df = upserts_df.selectExpr(
                "zone_id", "pickup_datetime", "1 AS pickups"
            )
            retractions_df = upserts_df.selectExpr(
                "superseded.zone_id", "superseded.pickup_datetime", "-1 AS pickups"
            )
            deltas_df = (
                additions_df.unionByName(retractions_df)
                .dropna()
                .withColumn("pickup_datetime", truncate_to_hour("pickup_datetime"))
            )
            # Commit the trips last, so that a replay before that commit computes the same upserts and deltas.
            counts_table.merge(
                sum_deltas(deltas_df),
                lambda old, new: sum_deltas(old.unionByName(new)),
                batch_id,
            )
            current_trips.put(upserts_df.drop("superseded"), batch_id, grouped=True)

    return for_each_batch(
        trips.select("trip_id", *PRECEDENCE),
        output,
        CORRECTED_COUNTS_TABLE,
        apply_corrections,
        every,
    )


def stream_late_routing(
    trips: DataFrame, output: str, grace_hours: int = 2, every: str | None = None
) -> StreamingQuery:
    """Close each hour after a grace period, and route late trips and those with no pickup time to separate tables.

    Lateness is judged by each row's own ``received_at``, so the result is independent of processing time.
    """
    spark = trips.sparkSession
    counts_table, backfill_table, untimed_table = (
        Table(spark, output, name)
        for name in (CLOSED_COUNTS_TABLE, BACKFILL_TABLE, UNTIMED_TRIPS_TABLE)
    )
    is_late = F.col("received_at") >= add_hours(
        truncate_to_hour("pickup_datetime"), 1 + grace_hours
    )
    aggregates = {
        "on_time_pickups": F.count_if(~is_late),
        "late_pickups": F.count_if(is_late),
    }

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        hourly_counts_df = count_by_hour(batch_df, **aggregates).drop("pickups")
        writes = [
            lambda: counts_table.accumulate(
                hourly_counts_df, dict.fromkeys(aggregates, F.sum), batch_id
            ),
            lambda: backfill_table.append(batch_df.filter(is_late), batch_id).compact(),
            lambda: untimed_table.append(
                batch_df.filter(F.isnull("pickup_datetime")), batch_id
            ).compact(),
        ]
        run_concurrently(spark, writes)

    return for_each_batch(trips, output, CLOSED_COUNTS_TABLE, route_batch, every)


def stream_latest_features(
    trips: DataFrame,
    output: str,
    by: Sequence[str] = ZONE,
    horizon: int = HORIZON,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest feature row for every zone, including zones with no recent trips.

    Features are computed by the same code as the training rows, using only the last few days of stored counts.
    """
    settings = FeatureSettings(horizon)
    stored_series = StoredSeries(trips.sparkSession, output, by)
    features_table = Table(trips.sparkSession, output, LATEST_FEATURES_TABLE)

    def update_features(batch_df: DataFrame, batch_id: BatchId) -> None:
        stored_series.add(batch_df, batch_id)
        features_table.replace(
            get_latest_features(stored_series.series(), settings), batch=batch_id
        )

    return for_each_batch(
        trips.select(*by, "pickup_datetime"),
        output,
        LATEST_FEATURES_TABLE,
        update_features,
        every,
    )
