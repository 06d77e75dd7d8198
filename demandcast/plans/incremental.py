"""Incremental updates of pickup counts and training rows, without reprocessing earlier trips."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import DATE_LAGS, HORIZON, HOUR_LAGS, ZONE
from demandcast.functions.clock import HOURS_PER_DAY, to_date
from demandcast.operators.calendar import Calendar
from demandcast.operators.counts import merge_day_counts, count_by_day, count_by_hour
from demandcast.operators.features import FeatureSettings, build_training_rows
from demandcast.operators.series import HourlySeries
from demandcast.plans.preparation import read_trips
from demandcast.session import create_small_df
from demandcast.sources.folders import stage, staged
from demandcast.sources.inputs import Source
from demandcast.sources.table import BatchId, Table

COUNT_TABLE = "zone_hourly_counts"

_COUNT_AGGREGATES = {"pickups": F.sum, "batches": F.sum, "last_received_at": F.max}


def get_count_table(spark: SparkSession, output: str, name: str = COUNT_TABLE) -> Table:
    """Return the hourly count table, partitioned by date so that a batch rewrites only the dates it contains."""
    return Table(spark, output, name, partition_by=to_date("pickup_datetime"))


def upsert_hourly_counts(
    spark: SparkSession,
    arrivals: Source,
    output: str,
    batch: str,
    by: Sequence[str] = ZONE,
) -> DataFrame:
    """Add a batch of trips, including late arrivals, to the stored hourly counts. Idempotent per batch name."""
    trips = read_trips(spark, arrivals, by=[*by, "received_at"])
    counts = count_by_hour(
        trips, by=by, batches=F.lit(1), last_received_at=F.max("received_at")
    )
    return (
        get_count_table(spark, output)
        .accumulate(counts, _COUNT_AGGREGATES, BatchId(batch))
        .read()
    )


def upsert_monthly_arrivals(
    spark: SparkSession, trips: Source, output: str, by: Sequence[str] = ZONE
) -> DataFrame:
    """Add unprocessed trips to the stored hourly counts, as one batch per calendar month of arrival.

    The table records a row count and a high-water mark for each month, and a partially loaded month resumes from that
    mark. Any month in the input must include all of its rows so far: if the row count up to the high-water mark differs
    from the recorded one, the job fails before changing anything. Only months with new rows are aggregated by hour.
    """
    table = get_count_table(spark, output)
    table_version = table.version()
    watermarks = create_small_df(
        spark, table_version.notes.items(), "month string, taken_until string"
    )
    arrivals = (
        read_trips(spark, trips, by=[*by, "received_at"])
        .withColumn(
            "month", F.expr("string(year(received_at) * 100 + month(received_at))")
        )
        .join(F.broadcast(watermarks), "month", "left")
        .withColumn(
            "is_new",
            F.expr(
                "taken_until IS NULL OR received_at > CAST(taken_until AS timestamp_ntz)"
            ),
        )
    )
    agg_exprs = [
        "count(*) AS n_rows",
        "count_if(NOT is_new) AS earlier",
        "string(max(received_at)) AS latest",
    ]
    month_stats = sorted(
        arrivals.groupBy("month").agg(*map(F.expr, agg_exprs)).collect()
    )
    for row in month_stats:
        if (
            row.month in table_version.batches
            and not 0 < row.earlier == table_version.batches[row.month]
        ):
            raise ValueError(
                f"{table.path} holds {table_version.batches[row.month]} rows of {row.month}, received up to "
                f"{table_version.notes.get(row.month)}, but the input has {row.earlier} such rows"
            )

    pending_months = [row for row in month_stats if row.n_rows > row.earlier]
    hourly_counts = count_by_hour(
        arrivals.filter(F.col("month").isin([row.month for row in pending_months])),
        by=[*by, "month"],
        added=F.count_if("is_new"),
        batches=F.bool_and("is_new").cast("int"),
        last_received_at=F.max("received_at"),
    )
    new_counts = stage(
        hourly_counts.filter("added > 0")
        .withColumn("pickups", F.col("added"))
        .drop("added"),
        partition_by="month",
    )
    for month, n_rows, _, watermark in pending_months:
        month_counts = new_counts.filter(F.col("month") == month).drop("month")
        table.accumulate(
            month_counts,
            _COUNT_AGGREGATES,
            BatchId(month, n_rows),
            notes={month: watermark},
        )
    return table.read() if table.exists() else new_counts.drop("month")


class StoredSeries:
    """Incrementally updated day counts, stored with their calendar and distinct series keys.

    Any dates of the series can be rebuilt from these without reading the partitions of distant dates.
    """

    def __init__(self, spark: SparkSession, output: str, by: Sequence[str] = ZONE):
        self.by = tuple(by)
        self.counts = Table(
            spark, output, "day_counts", partition_by=F.col("pickup_date")
        )
        self.keys = Table(spark, output, "series_keys")

    def add(self, trips: DataFrame, batch: BatchId) -> None:
        """Merge a batch of trips into the counts, unless the batch was already applied."""
        if not self.counts.version().has_taken(batch):
            with staged(count_by_day(trips, by=self.by)) as day_counts:
                calendar = self.calendar().union(Calendar.observed(day_counts))
                self.counts.merge(
                    day_counts,
                    self._added_up,
                    batch,
                    notes={"calendar": calendar.to_json()},
                )
        self._list_series()

    def calendar(self, version: int | None = None) -> Calendar:
        """Return the calendar at the given version of the count table, by default the latest."""
        return Calendar.from_json(self.counts.version(version).notes.get("calendar"))

    def series(self) -> HourlySeries:
        """Return the hourly series of all trips added so far."""
        return HourlySeries(
            self.counts, self.calendar(), self.by, keys=self.keys.read()
        )

    def _added_up(self, existing_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
        return merge_day_counts(existing_counts.unionByName(new_counts), self.by)

    def _list_series(self) -> None:
        """Sync the series key table with the count table, resuming from the last synced version."""
        latest_version = self.counts.version()
        synced_version_number = self.keys.version().notes.get("counts", 0)
        if synced_version_number < latest_version.number:
            changed_keys = self.counts.read_difference(
                latest_version, self.counts.version(synced_version_number)
            ).select(*self.by)
            all_keys = (
                changed_keys.union(self.keys.read())
                if synced_version_number
                else changed_keys
            )
            self.keys.replace(
                all_keys.distinct(), notes={"counts": latest_version.number}
            )


def find_dates_to_rebuild(
    old_calendar: Calendar,
    new_calendar: Calendar,
    changed_dates: Iterable[date],
    settings: FeatureSettings,
) -> set[date]:
    """Return the dates whose training rows may be stale after a change to the counts and possibly the calendar.

    A changed count affects adjacent imputed values, and through them earlier labels and later lags. A new calendar
    date also renumbers all later rows, and a new hour of day invalidates every date.
    """
    if old_calendar.hours != new_calendar.hours:
        return set(new_calendar.dates)
    dates_before = 1 + math.ceil(settings.horizon / HOURS_PER_DAY)
    dates_after = 1 + max(
        settings.date_lags, math.ceil(settings.hour_lags / new_calendar.hours_per_date)
    )
    date_index = {day: index for index, day in enumerate(new_calendar.dates)}
    old_dates = set(old_calendar.dates)
    affected_dates = set()
    for day in changed_dates:
        affected_dates.update(
            new_calendar.dates[
                max(date_index[day] - dates_before, 0) : date_index[day]
                + dates_after
                + 1
            ]
        )
    first_new_index = next(
        (index for day, index in date_index.items() if day not in old_dates),
        len(date_index),
    )
    return affected_dates.union(new_calendar.dates[first_new_index:])


def _read_latest_changes(table: Table, key_columns: Sequence[str]) -> DataFrame:
    """Return the rows inserted or updated by the table's latest write, reading only the directories it touched."""
    current_version = table.version()
    previous_version = table.version(current_version.number - 1)
    after_df = table.read_difference(current_version, previous_version)
    values = F.struct(*[name for name in after_df.columns if name not in key_columns])
    before_df = table.read_difference(previous_version, current_version).select(
        *key_columns, values.alias("_before")
    )
    change_type = F.when(F.isnull("_before"), "inserted").when(
        ~values.eqNullSafe(F.col("_before")), "updated"
    )
    joined_df = after_df.join(before_df.hint("merge"), list(key_columns), "left")
    return joined_df.select(*after_df.columns, change_type.alias("change_type")).filter(
        F.isnotnull("change_type")
    )


def refresh_training_table(
    spark: SparkSession,
    arrivals: Source,
    output: str,
    batch: str,
    by: Sequence[str] = ZONE,
    horizon: int = HORIZON,
    hour_lags: int = HOUR_LAGS,
    date_lags: int = DATE_LAGS,
    training_table: str = "zone_pickups_train_by_date",
) -> DataFrame:
    """Apply a named batch of new and late trips to the per-zone training table, creating it on the first batch.

    Only the date partitions that the batch can affect are rebuilt, and they are replaced atomically. The table records
    which version of the counts it reflects, so the next run completes an interrupted one. Returns the rows that the
    latest refresh inserted or updated, with their ``change_type``.
    """
    settings = FeatureSettings(horizon, hour_lags, date_lags)
    stored_series = StoredSeries(spark, output, by)
    table = Table(spark, output, training_table, partition_by=F.col("pickup_date"))
    previous_state = {
        "settings": asdict(settings),
        "counts": 0,
        "keys": 0,
        **table.version().notes,
    }
    if previous_state["settings"] != asdict(settings):
        raise ValueError(
            f"{table.path} was built with {previous_state['settings']}, not with {asdict(settings)}"
        )

    stored_series.add(read_trips(spark, arrivals, by=by), BatchId(batch))
    current_state = {
        **previous_state,
        "counts": stored_series.counts.version().number,
        "keys": stored_series.keys.version().number,
    }
    if current_state != previous_state:
        series = stored_series.series()
        changed_dates = map(
            date.fromisoformat,
            stored_series.counts.partitions_changed_since(previous_state["counts"]),
        )
        rebuild_dates = find_dates_to_rebuild(
            stored_series.calendar(previous_state["counts"]),
            series.calendar,
            changed_dates,
            settings,
        )
        training_df = build_training_rows(series.on(rebuild_dates), settings)
        unaffected_dates = set(series.calendar.dates) - rebuild_dates
        if (
            unaffected_dates
            and not (
                new_keys := series.keys.subtract(
                    stored_series.keys.read(as_of=previous_state["keys"])
                )
            ).isEmpty()
        ):
            # Backfill new series on all other dates too. The rows are appended without rewriting those partitions.
            backfill_series = replace(
                series, counts=stored_series.counts.read(partitions=()), keys=new_keys
            )
            training_df = training_df.unionByName(
                build_training_rows(backfill_series.on(unaffected_dates), settings)
            )
        table.replace(training_df, partitions=rebuild_dates, notes=current_state)
    return _read_latest_changes(table, [*by, "pickup_datetime"])
