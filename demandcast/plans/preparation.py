"""Jobs that build the hourly series and training tables from trips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import DATE_LAGS, HORIZON, HOUR_LAGS, ZONE
from demandcast.operators.features import (
    FeatureSettings,
    build_clean_series,
    lag_features,
    build_training_rows,
)
from demandcast.operators.gaps import incomplete_days, zero_hours
from demandcast.operators.series import HourlySeries
from demandcast.operators.splits import split_train_test, assign_split
from demandcast.plans.reports import build_report_steps
from demandcast.session import run_concurrently
from demandcast.sources.inputs import TRAIN_ROWS, TRIPS, InputSpec, Source
from demandcast.sources.outputs import Destination, destination
from demandcast.sources.table import MissingTableError

SERIES_TABLE = "pickups_by_hour"
LAG_TABLE = "pickups_by_hour_lag"
TRAINING_TABLE = "pickups_train"


def read_trips(
    spark: SparkSession,
    trips: Source,
    time: str = "pickup_datetime",
    by: Sequence[str] = (),
) -> DataFrame:
    """Read trips, validating column types and requiring a ``timestamp_ntz`` time column and the series key."""
    return InputSpec(TRIPS.name, {**TRIPS.columns, time: "timestamp_ntz"}).read(
        spark, trips, needed=[time, *by]
    )


def stored_series(table: Destination) -> HourlySeries:
    """Load the series from a table of imputed hourly counts. Imputation is idempotent, so it is safe to reapply."""
    return HourlySeries.from_events(table.read(), weight="pickups")


def write_series(
    series: HourlySeries, horizon: int, table: Destination, output: str, **options
) -> None:
    """Overwrite the cleaned series table and its gap reports. ``options`` apply only to the series table."""
    reports = {
        "incomplete_days": lambda: incomplete_days(series),
        "zero_hours": lambda: zero_hours(series),
    }
    steps = [
        lambda: table.replace(
            build_clean_series(series, horizon).drop("counted_pickups"), **options
        )
    ]
    run_concurrently(
        table.spark, steps + build_report_steps(table.spark, output, reports)
    )


def build_hourly_series(
    spark: SparkSession,
    trips: Source,
    output: str,
    horizon: int = HORIZON,
    series_table: str = SERIES_TABLE,
) -> DataFrame:
    """Count all trips by hour, fill gaps, impute isolated zeros, and overwrite the series table.

    The ``incomplete_days`` and ``zero_hours`` reports show what was missing.
    """
    table = destination(spark, output, series_table)
    write_series(
        HourlySeries.from_events(read_trips(spark, trips)), horizon, table, output
    )
    return table.read()


def build_training_table(
    spark: SparkSession,
    output: str,
    trips: Source | None = None,
    horizon: int = HORIZON,
    series_table: str = SERIES_TABLE,
    lag_table: str = LAG_TABLE,
    training_table: str = TRAINING_TABLE,
) -> DataFrame:
    """Overwrite the lag and training tables from the stored series, first building it from ``trips`` if missing."""
    settings = FeatureSettings(horizon)
    series_dest, lag_dest, training_dest = (
        destination(spark, output, name)
        for name in (series_table, lag_table, training_table)
    )
    if not series_dest.exists():
        if trips is None:
            raise MissingTableError(
                f"there is no series {series_table}, and no trips were given to build it from"
            )
        build_hourly_series(spark, trips, output, horizon, series_table)
    series = stored_series(series_dest)
    run_concurrently(
        spark,
        [
            lambda: lag_dest.replace(lag_features(series, settings)),
            lambda: training_dest.replace(build_training_rows(series, settings)),
        ],
    )
    return training_dest.read()


def build_zone_series(
    spark: SparkSession,
    trips: Source,
    output: str,
    time: str = "pickup_datetime",
    by: Sequence[str] = ZONE,
    horizon: int = HORIZON,
    full_calendar: bool = False,
    series_table: str = "zone_pickups_by_hour",
) -> DataFrame:
    """Overwrite the table of gap-filled, imputed series per zone, or per any other key.

    With ``full_calendar``, dates and hours of day that have no trips are included too.
    """
    series = HourlySeries.from_events(read_trips(spark, trips, time, by), time, by)
    series = series.without_gaps() if full_calendar else series
    return (
        destination(spark, output, series_table)
        .replace(build_clean_series(series, horizon))
        .read()
    )


def build_zone_training_table(
    spark: SparkSession,
    trips: Source,
    output: str,
    time: str = "pickup_datetime",
    by: Sequence[str] = ZONE,
    horizon: int = HORIZON,
    hour_lags: int = HOUR_LAGS,
    date_lags: int = DATE_LAGS,
    training_table: str = "zone_pickups_train",
) -> DataFrame:
    """Overwrite the table of lag features, labels and row ids per zone, or per any other key."""
    settings = FeatureSettings(horizon, hour_lags, date_lags)
    series = HourlySeries.from_events(read_trips(spark, trips, time, by), time, by)
    return (
        destination(spark, output, training_table)
        .replace(build_training_rows(series, settings))
        .read()
    )


def split_by_time(
    spark: SparkSession,
    rows: Source,
    output: str,
    cutoff: datetime,
    horizon: int = HORIZON,
    train_table: str = "split_train",
    test_table: str = "split_test",
) -> DataFrame:
    """Overwrite the train and test tables, split so that no training label falls at or after the cutoff.

    Returns every input row with its ``split``; those marked ``gap`` are in neither table.
    """
    rows = TRAIN_ROWS.read(spark, rows, needed=["pickup_datetime"])
    train, test = split_train_test(rows, cutoff, horizon)
    run_concurrently(
        spark,
        [
            lambda: destination(spark, output, train_table).replace(train),
            lambda: destination(spark, output, test_table).replace(test),
        ],
    )
    return rows.withColumn("split", assign_split(cutoff, horizon))
