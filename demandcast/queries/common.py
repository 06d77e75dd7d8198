"""Date constants, input loaders and helpers shared by the queries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from demandcast.columns import ZONE
from demandcast.operators.series import HourlySeries
from demandcast.sources.inputs import TEST_ROWS, TRAIN_ROWS, TRIPS

# Start of the test period. The preceding week is used for validation.
TEST_START = datetime(2013, 3, 25)
VALIDATION_START = datetime(2013, 3, 18)

# The hour skipped by the daylight saving transition, which imputation is expected to fill.
DST_SKIPPED_HOUR = datetime(2013, 3, 10, 2)


def make_unique_name(prefix: str) -> str:
    """Return a view or database table name with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


@contextmanager
def as_view(rows: DataFrame) -> Iterator[str]:
    """Register the DataFrame as a temporary view, yield the view's name, and drop it on exit."""
    view_name = make_unique_name("input_rows")
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def load_overall_series(spark: SparkSession, data_dir: str) -> HourlySeries:
    """Load all trips as a single hourly series."""
    return HourlySeries.from_events(TRIPS.load(spark, data_dir))


def zone_series(spark: SparkSession, data_dir: str) -> HourlySeries:
    """Load trips as one hourly series per pickup zone."""
    return HourlySeries.from_events(TRIPS.load(spark, data_dir), by=ZONE)


def load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the train and test sets."""
    return TRAIN_ROWS.load(spark, data_dir), TEST_ROWS.load(spark, data_dir)
