"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` columns.

Pickup times have no time zone: every date has 24 hours, including the hour skipped by daylight saving time. Spark's
``date_trunc`` and ``timestampdiff`` convert through the session time zone and would shift that hour, so the jobs use
these functions instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600


def _to_column(value: Column | str | int) -> Column:
    return F.col(value) if isinstance(value, str) else F.lit(value)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a naive datetime."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"wall-clock times have no zone, but got {timestamp}")
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def add_hours(timestamp: Column | str, hours: Column | str | int) -> Column:
    """Add a number of wall-clock hours to a timestamp."""
    return F.timestamp_add("HOUR", _to_column(hours), timestamp)


def to_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return _to_column(timestamp).cast("date")


def timestamp_at_hour(date: Column | str, hour: Column | str | int) -> Column:
    """Build a timestamp from a date and an hour of day."""
    return add_hours(_to_column(date).cast("timestamp_ntz"), hour)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp_at_hour(to_date(timestamp), F.hour(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((_to_column(end) - _to_column(start)).cast("decimal(18, 6)")).cast(
        "bigint"
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole wall-clock hours from ``start`` to ``end``, truncated toward zero."""
    return (
        (_to_column(end) - _to_column(start)).cast("bigint") / SECONDS_PER_HOUR
    ).cast("bigint")


def target_calendar_columns(horizon: int | str) -> list[Column]:
    """Return the forecast target's timestamp, hour of day and day of week (Sunday = 1) for an hourly series row.

    ``horizon`` is a number of hours, or the name of a column containing one.
    """
    target_hour_sql = f"(pickup_hour + {horizon})"
    return [
        F.expr(
            f"timestampadd(HOUR, {target_hour_sql}, CAST(pickup_date AS timestamp_ntz)) AS target_pickup_datetime"
        ),
        F.expr(f"{target_hour_sql} % {HOURS_PER_DAY} AS target_pickup_hour"),
        F.expr(
            f"dayofweek(date_add(pickup_date, int({target_hour_sql} div {HOURS_PER_DAY}))) AS target_pickup_dw"
        ),
    ]
