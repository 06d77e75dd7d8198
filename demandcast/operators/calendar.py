"""The time index shared by all series in a dataset."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.clock import HOURS_PER_DAY
from demandcast.operators.counts import build_hourly_array_sql


@dataclass(frozen=True)
class Calendar:
    """A time index of ascending dates and hours of day. Every series has one row per date and hour combination.

    A calendar grows by 365 dates a year regardless of the number of events or series, so it fits in memory and can be
    sent to every task. ``latest_busy_hour`` is the latest hour with an event. ``width`` is the maximum number of series
    on any one date and is only used to choose the number of tasks.
    """

    dates: tuple[date, ...] = ()
    hours: tuple[int, ...] = ()
    latest_busy_hour: datetime = datetime.min
    width: int = 0

    @classmethod
    def observed(cls, day_counts: DataFrame) -> Calendar:
        """Build a calendar from the dates in ``day_counts`` and the hours of day with an event on any of them."""
        has_events_by_hour = F.expr(build_hourly_array_sql("max(counted[{hour}]) > 0"))
        date_rows = sorted(
            day_counts.groupBy("pickup_date")
            .agg(has_events_by_hour.alias("busy"), F.count("*").alias("width"))
            .collect()
        )
        if not date_rows:
            return cls()
        hours = tuple(
            hour
            for hour in range(HOURS_PER_DAY)
            if any(row.busy[hour] for row in date_rows)
        )
        last_event_hour = max(
            (hour for hour in hours if date_rows[-1].busy[hour]), default=0
        )
        return cls(
            dates=tuple(row.pickup_date for row in date_rows),
            hours=hours,
            latest_busy_hour=datetime.combine(
                date_rows[-1].pickup_date, time(last_event_hour)
            ),
            width=max(row.width for row in date_rows),
        )

    @property
    def hours_per_date(self) -> int:
        """The number of rows per series and date; at least 1 to avoid division by zero."""
        return max(len(self.hours), 1)

    @property
    def last_hour(self) -> datetime:
        """The start timestamp of the last row of every series."""
        return (
            datetime.combine(self.dates[-1], time(self.hours[-1]))
            if self.hours
            else datetime.min
        )

    def without_gaps(self) -> Calendar:
        """Return a calendar with all 24 hours of every date from the first to the last."""
        if not self.dates:
            return self
        day_offsets = range((self.dates[-1] - self.dates[0]).days + 1)
        dates = tuple(self.dates[0] + timedelta(days=offset) for offset in day_offsets)
        return Calendar(
            dates, tuple(range(HOURS_PER_DAY)), self.latest_busy_hour, self.width
        )

    def union(self, other: Calendar) -> Calendar:
        """Return a calendar covering the dates and hours of both calendars."""
        return Calendar(
            dates=tuple(sorted({*self.dates, *other.dates})),
            hours=tuple(sorted({*self.hours, *other.hours})),
            latest_busy_hour=max(self.latest_busy_hour, other.latest_busy_hour),
            width=max(self.width, other.width),
        )

    def position_sql(self, hour_sql: str) -> str:
        """Return SQL mapping an hour (0 to 47) to its row index across two dates, or null if not in the calendar."""
        if len(self.hours) == HOURS_PER_DAY:
            return hour_sql
        two_day_hours = [*self.hours, *[hour + HOURS_PER_DAY for hour in self.hours]]
        positions = [
            str(two_day_hours.index(hour)) if hour in two_day_hours else "int(NULL)"
            for hour in range(2 * HOURS_PER_DAY)
        ]
        return f"get(array({', '.join(positions)}), {hour_sql})"

    def to_json(self) -> dict:
        """Serialise to a JSON-compatible dict for storage in table metadata."""
        return {
            "dates": [day.isoformat() for day in self.dates],
            "hours": list(self.hours),
            "latest_busy_hour": self.latest_busy_hour.isoformat(),
            "width": self.width,
        }

    @classmethod
    def from_json(cls, data: dict | None) -> Calendar:
        """Deserialise the output of :meth:`to_json`. Return an empty calendar if ``data`` is ``None``."""
        if data is None:
            return cls()
        dates = tuple(map(date.fromisoformat, data["dates"]))
        return cls(
            dates,
            tuple(data["hours"]),
            datetime.fromisoformat(data["latest_busy_hour"]),
            data["width"],
        )
