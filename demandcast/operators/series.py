"""Hourly time series with gap filling and imputation of isolated zeros.

A series is stored as one row per date, with that date's hourly values in an array. Gap filling, imputation and lag/lead
lookups all run on these daily rows, which are 24 times fewer than hourly rows; the arrays are exploded only after the
last shuffle. After gap filling, every series has the same number of rows, so busy zones do not cause skew.

Each window partition covers one chunk of one series, at most a year long, plus the overlapping dates that the requested
lookups need. Partition size is therefore bounded regardless of data volume, even when there is only one series::

    series = HourlySeries.from_events(trips, by=["zone_id"])
    series.hours(pickups=series.value(), day_before=series.hours_later(-24))
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.clock import HOURS_PER_DAY, timestamp_at_hour
from demandcast.functions.literals import array_literal, quoted
from demandcast.operators.calendar import Calendar
from demandcast.operators.counts import count_by_day
from demandcast.session import choose_num_partitions
from demandcast.sources.folders import stage
from demandcast.sources.table import Table

COUNTED = "counted"
REPAIRED = "repaired"

DATES_PER_CHUNK = 366
_CHUNK_TYPE = "struct<first_day:int,last_day:int,from_day:int,to_day:int,from_date:date,to_date:date>"
_MIN_DAYS_PER_TASK = 2_000
_MAX_DAYS_PER_TASK = 200_000


class OffsetColumn(NamedTuple):
    """A lag or lead of a column within a series, offset by series dates, or by calendar days with ``by_clock``.

    ``with_next`` concatenates that date's array with the next date's, so that a single index can cross midnight.
    """

    column: str
    offset: int
    by_clock: bool = False
    with_next: bool = False

    @property
    def name(self) -> str:
        """The alias of the generated column."""
        return "_" + "_".join(map(str, self)).replace("-", "minus_").lower()

    def sql(self, window: str) -> str:
        """Return the SQL expression that computes the column over the given window."""
        if not self.with_next:
            return self._at(self.offset, window)
        null_array = f"array_repeat(bigint(NULL), size({self.column}))"
        first, second = (
            f"coalesce({self._at(self.offset + step, window)}, {null_array})"
            for step in (0, 1)
        )
        return f"concat({first}, {second})"

    def _at(self, offset: int, window: str) -> str:
        if offset == 0:
            return self.column
        if not self.by_clock:
            return f"{'lead' if offset > 0 else 'lag'}({self.column}, {abs(offset)}) OVER ({window})"
        frame_bound = f"{abs(offset)} {'FOLLOWING' if offset > 0 else 'PRECEDING'}"
        return f"first({self.column}) OVER ({window} RANGE BETWEEN {frame_bound} AND {frame_bound})"


class Lookup(NamedTuple):
    """A SQL expression evaluated for every row of a series, and the offset columns it depends on."""

    sql: str
    neighbours: tuple[OffsetColumn, ...] = ()


@dataclass(frozen=True)
class HourlySeries:
    """One hourly series per value of ``by``, all sharing the same calendar.

    ``counts`` is the output of :func:`~demandcast.operators.counts.count_by_day`, or a date-partitioned table of it;
    ``measures`` names its array columns of 24 hourly counts. ``keys`` lists the series keys and defaults to the
    distinct keys in ``counts``. ``only_dates`` filters the output rows, not the history available to lookups.
    """

    counts: DataFrame | Table
    calendar: Calendar
    by: tuple[str, ...] = ()
    measures: tuple[str, ...] = (COUNTED,)
    keys: DataFrame | None = None
    only_dates: frozenset[date] | None = None
    stretch_dates: int = DATES_PER_CHUNK
    repairs_zeros: bool = True

    @classmethod
    def from_events(
        cls,
        events: DataFrame,
        time_col: str = "pickup_datetime",
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> HourlySeries:
        """Build a series by counting events in a single scan, on a calendar of the observed dates and hours of day."""
        return cls.from_day_counts(
            stage(count_by_day(events, time_col, by, weight)), by
        )

    @classmethod
    def from_day_counts(
        cls,
        counts: DataFrame,
        by: Sequence[str] = (),
        measures: Sequence[str] = (COUNTED,),
    ) -> HourlySeries:
        """Build a series from daily counts, which should be materialised because they are read more than once."""
        return cls(counts, Calendar.observed(counts), tuple(by), tuple(measures))

    def without_gaps(self) -> HourlySeries:
        """Return a copy that also has rows for unobserved dates and hours of day."""
        return replace(self, calendar=self.calendar.without_gaps())

    def on(self, dates: Iterable[date]) -> HourlySeries:
        """Restrict the output to the given dates, reading only the history they need."""
        dates = frozenset(dates)
        return replace(
            self,
            only_dates=dates if self.only_dates is None else dates & self.only_dates,
        )

    def value(self, of: str = REPAIRED) -> Lookup:
        """Look up the current hour's value."""
        return Lookup(f"get({of}, _position)")

    def rows_back(self, num_rows: int, of: str = REPAIRED) -> Lookup:
        """Lag by ``num_rows`` rows, or lead if negative, skipping missing dates. Null outside the series."""
        date_offset, remainder = divmod(-num_rows, self.calendar.hours_per_date)
        offset_col = OffsetColumn(of, date_offset, with_next=True)
        return (
            Lookup(f"get({offset_col.name}, _position + {remainder})", (offset_col,))
            if num_rows
            else self.value(of)
        )

    def hours_later(self, hours: int, of: str = REPAIRED) -> Lookup:
        """Lead by ``hours`` wall-clock hours, or lag if negative. Null if that hour is not in the series."""
        days, remainder = divmod(hours, HOURS_PER_DAY)
        offset_col = OffsetColumn(of, days, by_clock=True, with_next=True)
        position = self.calendar.position_sql(f"pickup_hour + {remainder}")
        return (
            Lookup(f"get({offset_col.name}, {position})", (offset_col,))
            if hours
            else self.value(of)
        )

    def total(self, dates_back: int = 0, by_clock: bool = False) -> Lookup:
        """Look up the imputed daily total ``dates_back`` series dates earlier, or calendar days with ``by_clock``."""
        offset_col = OffsetColumn("total", -dates_back, by_clock)
        return Lookup(offset_col.name, (offset_col,))

    def row_number(self, skipped_dates: int = 0) -> Lookup:
        """Derive the chronological row number from the calendar, starting at 1 after the skipped dates."""
        return Lookup(
            f"bigint(_day - {skipped_dates}) * {self.calendar.hours_per_date} + _position + 1"
        )

    def days(self, **totals: Lookup) -> DataFrame:
        """Return one row per series and date, with the ``counted`` and ``repaired`` arrays and any total lookups."""
        lookup_cols = [
            F.expr(f"{lookup.sql} AS {name}") for name, lookup in totals.items()
        ]
        return self._days_with(totals.values()).select(
            *self.by, "pickup_date", COUNTED, REPAIRED, *lookup_cols
        )

    def hours(self, **lookups: Lookup) -> DataFrame:
        """Return one row per series and hour: ``pickup_datetime``, ``pickup_date``, ``pickup_hour`` and the lookups."""
        exploded_hours = F.posexplode(array_literal(self.calendar.hours, "int")).alias(
            "_position", "pickup_hour"
        )
        hour_start = timestamp_at_hour("pickup_date", "pickup_hour").alias(
            "pickup_datetime"
        )
        lookup_cols = [
            F.expr(f"{lookup.sql} AS {name}") for name, lookup in lookups.items()
        ]
        hourly_df = self._days_with(lookups.values()).select("*", exploded_hours)
        return hourly_df.select(
            *self.by, hour_start, "pickup_date", "pickup_hour", *lookup_cols
        )

    def _days_with(self, lookups: Iterable[Lookup]) -> DataFrame:
        offset_cols = sorted({col for lookup in lookups for col in lookup.neighbours})
        offsets = [
            0,
            *[
                col.offset + step
                for col in offset_cols
                for step in range(1 + col.with_next)
            ],
        ]
        # Imputing a date's first and last hour needs one more date on each side than the lookups do.
        chunks = self._stretches(back=1 - min(offsets), ahead=1 + max(offsets))
        window = f"PARTITION BY {', '.join([*map(quoted, self.by), '_stretch'])} ORDER BY pickup_date"
        return (
            self._repaired(self._filled(chunks), window)
            .selectExpr(
                "*",
                f"aggregate({REPAIRED}, 0L, (total, pickups) -> total + pickups) AS total",
            )
            .selectExpr(
                "*", *[f"{col.sql(window)} AS {col.name}" for col in offset_cols]
            )
            .filter("_wanted")
        )

    def _stretches(self, back: int, ahead: int) -> list[dict]:
        """Split the requested dates into chunks of consecutive calendar indices, padded with the window's overlap."""
        dates = self.calendar.dates
        runs: list[list[int]] = []
        for index, day in enumerate(dates):
            if self.only_dates is not None and day not in self.only_dates:
                continue
            if (
                runs
                and runs[-1][1] == index - 1
                and index - runs[-1][0] < self.stretch_dates
            ):
                runs[-1][1] = index
            else:
                runs.append([index, index])
        bounds = [
            (first, last, max(first - back, 0), min(last + ahead, len(dates) - 1))
            for first, last in runs
        ]
        return [
            dict(
                first_day=first,
                last_day=last,
                from_day=low,
                to_day=high,
                from_date=dates[low],
                to_date=dates[high],
            )
            for first, last, low, high in bounds
        ]

    def _filled(self, chunks: list[dict]) -> DataFrame:
        """Return a row for every series and date in each chunk, filling missing counts with zeros.

        The date spine is generated from the calendar and merged with the counts in the shuffle the windows need anyway.
        """
        scan_dates = [
            day
            for chunk in chunks
            for day in self.calendar.dates[chunk["from_day"] : chunk["to_day"] + 1]
        ]
        counts = (
            self.counts.read(scan_dates)
            if isinstance(self.counts, Table)
            else self.counts
        )
        chunk_array = array_literal(chunks, _CHUNK_TYPE)
        spine = (
            self._keys()
            .select(*self.by, F.explode(chunk_array).alias("_span"))
            .selectExpr("*", "explode(sequence(_span.from_day, _span.to_day)) AS _day")
            .selectExpr(
                "*", "_day BETWEEN _span.first_day AND _span.last_day AS _wanted"
            )
            .withColumn(
                "pickup_date", F.get(array_literal(self.calendar.dates, "date"), "_day")
            )
        )
        matching_chunks = F.filter(
            chunk_array,
            lambda c: F.col("pickup_date").between(c["from_date"], c["to_date"]),
        )
        chunked_df = counts.select(
            *self.by,
            "pickup_date",
            *self.measures,
            F.explode(matching_chunks).alias("_span"),
        )
        num_partitions = choose_num_partitions(
            counts.sparkSession,
            len(scan_dates) * self.calendar.width,
            _MIN_DAYS_PER_TASK,
            _MAX_DAYS_PER_TASK,
        )
        agg_exprs = [
            F.expr(f"first({name}, true) AS {name}")
            for name in ("_day", "_wanted", *self.measures)
        ]
        return (
            spine.unionByName(chunked_df, allowMissingColumns=True)
            .selectExpr("* EXCEPT (_span)", "_span.first_day AS _stretch")
            .repartition(num_partitions, *self.by, "_stretch")
            .groupBy(*self.by, "_stretch", "pickup_date")
            .agg(*agg_exprs)
            .withColumns(
                {name: F.expr(self._on_calendar_hours(name)) for name in self.measures}
            )
        )

    def _keys(self) -> DataFrame:
        if self.keys is not None:
            return self.keys
        counts = self.counts.read() if isinstance(self.counts, Table) else self.counts
        return (
            counts.select(*self.by).distinct()
            if self.by
            else counts.sparkSession.range(1, numPartitions=1)
        )

    def _on_calendar_hours(self, measure: str) -> str:
        if len(self.calendar.hours) == HOURS_PER_DAY:
            return f"coalesce({measure}, array_repeat(0L, {HOURS_PER_DAY}))"
        values = ", ".join(
            f"coalesce({measure}[{hour}], 0)" for hour in self.calendar.hours
        )
        return f"CAST(array({values}) AS array<bigint>)"

    def _repaired(self, daily_df: DataFrame, window: str) -> DataFrame:
        """Impute a 0 between two positive counts with their floored mean. Runs of zeros and endpoints are unchanged."""
        if not self.repairs_zeros:
            return daily_df.withColumn(REPAIRED, F.col(COUNTED))
        before = f"coalesce(get({COUNTED}, place - 1), _count_before)"
        after = f"coalesce(get({COUNTED}, place + 1), _count_after)"
        impute_expr = f"if(pickups = 0 AND {before} > 0 AND {after} > 0, ({before} + {after}) div 2, pickups)"
        return daily_df.selectExpr(
            "*",
            f"lag(try_element_at({COUNTED}, -1)) OVER ({window}) AS _count_before",
            f"lead(get({COUNTED}, 0)) OVER ({window}) AS _count_after",
        ).selectExpr(
            "*",
            f"transform({COUNTED}, (pickups, place) -> {impute_expr}) AS {REPAIRED}",
        )
