"""Ingest trip feed files and maintain the latest record for each trip."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.clock import to_date
from demandcast.functions.trip_lines import (
    STATUS_HEADER,
    LINE_FIELDS,
    STATUS_OK,
    parse_trip_lines,
)
from demandcast.session import run_concurrently
from demandcast.sources.folders import staged
from demandcast.sources.inputs import FEED_LINES, TRIPS, Source
from demandcast.sources.keyed_table import KeyedTable
from demandcast.sources.table import BatchId, Table
from demandcast.sources.text_files import read_numbered_lines

LINE_KEY = ["file_name", "line_no"]

# A trip's current record is the one that sorts highest by these columns. Nulls sort lowest.
PRECEDENCE = ("received_at", "pickup_datetime", "zone_id")

_JOURNAL = "feed_journal"
_FILE_KEY = "file_key"
_IS_OK = f"status = '{STATUS_OK}'"
_IS_REJECTED = f"status NOT IN ('{STATUS_OK}', '{STATUS_HEADER}')"

# Ledger column -> (aggregate function, per-line expression). The same function also merges partial ledger rows.
_LEDGER_AGGREGATES = {
    "ok_lines": (F.sum, f"int({_IS_OK})"),
    "header_lines": (F.sum, f"int(status = '{STATUS_HEADER}')"),
    "rejected_lines": (F.sum, f"int({_IS_REJECTED})"),
    "first_pickup": (F.min, "pickup_datetime"),
    "last_pickup": (F.max, "pickup_datetime"),
}


def _aggregate_by_file(parts: DataFrame) -> DataFrame:
    return parts.groupBy(_FILE_KEY, "file_name").agg(
        *[agg(name).alias(name) for name, (agg, _) in _LEDGER_AGGREGATES.items()]
    )


class TripFeed:
    """The feed's target tables: trips partitioned by pickup date, a quarantine table, and a per-file ledger.

    Each line is first written to a journal, exactly once. The journal's latest batch is applied to the three tables
    before the next is accepted, so they return to a consistent state after a failure at any point. Each batch is
    appended to every table, and looks up only its own files in the journal and ledger, both sorted by file name hash.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.journal = KeyedTable(spark, output, _JOURNAL, [_FILE_KEY, *LINE_KEY])
        self.trips = Table(
            spark, output, "feed_trips", partition_by=to_date("pickup_datetime")
        )
        self.quarantine = Table(spark, output, "feed_quarantine")
        self.ledger = KeyedTable(
            spark, output, "feed_ledger", [_FILE_KEY, "file_name"], _aggregate_by_file
        )

    def load(self, lines: DataFrame) -> None:
        """Ingest the lines that have not already been loaded."""
        self._follow_journal()
        keyed_df = lines.select(
            F.xxhash64("file_name").alias(_FILE_KEY), *FEED_LINES.columns
        )
        parsed_df = parse_trip_lines(self._unseen(keyed_df)).withColumn(
            "line_text", F.expr(f"if({_IS_OK}, NULL, line_text)")
        )
        self.journal.append(
            parsed_df, notes={"delivery": self.journal.version().number + 1}
        )
        self._follow_journal()
        self.journal.compact()

    def files(self) -> DataFrame:
        """Return the ledger: each file's valid, header and rejected line counts, and its pickup time range."""
        return self.ledger.read().drop(_FILE_KEY)

    def _unseen(self, lines: DataFrame) -> DataFrame:
        deduplicated_df = lines.dropDuplicates([_FILE_KEY, *LINE_KEY])
        if not self.ledger.exists():
            return deduplicated_df
        # The ledger has one row per file, so check it first and read the much larger journal only on redelivery.
        known_files = self.ledger.matching(lines.select(_FILE_KEY).distinct())
        if known_files.isEmpty():
            return deduplicated_df
        return deduplicated_df.join(
            self.journal.matching(known_files), [_FILE_KEY, *LINE_KEY], "left_anti"
        )

    def _follow_journal(self) -> None:
        version = self.journal.version().notes.get("delivery")

        def apply_batch(
            table: Table, transform: Callable[[DataFrame], DataFrame]
        ) -> None:
            if version and not table.version().has_taken(BatchId(_JOURNAL, version)):
                batch_df = self.journal.read_difference(
                    self.journal.version(version), self.journal.version(version - 1)
                )
                table.append(transform(batch_df), BatchId(_JOURNAL, version)).compact()

        ledger_cols = {
            name: F.expr(expr) for name, (_, expr) in _LEDGER_AGGREGATES.items()
        }
        transforms = {
            self.trips: lambda lines: lines.filter(_IS_OK).select(
                *LINE_FIELDS, "received_at", *LINE_KEY
            ),
            self.quarantine: lambda lines: lines.filter(_IS_REJECTED).select(
                *FEED_LINES.columns, "status"
            ),
            self.ledger: lambda lines: _aggregate_by_file(
                lines.withColumns(ledger_cols)
            ),
        }
        run_concurrently(
            self.journal.spark,
            [partial(apply_batch, *args) for args in transforms.items()],
        )


class CurrentTrips:
    """A merge-on-read table with the current record for each trip.

    Corrections can affect any part of history, so rewriting the affected files would rewrite the whole table. They are
    appended instead, and supersede earlier records.
    """

    def __init__(
        self, spark: SparkSession, output: str, precedence: Sequence[str] = PRECEDENCE
    ):
        self.table = KeyedTable(
            spark, output, "current_trips", ["trip_id"], self.latest, newer_wins=True
        )
        self._precedence = precedence

    def read(self) -> DataFrame:
        """Return one row per trip."""
        return self.table.read()

    def latest(self, df: DataFrame) -> DataFrame:
        """Return each trip's highest-precedence record. Other columns break ties, so input order never matters."""
        tiebreakers = [
            name for name in df.columns if name not in ("trip_id", *self._precedence)
        ]
        latest_record = F.max(F.struct(*self._precedence, *tiebreakers)).alias("report")
        return (
            df.groupBy("trip_id")
            .agg(latest_record)
            .select("trip_id", "report.*")
            .sortWithinPartitions("trip_id")
        )

    @contextmanager
    def winners(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the records that would become current, with the stored row each replaces, if any, in ``superseded``."""
        with staged(self.latest(df)) as latest_df:
            if not self.table.exists():
                yield latest_df.withColumn(
                    "superseded", F.lit(None).cast(latest_df.schema)
                )
                return
            stored_df = self.table.matching(latest_df).selectExpr(
                "trip_id", "struct(*) AS superseded"
            )
            is_newer = F.struct(*latest_df.columns) > F.struct(
                *[f"superseded.{name}" for name in latest_df.columns]
            )
            with staged(
                latest_df.join(stored_df, "trip_id", "left").filter(
                    F.isnull("superseded") | is_newer
                )
            ) as changes_df:
                yield changes_df

    def put(
        self, df: DataFrame, batch: BatchId | None = None, grouped: bool = False
    ) -> None:
        """Upsert one row per trip. Each row must take precedence over that trip's current record.

        Set ``grouped`` if the rows come directly from :meth:`latest` or :meth:`winners`, to skip the initial sort.
        """
        append = self.table.append_grouped if grouped else self.table.append
        append(df, batch).compact()


def _read_lines(spark: SparkSession, lines: Source, text_files: bool) -> DataFrame:
    return (
        read_numbered_lines(spark, lines)
        if text_files
        else FEED_LINES.read(spark, lines)
    )


def load_trip_feed(
    spark: SparkSession, lines: Source, output: str, text_files: bool = False
) -> DataFrame:
    """Ingest feed lines from a table, or from a folder if ``text_files`` is set, and quarantine invalid lines.

    Idempotent: reloading a file adds no rows. Returns every line loaded so far, with its status and parsed fields.
    """
    feed = TripFeed(spark, output)
    feed.load(_read_lines(spark, lines, text_files))
    return feed.journal.read().select(*LINE_KEY, "status", *LINE_FIELDS)


def merge_trip_feed(
    spark: SparkSession,
    trips: Source,
    lines: Source,
    output: str,
    text_files: bool = False,
) -> DataFrame:
    """Upsert the feed's new and corrected trips into the current trips table, initialising it from ``trips`` if absent.

    A feed line takes precedence over an otherwise equal row of ``trips``. Returns the current rows; ``action`` shows
    whether each trip was ``inserted`` or ``updated`` by the feed, or ``kept`` unchanged.
    """
    current = CurrentTrips(spark, output, precedence=(*PRECEDENCE, "from_feed"))
    parsed_df = parse_trip_lines(_read_lines(spark, lines, text_files))
    if not current.table.exists():
        initial_df = TRIPS.read(spark, trips).selectExpr(
            *TRIPS.columns, "false AS from_feed"
        )
        current.put(
            current.latest(initial_df).selectExpr("*", "'kept' AS action"), grouped=True
        )

    valid_df = parsed_df.filter(_IS_OK).selectExpr(
        *LINE_FIELDS, "received_at", "true AS from_feed"
    )
    null_cols = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in TRIPS.columns.items()
        if name not in valid_df.columns
    ]
    action_expr = "if(superseded.action != 'inserted', 'updated', 'inserted') AS action"
    with current.winners(valid_df) as changes_df:
        if not changes_df.isEmpty():
            current.put(
                changes_df.selectExpr("* EXCEPT (superseded)", *null_cols, action_expr)
            )
    return current.read().select(*TRIPS.columns, "action")
