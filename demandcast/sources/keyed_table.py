"""Tables with one row per key, optimized for lookups and updates of a small number of keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.functions.literals import quoted
from demandcast.sources.table import BatchId, Table, TableVersion

# Approximate limit on the key ranges a lookup pushes down to the Parquet reader, and the row limit per Parquet page.
MAX_RANGES = 128
ROWS_PER_PAGE = 1_000

# Read only by lookups, and present only in directories written in hash buckets.
_BUCKET_COL = "_bucket"


class KeyedTable(Table):
    """A merge-on-read table whose changes are appended in key order. The first key column must be an integer.

    ``combine`` reduces each key to one row on read and during compaction; without it, each key must be written only
    once. Set ``newer_wins`` only if ``combine`` always keeps the last row written. Every data directory is sorted,
    globally or within buckets, so lookups can use Parquet page statistics for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        newer_wins: bool = False,
    ):
        super().__init__(spark, folder, name)
        self._key = list(key)
        self._combine = combine
        self._newer_wins = newer_wins

    def read(
        self, partitions: Iterable | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Return one row per key. In the oldest (and largest) directory, only keys updated later are merged."""
        version = self.version(as_of)
        paths = version.paths(partitions)
        if self._combine is None or len(paths) < 2:
            return self._read(version, paths)
        ((base_path, *_),) = version.folders.values()
        base_df = self._read(version, {base_path})
        updates_df = self._read(version, paths - {base_path})
        # Fetching the base rows of updated keys costs a second scan, which is unnecessary under last-write-wins.
        changed_df = (
            updates_df
            if self._newer_wins
            else updates_df.unionByName(
                base_df.join(updates_df, self._key, "left_semi")
            )
        )
        return self._compacted(changed_df).unionByName(
            base_df.join(updates_df, self._key, "left_anti")
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys_df`` on the first key column."""
        key, version = self._key[0], self.version()
        schema = (
            version.schema
            and StructType.fromJson(version.schema)
            .add(_BUCKET_COL, "integer")
            .jsonValue()
        )
        stored_df = self._read(replace(version, schema=schema), version.paths())
        candidates_df = stored_df.filter(
            build_range_filter(keys_df, key, version.notes.get("buckets", 1))
        ).drop(_BUCKET_COL)
        return self._compacted(candidates_df.join(keys_df, key, "left_semi"))

    def append_grouped(self, df: DataFrame, batch: BatchId | None = None) -> Table:
        """Append rows already hash-partitioned and sorted within partitions by a group-by on a single-column key.

        The initial load contains the full history, so it keeps that layout to avoid sampling and shuffling again.
        Its rows store their bucket ID, which lets a point lookup prune the other buckets.
        """
        if self.exists():
            return self.append(df, batch)
        num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucketed_df = df.withColumn(
            _BUCKET_COL, _get_bucket_id(F.col(self._key[0]), num_buckets)
        )
        return self.append(bucketed_df, batch, notes={"buckets": num_buckets})

    def _publish(self, version: TableVersion) -> Table:
        columns = [
            column
            for column in StructType.fromJson(version.schema)
            if column.name != _BUCKET_COL
        ]
        return super()._publish(
            replace(version, schema=StructType(columns).jsonValue())
        )

    def _compacted(self, rows: DataFrame) -> DataFrame:
        return (
            rows if self._combine is None else self._combine(rows).select(*rows.columns)
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        sorted_df = rows if _BUCKET_COL in rows.columns else rows.orderBy(*self._key)
        return sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)


def _get_bucket_id(key: Column, num_buckets: int) -> Column:
    """Return the shuffle partition ID of a bigint key. Narrower integers are cast to bigint before hashing."""
    return F.pmod(F.hash(key.cast("bigint")), num_buckets)


def build_range_filter(df: DataFrame, key: str, num_buckets: int = 1) -> Column:
    """Build a filter with a bounded number of ranges that covers an integer column's values with few false positives.

    Values are grouped by the longest bit prefix that yields at most ``MAX_RANGES`` groups. Consecutive new IDs then
    need only a few ranges, while each isolated old ID gets an equality predicate restricted to its hash bucket.
    """
    shifts = range(0, 64, 2)
    group_counts = df.select(
        *[F.approx_count_distinct(F.shiftright(key, shift), 0.1) for shift in shifts]
    ).first()
    shift = next(
        shift for shift, count in zip(shifts, group_counts) if count <= MAX_RANGES
    )
    bounds_df = df.groupBy(F.shiftright(key, shift)).agg(
        F.min(key), F.max(key), _get_bucket_id(F.min(key), num_buckets)
    )
    ranges = []
    for _, low, high, bucket in sorted(bounds_df.collect()):
        should_merge = ranges and ranges[-1][1] + ROWS_PER_PAGE >= low
        ranges.append((ranges.pop()[0] if should_merge else low, high, bucket))
    predicates = [
        (
            f"({quoted(key)} >= {low}L AND {quoted(key)} <= {high}L)"
            if low < high
            else f"({quoted(key)} = {low}L AND ({_BUCKET_COL} = {bucket} OR {_BUCKET_COL} IS NULL))"
        )
        for low, high, bucket in ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")
