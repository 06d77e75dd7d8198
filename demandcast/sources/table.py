"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old table before the new one is complete, and its append mode duplicates rows when a
batch is retried. Each write therefore goes to a new directory and is committed by a small version file that lists it::

    pickups_by_hour/data/<write>/[_part=2013-03-01/]*.parquet
    pickups_by_hour/_versions/0000000001.json

Concurrent writers are not supported. This module never deletes data; see :meth:`Table.unused_folders`.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.session import cached, create_small_df
from demandcast.sources import folders

_PARTITION_COL = "_part"
_UNPARTITIONED = ""

# Directories are compacted once their total write count reaches this multiple of the largest count among them.
COMPACTION_FACTOR = 8


class MissingTableError(LookupError):
    """Raised when a table is read before its first commit."""


class BatchId(NamedTuple):
    """Identifies an input batch for idempotent writes. Batch numbers must increase within each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: data directories per partition (oldest first), committed batches and writer metadata.

    ``writes`` maps each compacted directory to the number of writes it contains.
    """

    number: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    writes: dict[str, int] = field(default_factory=dict)

    def has_taken(self, batch: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number

    def paths(self, partitions: Iterable | None = None) -> set[str]:
        """Return the data directories of the given partitions (default: all), relative to the table root."""
        names = self.folders if partitions is None else map(str, partitions)
        return {path for name in names for path in self.folders.get(name, [])}

    def due_for_compaction(self, partition: str) -> list[str]:
        """Return the longest run of a partition's latest directories that meets the compaction threshold."""
        paths = self.folders[partition]
        write_counts = [self.writes.get(path, 1) for path in paths]
        start_indices = (
            i
            for i in range(len(paths))
            if sum(write_counts[i:]) >= COMPACTION_FACTOR * max(write_counts[i:])
        )
        return paths[next(start_indices, len(paths)) :]


def _partition_name(value: Column) -> Column:
    return F.when(value != "", value).otherwise("none")


class Table:
    """A versioned table, optionally partitioned by a low-cardinality expression such as a date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str | None = None,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = folders.join(folder, name) if name else str(folder)
        self._partition = (
            None
            if partition_by is None
            else _partition_name(partition_by.cast("string"))
        )
        self._last_seen = TableVersion()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._last_seen.number > 0 or self._has_version(1)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version (default: latest). Version 0 is the table before its first commit."""
        if number is None:
            if self._has_version(self._last_seen.number + 1):
                self._last_seen = self.version(self._newest_number())
            return self._last_seen
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(folders.read_text(self.spark, self._version_path(number)))
        )

    def read(
        self, partitions: Iterable | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the latest version, or version ``as_of``. Passing ``partitions`` prunes all other partitions."""
        version = self.version(as_of)
        return self._read(version, version.paths(partitions))

    def read_difference(self, version: TableVersion, other: TableVersion) -> DataFrame:
        """Read the data directories that are in ``version`` but not in ``other``."""
        return self._read(
            version if version.schema else other, version.paths() - other.paths()
        )

    def partitions_changed_since(self, number: int) -> list[str]:
        """Return the partitions written after the given version."""
        previous_paths = self.version(number).folders
        return sorted(
            name
            for name, paths in self.version().folders.items()
            if paths != previous_paths.get(name)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that the rows belong to."""
        if self._partition is None:
            return [] if rows.isEmpty() else [_UNPARTITIONED]
        return sorted(
            name for (name,) in rows.select(self._partition).distinct().collect()
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Atomically drop the given partitions (default: all) and add the rows. A replayed batch is a no-op."""
        base = self.version()
        if base.has_taken(batch):
            return self
        dropped_partitions = set(
            base.folders if partitions is None else map(str, partitions)
        )
        partition_paths = {
            name: paths
            for name, paths in base.folders.items()
            if name not in dropped_partitions
        }
        if partitions is not None and base.schema:
            rows = self._matched_by_name(rows, StructType.fromJson(base.schema))
        for name, path in self._write(rows).items():
            partition_paths[name] = [*partition_paths.get(name, []), path]
        batches = {**base.batches, **({batch.source: batch.number} if batch else {})}
        notes = {**({} if partitions is None else base.notes), **(notes or {})}
        return self._publish(
            TableVersion(
                base.number + 1,
                rows.schema.jsonValue(),
                partition_paths,
                batches,
                notes,
                base.writes,
            )
        )

    def append(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Append rows, resolving columns by name."""
        return self.replace(rows, partitions=(), batch=batch, notes=notes)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Overwrite only the affected partitions with ``combine(existing_rows, rows)``.

        If none of those partitions has data yet, the rows are written unchanged.
        """
        base = self.version()
        if base.has_taken(batch) or not base.folders:
            return self.append(rows, batch, notes)
        with cached(rows):
            affected_partitions = self.partitions_of(rows)
            if not (affected_partitions or batch or notes):
                return self
            merged_df = (
                combine(self.read(affected_partitions), rows)
                if base.paths(affected_partitions)
                else rows
            )
            return self.replace(merged_df, affected_partitions, batch, notes)

    def accumulate(
        self,
        rows: DataFrame,
        agg_funcs: Mapping[str, Callable[[str], Column]],
        batch: BatchId,
        notes: Mapping[str, Any] | None = None,
    ) -> Table:
        """Merge a batch's aggregates into the stored ones, grouping by all columns not in ``agg_funcs``."""
        key = [name for name in rows.columns if name not in agg_funcs]
        aggregates = [
            agg_func(name).cast(rows.schema[name].dataType).alias(name)
            for name, agg_func in agg_funcs.items()
        ]
        return self.merge(
            rows,
            lambda old, new: old.unionByName(new).groupBy(*key).agg(*aggregates),
            batch,
            notes,
        )

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> Table:
        """Insert rows, replacing those with the same key. The key must be unique and determine the partition.

        Unchanged rows are filtered out first, so a rerun writes nothing.
        """
        if not self.exists():
            return self.append(rows)
        with cached(rows):
            changed_df = rows.subtract(
                self.read(self.partitions_of(rows)).select(*rows.columns)
            )
            return self.merge(
                changed_df,
                lambda old, new: old.join(new, list(key), "left_anti").unionByName(new),
            )

    def compact(self) -> Table:
        """Compact the latest directories of each eligible partition, committing a version with the same content.

        When called after every append, this keeps the directory count and write amplification logarithmic in the
        number of appends.
        """
        base = self.version()
        to_compact = {
            name: paths
            for name in base.folders
            if (paths := base.due_for_compaction(name))
        }
        if not to_compact:
            return self
        input_paths = set().union(*to_compact.values())
        write_counts = dict(base.writes)
        partition_paths = {
            name: [path for path in paths if path not in input_paths]
            for name, paths in base.folders.items()
        }
        for name, path in self._write(
            self._compacted(self._read(base, input_paths))
        ).items():
            partition_paths[name].append(path)
            write_counts[path] = sum(
                base.writes.get(input_path, 1) for input_path in to_compact[name]
            )
        return self._publish(
            replace(
                base,
                number=base.number + 1,
                folders=partition_paths,
                writes=write_counts,
            )
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories used only by expired versions. A retention job may delete them once readers finish."""
        latest_version = self._newest_number()
        paths_per_version = [
            self.version(number).paths() for number in range(latest_version, 0, -1)
        ]
        num_retained = max(keep_versions, 1)
        unused_paths = set().union(*paths_per_version[num_retained:]) - set().union(
            *paths_per_version[:num_retained]
        )
        return [folders.join(self.path, path) for path in sorted(unused_paths)]

    def _publish(self, version: TableVersion) -> Table:
        active_paths = version.paths()
        version = replace(
            version,
            writes={
                path: count
                for path, count in version.writes.items()
                if path in active_paths
            },
        )
        folders.publish_text(
            self.spark, self._version_path(version.number), json.dumps(asdict(version))
        )
        return self

    def _compacted(self, rows: DataFrame) -> DataFrame:
        return rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _version_path(self, number: int) -> str:
        return folders.join(self.path, "_versions", f"{number:010d}.json")

    def _has_version(self, number: int) -> bool:
        return folders.exists(self.spark, self._version_path(number))

    def _newest_number(self) -> int:
        # Version numbers are contiguous, so exponential search avoids listing a streaming table's long history.
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._has_version(n),
            )
            - 1
        )

    def _read(self, version: TableVersion, paths: set[str]) -> DataFrame:
        if version.schema is None:
            raise MissingTableError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[folders.join(self.path, path) for path in sorted(paths)]
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        relative_path = f"data/{uuid.uuid4().hex}"
        target_path = folders.join(self.path, relative_path)
        if self._partition is None:
            self._writer(rows).parquet(target_path)
            return {_UNPARTITIONED: relative_path}
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rows.withColumn(_PARTITION_COL, self._partition).hint(
            "rebalance", _PARTITION_COL
        ).write.partitionBy(_PARTITION_COL).parquet(target_path)
        partition_dirs = [
            name
            for name in folders.list_names(self.spark, target_path)
            if name.startswith(f"{_PARTITION_COL}=")
        ]
        return {
            unquote(name.partition("=")[2]): f"{relative_path}/{name}"
            for name in partition_dirs
        }

    def _matched_by_name(self, rows: DataFrame, schema: StructType) -> DataFrame:
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} has the columns {expected_dtypes}, but the new rows have {dict(rows.dtypes)}"
            )
        return rows.select(*expected_dtypes)
