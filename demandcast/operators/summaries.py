"""Aggregate groups of numeric rows into small mergeable summaries, for statistics that SQL aggregates can't compute.

Each task computes partial summaries of its partition with NumPy, which are then merged in two stages. Only summaries
are shuffled, and no task receives more than a fraction of any group's partial summaries.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.literals import quoted

# Maximum number of summaries per group after the first merge stage.
FAN_IN = 64

_MAX_OPEN_GROUPS = 1024
SUMMARY_SCHEMA = "group bigint, summary binary"


class Summariser(NamedTuple):
    """Functions to summarise a matrix of rows and to merge two summaries. Summaries are plain tuples or arrays."""

    summarise: Callable[[np.ndarray], Any]
    merge: Callable[[Any, Any], Any]


def to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    ).T


def array_column_to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, converting nulls to NaN.

    Spark transfers a single array column to Python faster than many scalar columns.
    """
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_struct(record: Mapping[str, Any]) -> pa.StructArray:
    """Convert a record to a single-element Arrow struct array, preserving field order."""
    return pa.StructArray.from_arrays(
        [pa.array([value]) for value in record.values()], names=list(record)
    )


def serialize_summaries(summaries: Mapping[int, Any]) -> pa.RecordBatch:
    """Pickle per-group summaries into a record batch with ``SUMMARY_SCHEMA``."""
    pickled = pa.array(
        [pickle.dumps(summary) for summary in summaries.values()], pa.binary()
    )
    return pa.record_batch(
        {"group": pa.array(list(summaries), pa.int64()), "summary": pickled}
    )


def _merge_by_group(
    pairs: Iterable[tuple[int, Any]], merge: Callable
) -> Iterator[pa.RecordBatch]:
    summaries: dict[int, Any] = {}
    for group, summary in pairs:
        if group not in summaries and len(summaries) >= _MAX_OPEN_GROUPS:
            yield serialize_summaries(summaries)
            summaries = {}
        summaries[group] = (
            merge(summaries[group], summary) if group in summaries else summary
        )
    if summaries:
        yield serialize_summaries(summaries)


def deserialize_summaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Any]]:
    """Yield ``(group, summary)`` pairs from Arrow batches produced by :func:`compute_partial_summaries`."""
    for batch in batches:
        yield from zip(
            batch["group"].to_pylist(), map(pickle.loads, batch["summary"].to_pylist())
        )


def iter_group_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Split each batch by the integer group key in its first column, yielding ``(group, matrix of other columns)``."""
    for batch in batches:
        yield from _split_by_group(
            batch.column(0).to_numpy(), to_matrix(batch.columns[1:])
        )


def _split_by_group(
    groups: np.ndarray, matrix: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(groups, kind="stable")
    unique_groups, starts = np.unique(groups[order], return_index=True)
    for group, row_indices in zip(unique_groups.tolist(), np.split(order, starts[1:])):
        yield group, matrix if len(unique_groups) == 1 else matrix[row_indices]


def compute_partial_summaries(
    df: DataFrame, group_col: Column, columns: Iterable[str], summariser: Summariser
) -> DataFrame:
    """Summarise each partition by an integer group key, without a shuffle."""

    def summarise_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, Any]]:
        matrices = _split_by_group(
            batch.column(0).to_numpy(),
            np.array(array_column_to_matrix(batch.column(1)), order="F"),
        )
        return ((group, summariser.summarise(matrix)) for group, matrix in matrices)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_by_group(
            chain.from_iterable(map(summarise_batch, batches)), summariser.merge
        )

    values = ", ".join(f"double({quoted(name)})" for name in columns)
    projected_df = df.withColumn("_group", group_col.cast("bigint")).selectExpr(
        "_group", f"array({values}) AS _values"
    )
    return projected_df.mapInArrow(summarise_partition, SUMMARY_SCHEMA)


def _collect_merged(partials_df: DataFrame, merge: Callable) -> dict[int, Any]:
    rows = (
        partials_df.withColumn("lane", F.pmod(F.spark_partition_id(), F.lit(FAN_IN)))
        .repartition("group", "lane")
        .mapInArrow(
            lambda batches: _merge_by_group(deserialize_summaries(batches), merge),
            SUMMARY_SCHEMA,
        )
        .collect()
    )
    return {
        group: reduce(
            merge, [pickle.loads(row.summary) for row in rows if row.group == group]
        )
        for group in {row.group for row in rows}
    }


def collect_summaries(
    df: DataFrame, group_col: Column, columns: Iterable[str], summariser: Summariser
) -> dict[int, Any]:
    """Collect one summary per group to the driver. Use only for a small, bounded number of groups."""
    return _collect_merged(
        compute_partial_summaries(df, group_col, columns, summariser), summariser.merge
    )


def collect_sums(
    serialized_df: DataFrame, measure: Callable[[int, Any], np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum ``measure(group, value)`` per group over :func:`serialize_summaries` rows, for a small number of groups."""

    def measure_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_by_group(
            (
                (group, measure(group, value))
                for group, value in deserialize_summaries(batches)
            ),
            np.add,
        )

    return _collect_merged(
        serialized_df.mapInArrow(measure_partition, SUMMARY_SCHEMA), np.add
    )


def iterate_summaries(
    df: DataFrame, group_col: Column, columns: Iterable[str], summariser: Summariser
) -> Iterator[tuple[int, Any]]:
    """Yield one summary per group in ascending order, fetching a partition at a time, for groups such as dates."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_by_group(deserialize_summaries(batches), summariser.merge)

    merged_df = (
        compute_partial_summaries(df, group_col, columns, summariser)
        .withColumn("lane", F.pmod(F.spark_partition_id(), F.lit(FAN_IN)))
        .repartition("group", "lane")
        .sortWithinPartitions("group")
        .mapInArrow(merge_partition, SUMMARY_SCHEMA)
        .orderBy("group")
        .mapInArrow(merge_partition, SUMMARY_SCHEMA)
    )
    return (
        (row.group, pickle.loads(row.summary))
        for row in merged_df.toLocalIterator(prefetchPartitions=True)
    )
