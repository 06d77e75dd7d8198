"""Binned training data, cached in blocks of one byte per predictor, and the aggregations used to fit trees on it.

A block is a tuple of bin indices by predictor, labels, sample weights (None if unweighted), and the current ensemble
forecasts (None before the first tree).
"""

from __future__ import annotations

import gc
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from demandcast.functions.literals import quoted
from demandcast.models.candidates import poisson_draws, sample_threshold_rows
from demandcast.models.formula import Formula, EmptyTrainingSetError
from demandcast.operators.summaries import array_column_to_matrix

# Blocks are already bytes, so cache them deserialized to avoid compressing them again.
STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Small enough for a block's working arrays to fit in the CPU cache.
_BLOCK_ROWS = 50_000

# A predictor with more distinct values than this is approximated by this many quantiles.
_MAX_DISTINCT_VALUES = 1 << 14

_MIN_THRESHOLD_SAMPLE_ROWS = 10_000

# Above this many partitions, use treeReduce to merge partial results on the executors before collecting them.
_MAX_DIRECT_REDUCE_PARTITIONS = 32

# With at least this many rows, aggregate predictors in pairs, provided the joint histogram fits in the CPU cache.
_LEAST_PAIRED_ROWS = 200_000
_MAX_PAIRED_CELLS = 1 << 15

# Up to this tree size, evaluating every split on whole byte columns is faster than traversing the tree for each row.
_MAX_COMPARED_NODES = 127

# Doubles represent every integer below this exactly.
_EXACT_DOUBLE_LIMIT = 2**53

# Three counts below two million can be bit-packed into one 64-bit word.
_COUNT_BITS = 21
_COUNTS_PER_WORD = 3

# More GC-tracked objects than a task creates, but fewer than importing a large package does.
_MAX_UNFROZEN_OBJECTS = 10_000


class Routes(NamedTuple):
    """A tree as arrays of each node's predictor, child by bin and value, plus its depth. A leaf is its own child."""

    predictor: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int

    def leaves(self, bins: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index of every row, or only of ``rows`` if given."""
        rows = np.arange(bins.shape[1]) if rows is None else rows
        child = self.child.astype(np.intp)
        # A cell is a flat (node, bin) index. It maps directly to the offsets of the next predictor column and node.
        column_offsets = _at(self.predictor * bins.shape[1], child)
        cell_offsets = child * child.shape[1]
        cell = _at(bins[self.predictor[0]], rows).astype(np.intp)
        for _ in range(1, self.depth):
            indices = _at(column_offsets, cell)
            indices += rows
            cell = _at(cell_offsets, cell)
            cell += _at(bins, indices)
        return _at(self.child, cell)

    def leaf_finder(self) -> Callable[..., np.ndarray]:
        """Return a function equivalent to :meth:`leaves`, with lookup tables precomputed for reuse across blocks.

        A sorted block contains few levels of a factor, so branches that none of those levels reach are skipped.
        """
        node_ids = np.arange(len(self.child))
        left_children = self.child[:, 0]
        if not 1 < len(node_ids) <= _MAX_COMPARED_NODES:
            return self.leaves
        is_right = self.child != left_children[:, None]
        split_bins = is_right.argmax(axis=1)
        split_nodes = node_ids[left_children != node_ids]
        splits = np.column_stack(
            [
                node_ids,
                self.predictor,
                split_bins,
                left_children,
                self.child[node_ids, split_bins],
            ]
        )
        splits, initial_leaves = splits[split_nodes[::-1]].tolist(), dict(
            enumerate(node_ids.astype(np.uint8)[:, None])
        )
        # Categorical splits that cannot be expressed as a threshold use bitmask lookups, eight splits per byte.
        categorical_nodes = split_nodes[
            (is_right.sum(axis=1) + split_bins < is_right.shape[1])[split_nodes]
        ]
        lookups = []
        for predictor in set(self.predictor[categorical_nodes].tolist()):
            predictor_nodes = categorical_nodes[
                self.predictor[categorical_nodes] == predictor
            ].tolist()
            for nodes in (
                predictor_nodes[start : start + 8]
                for start in range(0, len(predictor_nodes), 8)
            ):
                lookups.append(
                    (predictor, nodes, np.packbits(is_right[nodes], axis=0)[0])
                )

        def find_leaves(bins: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
            masks = {}
            subtree_leaves = dict(initial_leaves)
            reachable = {0}
            for predictor, nodes, table in lookups:
                bits = _at(table, bins[predictor])
                masks.update({node: (bits, 128 >> i) for i, node in enumerate(nodes)})
            for node, _, _, left_child, right_child in reversed(splits):
                if node in reachable:
                    reachable |= {left_child, right_child}
                    if node in masks:
                        masks[node] = goes_right = np.bitwise_and(*masks[node]) > 0
                        if (n_right := np.count_nonzero(goes_right)) in (
                            0,
                            len(goes_right),
                        ):
                            reachable.remove(left_child if n_right else right_child)
            for node, predictor, threshold, left_child, right_child in splits:
                if left_child in reachable and right_child in reachable:
                    leaf = (
                        masks.pop(node)
                        if node in masks
                        else bins[predictor] >= threshold
                    ).view(np.uint8)
                    leaf *= subtree_leaves.pop(right_child) - subtree_leaves[left_child]
                    leaf += subtree_leaves.pop(left_child)
                    subtree_leaves[node] = leaf
                elif node in reachable:
                    subtree_leaves[node] = subtree_leaves.pop(
                        left_child if left_child in reachable else right_child
                    )
            leaf = (
                subtree_leaves[0]
                if len(subtree_leaves[0]) == bins.shape[1]
                else np.full(bins.shape[1], subtree_leaves[0][0])
            )
            return leaf if rows is None else _at(leaf, rows)

        return find_leaves


class BinnedRows(NamedTuple):
    """Cached blocks, their row counts grouped by partition, and the bin thresholds."""

    spark: SparkSession
    formula: Formula
    blocks: RDD
    sizes: list[list[int]]
    cuts: list[np.ndarray]

    @property
    def n_rows(self) -> int:
        """The total number of rows across all blocks."""
        return sum(map(sum, self.sizes))


@contextmanager
def cached_bins(
    rows: DataFrame, formula: Formula, n_bins: int, seed: int
) -> Iterator[BinnedRows]:
    """Read complete, labelled rows once, then bin and cache them for reuse across fits.

    Each task sorts its partition in memory, so partition sizes must be bounded.
    """
    with ExitStack() as stack:
        # Sort so that sampling and summation order are deterministic across runs.
        with kept(
            build_column_blocks(rows, formula).mapPartitions(_sort_partition)
        ) as columns:
            sizes = columns.map(lambda block: len(block[0])).glom().collect()
            cuts = estimate_bin_thresholds(
                rows.sparkSession, columns, list(map(sum, sizes)), formula, n_bins, seed
            )
            blocks = stack.enter_context(kept(bin_rows(columns, formula, cuts)))
        yield BinnedRows(rows.sparkSession, formula, blocks, sizes, cuts)


def pack_row_sql(rows: DataFrame, formula: Formula) -> str:
    """Return SQL that packs a complete row's predictors and label into one array for :func:`unpack_columns`.

    Spark transfers values to Python one at a time, so counts are bit-packed into 64-bit words. A row containing any
    value that cannot be bit-packed is sent with one element per value.
    """
    values = [*formula.inputs_sql, quoted(formula.label)]
    if not all(
        isinstance(field.dataType, IntegralType)
        for field in rows.selectExpr(*values).schema
    ):
        return f"array({', '.join(f'double({value})' for value in values)})"
    values = [f"bigint({value})" for value in values]
    groups = [
        values[start : start + _COUNTS_PER_WORD]
        for start in range(0, len(values), _COUNTS_PER_WORD)
    ]
    words = [
        " | ".join(
            f"shiftleft({value}, {n * _COUNT_BITS})" for n, value in enumerate(group)
        )
        for group in groups
    ]
    overflow = [
        f"shiftrightunsigned({' | '.join(group)}, {_COUNT_BITS})" for group in groups
    ]
    return f"if(greatest(0, {', '.join(overflow)}) = 0, array({', '.join(words)}), array({', '.join(values)}))"


def unpack_columns(batches: Sequence[pa.ListArray], width: int) -> np.ndarray:
    """Decode consecutive batches of :func:`pack_row_sql` output into ``width`` columns of doubles."""
    if pa.types.is_floating(batches[0].type.value_type):
        return to_column_major(batches)
    arrays = pa.concat_arrays(batches)
    words = arrays.values.to_numpy()
    offsets = arrays.offsets.to_numpy()
    columns = np.empty((width, len(arrays)))
    for word_index, start in enumerate(range(0, width, _COUNTS_PER_WORD)):
        word = _at(words[word_index:], offsets[:-1])
        for column in columns[start : start + _COUNTS_PER_WORD]:
            column[:] = word & (2**_COUNT_BITS - 1)
            word >>= _COUNT_BITS
    unpacked_rows = np.flatnonzero(np.diff(offsets) == width)
    columns[:, unpacked_rows] = _at(
        words, offsets[unpacked_rows] + np.arange(width)[:, None]
    )
    return columns


def build_column_blocks(
    rows: DataFrame,
    formula: Formula,
    hash_exprs: Iterable[str] = (),
    bounds: Sequence[int] = (),
) -> RDD:
    """Convert complete, labelled rows to blocks of column arrays: predictors, label, and one weight column per sample.

    ``hash_exprs`` holds one SQL expression per sample, each giving a 64-bit hash. A row's weight in a sample is the
    number of ``bounds`` less than or equal to its hash.
    """
    exprs = [pack_row_sql(rows, formula), *hash_exprs]
    values_df = rows.selectExpr(
        *[f"{expr} AS value_{i}" for i, expr in enumerate(exprs)]
    )
    packed_df = values_df.mapInArrow(
        partial(_pack_blocks, len(formula.columns), np.array(bounds, np.int64)),
        "columns binary",
    )
    return packed_df.rdd.map(lambda row: pickle.loads(row.columns))


def find_bin_thresholds(
    columns: RDD, formula: Formula, n_bins: int, sample: int | None = None
) -> list[np.ndarray]:
    """Compute the bin thresholds of each numeric predictor from all rows, or from all rows in the given sample."""
    numeric = slice(len(formula.factors), -1)
    empty = (0, [(np.zeros(0), np.zeros(0))] * len(formula.numeric))

    def count_values(block: tuple) -> tuple:
        values, sample_weights = block
        return len(values[0]), [
            _weighted_value_counts(column, sample_weights) for column in values[numeric]
        ]

    block_counts = _select_sampled_rows(columns, formula, sample).map(count_values)
    partition_counts = block_counts.mapPartitions(
        lambda partials: [reduce(_merge_value_counts, partials, empty)]
    )
    n_rows, value_counts = _reduce_partials(partition_counts, _merge_value_counts)
    if n_rows == 0:
        raise EmptyTrainingSetError()
    return [
        _compute_thresholds(*column_counts, min(n_bins, n_rows))
        for column_counts in value_counts
    ]


def estimate_bin_thresholds(
    spark: SparkSession,
    columns: RDD,
    sizes: Sequence[int],
    formula: Formula,
    n_bins: int,
    seed: int,
) -> list[np.ndarray]:
    """Estimate bin thresholds from the quantiles of a bounded sample, matching MLlib for the same partition sizes.

    As in MLlib, the weight of zero is the expected sample size minus the number of non-zero values.
    """
    n_rows = sum(sizes)
    max_partition_size = max(sizes)
    fraction = min(max(n_bins**2, _MIN_THRESHOLD_SAMPLE_ROWS) / n_rows, 1)
    index_df = spark.range(
        0, len(sizes) * max_partition_size, numPartitions=len(sizes)
    ).toDF("place")
    sampled_indices = (
        sample_threshold_rows(index_df, fraction, seed).toArrow()["place"].to_numpy()
    )

    def take_sampled_rows(
        partition: int, blocks: Iterator[list[np.ndarray]]
    ) -> Iterator[np.ndarray]:
        offsets = sampled_indices - partition * max_partition_size
        for block in blocks:
            block_indices = offsets[(offsets >= 0) & (offsets < len(block[0]))]
            yield np.array([column.take(block_indices) for column in block], np.float64)
            offsets -= len(block[0])

    sampled = np.hstack(columns.mapPartitionsWithIndex(take_sampled_rows).collect())
    expected_size = fraction * n_rows
    cuts = []
    for column in sampled[len(formula.factors) : -1]:
        values, weights = np.unique(np.append(column, 0), return_counts=True)
        weights = np.where(
            values == 0, expected_size - np.count_nonzero(column), weights
        )
        is_present = weights > 100 * np.finfo(float).eps * np.count_nonzero(column)
        cuts.append(
            _compute_thresholds(
                values[is_present],
                weights[is_present],
                min(n_bins, n_rows),
                expected_size,
            )
        )
    return cuts


def bin_rows(
    columns: RDD,
    formula: Formula,
    cuts: Sequence[np.ndarray],
    sample: int | None = None,
) -> RDD:
    """Return binned blocks for all rows, or for the rows in the given sample."""
    n_factors = len(formula.factors)

    def bin_block(block: tuple) -> tuple:
        (*predictors, labels), sample_weights = block
        require_finite([*predictors, labels])
        return (
            np.array(
                [
                    *predictors[:n_factors],
                    *map(_to_bin_indices, cuts, predictors[n_factors:]),
                ]
            ),
            labels,
            sample_weights,
            None,
        )

    return _select_sampled_rows(columns, formula, sample).map(bin_block)


def to_column_major(batches: Sequence[pa.ListArray]) -> np.ndarray:
    """Transpose and concatenate batches of per-row arrays so that each column is contiguous in memory."""
    return np.hstack(
        [np.ascontiguousarray(array_column_to_matrix(batch).T) for batch in batches]
    )


def group_into_blocks(
    batches: Iterable, size: Callable[[Any], int] = len
) -> Iterator[list]:
    """Group consecutive batches into lists of roughly ``_BLOCK_ROWS`` rows."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += size(batch)
        if n_rows >= _BLOCK_ROWS:
            yield pending
            pending, n_rows = [], 0
    if pending:
        yield pending


def require_finite(columns: Iterable[np.ndarray]) -> None:
    """Raise ``ValueError`` if any value is NaN or infinite."""
    if not all(np.isfinite(column).all() for column in columns):
        raise ValueError("labels and predictors must not be NaN or infinite")


def bin_values(columns: Sequence[np.ndarray], cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Map each numeric column to bin indices using its own thresholds. NaN falls in the last bin."""
    return np.array(
        [
            _to_bin_indices(column_cuts, _downcast_counts(values))
            for column_cuts, values in zip(cuts, columns, strict=True)
        ]
    )


def persist_blocks(blocks: RDD) -> RDD:
    """Lazily persist blocks with a serializer batch size of 1, so ``zip`` need not rebatch them on every pass."""
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        STORAGE_LEVEL
    )


@contextmanager
def kept(blocks: RDD) -> Iterator[RDD]:
    """Persist and materialize blocks, then unpersist them on exit. Lost partitions are recomputed."""
    blocks = persist_blocks(blocks)
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def update_forecasts(
    blocks: RDD, trees: Sequence[tuple[Routes, float]], with_moments: bool
) -> RDD:
    """Add the weighted predictions of ``trees`` to each block's forecasts.

    Returns an RDD of ``(forecasts, moments)``. If ``with_moments`` is set, ``moments`` holds the partition's running
    totals up to and including that block, for :func:`compute_root_moments`. Otherwise it is None.
    """

    def update_partition(partition_blocks: Iterator[tuple]) -> Iterator[tuple]:
        _reduce_task_overhead()
        finders = [
            (routes.leaf_finder(), routes.value * weight) for routes, weight in trees
        ]
        n_bins = trees[0][0].child.shape[1]
        running_moments = None
        tables = defaultdict(partial(np.zeros, n_bins**2, np.complex128))
        for bins, labels, _, forecasts in partition_blocks:
            for find_leaves, values in finders:
                increment = _at(values, find_leaves(bins))
                forecasts = increment if forecasts is None else forecasts + increment
            if with_moments:
                row_moments = _residual_moments(labels, forecasts)
                for i, cells in enumerate(_pair_cell_indices(bins, n_bins)):
                    np.add.at(tables[i], cells.astype(np.intp), row_moments)
                (running_moments,) = _marginal_sums(
                    np.array([*tables.values()]), len(bins), n_bins
                )
            yield forecasts, running_moments

    return blocks.mapPartitions(update_partition)


def with_forecasts(blocks: RDD, forecasts: RDD) -> RDD:
    """Attach forecasts to the blocks. They are cached separately so that adding a tree rewrites only the forecasts."""
    return blocks.zip(forecasts).map(lambda pair: (*pair[0][:-1], pair[1][0]))


def compute_root_moments(forecasts: RDD) -> np.ndarray:
    """Return the sum and sum of squares of the pseudo-residuals from :func:`update_forecasts`, by predictor and bin."""
    total = _reduce_partials(
        forecasts.mapPartitions(lambda blocks: [moments for _, moments in blocks][-1:]),
        np.add,
    )
    return np.stack([total.real, total.imag])


def is_worth_pairing(n_rows: float, n_nodes: int, n_bins: int) -> bool:
    """Return whether aggregating predictors in pairs is faster for this many rows, nodes and bins."""
    return n_rows >= _LEAST_PAIRED_ROWS and n_nodes * n_bins**2 <= _MAX_PAIRED_CELLS


def histograms(
    blocks: RDD,
    routes: Routes,
    nodes: Sequence[int],
    candidates: np.ndarray,
    n_rows: float,
) -> np.ndarray:
    """Compute the weight, row count, and pseudo-residual sum and sum of squares by node, candidate predictor and bin.

    ``n_rows`` is the number of rows in the nodes, or 0 if rows are weighted. It only selects the aggregation strategy.
    """
    in_pairs = (
        is_worth_pairing(n_rows, len(nodes), routes.child.shape[1])
        and (candidates == candidates[0]).all()
    )
    aggregate = _paired_histogram if in_pairs else _histogram
    return _reduce_partials(
        blocks.mapPartitions(partial(aggregate, routes, nodes, candidates)), np.add
    )


def bootstrap_counts(rows: BinnedRows, n_samples: int, seed: int) -> RDD:
    """Return, for each block, a byte array of each row's count in each of ``n_samples`` bootstrap samples."""
    sizes = rows.sizes

    def split_by_block(
        partition: int, arrays: Iterator[np.ndarray]
    ) -> Iterator[np.ndarray]:
        (counts,) = arrays
        for block in np.split(
            counts.reshape(-1, n_samples), np.cumsum(sizes[partition], dtype=np.intp)
        )[:-1]:
            yield np.ascontiguousarray(block.T)

    draws_per_partition = max(map(sum, sizes)) * n_samples
    return poisson_draws(
        rows.spark, len(sizes), draws_per_partition, seed
    ).mapPartitionsWithIndex(split_by_block)


def compute_bootstrap_histograms(
    blocks: RDD,
    counts: RDD,
    requests: Sequence[tuple[int, Routes, list[int], np.ndarray]],
) -> RDD:
    """Compute :func:`histograms` for many trees in one pass, as an RDD keyed by index in ``requests``.

    Each request is a tuple of the tree's sample index in :func:`bootstrap_counts`, its routing table, its nodes and
    their candidate predictors. The results stay on the executors.
    """

    def aggregate_partition(pairs: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
        _reduce_task_overhead()
        buffered = list(pairs)
        for i, (sample, *level_args) in enumerate(requests):
            weighted_blocks = [
                (bins, labels, block_counts[sample], None)
                for (bins, labels, _, _), block_counts in buffered
            ]
            yield i, _bootstrap_histogram(*level_args, weighted_blocks)

    n_tasks = min(len(requests), blocks.getNumPartitions())
    totals = (
        blocks.zip(counts)
        .mapPartitions(aggregate_partition)
        .reduceByKey(np.add, n_tasks)
    )
    # A row sampled twice counts as two rows, so the weight is also the row count.
    return totals.mapValues(lambda sums: sums[[0, 0, 1, 2]].swapaxes(1, 2))


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in range. ``mode="wrap"`` is twice as fast as the bounds-checked default."""
    return values.take(indices, mode="wrap")


def _reduce_task_overhead() -> None:
    """Avoid two Python worker costs that would otherwise recur on each of hundreds of passes.

    Spark runs garbage collection after every task, which traverses all imported modules unless they are frozen. Also,
    the C allocator returns a block's memory to the OS, causing page faults on reuse, until a larger array is freed.
    """
    # Counting the frozen objects instead would traverse them all and miss modules imported since the last freeze.
    if len(gc.get_objects()) > _MAX_UNFROZEN_OBJECTS:
        gc.freeze()
    np.empty(16 << 20, np.uint8)


def _reduce_partials(partials: RDD, merge: Callable) -> Any:
    return (
        partials.reduce(merge)
        if partials.getNumPartitions() <= _MAX_DIRECT_REDUCE_PARTITIONS
        else partials.treeReduce(merge)
    )


def _pack_blocks(
    width: int, bounds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        hash_columns = pa.Table.from_batches(batches).columns[1:]
        columns = [*unpack_columns([batch.column(0) for batch in batches], width)]
        columns += [
            bounds.searchsorted(hashes.to_numpy(), "right") for hashes in hash_columns
        ]
        return pa.record_batch(
            {"columns": [pickle.dumps(list(map(_downcast_counts, columns)))]}
        )

    return map(pack, group_into_blocks(batches))


def _sort_partition(blocks: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """Sort a partition's rows by all columns. Narrow integer columns use radix sort, which avoids row comparisons."""
    columns = list(zip(*blocks))
    for i, chunks in enumerate(columns):
        columns[i] = np.concatenate(chunks)
    order = np.lexsort(columns[::-1]) if columns else ()
    for start in range(0, len(order), _BLOCK_ROWS):
        yield [
            _downcast_counts(_at(column, order[start : start + _BLOCK_ROWS]))
            for column in columns
        ]


def _select_sampled_rows(columns: RDD, formula: Formula, sample: int | None) -> RDD:
    """Return the formula's columns and the sample weights for the rows in a sample."""
    width = len(formula.columns)

    def filter_block(block: list[np.ndarray]) -> Iterator[tuple]:
        if sample is None:
            yield block[:width], None
        elif len(rows := np.flatnonzero(block[width + sample] > 0)):
            yield [column.take(rows) for column in block[:width]], block[
                width + sample
            ].take(rows)

    return columns.flatMap(filter_block)


def _weighted_value_counts(
    values: np.ndarray, sample_weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    if values.itemsize > 2:
        return np.unique(
            values if sample_weights is None else values.repeat(sample_weights),
            return_counts=True,
        )
    weights = np.bincount(values, sample_weights)
    return np.flatnonzero(weights), weights[weights > 0]


def _to_bin_indices(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    bin_dtype = np.min_scalar_type(len(cuts))
    if values.itemsize > 2 or values.max() > 4 * len(values):
        return cuts.searchsorted(values).astype(bin_dtype)
    return (
        cuts.searchsorted(np.arange(int(values.max()) + 1))
        .astype(bin_dtype)
        .take(values)
    )


def _merge_value_counts(left: tuple, right: tuple) -> tuple:
    def merge_column(*value_counts: tuple) -> tuple:
        values, weights = map(np.concatenate, zip(*value_counts))
        values, inverse = np.unique(values, return_inverse=True)
        weights = np.bincount(inverse, weights)
        if len(values) <= _MAX_DISTINCT_VALUES:
            return values, weights
        cum_weights = np.cumsum(weights)
        quantile_indices = np.unique(
            cum_weights.searchsorted(
                np.linspace(0, cum_weights[-1], _MAX_DISTINCT_VALUES)
            )
        )
        return values[quantile_indices], np.diff(
            cum_weights[quantile_indices], prepend=0
        )

    return left[0] + right[0], list(map(merge_column, left[1], right[1]))


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, n_bins: int, total: float | None = None
) -> np.ndarray:
    """Return midpoints between adjacent values: all if there are enough bins, otherwise those nearest the quantiles."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cum_weights = np.cumsum(weights).tolist()
    cuts = []
    target = stride = (total or cum_weights[-1]) / n_bins
    for midpoint, before, after in zip(midpoints, cum_weights, cum_weights[1:]):
        if abs(before - target) < abs(after - target):
            cuts.append(midpoint)
            target += stride
    return np.array(cuts)


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest unsigned dtype that holds them. Return any other values unchanged."""
    if not 0 <= values.min() <= (max_value := values.max()) < 2**32:
        return values
    downcast = values.astype(np.min_scalar_type(int(max_value)))
    return downcast if np.array_equal(downcast, values) else values


def _residual_moments(
    labels: np.ndarray, forecasts: np.ndarray | None, weight: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's pseudo-residual and its square as one complex number, which halves the scatter-adds."""
    target = labels.astype(np.float64)
    moments = np.empty(len(labels), np.complex128)
    if forecasts is not None:
        target -= forecasts
        target *= 2
    moments.real = weighted = target if weight is None else weight * target
    np.multiply(weighted, target, out=moments.imag)
    return moments


def _iter_node_rows(
    routes: Routes, nodes: Sequence[int], blocks: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield each block's bins, plus the indices, node slots, weights and moments of its rows that reach ``nodes``."""
    _reduce_task_overhead()
    find_leaves = routes.leaf_finder()
    slots = np.full(len(routes.child), -1)
    slots[nodes] = np.arange(len(nodes))
    for bins, labels, sample_weights, forecasts in blocks:
        sampled_rows = (
            None if sample_weights is None else np.flatnonzero(sample_weights > 0)
        )
        if routes.depth == 0:
            rows = np.arange(len(labels)) if sampled_rows is None else sampled_rows
            slot = np.zeros_like(rows)
        else:
            leaf = find_leaves(bins, sampled_rows)
            matched = np.flatnonzero(_at(slots >= 0, leaf))
            rows = matched if sampled_rows is None else _at(sampled_rows, matched)
            slot = _at(slots, _at(leaf, matched))
        weight = (
            None
            if sample_weights is None
            else _at(sample_weights, rows).astype(np.float64)
        )
        row_forecasts = None if forecasts is None else _at(forecasts, rows)
        yield bins, rows, slot, weight, _residual_moments(
            _at(labels, rows), row_forecasts, weight
        )


def _pair_cell_indices(bins: Sequence[np.ndarray], n_bins: int) -> Iterator[np.ndarray]:
    """Yield each row's joint histogram cell for each consecutive predictor pair. An odd last one pairs with the first."""
    for first in range(0, len(bins), 2):
        cells = bins[first].astype(np.uint16)
        cells *= n_bins
        cells += bins[(first + 1) % len(bins)].astype(np.uint16)
        yield cells


def _marginal_sums(tables: np.ndarray, n_predictors: int, n_bins: int) -> np.ndarray:
    """Marginalize the joint histograms of predictor pairs into sums by node, predictor and bin."""
    tables = tables.reshape(len(tables), -1, n_bins, n_bins)
    by_predictor = np.stack([tables.sum(axis=3), tables.sum(axis=2)], axis=1).reshape(
        2 * len(tables), -1, n_bins
    )
    return by_predictor[:n_predictors].swapaxes(0, 1)


def _paired_histogram(
    routes: Routes,
    nodes: Sequence[int],
    candidates: np.ndarray,
    blocks: Iterator[tuple],
) -> list:
    """Build a joint histogram for each predictor pair, then marginalize to get per-predictor histograms.

    The nodes often contain few of a block's rows, so rows from several blocks are batched into one update per table.
    """
    n_bins = routes.child.shape[1]
    predictors = candidates[0]
    counts = np.zeros(((len(predictors) + 1) // 2, len(nodes) * n_bins**2), np.int64)
    moments = np.zeros(counts.shape, np.complex128)
    node_batches = (
        (
            bins.take(rows, axis=1, mode="wrap")[predictors],
            slot.astype(np.uint16) * n_bins**2,
            row_moments,
        )
        for bins, rows, slot, _, row_moments in _iter_node_rows(routes, nodes, blocks)
    )
    for group in group_into_blocks(node_batches, lambda batch: len(batch[-1])):
        bins, cell_offsets, row_moments = map(np.hstack, zip(*group))
        for i, pair_cells in enumerate(_pair_cell_indices(bins, n_bins)):
            cells = (cell_offsets + pair_cells).astype(np.intp)
            np.add.at(moments[i], cells, row_moments)
            counts[i] += np.bincount(cells, minlength=counts.shape[1])
    counts, moments = (
        _marginal_sums(tables, len(predictors), n_bins) for tables in (counts, moments)
    )
    return [np.stack([counts, counts, moments.real, moments.imag])]


def _bootstrap_histogram(
    routes: Routes,
    nodes: Sequence[int],
    candidates: np.ndarray,
    blocks: Sequence[tuple],
) -> np.ndarray:
    """Compute the weight, sum and sum of squares by candidate predictor, node and bin.

    Unsigned integer labels sum exactly, and usually leave enough precision to pack the weight into the same double.
    """
    aggregate = partial(_drawn_sums, routes, nodes, candidates, blocks)
    if all(labels.dtype.kind == "u" for _, labels, _, _ in blocks):
        total_weight = sum(
            int(sample_weights.sum(dtype=np.uint32))
            for _, _, sample_weights, _ in blocks
        )
        unit = 2 ** total_weight.bit_length()
        in_pairs = is_worth_pairing(total_weight, len(nodes), routes.child.shape[1])
        _, moments = aggregate(unit, in_pairs)
        if max(moments.real.max(), moments.imag.max()) < _EXACT_DOUBLE_LIMIT:
            sums, weights = np.divmod(moments.real.astype(np.int64), unit)
            return np.stack([weights, sums, moments.imag])
    weights, moments = aggregate(None, False)
    return np.stack([weights, moments.real, moments.imag])


def _drawn_sums(
    routes: Routes,
    nodes: Sequence[int],
    candidates: np.ndarray,
    blocks: Iterable[tuple],
    unit: int | None,
    in_pairs: bool,
) -> list[np.ndarray]:
    """Aggregate the weights and moments of the sampled rows by candidate predictor, node and bin.

    If ``unit`` is given, weights are packed into the sums as ``sum * unit + weight`` rather than stored separately.
    """
    # Rows outside the nodes go to a dummy slot, which is cheaper than filtering them out.
    n_bins = routes.child.shape[1]
    find_leaves = routes.leaf_finder()
    slots = np.full(len(routes.child), len(nodes))
    slots[nodes] = np.arange(len(nodes))
    leaf_candidates = np.ascontiguousarray(candidates[slots % len(nodes)].T)
    n_tables, n_cells = (
        ((len(leaf_candidates) + 1) // 2, n_bins**2)
        if in_pairs
        else (len(leaf_candidates), n_bins)
    )
    weights = np.zeros((n_tables, (len(nodes) + 1) * n_cells))
    moments = np.zeros(weights.shape, np.complex128)
    for bins, labels, sample_weights, _ in blocks:
        rows = np.flatnonzero(sample_weights > 0)
        leaf, weight = find_leaves(bins, rows).astype(np.intp), _at(
            sample_weights, rows
        ).astype(np.float64)
        row_moments = _residual_moments(_at(labels, rows), None, weight)
        cell_offsets = _at(slots * n_cells, leaf)
        if unit:
            row_moments.real = row_moments.real * unit + weight
        candidate_bins = [
            _gather_split_bins(bins, rows, leaf, predictors)
            for predictors in leaf_candidates
        ]
        for i, cells in enumerate(
            _pair_cell_indices(candidate_bins, n_bins) if in_pairs else candidate_bins
        ):
            cells = cell_offsets + cells
            np.add.at(moments[i], cells, row_moments)
            if not unit:
                np.add.at(weights[i], cells, weight)
    if in_pairs:
        return [
            _marginal_sums(tables, len(leaf_candidates), n_bins)[:-1].swapaxes(0, 1)
            for tables in (weights, moments)
        ]
    return [
        tables.reshape(n_tables, -1, n_bins)[:, :-1] for tables in (weights, moments)
    ]


def _gather_split_bins(
    bins: np.ndarray, rows: np.ndarray, leaf: np.ndarray, predictors: np.ndarray
) -> np.ndarray:
    """Return each row's bin index for the candidate predictor of its leaf."""
    if (predictors == predictors[0]).all():
        return _at(bins[predictors[0]], rows)
    indices = _at(predictors * bins.shape[1], leaf)
    indices += rows
    return _at(bins, indices)


def _histogram(
    routes: Routes,
    nodes: Sequence[int],
    candidates: np.ndarray,
    blocks: Iterator[tuple],
) -> list:
    n_bins = routes.child.shape[1]
    sizes, moments = stats = np.zeros(
        (2, candidates.shape[1], len(nodes) * n_bins), np.complex128
    )
    for bins, rows, slot, weight, row_moments in _iter_node_rows(routes, nodes, blocks):
        cell_offsets = slot * n_bins
        weight_and_count = None if weight is None else weight + 1j
        for i, predictors in enumerate(candidates.T):
            if (predictors != predictors[0]).any():
                candidate_bins = _at(bins, _at(predictors * bins.shape[1], slot) + rows)
            else:
                candidate_bins = (
                    bins[predictors[0]]
                    if len(rows) == bins.shape[1]
                    else _at(bins[predictors[0]], rows)
                )
            cells = cell_offsets + candidate_bins
            np.add.at(moments[i], cells, row_moments)
            if weight_and_count is None:
                sizes[i] += np.bincount(cells, minlength=sizes.shape[1]) * (1 + 1j)
            else:
                np.add.at(sizes[i], cells, weight_and_count)
    sums = np.stack([stats.real, stats.imag], axis=1).reshape(4, -1, len(nodes), n_bins)
    return [sums.transpose(0, 2, 1, 3)]
