"""Gradient-boosted trees stored as flat arrays, which fit in a table row and can be trained and scored within a task.

MLlib runs hundreds of Spark jobs per model, which is impractical for thousands of markets of a few hundred rows each.
Trees are complete and stored in level order, so node ``i`` has children ``2i + 1`` and ``2i + 2``. A row goes right if
its value exceeds the node's threshold, or if its factor level is set in the node's bitmask. A node that doesn't split
has neither, and routes all rows left.

Training uses least-squares boosting (Friedman, 2001). It depends on the data only through exact, order-independent
sums: first a data profile, then a histogram for each level of each tree. The resulting trees are therefore identical
however the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from demandcast.models.trees import BINS, BoostingSettings

FLAT_TREES_TYPE = "struct<predictor:array<bigint>,threshold:array<double>,right_levels:array<bigint>,leaf:array<double>>"

# Multiplying by this matrix gives cumulative sums over the bins, and is faster than ``cumsum`` on such short rows.
_CUMULATIVE_BIN_MATRIX = np.triu(np.ones((BINS, BINS)))

# Profiled values are truncated to this many significant bits, which bounds the profile's size and keeps integers
# below 4,096 exact.
_PROFILE_BITS = 12


class FlatTrees(NamedTuple):
    """A tree ensemble as arrays with one row per tree. The forecast is the sum of the leaf values a row reaches."""

    predictor: np.ndarray
    threshold: np.ndarray
    right_levels: np.ndarray
    leaf: np.ndarray

    @classmethod
    def from_record(cls, record: Mapping[str, np.ndarray]) -> FlatTrees:
        """Deserialize the output of :meth:`to_record`, using the fact that each tree has one more leaf than splits."""
        n_trees = len(record["leaf"]) - len(record["predictor"])
        return cls(*[np.reshape(record[name], (n_trees, -1)) for name in cls._fields])

    def to_record(self) -> dict[str, np.ndarray]:
        """Flatten the arrays into a struct column value."""
        return {name: values.ravel() for name, values in self._asdict().items()}

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return forecasts for a matrix of complete rows, with factors encoded as level indexes."""
        tree_idx = np.arange(len(self.leaf))
        node = np.zeros((len(features), len(tree_idx)), np.int64)
        for _ in range(self.predictor.shape[1].bit_length()):
            value = np.take_along_axis(features, self.predictor[tree_idx, node], axis=1)
            in_right_levels = (
                self.right_levels[tree_idx, node]
                >> np.clip(value, 0, BINS - 1).astype(np.int64)
                & 1
            )
            node = (
                2 * node
                + 1
                + ((value > self.threshold[tree_idx, node]) | in_right_levels)
            )
        return self.leaf[tree_idx, node - self.predictor.shape[1]].sum(axis=1)


def profile(rows: np.ndarray) -> tuple:
    """Return the exact label sum and each column's truncated value counts. The label must be the last column."""
    mantissas, exponents = np.frexp(rows)
    truncated = np.ldexp(
        np.trunc(np.ldexp(mantissas, _PROFILE_BITS)), exponents - _PROFILE_BITS
    )
    labels, counts = np.unique(rows[:, -1], return_counts=True)
    label_sum = sum(
        Fraction(label) * count
        for label, count in zip(labels.tolist(), counts.tolist())
    )
    return label_sum, [np.unique(column, return_counts=True) for column in truncated.T]


def merge_profiles(left: tuple, right: tuple) -> tuple:
    """Merge the profiles of two sets of rows."""

    def merge_value_counts(*value_counts: tuple) -> tuple:
        values, counts = map(np.concatenate, zip(*value_counts))
        distinct_values, inverse = np.unique(values, return_inverse=True)
        return distinct_values, np.bincount(inverse, counts).astype(np.int64)

    return left[0] + right[0], list(map(merge_value_counts, left[1], right[1]))


class QuantizationGrid(NamedTuple):
    """The bin edges for numeric predictors, the initial prediction, and the quantization step for residuals.

    The step (``unit``) is a power of two chosen so that a sum over all rows is exactly representable as a double.
    """

    n_rows: int
    n_factors: int
    cuts: np.ndarray
    start: float
    unit: float

    @classmethod
    def of(cls, data_profile: tuple, n_factors: int) -> QuantizationGrid:
        """Build the grid from the full training set's profile. The first ``n_factors`` predictors are categorical."""
        label_sum, (*predictor_counts, (labels, counts)) = data_profile
        n_rows = int(counts.sum())
        unit = math.ulp(8 * n_rows * max(np.abs(labels).max(), 1))
        cuts = [np.full(BINS, np.inf)] * n_factors + [
            _compute_cut_points(*value_counts)
            for value_counts in predictor_counts[n_factors:]
        ]
        return cls(
            n_rows,
            n_factors,
            np.array(cuts),
            round(label_sum / n_rows / unit) * unit,
            unit,
        )


class LevelSplit(NamedTuple):
    """The splits at one tree level: each node's predictor and right-child bins, plus leaf values at the last level."""

    predictor: np.ndarray
    goes_right: np.ndarray
    leaves: np.ndarray | None


class TrainingBlock(NamedTuple):
    """Training state for a block of rows: binned predictors, residuals, and node assignments at the current level."""

    bins: np.ndarray
    residual: np.ndarray
    node: np.ndarray

    @classmethod
    def on(cls, grid: QuantizationGrid, rows: np.ndarray) -> TrainingBlock:
        """Bin a matrix of predictors and labels and initialise its state for the first tree."""
        numeric_bins = map(
            np.searchsorted, grid.cuts[grid.n_factors :], rows.T[grid.n_factors :]
        )
        bins = np.array([*rows.T[: grid.n_factors], *numeric_bins]).astype(np.uint8)
        return cls(
            bins,
            np.rint(rows[:, -1] / grid.unit) * grid.unit - grid.start,
            np.zeros(len(rows), np.int64),
        )

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset within a node's histogram and the residual for each (predictor, row) pair.

        Both are constant within a tree, so they can be reused across its levels.
        """
        bin_offsets = BINS * np.arange(len(self.bins))[:, None] + self.bins
        return bin_offsets, self.residual[None].repeat(len(bin_offsets), axis=0).ravel()

    def histogram(
        self, depth: int, cached_terms: tuple[np.ndarray, np.ndarray] | None = None
    ) -> np.ndarray:
        """Return row counts and residual sums by node, predictor and bin at the given depth."""
        bin_offsets, residuals = cached_terms or self.terms()
        flat_idx = (bin_offsets + self.node * (len(bin_offsets) * BINS)).ravel()
        sums = np.zeros((2, 2**depth * len(bin_offsets) * BINS))
        np.add.at(sums[0], flat_idx, 1.0)
        np.add.at(sums[1], flat_idx, residuals)
        return sums.reshape(2, -1, len(bin_offsets), BINS)

    def after(self, split: LevelSplit) -> TrainingBlock:
        """Route rows to their child nodes. After a tree's last level, update the residuals and reset to the root."""
        row_bins = self.bins.take(
            (split.predictor * len(self.node)).take(self.node)
            + np.arange(len(self.node))
        )
        child_node = 2 * self.node + split.goes_right.take(self.node * BINS + row_bins)
        if split.leaves is None:
            return TrainingBlock(self.bins, self.residual, child_node)
        return TrainingBlock(
            self.bins,
            self.residual - split.leaves[child_node],
            np.zeros_like(child_node),
        )


def choose_split(
    histogram: np.ndarray, grid: QuantizationGrid, settings: BoostingSettings
) -> LevelSplit:
    """Choose the splits for the next tree level from the histogram of all training rows."""
    predictor, goes_right = _best_splits(
        histogram[0].copy(), histogram[1], grid.n_factors
    )
    if 2 * len(predictor) < 2**settings.max_depth:
        return LevelSplit(predictor, goes_right, None)
    split_histogram = histogram[:, np.arange(len(predictor)), predictor, None]
    leaf_counts, leaf_sums = (
        (split_histogram * np.stack([~goes_right, goes_right], axis=1))
        .sum(axis=3)
        .reshape(2, -1)
    )
    leaves = settings.learning_rate * leaf_sums / np.maximum(leaf_counts, 1)
    return LevelSplit(predictor, goes_right, np.rint(leaves / grid.unit) * grid.unit)


def assemble_trees(grid: QuantizationGrid, splits: Sequence[LevelSplit]) -> FlatTrees:
    """Assemble the per-level splits into a tree ensemble."""
    leaves = np.array([split.leaves for split in splits if split.leaves is not None])
    leaves[0] += grid.start
    predictors = np.concatenate([split.predictor for split in splits]).reshape(
        len(leaves), -1
    )
    right_bins = np.concatenate([split.goes_right for split in splits]).reshape(
        len(leaves), -1, BINS
    )
    thresholds = grid.cuts[predictors, BINS - 1 - right_bins.sum(axis=2)]
    right_levels = (right_bins @ (1 << np.arange(BINS))) * (predictors < grid.n_factors)
    return FlatTrees(predictors, thresholds, right_levels, leaves)


def grow(
    features: np.ndarray, labels: np.ndarray, n_factors: int, settings: BoostingSettings
) -> FlatTrees:
    """Fit an ensemble on in-memory data. The first ``n_factors`` predictors are categorical."""
    matrix = np.column_stack([features, labels])
    splits = []
    grid = QuantizationGrid.of(profile(matrix), n_factors)
    block = TrainingBlock.on(grid, matrix)
    for _ in range(settings.n_trees):
        cached_terms = block.terms()
        for depth in range(settings.max_depth):
            splits.append(
                choose_split(block.histogram(depth, cached_terms), grid, settings)
            )
            block = block.after(splits[-1])
    return assemble_trees(grid, splits)


def _compute_cut_points(distinct_values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return ascending thresholds midway between observed values, near their quantiles, padded with infinity."""
    cut_idx = np.arange(len(distinct_values))
    if len(distinct_values) > BINS:
        cut_idx = np.unique(
            np.cumsum(counts).searchsorted(
                (counts.sum() - 1) * np.arange(1, BINS) // BINS, "right"
            )
        )
    cut_idx = cut_idx[cut_idx < len(distinct_values) - 1]
    return np.append(
        (distinct_values[cut_idx] + distinct_values[cut_idx + 1]) / 2,
        np.full(BINS - len(cut_idx), np.inf),
    )


def _best_splits(
    counts: np.ndarray, residual_sums: np.ndarray, n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each node's best predictor and right-child bins from row counts and residual sums by node and bin.

    For a categorical predictor, it is enough to search splits of the levels sorted by mean residual (Breiman et al.,
    1984). A level with no rows is ranked at the node's mean.
    """
    nodes = np.arange(len(counts))
    node_counts = counts[:, :1].sum(axis=2, keepdims=True)
    centred_sums = counts * (
        residual_sums[:, :1].sum(axis=2, keepdims=True) / np.maximum(node_counts, 1)
    )
    np.subtract(residual_sums, centred_sums, out=centred_sums)
    level_order = (
        centred_sums[:, :n_factors] / np.maximum(counts[:, :n_factors], 1)
    ).argsort(kind="stable")
    sorted_idx = (
        level_order
        + np.arange(0, counts.size, BINS).reshape(len(nodes), -1, 1)[:, :n_factors]
    )
    counts[:, :n_factors], centred_sums[:, :n_factors] = counts.take(
        sorted_idx
    ), centred_sums.take(sorted_idx)
    left_counts = (counts.reshape(-1, BINS) @ _CUMULATIVE_BIN_MATRIX).reshape(
        len(nodes), -1
    )
    gain = np.matmul(
        centred_sums.reshape(-1, BINS),
        _CUMULATIVE_BIN_MATRIX,
        out=counts.reshape(-1, BINS),
    ).reshape(left_counts.shape)
    count_products = np.subtract(
        node_counts[:, 0], left_counts, out=centred_sums.reshape(left_counts.shape)
    )
    count_products *= left_counts
    gain *= gain
    gain /= count_products.clip(1.0, np.inf, out=count_products)
    best_idx = gain.argmax(axis=1)
    (predictor, last_left_bin), n_left = (
        np.divmod(best_idx, BINS),
        left_counts[nodes, best_idx],
    )
    goes_right = (
        np.arange(BINS)
        > np.where(n_left * (node_counts.ravel() - n_left) > 0, last_left_bin, BINS)[
            :, None
        ]
    )
    factor_nodes = nodes[predictor < n_factors]
    goes_right[
        factor_nodes[:, None], level_order[factor_nodes, predictor[factor_nodes]]
    ] = goes_right[factor_nodes]
    return predictor, goes_right
