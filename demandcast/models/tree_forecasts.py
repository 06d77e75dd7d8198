"""Vectorized batch inference for MLlib tree ensembles, several times faster than scoring row by row."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.models.binned_rows import (
    Routes,
    to_column_major,
    bin_values,
    group_into_blocks,
    unpack_columns,
    pack_row_sql,
    require_finite,
)
from demandcast.models.formula import Formula

if TYPE_CHECKING:
    from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel

# MLlib's debug string lists nodes depth-first at full precision. Matches a numeric split, categorical split or leaf.
_NODE_PATTERN = re.compile(
    r"If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)|Predict: (\S+)"
)

_BLOCK_ERROR_SCHEMA = "n_rows bigint, squares array<double>"


@dataclass(eq=False)
class ArrayEnsemble:
    """An array-backed tree ensemble: bin thresholds for each predictor, and trees with pre-weighted leaf values."""

    cuts: list[np.ndarray]
    trees: list[Routes]
    _finders: list[Callable] = field(default_factory=list, init=False)

    @classmethod
    def of(
        cls,
        ensemble: GBTRegressionModel | RandomForestRegressionModel,
        formula: Formula,
    ) -> ArrayEnsemble:
        """Parse the trees of a fitted or loaded MLlib model without triggering a Spark job."""
        parsed_trees = [
            _NODE_PATTERN.findall(tree)
            for tree in re.split(r"Tree \d+ \(weight", ensemble.toDebugString)[1:]
        ]
        if sum(map(len, parsed_trees)) != ensemble.totalNumNodes:
            raise ValueError("the model's description doesn't list all its nodes")
        threshold_sets = [
            set(range(len(factor.levels) - 1)) for factor in formula.factors
        ] + [set() for _ in formula.numeric]
        for nodes in parsed_trees:
            for predictor, threshold, _, _ in nodes:
                if threshold:
                    threshold_sets[int(predictor)].add(float(threshold))
        thresholds = [np.array(sorted(values), np.float64) for values in threshold_sets]
        return cls(
            thresholds,
            [
                _routes(nodes, thresholds, weight)
                for nodes, weight in zip(parsed_trees, ensemble.treeWeights)
            ],
        )

    def terms(self, predictors: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each tree's weighted predictions for the predictor columns. Factors must be given as level indices."""
        bins = bin_values(predictors, self.cuts)
        self._finders = self._finders or [tree.leaf_finder() for tree in self.trees]
        return (
            tree.value.take(find_leaves(bins), mode="wrap")
            for tree, find_leaves in zip(self.trees, self._finders)
        )

    def mean_squared_errors(self, rows: DataFrame, formula: Formula) -> DataFrame:
        """Return each tree's 0-based index and the MSE of the ensemble up to and including that tree.

        ``rows`` must be complete and labelled. Empty input gives an empty result.
        """

        def compute_block_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in group_into_blocks(batch.column(0) for batch in batches):
                *predictors, labels = columns = unpack_columns(
                    block, len(formula.columns)
                )
                require_finite(columns)
                staged_sse = [
                    np.square(labels - predictions).sum()
                    for predictions in accumulate(self.terms(predictors))
                ]
                yield pa.record_batch(
                    {"n_rows": [len(labels)], "squares": [staged_sse]}
                )

        block_errors_df = rows.selectExpr(
            f"{pack_row_sql(rows, formula)} AS numbers"
        ).mapInArrow(compute_block_errors, _BLOCK_ERROR_SCHEMA)
        grouped_by_tree = block_errors_df.selectExpr(
            "n_rows", "posexplode(squares) AS (place, squares)"
        ).groupBy("place")
        return grouped_by_tree.agg(F.expr("sum(squares) / sum(n_rows) AS mse"))

    def total(self, predictors: Sequence[Column]) -> Column:
        """Return a column that sums the weighted predictions of all trees. Predictors must be non-null."""

        def sum_tree_predictions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in group_into_blocks(batches):
                yield pa.array(sum(self.terms(to_column_major(block))))

        return F.arrow_udf(sum_tree_predictions, "double")(F.array(*predictors))


def _routes(
    nodes: list[tuple[str, ...]], thresholds: list[np.ndarray], weight: float
) -> Routes:
    n_nodes = len(nodes)
    n_bins = max(map(len, thresholds)) + 1
    children = np.arange(n_nodes, dtype=np.min_scalar_type(n_nodes))[:, None].repeat(
        n_bins, axis=1
    )
    predictors = np.zeros(n_nodes, np.intp)
    values = np.zeros(n_nodes)
    # Stack of unvisited branches, each as (parent index, mask of the parent's bins routed to it, depth).
    stack = [(0, np.zeros(n_bins, bool), 0)]
    max_depth = 0
    for node_idx, (predictor, threshold, levels, value) in enumerate(nodes):
        parent, bin_mask, depth = stack.pop()
        children[parent, bin_mask], max_depth = node_idx, max(max_depth, depth)
        if value:
            values[node_idx] = float(value) * weight
            continue
        predictors[node_idx], left_mask = int(predictor), np.zeros(n_bins, bool)
        if threshold:
            left_mask[
                : thresholds[int(predictor)].searchsorted(float(threshold)) + 1
            ] = True
        else:
            left_mask[[int(float(level)) for level in levels.split(",") if level]] = (
                True
            )
        stack += [(node_idx, ~left_mask, depth + 1), (node_idx, left_mask, depth + 1)]
    return Routes(predictors, children, values, max_depth)
