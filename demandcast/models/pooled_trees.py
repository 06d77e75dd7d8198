"""Growing regression trees on all rows, with one Spark job per level, and handing them to MLlib to describe and store.

Thresholds, gains, ties and pruning follow MLlib's rules. Its own fit caches several objects per row and rebuilds them
for every tree, which outgrows the executors' memory; here a row takes a byte per predictor, its label and a forecast.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from demandcast.models.binned_rows import (
    BinnedRows,
    Routes,
    update_forecasts,
    histograms,
    is_worth_pairing,
    persist_blocks,
    compute_root_moments,
    compute_bootstrap_histograms,
    with_forecasts,
)
from demandcast.models.candidates import get_tree_split_order
from demandcast.models.formula import Formula
from demandcast.session import create_small_df
from demandcast.sources import folders

# From this many rows on, the larger of two siblings isn't counted: it has its parent's sums less its sibling's.
LEAST_DERIVED_ROWS = 200_000

_MAX_NODES_PER_PASS = 1024

# After so many trees the forecasts are rebuilt from the input, which keeps their lineage short.
_LONGEST_LINEAGE = 25

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,"
    " leftChild int, rightChild int, featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int"
)


@dataclass(eq=False)
class Node:
    """A node's weight, row count, sum and sum of squares. If it splits, its right child directly follows its left."""

    sums: np.ndarray
    depth: int
    parent: int = -1
    left: int = -1
    predictor: int = 0
    left_bins: np.ndarray | None = None
    gain: float = -1.0

    @property
    def value(self) -> float:
        """The mean of what its rows have left to explain, or 0 without rows."""
        return self.sums[2] / max(self.sums[0], 1)


class Split(NamedTuple):
    """A node's best split, with the sums of the whole node, of its left side and of its right side."""

    node: int
    gain: float
    predictor: int
    left_bins: np.ndarray
    sums: np.ndarray


@dataclass(frozen=True)
class TreeGrower:
    """The rules by which a tree grows."""

    formula: Formula
    n_bins: int
    max_depth: int
    min_leaf_rows: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.max_depth <= 30 or self.min_leaf_rows < 1:
            raise ValueError(
                "the depth must lie between 0 and 30, and a leaf must need a row or more"
            )

    def grow(
        self,
        blocks: RDD,
        draw_candidates: Callable[[int], np.ndarray] | None = None,
        n_rows: int = 0,
        root_sums: np.ndarray | None = None,
    ) -> list[Node]:
        """A tree's nodes, root first. ``draw_candidates`` gives the predictors that so many nodes may choose from.

        Where every row counts once, giving their number allows faster passes. Giving the root's sums spares the first.
        """
        tree = _init_tree(n_rows)
        waiting = [0]
        parents = {}
        while waiting:
            nodes = waiting[:_MAX_NODES_PER_PASS]
            waiting = waiting[_MAX_NODES_PER_PASS:]
            candidates = (draw_candidates or self._every_predictor)(len(nodes))
            if nodes == [0] and root_sums is not None:
                sums = root_sums
            else:
                sums = self._sums(
                    blocks, tree, nodes, candidates, parents, counts_once=n_rows > 0
                )
            splits = self._best_splits(
                nodes, _stack_node_stats(tree, nodes), candidates, sums
            )
            waiting = self._split(tree, splits)[::-1] + waiting
            parents = {} if draw_candidates else dict(zip(nodes, sums.swapaxes(0, 1)))
        return tree

    def boost(self, rows: BinnedRows, weights: Sequence[float]) -> list[list[Node]]:
        """A tree for each weight. The first explains the labels, and the others the gradient of the squared error.

        All roots have the same row counts. In a large fit, the pass that renews the forecasts gives their other sums.
        """
        trees = []
        routes = []
        kept = []
        current = rows.blocks
        is_large = is_worth_pairing(rows.n_rows, 1, self.n_bins)
        root_sums = None
        if is_large:
            root_sums = self._sums(
                current,
                _init_tree(rows.n_rows),
                [0],
                self._every_predictor(1),
                {},
                counts_once=True,
            )
        try:
            for weight in weights:
                if trees:
                    is_rebuilt = len(trees) % _LONGEST_LINEAGE == 0
                    start, added = (
                        (rows.blocks, routes[:])
                        if is_rebuilt
                        else (current, routes[-1:])
                    )
                    kept.append(
                        persist_blocks(
                            update_forecasts(start, added, with_moments=is_large)
                        )
                    )
                    current = with_forecasts(rows.blocks, kept[-1])
                    if is_large:
                        root_sums[2:, 0] = compute_root_moments(kept[-1])
                trees.append(
                    self.grow(current, n_rows=rows.n_rows, root_sums=root_sums)
                )
                routes.append((self._routes(trees[-1]), weight))
                if len(kept) > 1:
                    kept.pop(0).unpersist()
        finally:
            for each in kept:
                each.unpersist()
        return trees

    def bag(
        self,
        rows: BinnedRows,
        counts: RDD,
        n_trees: int,
        draw_candidates: Callable[[int], np.ndarray],
    ) -> list[list[Node]]:
        """A tree for each bootstrap sample in ``counts``. One pass grows all of them by a level."""
        trees = [[Node(np.zeros(4), 0)] for _ in range(n_trees)]
        waiting = {sample: [0] for sample in reversed(range(n_trees))}
        while waiting:
            splits = self._level_splits(
                rows.blocks, counts, trees, waiting, draw_candidates
            )
            order = get_tree_split_order(rows.spark, waiting)[::-1]
            waiting = {
                sample: nodes[::-1]
                for sample in order
                if (nodes := self._split(trees[sample], splits[sample]))
            }
        return trees

    def _level_splits(
        self,
        blocks: RDD,
        counts: RDD,
        trees: list[list[Node]],
        waiting: Mapping[int, list[int]],
        draw_candidates: Callable[[int], np.ndarray],
    ) -> dict[int, list[Split]]:
        """The best splits of each tree's waiting nodes. The executors choose them, since the sums are many."""
        wanted = []
        choices = []
        splits = {sample: [] for sample in waiting}
        for sample, level in waiting.items():
            routes = self._routes(trees[sample])
            for start in range(0, len(level), _MAX_NODES_PER_PASS):
                nodes = level[start : start + _MAX_NODES_PER_PASS]
                candidates = draw_candidates(len(nodes))
                wanted.append((sample, routes, nodes, candidates))
                choices.append(
                    (nodes, _stack_node_stats(trees[sample], nodes), candidates)
                )
        sums = compute_bootstrap_histograms(blocks, counts, wanted)
        found = sums.map(
            lambda each: (each[0], self._best_splits(*choices[each[0]], each[1]))
        ).collectAsMap()
        for place, (sample, *_) in enumerate(wanted):
            splits[sample] += found[place]
        return splits

    def _every_predictor(self, n_nodes: int) -> np.ndarray:
        return np.tile(np.arange(len(self.formula.predictors)), (n_nodes, 1))

    def _routes(self, tree: list[Node]) -> Routes:
        child = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))[
            :, None
        ].repeat(self.n_bins, axis=1)
        for by_bin, node in zip(child, tree):
            if node.left >= 0:
                by_bin[:], by_bin[node.left_bins] = node.left + 1, node.left
        predictors = np.array([node.predictor for node in tree])
        values = np.array([node.value for node in tree])
        return Routes(predictors, child, values, max(node.depth for node in tree))

    def _sums(
        self,
        blocks: RDD,
        tree: list[Node],
        nodes: list[int],
        candidates: np.ndarray,
        parents: Mapping[int, np.ndarray],
        counts_once: bool,
    ) -> np.ndarray:
        derived = {}
        for parent in parents:
            left = tree[parent].left
            if left in nodes and left + 1 in nodes:
                smaller, larger = sorted(
                    [left, left + 1], key=lambda each: tree[each].sums[1]
                )
                if tree[larger].sums[1] >= LEAST_DERIVED_ROWS:
                    derived[larger] = smaller
        counted = [each for each in nodes if each not in derived]
        n_rows = sum(tree[each].sums[1] for each in counted) if counts_once else 0
        found = histograms(
            blocks,
            self._routes(tree),
            counted,
            candidates[np.isin(nodes, counted)],
            n_rows,
        )
        sums = dict(zip(counted, found.swapaxes(0, 1)))
        sums.update(
            {
                each: parents[tree[each].parent] - sums[sibling]
                for each, sibling in derived.items()
            }
        )
        return np.stack([sums[each] for each in nodes], axis=1)

    def _best_splits(
        self,
        nodes: list[int],
        totals: np.ndarray,
        candidates: np.ndarray,
        sums: np.ndarray,
    ) -> list[Split]:
        """Each node's split of the highest gain, from the nodes' own sums and those by candidate and bin.

        A factor's levels are tried in the order of their means, those without rows last. Ties go to the first split.
        """
        means = np.where(sums[0] > 0, sums[2] / np.maximum(sums[0], 1), np.inf)
        order = np.argsort(
            np.where(candidates[..., None] < len(self.formula.factors), means, 0),
            kind="stable",
        )
        left = np.take_along_axis(sums, order[None], axis=3).cumsum(axis=3)
        right = left[..., -1:] - left
        if nodes == [0]:
            totals = left[:, :, 0, 0] + right[:, :, 0, 0]
        before = _variance(totals)[:, None, None]
        weight = left[0] + right[0]
        gains = (
            before
            - left[0] / weight * _variance(left)
            - right[0] / weight * _variance(right)
        )
        gains[np.minimum(left[1], right[1]) < self.min_leaf_rows] = 0
        splits = []
        for slot, node in enumerate(nodes):
            place, last = divmod(gains[slot].argmax(), self.n_bins)
            gain = float(gains[slot, place, last])
            left_bins = np.sort(order[slot, place, : last + 1])
            own_sums = np.array(
                [
                    totals[:, slot],
                    left[:, slot, place, last],
                    right[:, slot, place, last],
                ]
            )
            splits.append(
                Split(node, gain, int(candidates[slot, place]), left_bins, own_sums)
            )
        return splits

    def _split(self, tree: list[Node], splits: Sequence[Split]) -> list[int]:
        """Split each node that gains by it, and give the children that may split in turn."""
        first_child = len(tree)
        for split in splits:
            node = tree[split.node]
            node.sums, *sides = split.sums
            if split.gain > 0 and node.depth < self.max_depth:
                node.left, node.gain = len(tree), split.gain
                node.predictor, node.left_bins = split.predictor, split.left_bins
                tree += [Node(side, node.depth + 1, split.node) for side in sides]
        return [
            each
            for each in range(first_child, len(tree))
            if tree[each].depth < self.max_depth
            and abs(_variance(tree[each].sums)) >= np.finfo(float).eps
        ]


def to_mllib_ensemble(
    spark: SparkSession,
    formula: Formula,
    trees: Sequence[tuple[list[Node], Sequence[np.ndarray], float]],
    parameters: Mapping,
    model_class: type[
        GBTRegressionModel | RandomForestRegressionModel
    ] = GBTRegressionModel,
) -> GBTRegressionModel | RandomForestRegressionModel:
    """MLlib's model of trees, each given with its thresholds and its weight. It takes them in its stored form only."""

    def description(kind: str, parameters: Mapping, **sizes: int) -> str:
        names = {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "uid": f"{kind}_{uuid.uuid4().hex[:12]}",
        }
        settings = {
            "paramMap": {**parameters, "impurity": "variance"},
            "defaultParamMap": {},
        }
        return json.dumps(
            {
                **names,
                "timestamp": 0,
                "sparkVersion": spark.version,
                **settings,
                **sizes,
            }
        )

    of_tree = {name: parameters[name] for name in ("featuresCol", "maxDepth")}
    weights = [
        (n, description("DecisionTreeRegressionModel", of_tree), each[2])
        for n, each in enumerate(trees)
    ]
    rows = [
        (n, *row)
        for n, (tree, cuts, _) in enumerate(trees)
        for row in _serialize_subtree(tree, formula, cuts)
    ]
    nodes = create_small_df(spark, rows, _NODE_SCHEMA)
    node_data = F.struct(
        *nodes.columns[1:-3], F.struct(*nodes.columns[-3:]).alias("split")
    ).alias("nodeData")
    whole = description(
        model_class.__name__,
        parameters,
        numFeatures=len(formula.predictors),
        numTrees=len(trees),
    )
    with folders.scratch_folder(spark) as folder:
        folders.publish_text(
            spark, folders.join(folder, "metadata", "part-00000"), whole
        )
        nodes.select("treeID", node_data).coalesce(1).write.parquet(
            folders.join(folder, "data")
        )
        listed = create_small_df(
            spark, weights, "treeID int, metadata string, weights double"
        )
        listed.coalesce(1).write.parquet(folders.join(folder, "treesMetadata"))
        return model_class.read().session(spark).load(folder)


def _init_tree(n_rows: int) -> list[Node]:
    return [Node(np.array([1.0, n_rows, 0, 0]), 0)]


def _stack_node_stats(tree: list[Node], nodes: list[int]) -> np.ndarray:
    return np.array([tree[each].sums for each in nodes]).T


def _variance(sums: np.ndarray) -> np.ndarray:
    weight = np.maximum(sums[0], 1)
    return (sums[3] - sums[2] * sums[2] / weight) / weight


def _serialize_subtree(
    tree: list[Node],
    formula: Formula,
    cuts: Sequence[np.ndarray],
    top: int = 0,
    number: int = 0,
) -> list[tuple]:
    """The rows of a subtree, numbered depth first. Two leaves of equal value become one."""
    node = tree[top]
    statistics = (
        _variance(node.sums),
        node.sums[[0, 2, 3]].tolist(),
        int(node.sums[1]),
    )
    as_leaf = (*statistics, -1.0, -1, -1, -1, [], -1)
    if node.left < 0:
        return [(number, node.value, *as_leaf)]
    left = _serialize_subtree(tree, formula, cuts, node.left, number + 1)
    right = _serialize_subtree(
        tree, formula, cuts, node.left + 1, number + 1 + len(left)
    )
    if len(left) == len(right) == 1 and left[0][1] == right[0][1]:
        return [(number, left[0][1], *as_leaf)]
    if node.predictor < len(formula.factors):
        split = node.left_bins.astype(float).tolist(), len(
            formula.factors[node.predictor].levels
        )
    else:
        split = [cuts[node.predictor - len(formula.factors)][node.left_bins[-1]]], -1
    own = (
        number,
        node.value,
        *statistics,
        node.gain,
        number + 1,
        right[0][0],
        node.predictor,
        *split,
    )
    return [own, *left, *right]
