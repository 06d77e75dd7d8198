"""Find connected components of similar sets within each group, without enumerating all pairs.

Each task processes a tile with a bounded number of sets and returns only each set's component root in that tile. A
large group is first split into blocks, with a few anchors replicated to every block. This resolves a group of
near-duplicates in linear time, since its members connect to the same anchor. Only unresolved members are compared
further, tile by tile, with every member not pruned by an overlap bound. No link is lost, and pages that merely share a
template are not compared.

Members with the same root form a cluster. If a group has a large secondary cluster besides the dominant one, as when
two texts just below the similarity threshold both have many near-duplicates, the members outside the dominant cluster
are processed recursively as a separate group. Only members that share enough values with the other side are then
compared across the split.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.arrays import segment_ids, segment_positions
from demandcast.llm.relations import Materializer, repartition_for_skew_join

# Approximate block size limits. A block holds fewer sets if it would otherwise exceed the value limit.
MAX_SETS_PER_BLOCK = 400
MAX_VALUES_PER_BLOCK = 1 << 19

# Number of anchors sampled by hash. The members with the highest typicality and the largest margin are also anchors.
NUM_SAMPLED_ANCHORS = 6

# A cluster counts as secondary if it holds at least this fraction of its group and would fill this many blocks.
SECONDARY_ROOT_FRACTION = 1 / 16
SECONDARY_ROOT_BLOCKS = 2

_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class PackedSets:
    """Sorted integer sets stored contiguously in a flat array."""

    values: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, lists: pa.ListArray) -> PackedSets:
        """Build packed sets from an Arrow list array."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(
            lists.flatten().to_numpy(), offsets[:-1] - offsets[0], np.diff(offsets)
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the concatenated values of the sets at the given indices."""
        return self.values[
            self.starts[indices].repeat(self.sizes[indices])
            + segment_positions(self.sizes[indices])
        ]

    def overlaps(self) -> np.ndarray:
        """Compute the intersection size of each pair of distinct sets using incidence matrix products."""
        _, columns, value_counts = np.unique(
            self.values, return_inverse=True, return_counts=True
        )
        is_shared = (value_counts > 1)[columns]
        rows = segment_ids(self.sizes)[is_shared]
        columns = (np.cumsum(value_counts > 1) - 1)[columns[is_shared]]
        overlaps = np.zeros((len(self.sizes), len(self.sizes)), np.int64)
        width = columns.max(initial=-1) + 1
        for start in range(0, width, _COLUMNS_PER_PRODUCT):
            in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
            incidence = np.zeros(
                (len(self.sizes), min(width - start, _COLUMNS_PER_PRODUCT)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps


# Takes (tile's sets, source index, candidate indices, overlap with each candidate); selects the linked candidates.
LinkPredicate = Callable[[PackedSets, int, np.ndarray, np.ndarray], np.ndarray]


def find_candidate_links(
    members: DataFrame,
    sets: DataFrame,
    test: LinkPredicate,
    materialize: Materializer,
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Return (``node``, ``root``) links connecting at least all members of a group that the symmetric ``test`` does.

    ``members`` has ``group``, ``node``, the ``size`` of the node's set, ``margin`` and ``typicality``. ``test`` must
    reject any pair whose margins sum to less than zero. Typicality is only used to select anchors. ``sets`` has
    ``node`` and ``values``. Secondary clusters are linked to the dominant one untested; a stricter test can split them.
    """
    first_pass = _find_roots_by_anchor(members, sets, test, materialize, block_sets)
    dominant_roots = materialize(_select_dominant_roots(first_pass))
    if dominant_roots.isEmpty():
        return _union_links(first_pass)
    flagged_members = materialize(
        _flag_resolved_members(members, first_pass, dominant_roots)
    )
    second_pass = _roots_in_tiles(
        build_unresolved_tiles(flagged_members, block_sets, materialize), sets, test
    )
    return _union_links(
        first_pass, second_pass, dominant_roots.withColumnRenamed("main", "node")
    )


def find_exact_links(
    members: DataFrame,
    sets: DataFrame,
    test: LinkPredicate,
    share: Fraction,
    materialize: Materializer,
    block_sets: int = MAX_SETS_PER_BLOCK,
) -> DataFrame:
    """Return links like :func:`find_candidate_links`, but connect only the members that ``test`` connects.

    ``test`` must also reject any two sets whose overlap is less than ``share`` of the sum of their sizes.
    """
    first_pass = _find_roots_by_anchor(members, sets, test, materialize, block_sets)
    dominant_roots = materialize(_select_dominant_roots(first_pass))
    if dominant_roots.isEmpty():
        return _union_links(first_pass)
    link_dfs = [first_pass]
    secondary_roots = dominant_roots.filter("root <> main")
    flagged_members = materialize(
        _flag_resolved_members(
            members, first_pass, dominant_roots.filter("root = main")
        )
    )
    if not secondary_roots.isEmpty():
        with_secondary, without_secondary = (
            flagged_members.join(secondary_roots, "group", how)
            for how in ("semi", "anti")
        )
        unresolved = materialize(
            with_secondary.filter(~F.col("is_settled")).select(*members.columns)
        )
        link_dfs.append(
            find_exact_links(unresolved, sets, test, share, materialize, block_sets)
        )
        flagged_members = materialize(
            without_secondary.unionByName(
                _filter_by_overlap_bound(with_secondary, sets, share)
            )
        )
    return _union_links(
        *link_dfs,
        _roots_in_tiles(
            build_unresolved_tiles(flagged_members, block_sets, materialize), sets, test
        ),
    )


def filter_large_groups(members: DataFrame, block_sets: int) -> DataFrame:
    """Keep the members of groups that span more than one block. Margins are only used for these members."""
    group_sizes = members.groupBy("group").agg(*_size_aggregates())
    large_groups = group_sizes.filter(
        _required_block_count(F.col("sets"), F.col("values"), block_sets) > 1
    )
    return members.join(repartition_for_skew_join(large_groups), "group", "semi")


def build_unresolved_tiles(
    flagged_members: DataFrame, block_sets: int, materialize: Materializer
) -> DataFrame:
    """Assign members to tiles covering every pair with an unresolved member and a non-negative margin sum.

    A group's unresolved (``open``) and resolved (``settled``) members are split into blocks separately, by descending
    margin. A member's candidates on either side then lie in a prefix of the blocks, and the member is replicated to one
    tile per block in that prefix.
    """
    is_settled = F.col("is_settled")
    block = F.col("block")
    partner = F.col("partner")

    def assign_block(side: str, parity: int) -> Column:
        return (
            2
            * F.floor(
                (F.col(f"{side}_through") - 1 - _node_hash_bucket(F.col(side)))
                / MAX_VALUES_PER_BLOCK
            )
            + parity
        )

    def get_candidate_blocks(side: str, parity: int, condition: Column) -> Column:
        count = (
            F.when(condition, F.ceil(F.col(f"{side}_reach") / MAX_VALUES_PER_BLOCK))
            .otherwise(0)
            .cast("int")
        )
        return F.transform(
            F.array_repeat(F.lit(parity), count), lambda first, index: first + 2 * index
        )

    block_id = F.when(is_settled, assign_block("settled", 1)).otherwise(
        assign_block("open", 0)
    )
    partner_blocks = F.concat(
        get_candidate_blocks("open", 0, F.lit(True)),
        get_candidate_blocks("settled", 1, ~is_settled),
    )
    tile_id = F.shiftleft(F.least(block, partner), 32) + F.greatest(block, partner)
    return (
        flagged_members.join(
            _compute_block_loads_by_margin(flagged_members, block_sets, materialize),
            ["group", "margin"],
        )
        .select(
            "group",
            "blocks",
            "node",
            block_id.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .select(
            "group",
            "blocks",
            "node",
            tile_id.alias("tile"),
            F.lit(False).alias("is_anchor"),
        )
    )


def find_component_roots(
    sets: PackedSets, test: LinkPredicate, order: np.ndarray
) -> np.ndarray:
    """Return each set's root: the first set of its component in ``order``. Already connected sets are not tested."""
    overlaps = sets.overlaps()
    roots = np.full(len(order), -1)
    for root in order:
        stack = [root] if roots[root] < 0 else []
        roots[stack] = root
        while stack and len(unvisited := np.flatnonzero(roots < 0)):
            current = stack.pop()
            neighbors = unvisited[
                test(sets, current, unvisited, overlaps[current, unvisited])
            ]
            roots[neighbors] = root
            stack.extend(neighbors)
    return roots


def _union_links(*link_dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [df.select("node", "root") for df in link_dfs])


def _find_roots_by_anchor(
    members: DataFrame,
    sets: DataFrame,
    test: LinkPredicate,
    materialize: Materializer,
    block_sets: int,
) -> DataFrame:
    group_plans = materialize(_plan_blocks_and_anchors(members, block_sets))
    anchors = (
        group_plans.filter(F.col("blocks") > 1)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", "blocks", F.explode("anchors").alias("node"), "tile")
    )
    assignments = members.join(group_plans, "group").select(
        "group", "blocks", "node", _node_hash_bucket(F.col("blocks")).alias("tile")
    )
    assignments = assignments.withColumn("is_anchor", F.lit(False)).unionByName(
        anchors.withColumn("is_anchor", F.lit(True))
    )
    return materialize(_roots_in_tiles(assignments, sets, test))


def _resolve_member_roots(first: DataFrame) -> DataFrame:
    """Return member roots for multi-block groups, replacing each anchor with its smallest root across all tiles."""
    anchor_roots = (
        first.filter("is_anchor")
        .groupBy("group", F.col("node").alias("root"))
        .agg(F.min("root").alias("least"))
    )
    member_roots = first.filter((F.col("blocks") > 1) & ~F.col("is_anchor")).join(
        repartition_for_skew_join(anchor_roots), ["group", "root"], "left"
    )
    return member_roots.select(
        "group", "blocks", "node", F.coalesce("least", "root").alias("root")
    )


def _select_dominant_roots(first: DataFrame) -> DataFrame:
    """Return a row per dominant or secondary ``root`` of each multi-root group, with the dominant root in ``main``."""
    cluster_sizes = (
        _resolve_member_roots(first).groupBy("group", "blocks", "root").count()
    )
    main_root = F.max(F.struct("count", "root"))["root"].alias("main")
    group_stats = cluster_sizes.groupBy("group").agg(
        main_root, F.count("*").alias("roots"), F.sum("count").alias("members")
    )
    is_large = F.col("count") / F.col("members") >= F.greatest(
        F.lit(SECONDARY_ROOT_FRACTION), SECONDARY_ROOT_BLOCKS / F.col("blocks")
    )
    candidates = cluster_sizes.join(
        repartition_for_skew_join(group_stats.filter(F.col("roots") > 1)), "group"
    )
    return candidates.filter(is_large | (F.col("root") == F.col("main"))).select(
        "group", "root", "main"
    )


def _flag_resolved_members(
    members: DataFrame, first: DataFrame, dominant_roots: DataFrame
) -> DataFrame:
    """Return the members of the given roots' groups, with ``blocks`` and ``is_settled`` (has one of those roots)."""
    return (
        _resolve_member_roots(first)
        .join(dominant_roots.select("group"), "group", "semi")
        .join(dominant_roots, ["group", "root"], "left")
        .select(
            "group", "node", "blocks", F.col("main").isNotNull().alias("is_settled")
        )
        .join(members, ["group", "node"])
    )


def _filter_by_overlap_bound(
    flagged_members: DataFrame, sets: DataFrame, share: Fraction
) -> DataFrame:
    """Keep members that share enough values with the opposite side to match, assuming its smallest set size."""
    is_settled = F.col("is_settled")
    shared_count = F.col("common")
    member_values = flagged_members.join(sets, "node").select(
        "group", "node", "is_settled", F.explode("values").alias("value")
    )
    value_presence = member_values.groupBy("group", "value").agg(
        (F.bool_or(is_settled) & F.bool_or(~is_settled)).alias("by_both")
    )
    shared_values = member_values.join(
        repartition_for_skew_join(value_presence.filter("by_both")),
        ["group", "value"],
        "semi",
    )
    opposite_min_sizes = flagged_members.groupBy(
        "group", (~is_settled).alias("is_settled")
    ).agg(F.min("size").alias("smallest"))
    return (
        flagged_members.join(
            shared_values.groupBy("group", "node").agg(F.count("*").alias("common")),
            ["group", "node"],
        )
        .join(repartition_for_skew_join(opposite_min_sizes), ["group", "is_settled"])
        .filter(
            shared_count * share.denominator
            >= (F.col("size") + F.greatest("smallest", shared_count)) * share.numerator
        )
        .select(*flagged_members.columns)
    )


def _size_aggregates() -> list[Column]:
    return [F.count("*").alias("sets"), F.sum("size").alias("values")]


def _required_block_count(sets: Column, values: Column, block_sets: int) -> Column:
    return F.least(
        sets, F.ceil(F.greatest(sets / block_sets, values / MAX_VALUES_PER_BLOCK))
    )


def _node_hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_buckets)


def _plan_blocks_and_anchors(members: DataFrame, block_sets: int) -> DataFrame:
    metrics = ("typicality", "margin")
    top_node_aggs = [
        F.max(F.struct(metric, "node")).alias(metric) for metric in metrics
    ]
    buckets = members.groupBy(
        "group", _node_hash_bucket(F.lit(NUM_SAMPLED_ANCHORS))
    ).agg(F.min("node").alias("drawn"), *top_node_aggs, *_size_aggregates())
    anchors = F.array_union(
        F.collect_list("drawn"), F.array(*[F.max(metric)["node"] for metric in metrics])
    )
    num_blocks = _required_block_count(F.sum("sets"), F.sum("values"), block_sets)
    return buckets.groupBy("group").agg(
        num_blocks.alias("blocks"), anchors.alias("anchors")
    )


def _compute_block_loads_by_margin(
    flagged_members: DataFrame, block_sets: int, materialize: Materializer
) -> DataFrame:
    """Compute the block capacity used by ``open`` and ``settled`` members for each group and margin.

    ``*_through`` is the running total including all larger margins. ``*_reach`` is the total over all margins whose sum
    with this one is non-negative. The window has one row per distinct margin rather than one per member.
    """
    load = F.least(
        F.greatest("size", F.lit(MAX_VALUES_PER_BLOCK // block_sets)),
        F.lit(MAX_VALUES_PER_BLOCK),
    )
    margin = F.col("margin")
    side_filters = {"open": ~F.col("is_settled"), "settled": F.col("is_settled")}
    loads = flagged_members.select(
        "group",
        margin,
        *[
            F.when(condition, load).otherwise(0).alias(side)
            for side, condition in side_filters.items()
        ],
    )
    negated_margins = flagged_members.select(
        "group", -margin, *[F.lit(0) for _ in side_filters]
    )
    cumulative_window = Window.partitionBy("group").orderBy(margin.desc())
    cumulative_loads = materialize(
        loads.union(negated_margins)
        .groupBy("group", "margin")
        .agg(*[F.sum(side).alias(side) for side in side_filters])
        .withColumns(
            {
                f"{side}_through": F.sum(side).over(cumulative_window)
                for side in side_filters
            }
        )
    )
    candidate_loads = cumulative_loads.selectExpr(
        "group",
        "-margin AS margin",
        *[f"{side}_through AS {side}_reach" for side in side_filters],
    )
    return repartition_for_skew_join(
        cumulative_loads.join(candidate_loads, ["group", "margin"])
    )


def _roots_in_tiles(
    placed: DataFrame, sets: DataFrame, test: LinkPredicate
) -> DataFrame:
    def find_tile_roots(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        tile_sets = PackedSets.of(tile["values"].combine_chunks())
        roots = nodes[
            find_component_roots(
                tile_sets, test, np.lexsort((nodes, ~tile["is_anchor"].to_numpy()))
            )
        ]
        return (
            tile.drop_columns(["tile", "values"])
            .append_column("size", [tile_sets.sizes])
            .append_column("root", [roots])
        )

    tiles = placed.join(sets, "node").groupBy("group", "tile")
    return tiles.applyInArrow(
        find_tile_roots,
        "node long, group long, blocks long, is_anchor boolean, size long, root long",
    )
