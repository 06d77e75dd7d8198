"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997).

1. A single hash function maps a text's word shingles to 64-bit values, and the k smallest form its sketch. Texts with
   identical shingle sets are collapsed into one node.
2. An inverted index on the sketch values groups overlapping sketches. Similar sketches share most of their values, so
   each is indexed only under its rarest ones (prefix filtering), which keeps boilerplate from grouping unrelated texts.
3. Within a posting list, two texts are a candidate pair if enough of the k smallest values of their union occur in
   both. The connected components of the candidate pairs form candidate clusters.
4. Within a candidate cluster, links are verified with the exact Jaccard similarity of the full shingle sets.

Values unique to one text lower the similarity of every pair that includes it. Steps 3 and 4 each use them to compute a
margin per text, and pairs whose margins sum to less than zero can be pruned without a comparison.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.arrays import (
    distinct,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    iter_text_slices,
)
from demandcast.llm.components import find_connected_components
from demandcast.llm.group_links import (
    MAX_SETS_PER_BLOCK,
    PackedSets,
    filter_large_groups,
    find_candidate_links,
    find_exact_links,
)
from demandcast.llm.relations import (
    Materializer,
    broadcast_if_small,
    document_key,
    join_on_document_key,
    scratch_tables,
    repartition_for_skew_join,
    sanitized_text,
    with_arrow_columns,
)
from demandcast.llm.words import WordSpans
from demandcast.sources.folders import stage


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking texts whose shingles of ``shingle_words`` words have Jaccard similarity >= ``threshold``.

    The sketch filter misses such a pair with probability at most ``miss_rate``. ``block_sets`` only affects how the
    work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_rate: float = 1e-7
    block_sets: int = MAX_SETS_PER_BLOCK

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.least_hits < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and be high enough for the sketch size and miss rate"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, parsed from its decimal representation."""
        return Fraction(str(self.threshold)).limit_denominator(1_000_000)

    @property
    def least_hits(self) -> int:
        """The minimum number of shared values in a full union sketch: the binomial quantile at the miss rate."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, hits) * p**hits * (1 - p) ** (k - hits) for hits in range(k)
        )
        return sum(probability <= self.miss_rate for probability in cdf)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Texts are read in full and split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size is
    one shingle. A null text or one without words has no shingles and is never linked. The threshold is inclusive. Links
    depend only on the text, so each duplicate row or id gets its own result, and a null id is kept only if all ids in
    its component are null. Other columns are ignored, and empty input returns no rows.
    """
    return _label_components(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per component. The columns are unchanged."""
    labelled_df = _label_components(documents, similarity)
    kept_df = labelled_df.filter("kept")
    tied_components = repartition_for_skew_join(
        kept_df.groupBy("component").count().filter(F.col("count") > 1)
    )
    tied_keys = stage(
        kept_df.join(tied_components, "component", "semi")
        .select("doc_id", "key", "component")
        .distinct()
    )
    excluded_keys = (
        labelled_df.filter(~F.col("kept"))
        .select("doc_id", "key")
        .distinct()
        .unionByName(tied_keys.drop("component"))
    )
    deduped_df = join_on_document_key(documents, excluded_keys, "anti")
    if not tied_keys.isEmpty():
        min_hash_record = F.min_by(
            "record", F.xxhash64(F.col("record").cast("string"))
        ).alias("record")
        deduped_df = deduped_df.union(
            join_on_document_key(documents, tied_keys, "inner")
            .groupBy("component")
            .agg(min_hash_record)
            .select("record")
        )
    return deduped_df.select("record.*")


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordSpans.split(pc.ascii_lower(texts))
    padded = words.framed(words.hashes(), [], [0] * shingle_size)
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * 0x9E3779B97F4A7C15 + padded[offset : offset + len(hashes)]
    hashes = mix64(hashes).view(np.int64)
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    return [
        distinct(hashes[start : start + count])
        for start, count in zip(lengths_to_offsets(words.counts + shingle_size), counts)
    ]


def passes_estimate(
    sketches: PackedSets,
    own: int,
    others: np.ndarray,
    overlaps: np.ndarray,
    size: int,
    least_hits: int,
) -> np.ndarray:
    """Check, for each pair of sketches, whether enough of the ``size`` smallest values of their union occur in both."""
    required_hits = (
        least_hits
        * np.minimum(sketches.sizes[own] + sketches.sizes[others] - overlaps, size)
        / size
    )
    passes = overlaps >= required_hits
    if passes.any():
        own_values = sketches.take([own])
        other_values = sketches.take(others[passes])
        other_sizes = sketches.sizes[others[passes]]
        own_ranks = own_values.searchsorted(other_values)
        is_shared = own_values.take(own_ranks, mode="clip") == other_values
        shared_ranks = lengths_to_offsets(is_shared)[:-1]
        shared_ranks = shared_ranks - shared_ranks[
            lengths_to_offsets(other_sizes)[:-1]
        ].repeat(other_sizes)
        is_hit = is_shared & (
            segment_positions(other_sizes) + own_ranks - shared_ranks < size
        )
        passes[passes] = (
            np.bincount(segment_ids(other_sizes), is_hit) >= required_hits[passes]
        )
    return passes


def is_similar(
    sets: PackedSets,
    own: int,
    others: np.ndarray,
    overlaps: np.ndarray,
    ratio: Fraction,
) -> np.ndarray:
    """Check whether each pair's Jaccard similarity is at least ``ratio``, using integer arithmetic."""
    return ratio.denominator * overlaps >= ratio.numerator * (
        sets.sizes[own] + sets.sizes[others] - overlaps
    )


def _label_components(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the public columns plus each row's ``key`` and numeric ``component``, which is null without shingles."""
    with scratch_tables() as materialize:
        sketched_df = materialize(
            _compute_sketches(documents, similarity).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        by_digest = sketched_df.filter(F.col("n_shingles") > 0).groupBy("digest")
        distinct_sets = materialize(
            by_digest.agg(
                F.min("node").alias("node"), F.min("doc_id").alias("least_id")
            )
        )

        def filter_by_nodes(nodes: DataFrame) -> DataFrame:
            return sketched_df.join(
                broadcast_if_small(nodes.select("node")), "node", "semi"
            )

        postings = materialize(
            _build_inverted_index(
                filter_by_nodes(distinct_sets), similarity, materialize
            )
        )
        indexed_nodes = postings.select("node", "typicality").distinct()
        sketches = materialize(
            filter_by_nodes(indexed_nodes).select(
                "node", F.col("sketch").alias("values")
            )
        )
        sketch_filter = partial(
            passes_estimate,
            size=similarity.sketch_size,
            least_hits=similarity.least_hits,
        )
        candidates = find_candidate_links(
            postings, sketches, sketch_filter, materialize, similarity.block_sets
        )

        clusters = (
            find_connected_components(candidates, materialize)
            .join(sketched_df, "node")
            .join(indexed_nodes, "node")
        )
        members = materialize(
            clusters.selectExpr(
                "root AS group",
                "node",
                "n_shingles AS size",
                "typicality",
                "doc_id",
                "key",
            )
        )
        full_sets = materialize(
            _compute_full_shingle_sets(documents, members, similarity.shingle_words)
        )
        members_with_margins = materialize(
            _with_exact_margins(members, full_sets, similarity)
        )
        exact_filter = partial(is_similar, ratio=similarity.ratio)
        min_overlap_ratio = similarity.ratio / (1 + similarity.ratio)
        links = find_exact_links(
            members_with_margins,
            full_sets,
            exact_filter,
            min_overlap_ratio,
            materialize,
            similarity.block_sets,
        )

        sets_with_roots = distinct_sets.join(
            find_connected_components(links, materialize), "node", "left"
        )
        components = materialize(
            sets_with_roots.select(
                "digest", "least_id", F.coalesce("root", "node").alias("component")
            )
        )
        named_components = components.join(
            repartition_for_skew_join(
                components.groupBy("component").agg(F.min("least_id").alias("name"))
            ),
            "component",
        )
        component_id = F.coalesce("name", "doc_id")
        label_cols = [
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        ]
        return stage(
            sketched_df.join(named_components, "digest", "left").select(
                "doc_id", "n_shingles", *label_cols, "key", "component"
            )
        )


def _compute_sketches(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    shingle_size = similarity.shingle_words
    sketch_size = similarity.sketch_size

    def sketch_batches(arrays: Iterator[pa.Array]) -> Iterator[list]:
        for texts in iter_text_slices(arrays):
            sets = compute_shingle_sets(texts, shingle_size)
            sizes = np.array([len(values) for values in sets])
            digests = pa.array(
                [hashlib.sha256(values).digest()[:16] for values in sets]
            )
            yield [
                sizes,
                digests,
                to_list_array(
                    np.concatenate([values[:sketch_size] for values in sets]),
                    sizes.clip(max=sketch_size),
                ),
            ]

    texts_df = documents.select("doc_id", document_key(), "text")
    sketched_df = with_arrow_columns(
        texts_df,
        sanitized_text(),
        "n_shingles long, digest binary, sketch array<long>",
        sketch_batches,
    )
    return sketched_df.drop("text")


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilaritySettings, materialize: Materializer
) -> DataFrame:
    """Build the posting lists, one row per member, in the schema that :func:`find_candidate_links` expects.

    A sketch that must share m of its s values with a match shares one of its s - m + 1 rarest, and that value is among
    the match's rarest too. Short texts and their matches fit entirely in their sketches, so m is exact for them.

    Values unique to a sketch that sort before its last required hit are misses in every estimate. Its ``margin`` is the
    misses allowed per pair minus twice that count. Its ``typicality`` is the mean document frequency of its values.

    Near duplicates produce dozens of posting lists with almost the same members, so lists with the same minimum member
    hash are merged. No pair is lost, and two lists merge only with a probability equal to their Jaccard similarity.
    """
    sketch_size, (numerator, denominator) = (
        similarity.sketch_size,
        similarity.ratio.as_integer_ratio(),
    )
    entries = sketches.select(
        "node",
        F.size("sketch").alias("size"),
        F.posexplode("sketch").alias("place", "group"),
    )
    shared_values = materialize(
        entries.groupBy("group").count().filter(F.col("count") > 1)
    )
    min_overlap = F.when(
        F.col("size") * denominator < sketch_size * numerator,
        F.ceil(F.col("size") * numerator / denominator),
    ).otherwise(F.ceil(F.col("size") * similarity.least_hits / sketch_size))
    node_window = Window.partitionBy("node")
    shared_rank = F.row_number().over(node_window.orderBy("place")) - 1
    misses = F.max(
        F.when(
            F.col("shared_below") < similarity.least_hits,
            F.expr("place - shared_below"),
        )
    ).over(node_window)
    postings = materialize(
        entries.join(shared_values, "group")
        .withColumn("shared_below", shared_rank)
        .withColumn("margin", sketch_size - similarity.least_hits - 2 * misses)
        .withColumn("typicality", F.sum("count").over(node_window) / F.col("size"))
        .withColumn(
            "commonness",
            F.row_number().over(node_window.orderBy(F.desc("count"), F.desc("group"))),
        )
        .filter(F.col("commonness") >= min_overlap)
        .select("group", "node", "size", "margin", "typicality")
    )
    group_stats = postings.groupBy("group").agg(
        F.count("*").alias("members"), F.min(F.xxhash64("node")).alias("merged")
    )
    merged_postings = postings.join(
        repartition_for_skew_join(group_stats.filter(F.col("members") > 1)), "group"
    )
    return merged_postings.selectExpr(
        "merged AS group", "node", "size", "margin", "typicality"
    ).distinct()


def _with_exact_margins(
    members: DataFrame, full_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add ``margin``: the number of values a set could share, minus 2t / (1 + t) of its size, rounded up.

    Two sets with similarity t share t / (1 + t) of the sum of their sizes, so their margins sum to at least zero.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    large_group_nodes = broadcast_if_small(
        filter_large_groups(members, similarity.block_sets).select("node")
    )
    values_df = full_sets.join(large_group_nodes, "node", "semi").select(
        "node", F.explode("values").alias("value")
    )
    value_counts = values_df.groupBy("value").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        value_counts.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    margin = F.expr(
        f"size - coalesce(private, 0) - size * {2 * numerator} div {numerator + denominator}"
    )
    return members.join(unique_counts, "node", "left").select(
        "group", "node", "size", "typicality", margin.alias("margin")
    )


def _compute_full_shingle_sets(
    documents: DataFrame, members: DataFrame, shingle_size: int
) -> DataFrame:
    def shingle_batches(arrays: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in iter_text_slices(arrays):
            yield [
                pa.array(
                    compute_shingle_sets(texts, shingle_size), pa.list_(pa.int64())
                )
            ]

    matched_df = join_on_document_key(
        documents.select("doc_id", "text"),
        members.select("doc_id", "key", "node"),
        "inner",
    )
    texts_df = matched_df.select("node", "record.text").distinct()
    return with_arrow_columns(
        texts_df, sanitized_text(), "values array<long>", shingle_batches
    ).drop("text")
