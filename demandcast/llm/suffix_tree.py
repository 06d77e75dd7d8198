"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A token's probability is
conditioned on the longest matching context in the tree and interpolated with its probability under that context's
suffix.

A context is a candidate if it occurs at least twice. It is retained, with all its continuations, if their distribution
diverges from that of its suffix or if a longer retained context depends on it.

A context and its suffixes end in the same word, so that word is the shard key. Each token is shuffled once to build all
levels and once for scoring. Hot contexts, which are too frequent for one shard, form the trunk. Their branches are
spread across several shards, and the trunk's counts are replicated to each: at most one count per distinct token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm import branches
from demandcast.llm.arrays import (
    compress_matrix,
    decompress_matrix,
    segment_positions,
    slice_by_size,
    iter_partial_counts,
)
from demandcast.llm.branches import PSEUDO_COUNT, Level, TreeSettings
from demandcast.llm.lexicon import START, UNKNOWN, Lexicon, SymbolCounts, build_lexicon
from demandcast.llm.relations import scratch_tables, short_lived_shuffles, count_by_key
from demandcast.sources.folders import stage

# Words with at least this relative frequency are broadcast (at most a million can qualify).
BROADCAST_MIN_FREQUENCY = 1e-6

TOKENS_PER_SHARD = 1 << 20
MIN_SHARDS = 16

# Gains are rounded to multiples of this value so that sums don't depend on summation order.
_FIXED_POINT_SCALE = 2.0**-36

# Bytes of compressed windows that a shard scores per batch.
_REQUEST_BYTES = 4 << 20

_ENTRY_SCHEMA = "key long, kind string, length int, count long, weight double"
_PACKET_SCHEMA = "shard long, block long, windows binary"
_LEVEL_SCHEMA = "shard long, length long, contexts binary, continuations binary, retained array<long>"


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning of a tree across shards. ``trunk`` holds the keys of contexts seen more than ``crowd`` times."""

    words: SymbolCounts
    settings: TreeSettings
    shards: int
    crowd: int
    trunk: np.ndarray

    def windows(
        self, blocks: Iterator[pa.RecordBatch], trunk_only: bool = False
    ) -> Iterator[tuple]:
        """Yield each block's id, token windows and the windows' text indices.

        With ``trunk_only``, include only windows whose last context word is in the trunk.
        """
        symbol_limit = (
            self.words.first_below(self.crowd + 1) if trunk_only else self.words.size
        )
        for batch in blocks:
            for block_id, symbols in zip(batch["block"].to_pylist(), batch["symbols"]):
                yield block_id, *branches.build_windows(
                    decompress_matrix(symbols.as_py())[0],
                    symbol_limit,
                    self.words,
                    self.settings,
                )

    def parts(self, windows: np.ndarray) -> np.ndarray:
        """Return, per window, how many consecutive shards hold the contexts ending in its last context word."""
        return np.clip(-(-self.words.of(windows[1]) // self.crowd), 1, self.shards)

    def shard(self, windows: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Return each window's shard id: the hash of its last context word, offset by ``salt``."""
        return (branches.longer_keys(windows[1], 0) % self.shards + salt) % self.shards

    def route(
        self, windows: np.ndarray, block_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's shard id and the length of its longest context in the trunk."""
        keys = branches.hash_contexts(windows)
        trunk_lengths = np.zeros(keys.shape[1], np.int64)
        active_indices = np.arange(keys.shape[1])
        for level_keys in keys:
            active_indices = active_indices[
                np.isin(level_keys[active_indices], self.trunk)
            ]
            trunk_lengths[active_indices] += 1
        hot_indices = np.flatnonzero(trunk_lengths)
        salt = np.zeros_like(trunk_lengths)
        # Any replica can score a window that lies entirely in the trunk, so spread those windows by block id.
        keys[-1, active_indices] += block_id
        branch_keys = keys[
            np.minimum(trunk_lengths[hot_indices], len(keys) - 1), hot_indices
        ]
        salt[hot_indices] = branches.longer_keys(branch_keys, 0) % self.parts(
            windows[:2, hot_indices]
        )
        return self.shard(windows, salt), trunk_lengths


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted tree: its lexicon and one row per shard and level. ``dropped`` holds the pruned trunk contexts."""

    lexicon: Lexicon
    layout: ShardLayout
    levels: DataFrame
    dropped: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of tokens in the training data."""
        return self.lexicon.counts.tokens

    @property
    def distinct_tokens(self) -> int:
        """The number of distinct tokens in the training data."""
        return self.lexicon.counts.distinct_tokens

    @property
    def rare_words(self) -> DataFrame:
        """The words that are looked up with a join rather than broadcast."""
        return self.lexicon.rare_words

    @property
    def entries(self) -> DataFrame:
        """The tree as a DataFrame with one row per word, context and continuation, as indicated by ``kind``.

        Each entry has its n-gram's ``key``, ``length`` and ``count``, and the ``weight`` it adds to a text's log10
        probability.
        """
        word_entries = self.lexicon.words.selectExpr(
            "symbol AS key",
            "'word' AS kind",
            "1 AS length",
            "count",
            f"log10(1 + count / {PSEUDO_COUNT}D) AS weight",
        )
        layout, dropped = self.layout, self.dropped
        shard_entries = self.levels.groupBy("shard").applyInArrow(
            lambda shard: _build_shard_entries(layout, dropped, shard), _ENTRY_SCHEMA
        )
        return word_entries.union(shard_entries.distinct())

    def score(self, documents: DataFrame) -> DataFrame:
        """Score the full text of each document.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``. ``score`` is the
        text's log10 probability, and ``base_score`` is its log10 probability under the smoothed unigram counts alone.
        ``n_known`` counts the tokens seen in training. Null or empty text has only the end-of-text token. Every row
        gets its own result, even with a null or duplicate id. Extra columns are ignored, and empty input returns no
        rows.
        """
        layout = self.layout
        id_type = documents.schema["doc_id"].dataType.simpleString()
        normalizer = self.tokens / PSEUDO_COUNT + self.distinct_tokens + 1
        with short_lived_shuffles(
            documents.sparkSession
        ), scratch_tables() as materialize:
            blocks = self.lexicon.spell(documents, materialize)
            gains = materialize(
                blocks.drop("doc_ids")
                .mapInArrow(
                    partial(_build_shard_requests, layout, self.dropped), _PACKET_SCHEMA
                )
                .groupBy("shard")
                .cogroup(self.levels.groupBy("shard"))
                .applyInArrow(
                    lambda requests, shard: _score_shard_requests(
                        layout, requests, shard
                    ),
                    "block long, gains binary",
                )
                .groupBy("block")
                .applyInArrow(_sum_gains_by_text, "block long, place long, gain double")
            )
            unigram_stats = blocks.mapInArrow(
                partial(_count_words, layout.words),
                f"block long, place long, doc_id {id_type}, n_tokens long, n_known long, base double",
            )
            unnormalized_score = F.col("base") + F.coalesce("gain", F.lit(0.0))
            return stage(
                unigram_stats.join(gains, ["block", "place"], "left").select(
                    "doc_id",
                    "n_tokens",
                    "n_known",
                    F.lit(self.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * math.log10(normalizer)).alias(
                        "base_score"
                    ),
                    # Even a tree trained on no data has two possible outcomes: a word or the end-of-text token.
                    (
                        unnormalized_score
                        - F.col("n_tokens") * math.log10(max(normalizer, 2))
                    ).alias("score"),
                )
            )


def fit_suffix_tree(
    documents: DataFrame,
    settings: TreeSettings = TreeSettings(),
    broadcast_share: float = BROADCAST_MIN_FREQUENCY,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> SuffixTreeModel:
    """Fit a suffix tree on the full text of all documents.

    Null text is treated as empty, duplicates are counted each time, and words are identified by hash.

    ``broadcast_share`` controls which words are joined rather than broadcast, and ``shard_tokens`` sets how many tokens
    each task builds its branches from. Neither affects the results.
    """
    if (
        settings.depth < 0
        or min(settings.smoothing, broadcast_share, shard_tokens) <= 0
    ):
        raise ValueError(
            "the depth must not be negative; smoothing, broadcast_share and shard_tokens must be positive"
        )
    with short_lived_shuffles(documents.sparkSession), scratch_tables() as materialize:
        lexicon = build_lexicon(documents, broadcast_share)
        blocks = lexicon.spell(
            documents.select(F.lit(0).alias("doc_id"), "text"), materialize
        ).drop("doc_ids")
        blocks = blocks.filter(F.lit(settings.depth > 0))
        layout = _plan_shard_layout(blocks, lexicon.counts, settings, shard_tokens)
        packets = blocks.mapInArrow(
            partial(_route_branch_windows, layout), _PACKET_SCHEMA
        )
        if settings.depth and len(layout.trunk):
            packets = packets.union(
                materialize(_replicate_trunk_counts(blocks, layout))
            )
        levels = stage(
            packets.groupBy("shard").applyInArrow(
                lambda shard: _build_shard_levels(layout, shard), _LEVEL_SCHEMA
            )
        )
    retained_keys = (
        levels.select(F.explode("retained")).distinct().toArrow()[0].to_numpy()
    )
    return SuffixTreeModel(
        lexicon,
        layout,
        levels.drop("retained"),
        np.setdiff1d(layout.trunk, retained_keys),
    )


def _plan_shard_layout(
    blocks: DataFrame, words: SymbolCounts, settings: TreeSettings, shard_tokens: int
) -> ShardLayout:
    """Find the trunk one context length at a time. It has at most about two contexts of each length per shard."""
    num_shards = max(MIN_SHARDS, math.ceil(words.tokens / shard_tokens))
    layout = ShardLayout(
        words, settings, num_shards, math.ceil(shard_tokens / 2), np.zeros(0, np.int64)
    )
    frequent_symbols = np.arange(words.first_below(layout.crowd + 1))
    hot_keys = frequent_symbols[words.of(frequent_symbols) > layout.crowd]
    layout = replace(layout, trunk=hot_keys)
    for length in range(2, settings.depth + 1):
        if len(hot_keys):
            counts = count_by_key(
                blocks, partial(_count_trunk_extensions, layout, length)
            )
            hot_keys = (
                counts.filter(F.col("count") > layout.crowd).toArrow()["key"].to_numpy()
            )
            layout = replace(layout, trunk=np.append(layout.trunk, hot_keys))
    return layout


def _count_trunk_extensions(
    layout: ShardLayout, length: int, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the locally frequent contexts of the given length whose suffix is in the trunk.

    The totals undercount by less than a quarter of ``layout.crowd``. They only affect how windows are routed to shards.
    """

    def get_extension_keys(windows: np.ndarray) -> np.ndarray:
        *_, suffix_keys, keys = branches.hash_contexts(windows[: length + 1])
        return keys[np.isin(suffix_keys, layout.trunk) & (windows[length] != UNKNOWN)]

    for partial_counts in iter_partial_counts(
        get_extension_keys(windows)
        for _, windows, _ in layout.windows(blocks, trunk_only=True)
    ):
        counts = partial_counts["count"].to_numpy()
        yield partial_counts.filter(
            pa.array(counts / counts.sum() >= layout.crowd / layout.words.tokens / 4)
        )


def _replicate_trunk_counts(blocks: DataFrame, layout: ShardLayout) -> DataFrame:
    """Count windows truncated to their trunk context, and replicate the totals to every shard that needs them."""
    num_buckets = max(MIN_SHARDS, layout.shards // 4)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, windows, _ in layout.windows(batches, trunk_only=True):
            _, trunk_lengths = layout.route(windows, block_id)
            truncated = np.where(
                np.arange(len(windows))[:, None] <= trunk_lengths, windows, UNKNOWN
            )
            window_counts = _added_up(
                np.vstack([truncated, np.ones_like(trunk_lengths)]).compress(
                    trunk_lengths > 0, axis=1
                )
            )
            yield from _encode_packets(
                window_counts,
                reduce(branches.longer_keys, window_counts[:-1]) % num_buckets,
                block_id,
            )

    def replicate_totals(bucket: pa.Table) -> pa.Table:
        totals = _added_up(_decode_packets(bucket["windows"]))
        num_replicas = layout.parts(totals)
        replicas = np.vstack([totals, np.zeros_like(num_replicas)]).repeat(
            num_replicas, axis=1
        )
        return pa.Table.from_batches(
            _encode_packets(
                replicas, layout.shard(replicas, segment_positions(num_replicas)), 0
            )
        )

    return (
        blocks.mapInArrow(count_partition, _PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(replicate_totals, _PACKET_SCHEMA)
    )


def _added_up(window_counts: np.ndarray) -> np.ndarray:
    """Group identical windows (matrix columns) and sum their counts, which are stored in the last row."""
    *key_columns, count_column = columns = [str(i) for i in range(len(window_counts))]
    totals = (
        pa.table(list(window_counts), columns)
        .group_by(key_columns, use_threads=False)
        .aggregate([(count_column, "sum")])
    )
    return np.array(
        [totals[name].to_numpy() for name in [*key_columns, f"{count_column}_sum"]]
    )


def _decode_packets(packets: pa.ChunkedArray) -> np.ndarray:
    return np.hstack([decompress_matrix(packet.as_py()) for packet in packets])


def _encode_packets(
    matrix: np.ndarray, shard_ids: np.ndarray, block_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with one row per destination shard, holding the compressed ``matrix`` columns routed to it."""
    if len(shard_ids):
        shard_sizes = np.bincount(shard_ids)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(len(shard_sizes))), kind="stable"
        )
        nonempty_shards = np.flatnonzero(shard_sizes)
        payloads = [
            compress_matrix(matrix.take(indices, axis=1))
            for indices in np.split(order, np.cumsum(shard_sizes[nonempty_shards])[:-1])
        ]
        yield pa.record_batch(
            {
                "shard": nonempty_shards,
                "block": np.full(len(nonempty_shards), block_id),
                "windows": payloads,
            }
        )


def _route_branch_windows(
    layout: ShardLayout, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, windows, _ in layout.windows(blocks):
        shard_ids, trunk_lengths = layout.route(windows, block_id)
        extends_past_trunk = (windows[1:] != UNKNOWN).sum(axis=0) > trunk_lengths
        branch_windows = np.vstack(
            [windows, np.ones_like(trunk_lengths), trunk_lengths]
        ).compress(extends_past_trunk, axis=1)
        yield from _encode_packets(
            branch_windows, shard_ids[extends_past_trunk], block_id
        )


def _build_shard_levels(layout: ShardLayout, packets: pa.Table) -> pa.Table:
    levels, retained_keys = zip(
        *branches.grow(
            _decode_packets(packets["windows"]),
            layout.trunk,
            layout.words,
            layout.settings,
        )
    )
    return pa.table(
        {
            "shard": [packets["shard"][0].as_py()] * len(levels),
            "length": 1 + np.arange(len(levels)),
            "contexts": [
                compress_matrix([np.diff(level.contexts, prepend=0)])
                for level in levels
            ],
            "continuations": [
                compress_matrix([np.diff(level.continuations, prepend=0), level.counts])
                for level in levels
            ],
            "retained": pa.array(retained_keys, pa.list_(pa.int64())),
        }
    )


def _load_weighted_levels(layout: ShardLayout, shard: pa.Table) -> list[tuple]:
    levels = []
    for row in shard.sort_by("length").to_pylist():
        deltas, counts = decompress_matrix(row["continuations"])
        levels.append(
            Level(
                np.cumsum(decompress_matrix(row["contexts"])), np.cumsum(deltas), counts
            )
        )
    return list(
        branches.compute_level_weights(levels, layout.words, layout.settings.smoothing)
    )


def _build_shard_requests(
    layout: ShardLayout, dropped: np.ndarray, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_id, windows, text_indices in layout.windows(blocks):
        shard_ids, _ = layout.route(windows, block_id)
        if len(dropped):
            windows[1:][np.isin(branches.hash_contexts(windows), dropped)] = UNKNOWN
        yield from _encode_packets(
            np.vstack([windows, text_indices]), shard_ids, block_id
        )


def _score_shard_requests(
    layout: ShardLayout, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return each request's text indices and their log-probability gains in this shard, bit-cast to int64."""
    levels = _load_weighted_levels(layout, shard)
    responses = []
    for chunk in slice_by_size(
        requests["windows"], pc.binary_length(requests["windows"]), _REQUEST_BYTES
    ):
        packets = [decompress_matrix(payload.as_py()) for payload in chunk]
        gains = (
            np.rint(
                branches.compute_log_prob_gains(
                    np.hstack(packets)[:-1], levels, layout.words.size
                )
                / _FIXED_POINT_SCALE
            )
            * _FIXED_POINT_SCALE
        )
        for packet, packet_gains in zip(
            packets, np.split(gains, np.cumsum([matrix.shape[1] for matrix in packets]))
        ):
            text_starts = np.flatnonzero(np.diff(packet[-1], prepend=-1))
            responses.append(
                compress_matrix(
                    [
                        packet[-1][text_starts],
                        np.add.reduceat(packet_gains, text_starts).view(np.int64),
                    ]
                )
            )
    return pa.table(
        {"block": requests["block"], "gains": pa.array(responses, pa.binary())}
    )


def _sum_gains_by_text(answers: pa.Table) -> pa.Table:
    text_indices, gain_bits = _decode_packets(answers["gains"])
    gains = np.bincount(text_indices, gain_bits.view(np.float64))
    block_id = answers["block"][0].as_py()
    return pa.table(
        {
            "block": np.full(len(gains), block_id),
            "place": np.arange(len(gains)),
            "gain": gains,
        }
    )


def _count_words(
    words: SymbolCounts, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        for block_id, doc_ids, compressed_symbols in zip(
            batch["block"].to_pylist(), batch["doc_ids"], batch["symbols"]
        ):
            (symbols,) = decompress_matrix(compressed_symbols.as_py())
            starts = np.flatnonzero(symbols == START)
            counts = words.of(symbols)
            counts[starts] = 0
            yield pa.record_batch(
                {
                    "block": np.full(len(starts), block_id),
                    "place": np.arange(len(starts)),
                    "doc_id": doc_ids.values,
                    "n_tokens": np.diff(starts, append=len(symbols)) - 1,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base": np.add.reduceat(
                        np.log10(1 + counts / PSEUDO_COUNT), starts
                    ),
                }
            )


def _build_shard_entries(
    layout: ShardLayout, dropped: np.ndarray, shard: pa.Table
) -> pa.Table:
    vocab_size, keys, tables = layout.words.size, np.zeros(1, np.int64), []

    def append_entries(
        kind: str,
        length: int,
        mask: np.ndarray,
        keys: np.ndarray,
        **columns: np.ndarray,
    ) -> None:
        constant_columns = {
            "kind": pa.repeat(kind, len(keys)),
            "length": np.full(len(keys), length, np.int32),
        }
        tables.append(
            pa.table({"key": keys, **constant_columns, **columns}).filter(
                pa.array(mask)
            )
        )

    for length, (level, backoffs, weights) in enumerate(
        _load_weighted_levels(layout, shard), 1
    ):
        keys = branches.longer_keys(
            keys[level.contexts // vocab_size], level.contexts % vocab_size
        )
        (context_indices, tokens), is_retained = np.divmod(
            level.continuations, vocab_size
        ), ~np.isin(keys, dropped)
        totals = np.bincount(context_indices, level.counts).astype(np.int64)
        continuation_keys = branches.longer_keys(keys[context_indices], tokens)
        append_entries(
            "context", length, is_retained, keys, count=totals, weight=backoffs
        )
        append_entries(
            "continuation",
            length + 1,
            is_retained[context_indices],
            continuation_keys,
            count=level.counts,
            weight=weights,
        )
    return pa.concat_tables(tables)
