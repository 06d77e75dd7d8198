"""Dictionary-encode a corpus by word frequency rank, so texts can be shuffled at about two bytes per token."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.literals import array_literal
from demandcast.llm.arrays import (
    compress_matrix,
    decompress_matrix,
    to_list_array,
    lengths_to_offsets,
    iter_partial_counts,
    iter_text_slices,
)
from demandcast.llm.relations import Materializer, count_by_key, sanitized_text
from demandcast.llm.words import WordSpans
from demandcast.sources.folders import stage, staged

UNKNOWN, START, FIRST_WORD = 0, 1, 2

# Texts are encoded in blocks of about this size.
BLOCK_BYTES = 4 << 20

_START_KEY, _END_KEY = 1, 2


@dataclass(frozen=True)
class SymbolCounts:
    """Run-length encoded symbol counts. A corpus of n tokens has at most sqrt(2n) runs of equal counts."""

    firsts: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct_tokens: int

    @property
    def size(self) -> int:
        """The number of symbols."""
        return FIRST_WORD + self.distinct_tokens

    def of(self, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's count. The count of ``START`` is the number of texts."""
        return self.counts[self.firsts.searchsorted(symbols, "right") - 1]

    def first_below(self, count: int) -> int:
        """Return the first symbol ID from which all words occur fewer than ``count`` times."""
        return self.firsts[FIRST_WORD:].min(
            initial=self.size, where=self.counts[FIRST_WORD:] < count
        )


@dataclass(frozen=True)
class Lexicon:
    """A lookup table of each token's ``key``, ``count`` and ``symbol``, and the minimum count for broadcasting."""

    words: DataFrame
    counts: SymbolCounts
    least_broadcast: float

    @property
    def rare_words(self) -> DataFrame:
        """The words below the broadcast threshold, whose symbols are looked up with a join."""
        return self.words.where(F.col("count") < self.least_broadcast)

    def spell(self, documents: DataFrame, materialize: Materializer) -> DataFrame:
        """Encode documents as one row per ``block`` of whole texts, with ``doc_ids`` and compressed ``symbols``.

        Start and end markers are included. Rare words are deduplicated within each block, so the join has no hot key.
        """
        broadcast_words = (
            self.words.where(F.col("count") >= self.least_broadcast)
            .toArrow()
            .sort_by("symbol")
        )
        common_index = pd.Index(
            np.append(_START_KEY, broadcast_words["key"].to_numpy())
        )
        first_rare_symbol = START + len(common_index)

        def encode_common_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches, BLOCK_BYTES):
                keys = _token_keys(batch, [_START_KEY])
                symbols = START + common_index.get_indexer(keys)
                is_rare = symbols == UNKNOWN
                rare_keys, rare_indices = np.unique(keys[is_rare], return_inverse=True)
                symbols[is_rare] = first_rare_symbol + rare_indices
                doc_ids = to_list_array(batch["doc_id"], [len(batch)])
                lookup_keys = to_list_array(rare_keys, [len(rare_keys)])
                yield pa.record_batch(
                    {
                        "doc_ids": doc_ids,
                        "symbols": [compress_matrix([symbols])],
                        "rare": lookup_keys,
                    }
                )

        def encode_rare_words(block: pa.Table, rare_symbols: pa.Table) -> pa.Table:
            (symbols,) = decompress_matrix(block["symbols"][0].as_py())
            symbol_map = np.arange(symbols.max() + 1)
            symbol_map[first_rare_symbol:] = UNKNOWN
            symbol_map[first_rare_symbol + rare_symbols["place"].to_numpy()] = (
                rare_symbols["symbol"].to_numpy()
            )
            return block.select(["block", "doc_ids"]).append_column(
                "symbols", [[compress_matrix([symbol_map[symbols]])]]
            )

        base_schema = f"doc_ids array<{documents.schema['doc_id'].dataType.simpleString()}>, symbols binary"
        texts = documents.select("doc_id", sanitized_text().alias("text"))
        partially_encoded = texts.mapInArrow(
            encode_common_words, f"{base_schema}, rare array<long>"
        )
        with staged(
            partially_encoded.withColumn("block", F.monotonically_increasing_id())
        ) as blocks:
            rare_symbols = (
                blocks.select(
                    F.col("block").alias("asker"),
                    F.posexplode("rare").alias("place", "key"),
                )
                .join(self.rare_words.hint("merge"), "key")
                .select("asker", "place", "symbol")
            )
            cogrouped = (
                blocks.drop("rare")
                .groupBy("block")
                .cogroup(rare_symbols.groupBy("asker"))
            )
            return materialize(
                cogrouped.applyInArrow(encode_rare_words, f"block long, {base_schema}")
            )


def build_lexicon(documents: DataFrame, min_broadcast_fraction: float) -> Lexicon:
    """Count the tokens of all full texts and assign their symbol IDs.

    Tokens that make up at least ``min_broadcast_fraction`` of the corpus will be broadcast.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_partial_counts(
            _token_keys(batch, []) for batch in iter_text_slices(batches)
        )

    with staged(
        count_by_key(documents.select(sanitized_text().alias("text")), count_tokens)
    ) as token_counts:
        words = _assign_symbol_ids(token_counts)
    run_aggs = (
        F.min("symbol").alias("first"),
        F.count("*").alias("words"),
        F.max(F.col("key") == _END_KEY).alias("end"),
    )
    runs = sorted(words.groupBy("count").agg(*run_aggs).collect(), reverse=True)
    counts = SymbolCounts(
        np.array([UNKNOWN, START, *(run.first for run in runs)]),
        np.array(
            [
                0,
                sum(run["count"] for run in runs if run.end),
                *(run["count"] for run in runs),
            ]
        ),
        sum(run["count"] * run.words for run in runs),
        sum(run.words for run in runs),
    )
    return Lexicon(words, counts, min_broadcast_fraction * counts.tokens)


def _token_keys(batch: pa.RecordBatch, prefix_keys: list[int]) -> np.ndarray:
    words = WordSpans.split(pc.ascii_lower(batch["text"]))
    return words.framed(words.hashes().view(np.int64), prefix_keys, [_END_KEY])


def _assign_symbol_ids(words: DataFrame) -> DataFrame:
    """Assign each word a ``symbol`` ID by descending count. Each range partition is numbered by its own task."""
    sort_keys = F.desc("count"), F.asc("key")
    sorted_words = words.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ranked = stage(
        sorted_words.withColumns(
            {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = ranked.groupBy("part").agg(F.count("*"), F.min("row")).collect()
    sizes, first_row_ids = np.zeros(
        (2, 1 + max((row.part for row in partition_stats), default=0)), np.int64
    )
    for partition_id, size, first_row_id in partition_stats:
        sizes[partition_id], first_row_ids[partition_id] = size, first_row_id
    partition_offsets = array_literal(
        (FIRST_WORD + lengths_to_offsets(sizes)[:-1] - first_row_ids).tolist(), "bigint"
    )
    return ranked.select(
        "key",
        "count",
        (F.col("row") + partition_offsets[F.col("part")]).alias("symbol"),
    )
