"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained and applied using joins.

Tokens are whitespace-delimited words followed by an end marker. A rare word is replaced by its word shape: the classes
of its first and last characters, and whether it repeats the previous word. Each n-gram is packed into one integer, with
its most recent symbol in the lowest bits.

Counts are converted to one additive weight per n-gram: the log ratio of its word's probability to the backoff estimate,
plus the log of its own backoff weight as a context. A text's log probability is then the sum of the weights of all its
n-grams. N-grams are sharded by their last two words (Brants et al., 2007), so each token is sent to exactly one shard,
and no task or broadcast holds the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    compress_symbols,
    iter_partial_counts,
    iter_text_slices,
    decompress_symbols,
)
from demandcast.llm.relations import (
    Materializer,
    document_key,
    scratch_tables,
    count_by_key,
    sanitized_text,
)
from demandcast.llm.words import WordSpans
from demandcast.sources.folders import stage

# A word is rare below this relative frequency or count in training. The frequency caps the vocabulary at 20,000 words.
MIN_WORD_FREQUENCY = 5e-5
MIN_WORD_COUNT = 3

NGRAMS_PER_SHARD = 1 << 20
MIN_SHARDS = 16

# Each shard is replicated once per this many bytes of text, bounding the work even for the most frequent bigram.
STRIPE_BYTES = 1 << 30

# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

BEGIN, END, _FIRST_SHAPE = 1, 2, 3
_PACKING_BASE = 1 << 15

# Weights are fixed-point log10 values, so sums don't depend on the order of addition.
_FIXED_POINT_SCALE = 1e-9

_CHAR_CLASS_PREDICATES = (
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    b".".__eq__,
    b",".__eq__,
    bytes.isascii,
    bool,
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        [predicate(bytes([byte])) for predicate in _CHAR_CLASS_PREDICATES].index(True)
        for byte in range(256)
    ]
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASS_PREDICATES)
_FIRST_WORD_SYMBOL = _FIRST_SHAPE + 2 * _NUM_CHAR_CLASSES**3


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the in-vocabulary words, in descending order of frequency."""

    words: pd.Index

    @property
    def size(self) -> int:
        """The number of symbols that can be predicted."""
        return _FIRST_WORD_SYMBOL + len(self.words) - END

    def symbols(self, words: WordSpans) -> np.ndarray:
        """Map each word to its symbol ID, falling back to its shape's ID if it is out of vocabulary."""
        hashes = words.hashes().view(np.int64)
        is_repeat = (hashes == np.roll(hashes, 1)) & (
            segment_positions(words.counts) > 0
        )
        first, second_last, last = (
            _BYTE_TO_CHAR_CLASS[words.byte_at(index)] for index in (0, -2, -1)
        )
        shapes = (
            (is_repeat * _NUM_CHAR_CLASSES + first) * _NUM_CHAR_CLASSES + second_last
        ) * _NUM_CHAR_CLASSES + last
        vocab_indices = self.words.get_indexer(hashes)
        return np.where(
            vocab_indices >= 0,
            _FIRST_WORD_SYMBOL + vocab_indices,
            _FIRST_SHAPE + shapes,
        )

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix of n-grams and the text index of each of its columns.

        There is one column per text start and per token, holding ``order`` symbols with the most recent first.
        """
        words = WordSpans.split(texts)
        padded = words.framed(
            self.symbols(words).astype(np.uint16), [BEGIN] * order, [END]
        )
        text_indices = segment_ids(words.counts + 2)
        end_positions = np.arange(len(text_indices)) + (text_indices + 1) * (order - 1)
        return (
            np.stack([padded[end_positions - lag] for lag in range(order)]),
            text_indices,
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """An array of unigram weights and a table of higher-order weights. Index 0 holds the base weight of every token."""

    vocabulary: Vocabulary
    order: int
    symbol_weights: np.ndarray
    gram_weights: DataFrame

    def log_probabilities(
        self, documents: DataFrame, stripe_bytes: int = STRIPE_BYTES
    ) -> DataFrame:
        """Return ``n_tokens`` and the base-10 ``log_probability`` of the full text per distinct document ``key``."""
        vocabulary = self.vocabulary
        order = self.order
        symbol_weights = self.symbol_weights
        num_shards = max(
            MIN_SHARDS, math.ceil(self.gram_weights.count() / NGRAMS_PER_SHARD)
        )
        num_stripes = (
            documents.select(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // stripe_bytes + 1

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches, 4 << 20):
                yield from _build_shard_requests(
                    batch["key"].to_numpy(),
                    *vocabulary.grams(batch["text"], order),
                    num_shards,
                )

        def score_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
            return _sum_shard_weights(requests, shard, symbol_weights, order)

        requests = (
            documents.select(document_key(), sanitized_text().alias("text"))
            .mapInArrow(
                build_requests,
                "shard long, keys array<long>, lengths array<int>, grams binary",
            )
            .withColumn("stripe", F.spark_partition_id() % num_stripes)
        )
        shard_replicas = self.gram_weights.select(
            "*",
            _get_shard_id(F.col("gram"), num_shards).alias("shard"),
            F.explode(F.sequence(F.lit(0), F.lit(num_stripes - 1))).alias("stripe"),
        )
        partial_sums = (
            requests.groupBy("shard", "stripe")
            .cogroup(shard_replicas.groupBy("shard", "stripe"))
            .applyInArrow(
                score_requests, "key long, weight long, grams long, starts long"
            )
        )
        # Duplicate rows share a key and contribute one start each, so divide by the number of starts.
        return partial_sums.groupBy("key").agg(
            F.expr("sum(grams) div sum(starts) - 1").alias("n_tokens"),
            (
                F.sum(F.col("weight").cast("decimal(28)"))
                / F.sum("starts")
                * _FIXED_POINT_SCALE
            ).alias("log_probability"),
        )


def train_kneser_ney(
    documents: DataFrame, order: int = 3, materialize_model: Materializer = stage
) -> KneserNeyModel:
    """Train a smoothed n-gram model on the full text of all documents. An empty corpus gives a uniform distribution.

    ``materialize_model`` writes the weight table, which by default stays available until the application ends.
    """
    if not 2 <= order <= 4:
        raise ValueError("the order must be 2, 3 or 4")
    texts = documents.select(sanitized_text().alias("text"))
    with scratch_tables() as materialize:
        vocabulary = _build_vocabulary(texts, materialize)

        def extract_ngram_keys(batch: pa.RecordBatch) -> np.ndarray:
            symbols, _ = vocabulary.grams(batch["text"], order)
            return _pack_ngrams(symbols[:, symbols[0] != BEGIN])

        ngram_counts = count_by_key(
            texts,
            lambda batches: iter_partial_counts(
                map(extract_ngram_keys, iter_text_slices(batches))
            ),
        )
        counts_by_order = [materialize(ngram_counts.withColumnRenamed("key", "gram"))]
        for length in range(order - 1, 0, -1):
            counts_by_order.insert(
                0, materialize(_continuation_counts(counts_by_order[0], length))
            )

        levels = []
        for length, level_counts in enumerate(counts_by_order, 1):
            levels.append(
                materialize(
                    _interpolate(
                        level_counts,
                        length,
                        levels[-1] if levels else 1 / vocabulary.size,
                    )
                )
            )
        weights = materialize_model(
            _compute_additive_weights(reduce(DataFrame.unionByName, levels))
        )

    unigrams = weights.where(F.col("gram") < _PACKING_BASE).toArrow()
    symbol_weights = np.zeros(_PACKING_BASE, np.int64)
    symbol_weights[unigrams["gram"].to_numpy()] = unigrams["weight"].to_numpy()
    symbol_weights[0] -= round(math.log10(vocabulary.size) / _FIXED_POINT_SCALE)
    return KneserNeyModel(
        vocabulary, order, symbol_weights, weights.where(F.col("gram") >= _PACKING_BASE)
    )


def compute_modified_discounts(
    counts_of_counts: Mapping[int, int],
) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    discounts = tuple(
        count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _build_vocabulary(texts: DataFrame, materialize: Materializer) -> Vocabulary:
    def hash_words(batch: pa.RecordBatch) -> np.ndarray:
        return WordSpans.split(batch["text"]).hashes().view(np.int64)

    counts = materialize(
        count_by_key(
            texts,
            lambda batches: iter_partial_counts(
                map(hash_words, iter_text_slices(batches))
            ),
        )
    )
    min_count = max(
        MIN_WORD_COUNT,
        MIN_WORD_FREQUENCY * (counts.select(F.sum("count")).first()[0] or 0),
    )
    frequent_words = (
        counts.where(F.col("count") >= min_count)
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )
    return Vocabulary(pd.Index(frequent_words["key"].to_numpy()))


def _continuation_counts(higher_order_counts: DataFrame, length: int) -> DataFrame:
    """Count the distinct symbols preceding each n-gram. N-grams at a text's start have none and keep the raw count."""
    at_start = (
        F.expr(f"gram % {_PACKING_BASE**length} div {_PACKING_BASE ** (length - 1)}")
        == BEGIN
    )
    return higher_order_counts.groupBy(
        (F.col("gram") % _PACKING_BASE**length).alias("gram")
    ).agg(F.sum(F.when(at_start, F.col("count")).otherwise(1)).alias("count"))


def _interpolate(
    counts: DataFrame, length: int, lower_order: DataFrame | float
) -> DataFrame:
    """Compute each n-gram's ``probability``, its suffix's probability (``lower``) and its context's ``backoff`` weight.

    Each context and each suffix has at most one row per symbol, so neither the window nor the join has a hot key.
    """
    counts_of_counts = (
        counts.where(F.col("count") <= 4).groupBy(F.col("count").alias("value")).count()
    )
    d1, d2, d3_plus = compute_modified_discounts(dict(counts_of_counts.collect()))
    discount = (
        F.when(F.col("count") == 1, d1).when(F.col("count") == 2, d2).otherwise(d3_plus)
    )
    if isinstance(lower_order, DataFrame):
        suffixes = lower_order.select(
            F.col("gram").alias("suffix"), F.col("probability").alias("lower")
        )
        counts = counts.join(
            suffixes, F.col("gram") % _PACKING_BASE ** (length - 1) == F.col("suffix")
        )
    else:
        counts = counts.withColumn("lower", F.lit(lower_order))
    context_window = Window.partitionBy("context")
    total_count = F.sum("count").over(context_window)
    total_discount = F.sum(discount).over(context_window)
    return (
        counts.withColumn("context", F.expr(f"gram div {_PACKING_BASE}"))
        .withColumns(
            {
                "backoff": total_discount / total_count,
                "own": (F.col("count") - discount) / total_count,
            }
        )
        .select(
            "gram",
            "context",
            "backoff",
            "lower",
            F.expr("own + backoff * lower").alias("probability"),
        )
    )


def _compute_additive_weights(levels: DataFrame) -> DataFrame:
    ngram_factors = levels.select(
        "gram", F.expr("probability / (backoff * lower)").alias("factor")
    )
    context_factors = levels.groupBy(F.col("context").alias("gram")).agg(
        F.max("backoff").alias("factor")
    )
    weight = F.rint(F.log10("factor") / _FIXED_POINT_SCALE).cast("long")
    return (
        ngram_factors.unionByName(context_factors)
        .groupBy("gram")
        .agg(F.sum(weight).alias("weight"))
    )


def _pack_ngrams(symbols: np.ndarray) -> np.ndarray:
    return sum(
        row.astype(np.int64) * _PACKING_BASE**lag for lag, row in enumerate(symbols)
    )


def _get_shard_id(ngrams: Column | np.ndarray, num_shards: int) -> Column | np.ndarray:
    """Apply a multiplicative hash to the last two symbols, using arithmetic that is identical in Spark and NumPy."""
    return ngrams % _PACKING_BASE**2 * 2654435761 % (2**31 - 1) % num_shards


def _build_shard_requests(
    keys: np.ndarray, symbols: np.ndarray, text_indices: np.ndarray, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield one lookup request per shard, with document keys, per-document n-gram counts and the compressed n-grams."""
    shard_ids = _get_shard_id(_pack_ngrams(symbols[:2]), num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    indices_by_shard = np.split(
        np.argsort(shard_ids, kind="stable"), np.cumsum(np.bincount(shard_ids))[:-1]
    )
    for shard, ngram_indices in enumerate(indices_by_shard):
        if len(ngram_indices):
            lengths = np.bincount(
                text_indices[ngram_indices], minlength=len(keys)
            ).astype(np.int32)
            doc_indices = np.flatnonzero(lengths)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "keys": to_list_array(keys[doc_indices], [len(doc_indices)]),
                    "lengths": to_list_array(lengths[doc_indices], [len(doc_indices)]),
                    "grams": [
                        compress_symbols(symbols.take(ngram_indices, axis=1).ravel())
                    ],
                }
            )


def _sum_shard_weights(
    requests: pa.Table, shard: pa.Table, symbol_weights: np.ndarray, order: int
) -> pa.Table:
    """Look up the requested n-grams and their suffixes in a shard, and sum the weights by document."""
    index = pd.Index(shard["gram"].to_numpy())
    weights = np.append(shard["weight"].to_numpy(), 0)
    schema = pa.schema(dict.fromkeys(["key", "weight", "grams", "starts"], pa.int64()))
    partial_sums = []
    for keys, lengths, ngrams in zip(
        requests["keys"], requests["lengths"], requests["grams"]
    ):
        offsets = lengths_to_offsets(lengths.values.to_numpy())
        symbols = decompress_symbols(ngrams.as_py(), order * offsets[-1]).reshape(
            order, -1
        )
        is_start, packed = symbols[0] == BEGIN, _pack_ngrams(symbols)
        token_weights = symbol_weights[symbols[0]] + np.where(
            is_start, 0, symbol_weights[0]
        )
        for length in range(2, order + 1):
            token_weights += weights[
                index.get_indexer(packed & (_PACKING_BASE**length - 1))
            ]
        doc_weights, start_counts = (
            np.add.reduceat(values, offsets[:-1], dtype=np.int64)
            for values in (token_weights, is_start)
        )
        partial_sums.append(
            pa.record_batch(
                [keys.values, doc_weights, np.diff(offsets), start_counts],
                schema=schema,
            )
        )
    return pa.Table.from_batches(partial_sums, schema)
