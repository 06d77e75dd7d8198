"""Random sampling for tree training: bootstrap samples, per-node predictor subsets, and rows for bin thresholds.

For a given seed, the samples match MLlib's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
from pyspark import RDD
from pyspark.serializers import NoOpSerializer
from pyspark.sql import DataFrame, SparkSession

_DRAW_BATCH_SIZE = 1 << 18


def make_predictor_sampler(
    seed: int, n_predictors: int, subset_size: int
) -> Callable[[int], np.ndarray]:
    """Return a function that reservoir-samples a predictor subset for each of a tree's next ``n_nodes`` nodes."""
    seeds = _node_seeds(seed)

    def sample_predictors(n_nodes: int) -> np.ndarray:
        state = _initial_rng_states(list(islice(seeds, n_nodes)))
        reservoir = np.tile(np.arange(n_predictors), (n_nodes, 1))
        for predictor in range(subset_size, n_predictors):
            high = _xorshift(state)
            state = _xorshift(high)
            uniform = ((high % 2**26 << 27) + state % 2**27) / 2**53
            reservoir[
                np.arange(n_nodes), (uniform * (predictor + 1)).astype(np.int64)
            ] = predictor
        return reservoir[:, :subset_size]

    return sample_predictors


def sample_threshold_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample approximately ``fraction`` of the rows, based on their positions within their partitions."""
    if fraction >= 1:
        return df
    (sampling_seed,) = (
        _xorshift(_initial_rng_states([seed % 2**64])).astype(np.int32).tolist()
    )
    spark = df.sparkSession
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sampling_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def poisson_draws(
    spark: SparkSession, n_partitions: int, partition_size: int, seed: int
) -> RDD:
    """Return one array per partition with the number of times each index is sampled with replacement.

    Only Spark's stratified sampler seeds its partitions the way a random forest does, so all indices form one stratum.
    Only the low byte of each sampled index is transferred. That is enough to recover the gap from the previous index,
    as the probability of skipping 255 in a row is negligible.
    """

    def decode_counts(low_bytes: bytes) -> np.ndarray:
        deltas = np.diff(np.frombuffer(low_bytes, np.uint8), prepend=np.uint8(0))
        counts = np.zeros(partition_size, np.uint8)
        offset = 0
        for start in range(0, len(deltas), _DRAW_BATCH_SIZE):
            batch_counts = np.bincount(
                deltas[start : start + _DRAW_BATCH_SIZE].cumsum(dtype=np.intp)
            )
            counts[offset : offset + len(batch_counts)] += batch_counts.astype(np.uint8)
            offset += len(batch_counts) - 1
        return counts

    index_df = spark.range(0, n_partitions * partition_size, numPartitions=n_partitions)
    keyed_jdf = index_df.selectExpr(
        "0", f"tinyint((id % {partition_size} + 128 & 255) - 128)"
    )._jdf
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    pair_rdd_cls = spark._jvm.org.apache.spark.api.java.JavaPairRDD
    key_encoder = encoders.scalaInt()
    byte_encoder = encoders.scalaByte()
    stratum = pair_rdd_cls.fromRDD(
        getattr(keyed_jdf, "as")(encoders.tuple(key_encoder, byte_encoder)).rdd(),
        key_encoder.clsTag(),
        byte_encoder.clsTag(),
    )
    sample = stratum.sampleByKey(True, {0: 1.0}, seed + 1).values().rdd().glom()
    return RDD(sample.toJavaRDD(), spark.sparkContext, NoOpSerializer()).map(
        decode_counts
    )


def get_tree_split_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return tree IDs in Scala map iteration order, the order in which trees split and receive predictor subsets."""
    keys = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(tree_ids), 0)
    ).keysIterator()
    return list(map(int, keys.mkString(" ").split()))


def _initial_rng_states(seeds: list[int]) -> np.ndarray:
    words = np.array(seeds, ">u8").view("<u4").reshape(-1, 2).T
    low = _murmur3_hash(words, np.full(len(seeds), 0x3C074A61, np.uint32))
    return _murmur3_hash(words, low).astype(np.uint64) << 32 | low


def _node_seeds(seed: int) -> Iterator[int]:
    """Yield the ``nextLong()`` sequence of ``java.util.Random(seed)``, as defined by the Java specification."""
    state = seed ^ 0x5DEECE66D
    while True:
        high = (state * 0x5DEECE66D + 11) % 2**48
        state = (high * 0x5DEECE66D + 11) % 2**48
        yield ((high >> 16 << 32) + (state >> 16) - (state >> 47 << 32)) % 2**64


def _murmur3_hash(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        hashes = hashes ^ (word << 15 | word >> 17) * 0x1B873593
        hashes = (hashes << 13 | hashes >> 19) * 5 + 0xE6546B64
    hashes ^= 4 * len(words)
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return hashes ^ hashes >> 16


def _xorshift(state: np.ndarray) -> np.ndarray:
    state = state ^ state << 21
    state ^= state >> 35
    return state ^ state << 4
