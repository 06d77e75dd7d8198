"""Shuffle a corpus into equal-sized shards with a two-pass external shuffle, using only built-in Spark functions.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second permutes each bucket with
Spark's ``shuffle`` function (Fisher-Yates). Concatenating the buckets gives a uniformly random permutation of the
corpus, which is then split into shards. Each text is sent over the network once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.relations import struct_fields_except, with_random_keys

BUCKET_BYTES = 32 << 20

# Limits the size of the bucket offset table, which is broadcast.
MAX_BUCKETS = 1 << 22

# Per-record overhead in a shard, and the approximate in-memory size of each field.
RECORD_HEADER_BYTES = 8
_FIELD_BYTES = 32


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus the record header size."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_HEADER_BYTES


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (contiguous from 0 per shard). Shard row counts differ by at most one.

    The order depends on the rows, the seed and ``bucket_bytes``, but not on input partitioning, unless an id is heavily
    duplicated. The input is scanned three times, so it must be deterministic.

    Every row gets its own slot, including rows with a null or duplicate id or with null, empty or very long text.
    Identical texts are placed independently. Existing ``shard`` and ``slot`` columns are replaced, and empty input
    returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_rows, text_bytes = documents.select(
        F.count("*"), F.sum(record_size(F.col("text")))
    ).first()
    num_buckets = max(
        1,
        math.ceil(
            ((text_bytes or 0) + num_rows * _FIELD_BYTES * len(documents.columns))
            / bucket_bytes
        ),
    )
    if num_buckets > MAX_BUCKETS:
        raise ValueError(
            f"{num_buckets} buckets are more than {MAX_BUCKETS}; raise bucket_bytes"
        )

    bucketed = with_random_keys(documents, seed).withColumn(
        "bucket", F.pmod("draw", F.lit(num_buckets)).cast("int")
    )
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets = (
        bucketed.groupBy("bucket")
        .count()
        .select("bucket", bucket_offset.alias("offset"))
    )
    sharded = (
        _shuffle_buckets(bucketed, num_buckets, seed)
        .join(F.broadcast(offsets), "bucket")
        .withColumn(
            "shard", F.expr(f"(offset + place) * {num_shards} div {max(num_rows, 1)}")
        )
        .withColumn(
            "slot",
            F.expr(
                f"offset + place - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
            ),
        )
    )
    passthrough_columns = struct_fields_except(
        F.col("record"), documents, ("shard", "slot")
    )
    return sharded.select(*passthrough_columns, F.col("shard").cast("int"), "slot")


def write_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write :func:`shuffle_into_shards` output to a new path, partitioned by shard in slot order, and read it back."""
    shuffled = shuffle_into_shards(documents, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)


def _shuffle_buckets(bucketed: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Shuffle each bucket and return every record with its position in the bucket.

    ``shuffle`` is seeded with the seed plus the partition index. Each bucket goes to the partition with the same index
    and is sorted first, so a task retried after executor loss produces the same order.
    """

    def compare(left: Column, right: Column) -> Column:
        # Break ties on the string representation, since records may contain maps, which are not orderable.
        left_str = left["record"].cast("string")
        right_str = right["record"].cast("string")
        tiebreak = (
            F.when(left_str < right_str, -1).when(left_str > right_str, 1).otherwise(0)
        )
        return (
            F.when(left["draw"] < right["draw"], -1)
            .when(left["draw"] > right["draw"], 1)
            .otherwise(tiebreak)
        )

    shuffled_buckets = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("draw", "record")).alias("entries"))
        .select(
            "bucket", F.shuffle(F.array_sort("entries", compare), seed).alias("entries")
        )
    )
    return shuffled_buckets.select(
        "bucket", F.posexplode("entries.record").alias("place", "record")
    )
