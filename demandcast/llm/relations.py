"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandcast.sources.folders import stage, staged

# Narrow numeric tables are broadcast up to this row count; larger ones use a shuffle join.
MOST_BROADCAST_ROWS = 1_000_000

# Ids with more rows than this are salted before their rows are distributed by random key.
MAX_ROWS_PER_RANDOM_KEY = 64

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to shared storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function that materializes intermediate tables in shared storage. All are deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends, rather than at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def document_key() -> Column:
    """Hash a row's id and text into a join key, so that per-document results can be shuffled without the text."""
    return F.xxhash64("doc_id", "text").alias("key")


def join_on_document_key(
    documents: DataFrame, keyed_df: DataFrame, how: str
) -> DataFrame:
    """Join documents, each wrapped in a ``record`` struct, to a narrow table on ``doc_id`` and ``key``."""
    records = documents.select(
        F.struct("*").alias("record"), document_key().alias("own_key")
    )
    join_condition = (F.col("own_key") == F.col("key")) & F.col(
        "record.doc_id"
    ).eqNullSafe(F.col("doc_id"))
    return records.join(broadcast_if_small(keyed_df), join_condition, how).drop(
        "own_key"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Triggers a count and assumes a few fixed-width columns."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def repartition_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate. Otherwise a join on its grouping key reuses its partitioning and can't split hot keys."""
    return aggregated_df.hint("rebalance")


def collect_bounded(rows: DataFrame, most: int, description: str) -> pa.Table:
    """Collect a small table to the driver, raising instead of truncating if it has more than ``most`` rows."""
    table = rows.limit(most + 1).toArrow()
    if table.num_rows > most:
        raise ValueError(f"there are more than {most} {description}")
    return table


def sample_by_id(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """Materialize the ``most`` rows with the lowest seeded hash of ``doc_id``. Ids must be unique."""
    id_hash = F.xxhash64("doc_id", F.lit(seed))
    oversample_fraction = (2 * most + 100) / max(rows.count(), 1)
    return stage(
        rows.filter(id_hash / 2.0**64 + 0.5 <= oversample_fraction)
        .orderBy(id_hash, "doc_id")
        .limit(most)
    )


def with_random_keys(documents: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a ``record`` struct and add ``draw``, a seeded 64-bit hash that is stable across reads.

    The hash is computed from ``doc_id``. Rows of heavily duplicated ids are salted with a unique row id and
    materialized, so that they are distributed as evenly as other rows.
    """
    records = documents.select(
        F.struct("*").alias("record"), F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    )
    hot_keys = stage(
        records.groupBy("draw")
        .count()
        .filter(F.col("count") > MAX_ROWS_PER_RANDOM_KEY)
        .select("draw")
    )
    if hot_keys.isEmpty():
        return records
    hot_keys = broadcast_if_small(hot_keys)
    salted = records.join(hot_keys, "draw", "semi").withColumn(
        "draw", F.xxhash64("draw", F.monotonically_increasing_id())
    )
    return records.join(hot_keys, "draw", "anti").unionByName(stage(salted))


def count_by_key(
    rows: DataFrame,
    count_partition: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Return the total ``count`` per ``key`` by summing the partial counts that ``count_partition`` emits."""
    return (
        rows.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def struct_fields_except(
    record: Column, rows: DataFrame, excluded: Sequence[str]
) -> list[Column]:
    """Unpack the columns of ``rows``, except ``excluded``, from the struct that isolates them from working columns."""
    return [
        record[name].alias(name)
        for name in rows.columns
        if name.lower() not in excluded
    ]


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_arrow_columns(
    rows: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing ones with the same names. Only ``source`` is sent to Python.

    ``compute`` receives a partition's arrays of source values and yields the new columns for consecutive row batches.
    """
    output_schema = StructType.fromDDL(schema)
    field_names = output_schema.names

    def compute_structs(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(arrays):
            yield pa.StructArray.from_arrays(list(columns), field_names)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each field or filter using its result.
    compute_udf = F.arrow_udf(compute_structs, output_schema).asNondeterministic()
    with_computed = rows.select(
        F.struct("*").alias("record"), compute_udf(source).alias("computed")
    )
    return with_computed.select(
        *struct_fields_except(F.col("record"), rows, field_names), "computed.*"
    )
