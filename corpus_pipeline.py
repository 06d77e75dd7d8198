"""Pipeline that turns raw documents into a tokenized training mix.

Every stage takes a Spark session, the output of the previous stage, and the data directory from which the filters load
their labels. Each stage's output is materialized as Parquet in the shared directory before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import mixing, near_duplicates, pieces, quality, toxicity
from demandcast.llm.queries import (
    read_table,
    load_default_piece_model,
    load_trusted_ids,
)
from demandcast.sources.folders import stage

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured, since buffers stay as large as the largest batch."""
    spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "8m"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far from that of trusted documents in the same language."""
    _set_default_arrow_batch_size(spark)
    return quality.filter_by_quality(docs, load_trusted_ids(spark, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop all documents it classifies as toxic."""
    _set_default_arrow_batch_size(spark)
    return toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels")).keep_civil(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents with five-word shingle similarity >= 0.8."""
    _set_default_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources weighted by the square root of their size, redistributing the weight of exhausted sources."""
    return mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count, and a flag for whether decoding is lossless.

    Each row also gets its ``position`` in the mix, which defines the training order.
    """
    _set_default_arrow_batch_size(spark)
    decoded_df = pieces.round_trip(
        mixing.with_stored_position(docs), load_default_piece_model()
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded_df.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "lossless": is_lossless}
    ).drop("text", "decoded")


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("tokenizing", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
