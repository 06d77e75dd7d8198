"""Queries that run the corpus operators with standard settings, given a Spark session and a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Where a query can be
expressed in SQL, a constant next to it holds the equivalent DuckDB query, and the tests compare their results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import (
    exact_search,
    language,
    mixing,
    neighbours,
    pieces,
    quality,
    sharding,
    suffix_tree,
    toxicity,
)
from demandcast.llm.near_duplicates import SimilaritySettings, find_near_duplicates
from demandcast.llm.piece_model import PieceModel
from demandcast.llm.vector_tiles import filter_valid_vectors
from demandcast.sources import folders

PIECE_MODEL_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the held-out fold when ``doc_id`` is hashed into ``num_folds`` folds."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(1)


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of the documents labelled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning its token count and digests of the token ids and the decoded text."""
    return pieces.round_trip(
        read_table(spark, data_dir, "documents"), load_default_piece_model()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


INTEGER_TOP_MATCHES_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""


def integer_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches for every 50th embedding, with components quantized in steps of 1/256."""
    quantized = filter_valid_vectors(
        read_table(spark, data_dir, "embeddings")
    ).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    )
    return exact_search.top_k(
        quantized, quantized.filter(F.col("vec_id") % 50 == 0), k=5
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order to 24 shards of equal row counts, and return a manifest of the slots."""
    documents = read_table(spark, data_dir, "documents")
    sharded = sharding.write_shards(
        documents, folders.make_temp_path(spark, "shards"), NUM_SHARDS
    )
    return sharded.select(
        "doc_id",
        sharding.record_size(F.col("text")).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it is within limits."""
    return quality.score_quality(
        read_table(spark, data_dir, "documents"), load_trusted_ids(spark, data_dir)
    ).drop("key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that weights each source by the square root of its size."""
    return mixing.schedule_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on two thirds of the documents."""
    documents = read_table(spark, data_dir, "documents")
    profiles = language.fit_language_profiles(documents.filter(~is_held_out(3)))
    predictions = profiles.identify(documents.select("doc_id", "text"))
    return predictions.select(
        "doc_id", is_held_out(3).alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a classifier trained on two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out(3))
    )
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return model.score(documents).select(
        "doc_id", is_held_out(3).alias("held_out"), "score", predicted
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained on four fifths of the documents."""
    documents = read_table(spark, data_dir, "documents")
    scores = suffix_tree.fit_suffix_tree(documents.filter(~is_held_out(5))).score(
        documents
    )
    return scores.select(
        "doc_id", is_held_out(5).alias("held_out"), *scores.drop("doc_id").columns
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle similarity of at least 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilaritySettings(threshold=0.85)
    )


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )
