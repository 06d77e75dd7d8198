"""Top-k vector search as a tiled cross join of queries and candidates, with bounded tile size.

Vectors are serialised into pages within their input partitions, and the pages are staged in the shared folder. Pages
are hash-partitioned into stripes independently of their content, so duplicate vectors or ids do not cause skew. Each
task processes a tile (one query stripe and one candidate stripe) and returns only the top matches for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.arrays import segment_ids, segment_positions, slice_by_size
from demandcast.sources.folders import stage

# Page size and default stripe size, measured in vector components.
VALUES_PER_PAGE = 1 << 17
VALUES_PER_STRIPE = 1 << 21

# A page maps names to arrays: "ids", "vectors" and any search-specific arrays derived from the vectors.
Page = dict[str, np.ndarray]
Matches = Iterator[tuple[int, np.ndarray, np.ndarray]]


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with a non-null id and a finite vector."""
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
    return valid_df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by id, keeping the lexicographically smallest vector."""
    return queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def write_pages(
    vectors: DataFrame, derive_arrays: Callable[[np.ndarray], Page] | None = None
) -> DataFrame:
    """Stage vectors as zero-padded pages, including any arrays ``derive_arrays`` computes from each page's matrix."""

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch, pc.list_value_length(batch["embedding"]), VALUES_PER_PAGE
            ):
                matrix = _to_matrix(chunk["embedding"])
                buffer = BytesIO()
                np.savez(
                    buffer,
                    ids=chunk["vec_id"].to_numpy(),
                    vectors=matrix,
                    **(derive_arrays(matrix) if derive_arrays else {}),
                )
                yield pa.record_batch(
                    {"size": [matrix.size], "page": [buffer.getvalue()]}
                )

    pages = vectors.mapInArrow(serialize_pages, "size long, page binary")
    return stage(pages.withColumn("lot", F.xxhash64(F.monotonically_increasing_id())))


def find_top_k_matches(
    query_pages: DataFrame,
    candidate_pages: DataFrame,
    search_fn: Callable[[list[Page], list[Page]], Matches],
    k: int,
    score_type: str,
    values_per_stripe: int,
) -> DataFrame:
    """Run ``search_fn`` on every tile and rank the top ``k`` matches per query, breaking ties by ascending id.

    ``search_fn`` takes a tile's query pages and candidate pages, and yields (query id, match ids, scores) per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_query_stripes = _choose_stripe_count(query_pages, values_per_stripe, 1)
    num_stripes = _choose_stripe_count(
        candidate_pages,
        values_per_stripe,
        candidate_pages.sparkSession.sparkContext.defaultParallelism
        // num_query_stripes,
    )
    schema = pa.schema(
        {
            "query_id": "int64",
            "vec_id": "int64",
            "score": {"long": "int64"}.get(score_type, score_type),
        }
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return schema.empty_table()
        query_ids, match_ids, scores = zip(
            *search_fn(_deserialize_pages(queries), _deserialize_pages(candidates))
        )
        repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in match_ids])
        return pa.table(
            [repeated_query_ids, np.concatenate(match_ids), np.concatenate(scores)],
            schema=schema,
        )

    tile_keys = ["query_stripe", "stripe"]
    matches_df = (
        _replicate_to_tiles(
            query_pages, "query_stripe", num_query_stripes, "stripe", num_stripes
        )
        .groupBy(*tile_keys)
        .cogroup(
            _replicate_to_tiles(
                candidate_pages,
                "stripe",
                num_stripes,
                "query_stripe",
                num_query_stripes,
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def pad_and_stack(matrices: list[np.ndarray], width: int) -> np.ndarray:
    """Zero-pad the matrices to ``width`` columns and stack them vertically."""
    return np.concatenate(
        [np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices]
    )


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute 64-bit inner products, summing left to right so that a pair's score does not depend on its tile."""
    dtype = np.int64 if vectors.dtype.kind == query.dtype.kind == "i" else np.float64
    return np.cumsum(vectors.astype(dtype) * query.astype(dtype), axis=1)[:, -1]


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the kth largest score in each row, or ``-inf`` if there are fewer than ``k`` columns."""
    return (
        np.partition(scores, -k, axis=1)[:, -k]
        if scores.shape[1] >= k
        else np.full(len(scores), -np.inf)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(list_array).to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), 1)), values.dtype)
    matrix[segment_ids(lengths), segment_positions(lengths)] = values
    return matrix


def _deserialize_pages(pages: pa.Table) -> list[Page]:
    return [dict(np.load(BytesIO(page.as_py()))) for page in pages["page"]]


def _choose_stripe_count(
    pages: DataFrame, values_per_stripe: int, target_parallelism: int
) -> int:
    num_pages, num_values = pages.select(F.count("*"), F.sum("size")).first()
    return max(
        1,
        min(num_pages, target_parallelism),
        math.ceil((num_values or 0) / values_per_stripe),
    )


def _replicate_to_tiles(
    pages: DataFrame,
    stripe_col: str,
    num_stripes: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    return pages.select(
        F.pmod("lot", F.lit(num_stripes)).cast("int").alias(stripe_col),
        replica_id.alias(replica_col),
        "page",
    )
