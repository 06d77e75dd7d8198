"""Nearest-neighbour search by inner product, implemented as a block matrix join on int8-quantised vectors.

Multiplying two blocks of codes estimates all their pairwise scores. The norms of the quantisation errors bound the
error of each estimate, so only pairs that could still be in a query's top k are rescored with the original vectors.
Each query keeps its top k in a heap. The bounds always hold, so no true neighbour is missed.
"""

from __future__ import annotations

import heapq
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm import vector_tiles as tiles
from demandcast.llm.vector_tiles import Matches, Page

# Block dimensions for a single matrix multiplication.
QUERIES_PER_BLOCK = 128
CANDIDATES_PER_BLOCK = 8192

_MAX_QUANTIZED_VALUE = 127
_ROUNDING_MARGIN = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    stripe_values: int = tiles.VALUES_PER_STRIPE,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner product of the
    original vectors in double precision.

    Rows with a null id, a null or zero vector, or a null or non-finite component are filtered out. Shorter vectors are
    zero-padded. A query never matches its own id, gets all candidates if there are fewer than ``k``, and breaks ties by
    the smaller id. Duplicate candidates count separately; queries are deduplicated by id, keeping the smallest vector.
    Empty input returns no rows.
    """
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    vectors, queries = (
        tiles.filter_valid_vectors(df).filter(is_nonzero) for df in (vectors, queries)
    )
    query_pages = tiles.write_pages(tiles.deduplicate_queries(queries), quantise)
    pages = tiles.write_pages(vectors, quantise)
    return tiles.find_top_k_matches(
        query_pages, pages, partial(_search_tile, k=k), k, "double", stripe_values
    )


def quantise(vectors: np.ndarray) -> Page:
    """Quantise each vector to int8 codes and a scale, with the L2 norms of the approximation and its error."""
    vectors = vectors.astype(np.float64)
    scales = np.maximum(
        np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE, np.finfo(np.float64).tiny
    )
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled)
    norms = scales * np.linalg.norm(codes, axis=1)
    error_norms = (
        scales * np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_MARGIN * norms
    )
    return {
        "codes": codes.astype(np.int8),
        "scales": scales,
        "lengths": norms,
        "errors": error_norms,
    }


def score_bounds(queries: Page, candidates: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's score, using the Cauchy-Schwarz inequality."""
    # BLAS has no int8 matrix multiplication, but floats multiply the codes exactly while the sums fit in the mantissa.
    dtype = (
        np.float32
        if queries["codes"].shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
        else np.float64
    )
    products = queries["codes"].astype(dtype) @ candidates["codes"].astype(dtype).T
    estimates = products * np.outer(queries["scales"], candidates["scales"])
    query_terms = np.column_stack(
        [queries["errors"], queries["errors"] + queries["lengths"]]
    )
    error_bounds = query_terms @ np.vstack(
        [candidates["lengths"], candidates["errors"]]
    )
    return estimates - error_bounds, estimates + error_bounds


def _split_into_blocks(pages: list[Page], dim: int, rows_per_block: int) -> list[Page]:
    columns = {name: [page[name] for page in pages] for name in pages[0]}
    combined = {
        name: (
            tiles.pad_and_stack(chunks, dim)
            if chunks[0].ndim == 2
            else np.concatenate(chunks)
        )
        for name, chunks in columns.items()
    }
    starts = range(0, len(combined["ids"]), rows_per_block)
    return [
        {
            name: values[start : start + rows_per_block]
            for name, values in combined.items()
        }
        for start in starts
    ]


def _search_tile(query_pages: list[Page], pages: list[Page], k: int) -> Matches:
    dim = max(page["vectors"].shape[1] for page in (*query_pages, *pages))
    # Entries are (score, -id), so each min-heap's root is the lowest-ranked match in its query's top k.
    heaps = {query_id: [] for page in query_pages for query_id in page["ids"].tolist()}
    for queries, candidates in product(
        _split_into_blocks(query_pages, dim, QUERIES_PER_BLOCK),
        _split_into_blocks(pages, dim, CANDIDATES_PER_BLOCK),
    ):
        lower_bounds, upper_bounds = score_bounds(queries, candidates)
        is_not_self = queries["ids"][:, None] != candidates["ids"]
        kth_lower_bounds = tiles.kth_largest(
            np.where(is_not_self, lower_bounds, -np.inf), k
        )
        for row, query_id in enumerate(queries["ids"].tolist()):
            heap = heaps[query_id]
            threshold = (
                max(kth_lower_bounds[row], heap[0][0])
                if len(heap) == k
                else kth_lower_bounds[row]
            )
            rescore_indices = np.flatnonzero(
                is_not_self[row] & (upper_bounds[row] >= threshold)
            )
            scores = tiles.inner_products(
                candidates["vectors"][rescore_indices],
                queries["vectors"][row].astype(np.float64),
            )
            _update_top_k_heap(heap, candidates["ids"][rescore_indices], scores, k)
    for query_id, heap in heaps.items():
        yield query_id, np.array([-entry[1] for entry in heap], np.int64), np.array(
            [entry[0] for entry in heap]
        )


def _update_top_k_heap(
    heap: list[tuple[float, int]], ids: np.ndarray, scores: np.ndarray, k: int
) -> None:
    top_indices = np.lexsort((ids, -scores))[:k]
    for score, vec_id in zip(scores[top_indices].tolist(), ids[top_indices].tolist()):
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))
