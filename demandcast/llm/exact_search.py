"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each vector is quantized to a grid cell. Scanning the cells gives a lower and an upper bound for every score. Exact
scores are then computed in descending order of upper bound, which corresponds to ascending lower bound on distance,
until no remaining vector can reach the kth best score.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from demandcast.llm import vector_tiles as tiles
from demandcast.llm.vector_tiles import Matches, Page

# Number of query-vector pairs whose score bounds are computed per batch.
PAIRS_PER_SCAN = 1 << 20

# Cells are widened by this fraction of their distance from zero, which far exceeds any rounding error in the bounds.
_ROUNDING_MARGIN = 1e-9


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    bits: int = 6,
    stripe_values: int = tiles.VALUES_PER_STRIPE,
) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``bits`` sets the quantization resolution
    per component and doesn't affect the results. Integer vectors produce exact integer scores, which must fit in 64
    bits; other vectors produce doubles.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded.
    A query never matches its own ID and returns all candidates if there are fewer than ``k``. Ties are broken by the
    smaller ID. Duplicate candidates are ranked separately, while queries are deduplicated by ID, keeping the smallest
    vector. Empty input returns no rows.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must lie between 1 and 8")
    vectors, queries = tiles.filter_valid_vectors(vectors), tiles.deduplicate_queries(
        tiles.filter_valid_vectors(queries)
    )
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    pages = tiles.write_pages(vectors, partial(approximate, bits=bits))
    search_fn = partial(_search_tile, k=k)
    score_type = "long" if is_integral else "double"
    return tiles.find_top_k_matches(
        tiles.write_pages(queries), pages, search_fn, k, score_type, stripe_values
    )


def approximate(vectors: np.ndarray, bits: int) -> Page:
    """Quantize vectors on a uniform grid over each component's range, returning the grid and each vector's cell."""
    vectors = vectors.astype(np.float64)
    origin = vectors.min(axis=0)
    steps = np.ptp(vectors, axis=0) / 2**bits
    cells = np.minimum((vectors - origin) / np.where(steps > 0, steps, 1), 2**bits - 1)
    return {"origin": origin, "steps": steps, "cells": cells.astype(np.uint8)}


def scan_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` IDs and scores among the candidate rows.

    Candidates are scored in batches of doubling size, until ``upper_bounds`` rules out the rest.
    """
    order = np.argsort(-upper_bounds)
    top_rows = candidates[order[:k]]
    scores = tiles.inner_products(vectors[top_rows], query)
    num_scanned = k
    while num_scanned < len(order) and upper_bounds[order[num_scanned]] >= scores.min():
        batch = candidates[order[num_scanned : 2 * num_scanned]]
        top_rows = np.append(top_rows, batch)
        scores = np.append(scores, tiles.inner_products(vectors[batch], query))
        top_idx = np.lexsort((ids[top_rows], -scores))[:k]
        top_rows = top_rows[top_idx]
        scores = scores[top_idx]
        num_scanned = 2 * num_scanned
    return ids[top_rows], scores


def _search_tile(query_pages: list[Page], pages: list[Page], k: int) -> Matches:
    dim = max(page["vectors"].shape[1] for page in (*query_pages, *pages))
    query_ids, ids = (
        np.concatenate([page["ids"] for page in side]) for side in (query_pages, pages)
    )
    queries, vectors = (
        tiles.pad_and_stack([page["vectors"] for page in side], dim)
        for side in (query_pages, pages)
    )
    centres = tiles.pad_and_stack(
        [page["origin"] + (page["cells"] + 0.5) * page["steps"] for page in pages], dim
    )
    radii = tiles.pad_and_stack([page["steps"][None] / 2 for page in pages], dim)
    radii += _ROUNDING_MARGIN * np.abs(centres).max(axis=0)
    page_sizes = [len(page["ids"]) for page in pages]

    batch_size = max(1, PAIRS_PER_SCAN // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        batch_ids = query_ids[start : start + batch_size]
        approx_scores = batch @ centres.T
        max_error = (np.abs(batch.astype(np.float64)) @ radii.T).repeat(
            page_sizes, axis=1
        )
        if (
            batch.dtype.kind == vectors.dtype.kind == "i"
            and (np.abs(approx_scores) + max_error).max() >= 2.0**63
        ):
            raise OverflowError(
                "integer inner products may exceed 64 bits; search these vectors as doubles"
            )
        not_self = batch_ids[:, None] != ids
        upper_bounds = approx_scores + max_error
        thresholds = tiles.kth_largest(
            np.where(not_self, approx_scores - max_error, -np.inf), k
        )
        for query_id, query, query_bounds, is_candidate in zip(
            batch_ids, batch, upper_bounds, not_self & (upper_bounds.T >= thresholds).T
        ):
            candidates = np.flatnonzero(is_candidate)
            yield query_id, *scan_top_k(
                query, vectors, ids, candidates, query_bounds[candidates], k
            )
