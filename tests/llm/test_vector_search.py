"""Both vector searches match a brute-force ranking, and their score bounds are valid and prune candidates."""

from __future__ import annotations

import math
from functools import partial, reduce
from operator import add, mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import exact_search, neighbours, queries
from demandcast.session import create_small_df
from tests.compare import assert_tables_equal, run_sql


def _make_vector_rows() -> list[tuple]:
    """Return synthetic vectors with widely varying norms, a third of them identical, plus edge cases."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(240, 8)) * 10.0 ** rng.integers(-2, 3, (240, 1))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.astype(np.float32).tolist()))
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan] * 8,
        [math.inf] * 8,
        [500.0, -2.0],
        [0.5] * 11,
    ]
    return [
        *rows,
        *enumerate(edge_cases, 1000),
        rows[5],
        rows[5],
        (10, rows[11][1]),
        (None, [900.0] * 8),
        (-20, [3.0] * 8),
    ]


def _make_vectors_df(spark, rows, element_type: str = "float"):
    vectors_df = create_small_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(3)
    return vectors_df.withColumns(
        {name: F.lit(name) for name in ("score", "rank", "query_id", "page", "size")}
    )


def _brute_force_search(
    rows: list[tuple], k: int, include_zero_vectors: bool
) -> list[tuple]:
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and None not in vector
        and all(map(math.isfinite, vector))
        if include_zero_vectors or any(vector)
    ]
    results = []
    for query_id in sorted(
        {vec_id for vec_id, _ in valid_rows if vec_id % 5 == 0 or vec_id > 1000}
    ):
        query = min(vector for vec_id, vector in valid_rows if vec_id == query_id)
        scores = sorted(
            (-reduce(add, map(mul, query, vector), 0), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def _run_search(search, vectors_df, k: int) -> list[tuple]:
    results_df = search(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0 OR vec_id > 1000"),
        k,
        stripe_values=400,
    )
    return sorted(map(tuple, results_df.collect()))


@pytest.mark.parametrize(
    "search, with_zero, k",
    [
        (exact_search.top_k, True, 7),
        (partial(exact_search.top_k, bits=1), True, 300),
        (neighbours.nearest_neighbours, False, 7),
        (neighbours.nearest_neighbours, False, 300),
    ],
)
def test_results_match_brute_force_exactly(spark, search, with_zero, k):
    assert _run_search(
        search, _make_vectors_df(spark, _make_vector_rows()), k
    ) == _brute_force_search(_make_vector_rows(), k, with_zero)


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(vec_id, [2**30, vec_id % 7 - 3]) for vec_id in range(40)]
    assert _run_search(
        exact_search.top_k, _make_vectors_df(spark, rows, "long"), 3
    ) == _brute_force_search(rows, 3, True)


@pytest.mark.parametrize("search", [exact_search.top_k, neighbours.nearest_neighbours])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, search, rows):
    assert _run_search(search, _make_vectors_df(spark, rows), 3) == []


def test_scan_stops_early_when_upper_bounds_fall_below_kth_score():
    vectors = np.arange(100.0, 0, -1)[:, None]
    upper_bounds = vectors[:, 0] + 1.5
    # These vectors would rank first if the scan reached them.
    vectors[8:] = 1000
    row_indices = np.arange(100)
    ids, scores = exact_search.scan_top_k(
        np.ones(1), vectors, row_indices, row_indices, upper_bounds, k=2
    )
    assert (ids.tolist(), scores.tolist()) == ([0, 1], [100, 99])


def test_quantised_bounds_hold_and_are_tight():
    vectors = np.random.default_rng(1).normal(size=(300, 64))
    lower_bounds, upper_bounds = neighbours.score_bounds(
        neighbours.quantise(vectors[:50]), neighbours.quantise(vectors)
    )
    scores = vectors[:50] @ vectors.T
    assert (lower_bounds <= scores).all() and (scores <= upper_bounds).all()
    assert (upper_bounds - lower_bounds).max() < 0.5 * scores.std()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.integer_top_matches, queries.INTEGER_TOP_MATCHES_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["exact", "nearest"],
)
def test_queries_have_full_recall(spark, sample_dir, query, sql):
    assert_tables_equal(
        query(spark, sample_dir), run_sql(sql, sample_dir), tolerance=1e-15
    )
