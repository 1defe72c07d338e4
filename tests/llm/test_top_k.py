"""Tests that tiled top-k search matches brute-force scoring and sorting of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from landfall.llm.top_k import quantize, top_k
from landfall.session import create_small_dataframe
from tests.llm.support import documents
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def clamped_dot_product(left, right):
        return max(-(2**63), min(2**63 - 1, sum(map(int.__mul__, left, right))))

    valid_candidates = [row for row in candidates if None not in row]
    for query_id, query in {
        (row[0], tuple(row[1])) for row in queries if None not in row
    }:
        ranked = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in valid_candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "tiling",
    [{}, {"block_rows": 7, "shard_rows": 16, "fan_in": 3}],
    ids=["one tile", "merge tree"],
)
def test_results_match_brute_force_with_ties_and_edge_cases(spark, tiling):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-2, 2) for _ in range(3)]) for n in range(-100, 200)]
    edge_case_rows = [
        (None, [9, 9, 9]),
        (300, None),
        (301, []),
        (302, [1]),
        (303, [1, 1, 1, 5]),
        (0, [3, 3, 3]),
    ]
    candidates = [*rows, *edge_case_rows, *[(304, [2, 2, 3])] * 15]
    queries = [*rows[::10], *edge_case_rows, rows[0]]
    result_df = top_k(
        documents(spark, queries, VECTORS_SCHEMA),
        documents(spark, candidates, VECTORS_SCHEMA),
        **tiling
    )
    assert_same_rows(result_df, brute_force_top_k(queries, candidates, 10))


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3]),
        (4, [2**62, 0]),
        (5, [-(2**63), 0]),
    ]
    vectors_df = create_small_dataframe(spark, rows, VECTORS_SCHEMA)
    assert_same_rows(
        top_k(vectors_df, vectors_df, shard_rows=1), brute_force_top_k(rows, rows, 10)
    )


def test_returns_no_rows_without_candidate_pairs(spark):
    single_row_df = create_small_dataframe(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_small_dataframe(spark, [], VECTORS_SCHEMA)
    assert all(
        top_k(*inputs).isEmpty()
        for inputs in [
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        ]
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0001, 0.0009],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf, 0.0],
    ]
    df = create_small_dataframe(
        spark, [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert_same_rows(
        df.select(quantize(F.col("embedding"), 1024)),
        [([512, -1, 0],), ([],), *[(None,)] * 4],
    )
