from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from landfall.llm import queries
from landfall.llm.top_k import _remaining_norms, branch_and_bound, quantize, top_k
from landfall.session import create_config_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = [
            (-math.sumprod(query[: len(v)], v[: len(query)]), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [1, 100, 2**28])
def test_blockwise_top_k_is_exact_and_breaks_ties_by_smaller_id(spark, largest):
    rng = random.Random(largest)
    candidate_rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(40)])
        for vec_id in range(-20, 280)
    ]
    candidate_rows += [(vec_id, candidate_rows[0][1]) for vec_id in range(300, 400)]
    query_rows = candidate_rows[::25]
    input_dfs = (
        create_config_df(spark, rows, VECTOR_SCHEMA)
        for rows in (query_rows, candidate_rows)
    )
    result_df = top_k(*input_dfs, 5, query_block=6, candidate_block=70)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        query_rows, candidate_rows, 5
    )


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [-1] * 5000),
        (4, [5, 5]),
    ]
    vectors_df = create_config_df(
        spark, [*valid_rows, (None, [9]), (5, None), (6, [9, None])], VECTOR_SCHEMA
    )
    result_df = top_k(
        with_conflicting_columns(vectors_df, ["hash", "score"]),
        with_conflicting_columns(vectors_df, ["address", "rank"]),
        10,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        [valid_rows[0], *valid_rows[2:]], valid_rows, 10
    )


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = create_config_df(
        spark, [(1, [2**40]), (2, [2**40]), (3, [-(2**40)])], VECTOR_SCHEMA
    )
    result_df = top_k(vectors_df.filter("vec_id = 1"), vectors_df, 2).sort("rank")
    assert [row.score for row in result_df.collect()] == [2**63 - 1, -(2**63)]


def test_branch_and_bound_prunes_candidates_before_reading_all_dimensions():
    chunks = (
        np.random.default_rng(0).integers(-9, 10, (2, 16, 500))
        * np.array([100.0, 1.0])[:, None, None]
    )
    remaining_norms = _remaining_norms(chunks)
    query = chunks[..., 0].copy()
    scores = np.einsum("rd,rdn->n", query, chunks)
    chunks[1][:, scores < np.median(scores)] = 1e9 * np.sign(query[1])[:, None]
    candidate_indices, _ = branch_and_bound(
        query, remaining_norms[:, 0], chunks, remaining_norms, np.arange(500), 3
    )
    assert set(candidate_indices) == set(np.argsort(scores)[-3:])


def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    vectors = [[0.999, -0.001], [math.nan], [-math.inf], [1.0, None], None, []]
    embeddings_df = create_config_df(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    actual = [
        row[0]
        for row in embeddings_df.select(quantize(col("embedding"), 256)).collect()
    ]
    assert actual == [[255, -1], None, None, None, None, []]


def test_top_k_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_config_df(spark, [(1, [1])], VECTOR_SCHEMA)
    empty_df = create_config_df(spark, [], VECTOR_SCHEMA)
    assert (
        top_k(single_row_df, empty_df, 3).isEmpty()
        and top_k(empty_df, single_row_df, 3).isEmpty()
        and top_k(single_row_df, single_row_df, 3).isEmpty()
    )


def test_nearest_vectors_query_matches_reference_sql(spark, sample_folder):
    expected = run_duckdb_query(
        sample_folder, queries.NEAREST_VECTORS_SQL, "embeddings"
    )
    assert_same_rows(queries.nearest_vectors(spark, sample_folder), expected)
