import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import assert_matches_sql, table
from tests.support import collect_rows
from tickstrata.llm import queries, queries_sql
from tickstrata.llm.top_k import find_competitive_pairs, quantize, top_k_search

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def clamp_to_long(value: int) -> int:
    return max(min(value, 2**63 - 1), -(2**63))


def brute_force_top_k(vectors: dict, query_ids: list, k: int = 5) -> list[tuple]:
    weights = {
        vec_id: [clamp_to_long(math.floor(256 * x)) for x in vector]
        for vec_id, vector in vectors.items()
    }
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: clamp_to_long(
                sum(a * b for a, b in zip(weights[query_id], weights[vec_id]))
            )
            for vec_id in weights
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def run_top_k_search(spark, rows, every: int = 1, **settings) -> list[tuple]:
    conflicting_columns = dict.fromkeys(
        ["weights", "score", "rank", "shard", "tile"], lit(None)
    )
    vectors = quantize(
        table(spark, rows, EMBEDDING_SCHEMA).withColumns(conflicting_columns)
    )
    return sorted(
        collect_rows(
            top_k_search(
                vectors.filter(col("vec_id") % every == 0), vectors, **settings
            )
        )
    )


@pytest.mark.parametrize("settings", [{}, {"shard_rows": 40, "block_queries": 9}])
def test_handles_ties_duplicates_and_negative_scores_for_any_tile_size(spark, settings):
    embeddings = np.random.default_rng(1).integers(-2, 3, (900, 6)) / 4
    embeddings[::3], embeddings[20] = embeddings[0], 0
    vectors = dict(enumerate(embeddings.tolist()))
    assert run_top_k_search(
        spark, vectors.items(), 20, **settings
    ) == brute_force_top_k(vectors, range(0, 900, 20))


def test_handles_edge_case_and_invalid_vectors(spark):
    valid_vectors = {
        0: [1.0, -1.0],
        1: [-0.001, 0.5, 3.0],
        2: [],
        3: [3e12, 1.0],
        4: [-1e38, 0.0],
    }
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [1.0, -math.inf]),
        (None, [1.0]),
    ]
    assert run_top_k_search(
        spark, [*valid_vectors.items(), *invalid_rows, (0, valid_vectors[0])]
    ) == brute_force_top_k(valid_vectors, valid_vectors)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]])
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert run_top_k_search(spark, rows, every=2) == []


def test_pruning_keeps_all_pairs_above_threshold():
    rng = np.random.default_rng(2)
    query_vectors = rng.integers(-50, 50, (30, 16)).astype(float)
    postings = rng.integers(-9, 50, (16, 200)).astype(float)
    scores = query_vectors @ postings
    thresholds = np.sort(scores)[np.arange(30), rng.integers(150, 200, 30)]
    query_indices, row_indices, actual_scores = find_competitive_pairs(
        query_vectors, postings, thresholds
    )
    assert np.array_equal(
        np.stack([query_indices, row_indices]), np.nonzero(scores > thresholds[:, None])
    )
    assert np.array_equal(actual_scores, scores[query_indices, row_indices])


def test_nearest_vectors_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir),
        queries_sql.NEAREST_VECTORS,
        sample_dir,
    )
