"""Tests for tiled top-k search against brute-force scoring of all pairs."""

import random

import pytest
from pyspark.sql.functions import col, lit

from askveil.llm.top_k import quantize, top_k
from tests.support.tables import make_df, get_physical_plan, collect_sorted_tuples

INT_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<bigint>"
FLOAT_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(
    queries: list, candidates: list, k: int, skip_own_id: bool = False
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if not (skip_own_id and vec_id == query_id)
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("k", "shard_rows"), [(1, 1_000), (7, 11), (500, 60)])
def test_matches_brute_force_across_tile_sizes_with_ties(spark, k, shard_rows):
    rng = random.Random(k)
    rows = [
        (vec_id, rng.choices(range(-2, 3), k=3) if vec_id % 3 else [2, 2, 2])
        for vec_id in range(-9, 200)
    ]
    vectors = make_df(spark, rows, INT_EMBEDDINGS_SCHEMA)
    settings = {"query_block_rows": 8, "shard_rows": shard_rows, "fan_in": 3}
    result_df = top_k(
        vectors.filter("vec_id % 10 = 0"), vectors, k, skip_own_id=True, **settings
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 10 == 0], rows, k, True
    )
    assert "Join" not in get_physical_plan(result_df)


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [0.5, 2.0]), (2, [4.0]), (3, []), (4, [-1.0, 0.25, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [9.0]),
    ]
    vectors = make_df(
        spark,
        [*valid_rows, *valid_rows, (2, [5.0]), *invalid_rows],
        FLOAT_EMBEDDINGS_SCHEMA,
    )
    name_collision_df = vectors.withColumns({"shard": lit("x"), "score": lit("x")})
    assert collect_sorted_tuples(
        top_k(name_collision_df, name_collision_df, 9)
    ) == brute_force_top_k(valid_rows, valid_rows, 9)
    assert top_k(vectors, vectors.filter("false"), 3).count() == 0
    assert top_k(vectors.filter("false"), vectors, 3).count() == 0
    assert top_k(vectors.limit(1), vectors.limit(1), 3, skip_own_id=True).count() == 0


def test_large_integer_scores_are_exact(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3])]
    vectors = make_df(spark, rows, INT_EMBEDDINGS_SCHEMA)
    assert collect_sorted_tuples(top_k(vectors, vectors, 2)) == brute_force_top_k(
        rows, rows, 2
    )


def test_quantize_rounds_down_and_scores_saturate_on_overflow(spark):
    vectors = make_df(
        spark, [(1, [-0.001, 0.5]), (2, [3e38, 0.0])], FLOAT_EMBEDDINGS_SCHEMA
    )
    quantized_df = vectors.withColumn("embedding", quantize(col("embedding"), 64))
    assert collect_sorted_tuples(quantized_df)[0] == (1, [-1, 32])
    assert collect_sorted_tuples(top_k(quantized_df, quantized_df, 1)) == [
        (1, 1, 1, 1025),
        (2, 1, 2, 2**63 - 1),
    ]
