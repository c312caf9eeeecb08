"""Tests for Strassen multiplication, top-k heaps and hard negative mining against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from askveil.llm import strassen
from askveil.llm.hard_negatives import mine_hard_negatives
from askveil.llm.heaps import TopKHeaps
from askveil.llm.queries import build_training_triples
from askveil.llm.strassen import INT64_MAX, inner_products
from tests.support.tables import make_df, get_physical_plan, collect_sorted_tuples

INT_EMBEDDINGS_SCHEMA = "vec_id bigint, label int, embedding array<bigint>"


def brute_force_hard_negatives(
    anchors: list, rows: list, top_k: int = 5
) -> list[tuple]:
    triples = []
    for anchor_id, anchor_label, anchor_vector in anchors:
        scored = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in rows
            if vec_id != anchor_id
        )
        for positive_distance, positive_id, _ in [row for row in scored if row[2]][
            :top_k
        ]:
            negatives = [
                r
                for r in scored
                if not r[2]
                and 80 * positive_distance >= 100 * r[0] >= 100 * positive_distance
            ]
            triples += [
                (
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    -positive_distance,
                    -negative_distance,
                )
                for rank, (negative_distance, negative_id, _) in enumerate(
                    negatives[:top_k], 1
                )
            ]
    return sorted(triples)


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (16, 16, 16), (13, 7, 29), (5, 0, 3), (0, 4, 2)]
)
def test_inner_products_are_exact_for_any_shape(shape):
    rows, width, columns = shape
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-(2**29), 2**29, (size, width)) for size in (rows, columns)
    )
    expected = left.astype(object) @ right.astype(object).T
    assert inner_products(left, right, leaf_size=1).tolist() == expected.tolist()


def test_strassen_uses_seven_multiplications_per_level(monkeypatch):
    multiply, shapes = strassen._multiply, []
    monkeypatch.setattr(
        strassen,
        "_multiply",
        lambda *args: shapes.append(args[0].shape) or multiply(*args),
    )
    inner_products(np.ones((64, 64), np.int64), np.ones((64, 64), np.int64))
    assert [shapes.count((size, size)) for size in (64, 32, 16)] == [1, 7, 49]


def test_inner_products_saturate_on_int64_overflow():
    vectors = np.array([[INT64_MAX, INT64_MAX], [1, -1], [-INT64_MAX - 1, 0]])
    assert inner_products(vectors, vectors, 1)[0].tolist() == [INT64_MAX, 0, -INT64_MAX]


def test_merged_heaps_contain_global_top_k():
    candidates = np.random.default_rng(0).integers(0, [[9], [4], [30]], (3, 400))
    merged = TopKHeaps(10, 3)
    for batch in np.array_split(candidates, 7, axis=1):
        heaps = TopKHeaps(10, 3)
        heaps.push(*batch)
        merged.push(*heaps.entries())
    ranked = sorted(
        set(zip(*candidates, strict=True)), key=lambda entry: (-entry[1], entry[2])
    )
    expected = [
        [entry for entry in ranked if entry[0] == heap_id][:3] for heap_id in range(10)
    ]
    assert sorted(zip(*merged.entries(), strict=True)) == sorted(sum(expected, []))


@pytest.mark.parametrize(
    ("size", "tile_rows", "shard_bytes"), [(5, 512, 10**7), (3, 7, 3_000)]
)
def test_triples_match_brute_force_for_any_tiling_with_ties(
    spark, size, tile_rows, shard_bytes
):
    rng = random.Random(size)
    rows = [
        (
            n,
            rng.choice([0, 0, 1, 2, n]),
            rng.choices(range(-3, 4), k=5) if n % 3 else [1] * 5,
        )
        for n in range(-20, 400)
    ]
    vectors = make_df(spark, rows, INT_EMBEDDINGS_SCHEMA)
    tiling = {"tile_rows": tile_rows, "leaf_size": 2}
    anchors = vectors.filter("vec_id % 10 = 0")
    result = mine_hard_negatives(
        anchors, vectors, size, size, shard_bytes=shard_bytes, **tiling
    )
    assert (
        collect_sorted_tuples(result)
        == brute_force_hard_negatives([r for r in rows if r[0] % 10 == 0], rows, size)
        != []
    )
    assert "Join" not in get_physical_plan(result)


def test_score_windows_are_inclusive_and_empty_below_zero(spark):
    scores = {1: 100, 2: 0, 3: -5, 4: 2**62 + 1}, {
        5: 101,
        6: 100,
        7: 80,
        8: 79,
        9: 0,
        10: -5,
    }
    scores[1].update({11: (2**62 + 1) * 4 // 5, 12: (2**62 + 1) * 4 // 5 - 1})
    rows = [
        (n, label, [score]) for label in (0, 1) for n, score in scores[label].items()
    ]
    anchors = make_df(spark, [(0, 0, [1])], INT_EMBEDDINGS_SCHEMA)
    candidates = make_df(spark, rows, INT_EMBEDDINGS_SCHEMA)
    result = mine_hard_negatives(anchors, candidates).select(
        "positive_id", "negative_id"
    )
    assert collect_sorted_tuples(result) == [(1, 6), (1, 7), (2, 9), (4, 11)]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [
        (1, 0, [5, 1]),
        (2, 0, [5]),
        (3, 1, [4, 1, 9]),
        (4, 1, []),
        (5, 0, []),
    ]
    invalid_rows = [(6, None, [5]), (7, 1, None), (8, 1, [5, None]), (None, 1, [5])]
    vectors = make_df(
        spark, [*valid_rows, *valid_rows, *invalid_rows], INT_EMBEDDINGS_SCHEMA
    )
    with_collisions = vectors.withColumns(
        {name: lit("x") for name in ("score", "windows", "anchor_id")}
    )
    assert (
        collect_sorted_tuples(mine_hard_negatives(with_collisions, with_collisions))
        == brute_force_hard_negatives(valid_rows, valid_rows)
        != []
    )
    assert (
        collect_sorted_tuples(mine_hard_negatives(vectors, vectors.filter("false")))
        == []
    )
    assert (
        collect_sorted_tuples(mine_hard_negatives(vectors.filter("false"), vectors))
        == []
    )


def test_excludes_non_finite_vectors(spark):
    rows = [(0, 0, [1.0]), (1, 0, [1.0]), (2, 1, [0.9]), (3, 1, [float("nan")])]
    vectors = make_df(
        spark,
        [*rows, (4, 0, [float("inf")])],
        INT_EMBEDDINGS_SCHEMA.replace("<bigint", "<float"),
    )
    assert collect_sorted_tuples(build_training_triples(vectors)) == [
        (0, 1, 1, 2, 256 * 256, 256 * 230)
    ]
