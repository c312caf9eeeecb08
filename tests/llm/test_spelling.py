"""Tests for spelling variant grouping against an all-pairs reference, using synthetic words."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from askveil.llm import spelling
from askveil.llm.position_index import PositionIndex
from askveil.llm.spelling import count_words, group_variants, extract_words
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.tables import make_df, collect_sorted_tuples

VOCABULARY_SCHEMA = "word string, n bigint"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    deletion_positions = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in deletion_positions)


def brute_force_corrections(counts: dict[str, int], dominance: int = 10) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if candidates and counts[best] >= dominance * counts[word] else None
        )

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word in sorted(counts)
    ]


@pytest.mark.parametrize("extra", [0, 1])
def test_position_index_returns_exactly_the_words_at_edit_distance_one(extra):
    words, queries = (
        list(product((7, 8, 0x1F600), repeat=length)) for length in (5, 5 + extra)
    )
    candidate_ranges = np.tile([3, 200], (len(queries), 1))
    windows = np.tile([0, 6], (len(queries), 1))
    matches = PositionIndex(np.array(words)).one_edit_away(
        np.array(queries), candidate_ranges, windows
    )
    assert list(zip(*matches, strict=True)) == [
        (query_index, word_index)
        for query_index, query in enumerate(queries)
        for word_index in range(3, 200)
        if is_one_edit_apart(query, words[word_index])
    ]


@pytest.mark.parametrize(("dominance", "most_group_words"), [(10, 2_048), (2, 3)])
def test_dense_vocabulary_matches_brute_force(any_spark, dominance, most_group_words):
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("aab\uffee😀", k=rng.randrange(7))): 10 ** rng.randrange(8)
        for _ in range(1_500)
    }
    vocabulary = make_df(any_spark, counts.items(), VOCABULARY_SCHEMA)
    variants_df = group_variants(vocabulary, dominance, most_group_words)
    assert collect_sorted_tuples(variants_df) == brute_force_corrections(
        counts, dominance
    )


def test_longest_possible_correction_chain_resolves_to_root(spark):
    counts = {"x" * length: 2**length for length in range(63)}
    variants_df = group_variants(
        make_df(spark, counts.items(), VOCABULARY_SCHEMA), dominance=2
    )
    assert collect_sorted_tuples(variants_df.select("root").distinct()) == [("x" * 62,)]


def test_splits_words_with_common_prefix_into_bounded_groups(spark):
    words = spark.range(20_000).selectExpr(
        "concat('commonstemof', 100000 + id) AS word", "2L AS n"
    )
    groups = spelling._build_bounded_groups(words, 200).groupBy(
        "length", "outside", "low", "part"
    )
    max_group_size, total_entries = (
        groups.count().agg(F.max("count"), F.sum("count")).first()
    )
    assert max_group_size <= 200
    assert total_entries < 20 * words.count()


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 3_000
    rows = [
        ("word", 15),
        ("word", 15),
        ("ward", 3),
        (long_word, 20),
        (long_word[1:], 2),
        ("", 1),
        ("a", 10),
    ]
    vocabulary = make_df(
        spark, [*rows, (None, 5), ("wort", None), ("wore", 0)], VOCABULARY_SCHEMA
    )
    name_collision_df = vocabulary.withColumns(
        {name: lit("x") for name in ("form", "length", "best")}
    )
    assert collect_sorted_tuples(
        group_variants(name_collision_df)
    ) == brute_force_corrections(dict(rows) | {"word": 30})
    assert collect_sorted_tuples(group_variants(vocabulary.filter("false"))) == []


def test_counts_maximal_letter_sequences_as_words(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Spelling SPELLING9spelling short short",
        "Ärgerlich ärgerlich Ärgerlich",
    ]
    texts += ["x " * 200_000 + "lastword", "lastword"]
    docs = documents(spark, texts).withColumn("word", lit("clash"))
    assert collect_sorted_tuples(count_words(extract_words(docs))) == [
        ("endoftext", 3),
        ("lastword", 2),
        ("spelling", 3),
        ("Ärgerlich", 2),
    ]
