"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from askveil.llm.bloom_cascade import build_bloom_prefilter
from askveil.llm.jaccard import JaccardJoin
from askveil.llm.minhash import Banding, NgramSets
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    words_of,
)
from tests.support.faults import losing_shuffle_output
from tests.support.tables import make_df, collect_sorted_tuples

SMALL_BLOCK_JOIN = JaccardJoin(block_ngrams=3_000, crowd_size=30)


def corpus() -> list[str | None]:
    rng = random.Random(0)
    base_words = generate_text(120, 1).split()
    chain_words = generate_text(400, 2).split()

    def mutate_base_text() -> str:
        positions = rng.sample(range(len(base_words)), rng.randint(0, 3))
        return " ".join(
            f"x{rng.random()}" if n in positions else word
            for n, word in enumerate(base_words)
        )

    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("ONE!", "one two", "!?", "a b c d e f g h", "a b c d e f g h i"),
        *(mutate_base_text() for _ in range(90)),
        *(
            " ".join(chain_words[start : start + 100])
            for start in rng.sample(range(0, 200, 8), 25)
        ),
        *(generate_text(60, seed) for seed in range(10, 30)),
        *(generate_text(num_words, 3) for num_words in (100_000, 95_000)),
    ]


def ngrams(text: str | None) -> set:
    words = words_of(text)
    return {
        tuple(words[start : start + 5]) or text or ""
        for start in range(max(1, len(words) - 4))
    }


def find_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    ngram_sets = [ngrams(text) for text in texts]
    similar_pairs = {}
    for i, j in combinations(range(len(texts)), 2):
        intersection_size = len(ngram_sets[i] & ngram_sets[j])
        if (
            similarity := intersection_size
            / (len(ngram_sets[i]) + len(ngram_sets[j]) - intersection_size)
        ) >= 0.8:
            similar_pairs[i, j] = similarity
    return similar_pairs


def compute_expected_clusters(texts: list[str | None]) -> list[tuple[int, int, int]]:
    similar_pairs, cluster_ids = find_similar_pairs(texts), list(range(len(texts)))
    for pair in similar_pairs:
        low, high = sorted(cluster_ids[node] for node in pair)
        cluster_ids = [
            low if cluster_id == high else cluster_id for cluster_id in cluster_ids
        ]
    return [
        (n, cluster_ids[n], sum(n in pair for pair in similar_pairs))
        for n in range(len(texts))
    ]


def test_uses_most_selective_banding_that_meets_target_recall():
    banding = JaccardJoin().banding
    assert banding == Banding(bands=35, rows=5)
    assert Banding(34, 5).recall(0.8) < 0.999999 <= banding.recall(0.8)
    with pytest.raises(ValueError, match="cannot give"):
        Banding.for_recall(0.1, 0.999999, 16)


def test_band_collisions_match_binomial_mean_and_variance():
    texts = [
        generate_text(num_words, seed) for seed in range(400) for num_words in (104, 84)
    ]
    buckets = Banding(35, 5).buckets(NgramSets.of(pa.array(texts), 5))
    collision_counts = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(35 * 0.8**5, rel=0.04)
    assert np.var(collision_counts) == pytest.approx(
        35 * 0.8**5 * (1 - 0.8**5), rel=0.2
    )


def test_clusters_and_degrees_match_brute_force(spark):
    texts = corpus()
    assert collect_sorted_tuples(
        JaccardJoin().classes(documents(spark, texts))
    ) == compute_expected_clusters(texts)


def test_tiling_large_groups_does_not_change_results(large_spark):
    texts = corpus()
    result = SMALL_BLOCK_JOIN.classes(documents(large_spark, texts))
    assert collect_sorted_tuples(result) == compute_expected_clusters(texts)


def generate_overlapping_texts(count: int) -> list[str]:
    """Return `count` near-duplicates of one text, then `count` distinct texts sharing a passage."""
    base_words = generate_text(150, 1).split()
    passage = generate_text(60, 2)
    near_duplicates = (
        " ".join([*base_words[: n % 150], f"x{n}", *base_words[n % 150 + 1 :]])
        for n in range(count)
    )
    return [
        *near_duplicates,
        *(f"{passage} {generate_text(20, 100 + n)}" for n in range(count)),
    ]


def test_large_groups_with_borderline_matches_are_exact_after_shuffle_output_loss(
    spark,
):
    texts = generate_overlapping_texts(60)
    borderline_texts = [
        f"{text} {generate_text(n % 30, n)}" for n, text in enumerate(texts[::3])
    ]
    texts = [generate_text(110, 1), *texts, *texts[:9], *borderline_texts]
    with losing_shuffle_output(spark):
        result = collect_sorted_tuples(
            SMALL_BLOCK_JOIN.classes(documents(spark, texts))
        )
    assert result == compute_expected_clusters(texts)


def test_large_groups_are_clustered_without_comparing_all_pairs(spark):
    compared_node_count = spark.sparkContext.accumulator(0)

    class CountingJoin(JaccardJoin):
        def _summaries(self, tiles):
            tiles = list(tiles)
            compared_node_count.add(sum(len(tile.nodes) for tile in tiles))
            return JaccardJoin._summaries(self, tiles)

    result = CountingJoin(block_ngrams=3_000).classes(
        documents(spark, generate_overlapping_texts(1_000))
    )
    assert collect_sorted_tuples(result) == [
        (n, 0, 999) if n < 1_000 else (n, n, 0) for n in range(2_000)
    ]
    # Without pruning by similarity bounds, each near-duplicate would appear in the tiles over 130 times.
    assert compared_node_count.value < 2_000


def test_pairs_returns_each_edge_between_distinct_ngram_sets_once(spark):
    texts = corpus()
    edges, members = SMALL_BLOCK_JOIN.pairs(documents(spark, texts))
    ngram_sets = [ngrams(text) for text in texts]
    nodes = [ngram_sets.index(ngram_set) for ngram_set in ngram_sets]
    assert collect_sorted_tuples(members) == list(enumerate(nodes))
    assert collect_sorted_tuples(edges) == [
        (*pair, similarity)
        for pair, similarity in find_similar_pairs(texts).items()
        if {*pair} <= {*nodes}
    ]


def test_deduplicate_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (5, other_text),
        (8, None),
        (9, ""),
    ]
    rows += [(None, "a"), (None, "a"), (None, "b")]
    colliding_columns = {
        name: lit(name) for name in ("class_id", "node", "row", "text_hash")
    }
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(colliding_columns)
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (None, "a"),
        (None, "b"),
        (3, f"{text} more"),
        (5, other_text),
        (8, None),
    ]
    assert collect_sorted_tuples(deduplicated) == [
        (*row, *colliding_columns) for row in expected
    ]


@pytest.mark.parametrize("screen_bytes", [0, 32, 1 << 20])
def test_deduplicate_is_independent_of_bloom_filter_size(spark, screen_bytes):
    texts = [
        *generate_overlapping_texts(20),
        *(generate_text(40, seed) for seed in range(200, 400)),
    ]
    deduplicated = JaccardJoin(screen_bytes=screen_bytes).deduplicate(
        documents(spark, texts)
    )
    assert collect_sorted_tuples(deduplicated) == [
        (n, texts[n])
        for n, cluster_id, _ in compute_expected_clusters(texts)
        if n == cluster_id
    ]


@pytest.mark.parametrize(
    ("listed", "most_bytes", "share"),
    [(0, 64, 0), (1_000, 1 << 20, 1 / 64), (1_000, 400, 1 / 4), (1_000, 100, 1)],
)
def test_bloom_prefilter_has_no_false_negatives_and_trades_false_positives_for_size(
    spark, listed, most_bytes, share
):
    filtered = spark.range(listed + 50_000).filter(
        build_bloom_prefilter(spark.range(listed), "id", most_bytes)
    )
    assert filtered.filter(col("id") < listed).count() == listed
    assert (filtered.count() - listed) / 50_000 == pytest.approx(share, rel=0.2)


def test_deduplicate_keeps_row_with_lowest_text_hash_for_duplicate_ids(spark):
    hashed = documents(spark, [generate_text(50, 1), generate_text(50, 2)]).select(
        xxhash64("text"), "text"
    )
    low_hash_text, high_hash_text = (text for _, text in sorted(hashed.collect()))
    rows = [
        (1, high_hash_text),
        (2, high_hash_text),
        (2, low_hash_text),
        (2, high_hash_text),
    ]
    deduplicated = JaccardJoin().deduplicate(make_df(spark, rows, DOCUMENTS_SCHEMA))
    assert collect_sorted_tuples(deduplicated) == [
        (1, high_hash_text),
        (2, low_hash_text),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(documents(spark, [])).count() == 0
