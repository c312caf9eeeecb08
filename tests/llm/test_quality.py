"""Tests for word vectors, the neural network and the quality classifier built on them."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from askveil.llm import word_vectors
from askveil.llm.network import fit_temperature, fit_calibrated, sigmoid
from askveil.llm.quality import fit_quality, filter_by_quality, score_quality
from askveil.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_word_vectors
from askveil.llm.words import tokenize_with_punctuation
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.tables import make_df, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(seeds: range) -> list[str]:
    """Generate one text per seed. Seeds divisible by four produce low-quality text."""
    return [
        generate_text(80, seed, 300).replace(" ", " " if seed % 4 else "$$$ ")
        for seed in seeds
    ]


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + [
        "prices rose sharply",
        *EDGE_CASE_TEXTS,
    ]
    embeddings = learn_word_vectors(documents(spark, texts).repartition(5))
    assert (embeddings == learn_word_vectors(documents(spark, texts).coalesce(1))).all()
    cat, dog, rose = pool_word_vectors(pa.array(["cat", "dog", "rose"]), embeddings)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1)
    assert abs(cat @ rose) < 0.5


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    embeddings = np.random.default_rng(0).normal(
        0, 0.125, (word_vectors.NUM_ROWS, DIMENSIONS)
    )
    texts = pa.array([generate_text(100, 1), "", generate_text(21, 2)])
    unchunked = pool_word_vectors(texts, embeddings)
    monkeypatch.setattr(word_vectors, "_POOLED_WORDS", 7)
    assert pool_word_vectors(texts, embeddings) == pytest.approx(unchunked)
    assert not unchunked[1].any()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1_200, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_calibrated(points[:800], labels[:800])
    assert np.mean((network.probabilities(points[800:]) >= 0.5) == labels[800:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark):
    docs = documents(spark, [*generate_labelled_texts(range(120)), *EDGE_CASE_TEXTS])
    labels = [(n, int(n % 4 > 0)) for n in range(120)]
    labels += [*labels[:9], (None, 1), (5, None), (6, 7), (120, 0), (999, 0)]
    model = fit_quality(
        docs.union(docs), make_df(spark, labels, LABELS_SCHEMA), most_examples=100
    )
    assert (
        model.scores(pa.array(generate_labelled_texts(range(200, 240)))) >= 0.5
    ).tolist() == [n % 4 > 0 for n in range(40)]

    edge_case_docs = documents(
        spark, [*EDGE_CASE_TEXTS, generate_text(500_000, 1, 300)]
    ).withColumn("score", lit("clash"))
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_quality(edge_case_docs, model).select("doc_id", "score")
        )
    ]
    assert scores[:3] == [model.base_rate] * 3
    assert all(0 <= score <= 1 for score in scores)
    filtered = filter_by_quality(edge_case_docs, model).select("doc_id", "score")
    scored_docs_with_words = list(enumerate(scores))[4:]
    assert collect_sorted_tuples(filtered) == [
        (n, "clash") for n, score in scored_docs_with_words if score >= 0.5
    ]


def test_vectors_and_scores_match_reference_implementation(spark):
    texts = [*generate_labelled_texts(range(24)), *EDGE_CASE_TEXTS[3:]]
    hashes = [
        tokenize_with_punctuation(pa.array([text])).hashes().tolist() for text in texts
    ]
    context_sums = defaultdict(lambda: np.zeros(DIMENSIONS))
    for left, right in (
        pair for word_hashes in hashes for pair in pairwise(word_hashes)
    ):
        for word_hash, context_bytes in (
            (right, left.to_bytes(8)[:2]),
            (left, right.to_bytes(8)[2:4]),
        ):
            for byte in context_bytes:
                context_sums[word_hash % word_vectors.NUM_ROWS][byte % DIMENSIONS] += (
                    -1 if byte > 127 else 1
                )

    def compute_features(word_hashes: list[int]) -> list[float]:
        rows = (
            context_sums[word_hash % word_vectors.NUM_ROWS] for word_hash in word_hashes
        )
        vectors = [row / max(np.linalg.norm(row), 1) for row in rows]
        n = len(word_hashes)
        norm = np.linalg.norm(sum(vectors))
        lag_similarities = [
            sum(map(np.dot, vectors, vectors[lag:])) / max(n - lag, 1) for lag in (1, 2)
        ]
        pairwise_similarity = max(norm**2 - n, 0) / max(n * (n - 1), 1)
        return [
            *sum(vectors) / max(norm, 1),
            *lag_similarities,
            pairwise_similarity,
            n**-0.5,
        ]

    docs = documents(spark, texts)
    labels = [(n, int(n % 4 > 0)) for n in range(24)]
    model = fit_quality(docs, make_df(spark, labels, LABELS_SCHEMA))
    expected = model.network.probabilities(
        np.array([compute_features(word_hashes) for word_hashes in hashes])
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_quality(docs, model).select("doc_id", "score")
        )
    ]
    assert scores == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_base_rate_without_both_classes(spark, labels, score):
    docs = documents(spark, ["a b", "c d"])
    model = fit_quality(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert (
        collect_sorted_tuples(score_quality(docs, model).select("score"))
        == [(score,)] * 2
    )


def test_fit_and_score_handle_empty_corpus(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs, fit_quality(docs, make_df(spark, [(1, 1)], LABELS_SCHEMA))
        ).count()
        == 0
    )
