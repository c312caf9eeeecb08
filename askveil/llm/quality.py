"""Score text quality with a classifier trained on a small labelled sample.

Word vectors are trained unsupervised on the whole corpus. The network is then trained on the
pooled vectors of at most ``most_examples`` labelled documents. Scores depend only on the document
text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from askveil.llm.network import NeuralNetwork, fit_calibrated
from askveil.llm.ragged import get_list_buffers, matrix_to_list_array
from askveil.llm.tasks import map_values, sanitize_text
from askveil.llm.word_vectors import NUM_FEATURES, learn_word_vectors, pool_word_vectors

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5


class QualityModel(NamedTuple):
    """A fitted classifier. It takes 17 MB regardless of corpus size, so it is safe to broadcast.

    Attributes:
        word_vectors: The embedding table returned by ``learn_word_vectors``.
        network: ``None`` if the training examples did not include both classes.
        base_rate: The smoothed fraction of positive examples, or 0.5 with no training examples.
    """

    word_vectors: np.ndarray
    network: NeuralNetwork | None
    base_rate: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality.

        Falls back to the base rate if the text has no words or the model has no network.
        """
        if self.network is None:
            return np.full(len(texts), self.base_rate)
        features = pool_word_vectors(texts, self.word_vectors)
        return np.where(
            features.any(axis=1), self.network.probabilities(features), self.base_rate
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, most_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a binary text quality classifier.

    Labels other than 0 and 1, null ids and texts without words are ignored. Duplicate ids in
    either input are deduplicated to one example with the minimum label.

    Args:
        docs: The corpus, with ``doc_id`` and ``text`` columns.
        labels: Rows of ``doc_id`` and ``quality`` for a subset of the documents.
        most_examples: Maximum size of the training sample, which is selected by id hash. Only its
            ids and labels are broadcast, and pooled vectors are collected rather than texts.
    """
    spark = docs.sparkSession
    word_vectors = learn_word_vectors(docs)
    sample = (
        labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("quality"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(most_examples)
    )
    broadcast_vectors = spark.sparkContext.broadcast(word_vectors)
    pooled = map_values(
        spark,
        sanitize_text(),
        lambda texts: matrix_to_list_array(
            pool_word_vectors(texts, broadcast_vectors.value)
        ),
        "array<double>",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .withColumn("features", pooled)
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    broadcast_vectors.destroy()

    features = get_list_buffers(examples["features"].combine_chunks())[0].reshape(
        -1, NUM_FEATURES
    )
    has_words = features.any(axis=1)
    features = features[has_words]
    targets = examples["quality"].to_numpy()[has_words]
    network = (
        fit_calibrated(features, targets) if 0 < targets.sum() < len(targets) else None
    )
    return QualityModel(
        word_vectors, network, float(targets.sum() + 1) / (len(targets) + 2)
    )


def _score(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(texts))

    return map_values(docs.sparkSession, sanitize_text(), score_batch, "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column computed from the full ``text``, replacing any existing one.

    The row count is preserved, identical texts get the same score, and null is treated as empty.
    """
    return docs.withColumn("score", _score(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged.

    Null texts and texts with no letters or digits are dropped, as they have nothing to train on.
    """
    has_words = sanitize_text().rlike(r"[\p{L}\p{N}]")
    return docs.filter(has_words).filter(_score(docs, model) >= threshold)
