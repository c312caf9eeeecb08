"""Estimate a text's likelihood in each language from hashed byte n-gram counts."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, trim

from askveil.llm.ragged import get_string_buffers
from askveil.llm.tasks import rebatch_by_size, sanitize_text
from askveil.llm.words import byte_windows
from askveil.plans.tasks import Batches, map_batches

NGRAM_BYTES = (2, 4)
BUCKET_BITS = 16
MAX_LANGUAGES = 256

# Weight of the all-language background distribution in each profile, to smooth unseen n-grams.
BACKGROUND_SHARE = 0.05

_BUCKETS = 1 << BUCKET_BITS
_LETTERS = bytes(b if b > 0x7F or chr(b).isalpha() else 0 for b in range(256)).lower()
# 2^32 divided by the golden ratio, the usual factor for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


class LanguageProfiles(NamedTuple):
    """A naive Bayes model. It takes 67 MB at ``MAX_LANGUAGES``, so it is safe to broadcast."""

    languages: list[str]
    log_chances: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each full text's log-likelihood per language, relative to the most likely one.

        Overlapping n-grams are highly correlated, so scores are divided by the square root of the
        n-gram count. A text without letters scores all zeros.
        """
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        ngram_counts = np.zeros(len(texts))
        for buckets, starts in _hash_ngrams(texts):
            ngram_counts += np.add.reduceat(buckets > 0, starts, dtype=np.int64)
            for total, log_probs in zip(log_likelihoods, self.log_chances, strict=True):
                total += np.add.reduceat(log_probs[buckets], starts, dtype=np.float64)
        return (
            (log_likelihoods - log_likelihoods.max(axis=0))
            / np.sqrt(np.maximum(ngram_counts, 1))
        ).T


def learn_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train language profiles by counting the n-grams in ``text`` for each ``lang``.

    Rows with no language or no letters are ignored. Duplicate rows are counted each time.
    """
    language = lower(trim(col("lang").cast("string"))).alias("lang")
    examples = docs.select(language, sanitize_text().alias("text")).filter("lang <> ''")
    if (
        examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).count()
        > MAX_LANGUAGES
    ):
        raise ValueError(f"the column lang has over {MAX_LANGUAGES} values")
    partial_counts = map_batches(
        examples, _count_ngrams, "lang string, bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages, language_indices = np.unique(
        totals["lang"].to_numpy(), return_inverse=True
    )
    probs = np.zeros((len(languages), _BUCKETS))
    probs[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    probs /= probs.sum(axis=1, keepdims=True)
    background = (probs.sum(axis=0) + 1 / _BUCKETS) / (len(languages) + 1)
    smoothed = (1 - BACKGROUND_SHARE) * probs + BACKGROUND_SHARE * background
    return LanguageProfiles(languages.tolist(), np.log(smoothed).astype(np.float32))


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each position's hash bucket and each text's start offset, once per n-gram length.

    N-grams without letters hash to bucket 0.
    """
    data, offsets = get_string_buffers(texts)
    padding = max(NGRAM_BYTES) - 1
    letters = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
    padded = np.insert(letters, np.repeat(offsets[:-1], padding), 0)
    for width in NGRAM_BYTES:
        buckets = byte_windows(padded, width) * _HASH_FACTOR >> 32 - BUCKET_BITS
        yield buckets.astype(np.intp), offsets[:-1] + padding * np.arange(len(texts))


def _count_ngrams(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in rebatch_by_size(batches, "text"):
        encoded = batch["lang"].dictionary_encode()
        for index, language in enumerate(encoded.dictionary.to_pylist()):
            for buckets, _ in _hash_ngrams(
                batch["text"].filter(encoded.indices.to_numpy() == index)
            ):
                counts[language] += np.bincount(buckets, minlength=_BUCKETS)
    for language, bucket_counts in counts.items():
        nonzero_buckets = 1 + np.flatnonzero(bucket_counts[1:])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )
