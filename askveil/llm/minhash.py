"""Word n-gram sets and MinHash locality-sensitive hashing (LSH) for finding similar sets.

See Broder, "On the resemblance and containment of documents" (1997), and chapter 3 of Leskovec,
Rajaraman and Ullman, "Mining of Massive Datasets".
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from askveil.llm.ragged import lengths_to_offsets, concat_ranges
from askveil.llm.words import GOLDEN_RATIO_64, mix64, tokenize_words


class NgramSets(NamedTuple):
    """The distinct n-grams of each text in a batch, stored as sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "NgramSets":
        """Build each text's set. A text with fewer than ``n`` words, even none, has one n-gram."""
        words = tokenize_words(texts)
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that n-grams do not cross text boundaries.
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], n), 0)
        rolling_hashes = np.zeros(len(padded) - n + 1, np.uint64)
        for shift in range(n):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + padded[shift : shift + len(rolling_hashes)]
            )

        ngram_counts = np.maximum(word_counts - n + 1, 1)
        offsets = lengths_to_offsets(ngram_counts)
        hashes = mix64(
            rolling_hashes[
                concat_ranges(
                    words.offsets[:-1] + n * np.arange(len(texts)), ngram_counts
                )
            ]
        )
        for row in np.flatnonzero(word_counts == 0):
            hashes[offsets[row]] = xxhash.xxh3_64_intdigest(texts[row].as_py().encode())
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[offsets[:-1]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint per text, for detecting identical n-gram sets."""
        ngram_sets = (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        return pa.array(map(xxhash.xxh3_128_digest, ngram_sets), pa.binary())


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given similarity."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, ngram_sets: NgramSets) -> np.ndarray:
        """Return a 64-bit bucket key per set and band. Each band uses different hash seeds."""
        values = (ngram_sets.hashes >> 32).astype(np.uint32)
        starts = ngram_sets.offsets[:-1]
        seeds = mix64(
            np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        buckets = np.zeros((self.bands, len(starts)), np.uint64)
        permuted = np.empty_like(values)
        for bucket, band_seeds in zip(buckets, seeds.reshape(self), strict=True):
            for seed in band_seeds:
                # The values are already hashed, so an odd multiplier is a sufficient permutation.
                np.multiply(values, np.uint32(seed >> 32 | 1), out=permuted)
                bucket[:] = mix64(bucket + seed + np.minimum.reduceat(permuted, starts))
        return np.ascontiguousarray(buckets.T).view(np.int64)
