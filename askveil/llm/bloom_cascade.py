"""Exact set membership with a Bloom filter cascade, using only DataFrame functions.

The first filter holds the member keys. The second holds the first filter's false positives within
the universe, the third holds the members that pass the second, and so on until a filter has no
false positives. A column expression then classifies every key in that universe exactly, without a
join.
See Larisch et al., "CRLite: a scalable system for pushing all TLS revocations to all browsers"
(IEEE Security and Privacy 2017).
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    forall,
    from_json,
    get,
    getbit,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from askveil.plans.staging import materialize

ERROR_RATE = 1 / 256

# Filters are serialized with the query plan and sent to every executor, so their size is capped.
MAX_FILTER_BYTES = 32 << 20
PREFILTER_BYTES = 8 << 20
PREFILTER_PROBES = 6


def integer_array(values: Iterable[int]) -> Column:
    """Build an integer array that Spark constant-folds into one literal, regardless of length."""
    return from_json(lit(f"[{','.join(map(str, values))}]"), "array<bigint>")


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set whose membership test may return false positives.

    Attributes:
        words: The bit array, stored as signed 64-bit integers.
        probes: Number of hash functions applied to each key.
        seed: Hash seed that makes false positives independent across filters.
    """

    words: tuple[int, ...]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, error_rate: float, seed: int
    ) -> "BloomFilter":
        """Build a filter from ``count`` rows with a ``key``, collecting only the bit array."""
        n_probes = math.ceil(-math.log2(error_rate))
        n_words = math.ceil(count * n_probes / math.log(2) / 64)
        if 8 * n_words > MAX_FILTER_BYTES:
            raise ValueError(
                f"{count} keys are too many for one filter; take them in parts"
            )
        bit = _bit_index(col("key"), col("probe"), seed, n_words)
        words = dict(
            keys.withColumn("probe", explode(_probe_numbers(n_probes)))
            .select(bit.alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
            .collect()
        )
        return cls(
            tuple(words.get(index, 0) for index in range(n_words)), n_probes, seed
        )

    def might_contain(self, key: Column) -> Column:
        """Test membership with no false negatives, short-circuiting on the first unset bit."""
        words = integer_array(self.words)

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, probe, self.seed, len(self.words))
            word = get(words, shiftright(bit, 6).cast("int"))
            return getbit(word, bit.bitwiseAND(63).cast("int")) == 1

        return forall(_probe_numbers(self.probes), is_bit_set)


def build_bloom_prefilter(
    listed: DataFrame, column: str, max_bytes: int = PREFILTER_BYTES
) -> Column:
    """Build a Bloom filter predicate on ``column`` to prune rows before a shuffle.

    Every value in ``listed`` passes. The filter is capped at ``max_bytes``, so more values mean
    fewer bits per value and a higher false positive rate, until eventually all rows pass.
    """
    keys = listed.select(col(column).alias("key"))
    if not (count := keys.count()):
        return lit(False)
    n_probes = min(PREFILTER_PROBES, int(max_bytes // 8 * 64 * math.log(2) / count))
    if not n_probes:
        return lit(True)
    return BloomFilter.of(keys, count, 2.0**-n_probes, 0).might_contain(col(column))


def _probe_numbers(n_probes: int) -> Column:
    return sequence(lit(1), lit(n_probes))


def _bit_index(key: Column, probe: Column, seed: int, n_words: int) -> Column:
    return pmod(xxhash64(lit(seed), probe, key), 64 * n_words)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternate between member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @property
    def size_in_bytes(self) -> int:
        """Total size of the bit arrays across all levels, in bytes."""
        return sum(8 * len(level.words) for level in self.levels)

    def contains(self, key: Column) -> Column:
        """Test whether a key is a member. The result is exact only for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def build_cascade(
    listed: DataFrame,
    universe: DataFrame,
    universe_size: int | None = None,
    error_rate: float = ERROR_RATE,
) -> BloomCascade:
    """Build a cascade that distinguishes the ``listed`` keys from the rest of ``universe``.

    The universe is scanned once. Keys are deduplicated, null keys and other columns are ignored,
    and either input may be empty.

    Args:
        listed: The member keys, in a ``key`` column.
        universe: Every key that will ever be queried, in a ``key`` column of the same type.
        universe_size: Upper bound on the number of keys in the universe. The first level is sized
            to produce no more false positives than there are member keys, so the cascade's size
            grows only logarithmically with the size of the universe.
        error_rate: Maximum false positive rate per level.
    """
    if not 0 < error_rate < 1:
        raise ValueError("the error rate must lie between 0 and 1")
    key = col("key")
    members = materialize(listed.select(key).dropna().distinct())
    if not (count := members.count()):
        return BloomCascade(())
    levels = [
        BloomFilter.of(members, count, min(error_rate, count / (universe_size or 1)), 0)
    ]

    # Map-side aggregation emits each key once per task, so hot keys do not skew the shuffle.
    candidates = universe.filter(isnotnull(key) & levels[0].might_contain(key))
    false_positives = materialize(
        candidates.select(key, lit(False).alias("is_listed"))
        .union(members.withColumn("is_listed", lit(True)))
        .groupBy(key)
        .agg(bool_or("is_listed").alias("is_listed"))
        .filter("NOT is_listed")
        .select(key)
    )
    while count := false_positives.count():
        levels.append(BloomFilter.of(false_positives, count, error_rate, len(levels)))
        members, false_positives = false_positives, materialize(
            members.filter(levels[-1].might_contain(key))
        )
    return BloomCascade(tuple(levels))
