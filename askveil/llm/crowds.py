"""Two exact bounds that prune most Jaccard join comparisons in a large bucket (a *crowd*).

A bucket grows large for two reasons: its texts share a passage and little else, or they are
near-duplicates of one text. Pairwise comparison takes quadratic time, but both cases can be
resolved in linear time from each text's full n-gram set alone. Neither bound introduces false
negatives or false positives, and unresolved pairs are compared as usual.

``members`` has one row per text in any large bucket, with its ``node``, ``text`` and set ``size``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    explode,
    ifnull,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from askveil.llm.minhash import NgramSets
from askveil.llm.ragged import list_array, positions_to_rows
from askveil.llm.tasks import rebatch_by_size, map_values
from askveil.plans.joins import join_lookup
from askveil.plans.staging import materialize
from askveil.plans.tasks import Batches, map_batches

# Approximate sample size for a bucket's consensus set. The sample does not affect the matches.
CONSENSUS_SAMPLE_SIZE = 32


def with_outlier_flag(
    rows: DataFrame, members: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Add ``is_loner``, true if the member has too many exclusive n-grams to match any other."""

    def find_ngram_owners(batches: Batches) -> Batches:
        # Pre-aggregate so that even a very common n-gram produces only one row per batch.
        for batch in rebatch_by_size(batches, "text"):
            sets = NgramSets.of(batch["text"], n)
            ngrams, first_indices, counts = np.unique(
                sets.hashes, return_index=True, return_counts=True
            )
            owner = batch["node"].take(
                pa.array(
                    positions_to_rows(sets.offsets, first_indices), mask=counts > 1
                )
            )
            yield pa.record_batch(
                {"ngram": ngrams.view(np.int64), "sole_holder": owner}
            )

    owners = map_batches(
        members.select("node", "text"),
        find_ngram_owners,
        "ngram bigint, sole_holder bigint",
    )
    exclusive_counts = (
        owners.repartition("ngram")
        .groupBy("ngram")
        .agg(when(count("*") == 1, F.min("sole_holder")).alias("node"))
        .filter(isnotnull("node"))
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    max_similarity = (col("size") - zeroifnull("private")) / col("size")
    flagged = rows.join(exclusive_counts, "node", "left").withColumn(
        "is_loner", max_similarity < threshold
    )
    return flagged.drop("private")


def with_core_flag(members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Add ``in_core``, such that any two core members of the same ``home`` bucket are similar.

    For any set P, if A is missing ``m`` of its n-grams and has ``e`` extra, and likewise B, they
    share at least ``|P| - mA - mB`` of at most ``|P| + eA + eB``. So they reach the threshold ``t``
    if ``m + t * e`` is below ``(1 - t) * |P| / 2`` for each. P is their bucket's consensus set.
    """
    consensus = materialize(_compute_consensus_ngrams(members, n))
    joined = join_lookup(members, consensus, ["home"], "left", salt="node").withColumn(
        "shared", array_size(array_intersect(_hash_ngrams(members, n), "consensus"))
    )
    consensus_size = array_size("consensus")
    shared = col("shared")
    distance = (consensus_size - shared) + threshold * (col("size") - shared)
    in_core = ifnull(distance < (1 - threshold) * consensus_size / 2, lit(False))
    return joined.withColumn("in_core", in_core).drop("consensus", "shared")


def _compute_consensus_ngrams(members: DataFrame, n: int) -> DataFrame:
    """Return the majority n-grams of each ``home``, from a sample of its ``home_size`` members."""
    sampled = members.filter(
        pmod(xxhash64("node"), col("home_size")) < CONSENSUS_SAMPLE_SIZE
    )
    ngram_counts = (
        sampled.select("home", _hash_ngrams(members, n).alias("ngrams"))
        .repartition("home")
        .select("home", explode("ngrams").alias("ngram"))
        .groupBy("home", "ngram")
        .agg(count("*").alias("votes"))
        .withColumn("most_votes", F.max("votes").over(Window.partitionBy("home")))
    )
    majority_ngrams = ngram_counts.filter("2 * votes > most_votes")
    return majority_ngrams.groupBy("home").agg(collect_list("ngram").alias("consensus"))


def _hash_ngrams(members: DataFrame, n: int) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = NgramSets.of(texts, n)
        return list_array(hashes.view(np.int64), offsets)

    return map_values(members.sparkSession, col("text"), hash_batch, "array<bigint>")
