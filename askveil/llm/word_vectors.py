"""Learn word vectors by random indexing and pool them into document features.

Every word has a fixed, sparse random index vector derived from its hash. A word's embedding is the
sum of its neighbours' index vectors across the corpus, so words used in similar contexts have
similar vectors. See Sahlgren, "An introduction to random indexing" (TKE 2005).

Words are hashed to a fixed number of rows, so the table does not grow with the corpus. Case is
preserved and runs of punctuation count as words, as both are strong signals of text quality.
"""

from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from askveil.llm.ragged import binary_array
from askveil.llm.tasks import rebatch_by_size, sanitize_text
from askveil.llm.words import tokenize_with_punctuation
from askveil.plans.sizing import input_bytes
from askveil.plans.tasks import Batches, map_batches

NUM_ROWS = 1 << 16
DIMENSIONS = 64
NONZEROS = 2

# Token distances at which similarity is measured. Punctuation may separate a repeated word.
GAPS = (1, 2)
NUM_FEATURES = DIMENSIONS + len(GAPS) + 2

# Every task shuffles a full table, so give each one enough input to amortize that cost.
_TASK_BYTES = 1 << 30
_MAX_TASKS = 1 << 16

_NUM_BLOCKS = 256
_POOLED_WORDS = 1 << 12


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a table of unit word vectors from all words in ``text``. Unused rows are zero.

    Each task computes a table of partial sums, and the tables are merged block by block. The sums
    are integers, so the result does not depend on how the rows are partitioned.
    """
    schema = "block int, sums binary"
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, min(input_bytes(docs) // _TASK_BYTES, _MAX_TASKS))
    texts = docs.select(sanitize_text().alias("text")).coalesce(num_tasks)
    partial_sums = map_batches(texts, _sum_contexts, schema)
    sums_by_block = partial_sums.repartition("block").sortWithinPartitions("block")
    table = np.zeros((_NUM_BLOCKS, NUM_ROWS * DIMENSIONS // _NUM_BLOCKS), np.float32)
    for block, vectors in map_batches(
        sums_by_block, _merge_and_normalize_blocks, schema
    ).collect():
        table[block] = np.frombuffer(vectors, np.float32)
    return table.reshape(NUM_ROWS, DIMENSIONS)


def _sum_contexts(batches: Batches) -> Batches:
    sums = np.zeros(NUM_ROWS * DIMENSIONS, np.int64)
    for batch in rebatch_by_size(batches, "text"):
        words = tokenize_with_punctuation(batch["text"])
        hashes = words.hashes()
        row_offsets = (hashes % NUM_ROWS).astype(np.intp) * DIMENSIONS
        same_text_mask = np.ones(len(hashes) + 1, np.int64)
        same_text_mask[words.offsets] = 0
        # A word has separate index vectors as a left and as a right neighbour. Each nonzero entry
        # takes its dimension and sign from a hash byte that is not used for the row index.
        hash_bytes = iter(hashes.view(np.int8).reshape(-1, 8).T[::-1])
        for target, neighbour in ((np.s_[1:], np.s_[:-1]), (np.s_[:-1], np.s_[1:])):
            for _ in range(NONZEROS):
                hash_byte = next(hash_bytes)[neighbour]
                signs = (hash_byte >> 7 | 1) * same_text_mask[1:-1]
                np.add.at(
                    sums, row_offsets[target] + (hash_byte & DIMENSIONS - 1), signs
                )
    if sums.any():
        blocks = binary_array(
            sums, np.arange(_NUM_BLOCKS + 1) * (sums.nbytes // _NUM_BLOCKS)
        )
        yield pa.record_batch(
            {
                "block": np.arange(_NUM_BLOCKS, dtype=np.int32),
                "sums": blocks.cast(pa.binary()),
            }
        )


def _merge_and_normalize_blocks(batches: Batches) -> Batches:
    rows = (
        row for batch in rebatch_by_size(batches, "sums") for row in batch.to_pylist()
    )
    for block, partials in groupby(rows, itemgetter("block")):
        total = sum(np.frombuffer(partial["sums"], np.int64) for partial in partials)
        vectors = total.reshape(-1, DIMENSIONS).astype(np.float64)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        yield pa.record_batch(
            {"block": np.int32([block]), "sums": [vectors.astype(np.float32).tobytes()]}
        )


def pool_word_vectors(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Compute ``NUM_FEATURES`` features over each full text; all zero for a text with no words.

    The features are the normalized mean word vector; the mean similarity of word pairs, at each
    distance in ``GAPS`` and over all pairs; and the inverse square root of the word count.
    """
    words = tokenize_with_punctuation(texts)
    row_indices = (words.hashes() % NUM_ROWS).astype(np.intp)
    vector_sums = np.zeros((len(texts), DIMENSIONS))
    similarity_sums = np.zeros((len(texts), len(GAPS)))
    ones = np.ones(_POOLED_WORDS, np.float32)
    for text_index, (text_start, text_end) in enumerate(
        pairwise(words.offsets.tolist())
    ):
        for start in range(text_start, text_end, _POOLED_WORDS):
            vectors = table.take(
                row_indices[start : min(text_end, start + _POOLED_WORDS + GAPS[-1])],
                axis=0,
            )
            vector_sums[text_index] += ones[: len(vectors)] @ vectors[:_POOLED_WORDS]
            for gap_index, gap in enumerate(GAPS):
                shifted = vectors[gap : gap + _POOLED_WORDS]
                similarity_sums[text_index, gap_index] += np.vdot(
                    vectors[: len(shifted)], shifted
                )

    counts = np.diff(words.offsets)[:, None]
    norms = np.linalg.norm(vector_sums, axis=1, keepdims=True)
    return np.hstack(
        [
            vector_sums / np.maximum(norms, 1),
            similarity_sums / np.maximum(counts - GAPS, 1),
            np.maximum(norms**2 - counts, 0) / np.maximum(counts * (counts - 1), 1),
            (counts > 0) / np.sqrt(np.maximum(counts, 1)),
        ]
    )
