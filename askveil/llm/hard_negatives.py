"""Mine hard negatives: rows with another label that score almost as high as an anchor's positives.

The same exact search runs twice: first for the positives, then for the negatives in each positive's
score window. Candidates stay in their input partitions, and each task streams the anchors from the
shared directory. Each tile is multiplied with Strassen's algorithm, and the scores are pushed to
one top-k heap per window. Only the heaps are shuffled, to be merged. Rows are never grouped by
label or vector, so frequent values do not cause skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType

from askveil.functions.arrays import record
from askveil.llm.heaps import TopKHeaps
from askveil.llm.ragged import lengths_to_offsets, to_padded_matrix, concat_ranges
from askveil.llm.strassen import INT64_MAX, LEAF_SIZE, inner_products
from askveil.llm.tasks import SharedBlocks, rebatch_by_size
from askveil.llm.top_k import is_finite
from askveil.plans.staging import materialize
from askveil.plans.tasks import Batches, map_batches

TILE_ROWS = 512
SHARD_BYTES = 32 << 20

_POSITIVE_COLUMNS = ["positive_id", "positive_score"]
_ENTRY_COLUMNS = ["anchor_id", *_POSITIVE_COLUMNS, "score", "vec_id"]


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    *,
    tile_rows: int = TILE_ROWS,
    shard_bytes: int = SHARD_BYTES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return (anchor, positive, negative) triplets where the negative scores close to the positive.

    A score is the inner product with the anchor. Results are ranked by descending score, with ties
    broken by the smaller id. A positive scoring below zero has an empty window and so no negatives.

    Rows with a null id, label, vector or component are dropped, and an empty input gives no rows.
    Short vectors are zero-padded, and scores saturate at the bigint limits. Anchors are
    deduplicated by id, keeping the smallest (label, vector); a duplicate candidate id counts once
    per distinct score. Other columns are ignored.

    Args:
        anchors: Rows with ``vec_id``, an integer ``label`` and an integer ``embedding``.
        candidates: Rows with the same columns as ``anchors``.
        positives: Number of top same-label candidates per anchor, excluding the anchor itself.
        negatives: Number of top different-label candidates per positive.
        min_percent: A negative must score between this percentage and 100% of its positive's score.
        tile_rows: Number of anchors, and of candidates, per matrix multiplication.
        shard_bytes: Bytes of candidates that a task loads at a time.
        leaf_size: Matrix size at which the Strassen recursion stops.

    Returns:
        ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``.
    """
    if min(positives, negatives) < 1 or not 0 <= min_percent < 100:
        raise ValueError(
            "expected at least one positive and negative, and a percentage below 100"
        )
    candidates = _filter_valid_vectors(candidates)
    min_record = F.min(struct("label", "embedding")).alias("least")
    anchors = (
        _filter_valid_vectors(anchors)
        .groupBy(col("vec_id").alias("anchor_id"))
        .agg(min_record)
    )
    anchors = materialize(anchors.select("anchor_id", "least.*"))

    def find_top_k(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        blocks = SharedBlocks.of(queries, tile_rows)

        def search(batches: Batches) -> Batches:
            for shard in rebatch_by_size(batches, "embedding", shard_bytes):
                starts = range(0, len(shard), tile_rows)
                tiles = [
                    _to_numpy_arrays(shard[start : start + tile_rows], "vec_id")
                    for start in starts
                ]
                for block in blocks:
                    yield _fill_heaps(block, tiles, k, same_label, leaf_size)

        schema = ", ".join(f"{name} bigint" for name in _ENTRY_COLUMNS)
        return _merge_heaps(map_batches(candidates, search, schema), k)

    unbounded_window = _build_window_struct(
        lit(None), lit(None), lit(-INT64_MAX), lit(INT64_MAX)
    )
    top_positives = find_top_k(
        anchors.withColumn("windows", array(unbounded_window)), positives, True
    )

    score = col("score")
    low = ceil(score.cast("decimal(19, 0)") * min_percent / 100)
    windows = collect_list(
        _build_window_struct(col("vec_id"), score, low, score)
    ).alias("windows")
    queries = anchors.join(
        top_positives.filter(score >= 0).groupBy("anchor_id").agg(windows), "anchor_id"
    )
    return find_top_k(queries, negatives, False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    types = (
        vectors.schema["label"].dataType,
        vectors.schema["embedding"].dataType.elementType,
    )
    if not all(isinstance(dtype, IntegralType) for dtype in types):
        raise TypeError("labels and components must be integers; see top_k.quantized")
    is_valid = isnotnull("vec_id") & isnotnull("label") & is_finite(col("embedding"))
    return vectors.filter(is_valid).select(
        col("vec_id").cast("bigint"),
        col("label").cast("bigint"),
        col("embedding").cast("array<bigint>"),
    )


def _build_window_struct(*values: Column) -> Column:
    names = (*_POSITIVE_COLUMNS, "low", "high")
    return record(
        **{
            name: value.cast("bigint")
            for name, value in zip(names, values, strict=True)
        }
    )


def _merge_heaps(entries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` entries per window. Spark also applies the limit before the shuffle."""
    window_spec = Window.partitionBy("anchor_id", *_POSITIVE_COLUMNS).orderBy(
        desc("score"), "vec_id"
    )
    ranked = entries.withColumn("rank", dense_rank().over(window_spec))
    return ranked.filter(col("rank") <= k).distinct()


def _to_numpy_arrays(
    rows: pa.RecordBatch, id_column: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows[id_column].to_numpy(),
        rows["label"].to_numpy(),
        to_padded_matrix(rows["embedding"]),
    )


def _fill_heaps(
    block: pa.RecordBatch, tiles: list[tuple], k: int, same_label: bool, leaf_size: int
) -> pa.RecordBatch:
    """Return one shard's top ``k`` candidates for each score window in a block of anchors."""
    anchor_ids, anchor_labels, anchors = _to_numpy_arrays(block, "anchor_id")
    windows = block["windows"].flatten()
    counts = block["windows"].value_lengths().to_numpy()
    low = windows.field("low").to_numpy()
    high = windows.field("high").to_numpy()
    offsets = lengths_to_offsets(counts)[:-1]
    heaps = TopKHeaps(len(windows), k)
    upper_bound = np.maximum.reduceat(high, offsets)[:, None]
    for ids, labels, vectors in tiles:
        scores = inner_products(anchors, vectors, leaf_size)
        # Prefilter on each anchor's loosest window bounds; few scores pass once the heaps are full.
        lower_bound = np.minimum.reduceat(np.maximum(low, heaps.roots), offsets)[
            :, None
        ]
        rows, columns = np.nonzero((scores >= lower_bound) & (scores <= upper_bound))
        is_eligible = (anchor_labels[rows] == labels[columns]) == same_label
        is_eligible &= anchor_ids[rows] != ids[columns]
        rows = rows[is_eligible]
        columns = columns[is_eligible]
        heap_idx = concat_ranges(offsets[rows], counts[rows])
        rows, columns = np.repeat([rows, columns], counts[rows], axis=1)
        score = scores[rows, columns]
        in_window = (low[heap_idx] <= score) & (score <= high[heap_idx])
        heaps.push(heap_idx[in_window], score[in_window], ids[columns[in_window]])

    heap_idx, score, vec_id = heaps.entries()
    positive_cols = [windows.field(name).take(heap_idx) for name in _POSITIVE_COLUMNS]
    return pa.record_batch(
        [np.repeat(anchor_ids, counts)[heap_idx], *positive_cols, score, vec_id],
        _ENTRY_COLUMNS,
    )
