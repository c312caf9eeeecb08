"""Exact top-k maximum inner product search.

Candidates are hash-partitioned into shards of bounded size, so each is shuffled once. Queries are
written to shared storage and streamed against every shard in blocks. Each tile multiplies a query
block by a shard and applies a partial sort, producing one top-k list per query. The lists are then
merged by a tree reduction with bounded fan-in. Neither side is collected or broadcast.

Shards are searched in rounds that grow by a factor of the fan-in. After the first round, a tile
emits only candidates that outrank the query's current k-th result. The entries shuffled per query
therefore grow logarithmically with the number of candidates; only the scoring is quadratic.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    forall,
    get,
    ifnull,
    isnotnull,
    lit,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from askveil.llm.ragged import list_array, lengths_to_offsets, to_padded_matrix
from askveil.llm.tasks import SharedBlocks, rebatch_by_key
from askveil.plans.staging import materialize
from askveil.plans.tasks import Batches, map_batches

QUERY_BLOCK_ROWS = 4_096
SHARD_ROWS = 8_192
FAN_IN = 32
MAX_TASKS = 16_384

# Maximum number of scores that a task holds in memory at once.
PRODUCT_CELLS = 1 << 21

_SHARD_ORDER = ("shard", "vec_id", "embedding")
_INT64_INFO = np.iinfo(np.int64)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return ifnull(all_finite, lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``, so scores are exact."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    shard_rows: int = SHARD_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Ties are broken by ascending id. Rows with a null id or a vector that fails ``is_finite`` are
    dropped, and the result is empty if either input is. Duplicate ids are deduplicated, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded. Integer vectors produce
    exact integer scores, clamped to the bigint range; other types produce doubles. Other columns
    are ignored.

    Args:
        queries: DataFrame with ``vec_id`` and ``embedding`` columns.
        candidates: DataFrame with ``vec_id`` and ``embedding`` columns.
        k: Maximum number of results per query.
        skip_own_id: Whether to exclude the candidate with the same id as the query.
        query_block_rows: Number of queries that a task holds in memory at once.
        shard_rows: Average number of candidates per shard.
        fan_in: Maximum number of top-k lists merged at once.

    Returns:
        DataFrame with ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` columns.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    input_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries, candidates = _filter_valid_vectors(
        queries, element_type
    ), _filter_valid_vectors(candidates, element_type)
    queries = queries.groupBy(col("vec_id").alias("query_id")).agg(
        F.min("embedding").alias("embedding")
    )
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))
    candidates = candidates.withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards).cast("int")
    )
    schema = f"query_id bigint, shard int, best array<struct<score: {element_type}, vec_id: bigint>>"

    def search_shard_range(round_queries: DataFrame, start: int, end: int) -> DataFrame:
        query_blocks = SharedBlocks.of(round_queries, query_block_rows)

        def search_partition(batches: Batches) -> Batches:
            for shard in rebatch_by_key(batches, ["shard"]):
                yield from _search_shard(shard, query_blocks, k, skip_own_id)

        round_candidates = candidates.filter(col("shard").between(start, end - 1))
        num_tasks = min(end - start, MAX_TASKS)
        partitioned = round_candidates.repartitionById(
            num_tasks, pmod("shard", num_tasks)
        )
        return map_batches(
            partitioned.sortWithinPartitions(*_SHARD_ORDER), search_partition, schema
        )

    num_searched = min(num_shards, fan_in)
    results = _merge_tree(
        search_shard_range(queries, 0, num_searched), num_searched, k, fan_in
    )
    while num_searched < num_shards:
        results, end = materialize(results), min(num_shards, num_searched * fan_in)
        thresholds = results.select("query_id", get("best", k - 1).alias("bar"))
        new_results = search_shard_range(
            queries.join(thresholds, "query_id", "left"), num_searched, end
        )
        results = _merge_tree(results.union(new_results), end, k, fan_in)
        num_searched = end
    return results.select("query_id", posexplode("best").alias("place", "hit")).select(
        "query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    return vectors.filter(isnotnull("vec_id") & is_finite(col("embedding"))).select(
        col("vec_id").cast("bigint"), col("embedding").cast(f"array<{element_type}>")
    )


def _merge_tree(results: DataFrame, num_shards: int, k: int, fan_in: int) -> DataFrame:
    while num_shards > 1:
        results = _merge_level(results, k, fan_in)
        num_shards = math.ceil(num_shards / fan_in)
    return results


def _merge_level(results: DataFrame, k: int, fan_in: int) -> DataFrame:
    def compare_hits(left: Column, right: Column) -> Column:
        ranks_higher = (left.score > right.score) | (
            (left.score == right.score) & (left.vec_id < right.vec_id)
        )
        return when(ranks_higher, -1).when(left == right, 0).otherwise(1)

    merged = F.slice(array_sort(flatten(collect_list("best")), compare_hits), 1, k)
    parent_shard = expr(f"int(shard div {fan_in:d})").alias("shard")
    return results.groupBy("query_id", parent_shard).agg(merged.alias("best"))


def _search_shard(
    shard: pa.RecordBatch, query_blocks: SharedBlocks, k: int, skip_own_id: bool
) -> Batches:
    ids, first_indices = np.unique(shard["vec_id"].to_numpy(), return_index=True)
    vectors = to_padded_matrix(shard["embedding"].take(first_indices))
    tile_rows = max(1, PRODUCT_CELLS // len(ids))
    for block in query_blocks:
        for tile in (
            block[start : start + tile_rows]
            for start in range(0, len(block), tile_rows)
        ):
            top_hits = _top_k_for_tile(tile, ids, vectors, k, skip_own_id)
            shard_ids = pa.repeat(shard["shard"][0], len(tile))
            results = pa.record_batch(
                {"query_id": tile["query_id"], "shard": shard_ids, "best": top_hits}
            )
            yield results.filter(pc.greater(top_hits.value_lengths(), 0))


def _top_k_for_tile(
    tile: pa.RecordBatch,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.ListArray:
    """Return each query's top ``k`` candidates that outrank its ``bar`` threshold, if set."""
    queries = to_padded_matrix(tile["embedding"])
    num_dims = min(queries.shape[1], vectors.shape[1])
    queries, candidates = _cast_for_exact_matmul(
        queries[:, :num_dims], vectors[:, :num_dims]
    )
    scores = queries @ candidates.T
    if scores.dtype == object:
        scores = scores.clip(-_INT64_INFO.max, _INT64_INFO.max).astype(np.int64)
    elif vectors.dtype.kind == "f":
        scores[np.isnan(scores)] = -np.inf
    top_indices = _top_k_indices(scores, k + skip_own_id)
    scores = np.take_along_axis(scores, top_indices, axis=1).astype(vectors.dtype)
    ids = ids[top_indices]
    mask = (ids != tile["query_id"].to_numpy()[:, None]) | (not skip_own_id)
    mask &= mask.cumsum(axis=1) <= k
    if "bar" in tile.column_names:
        rows = np.flatnonzero(tile["bar"].is_valid())
        kth_score, kth_id = (
            field.to_numpy()[:, None] for field in tile["bar"].take(rows).flatten()
        )
        mask[rows] &= (scores[rows] > kth_score) | (
            (scores[rows] == kth_score) & (ids[rows] < kth_id)
        )
    hits = pa.StructArray.from_arrays([scores[mask], ids[mask]], ["score", "vec_id"])
    return list_array(hits, lengths_to_offsets(mask.sum(axis=1)))


def _cast_for_exact_matmul(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to float64, or to Python ints if integer scores could lose precision.

    Doubles multiply fastest and are exact as long as every integer sum stays below 2^53.
    """
    doubles = left.astype(np.float64), right.astype(np.float64)
    max_abs_sum = left.shape[1] * math.prod(
        float(np.abs(matrix).max(initial=0)) for matrix in doubles
    )
    if left.dtype.kind == "f" or max_abs_sum < 2.0**53:
        return doubles
    return left.astype(object), right.astype(object)


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's top scores, descending, ties broken by lower index."""
    count = min(count, scores.shape[1])
    threshold = np.partition(scores, -count, axis=1)[:, [-count]]
    is_above = scores > threshold
    is_tied = scores == threshold
    max_ties = count - is_above.sum(axis=1, keepdims=True)
    _, columns = np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= max_ties))
    )
    columns = columns.reshape(-1, count)
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)
