"""Order-dependent operations that avoid sorting a large group or table in a single task.

A window function sorts each group in a single task. To handle skew, hot keys are first
range-partitioned into evenly sized slices. Each slice is scanned independently, seeded with a
one-row aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from askveil.plans.sizing import (
    MAX_HOT_KEYS,
    find_hot_keys,
    is_small,
    key_hash,
    shuffle_partitions,
)
from askveil.plans.staging import materialize

MAX_SLICES = 8_192

# Below this fraction of the broadcast threshold, a single-task sort is cheaper than a skew check.
SINGLE_TASK_SIZE_FRACTION = 0.2


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group. ``order_by`` must be unique within a group."""
    return _select_row_per_key(rows, keys, order_by, max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. ``order_by`` must be unique within a group."""
    return _select_row_per_key(rows, keys, order_by, min_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # One aggregate per column allows partial aggregation before the shuffle and column pruning.
    sort_key = struct(*order_by)
    value_cols = (name for name in rows.columns if name not in keys)
    return rows.groupBy(*keys).agg(
        *(agg_func(name, sort_key).alias(name) for name in value_cols)
    )


class RunningAggregate(NamedTuple):
    """A running aggregate definition. Build one with ``sum_of``, ``first_of`` or ``last_of``."""

    value: Column
    in_window: Callable[[str], Column]
    in_slice: Callable[[str, Column], Column]


def sum_of(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``, which is null over an empty window."""
    return RunningAggregate(value.cast("bigint"), F.sum, lambda name, _: F.sum(name))


def first_of(value: Column) -> RunningAggregate:
    """Build a running aggregate for the first non-null ``value``."""
    return RunningAggregate(value, lambda name: first(name, ignorenulls=True), min_by)


def last_of(value: Column) -> RunningAggregate:
    """Build a running aggregate for the last non-null ``value``."""
    return RunningAggregate(value, lambda name: last(name, ignorenulls=True), max_by)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Args:
        rows: The input DataFrame.
        keys: The grouping columns.
        order_by: The sort columns, ascending with nulls first.
        aggregates: The aggregates to add, keyed by output column name.
    """
    rows = rows.withColumns({name: agg.value for name, agg in aggregates.items()})

    def scan(
        df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {name: agg.in_window(name).over(window) for name, agg in aggregates.items()}
        )

    if is_small(rows, SINGLE_TASK_SIZE_FRACTION):
        return scan(rows, keys, order_by)
    rows = materialize(rows)
    hot_keys = find_hot_keys(rows.select(*keys))
    if not hot_keys:
        return scan(rows, keys, order_by)

    is_hot = (
        key_hash(keys).isin(*hot_keys) if len(hot_keys) < MAX_HOT_KEYS else lit(True)
    )
    sliced = materialize(_range_partition(rows.filter(is_hot), [*keys, *order_by]))
    sort_key = struct(*order_by)
    slice_aggs = sliced.groupBy(*keys, "_slice").agg(
        *(
            agg.in_slice(name, when(isnotnull(name), sort_key)).alias(name)
            for name, agg in aggregates.items()
        )
    )
    # Seed rows aggregate the preceding slices. Their null _is_row sorts them first in each slice.
    seeded = sliced.withColumn("_is_row", lit(True)).unionByName(
        scan(slice_aggs, keys, ["_slice"]), allowMissingColumns=True
    )
    hot_rows = scan(seeded, [*keys, "_slice"], ["_is_row", *order_by]).filter("_is_row")
    return scan(rows.filter(~is_hot), keys, order_by).union(
        hot_rows.select(*rows.columns)
    )


def with_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers from 1, collecting only one row per slice to the driver."""
    sorted_rows = _range_partition(rows, order_by).sortWithinPartitions(*order_by)
    # These ids are consecutive within a slice and stable once materialized.
    sliced = materialize(
        sorted_rows.withColumn(output_col, monotonically_increasing_id())
    )
    slice_stats = sliced.groupBy("_slice").agg(F.min(output_col), count("*")).collect()
    offsets = [0] * (1 + max((index for index, *_ in slice_stats), default=0))
    next_number = 1
    for index, first_id, row_count in sorted(slice_stats):
        offsets[index] = next_number - first_id
        next_number += row_count
    offset = get(lit(offsets).cast("array<bigint>"), "_slice")
    return sliced.withColumn(output_col, col(output_col) + offset).drop("_slice")


def _slice_count(rows: DataFrame) -> int:
    if is_small(rows):
        return rows.sparkSession.sparkContext.defaultParallelism
    # Use several slices per shuffle partition, since some will hash to the same partition.
    return min(MAX_SLICES, 4 * shuffle_partitions(rows))


def _range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly and add the partition id as ``_slice``.

    Spark resamples the range bounds for each action, so the result must be materialized before use.
    """
    partitioned = rows.repartitionByRange(_slice_count(rows), *order_by)
    return partitioned.withColumn("_slice", spark_partition_id())


def join_as_of(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_col: str,
) -> DataFrame:
    """As-of join each event to the state of its key's latest strictly earlier change.

    Args:
        events: Rows with ``keys`` and the timestamp, which is the first column of ``order_by``.
        changes: Rows with ``keys``, ``order_by`` and ``state_col``. A null timestamp marks the
            initial state.
        keys: The join keys.
        order_by: The timestamp column, followed by tiebreakers for simultaneous changes.
        state_col: The column of ``changes`` to add to each event.
    """
    time_col, *tiebreakers = order_by
    flagged = changes.select(
        *keys, *order_by, col(state_col).alias("_state"), lit(1).alias("_change")
    )
    timeline = events.unionByName(flagged, allowMissingColumns=True)
    forward_filled = with_preceding_aggregates(
        timeline,
        keys,
        [time_col, "_change", *tiebreakers],
        **{state_col: last_of(col("_state"))},
    )
    return forward_filled.filter(isnull("_change")).select(*events.columns, state_col)
