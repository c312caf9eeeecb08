"""Exact percentiles without collecting all of a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, isnotnull, lit, log2, signum

from askveil.plans.joins import join_lookup
from askveil.plans.sizing import find_hot_keys, is_small
from askveil.plans.staging import materialize, materialize_if_large

# First-level bins span about 0.3% of a value. Oversized bins are subdivided at the next level.
BINS_PER_DOUBLING = (2**8, 2**20, 2**32, 2**44)


def _log_scale_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return a log-scale bin index that is monotonic in ``value``, regardless of its unit."""
    return floor(signum(value) * log2(F.abs(value) + 1) * bins_per_doubling)


def _find_row_at_rank(
    counts: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row of each group that covers ``_rank``, making the rank relative to that row."""
    count, rank = col("_count"), col("_rank")
    preceding_count = (
        F.sum(count).over(Window.partitionBy(*keys).orderBy(order_by)) - count
    )
    return counts.withColumn("_rank", rank - preceding_count).filter(
        rank.between(1, count)
    )


def nearest_rank_percentile(
    rows: DataFrame, keys: Sequence[str], value_col: str, percent: int, output_col: str
) -> DataFrame:
    """Return the value at rank ``ceil(percent * n / 100)`` of each group's ``n`` non-null values.

    Spark's exact percentile holds all of a group's values in one task's memory. This instead uses
    a histogram to locate the bin containing the rank and sorts only that bin's distinct values.
    If too many remain, such as when values cluster around a timeout, it repeats with finer bins.

    Groups with no non-null values are omitted. Keys must not be null.
    """
    candidates = materialize_if_large(
        rows.filter(isnotnull(value_col))
        .groupBy(*keys, col(value_col).alias(output_col))
        .agg(F.count("*").alias("_count"), lit(None).cast("bigint").alias("_rank"))
    )
    for level, bins_per_doubling in enumerate(BINS_PER_DOUBLING):
        if level and (is_small(rows) or not find_hot_keys(candidates.select(*keys))):
            break
        binned = candidates.withColumn(
            "_bin", _log_scale_bin(col(output_col), bins_per_doubling)
        )
        histogram = (
            binned.groupBy(*keys, "_bin", "_rank")
            .agg(F.sum("_count").alias("_count"))
            .withColumn("_total", F.sum("_count").over(Window.partitionBy(*keys)))
            .withColumn(
                "_rank", expr(f"ifnull(_rank, ({percent:d} * _total + 99) div 100)")
            )
        )
        target_bins = _find_row_at_rank(histogram, keys, "_bin").select(
            *keys, "_bin", "_rank"
        )
        matched = join_lookup(
            binned.drop("_rank"), target_bins, [*keys, "_bin"], "inner", salt=output_col
        )
        candidates = matched if is_small(rows) else materialize(matched)
    return _find_row_at_rank(candidates, keys, output_col).select(*keys, output_col)
