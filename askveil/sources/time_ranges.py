"""Partition rows by month range for writing.

The same rule applies at every data size. Each part's months are sorted oldest first, and a new
range starts when the cumulative size of the preceding months crosses the next threshold. The oldest
range is the smallest because retention rewrites it. Each later range is four times as large, up to
a full file. A tiny part therefore stays in one file, while a large one gets a partition per month.
Ranges are labeled with their first and last month, such as ``2019-04_2020-01``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    ifnull,
    least,
    lit,
    log,
    pmod,
    spark_partition_id,
    substring,
    trunc,
    unix_date,
    zeroifnull,
)

from askveil.functions.times import NEVER, utc_day
from askveil.plans.joins import join_lookup
from askveil.plans.sizing import (
    FILE_BYTES,
    is_small,
    repartition_per_core,
    estimate_row_bytes,
)
from askveil.plans.staging import staged

OLDEST_RANGE_SETTING = "spark.askveil.oldestRangeBytes"
DEFAULT_OLDEST_RANGE_BYTES = 64 << 10
RANGE_GROWTH_FACTOR = 4

# Limits for skipping the shuffle: the maximum file count multiplier, and the shuffle bytes that
# each extra file must save.
MAX_TASKS_PER_RANGE = 3
BYTES_PER_EXTRA_FILE = 1 << 20

# Width of the bitmask that tracks which tasks hold rows for a month.
_TASK_BITS = 64


def may_contain_rows_before(period: str, cutoff: datetime) -> bool:
    """Return whether a month range can contain rows older than the cutoff."""
    return period.partition("_")[0] <= cutoff.astimezone(UTC).isoformat()[:7]


@contextmanager
def in_time_ranges(
    rows: DataFrame,
    time: Column,
    clustered: bool | None,
    outline: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the rows with a ``period`` column added, clustered for writing.

    Args:
        rows: Input with a ``part`` column. Unless it is small or ``outline`` is given, it is
            evaluated twice: once to estimate sizes and once to write.
        time: Each row's timestamp. Nulls sort last.
        clustered: Whether the rows are already clustered by part; ``None`` to detect this.
        outline: A DataFrame of ``part``, ``dated_at`` and ``_bytes`` used instead of ``rows`` to
            estimate sizes. Any month missing from it gets its own partition.
    """
    sized_df = rows.withColumns(
        {"_month": _month(time), "_bytes": estimate_row_bytes(rows)}
    )
    if is_small(rows):
        yield _add_period_columns(repartition_per_core(sized_df, ["part"])).select(
            *rows.columns, "period"
        )
        return
    estimates_df = (
        sized_df
        if outline is None
        else outline.withColumn("_month", _month(outline.dated_at))
    )
    keys = ["part", "_month"]
    task_bit = expr(f"shiftleft(1L, spark_partition_id() % {_TASK_BITS})").alias(
        "_tasks"
    )
    agg_exprs = F.sum("_bytes").alias("_bytes"), bit_or("_tasks").alias("_tasks")
    months = (
        estimates_df.select(*keys, "_bytes", task_bit).groupBy(*keys).agg(*agg_exprs)
    )
    with staged(_add_period_columns(months)) as staged_months_df:
        if clustered is None:
            clustered = outline is None and _is_already_clustered(staged_months_df)
        ranges_df = staged_months_df.drop("_bytes", "_tasks")
        output_df = join_lookup(
            sized_df, ranges_df, keys, "left", salt=None, key_sample=estimates_df[keys]
        )
        month = col("_month")
        output_df = output_df.withColumn(
            "period", ifnull("period", _range_label(month, month))
        )
        if not (clustered and is_small(ranges_df)):
            file_index = pmod(spark_partition_id(), col("_files"))
            output_df = output_df.withColumn("_file", file_index).hint(
                "rebalance", "part", "period", "_file"
            )
        yield output_df.select(*rows.columns, "period")


def _is_already_clustered(months: DataFrame) -> bool:
    """Return whether the shuffle can be skipped: enough tasks overall, but few per range."""
    range_stats_df = months.groupBy("part", "period", "_files").agg(
        F.sum("_bytes").alias("_bytes"), bit_or("_tasks").alias("_tasks")
    )
    task_count = bit_count("_tasks")
    file_count = F.sum("_files")
    max_extra_files = least(
        (MAX_TASKS_PER_RANGE - 1) * file_count, F.sum("_bytes") / BYTES_PER_EXTRA_FILE
    )
    cores = min(months.sparkSession.sparkContext.defaultParallelism, _TASK_BITS)
    has_enough_tasks = bit_count(bit_or("_tasks")) >= cores / 2
    is_count_reliable = F.max(task_count) <= _TASK_BITS / 2
    is_clustered = (
        has_enough_tasks
        & is_count_reliable
        & (F.sum(task_count) - file_count <= max_extra_files)
    )
    return bool(range_stats_df.agg(is_clustered).first()[0])


def _month(time: Column) -> Column:
    return unix_date(trunc(utc_day(least(time, lit(NEVER))), "month"))


def _range_label(first: Column, last: Column) -> Column:
    dates = (date_from_unix_date(month).cast("string") for month in (first, last))
    return concat_ws("_", *(substring(date, 1, 7) for date in dates))


def _add_period_columns(sized_df: DataFrame) -> DataFrame:
    """Add ``period`` and its target file count, ``_files``, to rows or monthly aggregates."""
    conf = sized_df.sparkSession.conf
    oldest_range_bytes = int(
        conf.get(OLDEST_RANGE_SETTING, str(DEFAULT_OLDEST_RANGE_BYTES))
    )
    preceding_window = (
        Window.partitionBy("part")
        .orderBy("_month")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = col("_before")
    range_window = Window.partitionBy("part", "_range")
    scaled = (
        1
        + (RANGE_GROWTH_FACTOR - 1)
        * least(preceding_bytes, lit(FILE_BYTES))
        / oldest_range_bytes
    )
    period = _range_label(
        *(agg_fn("_month").over(range_window) for agg_fn in (F.min, F.max))
    )
    file_count = ceil(F.sum("_bytes").over(range_window) / FILE_BYTES)
    return (
        sized_df.withColumn(
            "_before", zeroifnull(F.sum("_bytes").over(preceding_window))
        )
        .withColumn(
            "_range",
            floor(log(float(RANGE_GROWTH_FACTOR), scaled))
            + floor(preceding_bytes / FILE_BYTES),
        )
        .withColumns({"period": period, "_files": file_count})
        .drop("_before", "_range")
    )
