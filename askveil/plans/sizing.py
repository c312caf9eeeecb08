"""Size checks for choosing between a small-data plan and a scalable one.

Both plans produce the same result. Set ``spark.sql.autoBroadcastJoinThreshold`` to -1 to treat
every input as large.
"""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    ifnull,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    spark_partition_id,
    try_element_at,
    xxhash64,
    zeroifnull,
)

ROWS_PER_SPLIT_SETTING = "spark.askveil.rowsPerSplit"
DEFAULT_ROWS_PER_SPLIT = 10_000
MAX_HOT_KEYS = 100
MAX_FOLDER_SPLITS = 32

# Target uncompressed file size, as measured by ``estimate_row_bytes``.
FILE_BYTES = 512 << 20


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return _get_sql_conf(rows).numShufflePartitions()


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source tables without triggering a job.

    Spark's estimates after joins and explodes can be off by orders of magnitude either way, so
    only the inputs are counted. An input of unknown size is treated as very large.
    """
    if rows.isStreaming:
        return _get_sql_conf(rows).defaultSizeInBytes()
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def file_count(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their names from the JVM."""
    return len(rows._jdf.inputFiles())


def is_small(rows: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether the total input size is within ``fraction`` of the broadcast threshold."""
    return (
        input_bytes(rows) <= fraction * _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes."""

    def estimate_bytes(name: str, dtype: str) -> Column:
        is_fixed_width = not dtype.startswith(("string", "array", "map", "struct"))
        return (
            lit(8)
            if is_fixed_width
            else zeroifnull(octet_length(col(name).cast("string")))
        )

    return sum(
        (estimate_bytes(*column) for column in rows.dtypes), lit(1).cast("bigint")
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns as ``find_hot_keys`` does. Collisions only affect load balancing."""
    return xxhash64(*keys)


def find_hot_keys(sample: DataFrame) -> dict[int, int]:
    """Map the ``key_hash`` of the most frequent keys to the number of tasks each could fill.

    All columns of ``sample`` form the key. Keys that fit in a single task are omitted.
    """
    rows_per_split = sample.sparkSession.conf.get(
        ROWS_PER_SPLIT_SETTING, str(DEFAULT_ROWS_PER_SPLIT)
    )
    task_count = ceil(count("*") / int(rows_per_split)).alias("tasks")
    counts = sample.groupBy(key_hash(sample.columns)).agg(task_count)
    return dict(counts.filter("tasks > 1").orderBy(desc("tasks")).take(MAX_HOT_KEYS))


def splits_per_key(sample: DataFrame, max_splits: int) -> Column:
    """Build an expression over the sample's columns that gives each key's number of splits."""
    hot_keys = find_hot_keys(sample)
    if not hot_keys:
        return lit(1)
    splits_by_hash = map_from_arrays(
        lit(list(hot_keys)).cast("array<bigint>"),
        lit([min(max_splits, n) for n in hot_keys.values()]),
    )
    return ifnull(try_element_at(splits_by_hash, key_hash(sample.columns)), lit(1))


def repartition_per_core(rows: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Repartition to one partition per core. AQE does not coalesce these, even when small."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive parsing if the input may have too few splits to use all cores.

    ``keys`` should be nearly unique. Inputs that are large or have many files are left unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_large = input_bytes(rows) >= cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    return (
        rows
        if is_large or file_count(rows) >= cores
        else repartition_per_core(rows, keys)
    )


def drop_exact_duplicates(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate identical rows by ``keys``, keeping enough partitions for expensive parsing."""
    return (
        repartition_per_core(rows, keys) if is_small(rows) else rows
    ).dropDuplicates(list(keys))


def cluster_by(
    rows: DataFrame, column: str, key_sample: DataFrame | None = None
) -> DataFrame:
    """Cluster rows by output partition so that a write produces fewer, larger files.

    Hot keys in ``key_sample`` are salted into a few splits so that a single task does not write
    most of a medium-sized batch. AQE splits large partitions further.
    """
    if is_small(rows):
        return repartition_per_core(rows, [column])
    if key_sample is None:
        return rows.hint("rebalance", column)
    salt = pmod(spark_partition_id(), splits_per_key(key_sample, MAX_FOLDER_SPLITS))
    return (
        rows.withColumn("_salt", salt).hint("rebalance", column, "_salt").drop("_salt")
    )
