"""Join a large DataFrame with skewed keys to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from askveil.plans.sizing import is_small, shuffle_partitions, splits_per_key


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    salt: Column | str | None,
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` without sending all rows of a hot key to one task.

    A lookup that is known to be small is broadcast. Otherwise the most frequent keys are counted,
    and each is salted across as many tasks as it needs, with its lookup row replicated to each.
    Keys outside the top 100 hold under 1% of the rows each; they are not salted, and adaptive
    query execution splits any partition that is still too large.

    Args:
        rows: The large, possibly skewed side.
        lookup: The lookup table, which may be of any size.
        on: The join keys.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        salt: A value that differs between the rows of one key, such as a row id. If rows may be
            exact duplicates, pass ``None`` to salt by input partition id.
        key_sample: A cheaper source for the key counts, with some or all of the key columns. It
            affects only partition balance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    keys = list(on)
    if is_small(lookup):
        return rows.join(broadcast(lookup), keys, how)

    sample = rows.select(*keys) if key_sample is None else key_sample
    # Use several salt buckets per partition, as a key's buckets may hash to the same partition.
    num_buckets = splits_per_key(sample, 4 * shuffle_partitions(rows))
    salt_source = spark_partition_id() if salt is None else salt
    salted = rows.withColumn("_salt", pmod(F.hash(salt_source), num_buckets))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
