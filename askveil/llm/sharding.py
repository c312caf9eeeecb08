"""Shard records through a fixed set of virtual slots, using only DataFrame functions.

Each record hashes to one of a few thousand slots, and a small persisted map assigns slots to
shards. Balancing uses only the bytes per slot. Rebalancing after data growth or a change in shard
count updates a few map entries, and records in all other slots do not move.

Identical texts share a slot, so duplicates are co-located in one shard. If the duplicates of one
text exceed the target shard size, co-locating them skews the shards. ``split_oversized`` controls
this trade-off. When true, the map lists that text in ``scattered``, its duplicates are distributed
across slots by id hash, and their rows are flagged ``is_split``. When false, no group is split.
"""

import heapq
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    ifnull,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    split,
    when,
    xxhash64,
)

from askveil.sources.folders import Location

NUM_SLOTS = 4_096
MAX_SLOTS = 1 << 18
TOLERANCE = 0.01

_EXTRA_BUCKETS = 4_096
_RANK_BITS = 32
_VERSION_PREFIX = "version="
_SLOT_MAP_SCHEMA = "virtual_slot int, shard int, scattered array<bigint>, shards int"


def measured(docs: DataFrame) -> DataFrame:
    """Add ``size`` and ``text_hash``, so that sharding does not need the ``text`` column.

    ``size`` is the UTF-8 byte length plus one for a separator. Identical texts share a
    ``text_hash``. Null text is treated as empty. Existing columns with these names are replaced.
    """
    text = ifnull(col("text").cast("string"), lit(""))
    size = octet_length(text).cast("bigint") + 1
    return docs.withColumns({"size": size, "text_hash": xxhash64(text)})


def _literal_array_get(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]`` as a column. The list is constant-folded into one plan literal."""
    literal_array = split(lit(",".join(map(str, values))), ",").cast("array<bigint>")
    return get(literal_array, index)


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards.

    Attributes:
        shards: The number of shards.
        shard_of_slot: The shard of each slot. The number of slots never changes.
        scattered: The ``text_hash`` of each text whose duplicates are distributed by id.
    """

    shards: int
    shard_of_slot: tuple[int, ...]
    scattered: frozenset[int] = frozenset()

    def assign(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot``, ``shard`` and ``is_split`` to the output of ``measured``.

        No shuffle is needed. Duplicate rows get the same slot, and a null ``doc_id`` is hashed like
        any other value.
        """
        num_slots = len(self.shard_of_slot)
        slot_by_text = pmod("text_hash", num_slots).cast("int")
        slot_by_id = pmod(xxhash64("doc_id", "text_hash"), num_slots).cast("int")
        is_split = col("text_hash").isin(sorted(self.scattered))
        slot = when(is_split, slot_by_id).otherwise(slot_by_text)
        slotted_df = records.withColumns({"virtual_slot": slot, "is_split": is_split})
        shard = _literal_array_get(self.shard_of_slot, col("virtual_slot")).cast("int")
        return slotted_df.withColumn("shard", shard)

    def moves_from(self, previous: "SlotMap") -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each slot reassigned since ``previous``."""
        pairs = enumerate(zip(previous.shard_of_slot, self.shard_of_slot, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}


def plan_shards(
    records: DataFrame,
    shards: int,
    slots: int = NUM_SLOTS,
    *,
    split_oversized: bool = True,
) -> SlotMap:
    """Build an initial slot map for the output of ``measured``.

    Slots are assigned greedily, largest first, to the least-loaded shard. Empty slots, including
    all slots of an empty table, are assigned round-robin.
    """
    _check_counts(shards, slots)
    initial_map = SlotMap(shards, tuple(slot % shards for slot in range(slots)))
    initial_map, sizes = _measure_and_split_slots(records, initial_map, split_oversized)
    return replace(
        initial_map, shard_of_slot=tuple(_place([None] * slots, sizes, shards))
    )


def rebalance(
    records: DataFrame,
    current: SlotMap,
    shards: int | None = None,
    tolerance: float = TOLERANCE,
    *,
    split_oversized: bool = True,
) -> SlotMap:
    """Rebalance a slot map for the output of ``measured`` while moving few slots.

    Args:
        records: All records, old and new.
        current: The slot map in use.
        shards: The new shard count, if it changes. The highest-numbered shards are added or removed.
        tolerance: The allowed size difference between the largest and smallest shard, as a fraction
            of the mean.
        split_oversized: Whether to split duplicate groups that exceed the target shard size.
    """
    shards = current.shards if shards is None else shards
    _check_counts(shards, len(current.shard_of_slot))
    resized, sizes = _measure_and_split_slots(
        records, replace(current, shards=shards), split_oversized
    )
    valid_assignments = [
        shard if shard < shards else None for shard in current.shard_of_slot
    ]
    assignments = _balance_slots(
        _place(valid_assignments, sizes, shards),
        sizes,
        shards,
        tolerance * sum(sizes) / shards,
    )
    return replace(resized, shard_of_slot=tuple(assignments))


def _check_counts(shards: int, slots: int) -> None:
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(f"expected 1 <= shards <= slots <= {MAX_SLOTS}")


def _measure_and_split_slots(
    records: DataFrame, slot_map: SlotMap, split_oversized: bool
) -> tuple[SlotMap, list[int]]:
    """Split oversized duplicate groups if enabled, and return the map and its bytes per slot."""
    slot_map = slot_map if split_oversized else replace(slot_map, scattered=frozenset())
    sizes = _collect_slot_sizes(records, slot_map)
    target_size = sum(sizes) / slot_map.shards
    skewed_slots = [slot for slot, size in enumerate(sizes) if size > target_size]
    if not (skewed_slots and split_oversized):
        return slot_map, sizes
    # Safe to collect: oversized groups exceed the mean shard size, so there are fewer than shards.
    skewed_df = slot_map.assign(records).filter(col("virtual_slot").isin(skewed_slots))
    group_sizes_df = skewed_df.groupBy("text_hash").agg(F.sum("size").alias("size"))
    oversized = group_sizes_df.filter(col("size") > target_size).collect()
    slot_map = replace(slot_map, scattered=slot_map.scattered.union(dict(oversized)))
    return slot_map, _collect_slot_sizes(records, slot_map)


def _collect_slot_sizes(records: DataFrame, slot_map: SlotMap) -> list[int]:
    """Return the bytes per slot. The driver collects one total per slot, regardless of row count."""
    totals = dict(
        slot_map.assign(records).groupBy("virtual_slot").agg(F.sum("size")).collect()
    )
    return [totals.get(slot, 0) for slot in range(len(slot_map.shard_of_slot))]


def _compute_shard_loads(
    assignments: Sequence[int | None], sizes: Sequence[int], shards: int
) -> list[int]:
    loads = [0] * shards
    for shard, size in zip(assignments, sizes, strict=True):
        if shard is not None:
            loads[shard] += size
    return loads


def _place(
    assignments: Sequence[int | None], sizes: Sequence[int], shards: int
) -> list[int]:
    """Assign each unassigned slot to a shard."""
    load_heap = sorted(
        (load, shard)
        for shard, load in enumerate(_compute_shard_loads(assignments, sizes, shards))
    )
    shard_of_slot = [
        slot % shards if shard is None else shard
        for slot, shard in enumerate(assignments)
    ]
    unassigned = (
        slot for slot, shard in enumerate(assignments) if shard is None and sizes[slot]
    )
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        load, shard_of_slot[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], shard_of_slot[slot]))
    return shard_of_slot


def _balance_slots(
    assignments: Sequence[int], sizes: Sequence[int], shards: int, max_gap: float
) -> list[int]:
    """Move slots from overloaded shards to the least-loaded one while that reduces the imbalance."""
    assignments, loads, mean = (
        list(assignments),
        _compute_shard_loads(assignments, sizes, shards),
        sum(sizes) / shards,
    )
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for size, slot in sorted((size, slot) for slot, size in enumerate(sizes) if size):
        shard_slots[assignments[slot]].append((size, slot))
    while True:
        target = min(range(shards), key=loads.__getitem__)
        gaps = {
            shard: loads[shard] - loads[target]
            for shard in range(shards)
            if shard_slots[shard]
        }
        overloaded = [
            shard
            for shard, gap in gaps.items()
            if gap > max(max_gap, shard_slots[shard][0][0])
        ]
        if not overloaded:
            return assignments
        source = max(overloaded, key=gaps.get)
        # Move the largest slot that takes neither shard past the mean, or the smallest if none fits.
        bytes_to_move = min(loads[source] - mean, mean - loads[target])
        size, slot = shard_slots[source].pop(
            max(0, bisect_left(shard_slots[source], (bytes_to_move, MAX_SLOTS)) - 1)
        )
        insort(shard_slots[target], (size, slot))
        assignments[slot] = target
        loads[source] -= size
        loads[target] += size


@dataclass(frozen=True)
class SlotMapStore:
    """A versioned Parquet store for slot maps. Versions start at 1 and are immutable."""

    spark: SparkSession
    folder: str

    def version(self) -> int:
        """Return the latest version, or 0 if none has been saved."""
        names = (
            n
            for n in Location(self.spark, self.folder).names()
            if n.startswith(_VERSION_PREFIX)
        )
        return max(
            (int(name.removeprefix(_VERSION_PREFIX)) for name in names), default=0
        )

    def save(self, slot_map: SlotMap) -> int:
        """Publish a slot map atomically and return its version."""
        root = Location(self.spark, self.folder)
        version = self.version() + 1
        slot = col("id").cast("int")
        num_slots = len(slot_map.shard_of_slot)
        split_hashes = lit(sorted(slot_map.scattered)).cast("array<bigint>")
        slot_map_df = self.spark.range(0, num_slots, numPartitions=1).select(
            slot.alias("virtual_slot"),
            _literal_array_get(slot_map.shard_of_slot, slot).cast("int").alias("shard"),
            F.filter(
                split_hashes, lambda text_hash: pmod(text_hash, num_slots) == slot
            ).alias("scattered"),
            lit(slot_map.shards).alias("shards"),
        )
        staging_dir = root.draft()
        slot_map_df.write.parquet(staging_dir.path)
        staging_dir.publish_as(root / f"{_VERSION_PREFIX}{version}")
        return version

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version of the slot map, or the latest by default."""
        path = (
            Location(self.spark, self.folder)
            / f"{_VERSION_PREFIX}{version or self.version()}"
        )
        rows = sorted(
            self.spark.read.schema(_SLOT_MAP_SCHEMA).parquet(path.path).collect()
        )
        split_hashes = frozenset(
            text_hash for row in rows for text_hash in row.scattered
        )
        return SlotMap(rows[0].shards, tuple(row.shard for row in rows), split_hashes)


def _id_rank() -> Column:
    """Return the sort key within a slot: a hash that is uniform even when the ids are not."""
    return pmod(xxhash64("doc_id"), 1 << _RANK_BITS)


def _slot_order() -> list[Column | str]:
    return [_id_rank(), "doc_id", "text_hash"]


def with_shard_position(assigned_df: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``position`` within each shard, ordered by slot and id hash.

    Each slot is split into buckets in proportion to its row count, so a slot skewed by duplicates
    does not produce an oversized task. Bucket row counts give each bucket's start offset, and the
    buckets are numbered in parallel. Duplicate rows get consecutive positions.
    """
    slot = col("virtual_slot")
    bucket = col("position")
    counts = Counter(dict(assigned_df.groupBy(slot).count().collect()))
    num_slots = max(counts, default=0) + 1
    total_rows = max(1, counts.total())
    buckets_per_slot = [
        1 + counts[slot_id] * _EXTRA_BUCKETS // total_rows
        for slot_id in range(num_slots)
    ]
    bucket_offsets = list(accumulate(buckets_per_slot, initial=0))
    bucket_in_slot = shiftright(
        _id_rank() * _literal_array_get(buckets_per_slot, slot), _RANK_BITS
    )
    bucketed_df = assigned_df.withColumn(
        "position",
        (_literal_array_get(bucket_offsets, slot) + bucket_in_slot).cast("int"),
    )

    row_offsets = [0] * bucket_offsets[-1]
    rows_per_shard = Counter()
    for shard, bucket_id, count in sorted(
        bucketed_df.groupBy("shard", bucket).count().collect()
    ):
        row_offsets[bucket_id] = rows_per_shard[shard]
        rows_per_shard[shard] += count
    row_in_bucket = (
        row_number().over(Window.partitionBy(bucket).orderBy(*_slot_order())) - 1
    )
    return bucketed_df.withColumn(
        "position", _literal_array_get(row_offsets, bucket) + row_in_bucket
    )


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    output_dir: str,
    shards: Sequence[int] | None = None,
) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard.

    After a rebalance, pass ``shards`` to write only the affected shards.
    """
    assigned_df = slot_map.assign(measured(docs))
    if shards is not None:
        assigned_df = assigned_df.filter(col("shard").isin(list(shards)))
    sort_keys = ["shard", "virtual_slot", *_slot_order()]
    sorted_df = assigned_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_df.drop("text_hash").write.partitionBy("shard").parquet(output_dir)
