"""Tests for virtual-slot sharding: load balance, stability under rebalancing, and edge cases."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, lit, xxhash64

from askveil.llm import sharding
from askveil.llm.sharding import (
    SlotMapStore,
    measured,
    plan_shards,
    rebalance,
    with_shard_position,
)
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS
from tests.support.tables import make_df, get_physical_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def records(spark) -> DataFrame:
    """Return skewed records: a third share one text, and the rest form small duplicate groups."""
    text_expr = (
        "if(id % 3 = 0, repeat('x', 200), repeat(string(id div 6), int(id div 6 % 90)))"
    )
    return measured(
        spark.range(12_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )


def compute_shard_skew(records: DataFrame, slot_map: sharding.SlotMap) -> float:
    sizes = dict(
        collect_sorted_tuples(slot_map.assign(records).groupBy("shard").sum("size"))
    )
    assert list(sizes) == list(range(slot_map.shards))
    return (
        (max(sizes.values()) - min(sizes.values())) * len(sizes) / sum(sizes.values())
    )


def test_balances_bytes_and_splits_only_oversized_groups(records):
    slot_map = plan_shards(records, 16)
    assert compute_shard_skew(records, slot_map) < 0.001
    shard_counts_df = (
        slot_map.assign(records).groupBy("text").agg(count_distinct("shard").alias("n"))
    )
    assert collect_sorted_tuples(shard_counts_df.filter("n > 1")) == [("x" * 200, 16)]
    plan = get_physical_plan(slot_map.assign(records))
    assert not [
        operator for operator in ("Exchange", "Python", "Arrow") if operator in plan
    ]


def test_split_rows_are_flagged_and_splitting_can_be_disabled(records):
    split_map = plan_shards(records, 16)
    assert collect_sorted_tuples(
        split_map.assign(records).filter("is_split").groupBy("text").count()
    ) == [("x" * 200, 4_000)]
    unsplit_df = rebalance(records, split_map, split_oversized=False).assign(records)
    assert (
        unsplit_df.select("text", "shard").distinct().count()
        == unsplit_df[["text"]].distinct().count()
    )
    assert unsplit_df.filter("is_split").count() == 0


def test_shards_and_positions_match_greedy_reference(records):
    hashed_rows = collect_sorted_tuples(
        records.select("text_hash", xxhash64("doc_id"), "doc_id", "size")
    )
    rows = sorted(
        (text_hash % 64, id_hash % 2**32, *rest)
        for text_hash, id_hash, *rest in hashed_rows
    )
    slot_sizes = Counter()
    for slot, _, _, size in rows:
        slot_sizes[slot] += size
    loads, shard_by_slot = [0] * 5, {}
    for slot in sorted(slot_sizes, key=lambda slot: (-slot_sizes[slot], slot)):
        shard_by_slot[slot] = loads.index(min(loads))
        loads[shard_by_slot[slot]] += slot_sizes[slot]
    expected, row_counts = [], Counter()
    for slot, _, doc_id, _ in rows:
        expected.append((doc_id, shard_by_slot[slot], row_counts[shard_by_slot[slot]]))
        row_counts[shard_by_slot[slot]] += 1
    assigned_df = with_shard_position(
        plan_shards(records, 5, 64, split_oversized=False).assign(records)
    )
    assert collect_sorted_tuples(
        assigned_df.select("doc_id", "shard", "position")
    ) == sorted(expected)


@pytest.mark.parametrize("shards", [15, 17])
def test_resharding_keeps_data_movement_near_minimum(records, shards):
    before = plan_shards(records, 16)
    after = rebalance(records, before, shards)
    assert compute_shard_skew(records, after) <= sharding.TOLERANCE
    sizes = Counter(
        dict(
            collect_sorted_tuples(
                before.assign(records).groupBy("virtual_slot").sum("size")
            )
        )
    )
    assert (
        sum(sizes[slot] for slot in after.moves_from(before))
        < 1.05 * sizes.total() / 16
    )


def test_rebalance_fixes_skew_after_growth_and_is_idempotent(records):
    initial_map = plan_shards(records.filter("doc_id < 600"), 8)
    assert compute_shard_skew(records, initial_map) > sharding.TOLERANCE
    rebalanced_map = rebalance(records, initial_map)
    assert compute_shard_skew(records, rebalanced_map) <= sharding.TOLERANCE
    assert len(rebalanced_map.moves_from(initial_map)) < 100
    assert rebalance(records, rebalanced_map) == rebalanced_map


def test_store_retains_all_slot_map_versions(spark, records, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    first_map = plan_shards(records, 4)
    second_map = rebalance(records, first_map, 5)
    assert [store.save(first_map), store.save(second_map)] == [1, 2]
    assert (store.load(1), store.load()) == (first_map, second_map)


def test_edge_case_rows_get_shards_and_contiguous_positions(any_spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "long " * 100_000),
        *[(3, "?!")] * 90,
    ]
    docs = make_df(any_spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {"shard": lit("x"), "size": lit("x")}
    )
    slot_map = plan_shards(measured(docs), 3)
    assigned_df = with_shard_position(slot_map.assign(measured(docs)))
    counts = Counter(
        shard for (shard,) in collect_sorted_tuples(assigned_df.select("shard"))
    )
    assert counts.total() == len(rows)
    assert collect_sorted_tuples(assigned_df.select("shard", "position")) == [
        (shard, position)
        for shard, count in counts.items()
        for position in range(count)
    ]
    assert collect_sorted_tuples(
        assigned_df.filter("doc_id IN (0, 1, 4)").select("size")
    ) == [(1,), (1,), (4,)]

    sharding.write_shards(docs, slot_map, output_dir := str(tmp_path / "shards"))
    columns = ["doc_id", "text", "shard"]
    assert collect_sorted_tuples(
        any_spark.read.parquet(output_dir)[columns]
    ) == collect_sorted_tuples(assigned_df[columns])


def test_empty_input_produces_uniform_slot_map(records):
    slot_map = plan_shards(records.filter("false"), 16)
    assert set(Counter(slot_map.shard_of_slot).values()) == {sharding.NUM_SLOTS // 16}
    assert rebalance(records.filter("false"), slot_map) == slot_map
    with pytest.raises(ValueError, match="shards"):
        plan_shards(records, 0)
