"""Tests for snapshot chains and resuming intake on a restored lake. All responses are synthetic."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from askveil.jobs import recovery
from askveil.jobs.erasure import erase_everywhere
from askveil.jobs.intake import Intake
from askveil.jobs.maintenance import compact
from askveil.sources.backups import Backup, SnapshotPolicy, snapshot_name
from askveil.sources.folders import Location
from askveil.sources.lake import Lake
from tests.support import clinic
from tests.support.clinic import BASE_TIME, entry, payload, make_raw_row
from tests.support.faults import stop_before_publishing
from tests.support.tables import make_df, collect_sorted_tuples


@pytest.fixture
def backup(spark, tmp_path) -> Backup:
    return Backup(Location(spark, str(tmp_path / "backup")))


def append(lake: Lake, *row_ids: int, **columns: str) -> None:
    rows = [
        make_raw_row(row_id, "visit", {"name": "Ann"}, **columns) for row_id in row_ids
    ]
    lake.raw.append(make_df(lake.spark, rows, "raw_responses"))


def snapshot(lake: Lake, backup: Backup, hour: int) -> str:
    return recovery.back_up(lake, backup, BASE_TIME + timedelta(hours=hour))


def test_snapshots_store_each_row_once_and_reproduce_every_state(any_spark, tmp_path):
    lake = Lake(any_spark, str(tmp_path / "lake"))
    states = {}
    backup = Backup(Location(any_spark, str(tmp_path / "backup")))
    steps = [
        lambda: append(lake, 1, 2, 2),
        lambda: append(lake, 3, ingested_at="2001-01-01T00:00:00"),
        lambda: compact(lake.raw),
        lambda: lake.raw.rewrite(
            lake.raw.read_located(), lambda df: df.filter("row_id <> 1")
        ),
        lambda: None,
    ]
    for hour, step in enumerate(steps):
        step()
        states[snapshot(lake, backup, hour)] = collect_sorted_tuples(lake.raw.read())

    assert {
        name: collect_sorted_tuples(backup.read(name)) for name in backup.names()
    } == states
    first, second, *_ = states
    stored_df = backup.stored_rows().select("row_id", "snapshot")
    assert collect_sorted_tuples(stored_df) == [
        ("1", first),
        ("2", first),
        ("2", first),
        ("3", second),
    ]


def test_backup_and_restore_preserve_added_column(spark, lake, backup):
    append(lake, 1)
    snapshot(lake, backup, 0)
    batch_df = make_df(
        spark, [make_raw_row(2, "visit", {"name": "Bo"})], "raw_responses"
    )
    lake.raw.append(batch_df.withColumn("channel", lit("kiosk")))
    snapshot(lake, backup, 1)
    compact(lake.raw)
    snapshot(lake, backup, 2)
    append(lake, 3)
    restored = Lake(spark, f"{lake.root.path}-restored")
    recovery.restore(backup, snapshot(lake, backup, 3), restored)

    assert collect_sorted_tuples(
        restored.raw.read(merge_schema=True)
    ) == collect_sorted_tuples(lake.raw.read(merge_schema=True))
    stored_df = backup.stored_rows().select("row_id", "channel")
    assert collect_sorted_tuples(stored_df) == [
        ("1", None),
        ("2", "kiosk"),
        ("3", None),
    ]


def test_snapshot_does_not_reread_backed_up_answers(lake, backup):
    append(lake, 1)
    snapshot(lake, backup, 0)
    (file,) = (
        Path(name.removeprefix("file://")) for name in lake.raw.read().inputFiles()
    )
    # Deliberately zero out the Parquet data pages so that any attempt to read them fails.
    content = file.read_bytes()
    data_length = len(content) - int.from_bytes(content[-8:-4], "little") - 12
    file.write_bytes(content[:4] + bytes(data_length) + content[4 + data_length :])
    file.with_name(f".{file.name}.crc").unlink()
    append(lake, 2)
    assert collect_sorted_tuples(
        backup.read(snapshot(lake, backup, 1)).select("row_id")
    ) == [("1",), ("2",)]


def test_only_complete_snapshots_in_an_intact_chain_are_available(lake, backup):
    append(lake, 1)
    first = snapshot(lake, backup, 0)
    mtimes = {
        path: path.stat().st_mtime_ns for path in Path(backup.snapshots.path).rglob("*")
    }
    append(lake, 2)
    with stop_before_publishing(backup, "snapshots"):
        snapshot(lake, backup, 2)
    assert backup.names() == [first]

    assert (second := snapshot(lake, backup, 2)) == snapshot(lake, backup, 2)
    assert backup.stored_rows().count() == 2
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}
    with pytest.raises(ValueError, match="already reached"):
        snapshot(lake, backup, 1)
    shutil.rmtree((backup.snapshots / first).path)
    with pytest.raises(FileNotFoundError, match="builds on"):
        backup.read(second)


def test_restored_lake_deduplicates_deliveries_and_continues_snapshot_chain(
    spark, lake, backup
):
    payloads = {1: payload("visit", q1="Ann"), 2: payload("pending", q1="Bo")}
    lake.registry.replace(clinic.registry(spark))
    with stop_before_publishing(lake.outcomes):
        Intake(lake).process_deliveries(clinic.deliveries(spark, payloads), "first")
    with pytest.raises(RuntimeError, match="run again"):
        snapshot(lake, backup, 0)
    Intake(lake).process_deliveries(clinic.deliveries(spark, payloads), "first")
    name = snapshot(lake, backup, 0)
    restored = Lake(spark, f"{lake.root.path}-restored")

    redelivered_df = clinic.deliveries(spark, payloads | {3: payloads[1]})
    with stop_before_publishing(restored.outcomes):
        recovery.restore_service(backup, name, restored)
    with pytest.raises(RuntimeError, match="run again"):
        Intake(restored).process_deliveries(redelivered_df, "first")
    recovery.restore_service(backup, name, restored)
    assert collect_sorted_tuples(restored.curated.read()) == collect_sorted_tuples(
        lake.curated.read()
    )

    Intake(restored).process_deliveries(redelivered_df, "first")
    restored.registry.replace(clinic.registry(spark, entry("visit"), entry("pending")))
    for batch in ("replay", "replay-again"):
        Intake(restored).replay_rejected(batch)
    snapshot_df = backup.read(snapshot(restored, backup, 1))
    for df in (
        restored.raw.read(),
        restored.curated.read(),
        backup.stored_rows(),
        snapshot_df,
    ):
        assert collect_sorted_tuples(df.select("delivery_id")) == [(1,), (2,), (3,)]


def test_policy_retains_recent_weekly_and_latest_snapshots():
    def snapshot_names(*days: int) -> list[str]:
        return [snapshot_name(datetime(2026, 3, day, tzinfo=UTC)) for day in days]

    daily = snapshot_names(*range(1, 32))
    today = datetime(2026, 4, 1, tzinfo=UTC)
    assert SnapshotPolicy(days=2, weeks=3).select(daily, today) == snapshot_names(
        15, 22, 29, 30, 31
    )
    assert SnapshotPolicy(days=4, weeks=0).select(daily, today) == snapshot_names(
        28, 29, 30, 31
    )
    assert SnapshotPolicy().select(
        daily, today + timedelta(days=999)
    ) == snapshot_names(31)
    assert SnapshotPolicy().select([], today) == []


def test_pruned_backup_is_self_contained_excludes_erased_rows_and_accepts_new_snapshots(
    any_spark, tmp_path
):
    lake = Lake(any_spark, str(tmp_path / "lake"))
    backup, pruned = (
        Backup(Location(any_spark, str(tmp_path / name))) for name in ("old", "new")
    )
    lake.registry.replace(clinic.registry(any_spark))
    rows = [
        make_raw_row(n, form, {})
        for n, form in [(1, "visit"), (2, "gone"), *[(3, "visit")] * 2]
    ]
    lake.raw.append(make_df(any_spark, rows, "raw_responses"))
    snapshot(lake, backup, 0)
    lake.raw.rewrite(lake.raw.read_located(), lambda df: df.filter("row_id <> 1"))
    first = snapshot(lake, backup, 48)
    append(lake, 4)
    erase_everywhere(
        lake, clinic.requests(any_spark, ("erase", {"form_id": "gone"})), BASE_TIME
    )
    second = snapshot(lake, backup, 49)

    def prune(target: Backup) -> list[str]:
        now = BASE_TIME + timedelta(hours=50)
        policy = SnapshotPolicy(days=1, weeks=0)
        return recovery.prune_backup(lake, backup, target, now, policy)

    with pytest.raises(ValueError, match="folder of its own"):
        prune(backup)
    with stop_before_publishing(pruned, "snapshots"):
        prune(pruned)
    assert pruned.names() == pruned.location.drafts() == []
    assert prune(pruned) == prune(pruned) == pruned.names() == [first, second]
    shutil.rmtree(backup.location.path)

    append(lake, 5)
    third = snapshot(lake, pruned, 51)
    stored_rows = collect_sorted_tuples(
        pruned.stored_rows().select("row_id", "snapshot")
    )
    assert stored_rows == [("3", first), ("3", first), ("4", second), ("5", third)]
    assert collect_sorted_tuples(pruned.read(first).select("row_id")) == [
        ("3",),
        ("3",),
    ]
    assert collect_sorted_tuples(pruned.read(third)) == collect_sorted_tuples(
        lake.raw.read()
    )
    assert (
        pruned.settings(first).registry.read().count() == lake.registry.read().count()
    )
