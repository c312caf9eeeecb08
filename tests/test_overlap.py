"""Tests for concurrent jobs on the same lake. All responses are synthetic."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context
from datetime import UTC, datetime
from functools import partial

import pytest

from askveil.jobs import curation, recovery
from askveil.jobs.erasure import erase_everywhere
from askveil.jobs.intake import Intake
from askveil.jobs.maintenance import compact
from askveil.sources import turns
from askveil.sources.backups import Backup
from askveil.sources.batches import StoredTable
from askveil.sources.folders import Location
from askveil.sources.lake import Lake
from askveil.sources.partitions import WriteConflictError
from tests.support import clinic
from tests.support.clinic import entry, payload
from tests.support.tables import make_df, collect_sorted_tuples

TODAY = datetime(2026, 4, 1, tzinfo=UTC)


@contextmanager
def once_drafted(table: StoredTable, other_job: Callable[[], object]) -> Iterator[None]:
    """Run another job after the first write to the table is staged but before it is committed."""
    original_prepare = StoredTable._prepare
    pending_jobs = [other_job]

    def prepare_then_run_job(
        self: StoredTable, *args: object, **kwargs: object
    ) -> Callable:
        commit = original_prepare(self, *args, **kwargs)
        if self.location == table.location and pending_jobs:
            pending_jobs.pop()()
        return commit

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_prepare", prepare_then_run_job)
        yield
    assert not pending_jobs


@contextmanager
def just_before(
    owner: type, method: str, other_job: Callable[[], object]
) -> Iterator[None]:
    """Run another job before a method's first call, when files are listed but not yet read."""
    original_method = getattr(owner, method)
    pending_jobs = [other_job]

    def run_job_then_call(*args: object, **kwargs: object) -> object:
        if pending_jobs:
            Context().run(pending_jobs.pop())
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, run_job_then_call)
        yield
    assert not pending_jobs


def deliver(lake: Lake, first_id: int) -> None:
    payloads = dict(
        enumerate((payload(form, q1="Ann") for form in ("visit", "gone")), first_id)
    )
    Intake(lake).process_deliveries(
        clinic.deliveries(lake.spark, payloads), f"from-{first_id}"
    )


def erase(lake: Lake) -> None:
    erase_everywhere(
        lake, clinic.requests(lake.spark, ("erase", {"form_id": "gone"})), TODAY
    )


def stored(lake: Lake) -> list[list[int]]:
    dfs = (
        lake.spark.read.parquet(layer.location.path)
        for layer in (lake.raw, lake.curated)
    )
    return [
        [
            delivery_id
            for (delivery_id,) in collect_sorted_tuples(df.select("delivery_id"))
        ]
        for df in dfs
    ]


@pytest.fixture
def live(spark, lake) -> Lake:
    lake.registry.replace(clinic.registry(spark, entry("visit"), entry("gone")))
    deliver(lake, 1)
    return lake


def test_batch_ingested_during_retention_is_preserved_without_erased_form(live):
    with once_drafted(live.raw, partial(deliver, live, 3)):
        erase(live)
    assert stored(live) == [[1, 3]] * 2


def test_batch_ingested_during_rebuild_is_stored_exactly_once(live):
    with once_drafted(live.curated, partial(deliver, live, 3)):
        curation.rebuild_curated(live)
    assert stored(live) == [[1, 2, 3, 4]] * 2


def test_rebuild_does_not_restore_concurrently_erased_rows(live):
    live.curated.replace(live.curated.read().limit(0))
    with once_drafted(live.curated, partial(erase, live)):
        curation.rebuild_curated(live)
    assert stored(live) == [[1]] * 2


def test_compaction_does_not_restore_concurrently_erased_rows(live):
    deliver(live, 3)
    with once_drafted(live.raw, partial(erase, live)):
        compact(live.raw)
    assert stored(live) == [[1, 3]] * 2


def test_rebuild_retries_when_input_files_are_removed_during_read(live):
    with just_before(StoredTable, "prepare_replace", partial(erase, live)):
        curation.rebuild_curated(live)
    assert stored(live) == [[1]] * 2


def test_ignore_missing_files_loses_no_rows_during_concurrent_compaction(live):
    deliver(live, 3)
    lenient_spark = live.spark.newSession()
    lenient_spark.conf.set("spark.sql.files.ignoreMissingFiles", "true")
    with just_before(StoredTable, "prepare_replace", partial(compact, live.raw)):
        curation.rebuild_curated(
            Lake(lenient_spark, live.root.path, live.curated.location.path)
        )
    assert stored(live) == [[1, 2, 3, 4]] * 2


def test_snapshot_retries_when_input_files_are_removed_during_read(live, tmp_path):
    backup = Backup(Location(live.spark, str(tmp_path / "backup")))
    with just_before(Backup, "_add", partial(erase, live)):
        snapshot = recovery.back_up(live, backup, TODAY)
    assert collect_sorted_tuples(backup.read(snapshot)) == collect_sorted_tuples(
        live.raw.read()
    )
    assert not backup.location.drafts()


def test_batch_stalled_during_erasure_commits_nothing_until_rerun(live):
    def break_lock_and_erase() -> None:
        lock_dir = live.root / "intake/_turn"
        while not any(
            (lock_dir / name).try_rename(lock_dir / "free") for name in lock_dir.names()
        ):
            time.sleep(0.01)
        Context().run(erase, live)

    with once_drafted(live.raw, break_lock_and_erase), pytest.raises(
        RuntimeError, match="stalled"
    ):
        deliver(live, 3)
    assert stored(live)[0] == [1]
    deliver(live, 3)
    assert stored(live) == [[1, 3]] * 2


def test_concurrent_rewrites_conflict_only_on_same_partition(spark, tmp_path):
    table = StoredTable(Location(spark, str(tmp_path)), "name string, n int", "name")
    table.append(make_df(spark, [("a", 1), ("b", 2)], table.schema))

    def increment(name: str, amount: int) -> None:
        stale_df = table.read_located().filter(f"name = '{name}'")
        table.rewrite(stale_df, lambda df: df.withColumn("n", df.n + amount))

    with once_drafted(table, partial(increment, "b", 10)):
        increment("a", 10)
    with once_drafted(table, partial(increment, "a", 100)), pytest.raises(
        WriteConflictError
    ):
        increment("a", 1_000)
    assert collect_sorted_tuples(table.read()) == [("a", 111), ("b", 12)]


def test_lock_stays_exclusive_when_job_exceeds_lease_duration(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(turns, "LEASE_SECONDS", 2.0)
    lock_dir = Location(spark, str(tmp_path / "_turn"))
    events = []

    def hold_lock(seconds: float) -> None:
        with turns.turn(lock_dir):
            events.append("in")
            time.sleep(seconds)
            events.append("out")

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(hold_lock, [3.0, *[0.01] * 30]))
    assert events == ["in", "out"] * 31


def test_stale_lock_from_crashed_job_is_reclaimed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(turns, "LEASE_SECONDS", 0.3)
    (tmp_path / "_turn/held-by-a-dead-job").mkdir(parents=True)
    with turns.turn(Location(spark, str(tmp_path / "_turn"))):
        assert not (tmp_path / "_turn/held-by-a-dead-job").exists()
