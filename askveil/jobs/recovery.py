"""Backup and disaster recovery jobs for a lake."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from askveil.jobs import curation
from askveil.jobs.erasure import record_erasures
from askveil.jobs.intake import Intake
from askveil.jobs.lineage import is_pinned, pin_question_ids
from askveil.jobs.protection import INHERITED_PROTECTION, Protection
from askveil.operators.notices import find_missing_responses
from askveil.operators.retention import RetentionPolicy
from askveil.plans.staging import run_concurrently, scratch_scope
from askveil.sources.backups import BACKUP_TABLES, Backup, SnapshotPolicy
from askveil.sources.lake import BACKUPS, Lake


@scratch_scope()
def back_up(lake: Lake, backup: Backup, as_of: datetime) -> str:
    """Snapshot the lake unless a snapshot already exists for ``as_of``, and return its name.

    A snapshot is a point-in-time copy of the registry and settings, plus an incremental copy of
    the raw layer, outcomes and rejected payloads.
    """
    # Only the latest registry is backed up, and it cannot resolve older rows by field name.
    if lake.registry.version() > 1 and not is_pinned(lake):
        pin_question_ids(lake)
    lake.remember_copy(BACKUPS, backup.location)
    backup.erasures.take_over(lake.erasures)
    return backup.take_lake(lake, as_of)


@scratch_scope()
def prune_backup(
    lake: Lake,
    backup: Backup,
    target: Backup,
    as_of: datetime,
    policy: SnapshotPolicy = SnapshotPolicy(),
) -> list[str]:
    """Copy the snapshots retained by ``policy`` to a new backup folder and return their names.

    This bounds the snapshot chain a restore must read and propagates erasures to backups: the new
    backup excludes rows that were erased or have expired in the lake. The old folder is left
    unchanged for its owner to delete. Rerun the job if it is interrupted.
    """
    if not (retained_names := policy.select(backup.names(), as_of)):
        raise FileNotFoundError(f"{backup.location.path} has no snapshot")
    target.location.make_folder()
    lake.remember_copy(BACKUPS, target.location)
    target.erasures.take_over(lake.erasures)
    backup.carry_over(retained_names, target)
    return retained_names


@scratch_scope()
def restore(backup: Backup, name: str, lake: Lake) -> None:
    """Restore a snapshot into an empty lake, excluding rows erased or expired since it was taken.

    Outcomes are restored too, so ingestion skips deliveries already recorded in the snapshot.
    An interrupted restore blocks ingestion until it is rerun.
    """
    snapshot_metadata = backup.settings(name)

    def restore_table(table: str) -> None:
        target = getattr(lake, table)

        def drop_erased(df: DataFrame) -> DataFrame:
            return lake.without_erased(df, table) if table in lake.stores else df

        def compute_sizes(df: DataFrame, *keys: str) -> DataFrame:
            return target.outline(drop_erased(df), *keys)

        sizes = backup.outline(name, table, compute_sizes) if target.time else None
        target.append(drop_erased(backup.read(name, table)), name, outline=sizes)

    with lake.turn():
        lake.raw.settle()
        if lake.raw.periods() and not lake.raw.has_change(name):
            raise ValueError(
                f"cannot restore into {lake.raw.location.path}, which is not empty"
            )
        if not lake.begin_intake(name):
            return
        lake.erasures.take_over(backup.erasures)
        lake.remember_copy(BACKUPS, backup.location)
        for key, setting in lake.settings.items():
            if (value := snapshot_metadata.settings[key].read()) and not setting.read():
                setting.write(value)
        writes = [
            partial(restore_table, table)
            for table in BACKUP_TABLES
            if backup.has_table(name, table)
        ]
        if snapshot_metadata.registry.version():
            writes.append(
                partial(lake.registry.replace, snapshot_metadata.registry.read(), name)
            )
        run_concurrently(lake.spark, writes)
        lake.finish_intake(name)


def restore_service(
    backup: Backup, name: str, lake: Lake, protection: Protection = INHERITED_PROTECTION
) -> None:
    """Restore a snapshot and rebuild the derived stores so that ingestion can resume."""
    restore(backup, name, lake)
    curation.rebuild_stores(lake, protection, name)


@scratch_scope()
def recover(
    backup: Backup,
    name: str,
    lake: Lake,
    source: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    policy: RetentionPolicy | None = None,
    protection: Protection = INHERITED_PROTECTION,
) -> None:
    """Run ``restore_service``, then backfill source responses missing from the backup.

    Erasure ``requests`` and retention cutoffs are recorded before any data is written, so erased
    or expired rows never reach the new lake. Each step is named, which makes reruns idempotent.
    """
    record_erasures(
        lake, requests, as_of, policy or backup.settings(name).retention_policy()
    )
    restore_service(backup, name, lake, protection)
    # A response counts as backed up even if its stored row has since expired.
    missing_responses = find_missing_responses(source, backup.read(name))
    Intake(lake, protection=protection).backfill(
        missing_responses, f"from-source-{name}"
    )
