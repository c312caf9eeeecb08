"""Lake lifecycle simulations: migration, retention, recovery, key rotation and PHI containment."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    ifnull,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    nvl2,
    octet_length,
    rand,
    sha2,
    substring_index,
    when,
    zeroifnull,
)

from askveil.functions.arrays import bind
from askveil.functions.encryption import KeyRing
from askveil.functions.policies import GUIDED
from askveil.functions.rules import is_flag_set
from askveil.functions.times import instant
from askveil.jobs import curation, erasure, recovery
from askveil.jobs.containment import contain_exposure
from askveil.jobs.dashboards import publish_dashboards
from askveil.jobs.intake import Intake
from askveil.jobs.maintenance import (
    IMPORTED,
    import_legacy_tables,
    to_encrypted_store_schema,
)
from askveil.jobs.migration import migrate_forms
from askveil.jobs.protection import Protection
from askveil.jobs.rotation import rotate_key
from askveil.operators.access import get_current_grants, parse_role_snapshots
from askveil.operators.registry_changes import activate, register
from askveil.operators.retention import RetentionPolicy, get_form_id_column
from askveil.plans.staging import run_concurrently, staged_if_large
from askveil.queries.common import (
    AS_OF,
    BATCH,
    STANDARD_PROTECTION,
    output_folder,
    output_lake,
    sample_keys,
)
from askveil.sources.backups import (
    Backup,
    SnapshotPolicy,
    snapshot_name,
    parse_snapshot_time,
)
from askveil.sources.folders import Location
from askveil.sources.lake import Lake
from askveil.sources.tables import Tables
from askveil.streaming.intake import stream_intake
from askveil.streaming.replay import TableReplayer

DEFAULT_RETENTION_POLICY = RetentionPolicy(
    raw=84, curated=36, encrypted=84, rejected=12
)
WEEKLY_BACKUP_SCHEDULE = tuple(
    datetime(2026, 2, 1, tzinfo=UTC) + timedelta(weeks=week) for week in range(5)
)


def _with_source(rows: DataFrame, id_column: str) -> DataFrame:
    """Add each row's ``source`` (``delivered`` or ``stored``) and its numeric ``source_id``."""
    source = when(isnull("delivery_id"), "stored").otherwise("delivered")
    stored_id = substring_index(col(id_column).cast("string"), ":", -1).try_cast(
        "bigint"
    )
    return rows.withColumns(
        {"source": source, "source_id": ifnull("delivery_id", stored_id)}
    )


def migrate_form_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protection: Protection | None = None,
) -> DataFrame:
    """Populate a lake, reclassify and rename its fields, and return the resulting curated answers.

    ``protected_value`` is null for encrypted answers because their ciphertext is stored separately.
    """
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    protection = protection or Protection(GUIDED)
    lake.registry.replace(tables.form_registry, IMPORTED)
    import_legacy_tables(lake, tables.raw_responses)
    curation.rebuild_stores(lake, protection, IMPORTED)
    Intake(lake, protection=protection).process_deliveries(tables.deliveries, BATCH)
    publish_dashboards(lake, lake.root / "dashboards")

    migrate_forms(lake, tables.admin_requests, tables.form_snapshots, BATCH, protection)

    fields = _with_source(lake.curated.read(), "row_id").select("*", inline("fields"))
    columns = (
        "source",
        "source_id",
        "pos",
        "form_id",
        "question_id",
        "field_name",
        "method",
    )
    return fields.selectExpr(
        *columns, "if(method = 'encrypt', NULL, value) AS protected_value"
    )


def maintain_live_lake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    policy: RetentionPolicy = DEFAULT_RETENTION_POLICY,
) -> DataFrame:
    """Enforce each store's retention period during streaming intake and return the retained rows.

    Locations that still contain deleted rows are written to the ``lingering_copies`` report.
    """
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    derived_tables = (
        tables.curated_responses,
        tables.encrypted_answers,
        tables.rejected_deliveries,
    )
    import_legacy_tables(lake, tables.raw_responses, *derived_tables)
    run_retention = partial(
        erasure.erase_everywhere, lake, tables.admin_requests, as_of, policy
    )
    intake = Intake(lake, tables.form_registry, STANDARD_PROTECTION)
    replayer = TableReplayer(tables.deliveries, floor(rand(seed=0) * 3))
    with replayer.running(partial(stream_intake, intake)) as query:
        for batch_index in range(3):
            replayer.land(batch_index)
            if batch_index == 1:
                run_retention()
            query.processAllAvailable()
    run_retention()
    lake.report("lingering_copies").replace(erasure.lingering_copies(lake))

    retained_by_store = {
        "raw": _with_source(lake.raw.read(), "row_id"),
        "curated": _with_source(lake.curated.read(), "curated_id"),
        "rejected": _with_source(lake.rejected.read(), "origin"),
        "encrypted": _with_source(
            lake.encrypted.read().withColumn("delivery_id", lit(None)), "answer_id"
        ),
    }
    store_dfs = (
        df.select(
            lit(store).alias("store"), "source", "source_id", get_form_id_column(df)
        )
        for store, df in retained_by_store.items()
    )
    return reduce(DataFrame.union, store_dfs)


def back_up_incrementally(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Sequence[datetime] = WEEKLY_BACKUP_SCHEDULE,
) -> DataFrame:
    """Back up a growing raw layer on a schedule, then restore each snapshot and return its metrics.

    Rows ingested up to each snapshot time are appended before that snapshot is taken. The last
    snapshot includes all remaining rows.
    """
    raw = Tables(spark, data_dir).raw_responses
    folder = output_folder(spark, output)
    _, backup = _run_scheduled_backups(raw, folder, schedule)
    return _restore_and_count_rows(backup, folder)


def prune_backups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    schedule: Sequence[datetime] = WEEKLY_BACKUP_SCHEDULE,
    as_of: datetime = AS_OF,
    policy: SnapshotPolicy = SnapshotPolicy(weeks=6),
) -> DataFrame:
    """Propagate erasures to the backups, prune them, and return metrics per retained snapshot.

    Takes the same snapshots as ``back_up_incrementally``, applies retention and takes one more.
    Snapshots retained by the policy are then restored using only the pruned backup.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output)
    lake, backup = _run_scheduled_backups(tables.raw_responses, folder, schedule)
    erasure.erase_everywhere(lake, tables.admin_requests, as_of)
    recovery.back_up(lake, backup, as_of)
    pruned_backup = Backup(folder / "pruned")
    recovery.prune_backup(lake, backup, pruned_backup, as_of, policy)
    return _restore_and_count_rows(pruned_backup, folder)


def _run_scheduled_backups(
    raw: DataFrame, folder: Location, schedule: Sequence[datetime]
) -> tuple[Lake, Backup]:
    lake = Lake(folder.spark, (folder / "live").path)
    backup = Backup(folder / "backup")
    cutoffs = sorted(set(schedule))
    ingested_at = instant(col("ingested_at"))

    def count_snapshots_before(time: Column) -> Column:
        return sum(
            ((~is_flag_set(time <= lit(ts))).cast("int") for ts in cutoffs[:-1]), lit(0)
        )

    snapshot_index = bind(ingested_at, count_snapshots_before)
    with staged_if_large(raw.filter(snapshot_index > 0)) as incremental_rows:
        for index, cutoff in enumerate(cutoffs):
            new_rows = (incremental_rows if index else raw).filter(
                snapshot_index == index
            )
            lake.raw.append(new_rows, f"landed-{snapshot_name(cutoff)}")
            recovery.back_up(lake, backup, cutoff)
    return lake, backup


def _restore_and_count_rows(backup: Backup, folder: Location) -> DataFrame:
    """Restore every snapshot and count the rows written and restored per target table."""

    def restore_snapshot(name: str) -> DataFrame:
        restored_lake = Lake(folder.spark, (folder / f"restored/{name}").path)
        recovery.restore(backup, name, restored_lake)
        metadata = {
            "snapshot_at": lit(parse_snapshot_time(name)),
            "snapshot": lit(name),
        }
        return restored_lake.raw.read().withColumns(metadata)

    restore_tasks = (partial(restore_snapshot, name) for name in backup.names())
    restored_rows = reduce(
        DataFrame.union, run_concurrently(folder.spark, restore_tasks)
    )
    metrics = restored_rows.groupBy("snapshot", "snapshot_at", "target_table").agg(
        count("*").alias("rows_restored"),
        count_distinct("form_id").alias("forms"),
        F.sum(octet_length("fields_json")).alias("field_bytes"),
    )
    written_counts = backup.stored_rows().groupBy("snapshot", "target_table").count()
    return metrics.join(written_counts, ["snapshot", "target_table"], "left").select(
        "snapshot_at",
        "target_table",
        zeroifnull("count").alias("rows_written"),
        "rows_restored",
        "forms",
        "field_bytes",
    )


def resubmit_after_recovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backed_up_at: datetime = datetime(2026, 3, 15, tzinfo=UTC),
    resent_from: datetime = datetime(2026, 3, 8, tzinfo=UTC),
) -> DataFrame:
    """Restore a lake, resend deliveries that may have been in flight, and replay rejected ones.

    Returns the recovery outcome of each delivery.
    """
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, output)
    original_lake, lake = (
        Lake(spark, (folder / name).path) for name in ("lost", "restored")
    )
    backup = Backup(folder / "backup")
    received_at = col("received_at")
    original_lake.registry.replace(tables.form_registry, IMPORTED)
    pre_backup = tables.deliveries.filter(received_at < lit(backed_up_at))
    Intake(original_lake, protection=STANDARD_PROTECTION).process_deliveries(
        pre_backup, BATCH
    )
    snapshot = recovery.back_up(original_lake, backup, backed_up_at)

    recovery.restore_service(backup, snapshot, lake)
    resent_deliveries = tables.deliveries.filter(received_at >= lit(resent_from))
    Intake(lake).process_deliveries(resent_deliveries, "resent")
    activated = activate(lake.registry.read(), tables.admin_requests).registry
    lake.registry.replace(
        register(activated, tables.admin_requests).registry, "repaired"
    )
    Intake(lake).replay_rejected("replay")

    result = (
        lake.outcomes.read()
        .groupBy("delivery_id")
        .agg(
            min_by("form_id", "decided_at").alias("form_id"),
            min_by("status_code", "decided_at").alias("first_code"),
            max_by("status_code", "decided_at").alias("final_code"),
        )
    )
    count_sources = {
        "in_backup": lake.outcomes.read_batch(snapshot),
        "resent": resent_deliveries,
        "raw_rows": lake.raw.read(),
        "curated_rows": lake.curated.read(),
    }
    for name, df in count_sources.items():
        counts = df.groupBy("delivery_id").agg(count("*").alias(name))
        result = result.join(counts, "delivery_id", "left")
    outcome = "if(in_backup = 0, 'processed', if(resent = 0, 'restored', 'skipped')) AS recovery"
    return result.fillna(0, list(count_sources)).selectExpr(
        "delivery_id",
        "form_id",
        outcome,
        "first_code",
        "final_code",
        "raw_rows",
        "curated_rows",
    )


def rotate_encrypted_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keys: KeyRing | None = None,
    new_key_id: str = "k2026",
) -> DataFrame:
    """Rotate the encryption key, stopping and resuming partway, and return each answer's outcome.

    ``keys`` defaults to the sample tables' keys for 2018 to 2026.
    """
    original = Tables(spark, data_dir).encrypted_answers
    lake = output_lake(spark, output)
    keys = keys or sample_keys(spark, (f"k{year}" for year in range(2018, 2027)))
    lake.encrypted.append(to_encrypted_store_schema(original), IMPORTED)
    rotate = partial(rotate_key, lake.encrypted, keys, new_key_id, lake.unopened)
    rotate(folders_per_step=3, most_steps=1)
    rotate()

    ciphertext = col("ciphertext")
    reason = col("reason")
    outcome = coalesce(reason, nvl2("rotated_from", lit("rotated"), lit("current")))
    plaintext = when(col("key_id") == new_key_id, keys.try_decrypt(ciphertext))
    return (
        lake.encrypted.read()
        .join(original.selectExpr("answer_id", "ciphertext AS given"), "answer_id")
        .join(lake.unopened.read().select("answer_id", reason), "answer_id", "left")
        .select(
            "answer_id",
            col("row_id").cast("bigint").alias("raw_row_id"),
            "form_id",
            "field_name",
            "encrypted_at",
            outcome.alias("outcome"),
            when(outcome != "no_key", ifnull("rotated_from", "key_id")).alias(
                "old_key_id"
            ),
            ciphertext,
            ciphertext.eqNullSafe(col("given")).alias("is_unchanged"),
            sha2(plaintext, 256).alias("answer_hash"),
        )
    )


def contain_phi_exposure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove records that expose PHI from the curated layer and list the respondents to notify."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)
    import_legacy_tables(lake, tables.raw_responses, tables.curated_responses)
    lake.registry.replace(tables.form_registry, IMPORTED)
    publish_dashboards(lake, lake.root / "dashboards")
    return contain_exposure(
        lake, get_current_grants(parse_role_snapshots(tables.role_snapshots))
    )
