"""Raw layer reconciliation, service-level checks, deduplication, retention and backups."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    ifnull,
    inline_outer,
    lit,
    when,
    zeroifnull,
)

from askveil.jobs import erasure, maintenance, recovery
from askveil.jobs.protection import Protection
from askveil.operators import quality
from askveil.operators.admission import validate_deliveries
from askveil.operators.layers import TEXT_COLUMNS
from askveil.operators.notices import RESPONSE_KEY, SOURCE_PREFIX, parse_source_origin
from askveil.operators.registry import get_current_forms
from askveil.operators.retention import (
    RETENTION_MONTHS,
    RetentionPolicy,
    reconcile_row_counts,
    get_form_id_column,
)
from askveil.operators.targets import evaluate_service_targets
from askveil.plans.joins import join_lookup
from askveil.plans.staging import materialize
from askveil.queries.common import (
    AS_OF,
    numeric_row_id,
    output_folder,
    output_lake,
    dry_run_protection,
)
from askveil.queries.privacy import audit_phi_leaks
from askveil.queries.telemetry import service_uptime
from askveil.sources.backups import Backup
from askveil.sources.lake import Lake
from askveil.sources.tables import Tables

STORED_UNTIL = datetime(2026, 3, 1, tzinfo=UTC)
BACKED_UP_AT = datetime(2026, 1, 4, tzinfo=UTC)


def reconcile_responses(
    spark: SparkSession, data_dir: str, stored_until: datetime = STORED_UNTIL
) -> DataFrame:
    """Reconcile each form's raw rows with source responses submitted before ``stored_until``."""
    tables = Tables(spark, data_dir)
    source = tables.source_responses.filter(col("submitted_at") < lit(stored_until))
    return quality.reconcile(source, tables.raw_responses)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ingestion latency against the five-minute target for each table and month."""
    return quality.compute_ingestion_latency(Tables(spark, data_dir).raw_responses)


def service_targets(
    spark: SparkSession, data_dir: str, stored_until: datetime = STORED_UNTIL
) -> DataFrame:
    """Evaluate the service-level targets for latency, accuracy, privacy, uptime and errors."""
    tables = Tables(spark, data_dir)
    return evaluate_service_targets(
        ingest_latency(spark, data_dir),
        reconcile_responses(spark, data_dir, stored_until),
        audit_phi_leaks(spark, data_dir),
        service_uptime(spark, data_dir),
        validate_deliveries(tables.deliveries, get_current_forms(tables.form_registry)),
    )


def deduplicate_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the raw layer without duplicates from retries and list each response's retained row."""
    raw = Tables(spark, data_dir).raw_responses
    output_table = output_lake(spark, output).raw
    maintenance.deduplicate(raw, output_table)
    row_counts = raw.groupBy(*RESPONSE_KEY).agg(count("*").alias("copies"))
    deduplicated = output_table.read().select(
        *RESPONSE_KEY, numeric_row_id(), "target_table"
    )
    return deduplicated.join(row_counts, RESPONSE_KEY)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Import the raw layer, apply retention and erasures, and reconcile row counts per table."""
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)

    def count_rows() -> DataFrame:
        return lake.raw.read().groupBy("target_table").agg(count("*").alias("rows"))

    maintenance.import_legacy_tables(lake, tables.raw_responses)
    counts_before = materialize(count_rows())
    policy = RetentionPolicy.uniform(months)
    deleted = erasure.erase_everywhere(lake, tables.admin_requests, as_of, policy)
    return reconcile_row_counts(counts_before, deleted, count_rows(), ["target_table"])


def erase_everywhere(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Import all four answer stores, apply retention and erasures, and reconcile row counts.

    Locations that still contain deleted rows are written to the ``lingering_copies`` report.
    """
    tables = Tables(spark, data_dir)
    lake = output_lake(spark, output)

    def count_rows() -> DataFrame:
        store_dfs = (
            (df := table.read()).select(
                lit(store).alias("store"), get_form_id_column(df)
            )
            for store, table in lake.stores.items()
        )
        by_form = reduce(DataFrame.union, store_dfs).groupBy("store", "form_id")
        return by_form.agg(count("*").alias("rows"))

    derived_tables = (
        tables.curated_responses,
        tables.encrypted_answers,
        tables.rejected_deliveries,
    )
    maintenance.import_legacy_tables(lake, tables.raw_responses, *derived_tables)
    counts_before = materialize(count_rows())
    policy = RetentionPolicy.uniform(months)
    deleted = erasure.erase_everywhere(lake, tables.admin_requests, as_of, policy)
    lake.report("lingering_copies").replace(erasure.lingering_copies(lake))
    return reconcile_row_counts(
        counts_before, deleted, count_rows(), ["store", "form_id"]
    )


def _backup_and_new_lake(
    spark: SparkSession, output: str | None
) -> tuple[Backup, Lake]:
    folder = output_folder(spark, output)
    return Backup(folder / "backup"), Lake(spark, (folder / "restored").path)


def snapshot_and_restore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = BACKED_UP_AT,
) -> DataFrame:
    """Take a point-in-time snapshot of the raw layer, restore it and return the restored rows."""
    backup, lake = _backup_and_new_lake(spark, output)
    recovery.restore(
        backup, backup.take(Tables(spark, data_dir).raw_responses, as_of), lake
    )
    return lake.raw.read().select(numeric_row_id(), "target_table", *TEXT_COLUMNS)


def recover_from_disaster(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backed_up_at: datetime = BACKED_UP_AT,
    as_of: datetime = AS_OF,
    protection: Protection | None = None,
) -> DataFrame:
    """Take a backup, rebuild a lake from it and the source, and return the curated fields.

    A raw row with no curated fields yields one row with ``pos`` 0. ``protected_value`` is null for
    encrypted fields.
    """
    tables, (backup, lake) = Tables(spark, data_dir), _backup_and_new_lake(
        spark, output
    )
    protection = protection or dry_run_protection(spark, output, salt=None)
    snapshot = backup.take(tables.raw_responses, backed_up_at, tables.form_registry)
    source = tables.source_responses
    requests = tables.admin_requests
    recovery.recover(
        backup, snapshot, lake, source, requests, as_of, protection=protection
    )

    row_id = col("row_id")
    source_id = when(row_id.startswith(SOURCE_PREFIX), parse_source_origin(row_id)[1])
    departments = get_current_forms(lake.registry.read()).select(
        "form_id", "department"
    )
    responses = join_lookup(
        lake.raw.read(), departments, ["form_id"], "left", salt="row_id"
    )
    fields = responses.join(
        lake.curated.read().select("row_id", "fields"), "row_id", "left"
    )
    return fields.select("*", inline_outer("fields")).select(
        "form_id",
        ifnull(source_id, "response_id").alias("response_id"),
        numeric_row_id(),
        "department",
        zeroifnull("pos").alias("pos"),
        "field_name",
        "method",
        when(col("method") != "encrypt", col("value")).alias("protected_value"),
    )
