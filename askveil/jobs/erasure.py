"""Apply retention and erasure across a lake's stores and their downstream copies."""

from dataclasses import asdict
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit

from askveil.jobs.dashboards import Dashboards, refresh_dashboards
from askveil.operators.retention import (
    KEPT,
    RetentionPolicy,
    erased_forms,
    get_form_id_column,
    filter_retained,
    with_retention_status,
)
from askveil.plans.staging import materialize, run_concurrently
from askveil.sources.backups import BACKUP_TABLES, Backup
from askveil.sources.batches import StoredTable
from askveil.sources.lake import BACKUPS, DASHBOARDS, REPORTS, Lake
from askveil.sources.partitions import retried
from askveil.sources.time_ranges import may_contain_rows_before


def erase_everywhere(
    lake: Lake,
    requests: DataFrame,
    as_of: datetime,
    policy: RetentionPolicy | None = None,
) -> DataFrame:
    """Delete expired rows, and all rows of forms marked for erasure, from every store.

    Erasures and cutoffs are recorded first, between ingestion batches, so no later ingestion,
    replay, backfill, rebuild or restore can reintroduce those rows. Ingestion then continues while
    the stores are purged. The full history is scanned only when a form is newly erased; otherwise
    only the time ranges up to each store's cutoff are read. Dashboards are refreshed last. Rerun
    the job if it is interrupted.

    Args:
        lake: The lake to purge.
        requests: Admin requests. Only form erasure requests are applied.
        as_of: The current time, used to compute the retention cutoffs.
        policy: The retention period of each store. Saved in the lake as the default for later runs.

    Returns:
        The number of ``rows`` deleted per ``store``, ``target_table``, ``form_id`` and ``fate``.
    """
    record_erasures(lake, requests, as_of, policy)
    erased = materialize(lake.erasures.unswept())
    has_new = not erased.isEmpty()
    purge_tasks = (
        partial(
            _drop_expired_and_erased_rows,
            table,
            erased,
            lake.erasures.cutoff(store),
            has_new,
        )
        for store, table in lake.stores.items()
    )
    deleted_counts = [
        counts.withColumn("store", lit(store))
        for store, counts in zip(
            lake.stores, run_concurrently(lake.spark, purge_tasks), strict=True
        )
    ]
    refresh_dashboards(lake)
    if has_new:
        lake.erasures.mark_swept(erased)
    return _union_tables(deleted_counts)


def record_erasures(
    lake: Lake,
    requests: DataFrame,
    as_of: datetime,
    policy: RetentionPolicy | None = None,
) -> None:
    """Record erased forms and retention cutoffs in a lake and its backups without deleting data."""
    saved_policy = lake.retention_policy()
    if policy not in (None, saved_policy):
        lake.retention.write(asdict(policy))
    with lake.turn():
        lake.erasures.record(
            erased_forms(requests), (policy or saved_policy).cutoffs(as_of)
        )
    for location in lake.copies(BACKUPS):
        Backup(location).erasures.take_over(lake.erasures)


@retried
def _drop_expired_and_erased_rows(
    table: StoredTable, erased: DataFrame, cutoff: datetime, has_new: bool
) -> DataFrame:
    def read_candidates() -> tuple[list[str], DataFrame]:
        periods = [
            period
            for period in table.periods()
            if has_new or may_contain_rows_before(period, cutoff)
        ]
        return periods, table.read_located(None if has_new else periods)

    candidate_periods, df = table.while_still(read_candidates)
    keys = [name for name in ("target_table", "form_id") if name in df.columns]
    with_status = with_retention_status(df, erased, cutoff).withColumn(
        "form_id", col(get_form_id_column(df))
    )
    to_delete = with_status.filter(col("fate") != KEPT)
    counts = to_delete.groupBy("folder", *keys, "fate").agg(count("*").alias("rows"))
    if candidate_periods:
        counts = materialize(counts)
        if not counts.isEmpty():
            table.rewrite(
                counts, lambda affected: filter_retained(affected, erased, cutoff)
            )
    return counts.groupBy(*keys, "fate").agg(F.sum("rows").alias("rows"))


def lingering_copies(lake: Lake) -> DataFrame:
    """List the copies that still contain deleted rows. Erasure is complete once they are removed.

    Backup snapshots are incremental, so prune a backup before removing a listed snapshot.

    Returns:
        The ``kind``, ``path`` and ``dropped_rows`` count of each copy. The count is null for
        reports, whose figures cannot be traced to individual rows.
    """

    def tag_rows(kind: str, path: str | Column, store: str, df: DataFrame) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            lit(path).alias("path"),
            col(get_form_id_column(df)).alias("form_id"),
            lake.stores[store].time(df).alias("dated_at"),
            lit(lake.erasures.cutoff(store)).alias("cutoff"),
        )

    sample = lake.audit_sample
    copies = [tag_rows("audit_sample", sample.location.path, "curated", sample.read())]
    for store, table in lake.stores.items():
        locations = table.superseded()
        copies += [
            tag_rows("superseded", loc.path, store, table.read_superseded(loc))
            for loc in locations
        ]
    for backup in map(Backup, lake.copies(BACKUPS)):
        path = concat(lit(f"{backup.snapshots.path}/"), "snapshot")
        stores = lake.stores.keys() & BACKUP_TABLES
        copies += [
            tag_rows("snapshot", path, store, backup.stored_rows(store))
            for store in stores
        ]
    for dashboards in map(Dashboards, lake.copies(DASHBOARDS)):
        locations = dashboards.superseded()
        copies += [
            tag_rows("dashboard", loc.path, "curated", dashboards.rows_in(loc))
            for loc in locations
        ]

    counts = (
        with_retention_status(
            _union_tables(copies), materialize(lake.erasures.forms()), col("cutoff")
        )
        .filter(col("fate") != KEPT)
        .groupBy("kind", "path")
        .agg(count("*").alias("dropped_rows"))
    )
    report_paths = lit([loc.path for loc in lake.copies(REPORTS)]).cast("array<string>")
    reports = lake.spark.range(1).select(explode(report_paths).alias("path"))
    return _union_tables([counts, reports.withColumn("kind", lit("report"))])


def _union_tables(tables: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
