"""Tests for retention, erasure, deduplication and backups. All responses and keys are synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from askveil.functions.encryption import KeyRing
from askveil.jobs import curation, maintenance, recovery
from askveil.jobs.dashboards import Dashboards
from askveil.jobs.erasure import erase_everywhere, lingering_copies
from askveil.jobs.intake import Intake
from askveil.jobs.protection import Protection
from askveil.operators.retention import RetentionPolicy
from askveil.sources import time_ranges
from askveil.sources.backups import Backup
from askveil.sources.batches import StoredTable
from askveil.sources.folders import Location
from askveil.sources.lake import DASHBOARDS, Lake
from tests.support import clinic
from tests.support.clinic import BASE_TIME, VISIT_RULES, entry, payload, make_raw_row
from tests.support.faults import stop_before_publishing
from tests.support.tables import make_df, collect_sorted_tuples

TODAY = datetime(2026, 4, 1, tzinfo=UTC)
OLD_TIMESTAMP = "2019-03-31T23:59:59"


@pytest.fixture
def layer(spark, lake):
    empty_timestamps = {"submitted_at": "", "ingested_at": ""}
    rows = [
        make_raw_row(1, "visit", {"name": "Ann"}),
        make_raw_row(2, "gone", {"name": "Bo"}),
        make_raw_row(
            3,
            "visit",
            {},
            target_table="archive",
            submitted_at="",
            ingested_at=OLD_TIMESTAMP,
        ),
        make_raw_row(
            4, "visit", {}, target_table="staff", response_id="1", **empty_timestamps
        ),
    ]
    maintenance.import_legacy_tables(lake, make_df(spark, rows, "raw_responses"))
    return lake.raw


@pytest.fixture
def backup(spark, tmp_path) -> Backup:
    return Backup(Location(spark, str(tmp_path / "backup")))


def test_retention_rewrites_only_affected_partitions_and_recovers_from_interruption(
    spark, lake, layer
):
    requests_df = clinic.requests(spark, ("erase", {"form_id": "gone"}))
    original_rows = collect_sorted_tuples(layer.read())
    unaffected_files = layer.read_part("staff").inputFiles()
    with stop_before_publishing(layer):
        erase_everywhere(lake, requests_df, TODAY)
    assert collect_sorted_tuples(layer.read()) == original_rows

    assert collect_sorted_tuples(erase_everywhere(lake, requests_df, TODAY)) == [
        ("archive", "visit", "expired", 1, "raw"),
        ("visits", "gone", "erased", 1, "raw"),
    ]
    assert collect_sorted_tuples(layer.read()) == [original_rows[0], original_rows[3]]
    assert layer.read_part("staff").inputFiles() == unaffected_files

    files = layer.read().inputFiles()
    assert collect_sorted_tuples(erase_everywhere(lake, requests_df, TODAY)) == []
    assert layer.read().inputFiles() == files


def make_lake_with_daily_responses(spark: SparkSession, path: str, days: int) -> Lake:
    """Build a lake with one 10 KB response per day from 2019-03-30, plus a small two-row table."""
    timestamps = [
        (datetime(2019, 3, 30, 12) + timedelta(day)).isoformat() for day in range(days)
    ]
    rows = [
        make_raw_row(n, "visit", {"a": "x" * 10_000}, submitted_at=ts)
        for n, ts in enumerate(timestamps)
    ]
    rows += [
        make_raw_row(n, "visit", {}, submitted_at=timestamps[n], target_table="few")
        for n in (-1, -60)
    ]
    maintenance.import_legacy_tables(
        lake := Lake(spark, path), make_df(spark, rows, "raw_responses")
    )
    return lake


def test_partition_ranges_widen_from_oldest_and_match_contents_under_either_plan(
    any_spark, tmp_path
):
    month_col = substring("submitted_at", 1, 7)
    df = make_lake_with_daily_responses(
        any_spark, str(tmp_path), 500
    ).raw.read_located()
    partition_bounds = collect_sorted_tuples(
        df.groupBy("folder", "target_table").agg(F.min(month_col), F.max(month_col))
    )
    assert all(
        folder.startswith(f"period={first}_{last}/")
        for folder, _, first, last in partition_bounds
    )
    assert [row[1:] for row in partition_bounds] == [
        ("visits", "2019-03", "2019-04"),
        ("visits", "2019-05", "2019-05"),
        ("visits", "2019-06", "2019-08"),
        ("visits", "2019-09", "2020-08"),
        ("few", "2020-06", "2020-08"),
    ]


def test_months_reaching_target_file_size_get_separate_partitions(
    any_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(time_ranges, "FILE_BYTES", 15_000)
    monthly_periods = [f"2019-{month:02}_2019-{month:02}" for month in range(3, 8)]
    lake = make_lake_with_daily_responses(any_spark, str(tmp_path), 100)
    assert lake.raw.periods() == sorted([*monthly_periods, "2019-05_2019-07"])
    assert lake.raw.read().count() == 102


def test_per_table_retention_applies_to_existing_and_late_arriving_rows(spark, lake):
    def ingest_batch(first_id: int) -> None:
        visit_payload, rows = payload("visit", q1="Ann"), []
        for year in (2026, 2024, 2020, 2018):
            rows += [
                (BASE_TIME.replace(year=year), body)
                for body in (visit_payload, "not JSON")
            ]
        delivery_rows = [
            (delivery_id, *row) for delivery_id, row in enumerate(rows, first_id)
        ]
        Intake(lake).process_deliveries(
            make_df(spark, delivery_rows, "deliveries"), f"from-{first_id}"
        )

    def get_retained_ids() -> list[list[int]]:
        dfs = (table.read() for table in (lake.raw, lake.curated, lake.rejected))
        return [
            [n for (n,) in collect_sorted_tuples(df.select("delivery_id"))]
            for df in dfs
        ]

    lake.registry.replace(clinic.registry(spark))
    ingest_batch(0)
    erase_everywhere(
        lake, clinic.requests(spark), TODAY, RetentionPolicy(curated=36, rejected=12)
    )
    ingest_batch(10)
    assert get_retained_ids() == [[0, 2, 4, 10, 12, 14], [0, 2, 10, 12], [1, 11]]
    erase_everywhere(lake, clinic.requests(spark), TODAY.replace(year=2027))
    curation.rebuild_curated(lake)
    assert get_retained_ids() == [[0, 2, 10, 12], [0, 10], []]


def test_webhook_notice_does_not_extend_response_retention(spark, lake):
    lake.registry.replace(clinic.registry(spark))
    erase_everywhere(lake, clinic.requests(spark), TODAY)
    forms, years = ("visit", "pending"), (2018, 2020)
    source_rows = [
        (f, str(y), BASE_TIME.replace(year=y), '{"q1":"Bo"}')
        for f in forms
        for y in years
    ]
    entries = [{"resource_data": {"response_id": str(year)}} for year in years]
    notices_df = make_df(
        spark,
        [(n, f, BASE_TIME, entries) for n, f in enumerate(forms)],
        "webhook_notices",
    )
    Intake(lake).process_notices(
        notices_df, make_df(spark, source_rows, "source_responses"), "late"
    )
    status_codes = dict(
        collect_sorted_tuples(lake.outcomes.read().select("origin", "status_code"))
    )
    assert list(status_codes.values()) == [410, 200, 410, 403]

    Intake(lake, clinic.registry(spark, entry("pending"))).replay_rejected("replay")
    assert (
        collect_sorted_tuples(lake.raw.read().select("submitted_at"))
        == [(BASE_TIME.isoformat(),)] * 2
    )
    erase_everywhere(lake, clinic.requests(spark), TODAY.replace(year=2027))
    assert (lake.raw.read().count(), lake.curated.read().count()) == (0, 0)


def test_next_day_retention_scans_only_boundary_partition(
    any_spark, tmp_path, monkeypatch
):
    lake = make_lake_with_daily_responses(any_spark, str(tmp_path), 100)
    requests_df = clinic.requests(any_spark, ("erase", {"form_id": "gone"}))
    erase_everywhere(lake, requests_df, TODAY)

    scanned_files = set()
    original_load = StoredTable._load

    def spy_load(*args: object, **kwargs: object) -> DataFrame:
        df = original_load(*args, **kwargs)
        scanned_files.update(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_load", spy_load)
        erase_everywhere(lake, requests_df, TODAY + timedelta(days=1))
    scanned_periods = {
        file.split("/raw/period=")[1][:15] for file in scanned_files if "/raw/" in file
    }
    assert scanned_periods == {"2019-04_2019-04"}
    assert lake.raw.read(periods=scanned_periods).count() == 29
    assert lake.raw.read().count() == 97 + 2


def test_erased_forms_and_expired_rows_are_not_reingested_or_restored(
    spark, lake, backup, tmp_path
):
    encrypt_rule = {
        "question_id": "q3",
        "field_name": "phone",
        "deid_method": "encrypt",
    }
    rules = [*VISIT_RULES, encrypt_rule]
    entries = (entry(form_id, rules=rules) for form_id in ("visit", "gone"))
    lake.registry.replace(clinic.registry(spark, *entries))
    protection = Protection(keys=KeyRing(spark, {"k": b"a made-up key 16"}), key_id="k")
    intake = Intake(lake, protection=protection)
    payloads = [payload(form, q1="Ann", q2="5", q3="555") for form in ("visit", "gone")]
    payloads += [
        json.dumps({"form_id": "gone", "answers": ["Bo"]}),
        '{"form_id":"gone","a":"Bo',
    ]
    intake.process_deliveries(
        clinic.deliveries(spark, dict(enumerate(payloads))), "first"
    )
    timestamps = {"gone": BASE_TIME, "visit": BASE_TIME.replace(year=2018)}
    source_rows = [
        (form_id, "9", ts, '{"q1":"Bo"}') for form_id, ts in timestamps.items()
    ]
    source_df = make_df(spark, source_rows, "source_responses")
    intake.backfill(source_df, "backfill")
    dashboards = Dashboards(Location(spark, str(tmp_path / "dashboards")))
    lake.remember_copy(DASHBOARDS, dashboards.location)
    dashboards.publish(lake.curated.read())
    curation.draw_audit_sample(lake, lake.raw.read(), lake.registry.read(), "sample")
    snapshot = recovery.back_up(lake, backup, datetime.now(UTC))

    erase_everywhere(
        lake, clinic.requests(spark, ("erase", {"form_id": "gone"})), TODAY
    )
    intake.process_deliveries(
        clinic.deliveries(spark, dict(enumerate(payloads[1:], 11))), "resent"
    )
    intake.replay_rejected("replay")
    restored_lake = Lake(spark, str(tmp_path / "restored"))
    recovery.restore(backup, snapshot, restored_lake)
    for target in (lake, restored_lake):
        Intake(target, protection=protection).backfill(source_df, "backfill-again")

    for table in (lake.raw, lake.curated, lake.encrypted, restored_lake.raw):
        assert collect_sorted_tuples(
            spark.read.parquet(table.location.path)[["row_id"]]
        ) == [("delivery:0",)]
    assert collect_sorted_tuples(dashboards.table("visits")[["_row_id"]]) == [
        ("delivery:0",)
    ]
    assert lake.rejected.read().count() == 0
    assert (
        collect_sorted_tuples(lake.outcomes.read_batch("resent")[["status_code"]])
        == [(410,)] * 3
    )
    assert collect_sorted_tuples(
        lingering_copies(lake).groupBy("kind").sum("dropped_rows")
    ) == [
        ("audit_sample", 3),
        ("dashboard", 3),
        ("snapshot", 3 + 2),
        ("superseded", 3 + 3 + 2 + 1),
    ]


def test_deduplication_writes_full_rows_without_modifying_source(
    spark, layer, tmp_path
):
    original_rows = collect_sorted_tuples(layer.read())
    target_table = Lake(spark, str(tmp_path / "copy")).raw
    maintenance.deduplicate(layer.read(), target_table)
    assert collect_sorted_tuples(target_table.read()) == original_rows[:3]
    assert collect_sorted_tuples(layer.read()) == original_rows
    maintenance.deduplicate(target_table.read(), target_table)
    assert collect_sorted_tuples(target_table.read()) == original_rows[:3]


def test_snapshots_are_idempotent_and_restorable(spark, layer, backup, tmp_path):
    restored_lake = Lake(spark, str(tmp_path / "restored"))
    older_snapshot = backup.take(layer.read(), datetime(2020, 1, 1, tzinfo=UTC))
    for _ in range(2):
        newer_snapshot = backup.take(layer.read(), TODAY)
    assert backup.names() == [older_snapshot, newer_snapshot]
    assert backup.read(newer_snapshot).count() == 3

    recovery.restore(backup, older_snapshot, restored_lake)
    assert (
        collect_sorted_tuples(restored_lake.raw.read())
        == collect_sorted_tuples(layer.read())[2:3]
    )
    with pytest.raises(ValueError, match="not empty"):
        recovery.restore(backup, newer_snapshot, restored_lake)


def test_interrupted_recovery_resumes_and_is_idempotent(spark, layer, backup, tmp_path):
    registry_df = clinic.registry(
        spark, entry("visit", "inactive"), entry("visit", department="Eye")
    )
    snapshot = backup.take(layer.read(), TODAY, registry_df)
    lake = Lake(spark, str(tmp_path / "new"))
    source_df = make_df(
        spark,
        [("visit", n, BASE_TIME, '{"q1":"Cy"}') for n in "135"],
        "source_responses",
    )
    recovery_args = (
        source_df,
        clinic.requests(spark, ("erase", {"form_id": "gone"})),
        TODAY,
    )
    with stop_before_publishing(lake.outcomes):
        recovery.recover(backup, snapshot, lake, *recovery_args)
    for _ in range(2):
        recovery.recover(backup, snapshot, lake, *recovery_args)
        curated_df = lake.curated.read().select("response_id", "fields.value")
        assert collect_sorted_tuples(curated_df) == [
            ("1", ["[REDACTED]"]),
            ("5", ["[REDACTED]"]),
        ]
        assert lake.raw.read().count() == 2
    assert collect_sorted_tuples(lake.registry.read()) == collect_sorted_tuples(
        registry_df
    )
    assert lake.raw.superseded() == []
