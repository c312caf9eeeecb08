"""Lineage tests for renamed, duplicate-named and reclassified fields. All answers are synthetic."""

import json

import pytest
from pyspark.sql import DataFrame, SparkSession

from askveil.functions.encryption import KeyRing
from askveil.jobs import curation, recovery, sharing
from askveil.jobs.dashboards import publish_dashboards
from askveil.jobs.intake import Intake
from askveil.jobs.maintenance import import_legacy_tables
from askveil.jobs.migration import migrate_forms
from askveil.jobs.protection import Protection
from askveil.sources.backups import Backup
from askveil.sources.folders import Location
from askveil.sources.lake import Lake
from askveil.sources.tables import Tables
from tests.support import clinic
from tests.support.clinic import (
    BASE_TIME,
    VISIT_RULES,
    entry,
    payload,
    make_raw_row,
    upsert,
)
from tests.support.faults import stop_before_publishing
from tests.support.tables import make_df, collect_sorted_tuples

DUPLICATE_NAME_RULES = [
    {
        "question_id": "q1",
        "field_name": "contact",
        "contains_phi": True,
        "deid_method": "redact",
    },
    {"question_id": "q2", "field_name": "contact"},
]
SWAPPED_NAME_RULES = [
    VISIT_RULES[0] | {"field_name": "rating"},
    VISIT_RULES[1] | {"field_name": "name"},
]


def make_form_snapshot(spark: SparkSession, **titles: str) -> DataFrame:
    questions = [
        {"id": question_id, "title": title} for question_id, title in titles.items()
    ]
    row = 1, "visit", BASE_TIME, 200, json.dumps({"value": questions}), "{}"
    return make_df(spark, [row], "form_snapshots")


def shared(lake: Lake) -> list[tuple]:
    return collect_sorted_tuples(
        lake.curated.read().select("row_id", "fields.field_name", "fields.value")
    )


def publish_rules(lake: Lake, rules: list[dict]) -> None:
    lake.registry.replace(clinic.registry(lake.spark, entry("visit", rules=rules)))


@pytest.fixture
def renamed(spark, lake) -> Lake:
    """Return a lake with one legacy row that predates the registry and a later field name swap."""
    legacy_row = make_raw_row(1, "visit", {"name": "Ann", "rating": "5"})
    import_legacy_tables(lake, make_df(spark, [legacy_row], "raw_responses"))
    publish_rules(lake, VISIT_RULES)
    publish_rules(lake, SWAPPED_NAME_RULES)
    return lake


@pytest.mark.parametrize("way", ["rebuild", "recurate", "restore"])
def test_rows_without_question_ids_stay_deidentified_when_reprocessed(
    spark, renamed, tmp_path, way
):
    lake = renamed
    if way == "rebuild":
        curation.rebuild_curated(lake)
    elif way == "recurate":
        curation.recurate_forms(
            lake, None, None, make_df(spark, [("visit",)], "form_id string")
        )
    else:
        backup = Backup(Location(spark, str(tmp_path / "backup")))
        lake = Lake(spark, str(tmp_path / "restored"))
        recovery.restore_service(
            backup, recovery.back_up(renamed, backup, BASE_TIME), lake
        )
    assert shared(lake) == [("1", ["rating", "name"], ["[REDACTED]", "5"])]


def test_rows_without_question_ids_resolve_against_ingestion_time_registry(spark, lake):
    for delivery_id, rules in enumerate(
        [VISIT_RULES, SWAPPED_NAME_RULES, DUPLICATE_NAME_RULES], 1
    ):
        publish_rules(lake, rules)
        deliveries_df = clinic.deliveries(
            spark, {delivery_id: payload("visit", q1="Ann", q2="5")}
        )
        Intake(lake).process_deliveries(deliveries_df, f"under-{delivery_id}")
    lake.raw.replace(lake.raw.read().drop("question_ids"))
    publish_rules(lake, VISIT_RULES)
    curation.rebuild_curated(lake)
    assert shared(lake) == [
        ("delivery:1", ["name", "rating"], ["[REDACTED]", "5"]),
        ("delivery:2", ["name", "rating"], ["[REDACTED]", "5"]),
        ("delivery:3", ["name", "name"], ["[REDACTED]", "[REDACTED]"]),
    ]


def test_curated_rebuild_matches_intake_output_on_sample_data(spark, lake, sample_dir):
    tables = Tables(spark, sample_dir)
    lake.registry.replace(tables.form_registry)
    Intake(lake).process_deliveries(tables.deliveries, "all")
    ingested_rows = collect_sorted_tuples(lake.curated.read())
    curation.rebuild_curated(lake)
    assert collect_sorted_tuples(lake.curated.read()) == ingested_rows != []


def test_duplicate_field_name_leaks_only_when_matched_by_name_and_is_flagged_by_audit(
    spark, lake
):
    lake.registry.replace(
        clinic.registry(spark, entry("visit", rules=DUPLICATE_NAME_RULES))
    )
    payloads = {1: payload("visit", q1="Ann 555-0101", q2="by post")}
    payloads[2] = payload("visit", q1="none", q2="none")
    Intake(lake).process_deliveries(clinic.deliveries(spark, payloads), "first")
    curation.rebuild_curated(lake)
    assert [row[2] for row in shared(lake)] == [
        ["[REDACTED]", "by post"],
        ["[REDACTED]", "none"],
    ]
    assert collect_sorted_tuples(sharing.audit_lake(lake, "sound")) == []

    curation.rebuild_curated(lake, lake.raw.read().drop("question_ids"))
    leaks_df = sharing.audit_lake(lake, "planted").filter("finding = 'leak'")
    assert collect_sorted_tuples(leaks_df.select("row_id")) == [("delivery:1",)]


def test_swapped_and_reclassified_fields_keep_their_history_and_protection(spark, lake):
    keys = KeyRing(spark, {"k": b"a made-up key 16"})
    protection = Protection(keys=keys, key_id="k")
    legacy_row = make_raw_row(
        1, "visit", {"name": "Ann", "rating": "5", "phone": "555-0101", "q4": "lift"}
    )
    import_legacy_tables(lake, make_df(spark, [legacy_row], "raw_responses"))
    rules = [*VISIT_RULES, {"question_id": "q3", "field_name": "phone"}]
    lake.registry.replace(clinic.registry(spark, entry("visit", rules=rules)))
    deliveries_df = clinic.deliveries(
        spark, {2: payload("visit", q2="4", q1="Bo", q3="555-0102")}
    )
    Intake(lake, protection=protection).process_deliveries(deliveries_df, "first")
    dashboards = publish_dashboards(
        lake, Location(spark, (lake.root / "dashboards").qualified())
    )
    original_rows = collect_sorted_tuples(lake.raw.read().drop("question_ids"))

    encrypt_request = upsert(
        "visit", "q3", "phone", contains_phi=True, deid_method="encrypt"
    )
    requests_df = clinic.requests(
        spark, encrypt_request, upsert("visit", "q4", "ideas")
    )
    migration_args = (
        requests_df,
        make_form_snapshot(spark, q1="rating", q2="name", q3=""),
        "spring",
    )
    with pytest.raises(ValueError, match="stop encrypting"):
        migrate_forms(lake, *migration_args)
    with stop_before_publishing(dashboards):
        migrate_forms(lake, *migration_args, protection)
    assert collect_sorted_tuples(migrate_forms(lake, *migration_args, protection)) == []

    assert shared(lake) == [
        (
            "1",
            ["rating", "name", "phone", "ideas"],
            ["[REDACTED]", "5", "[REDACTED]", "lift"],
        ),
        ("delivery:2", ["name", "rating", "phone"], ["4", "[REDACTED]", "[REDACTED]"]),
    ]
    dashboard_df = dashboards.table("visits").select("name", "rating", "phone")
    assert collect_sorted_tuples(dashboard_df) == [
        (rating, "[REDACTED]", "[REDACTED]") for rating in "45"
    ]
    encrypted_df = lake.encrypted.read()
    decrypted_df = encrypted_df.select(keys.decrypt(encrypted_df.ciphertext))
    assert collect_sorted_tuples(decrypted_df) == [("555-0101",), ("555-0102",)]
    assert (
        collect_sorted_tuples(lake.raw.read().drop("question_ids")),
        lake.registry.version(),
    ) == (original_rows, 2)
